"""Each operator against a plain restatement of what it returns, on small made-up texts."""

from __future__ import annotations

import functools
import hashlib
import itertools
import random
import re
import struct
import time
from collections import Counter
from math import log

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from peerlens.llm import (exact_dedup, guess_cost, language_model, lexicon_fingerprint, mixing, packing, quality, queries,
                          secret_scan, simhash_dedup, toxicity, web_archive)
from peerlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, `row` int, slice string, size string, label string"
LONG = " ".join(f"word{i % 977}x{i}" for i in range(30_000))
_STORY = "the old harbour sleeps while seven grey boats drift slowly past the quiet northern light and nobody wakes"
# Made-up rows: nulls, blanks, copies, near copies, repeated ids, a very long text.
ROWS = [
    (1, "a b  c\nd", "x"), (2, "a b c d", "x"), (3, None, "x"), (4, "", None), (5, " \t\n", "y"), (6, LONG, "y"), (7, LONG, "y"),
    (8, _STORY, "z"), (8, _STORY, "z"), (9, _STORY + " again", "é"), (None, "no id here", "x"), (None, None, None),
    (10, "password = hunter2hunter2 and token: 0123456789abcdef0123456789abcdef", "x"), (11, "Ünï çødé text. 12", "z"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, 1, "s", "t", "u") for row in ROWS], SCHEMA)


def _same(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("id_bits", [64, 4])
def test_exact_duplicates(docs, id_bits):
    groups = {}
    for doc_id, text, _ in ROWS:
        groups.setdefault(_same(text), []).append(doc_id)
    expected = Counter((doc_id, min((i for i in groups[_same(text)] if i is not None), default=None), len(groups[_same(text)]),
                        hashlib.sha256(_same(text).encode()).hexdigest()) for doc_id, text, _ in ROWS)
    found = exact_dedup.exact_duplicates(docs, id_bits).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)


def test_chunks_join_to_the_text_and_follow_its_content():
    text = random.Random(5).randbytes(200_000)
    cut = exact_dedup.chunks(text)
    assert b"".join(cut) == text and all(1024 <= len(c) <= 16384 for c in cut[:-1])
    assert len(set(cut) & set(exact_dedup.chunks(b"moved" + text))) > 0.9 * len(cut)
    assert b"".join(exact_dedup.chunks(b"a" * 50_000)) == b"a" * 50_000


def _fingerprint(text):
    words = _words(text)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    prints = [_fingerprint(text) for _, text, _ in ROWS]
    group = list(range(len(ROWS)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            if (a ^ b).bit_count() <= 4:
                group = [group[i] if g == group[j] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(ROWS, group) if h == g and r[0] is not None), default=None) for g in group}
    found = simhash_dedup.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == Counter(
        (row[0], f"{p:016x}", smallest[g]) for row, p, g in zip(ROWS, prints, group))
    assert sum(r.kept for r in found) == len(smallest)


@pytest.mark.parametrize("most", [0, 2, 4, 5])
def test_close_pairs_are_found_once(spark, most):
    rng = random.Random(most)
    values = {0, -1}
    for _ in range(40):
        centre = rng.getrandbits(64)
        for _ in range(6):
            near = centre
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                near ^= 1 << bit
            values.add(near - (1 << 64) if near >> 63 else near)
    found = simhash_dedup.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"), most).collect()
    expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= most}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_close_pairs_are_not_broadcast(spark):
    pairs = simhash_dedup.close_pairs(spark.range(50).select(F.xxhash64("id").alias("fingerprint")), 4)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_near_duplicates_gather_no_table_in_the_driver(spark, docs):
    plan = simhash_dedup.near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(3).shuffle(order)
    links = [*zip(order, order[1:]), (100, 101), (101, 100), (102, 102)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}


def test_mix(docs):
    found = mixing.mix(docs).collect()
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(_words(text))
    assert Counter((r.doc_id, r["size"]) for r in found) == Counter((d, len(_words(t))) for d, t, _ in ROWS)
    assert all(0 <= r.taken <= 2 * r["size"] for r in found)
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    targets, left = {}, 1.5 * sum(sizes.values())
    while open_ := [s for s in sizes if s not in targets]:
        level = (left - sum(targets.values())) / sum(weights[s] for s in open_)
        full = {s: 2.0 * sizes[s] for s in open_ if weights[s] * level >= 2 * sizes[s]}
        targets |= full or {s: weights[s] * level for s in open_}
    assert {(r.source_size, round(r.target, 6)) for r in found} == {(sizes[s], round(targets[s], 6)) for s in sizes}
    assert abs(sum(r.taken for r in found) - sum(targets.values())) <= len(sizes)
    assert Counter(map(tuple, mixing.mix(docs.repartition(5)).collect())) == Counter(map(tuple, found))


def _fewest(items, capacity):
    best = [len(items)]

    def place(at, bins):
        if len(bins) >= best[0]:
            return
        if at == len(items):
            best[0] = len(bins)
            return
        for i, used in enumerate(bins):
            if used + items[at] <= capacity:
                place(at + 1, [*bins[:i], used + items[at], *bins[i + 1:]])
        place(at + 1, [*bins, items[at]])

    place(0, [])
    return best[0]


def test_dominance_keeps_the_optimum():
    rng = random.Random(1)
    for _ in range(400):
        capacity = rng.choice([10, 17, 30])
        items = [rng.randint(1, capacity) for _ in range(rng.randint(0, 8))]
        left = dict(Counter(items))
        fixed = packing._dominant(left, capacity)
        rest = sorted((length for length, n in left.items() for _ in range(n)), reverse=True)
        assert sum(f.count for f in fixed) + _fewest(rest, capacity) == _fewest(sorted(items, reverse=True), capacity)
        placed = Counter()
        for layout in packing.plan_layouts(dict(Counter(items)), capacity):
            assert sum(a * b for a, b in layout.lengths) <= capacity
            placed.update({a: b * layout.count for a, b in layout.lengths})
        assert placed == Counter(items)


def test_pack(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(queries.lower_case_tokenizer())
    found = packing.pack(docs, queries.lower_case_tokenizer(), 64).toPandas().sort_values(["sequence_id", "offset"])
    per = found.groupby("sequence_id").length
    assert (per.sum() <= 64).all() and (per.cumsum() - found.length == found.offset).all()
    ids = Counter(len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1 for _, text, _ in ROWS)
    assert found.length.sum() == sum(n * times for n, times in ids.items())


def _hash(content, seed=42):
    value = xxhash.xxh64_intdigest(content.encode() if isinstance(content, str) else struct.pack("<q", content), seed)
    return value - (1 << 64) if value >> 63 else value


def _lexicon_print(text, band):
    subsets = {}
    for term in map(_hash, set(re.split(r"[\x20\x09-\x0D]+", text))):
        if term in band:
            subsets.setdefault(term & 63, set()).add(term)
            if (term >> 6 & 1023) < 32:
                subsets.setdefault(64 + (term >> 6 & 1023), set()).add(term)
    entries = []
    for subset, terms in sorted(subsets.items()):
        entries.append(subset << 24 | functools.reduce(lambda seed, term: _hash(term, seed & (1 << 64) - 1), sorted(terms), 42) & 0xFFFFFF)
    return "".join(f"{entry:08x}" for entry in entries or [96 << 24 | _hash(text) & 0xFFFFFF])


def test_lexicon_fingerprints(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(i * 3, " ".join(rng.choices(vocabulary, k=rng.choice([0, 5, 60])))) for i in range(60)] + [(None, None), (180, "w1 w2"), (181, "w1 w2")]
    found = lexicon_fingerprint.compare_with_edited(spark.createDataFrame(rows, "doc_id long, text string"), 0.01, 0.5, slice_rows=7).collect()
    ordered = sorted(((-1 if i is None else i, t or "") for i, t in rows))
    expected = {}
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        expected[doc_id] = (len(text), hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest())
    assert {-1 if r.doc_id is None else r.doc_id: (r.n_chars, r.edited_sha256) for r in found} == expected
    by_id = {r.doc_id: r for r in found}
    in_documents = Counter(_hash(term) for _, text in rows for term in set(re.split(r"[\x20\x09-\x0D]+", text or "")))
    band = {term for term, n in in_documents.items() if max(2, 0.01 * len(rows)) <= n <= 0.5 * len(rows)}
    for doc_id, text in rows:
        assert by_id[doc_id].fingerprint == _lexicon_print(text or "", band)
    assert by_id[180].fingerprint == by_id[181].fingerprint and by_id[180].near_next == 1.0
    assert np.mean([r.near_edited for r in found]) > np.mean([r.near_next for r in found])


@pytest.mark.parametrize("block_bytes", [60, 8 << 20])
def test_language_model(docs, block_bytes):
    rows = [(doc_id, ["<s>", "<s>", *_words(text)]) for doc_id, text, _ in ROWS]

    def count(words):
        return Counter(tuple(words[i - n:i]) for n in (1, 2, 3) for i in range(max(2, n), len(words) + 1)) if len(words) > 2 else Counter()

    everywhere, total = sum((count(words) for _, words in rows), Counter()), sum(len(words) - 2 for _, words in rows)
    expected = {}
    for doc_id, words in rows:
        own, scores = count(words), expected.setdefault(doc_id, [])
        for i in range(2, len(words)):
            a, b, c = words[i - 2:i + 1]
            abc, ab, bc, just_b, just_c = (everywhere[g] - own[g] for g in ((a, b, c), (a, b), (b, c), (b,), (c,)))
            scores.append(log(abc / ab if abc else 0.4 * bc / just_b if bc else 0.16 * max(1, just_c) / (total - len(words) + 2)))
    found = {r.doc_id: r for r in language_model.score_documents(docs, block_bytes).collect()}
    assert found.keys() == expected.keys()
    for doc_id, scores in expected.items():
        assert found[doc_id].n_words == len(scores)
        assert found[doc_id].score == (pytest.approx(sum(scores) / len(scores)) if scores else None)


def test_language_model_finds_gibberish_unlikely(spark):
    rng = random.Random(6)
    # made-up texts: one of words that occur nowhere else among many of few words
    rows = [(i, " ".join(rng.choices(["boat", "river", "quiet", "evening"], k=2000))) for i in range(300)]
    rows.append((300, " ".join(f"{rng.getrandbits(40):x}" for _ in range(2000))))
    scores = {r.doc_id: r.score for r in language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert scores[300] < log(1e-5) and min(scores[i] for i in range(300)) > log(0.2)


def test_secrets(docs):
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(docs).collect() if r.spans}
    assert found == {10: [(0, "assign", 25), (11, "guess", 25), (30, "assign", 69),
                          (37, "hex", 69), (37, "guess", 69)]}
    # made-up values, from easy to hard
    costs = [guess_cost.guesses(v) for v in ("", "password", "qwerty12345", "xK9#mQ2vL7pR")]
    assert costs == sorted(costs) and costs[1] < 3 and costs[-1] > 20


def test_long_secrets_are_found_whole():
    value = "".join(random.Random(8).choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=900))  # made up
    for before, after in (("private_key=", " end"), (f"https://{'user' * 30}:", "@host.example")):
        assert secret_scan.credential_values(before + value + after) == [(len(before), value)]
        assert secret_scan.settled(value, secret_scan.HARD_TO_GUESS)


def test_ordinary_words_are_no_secrets(spark):
    # made-up texts; both words also occur in sentences without a credential, the two passwords don't
    texts = ["the password is incorrect", "The token is meaningless here", "password is           qzvkwjxbhpt", "the password is incorrectqzvkwjxb",
             *[f"an incorrect and meaningless remark number {i}" for i in range(20)]]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect() if r.spans}
    assert found == {2: [(22, "guess", 33)], 3: [(16, "guess", 33)]}


def test_guess_cost_is_that_of_the_cheapest_division():
    ranks = {"boat": 3, "oat": 1, "tea": 40, "harbour": 900}
    dates, walks = {"2024": 200, "311299": 40_000}, ("qwe", "wer", "qwer", "321", "123", "1234")

    def part_cost(part, each):  # cheapest way to guess one part as a whole
        ways = [each * len(part)]
        if part in ranks:
            ways.append(log(ranks[part] + 1, 10))
        if part in dates:
            ways.append(log(dates[part], 10))
        if part in walks:
            ways.append(log(40 * len(part), 10))
        if len(part) > 2 and len(set(part)) == 1:
            ways.append(each + log(len(part), 10))
        return min(ways)

    for value in ("boatea", "boat2024", "xxxxoat", "qwertea", "harbour321", "zboatz", "tea311299"):
        each = log(26 * any(map(str.isalpha, value)) + 10 * any(map(str.isdigit, value)), 10)
        divisions = ([value[a:b] for a, b in itertools.pairwise((0, *cuts, len(value)))]
                     for n in range(len(value)) for cuts in itertools.combinations(range(1, len(value)), n))
        cheapest = min(sum(part_cost(part, each) for part in parts) + len(parts) - 1 for parts in divisions)
        assert guess_cost.guesses(value, lambda word: ranks.get(word, 0)) == pytest.approx(cheapest), value


def test_disguised_words_are_read(spark):
    # made-up insults, spaced out beside other words, with accents, and long
    plain = "what a stupid man you are an idiot and an imb\u00e9cile of the rindfleischetikettierungsgesetz "
    reader = toxicity.character_model(spark.createDataFrame([(1, plain * 50)], "doc_id long, text string"))
    for text, word in (("what a s t u p i d man", "stupid"), ("y o u i d i o t", "idiot"), ("an 1mb\u00e9c1le", "imb\u00e9cile"),
                       ("i m b \u00e9 c i l e", "imb\u00e9cile"), ("rindfle1schetikettierungsgesetz", "rindfleischetikettierungsgesetz")):
        assert word.encode() in reader.words(text.encode())


def test_rare_clear_signs_count_and_copies_of_one_story_do_not(spark):
    rng = random.Random(9)
    # made-up texts: one insult in most toxic ones, another in 12 of 812, a harmless word in 12 copies of a toxic story
    def text(*words):
        return " ".join([*rng.choices([f"plain{i}" for i in range(300)], k=40), *words])

    story = text("scoundrel", "moonstone")
    rows = [(text("scoundrel"), 1) for _ in range(800)] + [(text("blackguard"), 1) for _ in range(12)]
    rows += [(story + " " * i, 1) for i in range(12)] + [(text(), 0) for _ in range(1200)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, label int")
    signs = toxicity.learn_toxic_words(docs, docs.select("doc_id", "label"), toxicity.character_model(docs)).weights
    assert {word for word in (b"scoundrel", b"blackguard", b"moonstone") if any(word.startswith(s) for s in signs)} == {b"scoundrel", b"blackguard"}


def test_quality_and_toxicity_learn_from_labels(spark):
    rng = random.Random(4)
    plain = ["boat", "river", "quiet", "evening", "window", "garden", "letter", "morning"]
    rows, labels = [], []
    for i in range(400):
        words = rng.choices(plain, k=40)
        bad, rude = i % 4 == 0, i % 5 == 0
        if rude:
            words[7] = rng.choice(["scoundrel", "sc0undrel", "scoundrels"])  # made-up insults
        lines = [" ".join(words[at:at + 10]) for at in range(0, 40, 10)]
        rows.append((i, "\n".join(line.upper().replace(" ", "!! ") if bad else line for line in lines)))
        labels.append((i, int(not bad), int(rude)))
    docs = spark.createDataFrame([*rows, (None, None), (999, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    train = known.where("doc_id < 300")
    model = quality.learn_quality(docs, train.selectExpr("doc_id", "quality AS label"))
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, model).collect()}
    assert all((scores[i] >= 0.3) == bool(good) for i, good, _ in labels[300:]) and 0 <= scores[999] <= 1
    words = toxicity.learn_toxic_words(docs, train.selectExpr("doc_id", "toxic AS label"), toxicity.character_model(docs))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, words).collect()}
    assert all((scores[i] >= 0.3) == bool(rude) for i, _, rude in labels[300:]) and 0 <= scores[999] <= 1


def test_web_archive_records(spark):
    page = "<html lang=en><title>A &amp; B</title><script>x<y</script><body><p>One<p>Two <b>2</b><a href='/c'>c</a></body>"
    rows = [(1, "http://a.example/x", page, "HTTP/1.1 200 OK\r\nServer: s"), (2, None, None, None)]
    found = web_archive.derive_records(spark.createDataFrame(rows, "page_id long, url string, html string, headers string"), "2024-01-01T00:00:00Z")
    records = {(r.page_id, r.type): r for r in found.collect()}
    assert len(records) == 4
    for r in records.values():
        head, block = bytes(r.record).removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
        assert f"Content-Length: {len(block)}".encode() in head and web_archive.digest(block) == r.block_digest
        assert f"WARC-Refers-To: {r.refers_to}".encode() in head
    assert records[1, "conversion"].record.endswith(b"A & B\nOne\nTwo 2c\r\n\r\n")
    assert b"outlink: http://a.example/c" in records[1, "metadata"].record and b"http-header: Server: s" in records[1, "metadata"].record


def test_pages_of_unclosed_tags_take_linear_time():
    started = time.monotonic()
    for part in ("<a ", "<title>", "<html ", "<a href='"):
        page = part * (4_000_000 // len(part))
        assert web_archive.described(page, "http://a.example/") is not None and web_archive.plain_text(page) is not None
    assert time.monotonic() - started < 60


def test_line_labels_against_all_labelings():
    rng = np.random.default_rng(7)
    model = quality.LineModel(np.array([]), 0.8)
    scores = [rng.normal(0, 2, n) for n in (1, 4, 9, 2)]
    for own, found in zip(scores, model.good_lines(scores), strict=True):
        labelings = np.array(list(itertools.product((0, 1), repeat=len(own))))
        weight = np.exp(labelings @ own + 0.8 * (labelings[:, 1:] == labelings[:, :-1]).sum(axis=1))
        assert found == pytest.approx(weight @ labelings / weight.sum())


def test_quality_of_a_text_of_many_lines(monkeypatch):
    width = quality.line_features(b"")[0].shape[1]
    model = quality.LineModel(np.linspace(-1, 1, width), 0.5)
    text = "\n".join(f"line {i} of a LONG text" * (i % 5) for i in range(1000)).encode()
    whole = model.score([text, b"short"])
    monkeypatch.setattr(quality, "_LINES_AT_ONCE", 7)
    monkeypatch.setattr(quality, "_CELLS", 100)
    assert model.score([text, b"short"]) == pytest.approx(whole)


def test_empty_table(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, label int")
    results = [exact_dedup.exact_duplicates(none), simhash_dedup.near_duplicates(none), mixing.mix(none),
               packing.pack(none, queries.lower_case_tokenizer()), lexicon_fingerprint.compare_with_edited(none),
               language_model.score_documents(none), secret_scan.find_secrets(none),
               quality.quality_scores(none, quality.learn_quality(none, labels)),
               toxicity.toxicity_scores(none, toxicity.learn_toxic_words(none, labels, toxicity.character_model(none)))]
    assert [r.count() for r in results] == [0] * len(results)
