"""Secrets in texts: fixed shapes, and values in credential contexts that are hard to guess.

Guesses use the words of the texts themselves, the commonest first.  Most
values are settled without them: too easy even if no word were known, or hard
even if every run of letters were the commonest word.  Only for the others are
their parts looked up among all words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlens.functions.skew import join_in_slices
from peerlens.llm.guess_cost import WORD_LENGTHS, common_rank, guesses, word_parts
from peerlens.llm.tables import stored
from peerlens.llm.texts import pieces

_NAMED = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Further names that announce a credential, and users in addresses.
_CONTEXT = re.compile(
    r"""(?i:pwd|pass(?:phrase|code|word|wd)?|secret|token|credentials?|(?:api|access|private|auth|secret)[_-]?key)"""
    r"""["']?[ \t]*+(?:[:=]|=>|\bis\b)[ \t]*+["']?([^\s"'<>]{6,})|://[^\s:/@]+:([^\s:/@]{6,})@""", re.ASCII)
#: Powers of ten of guesses from which a value counts as a real secret.
HARD_TO_GUESS = 12.0
KINDS = ("assign", "access", "hex", "guess")
_WORD = re.compile(r"[^\W\d_]{%d,}" % WORD_LENGTHS[0])
#: Different words that a task counts before it passes them on.
_WORDS_AT_ONCE = 200_000

Span = tuple[int, int, int]


def base_spans(text: str) -> list[Span]:
    """Start, number of the kind and end of the secrets of fixed shape, in order."""
    found = [(m.start(), 0, m.end()) for m in _NAMED.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def credential_values(text: str) -> list[tuple[int, str]]:
    """Start and value of everything that stands in a credential context."""
    found = ((match.start(match.lastindex), match[match.lastindex].rstrip(".,;:!?)]}")) for match in _CONTEXT.finditer(text))
    return [(start, value) for start, value in found if len(value) >= 6]


def settled(value: str, least: float) -> bool | None:
    """Whether a value is hard to guess with any dictionary; None if that depends on the dictionary."""
    if guesses(value) < least:
        return False
    return True if guesses(value, lambda part: int(part.isalpha())) >= least else None


def other_words(text: str, values: list[tuple[int, str]]) -> set[str]:
    """The distinct words of a text outside the given values, which would else explain themselves."""
    parts, after = [], 0
    for start, value in values:
        parts.append(text[after:start])
        after = start + len(value)
    return set(_WORD.findall(" ".join([*parts, text[after:]]).lower()))


def _scanned(docs: DataFrame, least: float) -> DataFrame:
    """A row for each document with its ``spans`` and ``doubtful`` values, and rows that count documents by ``word``."""
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    doubt = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])
    schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("spans", pa.list_(span)), ("doubtful", pa.list_(doubt)),
                        ("word", pa.string()), ("n", pa.int64())])

    def counted(words: Counter) -> pa.RecordBatch:
        kept = [(word, n) for word, n in words.items() if len(word) <= WORD_LENGTHS[1]]
        return pa.RecordBatch.from_pylist([{"word": word, "n": n} for word, n in kept], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in pieces(batches):
            rows = []
            for doc_id, row, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                text = text or ""
                values = credential_values(text)
                hard = [(start, value, settled(value, least)) for start, value in values]
                spans = sorted(base_spans(text) + [(start, 3, start + len(value)) for start, value, sure in hard if sure])
                rows.append({"doc_id": doc_id, "row": row, "spans": [dict(zip(("start", "kind", "end"), s)) for s in spans],
                             "doubtful": [{"start": start, "end": start + len(value), "value": value}
                                          for start, value, sure in hard if sure is None]})
                words.update(other_words(text, values))
            yield pa.RecordBatch.from_pylist(rows, schema)
            if len(words) > _WORDS_AT_ONCE:
                yield counted(words)
                words.clear()
        yield counted(words)

    source = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), F.col("text").cast("string"))
    return source.mapInArrow(run, "doc_id long, row long, spans array<struct<start: int, kind: int, end: int>>, "
                                  "doubtful array<struct<start: int, end: int, value: string>>, word string, n long")


def word_ranks(counts: DataFrame) -> DataFrame:
    """``word`` and ``rank``, about how many words are as common or commoner, from partial counts ``n`` by ``word``.

    Words are put into at most 512 classes by the logarithm of their counts.
    """
    words = stored(counts.groupBy("word").agg(F.floor(F.log2(F.sum("n")) * 8).cast("int").alias("class")), "word-classes")
    commoner = Window.orderBy(F.col("class").desc())
    classes = words.groupBy("class").agg(F.count("*").alias("size")).select("class", F.sum("size").over(commoner).alias("rank"))
    return words.join(F.broadcast(classes), "class").select("word", "rank")


def hard_among(values: DataFrame, ranks: DataFrame, least: float) -> DataFrame:
    """The rows of ``values`` (distinct, column ``value``) that are hard to guess with the words in ``ranks``."""
    @F.arrow_udf("array<string>")
    def parts(column: pa.Array) -> pa.Array:
        return pa.array([sorted(word_parts(value)) for value in column.to_pylist()], pa.list_(pa.string()))

    @F.arrow_udf("boolean")
    def hard(column: pa.Array, known: pa.Array) -> pa.Array:
        found = []
        for value, words in zip(column.to_pylist(), known.to_pylist(), strict=True):
            own = {word["word"]: word["rank"] for word in words or []}
            found.append(guesses(value, lambda part: common_rank(part) or own.get(part, 0)) >= least)
        return pa.array(found, pa.bool_())

    looked_up = join_in_slices(values.select("value", F.explode(parts("value")).alias("word")), ranks, "word", "value")
    known = looked_up.groupBy("value").agg(F.collect_list(F.struct("word", "rank")).alias("known"))
    return values.join(known, "value", "left").where(hard("value", "known")).select("value")


def find_secrets(docs: DataFrame, least: float = HARD_TO_GUESS) -> DataFrame:
    """The secrets of every row of ``docs`` (``doc_id``, ``text``; null counts as empty).

    Returns ``doc_id`` and ``spans``, an array of ``start``, ``kind`` and
    ``end`` in characters, end exclusive, by start and then kind.  Kinds are
    ``assign`` (a named value), ``access`` (an access key id), ``hex`` (a long
    hexadecimal number) and ``guess`` (a value in a credential context whose
    cheapest guess takes 10 to the power ``least`` tries or more); the last may
    lie inside one of the others.  Words that occur in ``docs`` outside such
    contexts are tried first, the commonest before the rarer.  Repeated rows
    have a result each.
    """
    scanned = stored(_scanned(docs, least), "scanned")
    found = scanned.where("word is null")
    doubtful = found.select("row", F.inline("doubtful"))
    hard = hard_among(doubtful.select("value").distinct(), word_ranks(scanned.where("word is not null")), least)
    more = join_in_slices(doubtful, hard, "value", "row").groupBy("row").agg(
        F.collect_list(F.struct("start", F.lit(KINDS.index("guess")).alias("kind"), "end")).alias("more"))
    kinds = F.array(*map(F.lit, KINDS))
    spans = F.array_sort(F.concat("spans", F.coalesce("more", F.array().cast(found.schema["spans"].dataType))))
    return found.join(more, "row", "left").select("doc_id", F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.element_at(kinds, s["kind"] + 1).alias("kind"), s["end"].alias("end"))
    ).alias("spans"))
