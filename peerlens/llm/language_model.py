"""Scoring documents with a stupid-backoff trigram model of the whole corpus.

A word that other texts have after the same two words scores the share of that
continuation; else 0.4 times its share after the one word before it, else 0.16
times its own share.  Each text is judged by all others: its own occurrences
are subtracted, as it would predict itself perfectly.

Texts are counted in blocks of a few megabytes, and most n-grams of a block
occur in no other.  So blocks first compare the first bits of their n-grams'
hashes, and only n-grams with company are counted over the whole corpus, in
tables partitioned by hash.  Their totals return to the blocks, which join
them to the n-grams of each text.  Nothing has to fit into one task but a
block or a range of hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.llm.arrays import packed, packed_ascending, unpacked, unpacked_ascending
from peerlens.llm.texts import collapse_blanks, lower_ascii, pieces, utf8_texts

BACKOFF = 0.4
_BLOCK_BYTES = 10 << 20
_BEFORE = 2  # start marks before the first word
_START = 0x9E3779B97F4A7C15  # stands for the hash of a start mark
_FIRST = (1, 1, 2)  # place from which n-grams of each length lie within one text


def _words_of(column: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Each text with single blanks and in lower case, and its number of words."""
    texts = [lower_ascii(collapse_blanks(text)).strip(b" ") for text in utf8_texts(column)]
    return pa.array(texts, pa.binary()), np.array([text.count(b" ") + 1 if text else 0 for text in texts], np.int64)


def _size(docs: DataFrame) -> tuple[int, int]:
    """Bytes and words of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts, n_words = _words_of(batch["text"])
            yield pa.record_batch([pa.array([int(texts.nbytes)]), pa.array([int(n_words.sum())])], names=["bytes", "words"])

    row = docs.select("text").mapInArrow(count, "bytes long, words long").agg(F.sum("bytes"), F.sum("words")).first()
    return row[0] or 0, row[1] or 0


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes; the order matters."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(30))


def _grams(texts: pa.Array, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For every word and start mark its text, its place in it, and the hashes of the 1, 2 and 3 words that end there."""
    lengths = np.where(n_words > 0, n_words + _BEFORE, 0)
    text = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    words = pc.split_pattern(texts.filter(pa.array(n_words > 0)), pattern=b" ").flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words.dictionary.to_pylist()], np.uint64)
    one = np.full(len(text), _START, np.uint64)
    if len(hashes):
        one[place >= _BEFORE] = hashes[words.indices.to_numpy()]
    two, three = np.zeros_like(one), np.zeros_like(one)
    two[1:] = _joined(one[:-1], one[1:])
    three[1:] = _joined(two[:-1], one[1:])
    return text, place, [one, two, three]


def _counted(place: np.ndarray, grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams that lie within one text, in order, and how often each occurs."""
    return np.unique(np.concatenate([gram[place >= least] for gram, least in zip(grams, _FIRST)]), return_counts=True)


class _Ranges:
    """How n-grams are dealt into ranges of their hashes, and how many first bits tell them apart well enough.

    With 5 bits more than it takes to number all n-grams, at most one in 32 has
    company by chance; that costs room but changes no count.
    """

    def __init__(self, corpus_words: int, grams_in_range: int = 4_000_000) -> None:
        grams = 3 * corpus_words + 1
        self.prefix_bits = min(64, ceil(log2(grams)) + 5)
        self.range_bits = max(0, ceil(log2(grams / grams_in_range)))

    def prefixes(self, grams: np.ndarray) -> np.ndarray:
        return grams >> np.uint64(64 - self.prefix_bits)

    def cut(self, ascending: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
        """Each range that has some of the numbers, of so many bits, and where they stand."""
        number = (ascending >> np.uint64(bits - self.range_bits)).astype(np.int64) if self.range_bits else np.zeros(len(ascending), np.int64)
        first = np.flatnonzero(np.diff(number, prepend=-1))
        yield from zip(number[first].tolist(), map(slice, first.tolist(), [*first[1:].tolist(), len(number)]))

    def with_company(self, grams: np.ndarray, marks: pa.Table) -> np.ndarray:
        """Places of the n-grams whose first bits are marked as those of another block, too."""
        prefixes = self.prefixes(grams)  # ascending, as the n-grams are
        first = np.diff(prefixes, prepend=~prefixes[:1]) != 0
        prefixes, place = prefixes[first], np.cumsum(first) - 1
        marked, of_range = np.zeros(len(prefixes), bool), dict(zip(marks["range"].to_pylist(), marks["marks"].to_pylist()))
        for number, at in self.cut(prefixes, self.prefix_bits):
            if number in of_range:
                marked[at] = np.unpackbits(unpacked(of_range[number]).astype(np.uint8), count=at.stop - at.start)
        return np.flatnonzero(marked[place])


def _block_prefixes(texts: pa.Table, ranges: _Ranges) -> np.ndarray:
    _, place, grams = _grams(*_words_of(texts["text"]))
    found = ranges.prefixes(np.concatenate([gram[place >= least] for gram, least in zip(grams, _FIRST)]))
    found.sort()
    return found[np.diff(found, prepend=~found[:1]) != 0]


def _block_grams(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    _, place, grams = _grams(*_words_of(texts["text"]))
    return _counted(place, grams)


def _rows(schema: str, rows: list[tuple]) -> pa.Table:
    """A table of rows; ``schema`` as Spark writes it."""
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.table({name: pa.array(values, kinds[kind]) for (name, kind), values in zip(fields, columns)})


_PREFIXES = "range long, block long, prefixes binary"
_MARKS = "to long, range long, marks binary"
_COUNTS = "range long, block long, marks binary, grams binary, counts binary"
_TOTALS = "to long, range long, marks binary, totals binary"


def _totals(blocks: DataFrame, ranges: _Ranges) -> DataFrame:
    """For each block and range of hashes the n-grams that other blocks have, too, and their counts in the corpus."""
    def prefixes(texts: pa.Table) -> pa.Table:
        block, found = texts["block"][0].as_py(), _block_prefixes(texts, ranges)
        return _rows(_PREFIXES, [(number, block, packed_ascending(found[at])) for number, at in ranges.cut(found, ranges.prefix_bits)])

    def company(sent: pa.Table) -> pa.Table:
        parts = [unpacked_ascending(data) for data in sent["prefixes"].to_pylist()]
        whole = np.concatenate(parts)
        order = np.argsort(whole)
        same = np.diff(whole[order]) == 0
        marked = np.zeros(len(whole), bool)
        marked[order[1:][same]] = marked[order[:-1][same]] = True
        marks = np.split(marked, np.cumsum([len(part) for part in parts])[:-1])
        return _rows(_MARKS, [(block, number, packed(np.packbits(own))) for block, number, own in zip(sent["block"].to_pylist(), sent["range"].to_pylist(), marks) if own.any()])

    def counts(texts: pa.Table, marks: pa.Table) -> pa.Table:
        if not marks.num_rows:
            return _rows(_COUNTS, [])
        grams, n = _block_grams(texts)
        at = ranges.with_company(grams, marks)
        grams, n, of_range = grams[at], n[at], dict(zip(marks["range"].to_pylist(), marks["marks"].to_pylist()))
        return _rows(_COUNTS, [(number, texts["block"][0].as_py(), of_range[number], packed_ascending(grams[own]), packed(n[own])) for number, own in ranges.cut(grams, 64)])

    def totals(sent: pa.Table) -> pa.Table:
        grams = [unpacked_ascending(data) for data in sent["grams"].to_pylist()]
        _, place = np.unique(np.concatenate(grams), return_inverse=True)
        total = np.zeros(place.max() + 1, np.uint64)
        np.add.at(total, place, np.concatenate([unpacked(data) for data in sent["counts"].to_pylist()]))
        own = np.split(total[place], np.cumsum([len(part) for part in grams])[:-1])
        return _rows(_TOTALS, list(zip(*(sent[name].to_pylist() for name in ("block", "range", "marks")), map(packed, own))))

    marks = blocks.groupBy("block").applyInArrow(prefixes, _PREFIXES).groupBy("range").applyInArrow(company, _MARKS)
    sent = blocks.groupBy("block").cogroup(marks.groupBy("to")).applyInArrow(counts, _COUNTS)
    return sent.groupBy("range").applyInArrow(totals, _TOTALS)


def _scores(texts: pa.Array, n_words: np.ndarray, ranges: _Ranges, totals: pa.Table, corpus_words: int) -> np.ndarray:
    """The summed logarithms of each text's words; ``totals`` has the counts of n-grams that other blocks have, too."""
    text, place, grams = _grams(texts, n_words)
    known, total = _counted(place, grams)
    if totals.num_rows:
        totals = totals.sort_by("range")
        total[ranges.with_company(known, totals)] = np.concatenate([unpacked(data) for data in totals["totals"].to_pylist()]).astype(np.int64)

    # n-grams that occur once in the corpus occur nowhere else; the others are few
    often = np.flatnonzero(total > 1)
    known, total = known[often], total[often]

    def elsewhere(gram: np.ndarray, least: int) -> np.ndarray:
        counts, at = np.zeros(len(gram), np.int64), np.flatnonzero(place >= least)
        at = at[np.argsort(gram[at], kind="stable")]  # equal n-grams of one text stand together
        number = np.searchsorted(known, gram[at])
        found = np.flatnonzero(number < len(known))
        found = found[known[number[found]] == gram[at[found]]]
        at, number = at[found], number[found]
        first = np.flatnonzero((np.diff(number, prepend=-1) != 0) | (np.diff(text[at], prepend=-1) != 0))
        own = np.diff(first, append=len(at))
        counts[at] = total[number] - np.repeat(own, own)
        return counts

    one, two, three = map(elsewhere, grams, _FIRST)
    at = np.flatnonzero(place >= _BEFORE)
    others = np.maximum(1, corpus_words - n_words)[text[at]]
    share = BACKOFF**2 * np.maximum(1, one[at]) / others  # a word of this text only counts once
    after_one, after_two = two[at] > 0, three[at] > 0
    share[after_one] = BACKOFF * two[at][after_one] / np.maximum(1, one[at - 1][after_one])
    share[after_two] = three[at][after_two] / two[at - 1][after_two]
    return np.bincount(text[at], np.log(share), len(n_words))


def score_documents(docs: DataFrame, block_bytes: int = _BLOCK_BYTES) -> DataFrame:
    """How well the rest of the corpus predicts each document's words.

    Every word, pair and triple of the corpus counts, however rare.  A word
    that no other text has scores as if one had it once.  ``block_bytes`` is
    the size of the blocks that texts are counted in; it doesn't change scores.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored.  Rows
    that share an id are one document, so are those without one; each row is
    still judged by all others.  Returns for each document ``doc_id``,
    ``n_words`` and ``score``, the mean natural logarithm over its words; null
    without words.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size, corpus_words = _size(docs)
    ranges = _Ranges(corpus_words)
    # all steps below read the same exchange of the texts
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(ceil((size + 1) / block_bytes))))

    def score(texts: pa.Table, totals: pa.Table) -> pa.Table:
        words, n_words = _words_of(texts["text"])
        values = _scores(words, n_words, ranges, totals, corpus_words)
        return pa.table({"doc_id": texts["doc_id"], "n_words": pa.array(n_words), "value": pa.array(values, pa.float64())})

    scored = blocks.groupBy("block").cogroup(_totals(blocks, ranges).groupBy("to")).applyInArrow(score, "doc_id long, n_words long, value double")
    return scored.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("value").alias("value")).select(
        "doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("value") / F.col("n_words")).alias("score"))
