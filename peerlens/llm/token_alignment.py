"""Aligning the tokens of two tokenizers over a whole corpus.

Two tokenizers cut the same bytes at different places.  Where both cut, a
group of tokens of one stands for a group of the other.  How many documents
link two tokens tells which token of one vocabulary stands for one of the
other, e.g. to carry embeddings over to a new tokenizer.

Equal texts meet by a shuffle of whole texts, and each distinct text is
tokenised once, with the number of its copies as its weight.  Texts are
handled in blocks of a few megabytes.  A block exchanges one row per distinct
pair of tokens for that pair's count in the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.llm.arrays import packed, unpacked
from peerlens.llm.tables import stored
from peerlens.llm.texts import pieces

#: Characters of text that are aligned at once.
SEGMENT_CHARS = 3 << 20

# Neither kind of tokenizer joins a space to the character before it, unless that is white space too.
_CUT = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
_MEASURES = ("n_a", "n_b", "n_groups", "n_links")
_TEXT = pa.struct([("key", pa.string()), *((name, pa.int64()) for name in _MEASURES), ("groups_sha256", pa.string())])


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(0x100 + i): byte for i, byte in enumerate(hidden)}


class _Vocabulary:
    """The bytes that each token id stands for."""

    def __init__(self, spelled: list[bytes]) -> None:
        self.spelled = spelled
        self.length = np.array([len(token) for token in spelled], np.int64)


class Tokenizers:
    """A byte-level tokenizer (a) and a piece tokenizer that puts a space before its input (b)."""

    def __init__(self, byte_level: str, piece_model: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_level)
        self._a.encode_special_tokens = True
        byte = _byte_of_character()
        size = self._a.get_vocab_size()
        names = [self._a.id_to_token(i) or "" for i in range(size)]
        self.a = _Vocabulary([bytes(byte.get(c, 0) for c in name) for name in names])
        self._b = SentencePieceProcessor(model_file=piece_model)
        names = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self.b = _Vocabulary([bytes([int(name[3:5], 16)]) if self._b.is_byte(i) else name.replace("▁", " ").encode()
                              for i, name in enumerate(names)])

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of texts that begin with a space, by either tokenizer."""
        first = [found.ids for found in self._a.encode_batch_fast(texts, add_special_tokens=False)]
        return first, self._b.encode([text[1:] for text in texts], num_threads=1)


@lru_cache(maxsize=1)
def _tokenizers(byte_level: str, piece_model: str) -> Tokenizers:
    return Tokenizers(byte_level, piece_model)


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter((i for own in ids for i in own), np.int64, int(counts.sum())), counts


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its count."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, each with the sum of its values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)) if len(keys) else order
    return keys[first], np.add.reduceat(values[order], first) if len(keys) else values


class _Words:
    """Distinct words with their preceding blanks, tokenised and aligned."""

    def __init__(self, words: list[str], use: Tokenizers) -> None:
        raw = [word.encode() for word in words]
        ids_a, ids_b = use.encode(words)
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        self.spelled = np.ones(len(words), bool)
        whole = b"".join(raw)
        if any(b"".join(map(v.spelled.__getitem__, (i for own in ids for i in own))) != whole for v, ids in ((use.a, ids_a), (use.b, ids_b))):
            for i, word in enumerate(raw):
                if any(b"".join(map(v.spelled.__getitem__, ids[i])) != word for v, ids in ((use.a, ids_a), (use.b, ids_b))):
                    self.spelled[i], size[i], ids_a[i], ids_b[i] = False, 0, [], []
        (a, n_a), (b, n_b) = _flat(ids_a), _flat(ids_b)
        ends_a, ends_b = np.cumsum(use.a.length[a]), np.cumsum(use.b.length[b])
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        n_groups = np.diff(np.searchsorted(both, np.cumsum(size), "right"), prepend=0)
        self.groups = self._written(a, group_a, b, group_b, n_groups)
        # a group links each of its distinct ids of a with each of b
        (key_a, times_a), (key_b, times_b) = (_summed(group << 32 | i, np.ones_like(i)) for group, i in ((group_a, a), (group_b, b)))
        partners = np.bincount(key_b >> 32, minlength=len(both))
        repeats = partners[key_a >> 32]
        at = _runs((np.cumsum(partners) - partners)[key_a >> 32], repeats)
        self.pair = np.repeat(key_a << 32, repeats) | key_b[at] & 0xFFFFFFFF
        self.times = np.repeat(times_a, repeats) * times_b[at]
        word = np.repeat(np.arange(len(words)), n_groups)[np.repeat(key_a >> 32, repeats)]
        self.links = np.bincount(word, minlength=len(words))
        n_links = np.bincount(word, self.times, len(words)).astype(np.int64)
        self.measures = np.stack([n_a, n_b, n_groups, n_links])

    @staticmethod
    def _written(a: np.ndarray, group_a: np.ndarray, b: np.ndarray, group_b: np.ndarray, n_groups: np.ndarray) -> list[str]:
        count = int(n_groups.sum())
        a, b = list(map(str, a.tolist())), list(map(str, b.tolist()))
        cuts_a, cuts_b = (np.searchsorted(group, np.arange(count + 1)).tolist() for group in (group_a, group_b))
        groups = [f"{','.join(a[i:j])}|{','.join(b[k:m])}" for i, j, k, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])]
        ends = np.cumsum(n_groups).tolist()
        return [";".join(groups[i:j]) for i, j in zip([0, *ends], ends)]


def _segments(texts: list[str]) -> Iterator[tuple[list[int], list[list[str]]]]:
    """The texts' numbers and words, a bounded number of characters at a time; a long text comes in several parts."""
    numbers, words, size = [], [], 0
    for number, text in enumerate(texts):
        text, start = " " + text, 0
        while start < len(text):
            cut = _CUT.search(text, start + SEGMENT_CHARS) if len(text) - start > SEGMENT_CHARS else None
            end = cut.start() if cut else len(text)
            numbers.append(number)
            words.append(_CUT.split(text[start:end]))
            size, start = size + end - start, end
            if size >= SEGMENT_CHARS:
                yield numbers, words
                numbers, words, size = [], [], 0
    if numbers:
        yield numbers, words


class AlignedBlock:
    """Texts with their measures, and which token pairs each of them links how often."""

    def __init__(self, texts: list[str], use: Tokenizers) -> None:
        self.measures = np.zeros((len(_MEASURES), len(texts)), np.int64)
        spelled, digests, written = np.ones(len(texts), bool), [sha256() for _ in texts], [False] * len(texts)
        found = []
        for numbers, parts in _segments(texts):
            known: dict[str, int] = {}
            words = np.array([known.setdefault(word, len(known)) for part in parts for word in part])
            text = np.repeat(numbers, [len(part) for part in parts])
            aligned = _Words(list(known), use)
            spelled[text[~aligned.spelled[words]]] = False
            for number, part in zip(numbers, parts):
                digests[number].update(((";" if written[number] else "") + ";".join(aligned.groups[known[word]] for word in part)).encode())
                written[number] = True
            key, times = _summed(text << 32 | words, np.ones_like(words))
            text, words = key >> 32, key & 0xFFFFFFFF
            for row, measure in zip(self.measures, aligned.measures):
                np.add.at(row, text, measure[words] * times)
            counts = aligned.links[words]
            at = _runs((np.cumsum(aligned.links) - aligned.links)[words], counts)
            pairs, place = np.unique(aligned.pair, return_inverse=True)
            key, times = _summed(np.repeat(text << 32, counts) | place[at], aligned.times[at] * np.repeat(times, counts))
            found.append((key >> 32, pairs[key & 0xFFFFFFFF], times))
        text, pair, times = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        within = spelled[text]
        self.pairs, place = np.unique(pair[within], return_inverse=True)
        key, self.times = _summed(text[within] << 32 | place, times[within])
        self.text, self.place = key >> 32, key & 0xFFFFFFFF
        self.measures[:, ~spelled] = 0
        self.groups_sha256 = [digest.hexdigest() if good else "" for digest, good in zip(digests, spelled)]

    def documents(self, copies: np.ndarray) -> np.ndarray:
        """How many documents link each pair, if every text stands for so many copies."""
        counts = np.zeros(len(self.pairs), np.int64)
        np.add.at(counts, self.place, copies[self.text])
        return counts


def _blocks(texts: DataFrame, byte_level: str, piece_model: str) -> DataFrame:
    """One row per block: its texts, the pairs that they link, and which text links which of them how often."""
    def row(number: int, keys: list[str], copies: list[int], texts: list[str]) -> pa.RecordBatch:
        block = AlignedBlock(texts, _tokenizers(byte_level, piece_model))
        columns = [pa.array(keys), *map(pa.array, block.measures), pa.array(block.groups_sha256)]
        rows = pa.StructArray.from_arrays(columns, fields=list(_TEXT))
        counts = block.documents(np.array(copies, np.int64))
        steps = np.diff(block.place, prepend=0)
        first = np.flatnonzero(np.diff(block.text, prepend=-1))
        steps[first] = block.place[first]
        links = [packed(np.bincount(block.text, minlength=len(texts))), packed(steps), packed(block.times)]
        lists = [pa.ListArray.from_arrays([0, len(values)], values) for values in (rows, pa.array(block.pairs), pa.array(counts))]
        return pa.record_batch([pa.array([number]), *lists, *(pa.array([x]) for x in links)],
                               names=["block", "texts", "pairs", "documents", "n_pairs", "steps", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, held = TaskContext.get().partitionId() << 32, 0, ([], [], [])
        for batch in pieces(batches, 64):
            for column, values in zip(held, (batch["key"], batch["copies"], batch["text"])):
                column.extend(values.to_pylist())
            size += batch["text"].nbytes
            if size >= SEGMENT_CHARS:
                yield row(number, *held)
                number, size, held = number + 1, 0, ([], [], [])
        if held[0]:
            yield row(number, *held)

    text = "struct<key string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string>"
    return texts.select("key", "copies", "text").mapInArrow(
        run, f"block long, texts array<{text}>, pairs array<long>, documents array<long>, n_pairs binary, steps binary, times binary")


def _judged(block: pa.Table, counts: pa.Table) -> pa.Table:
    """The block's texts, with what the corpus-wide counts of their links add up to."""
    order = np.argsort(counts["pair"].to_numpy())
    total, best = (counts[name].to_numpy().astype(np.int64)[order] for name in ("total", "best"))
    n_pairs, steps, times = (unpacked(block[name][0].as_py()).astype(np.int64) for name in ("n_pairs", "steps", "times"))
    ends = np.cumsum(n_pairs)
    before = np.concatenate([[0], np.cumsum(steps)])
    place = before[1:] - np.repeat(before[ends - n_pairs], n_pairs)
    texts = block["texts"].combine_chunks().flatten()
    columns = dict(zip(_TEXT.names, texts.flatten()))
    for name, values in (("n_best", best), ("count_sum", total)):
        running = np.concatenate([[0], np.cumsum(values[place] * times)])
        columns[name] = pa.array(running[ends] - running[ends - n_pairs])
    return pa.table(columns)


def align_documents(docs: DataFrame, byte_level: str, piece_model: str) -> DataFrame:
    """How two tokenizers cut each document, and how usual its token pairs are in the corpus.

    ``byte_level`` is the path of a byte-level tokenizer (a), ``piece_model``
    that of a piece tokenizer with byte fallback (b) which puts a space before
    its input; a gets the same space.  ``docs`` needs ``doc_id`` and ``text``;
    further columns are ignored.  Returns for each row of ``docs``:

    * ``n_a``, ``n_b``: tokens; ``n_groups``: stretches between places where both cut;
    * ``n_links``: pairs of tokens of a and b in the same group;
    * ``n_best``: links whose pair no other pair with the same token of a beats in documents; ``count_sum``: the documents
      that hold each link's pair, added up over the links;
    * ``groups_sha256``: the digest of all groups, written ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, or that a tokenizer doesn't give back as
    they are, have no tokens: 0 everywhere and an empty digest.  Rows with
    equal texts have equal results and each counts as a document, whatever
    their ids.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    key = F.sha2("text", 256).alias("key")
    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies")).select(key, "copies", "text")
    blocks = stored(_blocks(texts, byte_level, piece_model), "aligned-texts")
    pairs = blocks.select("block", F.inline(F.arrays_zip("pairs", "documents"))).withColumnRenamed("pairs", "pair")
    counts = pairs.groupBy("pair").agg(F.sum("documents").alias("total")).withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("total").alias("highest"))
    counts = counts.join(highest, "a").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    returned = pairs.select(F.col("block").alias("to"), "pair").join(counts, "pair")
    schema = "key string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    measures = blocks.select("block", "texts", "n_pairs", "steps", "times").groupBy("block").cogroup(
        returned.groupBy("to")).applyInArrow(_judged, schema)
    numbers = [F.coalesce(name, F.lit(0)).alias(name) for name in (*_MEASURES, "n_best", "count_sum")]
    return docs.select("doc_id", key).join(measures, "key", "left").select(
        F.col("doc_id").cast("long"), *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
