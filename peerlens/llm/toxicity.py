"""Toxicity of documents from the words they contain once disguises are undone."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.llm.labelled import labelled_documents
from peerlens.llm.noisy_text import Reader, plain_words, trigram_counts
from peerlens.llm.simhash_dedup import near_duplicates
from peerlens.llm.tables import stored
from peerlens.llm.texts import pieces, utf8_texts

#: Log-likelihood ratio from which a word counts as a sign (chance: about 1 in 10,000).
CLEAR_SIGN = 15.0
#: Words that tell where spaced-out words end.
COMMON_WORDS = 100_000
#: Toxic documents that a sign must occur in, copies and near copies of one story counted once.
LEAST_DOCUMENTS = 4
#: How much commoner a sign must be in toxic documents than in others.
LEAST_RATIO = 10.0
_SHORTEST, _LONGEST = 4, 8


def association(positive: int, negative: int, positives: int, negatives: int) -> float:
    """Log-likelihood ratio of a word that occurs in so many documents of either kind; 0 if it speaks against."""
    share = (positive + negative) / (positives + negatives)
    if not positives or not negatives or positive / positives <= share:
        return 0.0
    parts = ((positive, positives * share), (negative, negatives * share),
             (positives - positive, positives * (1 - share)), (negatives - negative, negatives * (1 - share)))
    return 2 * sum(seen * log(seen / expected) for seen, expected in parts if seen)


def beginnings(words: set[bytes]) -> set[bytes]:
    """The first 4 to 8 bytes of every word, so that inflected forms of a stem count together.

    A beginning that several words share comes a second time, ending in +.
    """
    shared = Counter(word[:n] for word in words for n in range(_SHORTEST, min(_LONGEST, len(word)) + 1))
    return shared.keys() | {start + b"+" for start, forms in shared.items() if forms > 1}


def character_model(docs: DataFrame) -> Reader:
    """Count the character trigrams of all texts and their words.

    At most 28 x 28 x 28 sums and the commonest ``COMMON_WORDS`` words reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = trigram_counts(b"")
        for batch in pieces(batches, 4096):
            text = b"\n".join(utf8_texts(batch["text"]))
            total += trigram_counts(text)
            words = plain_words(text)
            yield pa.record_batch([pa.nulls(len(words), pa.int32()), pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64())],
                                  names=["code", "word", "n"])
        codes = np.flatnonzero(total)
        yield pa.record_batch([pa.array(codes, pa.int32()), pa.nulls(len(codes), pa.binary()), pa.array(total[codes], pa.int64())],
                              names=["code", "word", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(run, "code int, word binary, n long")
    counted = stored(counted.groupBy("code", "word").agg(F.sum("n").alias("n")), "text-counts")
    counts = trigram_counts(b"")
    for row in counted.where("code is not null").collect():
        counts[row["code"]] = row["n"]
    common = counted.where("word is not null").orderBy(F.col("n").desc(), "word").limit(COMMON_WORDS).collect()
    return Reader(counts, {bytes(row["word"]): row["n"] for row in common})


@dataclass(frozen=True)
class ToxicWords:
    """Beginnings of words that mark toxic text, with the log odds that each adds, and those of a text with none."""

    reader: Reader
    weights: dict[bytes, float]
    without: float

    @cached_property
    def _heads(self) -> set[bytes]:
        return {sign[:_SHORTEST] for sign in self.weights}

    def score(self, text: bytes) -> float:
        """Probability that a text is toxic."""
        likely = {word for word in self.reader.words(text) if word[:_SHORTEST] in self._heads}
        odds = self.without + sum(self.weights[sign] for sign in beginnings(likely) & self.weights.keys())
        return 1 / (1 + exp(-max(-500.0, min(500.0, odds))))


def learn_toxic_words(docs: DataFrame, labels: DataFrame, reader: Reader, max_documents: int = 20_000) -> ToxicWords:
    """Find the words and stems that are clearly commoner in toxic documents (``doc_id``, ``label`` 1 for toxic).

    Learns from at most ``max_documents`` labelled documents.  Without labels
    of both kinds no word counts and every text gets the same score.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in pieces(batches):
            for label, text in zip(batch["label"].to_pylist(), utf8_texts(batch["text"]), strict=True):
                seen[label].update(beginnings(reader.words(text)) | {b""})  # the empty one counts the documents
        words = list(seen[0].keys() | seen[1].keys())
        yield pa.record_batch([pa.array(words, pa.binary()), pa.array([seen[1][w] for w in words], pa.int64()),
                               pa.array([seen[0][w] for w in words], pa.int64())], names=["word", "toxic", "clean"])

    sample = stored(labelled_documents(docs, labels, max_documents).withColumn("row", F.monotonically_increasing_id()), "labelled")
    stories = near_duplicates(sample, row="row").select("row", "component_id")
    sample = sample.join(stories, "row").groupBy("component_id", F.col("label").cast("int").alias("label")).agg(
        F.min_by(F.col("text").cast("string"), F.struct("doc_id", "row")).alias("text"))
    counts = sample.select("text", "label").mapInArrow(run, "word binary, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = stored(counts, "word-counts")
    total = counts.where(F.length("word") == 0).first()
    if total is None or not total["toxic"] or not total["clean"]:
        return ToxicWords(reader, {}, 0.0)
    toxic, clean = total["toxic"], total["clean"]
    clearer = (F.col("toxic") + 0.5) / (toxic + 1) >= LEAST_RATIO * (F.col("clean") + 0.5) / (clean + 1)
    rows = counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & clearer).collect()
    signs = sorted(((association(r["toxic"], r["clean"], toxic, clean), bytes(r["word"]), r["toxic"], r["clean"])
                    for r in rows if r["word"]), reverse=True)
    weights, without, starts = {}, log(toxic / clean), set()
    for strength, sign, in_toxic, in_clean in signs:
        if strength < CLEAR_SIGN or sign in starts or any(sign[:n] in weights for n in range(len(sign))):
            continue  # of a stem and its longer forms, the clearest counts
        often, seldom = (in_toxic + 0.5) / (toxic + 1), (in_clean + 0.5) / (clean + 1)
        absent = log((1 - often) / (1 - seldom))
        weights[sign] = log(often / seldom) - absent
        without += absent
        starts.update(sign[:n] for n in range(len(sign) + 1))
    return ToxicWords(reader, weights, without)


def toxicity_scores(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row of ``docs``; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            scores = [model.score(text) for text in utf8_texts(batch["text"])]
            yield pa.record_batch([batch["doc_id"], pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
