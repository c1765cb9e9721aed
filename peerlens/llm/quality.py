"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What speaks for either is the line itself, the
lines around it and the label of its neighbours.  A document's quality is the
probability of a good line, averaged over its characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.llm.labelled import labelled_documents
from peerlens.llm.texts import pieces, utf8_texts

#: Lines that are learned from together; longer documents give several chains.
_CHAIN_LINES = 64
#: Lines whose features are held at a time, and lines of all documents that are labelled together.
_LINES_AT_ONCE = 1 << 16
_CELLS = 1 << 20
_CLASSES = 8


def _byte_classes() -> np.ndarray:
    """0 other, 1 lower-case, 2 upper-case, 3 part of a non-ASCII letter, 4 digit, 5 blank, 6 sentence mark, 7 symbol."""
    table = np.zeros(256, np.int64)
    for number, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", bytes(range(128, 256)),
                                      b"0123456789", b" \t\r\x0b\x0c", b".,;:?'\"-()", b"!#$%&*+/<=>@[\\]^_`{|}~"), start=1):
        table[list(members)] = number
    return table


_CLASS = _byte_classes()


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line of a text, and the lines' lengths in bytes plus one."""
    lines = text.split(b"\n")
    lengths = np.array([len(line) + 1 for line in lines])
    codes = _CLASS[np.frombuffer(text + b"\n", np.uint8)]
    own = np.repeat(np.arange(len(lines)) * _CLASSES, lengths)
    counts = np.bincount(own + codes, minlength=len(lines) * _CLASSES).reshape(-1, _CLASSES)
    _, lower, upper, foreign, digit, blank, mark, symbol = counts.T
    letters = lower + upper + foreign
    shown = np.maximum(1, letters + digit + mark + symbol)
    words = [line.split() for line in lines]
    n_words = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    own_features = np.column_stack([
        upper / np.maximum(1, letters), digit / shown, mark / shown, symbol / shown,
        np.minimum(2, shown / np.maximum(1, n_words) / 10), 1 - distinct / np.maximum(1, n_words),
        np.log1p(n_words) / 5, n_words == 0])
    around = np.vstack([np.zeros((1, own_features.shape[1])), own_features, np.zeros((1, own_features.shape[1]))])
    return np.hstack([own_features, around[:-2], around[2:], np.ones((len(lines), 1))]), lengths


def _message(odds: np.ndarray, stay: float) -> np.ndarray:
    """Log odds that a neighbour with these log odds passes on."""
    return np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)


def _passes(scores: np.ndarray, lengths: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds; ``scores`` has a chain in each column, ``lengths`` their lines."""
    forward, backward = scores.copy(), np.zeros_like(scores)
    for at in range(1, len(scores)):
        forward[at] += _message(forward[at - 1], stay)
    for at in range(len(scores) - 1, 0, -1):
        backward[at - 1] = np.where(at < lengths, _message(scores[at] + backward[at], stay), 0)
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass(frozen=True)
class LineModel:
    """Weights of the line features for a good line, and of equal labels of neighbours."""

    weights: np.ndarray
    stay: float

    def line_scores(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Log odds that each line is good, seen without the labels of others, and the lines' lengths in bytes plus one."""
        lines = text.split(b"\n")
        scores = []
        for start in range(0, len(lines), _LINES_AT_ONCE):
            before = min(1, start)  # neighbours on both sides give features too
            features, _ = line_features(b"\n".join(lines[start - before:start + _LINES_AT_ONCE + 1]))
            scores.append((features @ self.weights)[before:before + _LINES_AT_ONCE])
        return np.concatenate(scores), np.array([len(line) + 1 for line in lines])

    def good_lines(self, scores: list[np.ndarray]) -> list[np.ndarray]:
        """For each document, the probability that each of its lines is good.

        Documents of similar length are worked on together, very long ones alone.
        """
        good: list[np.ndarray] = [np.empty(0)] * len(scores)
        by_length = sorted(range(len(scores)), key=lambda i: len(scores[i]))
        while by_length:
            size = 1
            while size < len(by_length) and (size + 1) * len(scores[by_length[size]]) <= _CELLS:
                size += 1
            group, by_length = by_length[:size], by_length[size:]
            lengths = np.array([len(scores[i]) for i in group])
            table = np.zeros((lengths.max(), size))
            for column, i in enumerate(group):
                table[:lengths[column], column] = scores[i]
            forward, backward = _passes(table, lengths, self.stay)
            for column, i in enumerate(group):
                good[i] = _sigmoid(forward[:lengths[column], column] + backward[:lengths[column], column])
        return good

    def score(self, texts: list[bytes]) -> list[float]:
        """The share of good lines of each text, weighted by their lengths."""
        scores, lengths = zip(*map(self.line_scores, texts), strict=True) if texts else ((), ())
        return [float(np.average(own, weights=n)) for own, n in zip(self.good_lines(list(scores)), lengths, strict=True)]


def fit_line_model(chains: list[tuple[np.ndarray, int]], steps: int = 150, penalty: float = 1e-3) -> LineModel:
    """Maximum likelihood by gradient steps; every line of a chain has the chain's label.

    Both labels weigh the same in total.  Without chains all lines get even odds.
    """
    width = line_features(b"")[0].shape[1]
    if not chains:
        return LineModel(np.zeros(width), 0.0)
    chains = sorted(chains, key=lambda chain: len(chain[0]))
    lengths = np.array([len(features) for features, _ in chains])
    labels = np.array([label for _, label in chains], float)
    inside = np.arange(lengths.max())[:, None] < lengths
    x = np.zeros((*inside.shape, width))
    for column, (features, _) in enumerate(chains):
        x[:len(features), column] = features
    share = np.where(labels == 1, labels.mean(), 1 - labels.mean()) * 2 * lengths * len(chains)
    weight = inside / np.maximum(share, 1e-9)
    theta, first, second = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        scores, stay = x @ theta[:-1], theta[-1]
        forward, backward = _passes(scores, lengths, stay)
        error = (labels - _sigmoid(forward + backward)) * weight
        before, after = forward[:-1], (scores + backward)[1:]
        same = np.logaddexp(before + after, 0) + stay
        stays = _sigmoid(same - np.logaddexp(before, after))
        gradient = np.append(np.tensordot(error, x, 2), ((1 - stays) * weight[1:]).sum()) - penalty * theta
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        theta += 0.3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:-1], float(theta[-1]))


def learn_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_chains: int = 8000) -> LineModel:
    """Fit the line model on labelled documents (``doc_id``, ``label`` 1 for good).

    At most ``max_documents`` of them and ``max_chains`` chains of up to 64
    lines are used; labels beyond that would hardly move the 26 weights.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = []
            for label, text in zip(batch["label"].to_pylist(), utf8_texts(batch["text"]), strict=True):
                features, _ = line_features(text)
                rows += [(label, features[at:at + _CHAIN_LINES].astype("<f4").tobytes())
                         for at in range(0, len(features), _CHAIN_LINES)]
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())],
                                  names=["label", "features"])

    sample = labelled_documents(docs, labels, max_documents).select(F.col("text").cast("string"), F.col("label").cast("int"))
    rows = sample.mapInArrow(run, "label int, features binary").orderBy(F.xxhash64("features"), "label").limit(max_chains)
    width = line_features(b"")[0].shape[1]
    return fit_line_model([(np.frombuffer(row["features"], "<f4").reshape(-1, width).astype(float), row["label"])
                           for row in rows.collect()])


def quality_of(text: Column, model: LineModel) -> Column:
    """The quality of a text (0 to 1, higher is better); each line counts by its length.

    A null or empty text is one empty line.
    """
    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([score for start in range(0, len(texts), 128)
                            for score in model.score(utf8_texts(texts.slice(start, 128)))], pa.float64())

    return scores(text.cast("string"))


def quality_scores(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score`` (see ``quality_of``) of every row of ``docs``; repeated rows have a score each."""
    return docs.select(F.col("doc_id").cast("long"), quality_of(F.col("text"), model).alias("score"))
