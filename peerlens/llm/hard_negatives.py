"""Mining hard negatives: rows of another label that resemble an anchor almost as much as its own kind does.

Rows lie in blocks by column.  Each anchor reads its block one dimension after
another, the one where it is largest first.  From the smallest and largest
value of every dimension in the block follows what the unread ones can still
add, so most rows drop out after a few dimensions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.llm.tables import stored
from peerlens.llm.vectors import exact_type, matrix, whole_vectors, widened

#: Rows that a task scans at once, and anchors that it gets at once.
BLOCK_ROWS, PART_ANCHORS = 8192, 65_536
_STEP = 8  # dimensions read between two looks at what can still matter

_Wanted = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Columns:
    """A block of vectors, stored by dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.values = np.ascontiguousarray(vectors.T)
        self.lowest, self.highest = (f(self.values, axis=1) if self.values.size else np.zeros(len(self.values)) for f in (np.min, np.max))

    def scan(self, anchor: np.ndarray, rows: np.ndarray, wanted: _Wanted) -> tuple[np.ndarray, np.ndarray]:
        """Of the candidate ``rows`` those that stay wanted to the end, and their inner products with ``anchor``.

        ``wanted`` gets the least and the largest product that each remaining
        row can reach, and says which may still matter.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.lowest, anchor * self.highest])[:, order]
        left_least, left_most = (np.append(np.cumsum(side[::-1])[::-1], 0) for side in (ends.min(0), ends.max(0)))
        scores = np.zeros(len(rows), self.values.dtype)
        for start in range(0, len(order), _STEP):
            read = order[start:start + _STEP]
            scores += anchor[read] @ self.values[read[:, None], rows]
            end = start + len(read)
            keep = wanted(scores + left_least[end], scores + left_most[end])
            if not keep.all():
                rows, scores = rows[keep], scores[keep]
        return rows, scores


def _kth_largest(values: np.ndarray, k: int) -> float:
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores; of equal ones the smaller ids, which come first."""
    near = np.flatnonzero(scores >= _kth_largest(scores, k))
    return near[np.argsort(-scores[near], kind="stable")[:k]]


def _prepared(anchors: pa.Table, rows: pa.Table) -> tuple:
    rows = rows.sort_by("vec_id")
    data, asked = matrix(rows["vector"]), matrix(anchors["vector"])
    width, kind = max(data.shape[1], asked.shape[1]), exact_type(data, asked)
    columns = Columns(widened(data, width).astype(kind))
    return columns, widened(asked, width).astype(kind), rows["vec_id"].to_numpy(), rows["label"].to_numpy()


def _table(names: str, found: list[tuple]) -> pa.Table:
    names = names.replace(" long", "").split(", ")
    return pa.table(dict(zip(names, map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * len(names))))


_POSITIVES = "anchor_id long, positive_id long, positive_score long"
_NEGATIVES = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def _positives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            columns, asked, ids, labels = _prepared(anchors, rows)
            for own, label, anchor in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), asked):
                same = np.flatnonzero((labels == label) & (ids != own))
                near, scores = columns.scan(anchor, same, lambda least, most: most >= _kth_largest(least, k))
                first = _first(ids[near], scores, k)
                found.append((np.full(len(first), own), ids[near[first]], scores[first].astype(np.int64)))
        return _table(_POSITIVES, found)

    return search


def _negatives(k: int, least_percent: int, most_percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            columns, asked, ids, labels = _prepared(anchors, rows)
            for own, label, positives, anchor in zip(*(anchors[name].to_pylist() for name in ("vec_id", "label", "positives")), asked):
                windows = {score: (-(-least_percent * score // 100), most_percent * score // 100) for score in {p["positive_score"] for p in positives}}

                def wanted(least: np.ndarray, most: np.ndarray) -> np.ndarray:
                    keep = np.zeros(len(least), bool)
                    for low, high in windows.values():
                        certain = least[(least >= low) & (most <= high)]
                        keep |= (least <= high) & (most >= max(low, _kth_largest(certain, k)))
                    return keep

                near, scores = columns.scan(anchor, np.flatnonzero(labels != label), wanted)
                for positive in positives:
                    low, high = windows[positive["positive_score"]]
                    within = np.flatnonzero((scores >= low) & (scores <= high))
                    within = within[_first(ids[near[within]], scores[within], k)]
                    found.append((*(np.full(len(within), x) for x in (own, positive["positive_id"], positive["positive_score"])),
                                  ids[near[within]], scores[within].astype(np.int64)))
        return _table(_NEGATIVES, found)

    return search


def _ranked(found: DataFrame, keys: tuple[str, ...], kind: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
                   scale: int = 256, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels within a window.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; further columns
    are ignored.  Components count as the floor of ``scale`` times them; a
    score is the inner product with the anchor, and equal scores go by
    ``vec_id``.  An anchor's positives are its first ``positives`` rows of the
    same label and another id.  For each of them the first ``negatives`` rows
    of another label are returned whose score lies between ``least_percent``
    and ``most_percent`` of the positive's.

    Rows without an id, label or vector, or with a component that is null or
    not finite, take no part; a shorter vector counts as if zeros followed.
    Of several anchors with one id the smallest (label, vector) asks; each
    other row counts, also where ids repeat.  ``block_rows`` is the size of
    what a task scans at once; it doesn't change results.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    rows = stored(whole_vectors(vectors, scale, F.col("label").cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).dropna(), "whole-vectors")
    anchors = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")).select("vec_id", "own.*")
    blocks, parts = (max(1, ceil(df.count() / most)) for df, most in ((rows, block_rows), (anchors, PART_ANCHORS)))
    # all numbers of blocks and parts are long: equal numbers of different types go to different tasks
    number, every = F.xxhash64("vec_id"), lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    data = rows.select("vec_id", "vector", "label", F.pmod(number, F.lit(blocks)).alias("block"), every(parts).alias("part")).groupBy("block", "part")

    def scanned(asking: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        asking = asking.withColumns({"part": F.pmod(number, F.lit(parts)), "block": every(blocks)})
        return asking.groupBy("block", "part").cogroup(data).applyInArrow(search, schema)

    same = _ranked(scanned(anchors, _positives(positives), _POSITIVES), ("anchor_id",), "positive", positives)
    own = same.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = scanned(stored(anchors.join(own, "vec_id"), "anchors"), _negatives(negatives, least_percent, most_percent), _NEGATIVES)
    return _ranked(found, ("anchor_id", "positive_id"), "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
