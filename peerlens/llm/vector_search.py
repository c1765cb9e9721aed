"""Exact search for the vectors with the largest inner products, with one cover tree for queries and data.

The tree's centres come from a bounded sample; every row hangs below its
nearest centre, whose covering radius is measured over all rows.  Each query
first meets the rows around it.  The worst score that a group of queries has
then tells which pairs of tree nodes can't matter, before any data moves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.llm.tables import stored
from peerlens.llm.vectors import exact_type, matrix, whole_vectors, widened

#: Rows from which the tree's centres are chosen, and the most centres.
SAMPLE_ROWS, MOST_LEAVES = 8192, 1024
#: Rows that a leaf should have, that a task compares at once, and queries that it gets at once.
LEAF_ROWS, BLOCK_ROWS, PART_QUERIES = 512, 16_384, 65_536

_FOUND = "query_id long, vec_id long, score long"


@dataclass
class Balls:
    """For each tree node, the rows below it: how far from the centre and how long they are at most; nothing below is -1."""

    radius: np.ndarray
    norm: np.ndarray


class CoverTree:
    """Nested nets: centres of a level are farther apart than its reach, which halves from level to level."""

    def __init__(self, points: np.ndarray, leaves: int) -> None:
        points = points.astype(float)
        chosen, reach, nearest = [0], [np.inf], np.linalg.norm(points - points[0], axis=1)
        while len(chosen) < leaves and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            reach.append(float(nearest.max()))
            nearest = np.minimum(nearest, np.linalg.norm(points - points[chosen[-1]], axis=1))
        self.centres = points[chosen]
        self.sizes, limit = [1], reach[min(1, len(reach) - 1)]
        while self.sizes[-1] < len(chosen):
            limit /= 2
            self.sizes.append(max(self.sizes[-1], sum(r > limit for r in reach)))
        self.parents = [self.nearest(self.centres[:size], above)[0] for above, size in zip(self.sizes, self.sizes[1:])]

    def nearest(self, points: np.ndarray, among: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The nearest of the first centres to each point, and its distance."""
        width = max(points.shape[1], self.centres.shape[1])
        points, centres = widened(points.astype(float), width), widened(self.centres[:among], width)
        number = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
        return number, np.linalg.norm(points - centres[number], axis=1)

    def _above(self, leaves: Balls) -> list[Balls]:
        """The same for the nodes of every level, from the root to the leaves."""
        levels = [leaves]
        for parent, size in zip(reversed(self.parents), reversed(self.sizes[:-1])):
            below, up = levels[-1], Balls(np.full(size, -1.0), np.full(size, -1.0))
            away = np.linalg.norm(self.centres[:len(parent)] - self.centres[parent], axis=1)
            np.maximum.at(up.radius, parent, np.where(below.radius < 0, -1, below.radius + away))
            np.maximum.at(up.norm, parent, below.norm)
            levels.append(up)
        return levels[::-1]

    def pairs(self, queries: Balls, rows: Balls, worst: np.ndarray) -> np.ndarray:
        """Which leaves have rows that may reach the worst score of a leaf's queries: a table of queries' leaf by rows' leaf.

        Goes down the tree with both at once and leaves out what hangs below a
        pair of nodes that can't.
        """
        worsts = [worst]
        for parent, size in zip(reversed(self.parents), reversed(self.sizes[:-1])):
            worsts.append(np.full(size, np.inf))
            np.minimum.at(worsts[-1], parent, worsts[-2])
        alive = np.ones((1, 1), bool)
        for level, (group, data, least) in enumerate(zip(self._above(queries), self._above(rows), worsts[::-1])):
            if level:
                alive = alive[self.parents[level - 1]][:, self.parents[level - 1]]
            alive &= (group.radius >= 0)[:, None] & (data.radius >= 0)
            q, r = np.nonzero(alive)
            alive[q, r] = self._most(q, r, group, data) >= least[q]
        return alive

    def _most(self, q: np.ndarray, r: np.ndarray, queries: Balls, rows: Balls) -> np.ndarray:
        """An upper bound for the inner products between the rows of two nodes, from radii and from distances."""
        lengths = np.linalg.norm(self.centres, axis=1)
        product = np.einsum("ij,ij->i", self.centres[q], self.centres[r])
        spread = queries.radius[q] * lengths[r] + rows.radius[r] * lengths[q] + queries.radius[q] * rows.radius[r]
        apart = np.linalg.norm(self.centres[q] - self.centres[r], axis=1) - queries.radius[q] - rows.radius[r]
        by_distance = (queries.norm[q] ** 2 + rows.norm[r] ** 2 - np.maximum(apart, 0) ** 2) / 2
        rounding = 1e-9 * (queries.norm[q] ** 2 + rows.norm[r] ** 2) + 1  # more than it can take away, also from a bound below zero
        return np.minimum(product + spread, by_distance) + rounding


def _below_tree(vectors: DataFrame, tree: CoverTree) -> DataFrame:
    """Each row with the leaf that it hangs below, its distance from there and its length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch["vector"])
            leaf, distance = tree.nearest(points)
            yield pa.record_batch([*batch.columns, pa.array(leaf, pa.int32()), pa.array(distance), pa.array(np.linalg.norm(points.astype(float), axis=1))],
                                  names=[*batch.schema.names, "leaf", "distance", "norm"])

    return vectors.mapInArrow(run, "vec_id long, vector array<long>, is_query boolean, leaf int, distance double, norm double")


def _best_in_block(k: int):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and rows.num_rows:
            rows = rows.sort_by("row_id")
            ids, data, asked = rows["row_id"].to_numpy(), matrix(rows["row"]), matrix(queries["vector"])
            width, kind = max(data.shape[1], asked.shape[1]), exact_type(data, asked)
            data, asked = widened(data, width).astype(kind), widened(asked, width).astype(kind)
            own, least = queries["vec_id"].to_numpy(), queries["least"].to_pylist()
            for start in range(0, len(asked), 256):
                for at, scores in enumerate(asked[start:start + 256] @ data.T, start):
                    near = np.flatnonzero((ids != own[at]) & (True if least[at] is None else scores >= least[at]))
                    if len(near) > k:
                        near = near[scores[near] >= np.partition(scores[near], -k)[-k]]
                    near = near[np.argsort(-scores[near], kind="stable")[:k]]  # equal scores stay in the order of ids
                    found.append((np.full(len(near), own[at]), ids[near], scores[near].astype(np.int64)))
        columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def _searched(rows: DataFrame, queries: DataFrame, pairs: np.ndarray, counts: np.ndarray, k: int, block_rows: int) -> DataFrame:
    """The best rows of each leaf for the queries of each leaf that ``pairs`` joins with it."""
    spark = rows.sparkSession
    blocks = np.maximum(1, -(-counts // block_rows))
    group, leaf = np.nonzero(pairs)
    joined = spark.createDataFrame(pa.table({"group": group, "leaf": leaf, "blocks": blocks[leaf]}))
    parts = ceil(max(1, queries.count()) / PART_QUERIES)
    number = F.xxhash64("vec_id")
    asked = queries.withColumnRenamed("leaf", "group").join(joined, "group").select(
        "vec_id", "vector", "least", "leaf", F.pmod(number, F.lit(parts)).alias("part"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    needed = joined.select(F.col("leaf").alias("needed"), "blocks").distinct()  # one row for each leaf at most
    data = rows.join(F.broadcast(needed), F.col("leaf") == F.col("needed")).select(
        F.col("vec_id").alias("row_id"), F.col("vector").alias("row"), F.col("needed").alias("leaf"), F.pmod(number, "blocks").alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    key = ("leaf", "block", "part")  # long on both sides: equal numbers of different types go to different tasks
    return asked.groupBy(*key).cogroup(data.groupBy(*key)).applyInArrow(_best_in_block(k), _FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def largest_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, leaf_rows: int = LEAF_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` rows with the largest inner products for each query, exactly.

    ``vectors`` needs ``vec_id`` and ``embedding``; further columns are
    ignored.  Components count as the floor of ``scale`` times them.  Queries
    are the rows that ``is_query`` marks; candidates are all rows with another
    id.  Rows without an id or a vector, or with a component that is null or
    not finite, take no part; a shorter vector counts as if zeros followed.
    Of several queries with one id, the smallest vector asks; each candidate
    row counts, also where ids repeat.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal
    scores rank by ``vec_id``.  ``leaf_rows`` and ``block_rows`` set the sizes
    of the tree's leaves and of what a task compares; they don't change results.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, scale, F.coalesce(is_query, F.lit(False)).alias("is_query"))
    sample = whole.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    tree = CoverTree(matrix(sample["vector"]), min(MOST_LEAVES, ceil(whole.count() / leaf_rows)))
    rows = stored(_below_tree(whole, tree), "vectors-below-tree")

    query_leaf, query_norm = (F.when(F.col("is_query"), F.col(name)) for name in ("distance", "norm"))
    measured = rows.groupBy("leaf").agg(F.count("*"), F.max("distance"), F.max("norm"), F.max(query_leaf), F.max(query_norm)).collect()
    table = np.full((len(tree.centres), 5), -1.0)  # one row for each leaf
    for leaf, *values in measured:
        table[leaf] = [-1 if value is None else value for value in values]
    counts, data, asking = np.maximum(table[:, 0], 0).astype(np.int64), Balls(table[:, 1], table[:, 2]), Balls(table[:, 3], table[:, 4])

    # first the nearest leaves that together have enough rows
    order = np.argsort((tree.centres**2).sum(1) - 2 * tree.centres @ tree.centres.T, axis=1)
    enough = np.cumsum(counts[order], axis=1) - counts[order] <= k
    first = np.zeros_like(enough)
    np.put_along_axis(first, order, enough, axis=1)
    first &= (asking.radius >= 0)[:, None] & (counts > 0)

    queries = rows.where("is_query").groupBy("vec_id").agg(F.min(F.struct("vector", "leaf")).alias("own")).select("vec_id", "own.*")
    found = stored(_ranked(_searched(rows, queries.withColumn("least", F.lit(None).cast("long")), first, counts, k, block_rows), k), "nearest-so-far")
    least = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    queries = queries.join(least, "vec_id", "left")
    worst = np.full(len(tree.centres), np.inf)
    for leaf, value in queries.groupBy("leaf").agg(F.min(F.coalesce(F.col("least").cast("double"), F.lit(float("-inf"))))).collect():
        worst[leaf] = value
    rest = tree.pairs(asking, data, worst) & ~first
    more = _searched(rows, queries, rest, counts, k, block_rows)
    return _ranked(found.drop("rank").unionByName(more), k).select("query_id", "rank", "vec_id", "score")

