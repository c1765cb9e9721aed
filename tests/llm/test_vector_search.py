"""Nearest vectors and hard negatives against plain loops over all rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerlens.llm.hard_negatives import hard_negatives
from peerlens.llm.vector_search import Balls, CoverTree, largest_products
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>, label int, score int, leaf string, rank int, block int, query_id int"


def _rows(count, seed, dims=6):
    """Made-up clustered vectors with copies, ties, short ones and unusable ones."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(5)]
    rows = []
    for i in range(count):
        vector = [c + rng.gauss(0, 0.2) for c in rng.choice(centres)]
        if i % 3 == 0:
            vector = list(centres[0])  # a third of all rows are copies
        if i % 41 == 1:
            vector = vector[:3]
        if i % 53 == 2:
            vector = [None, None, [], [math.nan, 1.0], [1.0, None], [math.inf]][i // 53 % 6]
        rows.append((i, vector, None if i % 37 == 3 else i % 4))
    return rows + [(None, [1.0] * dims, 1), (10, [0.5] * dims, 2), (10, [0.5] * dims, 2)]


def _whole(rows, scale):
    return [(i, [math.floor(float(np.float32(x)) * scale) for x in v], label) for i, v, label in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]


def _product(a, b):
    return sum(x * y for x, y in zip(a, b))


def _first(scored, k):
    return sorted(scored, key=lambda x: (-x[1], x[0]))[:k]


def _table(spark, rows):
    return spark.createDataFrame([(*row, 1, "x", 2, 3, 4) for row in rows], SCHEMA)


def _nearest(rows, k, every):
    rows = _whole(rows, 1024)
    queries = {}
    for i, vector, _ in rows:
        if i % every == 0:
            queries[i] = min(queries.get(i, vector), vector)
    return Counter((q, rank, i, score) for q, vector in queries.items()
                   for rank, (i, score) in enumerate(_first([(i, _product(vector, other)) for i, other, _ in rows if i != q], k), 1))


@pytest.mark.parametrize(("count", "leaf_rows", "block_rows"), [(700, 20, 50), (700, 10_000, 10_000), (8, 2, 2), (0, 5, 5)])
def test_largest_products(spark, count, leaf_rows, block_rows):
    rows = _rows(count, count)
    found = largest_products(_table(spark, rows), F.col("vec_id") % 10 == 0, 7, leaf_rows=leaf_rows, block_rows=block_rows)
    assert Counter(map(tuple, found.collect())) == _nearest(rows, 7, 10)


@pytest.fixture()
def uncombined(spark):
    """Small shuffles stay in as many tasks as large ones."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_largest_products_in_many_tasks(spark, uncombined):
    rows = _rows(300, 5)
    found = largest_products(_table(spark, rows), F.col("vec_id") % 10 == 0, 7, leaf_rows=30, block_rows=20)
    assert Counter(map(tuple, found.collect())) == _nearest(rows, 7, 10)


def test_hard_negatives_in_many_tasks(spark, uncombined):
    rows = [row for row in _rows(300, 6) if row[0] != 10]
    found = hard_negatives(_table(spark, rows), F.col("vec_id") % 10 == 0, block_rows=40)
    assert Counter(map(tuple, found.collect())) == _mined(rows, 10, 5, 10)


def test_bound_of_large_negative_products():
    tree = CoverTree(np.array([[-1e9], [1e9]]), 2)
    one = Balls(np.zeros(2), np.full(2, 1e9))
    assert tree.pairs(one, one, np.full(2, -1e18)).all()


def test_no_vectors(spark):
    none = _table(spark, [(1, None, 1)])
    assert largest_products(none, F.col("vec_id") % 10 == 0).collect() == []
    assert hard_negatives(none, F.col("vec_id") % 10 == 0).collect() == []


def test_stored_vectors(spark):
    table = spark.read.parquet(data_dir("odd") + "/embeddings.parquet")
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    assert Counter(map(tuple, largest_products(table, F.col("vec_id") % 100 == 0).collect())) == _nearest(rows, 10, 100)


def test_tree_leaves_out_what_cannot_matter():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 3)) * 100
    points = np.concatenate([centre + rng.normal(size=(50, 3)) for centre in centres])
    tree = CoverTree(points, 60)
    for above, size, parent in zip(tree.sizes, tree.sizes[1:], tree.parents):
        assert (parent < above).all() and (parent[:above] == np.arange(above)).all() and len(parent) == size
    leaf, distance = tree.nearest(points)
    reach, norm = np.full(len(tree.centres), -1.0), np.full(len(tree.centres), -1.0)
    np.maximum.at(reach, leaf, distance)
    np.maximum.at(norm, leaf, np.linalg.norm(points, axis=1))
    scores = points @ points.T
    worst = np.full(len(tree.centres), np.inf)
    np.minimum.at(worst, leaf, np.sort(scores, axis=1)[:, -5])
    pairs = tree.pairs(Balls(reach, norm), Balls(reach, norm), worst)
    assert pairs.mean() < 0.2
    assert pairs[leaf[:, None], leaf][scores >= worst[leaf][:, None]].all()


def _mined(rows, every, positives, negatives):
    rows = [row for row in _whole(rows, 256) if row[2] is not None]
    anchors = {}
    for i, vector, label in rows:
        if i % every == 0:
            anchors[i] = min(anchors.get(i, (label, vector)), (label, vector))
    expected = Counter()
    for a, (own, vector) in anchors.items():
        scored = defaultdict(list)
        for i, other, label in rows:
            if label != own or i != a:
                scored[label == own].append((i, _product(vector, other)))
        for p, score in _first(scored[True], positives):
            within = [(i, s) for i, s in scored[False] if 30 * score <= 100 * s <= 90 * score]
            expected.update((a, p, rank, i, score, s) for rank, (i, s) in enumerate(_first(within, negatives), 1))
    return expected


@pytest.mark.parametrize(("count", "block_rows"), [(600, 70), (600, 10_000), (9, 2)])
def test_hard_negatives(spark, count, block_rows):
    rows = [row for row in _rows(count, count + 1) if row[0] != 10]
    found = hard_negatives(_table(spark, rows), F.col("vec_id") % 10 == 0, block_rows=block_rows)
    assert Counter(map(tuple, found.collect())) == _mined(rows, 10, 5, 10)


def test_hard_negatives_of_stored_vectors(spark):
    table = spark.read.parquet(data_dir("sf0.01") + "/embeddings.parquet")
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    assert Counter(map(tuple, hard_negatives(table, F.col("vec_id") % 25 == 0, block_rows=100).collect())) == _mined(rows, 25, 5, 10)
