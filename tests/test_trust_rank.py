"""Trust scores solve their equations, whatever the order and repeats of recommendations."""

from __future__ import annotations

import numpy as np
import pytest

from peerlens.operators.social import reviewer_trust_rank
from peerlens.plans import reports
from peerlens.sources.tables import read_table
from tests.conftest import data_dir

SCHEMA = "id long, peer string, recommended_peer string"


def exact_scores(rows) -> dict[str, float]:
    """The scores from one dense system of linear equations."""
    links = {(a, b) for a, b in rows if b is not None and a != b}
    names = sorted({name for link in links for name in link})
    at = {name: i for i, name in enumerate(names)}
    share = np.zeros((len(names), len(names)))
    for a, b in links:
        share[at[b], at[a]] = 1
    given = share.sum(axis=0)
    share = np.where(given > 0, share / np.maximum(given, 1), 1 / max(len(names), 1))
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - 0.85 * share, np.full(len(names), 0.15 / max(len(names), 1)))))


def check(got: list, want: dict[str, float]) -> None:
    scores = {row["peer"]: row["score"] for row in got}
    assert len(got) == len(scores) and scores == pytest.approx(want, rel=0.01)


def test_matches_the_linear_system(spark):
    for folder in ("sf0.001", "odd"):
        base = data_dir(folder)
        rows = [tuple(r) for r in read_table(spark, base, "recommendations").select("peer", "recommended_peer").collect()]
        check(reports.reviewer_trust_rank(spark, base).collect(), exact_scores(rows))


def test_chains_rings_and_peers_who_recommend_nobody(spark):
    rows = [("a", "b"), ("b", "c"), ("c", "d"), ("e", "f"), ("f", "e"), ("a", "a"), ("g", None), ("a", "b"), ("A", "d")]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], SCHEMA)
    check(reviewer_trust_rank(table).collect(), exact_scores(rows))


def test_no_recommendations(spark):
    assert reviewer_trust_rank(spark.createDataFrame([(1, "a", "a"), (2, "b", None)], SCHEMA)).collect() == []
