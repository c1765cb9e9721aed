"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from peerlens.operators import progress
from peerlens.plans import reports
from tests.conftest import data_dir
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_block_start_shares_approx_within_two_points(spark, folder):
    base = data_dir(folder)
    exact = reports.block_start_shares(spark, base).first()
    approx = reports.block_start_shares_approx(spark, base).first()
    for a, b in zip(exact, approx):
        assert abs(float(a) - float(b)) <= 2.0
    assert abs(sum(float(v) for v in approx) - 100.0) <= 0.01


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_reviewers_within_five_percent(spark, folder):
    base = data_dir(folder)
    con = duck(base)
    exact = {
        r[0]: (r[1], r[2])
        for r in con.sql(
            """SELECT c.task, (SELECT COUNT(DISTINCT p.checking_peer) FROM p2p p JOIN checks c2 ON c2.id = p.check_id
                              WHERE c2.task = c.task), COUNT(DISTINCT c.peer)
               FROM checks c GROUP BY c.task"""
        ).fetchall()
    }
    got = {r["task"]: (r["reviewers"], r["peers"]) for r in reports.distinct_reviewers_per_task_approx(spark, base).collect()}
    assert set(got) == set(exact)
    for task, (reviewers, peers) in exact.items():
        assert abs(got[task][0] - reviewers) <= 0.05 * reviewers
        assert abs(got[task][1] - peers) <= 0.05 * peers


def test_block_start_shares_approx_with_many_peers_who_all_take_part(spark):
    tasks = spark.createDataFrame([("SQL1", None, 1), ("A1", "SQL1", 1)], "title string, parent_task string, max_xp int")
    for seed in range(5):
        name = F.concat(F.lit(f"{seed}-"), F.col("id"))
        peers = spark.range(200_000).select(name.alias("nickname"))
        # half of them start both blocks; as many strangers, who don't count, start one
        started = spark.range(400_000).select(name.alias("peer"), F.lit("SQL1").alias("task")).union(
            spark.range(100_000).select(name.alias("peer"), F.lit("A1").alias("task")))
        shares = progress.block_start_shares_approx(peers, tasks, started, "SQL", "A").first()
        assert [float(share) for share in shares] == pytest.approx([50, 0, 50, 0], abs=1)
