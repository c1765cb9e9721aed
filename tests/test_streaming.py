"""Streams end where the batch jobs end, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from peerlens import schemas
from peerlens.operators import attendance, outcomes, points
from peerlens.plans import maintenance
from peerlens.sources.tables import read_table
from peerlens.streaming import jobs
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _split(spark, df, folder, parts, order):
    """Write ``df`` as ``parts`` files in ``order`` so that each file is one micro-batch."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("compact_every", [1, 2, 20])
def test_ledger_stream_over_micro_batches_and_restart(spark, scratch_dir, compact_every):
    base = data_dir("odd")
    p2p = read_table(spark, base, "p2p")
    checks = read_table(spark, base, "checks")
    ledger = read_table(spark, base, "transferred_points")
    src = os.path.join(scratch_dir, "in", "p2p.parquet")
    halves = p2p.withColumn("_half", F.ntile(2).over(Window.orderBy("id", "check_id", "time_s")))
    first, second = halves.filter("_half = 1").drop("_half"), halves.filter("_half = 2").drop("_half")
    _split(spark, first, src, 3, "id")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    jobs.stream_points_ledger(spark, src, checks, ledger, out, ck, max_files=1, compact_every=compact_every).awaitTermination()
    # restart with the same checkpoint after more files (late and repeated rows among them) arrive
    _split(spark, second.unionByName(first.limit(50)), src, 2, "id")
    jobs.stream_points_ledger(spark, src, checks, ledger, out, ck, max_files=1, compact_every=compact_every).awaitTermination()
    expected = points.update_points_ledger(ledger, p2p, checks)
    assert _rows(jobs.latest_ledger(spark, out, ledger)) == _rows(expected)


@pytest.mark.parametrize("compact_every", [1, 20])
def test_outcome_stream_counts_late_rows(spark, scratch_dir, compact_every):
    base = data_dir("odd")
    p2p, autotests, checks = (read_table(spark, base, n) for n in ("p2p", "autotests", "checks"))
    psrc, asrc = os.path.join(scratch_dir, "p2p.parquet"), os.path.join(scratch_dir, "autotests.parquet")
    _split(spark, p2p, psrc, 2, "id")
    _split(spark, autotests.filter(F.col("id") > 100), asrc, 2, "id")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    jobs.stream_check_outcomes(spark, psrc, asrc, out, ck, max_files=1, compact_every=compact_every).awaitTermination()
    _split(spark, autotests.filter(F.col("id") <= 100), asrc, 1, "id")  # late autotest rows
    jobs.stream_check_outcomes(spark, psrc, asrc, out, ck, max_files=1, compact_every=compact_every).awaitTermination()
    assert _rows(jobs.current_outcomes(spark, out, checks)) == _rows(outcomes.check_outcomes(checks, p2p, autotests))


def test_request_stream_split_equals_one_batch(spark, scratch_dir):
    base = data_dir("sf0.01")
    names = ["peers", "tasks", "checks", "p2p", "autotests", "transferred_points"]
    tables = {n: read_table(spark, base, n) for n in names}
    requests = read_table(spark, base, "review_requests")
    src = os.path.join(scratch_dir, "in", "review_requests.parquet")
    _split(spark, requests, src, 4, "seq")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    jobs.stream_review_requests(spark, src, tables, out, ck, None, max_files=1).awaitTermination()
    whole = maintenance.apply_review_requests(spark, base, out=os.path.join(scratch_dir, "whole"))
    assert _rows(jobs.applied_requests(spark, out)) == _rows(whole)
    # a rerun of the finished stream finds nothing new and changes nothing
    jobs.stream_review_requests(spark, src, tables, out, ck, None, max_files=1).awaitTermination()
    assert _rows(jobs.applied_requests(spark, out)) == _rows(whole)


def test_request_stream_keeps_the_ledger_current(spark, scratch_dir):
    base = data_dir("odd")
    names = ["peers", "tasks", "checks", "p2p", "autotests", "transferred_points"]
    tables = {n: read_table(spark, base, n) for n in names}
    src = os.path.join(scratch_dir, "in", "review_requests.parquet")
    _split(spark, read_table(spark, base, "review_requests"), src, 3, "seq")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    jobs.stream_review_requests(spark, src, tables, out, ck, None, max_files=1, compact_every=2).awaitTermination()
    whole = os.path.join(scratch_dir, "whole")
    maintenance.apply_review_requests(spark, base, out=whole)
    streamed = jobs.latest_ledger(spark, out, tables["transferred_points"])
    ledger = maintenance.read_snapshot(spark, whole, "transferred_points").select(streamed.columns)
    assert _rows(streamed) == _rows(ledger)


def test_requests_of_a_peer_with_two_open_reviews_can_be_split_anywhere(spark, scratch_dir):
    day = dt.date(2024, 8, 1)
    rows = {  # made-up tables: ann has two open reviews of the same task by bob
        "peers": [("ann", day), ("bob", day)],
        "tasks": [("C1_start", None, 100)],
        "checks": [(1, "ann", "C1_start", day), (2, "ann", "C1_start", day)],
        "p2p": [(1, 1, "bob", "Start", 100), (2, 2, "bob", "Start", 200)],
        "autotests": [],
        "transferred_points": [],
    }
    tables = {name: spark.createDataFrame(own, schemas.ALL[name]) for name, own in rows.items()}
    at = dt.datetime(2024, 9, 1)
    events = [("p2p", "bob", "Success"), ("p2p", "bob", "Start"), ("autotest", None, "Start"), ("p2p", "bob", "Start"), ("p2p", "bob", "Success")]
    requests = spark.createDataFrame(
        [(seq, at, stage, checker, "ann", "C1_start", state, 300 + seq) for seq, (stage, checker, state) in enumerate(events, start=1)],
        schemas.ALL["review_requests"])
    decisions, _ = maintenance.decide_requests(tables, requests, None)
    src, out = os.path.join(scratch_dir, "review_requests.parquet"), os.path.join(scratch_dir, "out")
    _split(spark, requests, src, len(events), "seq")
    jobs.stream_review_requests(
        spark, src, tables, out, os.path.join(scratch_dir, "ck"), None, max_files=1, compact_every=2).awaitTermination()
    got = _rows(jobs.applied_requests(spark, out))
    assert got == _rows(decisions)
    assert [(seq, accepted, check) for seq, _, accepted, _, check, _ in got] == [
        (1, True, 2), (2, True, 3), (3, True, 2), (4, False, None), (5, True, 3)]


def test_presence_stream_in_any_order_with_repeats_and_a_restart(spark, scratch_dir):
    visits = read_table(spark, data_dir("odd"), "time_tracking")
    src, out, ck = (os.path.join(scratch_dir, name) for name in ("time_tracking.parquet", "out", "ck"))
    _split(spark, visits, src, 4, F.xxhash64("id"))
    jobs.stream_campus_presence(spark, src, out, ck, max_files=1, compact_every=2).awaitTermination()
    _split(spark, visits.limit(50), src, 1, "id")
    jobs.stream_campus_presence(spark, src, out, ck, max_files=1, compact_every=2).awaitTermination()
    assert _rows(jobs.campus_presence(spark, out, compact_every=2)) == _rows(attendance.presence(visits))
