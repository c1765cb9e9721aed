"""The daily write job over several days."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from peerlens import schemas
from peerlens.plans import maintenance, reports
from peerlens.sources.tables import read_if_present, read_table
from tests.conftest import data_dir


def test_second_day_builds_on_the_first(spark, scratch_dir):
    base = data_dir("odd")
    requests = read_table(spark, base, "review_requests")
    middle = requests.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]
    days = [(dt.date(2024, 9, 1), requests.where(F.col("seq") <= middle)), (dt.date(2024, 9, 2), requests.where(F.col("seq") > middle))]
    folder = base
    for number, (day, batch) in enumerate(days):
        before, out = folder, os.path.join(scratch_dir, f"day{number}")
        decided = maintenance.apply_review_requests(spark, before, out, day, batch).collect()
        assert len(decided) == batch.count()
        new = sum(r.accepted and r.stage == "p2p" for r in decided)
        assert new and read_table(spark, out, "p2p").count() == read_table(spark, before, "p2p").count() + new
        folder = out
    ledger, first = (read_table(spark, os.path.join(scratch_dir, day), "transferred_points") for day in ("day1", "day0"))
    assert [(f.name, f.dataType) for f in ledger.schema] == [(f.name, f.dataType) for f in schemas.TRANSFERRED_POINTS]
    assert ledger.select("id").distinct().count() == ledger.count() >= first.count()
    assert first.join(ledger, ["id", "checking_peer", "checked_peer"], "left_anti").isEmpty()  # known pairs keep their id
    ids = read_table(spark, folder, "checks")
    assert ids.select("id").distinct().count() == ids.count()
    assert reports.peer_progress_report(spark, folder).count() == read_table(spark, base, "peers").count()

    # the same batch again changes nothing, any other one is refused
    again = maintenance.apply_review_requests(spark, os.path.join(scratch_dir, "day0"), folder, *days[1]).collect()
    assert sorted(again) == sorted(decided)
    for other in ((base, days[1][0], days[1][1]), (os.path.join(scratch_dir, "day0"), days[0][0], days[1][1]),
                  (os.path.join(scratch_dir, "day0"), days[1][0], days[0][1])):
        with pytest.raises(ValueError, match="another batch"):
            maintenance.apply_review_requests(spark, other[0], folder, *other[1:])
    with pytest.raises(ValueError, match="pass the requests"):
        maintenance.apply_review_requests(spark, folder, os.path.join(scratch_dir, "day2"))


def test_full_tables_now_and_then_change_no_result(spark, scratch_dir):
    base = data_dir("sf0.001")
    requests = read_table(spark, base, "review_requests")
    tables, folders = {}, {}
    for every in (2, 20):
        folder = base
        for number in range(3):
            out = os.path.join(scratch_dir, f"every{every}-day{number}")
            maintenance.apply_review_requests(spark, folder, out, dt.date(2024, 9, 1 + number), requests.where(F.col("seq") % 3 == number), every)
            folder = out
        folders[every] = folder
        tables[every] = {name: sorted(map(str, read_table(spark, folder, name).collect()))
                         for name in ("checks", "p2p", "autotests", "transferred_points", "peers")}
    assert tables[2] == tables[20]
    # the second day is the last part that a reader needs
    assert [os.path.exists(os.path.join(scratch_dir, f"every2-day{n}", "p2p.parquet")) for n in range(3)] == [False, True, False]
    parts = {every: {os.path.dirname(file) for file in read_table(spark, folder, "p2p").inputFiles()} for every, folder in folders.items()}
    assert len(parts[2]) == 2 and len(parts[20]) == 4
    assert all(base in file for file in read_table(spark, folders[2], "time_tracking").inputFiles())


def test_only_a_missing_path_counts_as_empty(spark, scratch_dir):
    assert read_if_present(spark, os.path.join(scratch_dir, "nothing")) is None
    os.mkdir(os.path.join(scratch_dir, "unreadable"))
    with pytest.raises(AnalysisException):
        read_if_present(spark, os.path.join(scratch_dir, "unreadable"))


def test_days_carry_reviews_over_and_are_applied_once(spark, scratch_dir):
    base, out = data_dir("sf0.001"), os.path.join(scratch_dir, "days")
    # of each pair of requests, the second one arrives a day later
    requests = read_table(spark, base, "review_requests").withColumn("batch_date", F.expr("date_add(DATE '2024-09-01', cast(seq % 2 AS int))"))
    days = maintenance.apply_request_days(spark, base, requests, out)
    got = sorted(tuple(row) for row in days.collect())
    assert len(got) == requests.count()
    folder, want = base, []
    for day in (dt.date(2024, 9, 1), dt.date(2024, 9, 2)):
        batch, now = requests.filter(F.col("batch_date") == F.lit(day)).drop("batch_date"), os.path.join(scratch_dir, str(day))
        decided = maintenance.apply_review_requests(spark, folder, now, day, batch).collect()
        dates = {row["id"]: row["check_date"] for row in read_table(spark, now, "checks").collect()}
        want += [(day, *row, dates.get(row["check_id"])) for row in decided]
        folder = now
    assert got == sorted(want)
    again = maintenance.apply_request_days(spark, base, requests, out)
    assert sorted(tuple(row) for row in again.collect()) == got
    with pytest.raises(ValueError, match="another batch"):
        maintenance.apply_request_days(spark, base, requests.filter("seq > 5"), out)


def test_days_read_only_stored_rows_that_requests_can_refer_to(spark, scratch_dir, monkeypatch):
    """Made-up tables: one day ends a stored review, the next one begins another."""
    first, second = dt.date(2024, 9, 1), dt.date(2024, 9, 2)
    tables = {
        "peers": [(name, first) for name in ("ann", "bob", "cy")], "tasks": [("C1", None, 10)],
        "checks": [(1, "ann", "C1", first), (2, "bob", "C1", first), (9, "cy", "C1", first)],
        "p2p": [(1, 1, "bob", "Start", 5), (7, 9, "ann", "Start", 5)], "autotests": [],
        "transferred_points": [(4, "ann", "cy", 1), (5, "bob", "ann", 3)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.ALL[name]).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    at = dt.datetime(2024, 9, 1, 12)
    requests = spark.createDataFrame(
        [(1, at, "p2p", "bob", "ann", "C1", "Success", 6), (2, at, "p2p", "bob", "ann", "C1", "Start", 7)], schemas.REVIEW_REQUESTS
    ).withColumn("batch_date", F.expr("date_add(DATE'2024-08-31', cast(seq AS int))"))
    read, decide = [], maintenance.decide_requests

    def recorded(t, *rest):
        read.append(sorted(row.id for row in t["checks"].filter("peer IS NOT NULL").collect()))
        return decide(t, *rest)

    monkeypatch.setattr(maintenance, "decide_requests", recorded)
    out = os.path.join(scratch_dir, "days")
    got = sorted(tuple(row) for row in maintenance.apply_request_days(spark, scratch_dir, requests, out).collect())
    assert got == [(first, 1, "p2p", True, None, 1, 8, first), (second, 2, "p2p", True, None, 10, 9, second)]
    assert read == [[1], [1]]
    ledger = read_table(spark, os.path.join(out, str(second)), "transferred_points")
    assert sorted(map(tuple, ledger.collect())) == [(4, "ann", "cy", 1), (5, "bob", "ann", 4)]
