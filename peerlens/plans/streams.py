"""Streaming jobs run to completion over a folder of tables; each takes ``(spark, base)``.

The arriving table is read as a file stream with ``trigger(availableNow=True)``,
the starting state from the same folder; the job waits for the stream to
drain and returns the resulting table.  ``out`` defaults to a fresh folder
below the session's checkpoint folder and also holds the stream checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from peerlens.session import fresh_dir
from peerlens.sources.tables import read_table, read_tables
from peerlens.streaming import jobs, standing
from peerlens.streaming.batches import read_stream, stream_path


def _out(spark: SparkSession, out: str | None, label: str) -> str:
    return (out or fresh_dir(spark, label)).rstrip("/")


def stream_points_ledger(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream checks and p2p rows into the ledger that starts from transferred_points."""
    root = _out(spark, out, "stream-ledger")
    ledger = read_table(spark, base, "transferred_points")
    checks = read_stream(spark, stream_path(base, "checks"), "checks", max_files)
    jobs.stream_points_ledger(spark, stream_path(base, "p2p"), checks, ledger, root, f"{root}/_checkpoint", max_files).awaitTermination()
    return jobs.latest_ledger(spark, root, ledger)


def _reviewed_checks(spark: SparkSession, base: str, root: str, max_files: int | None) -> DataFrame:
    """Run the stream of all tables of the review process to its end; returns ``tasks``."""
    tasks = read_table(spark, base, "tasks")
    sources = {name: stream_path(base, name) for name in standing.SOURCES}
    standing.stream_reviewed_checks(spark, sources, tasks, root, f"{root}/_checkpoint", max_files).awaitTermination()
    return tasks


def stream_admit_xp(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream XP awards, checks and their stages into accepted and rejected awards, corrected as rows arrive."""
    root = _out(spark, out, "stream-xp")
    _reviewed_checks(spark, base, root, max_files)
    return standing.routed_awards(spark, root)


def stream_peer_standing(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream checks, reviews, autotests and awards into every peer's outcomes, XP and points."""
    root = _out(spark, out, "stream-standing")
    return standing.peer_standing(spark, root, _reviewed_checks(spark, base, root, max_files))


def stream_check_outcomes(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream review and autotest rows into per-check outcomes."""
    root = _out(spark, out, "stream-outcomes")
    q = jobs.stream_check_outcomes(
        spark, stream_path(base, "p2p"), stream_path(base, "autotests"), root, f"{root}/_checkpoint", max_files
    )
    q.awaitTermination()
    return jobs.current_outcomes(spark, root, read_tables(spark, base, ["checks"])["checks"])


def stream_campus_presence(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream turnstile events into who is on campus."""
    root = _out(spark, out, "stream-presence")
    jobs.stream_campus_presence(spark, stream_path(base, "time_tracking"), root, f"{root}/_checkpoint", max_files).awaitTermination()
    return jobs.campus_presence(spark, root)


def stream_review_requests(
    spark: SparkSession, base: str, out: str | None = None, as_of: dt.date | None = None, max_files: int | None = None
) -> DataFrame:
    """Stream request batches into checks, stages and the ledger."""
    root = _out(spark, out, "stream-requests")
    names = ["peers", "tasks", "checks", "p2p", "autotests", "transferred_points"]
    t = read_tables(spark, base, names)
    q = jobs.stream_review_requests(spark, stream_path(base, "review_requests"), t, root, f"{root}/_checkpoint", as_of, max_files)
    q.awaitTermination()
    return jobs.applied_requests(spark, root)
