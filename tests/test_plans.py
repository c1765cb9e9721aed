"""Physical plans of the reports stay on the JVM and never pair two large inputs."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from peerlens.plans import audits, reports
from tests.conftest import data_dir

JOBS = [
    (name, fn)
    for module in (reports, audits)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == module.__name__
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_has_no_python_and_no_cartesian_product(spark, name, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "CartesianProduct" not in text


def test_scans_prune_columns(spark):
    text = plan_text(reports.early_arrivals(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:bigint,peer:string,time_s:int,state:int>" in text
    assert "LessThan(time_s,32400)" in text


# Shuffles each plan needs with every join as a sort-merge join (no broadcast),
# the case of large inputs.  A change that adds an exchange must justify it.
MAX_EXCHANGES = {
    "net_points_by_pair": 1,
    "friend_pairs_clean": 1,
    "visit_sessions": 1,
    "points_change": 2,
    "early_arrivals": 2,
    "check_outcomes": 2,
    "completed_tasks": 2,
    "unbalanced_visit_days": 2,
    "recommendation_counts": 2,
    "top_xp_peer": 3,
    "checker_daily_load": 3,
    "daily_campus_presence": 3,
    "early_entry_share_by_birth_month": 5,
    "lucky_days": 8,
}


@pytest.mark.parametrize("name", sorted(MAX_EXCHANGES))
def test_shuffle_count_without_broadcasts(spark, name):
    import re

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(getattr(reports, name)(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    exchanges = len(re.findall(r"^\(\d+\) Exchange", text, re.M))
    assert exchanges <= MAX_EXCHANGES[name], text
