"""The command line passes parameters and folders on to the jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from peerlens.__main__ import jobs, main, settings
from peerlens.plans import reports
from peerlens.sources.tables import read_table
from tests.conftest import data_dir


def test_cli_lists_and_runs_a_job(spark, scratch_dir, capsys):
    assert "top_xp_peer" in jobs() and "apply_review_requests" in jobs()
    assert main(["list"]) == 0
    assert "net_points_by_pair" in capsys.readouterr().out
    out = os.path.join(scratch_dir, "top")
    assert main(["run", "top_xp_peer", data_dir("sf0.001"), "--out", out, "--format", "json"]) == 0
    assert spark.read.json(out).count() == 1


def test_parameters_are_read_by_their_type():
    values = settings(jobs()["frequent_leavers"], ["days=7", "as_of=2024-05-31"])
    assert values == {"days": 7, "as_of": dt.date(2024, 5, 31)}
    for wrong in ("dayz=7", "days", "days=seven", "as_of=yesterday"):
        with pytest.raises(ValueError):
            settings(jobs()["frequent_leavers"], [wrong])


def test_a_report_with_a_parameter_is_written(spark, scratch_dir):
    base, out = data_dir("sf0.001"), os.path.join(scratch_dir, "report")
    assert main(["run", "block_finishers", base, "--set", "block=A", "--out", out]) == 0
    assert sorted(spark.read.parquet(out).collect()) == sorted(reports.block_finishers(spark, base, "A").collect())
