"""Every report runs on empty tables; one-row shares come back as NULLs."""

from __future__ import annotations

import inspect
import os

import pytest

from peerlens import schemas
from peerlens.plans import audits, reports

JOBS = [
    (name, fn)
    for module in (reports, audits)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == module.__name__
]


@pytest.fixture(scope="module")
def empty_base(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("empty"))
    for name, schema in schemas.ALL.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_runs_on_empty_tables(spark, empty_base, name, job):
    got = job(spark, empty_base).collect()
    if name.startswith(("block_start_shares", "birthday_check_shares")):
        assert len(got) == 1 and all(v is None for v in got[0])
    elif name == "workflow_violations":
        # an empty curriculum has no root task, which is itself a finding
        assert [tuple(r) for r in got] == [("root_count", "tasks", "roots=0")]
    else:
        assert got == []
