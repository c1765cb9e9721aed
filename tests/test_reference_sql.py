"""Every query with a DuckDB statement returns exactly what the statement returns."""

from __future__ import annotations

import pytest

from peerlens.operators import reference_sql, reference_sql_names
from peerlens.plans import audits, maintenance, reports, streams, transfer
from tests.conftest import data_dir
from tests.oracle import compare, duck

PLAN_MODULES = [reports, audits, maintenance, transfer, streams]


def job_for(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    return None


NAMES = [n for n in reference_sql_names() if job_for(n) is not None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    base = data_dir(folder)
    sql = reference_sql(name)
    ordered = "ORDER BY" in sql.upper().split(")")[-1]
    compare(job_for(name)(spark, base), duck(base), sql, ordered=ordered)
