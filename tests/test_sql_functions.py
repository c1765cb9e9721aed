"""Reports called in SQL give what the reports themselves give, for any arguments."""

from __future__ import annotations

import datetime as dt

import pytest

from peerlens.plans import audits, reports, sql_functions
from tests.conftest import data_dir

CALLS = [
    ("block_finishers", {"block": "SQL"}), ("block_finishers", {"block": "C"}), ("block_finishers", {"block": "none such"}),
    ("block_start_shares", {"block1": "CPP", "block2": "SQL"}), ("block_start_shares", {"block1": "A", "block2": "A"}),
    ("lucky_days", {"n": 1}), ("lucky_days", {"n": 4}),
    ("peers_stayed_all_day", {"day": dt.date(2023, 12, 5)}), ("peers_stayed_all_day", {"day": dt.date(2024, 3, 12)}),
    ("passed_two_not_third", {"task1": "C1_pipe_tools", "task2": "C2_text_stats", "task3": "C8_poly_calc"}),
    ("early_arrivals", {"before_s": 12 * 3600, "n": 10}), ("early_arrivals", {"before_s": 30_000, "n": 1}),
    ("frequent_leavers", {"days": 60, "times": 2, "as_of": dt.date(2024, 3, 31)}),
    ("search_definitions", {"text": "current_date"}), ("search_definitions", {"text": "%"}), ("search_definitions", {"text": ""}),
]


def _literal(value):
    return str(value) if isinstance(value, int) else f"DATE'{value}'" if isinstance(value, dt.date) else f"'{value}'"


def _rows(df):
    return sorted((tuple(map(str, r)) for r in df.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_calls_equal_the_reports(spark, folder):
    base = data_dir(folder)
    sql_functions.register_functions(spark, base)
    for name, arguments in CALLS:
        expected = getattr(reports, name, None) or getattr(audits, name)
        assert _rows(spark.sql(f"SELECT * FROM {name}({', '.join(map(_literal, arguments.values()))})")) == _rows(expected(spark, base, **arguments)), (name, arguments)


def test_one_statement_with_several_calls(spark):
    base = data_dir("sf0.01")
    sql_functions.register_functions(spark, base)
    found = spark.sql("""
        SELECT v.n, count(d.day) AS days FROM VALUES (1), (2), (50) v(n) LEFT JOIN LATERAL lucky_days(v.n) d GROUP BY v.n
        UNION ALL SELECT 0, count(*) FROM block_finishers('C') a JOIN block_finishers('SQL') b USING (peer)""").collect()
    days = {n: reports.lucky_days(spark, base, n).count() for n in (1, 2, 50)}
    both = reports.block_finishers(spark, base, "C").join(reports.block_finishers(spark, base, "SQL"), "peer").count()
    assert dict(map(tuple, found)) == days | {0: both}


def test_a_constant_day_reaches_the_scan(spark):
    sql_functions.register_functions(spark, data_dir("sf0.01"))
    plan = spark.sql("SELECT * FROM peers_stayed_all_day(DATE'2023-12-05')")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(visit_date,2023-12-05)" in plan and "Join" not in plan


def test_numbered_answers(spark):
    base = data_dir("sf0.01")
    found = sql_functions.report_calls(spark, base, ["block_start_shares('SQL', 'A')", "lucky_days(1000)", "frequent_leavers(30, 5)"]).collect()
    shares = reports.block_start_shares(spark, base).first()
    assert sorted(r.answer for r in found if r.call == 1) == ["|".join(map(str, shares))]
    assert sorted(r.answer for r in found if r.call == 3) == sorted(r.peer for r in reports.frequent_leavers(spark, base).collect())
    assert {r.call for r in found} <= {1, 3}
