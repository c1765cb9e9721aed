"""Properties of the building blocks, checked against brute force on generated rows."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from peerlens import schemas
from peerlens.functions.columns import percent
from peerlens.functions.numbering import rank_flags
from peerlens.functions.runs import longest_runs
from peerlens.operators import points

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**6, 10**6), st.integers(1, 10**6)), min_size=1, max_size=30))
def test_percent_rounds_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "part long, whole long")
    got = [r[0] for r in df.select(percent(F.col("part"), F.col("whole"), 18)).collect()]
    want = []
    for part, whole in pairs:
        exact = Decimal(100 * abs(part)) / Decimal(whole)
        value = exact.quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
        want.append(-value if part < 0 else value)
    assert got == want


def test_percent_of_zero_is_null(spark):
    df = spark.createDataFrame([(1, 0), (0, 0)], "part long, whole long")
    assert [r[0] for r in df.select(percent(F.col("part"), F.col("whole"))).collect()] == [None, None]


@SETTINGS
@given(st.sets(st.integers(-10**9, 10**9), min_size=1, max_size=200), st.integers(1, 7), st.integers(0, 100))
def test_numbering_equals_rank_in_order(spark, values, buckets, offset):
    df = spark.createDataFrame([(v,) for v in values], "seq long")
    start = spark.createDataFrame([(offset,)], "offset long")
    got = {r["seq"]: r["n"] for r in rank_flags(df, "seq", {"n": F.lit(True)}, {"n": start}, buckets).collect()}
    assert got == {v: offset + i + 1 for i, v in enumerate(sorted(values))}


def _brute_longest(seq):
    best = cur = 0
    for good in seq:
        cur = cur + 1 if good else 0
        best = max(best, cur)
    return best


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 400), st.booleans()), min_size=1, max_size=120))
def test_longest_runs_equals_a_sequential_scan(spark, items):
    rows = [(g, t, i, good) for i, (g, t, good) in enumerate(items)]
    df = spark.createDataFrame(rows, "g int, t int, i int, good boolean")
    got = {r["g"]: r["longest"] for r in longest_runs(df, "g", F.floor(F.col("t") / 60), [F.col("t"), F.col("i")], F.col("good")).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        want[g] = _brute_longest([r[3] for r in ordered])
    assert got == want


names = st.sampled_from(["ann", "bob", "Ann", "bob ", "cy"])


@SETTINGS
@given(st.lists(st.tuples(names, names, st.one_of(st.none(), st.integers(1, 9))), min_size=1, max_size=25))
def test_balances_sum_to_zero_and_agree_with_pairs(spark, ledger_rows):
    rows = [(i, a, b, amt) for i, (a, b, amt) in enumerate(ledger_rows)]
    tp = spark.createDataFrame(rows, schemas.TRANSFERRED_POINTS)
    direct = {r["peer"]: r["points_change"] for r in points.points_change(tp).collect()}
    via_pairs = {r["peer"]: r["points_change"] for r in points.points_change_from_pairs(tp).collect()}
    assert sum(direct.values()) == 0
    assert direct == via_pairs


def test_update_points_ledger_is_the_same_for_any_split(spark):
    checks = spark.createDataFrame(
        [(1, "ann", "C1", dt.date(2024, 1, 1)), (2, "bob", "C1", dt.date(2024, 1, 2))], schemas.CHECKS
    )
    ledger = spark.createDataFrame([(1, "bob", "ann", 2), (2, "bob", "ann", None)], schemas.TRANSFERRED_POINTS)
    reviews = [(10, 1, "bob", "Start", 100), (11, 1, "bob", "Success", 200), (12, 2, "cy", None, 300), (12, 2, "cy", None, 300)]
    whole = points.update_points_ledger(ledger, spark.createDataFrame(reviews, schemas.P2P), checks)
    step = points.update_points_ledger(ledger, spark.createDataFrame(reviews[:1], schemas.P2P), checks)
    step = points.update_points_ledger(step, spark.createDataFrame(reviews[1:3], schemas.P2P), checks)
    assert sorted(whole.collect()) == sorted(step.collect())
    assert {(r[0], r[1]): r[2] for r in whole.collect()} == {("bob", "ann"): 3, ("cy", "bob"): 1}


@SETTINGS
@given(st.lists(st.tuples(st.booleans(), st.booleans()), min_size=1, max_size=150), st.integers(1, 5))
def test_rank_flags_numbers_each_flag_densely(spark, flags, buckets):
    from peerlens.functions.numbering import rank_flags

    rows = [(i * 3 - 50, a, b) for i, (a, b) in enumerate(flags)]
    df = spark.createDataFrame(rows, "seq long, a boolean, b boolean")
    starts = {"ra": spark.createDataFrame([(7,)], "offset long"), "rb": spark.createDataFrame([(0,)], "offset long")}
    got = {r["seq"]: (r["ra"], r["rb"]) for r in rank_flags(df, "seq", {"ra": F.col("a"), "rb": F.col("b")}, starts, buckets).collect()}
    want, na, nb = {}, 7, 0
    for seq, a, b in rows:
        na += a
        nb += b
        want[seq] = (na if a else None, nb if b else None)
    assert got == want


def test_lucky_days_shrink_as_the_run_length_grows(spark):
    import os

    from peerlens.plans import reports

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    previous = None
    for n in (1, 2, 3, 5, 8):
        days = {r[0] for r in reports.lucky_days(spark, base, n=n).collect()}
        literal = {r[0] for r in reports.lucky_days_literal(spark, base, n=n).collect()}
        if previous is not None:
            assert days <= previous[0] and literal <= previous[1]
        previous = (days, literal)
