"""The whole school over time: one line per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.functions.columns import ENTRY, FAILURE, SUCCESS
from peerlens.operators.outcomes import check_outcomes

_COUNTS = ("checks", "successes", "failures", "active_peers", "reviewers", "xp", "campus_peers")


def _month(day: str) -> Column:
    return F.trunc(day, "month").alias("month")


def _distinct_by_month(rows: DataFrame, name: str, count: str) -> DataFrame:
    """Distinct names per month; each name is one row before the months are counted."""
    return rows.select("month", name).distinct().groupBy("month").agg(F.count(name).alias(count))


def school_month_report(checks: DataFrame, p2p: DataFrame, autotests: DataFrame, xp: DataFrame, time_tracking: DataFrame) -> DataFrame:
    """Per month with a check or a campus entry: checks and outcomes, active peers, reviewers, XP and visitors.

    Stage and XP rows count in the month of their check; those of unknown
    checks are ignored.  What a month lacks counts 0.
    """
    outcomes = check_outcomes(checks, p2p, autotests).groupBy(_month("check_date"), "peer").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("outcome") == SUCCESS).alias("successes"),
        F.count_if(F.col("outcome") == FAILURE).alias("failures"),
    ).groupBy("month").agg(
        *(F.sum(name).alias(name) for name in ("checks", "successes", "failures")), F.count("peer").alias("active_peers"))
    month_of = checks.select(F.col("id").alias("check_id"), _month("check_date"))
    entries = time_tracking.filter(F.col("state") == ENTRY).select(_month("visit_date"), "peer")
    parts = [
        outcomes,
        _distinct_by_month(p2p.select("check_id", "checking_peer").join(month_of, "check_id"), "checking_peer", "reviewers"),
        xp.join(month_of, "check_id").groupBy("month").agg(F.sum(F.col("xp_amount").cast("long")).alias("xp")),
        _distinct_by_month(entries, "peer", "campus_peers"),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy("month").agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNTS))
