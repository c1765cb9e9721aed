"""Check outcomes and completions: the facts most queries start from.

A check is one attempt of a peer at a task.  Its review stage (``p2p``) and
optional autotest stage (``autotests``) each log a Start row and a result
row.  The outcome of a check is

* ``Failure`` if any review or autotest row failed;
* ``Success`` if a review row succeeded and the check either has no autotest
  rows or an autotest row succeeded;
* ``Pending`` otherwise.

All flags are idempotent (``bool_or``, ``min``), so repeated stage rows need
no de-duplication, and they are computed in one aggregation over both stages
keyed by ``check_id``; the join to ``checks`` then reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.columns import FAILURE, SUCCESS, is_start


def _any(cond):
    return F.bool_or(F.coalesce(cond, F.lit(False)))


def flag_aggregates() -> list[F.Column]:
    """The flags of a check over rows with ``state``, ``time_s`` and ``is_review``; NULL there marks rows of neither stage."""
    r, s = F.col("is_review"), F.col("state")
    return [
        _any(s == FAILURE).alias("any_failure"),
        _any(r & (s == SUCCESS)).alias("review_success"),
        _any(~r).alias("has_autotest"),
        _any(~r & (s == SUCCESS)).alias("autotest_success"),
        F.min(F.when(r & is_start(s), F.col("time_s"))).alias("start_s"),
    ]


def stage_flags(p2p: DataFrame, autotests: DataFrame | None = None) -> DataFrame:
    """Per ``check_id``: failure / success flags of both stages and the review start time."""
    review = p2p.select("check_id", "state", "time_s", F.lit(True).alias("is_review"))
    stages = review
    if autotests is not None:
        auto = autotests.select("check_id", "state", "time_s", F.lit(False).alias("is_review"))
        stages = review.unionByName(auto)
    return stages.groupBy("check_id").agg(*flag_aggregates())


def outcome_of(flags_prefix: str = "") -> F.Column:
    """The outcome expression over the columns produced by :func:`stage_flags`."""
    def c(name):
        return F.coalesce(F.col(flags_prefix + name), F.lit(False))

    return (
        F.when(c("any_failure"), F.lit(FAILURE))
        .when(c("review_success") & (~c("has_autotest") | c("autotest_success")), F.lit(SUCCESS))
        .otherwise(F.lit("Pending"))
    )


def check_outcomes(checks: DataFrame, p2p: DataFrame, autotests: DataFrame) -> DataFrame:
    """One row per check: ``check_id, peer, task, check_date, start_s, outcome``.

    Stage rows of unknown checks are ignored.
    """
    flags = stage_flags(p2p, autotests)
    return (
        checks.select(F.col("id").alias("check_id"), "peer", "task", "check_date")
        .join(flags, "check_id", "left")
        .select(
            "check_id",
            "peer",
            "task",
            "check_date",
            F.col("start_s").cast("int").alias("start_s"),
            outcome_of().alias("outcome"),
        )
    )


def awarded_check_ids(xp: DataFrame) -> DataFrame:
    """Distinct ids of checks with at least one XP row."""
    return xp.select("check_id").distinct()


def completions(checks: DataFrame, xp: DataFrame) -> DataFrame:
    """Checks that earned XP: ``check_id, peer, task, check_date``.

    A peer completed a task when some check of the peer for it has an XP row.
    """
    return checks.join(xp, checks["id"] == xp["check_id"], "left_semi").select(
        F.col("id").alias("check_id"), "peer", "task", "check_date"
    )


def completed_pairs(checks: DataFrame, xp: DataFrame) -> DataFrame:
    """Distinct ``(peer, task)`` completions with the latest completion date ``day``."""
    return completions(checks, xp).groupBy("peer", "task").agg(F.max("check_date").alias("day"))
