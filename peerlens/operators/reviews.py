"""Review and autotest stage analytics: load, durations and workflow anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.functions.columns import FAILURE, SUCCESS, is_result, is_start
from peerlens.functions.dedup import distinct_by_id


def checker_daily_load(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Reviews started per reviewer and day (the day is the check's date)."""
    starts = distinct_by_id(p2p.filter(is_start("state")).select("id", "check_id", "checking_peer"), by=["check_id"])
    dated = starts.join(checks.select(F.col("id").alias("check_id"), F.col("check_date").alias("day")), "check_id")
    return dated.groupBy("checking_peer", "day").agg(F.count(F.lit(1)).alias("reviews"))


def review_durations(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Per finished review: earliest start, earliest result, duration and result.

    A Failure wins a time tie between result rows.  ``checking_peer`` is the
    reviewer of the earliest start row.  Min / min_by are insensitive to
    repeated rows, so no de-duplication is needed.
    """
    s = F.col("state")
    start_key = F.when(is_start(s), F.struct(F.col("time_s"), F.col("id")))
    result_key = F.when(is_result(s), F.struct(F.col("time_s"), F.when(s == FAILURE, 0).otherwise(1).alias("rank")))
    per_check = p2p.groupBy("check_id").agg(
        F.min(F.when(is_start(s), F.col("time_s"))).alias("start_s"),
        F.min(F.when(is_result(s), F.col("time_s"))).alias("end_s"),
        F.min_by(F.when(is_start(s), F.col("checking_peer")), start_key).alias("checking_peer"),
        F.min_by(F.when(is_result(s), s), result_key).alias("result"),
    )
    finished = per_check.filter(F.col("start_s").isNotNull() & F.col("end_s").isNotNull())
    known = finished.join(checks.select(F.col("id").alias("check_id")), "check_id", "left_semi")
    return known.select(
        "check_id",
        "checking_peer",
        F.col("start_s").cast("int").alias("start_s"),
        F.col("end_s").cast("int").alias("end_s"),
        (F.col("end_s") - F.col("start_s")).cast("int").alias("duration_s"),
        "result",
    )


def open_reviews(p2p: DataFrame) -> DataFrame:
    """(check_id, checking_peer) reviews with a start row and no result row by that reviewer."""
    s = F.col("state")
    per_review = p2p.groupBy("check_id", "checking_peer").agg(
        F.bool_or(is_start(s)).alias("started"), F.bool_or(F.coalesce(is_result(s), F.lit(False))).alias("finished")
    )
    return per_review.filter(F.col("started") & ~F.col("finished")).select("check_id", "checking_peer")


def open_review_conflicts(checks: DataFrame, p2p: DataFrame) -> DataFrame:
    """Reviewer-peer-task trios with more than one unfinished review at once."""
    trios = open_reviews(p2p).join(
        checks.select(F.col("id").alias("check_id"), F.col("peer").alias("checked_peer"), "task"), "check_id"
    )
    per_trio = trios.groupBy("checking_peer", "checked_peer", "task").agg(F.count(F.lit(1)).alias("open_reviews"))
    return per_trio.filter(F.col("open_reviews") > 1)


def autotests_without_passed_review(autotests: DataFrame, p2p: DataFrame) -> DataFrame:
    """Autotest rows whose check has no successful review row."""
    passed = p2p.filter(F.col("state") == SUCCESS).select("check_id")
    return autotests.join(passed, "check_id", "left_anti").select("id", "check_id", "state", "time_s")


def unpaired_stage_rows(p2p: DataFrame, autotests: DataFrame) -> DataFrame:
    """(check, stage) groups that are not one start row plus at most one result row.

    NULL state counts as Start; repeated ids count once; checks missing from
    ``checks`` are included.
    """
    rows = distinct_by_id(p2p.select("id", "check_id", "state"), by=["check_id"]).select(
        "check_id", F.lit("p2p").alias("stage"), "state"
    ).unionByName(autotests.select("check_id", F.lit("autotest").alias("stage"), "state"))
    s = F.col("state")
    per = rows.groupBy("check_id", "stage").agg(
        F.count_if(is_start(s)).alias("starts"),
        F.count_if(F.coalesce(is_result(s), F.lit(False))).alias("results"),
        F.count_if(s.isNotNull() & ~s.isin("Start", SUCCESS, FAILURE)).alias("others"),
    )
    fine = (F.col("starts") == 1) & (F.col("results") <= 1) & (F.col("others") == 0)
    return per.filter(~fine)


def distinct_reviewers_per_task_approx(checks: DataFrame, p2p: DataFrame, lg_k: int = 13) -> DataFrame:
    """Approximate distinct reviewers and distinct reviewed peers per task.

    DataSketches HLL sketches (``2**lg_k`` buckets, about 1.2% relative error
    at 13) merge map-side, so only per-partition sketches are shuffled by
    task, however few tasks there are.
    """
    def distinct(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))

    by_task = checks.select(F.col("id").alias("check_id"), "task", "peer")
    reviewers = p2p.select("check_id", "checking_peer").join(by_task, "check_id").groupBy("task").agg(
        distinct(F.col("checking_peer")).alias("reviewers")
    )
    peers = by_task.groupBy("task").agg(distinct(F.col("peer")).alias("peers"))
    return peers.join(reviewers, "task", "left").select(
        "task", F.coalesce("reviewers", F.lit(0)).cast("long").alias("reviewers"), F.col("peers").cast("long")
    )


def reviewer_pass_bias(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Per reviewer: finished reviews, the share passed, and how far it lies from the tasks' norm.

    A finished review is a (check, reviewer) with a result row (Failure wins
    if both).  ``expected_share`` is the mean, over the reviewer's finished
    reviews, of the pass share of the reviewed task across all reviewers;
    ``bias`` is the difference in percentage points.
    """
    s = F.col("state")
    results = p2p.filter(is_result(s)).groupBy("check_id", "checking_peer").agg(
        (~F.bool_or(s == FAILURE)).alias("passed")
    )
    reviewed = results.join(checks.select(F.col("id").alias("check_id"), "task"), "check_id")
    passed = F.when(F.col("passed"), 1).otherwise(0)
    # counted per reviewer and task first, so that a popular task is a few rows when the shares are joined
    counts = reviewed.groupBy("checking_peer", "task").agg(F.count(F.lit(1)).alias("n"), F.sum(passed).alias("_passed"))
    norms = counts.groupBy("task").agg((F.sum("_passed") / F.sum("n")).alias("task_share"))
    per = counts.join(norms, "task").groupBy("checking_peer").agg(
        F.sum("n").alias("finished_reviews"),
        F.sum("_passed").alias("_passed"),
        (F.sum(F.col("n") * F.col("task_share")) / F.sum("n")).alias("_expected"),
    )
    share = F.col("_passed") * 100.0 / F.col("finished_reviews")
    expected = F.col("_expected") * 100.0
    return per.select(
        "checking_peer",
        F.col("finished_reviews").cast("long"),
        F.round(share, 3).alias("pass_share"),
        F.round(expected, 3).alias("expected_share"),
        F.round(share - expected, 3).alias("bias"),
    )


def stale_open_reviews(checks: DataFrame, p2p: DataFrame, as_of, days: int) -> DataFrame:
    """Per reviewer: reviews still open more than ``days`` days after their check's date.

    Open means a start row by the reviewer and no result row by them (as in
    :func:`open_reviews`); age is counted from the check date to ``as_of``.
    """
    opened = open_reviews(p2p).join(checks.select(F.col("id").alias("check_id"), "check_date"), "check_id")
    aged = opened.withColumn("days_open", F.datediff(F.lit(as_of).cast("date"), F.col("check_date")))
    return (
        aged.filter(F.col("days_open") > days)
        .groupBy("checking_peer")
        .agg(F.count(F.lit(1)).alias("stale_reviews"), F.max("days_open").cast("int").alias("oldest_days"))
    )


def checker_response_times(p2p: DataFrame, checks: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per reviewer: reviews with a known submission and the median seconds from it to the review's start.

    A review starts on its check's date at the reviewer's earliest start row.
    Submissions entered after the start give negative waits, which count.
    Equal waits are counted together and then sorted per reviewer, which
    spills to disk for a very busy one instead of filling a task's memory.
    """
    starts = p2p.filter(is_start("state")).groupBy("check_id", "checking_peer").agg(F.min("time_s").alias("start_s"))
    submitted = submissions.join(checks.select(F.col("id").alias("check_id"), "check_date"), "check_id")
    at = F.col("submitted_at")
    submitted_s = F.hour(at) * 3600 + F.minute(at) * 60 + F.expr("extract(SECOND FROM submitted_at)")
    days = F.datediff("check_date", F.to_date(at))
    wait = (days.cast("long") * 86400 + F.col("start_s") - submitted_s).cast("double")
    waits = starts.join(submitted, "check_id").groupBy("checking_peer", wait.alias("wait")).agg(
        F.count(F.lit(1)).alias("n"), F.count(wait).alias("known"))
    reviewer = Window.partitionBy("checking_peer")
    placed = waits.withColumn("up_to", F.sum("known").over(reviewer.orderBy("wait"))).withColumn("all", F.sum("known").over(reviewer))
    lower, upper = F.floor((F.col("all") + 1) / 2), F.floor(F.col("all") / 2) + 1  # places of the middle waits, from 1

    def at(place: Column) -> Column:
        return F.max(F.when((place <= F.col("up_to")) & (place > F.col("up_to") - F.col("known")), F.col("wait")))

    return placed.groupBy("checking_peer").agg(F.sum("n").alias("reviews"), ((at(lower) + at(upper)) / 2).alias("median_wait_s"))


def mutual_review_pairs(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Pairs of peers who reviewed each other, with the reviews and passes in both directions.

    A review counts once it has started; it is passed with a Success and no
    Failure row of the same reviewer.
    """
    s = F.col("state")
    per_review = p2p.groupBy("check_id", "checking_peer").agg(
        F.bool_or(is_start(s)).alias("started"),
        (F.coalesce(F.bool_or(s == SUCCESS), F.lit(False)) & ~F.coalesce(F.bool_or(s == FAILURE), F.lit(False))).alias("passed"),
    ).filter("started")
    reviewed = per_review.join(checks.select(F.col("id").alias("check_id"), "peer"), "check_id").filter("checking_peer <> peer")
    by_a = F.col("checking_peer") < F.col("peer")
    counts = [F.count_if(who & what).alias(name) for who, what, name in (
        (by_a, F.lit(True), "a_reviews"), (by_a, F.col("passed"), "a_passed"),
        (~by_a, F.lit(True), "b_reviews"), (~by_a, F.col("passed"), "b_passed"))]
    pair = F.least("checking_peer", "peer").alias("peer_a"), F.greatest("checking_peer", "peer").alias("peer_b")
    return reviewed.groupBy(*pair).agg(*counts).filter("a_reviews > 0 AND b_reviews > 0")
