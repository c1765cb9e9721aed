"""Curriculum progress: XP, completions, blocks, pass rates and streaks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.functions.columns import FAILURE, SUCCESS, block_of, is_root, percent
from peerlens.functions.runs import longest_runs
from peerlens.operators.outcomes import awarded_check_ids, check_outcomes, completed_pairs, completions


# -- XP ---------------------------------------------------------------------


def completed_tasks(checks: DataFrame, xp: DataFrame) -> DataFrame:
    """Every XP award with the peer and task of its check; retakes and repeat awards kept.

    Awards of unknown checks are dropped; no admission rule is applied.
    """
    return xp.join(checks, xp["check_id"] == checks["id"], "inner").select(
        "peer", "task", F.col("xp_amount").alias("xp")
    )


def xp_totals(checks: DataFrame, xp: DataFrame) -> DataFrame:
    """Per peer: the sum of all its checks' XP awards (``peer, xp`` bigint)."""
    return (
        xp.join(checks, xp["check_id"] == checks["id"], "inner")
        .groupBy("peer")
        .agg(F.sum(F.col("xp_amount").cast("long")).alias("xp"))
    )


def top_xp_peer(checks: DataFrame, xp: DataFrame) -> DataFrame:
    """The peer with the largest XP total; ties go to the smallest nickname."""
    return xp_totals(checks, xp).orderBy(F.desc("xp"), F.asc("peer")).limit(1)


def xp_leaderboard(checks: DataFrame, xp: DataFrame, size: int = 10) -> DataFrame:
    """Peers ranked by XP total; every peer whose rank is at most ``size``.

    ``rank`` is 1 + the number of peers with a strictly larger total, so ties
    at the boundary all appear.  The top ``size`` totals are found with a
    distributed top-k; every peer strictly above the boundary is among them,
    so the ranks of those at most ``size`` values follow from them alone and
    the table that carries them has at most ``size`` rows.
    """
    totals = xp_totals(checks, xp)
    top = totals.orderBy(F.desc("xp"), F.asc("peer")).limit(size).select("xp")
    # at most `size` rows: rank among them = 1 + rows strictly above
    value_rank = (
        top.withColumn("rank", F.rank().over(Window.orderBy(F.desc("xp"))).cast("int"))
        .dropDuplicates(["xp"])
        .filter(F.col("rank") <= size)
    )
    return totals.join(F.broadcast(value_rank), "xp", "inner").select("peer", "xp", "rank")


# -- busiest task per day ---------------------------------------------------


def top_task_per_day(checks: DataFrame) -> DataFrame:
    """The most checked task(s) of each day, any outcome, all ties; sorted by day, task."""
    counts = checks.groupBy(F.col("check_date").alias("day"), "task").agg(F.count(F.lit(1)).alias("n"))
    per_day = Window.partitionBy("day")
    return (
        counts.withColumn("top", F.max("n").over(per_day))
        .filter(F.col("n") == F.col("top"))
        .select("day", "task")
        .orderBy("day", "task")
    )


# -- blocks -----------------------------------------------------------------


def block_tasks(tasks: DataFrame) -> DataFrame:
    """``title, block`` for every task."""
    return tasks.select("title", block_of("title").alias("block"))


def _finishers(members: DataFrame, checks: DataFrame, xp: DataFrame) -> DataFrame:
    """Peers who completed every task of a block.

    ``members`` holds ``title, block`` pairs.  Completions are reduced to one
    row per (peer, task) before the per-block count, so the count is a plain
    count and no distinct aggregation is needed.
    """
    sizes = members.groupBy("block").agg(F.count(F.lit(1)).alias("block_size"))
    done = completed_pairs(checks, xp).join(members, F.col("task") == F.col("title"), "inner")
    per_peer = done.groupBy("block", "peer").agg(
        F.count(F.lit(1)).alias("completed"), F.max("day").alias("day")
    )
    return per_peer.join(sizes, "block").filter(F.col("completed") == F.col("block_size"))


def all_block_finishers(tasks: DataFrame, checks: DataFrame, xp: DataFrame) -> DataFrame:
    """For every block: the peers who completed all its tasks and their finishing day."""
    return _finishers(block_tasks(tasks), checks, xp).select("block", "peer", "day")


def block_finishers(tasks: DataFrame, checks: DataFrame, xp: DataFrame, block: str, mode: str = "spec") -> DataFrame:
    """Peers who completed every task of ``block``, with the latest completion day.

    ``mode="spec"``: the block is the title's leading letters (``C`` excludes
    ``CPP``).  ``mode="literal"``: every title starting with ``block``.
    Sorted by day, then peer.
    """
    if mode == "literal":
        members = tasks.filter(F.col("title").startswith(block)).select("title", F.lit(block).alias("block"))
    else:
        members = block_tasks(tasks).filter(F.col("block") == block)
    return _finishers(members, checks, xp).select("peer", "day").orderBy("day", "peer")


def peer_block_progress(tasks: DataFrame, checks: DataFrame, xp: DataFrame) -> DataFrame:
    """Per peer and attempted block: completed tasks, block size and completion share."""
    members = block_tasks(tasks)
    sizes = members.groupBy("block").agg(F.count(F.lit(1)).alias("block_tasks"))
    awarded = awarded_check_ids(xp).withColumn("awarded", F.lit(True))
    per_task = (
        checks.join(members, F.col("task") == F.col("title"), "inner")
        .join(awarded, checks["id"] == awarded["check_id"], "left")
        .groupBy("peer", "block", "task")
        .agg(F.bool_or(F.coalesce(F.col("awarded"), F.lit(False))).alias("done"))
    )
    per_block = per_task.groupBy("peer", "block").agg(F.count_if(F.col("done")).alias("completed"))
    return per_block.join(sizes, "block").select(
        "peer",
        "block",
        F.col("completed").cast("long").alias("completed"),
        F.col("block_tasks").cast("long").alias("block_tasks"),
        percent(F.col("completed"), F.col("block_tasks")).alias("share"),
    )


def started_blocks(peers: DataFrame, tasks: DataFrame, checks: DataFrame) -> DataFrame:
    """Distinct ``peer, block``: the blocks in which each nickname of ``peers`` has a check."""
    attempts = checks.select("peer", "task").join(block_tasks(tasks), F.col("task") == F.col("title")).select("peer", "block").distinct()
    return attempts.join(peers, F.col("peer") == F.col("nickname"), "left_semi")


def block_start_flags(peers: DataFrame, checks: DataFrame, tasks: DataFrame | None, block1: str, block2: str, mode: str) -> DataFrame:
    """Per nickname in ``peers``: whether it has a check in block 1 and in block 2."""
    if mode == "literal":
        in1 = F.col("task").startswith(block1)
        in2 = F.col("task").startswith(block2)
        attempts = checks
    else:
        # the block comes from the curriculum side of the join, not from a regex per check
        titles = block_tasks(tasks).filter(F.col("block").isin(block1, block2))
        attempts = checks.select("peer", "task").join(titles, F.col("task") == F.col("title"), "inner")
        in1 = F.col("block") == block1
        in2 = F.col("block") == block2
    flags = attempts.groupBy("peer").agg(
        F.bool_or(in1).alias("s1"), F.bool_or(in2).alias("s2")
    )
    return (
        peers.select("nickname")
        .join(flags, peers["nickname"] == flags["peer"], "left")
        .select(
            "nickname",
            F.coalesce("s1", F.lit(False)).alias("s1"),
            F.coalesce("s2", F.lit(False)).alias("s2"),
        )
    )


def block_start_shares(peers: DataFrame, tasks: DataFrame, checks: DataFrame, block1: str, block2: str, mode: str = "spec") -> DataFrame:
    """Percent of all peers by which of two blocks they started (any check, any outcome).

    ``mode="spec"``: four disjoint groups that sum to 100.  ``mode="literal"``:
    blocks are title prefixes, the first two groups include "both", and
    "neither" subtracts the overlap instead of adding it back.
    """
    flags = block_start_flags(peers, checks, tasks, block1, block2, mode)
    s1, s2 = F.col("s1"), F.col("s2")
    counts = flags.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(s1 & ~s2).alias("only1"),
        F.count_if(s2 & ~s1).alias("only2"),
        F.count_if(s1 & s2).alias("both"),
        F.count_if(~s1 & ~s2).alias("neither"),
        F.count_if(s1).alias("any1"),
        F.count_if(s2).alias("any2"),
    )
    n = F.col("n")
    if mode == "literal":
        neither = n - F.col("any1") - F.col("any2") - F.col("both")
        return counts.select(
            percent(F.col("any1"), n, 10).alias("started_block1"),
            percent(F.col("any2"), n, 10).alias("started_block2"),
            percent(F.col("both"), n, 10).alias("started_both"),
            percent(neither, n, 10).alias("started_neither"),
        )
    return counts.select(
        percent(F.col("only1"), n).alias("started_block1"),
        percent(F.col("only2"), n).alias("started_block2"),
        percent(F.col("both"), n).alias("started_both"),
        percent(F.col("neither"), n).alias("started_neither"),
    )


def block_start_shares_approx(peers: DataFrame, tasks: DataFrame, checks: DataFrame, block1: str, block2: str, lg_k: int = 16) -> DataFrame:
    """Block start shares from theta sketches, for very large peer sets.

    One pass over the checks of the two blocks and one over ``peers`` build
    mergeable sketches (samples of ``2**lg_k`` names), so no rows are shuffled
    by peer.  The sketches are intersected with that of ``peers``; a share of
    the sample is off by about 0.2 percentage points.  The shares sum to 100,
    and up to ``2**lg_k`` names they are exact.
    """
    titles = block_tasks(tasks).filter(F.col("block").isin(block1, block2))
    attempts = checks.select("peer", "task").join(titles, F.col("task") == F.col("title"), "inner")

    def started(block: str, name: str) -> Column:
        return F.theta_sketch_agg(F.when(F.col("block") == block, F.col("peer")), lg_k).alias(name)

    everybody = peers.agg(F.theta_sketch_agg("nickname", lg_k).alias("all"))
    sketches = everybody.crossJoin(attempts.agg(started(block1, "b1"), started(block2, "b2")))
    in1, in2 = F.theta_intersection("all", "b1"), F.theta_intersection("all", "b2")
    parts = sketches.select(
        F.theta_sketch_estimate(F.theta_difference(in1, "b2")).alias("started_block1"),
        F.theta_sketch_estimate(F.theta_difference(in2, "b1")).alias("started_block2"),
        F.theta_sketch_estimate(F.theta_intersection(in1, in2)).alias("started_both"),
        F.theta_sketch_estimate(F.theta_difference(F.theta_difference("all", "b1"), "b2")).alias("started_neither"),
    )
    total = reduce(Column.__add__, (F.col(name) for name in parts.columns))
    return parts.select(*(percent(F.col(name), total).alias(name) for name in parts.columns))


# -- birthdays --------------------------------------------------------------


def _birthday_checks(peers: DataFrame, checks: DataFrame) -> DataFrame:
    """Checks made on the checked peer's birthday (29 February matches only itself)."""
    return checks.join(
        peers,
        (checks["peer"] == peers["nickname"])
        & (F.month("check_date") == F.month("birthday"))
        & (F.dayofmonth("check_date") == F.dayofmonth("birthday")),
        "inner",
    )


def birthday_check_shares(peers: DataFrame, checks: DataFrame, p2p: DataFrame, autotests: DataFrame, xp: DataFrame | None = None, mode: str = "spec") -> DataFrame:
    """Percent of peers who passed, and who failed, a check on their birthday.

    ``mode="spec"``: distinct peers by check outcome; Pending counts for
    neither.  ``mode="literal"``: counts birthday checks, with an XP row as
    passed and without one as failed (values can exceed 100).
    """
    n = peers.agg(F.count(F.lit(1)).alias("n"))
    if mode == "literal":
        awarded = awarded_check_ids(xp).withColumn("awarded", F.lit(True))
        bday = _birthday_checks(peers, checks).join(awarded, F.col("id") == F.col("check_id"), "left")
        counts = bday.agg(
            F.count_if(F.col("awarded").isNotNull()).alias("ok"),
            F.count_if(F.col("awarded").isNull()).alias("bad"),
        )
        return n.crossJoin(counts).select(
            percent(F.col("ok"), F.col("n"), 10).alias("successful"),
            percent(F.col("bad"), F.col("n"), 10).alias("unsuccessful"),
        )
    # few checks fall on a birthday: only their stage rows are grouped
    bday = _birthday_checks(peers, checks).select(checks.columns)
    ids = bday.select(F.col("id").alias("check_id"))
    outcomes = check_outcomes(bday, p2p.join(ids, "check_id", "left_semi"), autotests.join(ids, "check_id", "left_semi"))
    per_peer = outcomes.groupBy("peer").agg(
        F.bool_or(F.col("outcome") == SUCCESS).alias("ok"), F.bool_or(F.col("outcome") == FAILURE).alias("bad")
    )
    counts = per_peer.agg(F.count_if("ok").alias("ok"), F.count_if("bad").alias("bad"))
    return n.crossJoin(counts).select(
        percent(F.col("ok"), F.col("n")).alias("successful"),
        percent(F.col("bad"), F.col("n")).alias("unsuccessful"),
    )


# -- task combinations ------------------------------------------------------


def passed_two_not_third(checks: DataFrame, xp: DataFrame, task1: str, task2: str, task3: str, mode: str = "spec") -> DataFrame:
    """Peers who completed task1 and task2 but not task3.

    ``mode="literal"``: the third test is "completed some task other than
    task3".
    """
    done = completions(checks, xp).select("peer", "task")
    t = F.col("task")
    if mode == "literal":
        third = F.bool_or(t != task3)
    else:
        done = done.filter(t.isin(task1, task2, task3))
        third = ~F.bool_or(t == task3)
    flags = done.groupBy("peer").agg(
        F.bool_or(t == task1).alias("a"), F.bool_or(t == task2).alias("b"), third.alias("c")
    )
    return flags.filter(F.col("a") & F.col("b") & F.col("c")).select("peer")


# -- pass rates, available tasks, report ------------------------------------


def task_pass_rates(tasks: DataFrame, checks: DataFrame, p2p: DataFrame, autotests: DataFrame) -> DataFrame:
    """Per task in ``tasks``: checks by outcome and the pass share of finished checks."""
    o = F.col("outcome")
    per_task = check_outcomes(checks, p2p, autotests).groupBy("task").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(o == SUCCESS).alias("successes"),
        F.count_if(o == FAILURE).alias("failures"),
        F.count_if(o == "Pending").alias("pending"),
    )
    joined = tasks.select(F.col("title").alias("task")).join(per_task, "task", "left")
    z = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("checks", "successes", "failures", "pending")]
    out = joined.select("task", *z)
    return out.withColumn("pass_rate", percent(F.col("successes"), F.col("successes") + F.col("failures")))


def available_tasks(peers: DataFrame, tasks: DataFrame, checks: DataFrame, xp: DataFrame) -> DataFrame:
    """Per peer, the tasks open now: prerequisite completed, task not yet completed.

    Roots (parent NULL or ``None``) are open to everyone; a task whose parent
    is not a task is never open.  The root titles are gathered into one
    small array (the curriculum's roots) and exploded per peer.
    """
    titles = tasks.select(F.col("title").alias("known"))
    done = (
        completed_pairs(checks, xp)
        .join(peers, F.col("peer") == F.col("nickname"), "left_semi")
        .join(titles, F.col("task") == F.col("known"), "left_semi")
        .select("peer", "task")
    )
    children = tasks.filter(~is_root("parent_task")).select(
        F.col("title").alias("child"), F.col("parent_task")
    )
    via_parent = done.join(children, F.col("task") == F.col("parent_task"), "inner").select(
        "peer", F.col("child").alias("task")
    )
    roots = tasks.filter(is_root("parent_task")).agg(F.collect_set("title").alias("roots"))
    via_root = peers.select(F.col("nickname").alias("peer")).crossJoin(F.broadcast(roots)).select(
        "peer", F.explode("roots").alias("task")
    )
    open_ = via_parent.unionByName(via_root).distinct()
    return open_.join(done, ["peer", "task"], "left_anti")


def peer_progress_report(peers: DataFrame, checks: DataFrame, p2p: DataFrame, autotests: DataFrame, xp: DataFrame, transferred_points: DataFrame) -> DataFrame:
    """One line per peer: XP, completed tasks, checks by outcome and points balance.

    Every part is aggregated per peer first, so the final joins combine
    one row per peer from each side.
    """
    from peerlens.operators.points import points_change

    awards = xp.join(checks, xp["check_id"] == checks["id"], "inner")
    xp_part = awards.groupBy("peer").agg(
        F.sum(F.col("xp_amount").cast("long")).alias("total_xp"),
        F.count_distinct("task").alias("tasks_completed"),
    )
    o = F.col("outcome")
    outcome_part = check_outcomes(checks, p2p, autotests).groupBy("peer").agg(
        F.count_if(o == SUCCESS).alias("checks_success"),
        F.count_if(o == FAILURE).alias("checks_failure"),
        F.count_if(o == "Pending").alias("checks_pending"),
    )
    points_part = points_change(transferred_points, sort=False)
    base = peers.select(F.col("nickname").alias("peer"))
    out = base.join(xp_part, "peer", "left").join(outcome_part, "peer", "left").join(points_part, "peer", "left")
    cols = ["total_xp", "tasks_completed", "checks_success", "checks_failure", "checks_pending", "points_change"]
    return out.select("peer", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


# -- streaks ----------------------------------------------------------------


def lucky_days(checks: DataFrame, p2p: DataFrame, autotests: DataFrame, xp: DataFrame, tasks: DataFrame, n: int) -> DataFrame:
    """Days with at least ``n`` consecutive successful checks of high XP (see :func:`success_streaks`)."""
    return success_streaks(checks, p2p, autotests, xp, tasks).filter(F.col("longest") >= n).select("day").orderBy("day")


def success_streaks(checks: DataFrame, p2p: DataFrame, autotests: DataFrame, xp: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per day, the longest run of successful checks of high XP (``day, longest``).

    Per day, finished checks are taken in order of their review start (then
    check id); Pending checks and checks without a start are skipped.  A
    check continues a run if it succeeded and its largest award is at least
    80% of the task's maximum; any other finished check ends the run.
    """
    best_award = xp.groupBy("check_id").agg(F.max("xp_amount").alias("best_xp"))
    finished = (
        check_outcomes(checks, p2p, autotests)
        .filter(F.col("outcome").isin(SUCCESS, FAILURE) & F.col("start_s").isNotNull())
        .join(best_award, "check_id", "left")
        .join(tasks.select(F.col("title").alias("task"), "max_xp"), "task", "left")
    )
    good = (F.col("outcome") == SUCCESS) & F.coalesce(
        F.col("best_xp").cast("long") * 5 >= F.col("max_xp").cast("long") * 4, F.lit(False)
    )
    return longest_runs(
        finished.withColumnRenamed("check_date", "day"),
        group="day",
        bucket=F.floor(F.col("start_s") / 60),
        order=[F.col("start_s"), F.col("check_id")],
        good=good,
    )


def lucky_days_literal(checks: DataFrame, p2p: DataFrame, autotests: DataFrame, n: int) -> DataFrame:
    """Lucky days over raw stage rows: runs of consecutive ``Success`` rows per day.

    Distinct ``(check_id, state, time_s)`` rows of both stages, dated by their
    check, in order of time, check id and state (NULL last); every other row
    breaks a run.  No XP test.
    """
    stage_rows = (
        p2p.select("check_id", "state", "time_s")
        .unionByName(autotests.select("check_id", "state", "time_s"))
        .distinct()
    )
    dated = stage_rows.join(
        checks.select(F.col("id").alias("check_id"), F.col("check_date").alias("day")), "check_id", "inner"
    )
    runs = longest_runs(
        dated,
        group="day",
        bucket=F.floor(F.col("time_s") / 60),
        order=[F.col("time_s"), F.col("check_id"), F.col("state").asc_nulls_last()],
        good=F.coalesce(F.col("state") == SUCCESS, F.lit(False)),
    )
    return runs.filter(F.col("longest") >= n).select("day").orderBy("day")


# -- retakes ----------------------------------------------------------------


def task_retake_counts(checks: DataFrame, xp: DataFrame) -> DataFrame:
    """Per task: how many peers completed it, how many needed retakes, and the mean attempts.

    Attempts of a peer at a task are its checks in date order (then id); the
    attempts to pass are those up to and including the first check with an
    XP award.  Peers who never completed the task are not counted.
    """
    awarded = awarded_check_ids(xp).withColumn("awarded", F.lit(True))
    attempts = checks.select(F.col("id").alias("check_id"), "peer", "task", "check_date").join(awarded, "check_id", "left")
    w = Window.partitionBy("peer", "task").orderBy("check_date", "check_id")
    numbered = attempts.withColumn("attempt", F.row_number().over(w))
    first_pass = numbered.filter(F.col("awarded")).groupBy("peer", "task").agg(F.min("attempt").alias("needed"))
    per_task = first_pass.groupBy("task").agg(
        F.count(F.lit(1)).alias("peers_completed"),
        F.count_if(F.col("needed") > 1).alias("peers_with_retakes"),
        F.sum("needed").alias("_attempts"),
    )
    return per_task.select(
        "task",
        F.col("peers_completed").cast("long"),
        F.col("peers_with_retakes").cast("long"),
        (F.col("_attempts").cast("decimal(20,0)") / F.col("peers_completed")).cast("decimal(9,3)").alias("mean_attempts"),
    )


def block_completion_cohorts(tasks: DataFrame, checks: DataFrame, xp: DataFrame) -> DataFrame:
    """Per block and month of a peer's first check in it: how fast the cohort finished the block.

    A peer's start in a block is its earliest check of any of the block's
    tasks; it finished the block on the day it completed the last of them
    (as in :func:`all_block_finishers`).  Shares are percent of the cohort,
    rounded half up to 3 decimals.
    """
    members = block_tasks(tasks)
    starts = (
        checks.join(members, F.col("task") == F.col("title"), "inner")
        .groupBy("block", "peer")
        .agg(F.min("check_date").alias("started"))
    )
    finished = _finishers(members, checks, xp).select("block", "peer", F.col("day").alias("finished"))
    cohort = starts.join(finished, ["block", "peer"], "left").withColumn(
        "days", F.datediff("finished", "started")
    )
    grouped = cohort.groupBy("block", F.trunc("started", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("peers"),
        F.count_if(F.col("days") <= 30).alias("d30"),
        F.count_if(F.col("days") <= 60).alias("d60"),
        F.count_if(F.col("days") <= 90).alias("d90"),
    )
    return grouped.select(
        "block",
        "cohort_month",
        F.col("peers").cast("long"),
        percent(F.col("d30"), F.col("peers")).alias("within_30_days"),
        percent(F.col("d60"), F.col("peers")).alias("within_60_days"),
        percent(F.col("d90"), F.col("peers")).alias("within_90_days"),
    )


def task_progress_funnel(peers: DataFrame, tasks: DataFrame, checks: DataFrame, xp: DataFrame) -> DataFrame:
    """Per task: peers who could start it, started it and completed it, and the median days from its parent.

    A task is open to those who completed its parent, a root to everybody; a
    parent that is no task opens nothing.  Completion counts from the earliest
    check with an XP award.  Attempts shrink to one row per peer and task
    before they meet those at the parent.
    """
    awarded = awarded_check_ids(xp).select(F.col("check_id").alias("id"), F.lit(True).alias("awarded"))
    attempts = (
        checks.join(awarded, "id", "left")
        .groupBy("peer", "task")
        .agg(F.min(F.when(F.col("awarded"), F.col("check_date"))).alias("done"))
        .join(peers, F.col("peer") == F.col("nickname"), "left_semi")
    )
    curriculum = tasks.select(F.col("title").alias("task"), F.when(~is_root("parent_task"), F.col("parent_task")).alias("parent"))
    finished = attempts.filter(F.col("done").isNotNull())
    titles = tasks.select(F.col("title").alias("parent"))
    opened = finished.select("peer", F.col("task").alias("parent"), F.col("done").alias("parent_done")).join(titles, "parent", "left_semi")
    of_task = attempts.join(curriculum, "task").join(opened, ["peer", "parent"], "left")
    reached = of_task.filter(F.col("parent").isNull() | F.col("parent_done").isNotNull())
    counts = reached.groupBy("task").agg(
        F.count(F.lit(1)).alias("started"),
        F.count("done").alias("completed"),
        F.percentile(F.datediff("done", "parent_done"), F.lit(0.5)).alias("median_days"),
    )
    unlocked = opened.groupBy("parent").agg(F.count(F.lit(1)).alias("unlocked"))
    everybody = peers.agg(F.count(F.lit(1)).alias("everybody"))
    return (
        curriculum.join(unlocked, "parent", "left")
        .join(counts, "task", "left")
        .crossJoin(F.broadcast(everybody))
        .select(
            "task",
            F.coalesce(F.when(F.col("parent").isNull(), F.col("everybody")).otherwise(F.col("unlocked")), F.lit(0)).alias("unlocked"),
            F.coalesce("started", F.lit(0)).alias("started"),
            F.coalesce("completed", F.lit(0)).alias("completed"),
            "median_days",
        )
    )
