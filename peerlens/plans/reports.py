"""Read-only reports over a folder of domain tables.

Every function takes ``(spark, base)`` where ``base`` is the folder holding
``<table>.parquet``, plus keyword parameters with the usual defaults, and
returns a lazy DataFrame.  ``*_literal`` variants compute the compatibility
definitions kept for existing reports (prefix blocks, one-way friendship,
counted checks, ...) where those differ from the documented ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from peerlens.operators import attendance as attendance_ops
from peerlens.operators import outcomes, points, progress, reviews, school, social, tree
from peerlens.sources.tables import read_table, read_tables

DAY = dt.date(2024, 3, 12)
YEAR_END = dt.date(2024, 8, 31)


def _t(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    tables = read_tables(spark, base, names)
    return [tables[n] for n in names]


# -- points -----------------------------------------------------------------


def net_points_by_pair(spark: SparkSession, base: str) -> DataFrame:
    """Net points per unordered peer pair."""
    return points.net_points_by_pair(read_table(spark, base, "transferred_points"))


def net_points_by_pair_literal(spark: SparkSession, base: str) -> DataFrame:
    """Pair summary pairing every forward row with every reverse row."""
    return points.net_points_by_pair(read_table(spark, base, "transferred_points"), mode="literal")


def points_change(spark: SparkSession, base: str) -> DataFrame:
    """Each peer's balance from the raw ledger."""
    return points.points_change(read_table(spark, base, "transferred_points"))


def points_change_from_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Each peer's balance from the net pair summary."""
    return points.points_change_from_pairs(read_table(spark, base, "transferred_points"))


def points_change_from_pairs_literal(spark: SparkSession, base: str) -> DataFrame:
    """Balances from the literal pair summary."""
    return points.points_change_from_pairs(read_table(spark, base, "transferred_points"), mode="literal")


def ledger_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Ledger pairs whose points differ from their review counts."""
    tp, p2p, checks = _t(spark, base, "transferred_points", "p2p", "checks")
    return points.ledger_reconciliation(tp, p2p, checks)


def peer_balance_history(spark: SparkSession, base: str) -> DataFrame:
    """Points earned and paid per peer and month, with the balance reached."""
    p2p, checks = _t(spark, base, "p2p", "checks")
    return points.peer_balance_history(p2p, checks)


# -- XP and progress --------------------------------------------------------


def task_progress_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Peers who could start, started and completed each task, and how long it took."""
    return progress.task_progress_funnel(*_t(spark, base, "peers", "tasks", "checks", "xp"))


def school_month_report(spark: SparkSession, base: str) -> DataFrame:
    """One line per month on checks, outcomes, XP, reviewers and campus use."""
    return school.school_month_report(*_t(spark, base, "checks", "p2p", "autotests", "xp", "time_tracking"))


def completed_tasks(spark: SparkSession, base: str) -> DataFrame:
    """Every XP award with the peer and task of its check."""
    checks, xp = _t(spark, base, "checks", "xp")
    return progress.completed_tasks(checks, xp)


def top_xp_peer(spark: SparkSession, base: str) -> DataFrame:
    """The peer with the largest XP total."""
    checks, xp = _t(spark, base, "checks", "xp")
    return progress.top_xp_peer(checks, xp)


def xp_leaderboard(spark: SparkSession, base: str, size: int = 10) -> DataFrame:
    """The peers with the most XP, ties sharing a rank."""
    checks, xp = _t(spark, base, "checks", "xp")
    return progress.xp_leaderboard(checks, xp, size)


def top_task_per_day(spark: SparkSession, base: str) -> DataFrame:
    """The most checked task(s) of each day."""
    return progress.top_task_per_day(read_table(spark, base, "checks"))


def check_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Success / Failure / Pending per check."""
    checks, p2p, autotests = _t(spark, base, "checks", "p2p", "autotests")
    return outcomes.check_outcomes(checks, p2p, autotests)


def block_finishers(spark: SparkSession, base: str, block: str = "C") -> DataFrame:
    """Peers who completed every task of a block."""
    tasks, checks, xp = _t(spark, base, "tasks", "checks", "xp")
    return progress.block_finishers(tasks, checks, xp, block)


def block_finishers_literal(spark: SparkSession, base: str, block: str = "C") -> DataFrame:
    """Block finishers where a block is any title prefix."""
    tasks, checks, xp = _t(spark, base, "tasks", "checks", "xp")
    return progress.block_finishers(tasks, checks, xp, block, mode="literal")


def all_block_finishers(spark: SparkSession, base: str) -> DataFrame:
    """Finishers of every block at once."""
    tasks, checks, xp = _t(spark, base, "tasks", "checks", "xp")
    return progress.all_block_finishers(tasks, checks, xp)


def peer_block_progress(spark: SparkSession, base: str) -> DataFrame:
    """Completed share of each attempted block per peer."""
    tasks, checks, xp = _t(spark, base, "tasks", "checks", "xp")
    return progress.peer_block_progress(tasks, checks, xp)


def block_start_shares(spark: SparkSession, base: str, block1: str = "SQL", block2: str = "A") -> DataFrame:
    """Percent of peers who started block 1 only, block 2 only, both or neither."""
    peers, tasks, checks = _t(spark, base, "peers", "tasks", "checks")
    return progress.block_start_shares(peers, tasks, checks, block1, block2)


def block_start_shares_literal(spark: SparkSession, base: str, block1: str = "SQL", block2: str = "A") -> DataFrame:
    """Block start shares with overlapping groups and prefix blocks."""
    peers, tasks, checks = _t(spark, base, "peers", "tasks", "checks")
    return progress.block_start_shares(peers, tasks, checks, block1, block2, mode="literal")


def block_start_shares_approx(spark: SparkSession, base: str, block1: str = "SQL", block2: str = "A") -> DataFrame:
    """Block start shares from approximate distinct counts."""
    peers, tasks, checks = _t(spark, base, "peers", "tasks", "checks")
    return progress.block_start_shares_approx(peers, tasks, checks, block1, block2)


def birthday_check_shares(spark: SparkSession, base: str) -> DataFrame:
    """Percent of peers who passed / failed a check on their birthday."""
    peers, checks, p2p, autotests = _t(spark, base, "peers", "checks", "p2p", "autotests")
    return progress.birthday_check_shares(peers, checks, p2p, autotests)


def birthday_check_shares_literal(spark: SparkSession, base: str) -> DataFrame:
    """Birthday shares counting checks, XP meaning passed."""
    peers, checks, xp = _t(spark, base, "peers", "checks", "xp")
    return progress.birthday_check_shares(peers, checks, None, None, xp, mode="literal")


def passed_two_not_third(
    spark: SparkSession, base: str, task1: str = "C2_text_stats", task2: str = "C3_ring_buffer", task3: str = "C5_tiny_printf"
) -> DataFrame:
    """Peers who completed task1 and task2 but never task3."""
    checks, xp = _t(spark, base, "checks", "xp")
    return progress.passed_two_not_third(checks, xp, task1, task2, task3)


def passed_two_not_third_literal(
    spark: SparkSession, base: str, task1: str = "C2_text_stats", task2: str = "C3_ring_buffer", task3: str = "C5_tiny_printf"
) -> DataFrame:
    """The same selection where the third test is 'completed some other task'."""
    checks, xp = _t(spark, base, "checks", "xp")
    return progress.passed_two_not_third(checks, xp, task1, task2, task3, mode="literal")


def task_pass_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per task: checks by outcome and pass share."""
    tasks, checks, p2p, autotests = _t(spark, base, "tasks", "checks", "p2p", "autotests")
    return progress.task_pass_rates(tasks, checks, p2p, autotests)


def available_tasks(spark: SparkSession, base: str) -> DataFrame:
    """Per peer, the tasks open to it now."""
    peers, tasks, checks, xp = _t(spark, base, "peers", "tasks", "checks", "xp")
    return progress.available_tasks(peers, tasks, checks, xp)


def peer_progress_report(spark: SparkSession, base: str) -> DataFrame:
    """One line per peer: XP, completions, outcomes and points."""
    peers, checks, p2p, autotests, xp, tp = _t(
        spark, base, "peers", "checks", "p2p", "autotests", "xp", "transferred_points"
    )
    return progress.peer_progress_report(peers, checks, p2p, autotests, xp, tp)


def block_completion_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Per block and start month: share of the cohort that finished within 30, 60 and 90 days."""
    tasks, checks, xp = _t(spark, base, "tasks", "checks", "xp")
    return progress.block_completion_cohorts(tasks, checks, xp)


def task_retake_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per task: completers, completers who needed retakes, mean attempts to pass."""
    checks, xp = _t(spark, base, "checks", "xp")
    return progress.task_retake_counts(checks, xp)


def lucky_days(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Days with at least n consecutive successful high-XP checks."""
    checks, p2p, autotests, xp, tasks = _t(spark, base, "checks", "p2p", "autotests", "xp", "tasks")
    return progress.lucky_days(checks, p2p, autotests, xp, tasks, n)


def lucky_days_literal(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Lucky days over raw stage rows."""
    checks, p2p, autotests = _t(spark, base, "checks", "p2p", "autotests")
    return progress.lucky_days_literal(checks, p2p, autotests, n)


# -- prerequisite tree ------------------------------------------------------


def task_depths(spark: SparkSession, base: str) -> DataFrame:
    """Number of prerequisites above each task."""
    return tree.task_depths(spark, read_table(spark, base, "tasks"))


def task_prerequisite_chains(spark: SparkSession, base: str) -> DataFrame:
    """Ordered prerequisite chain of each task."""
    return tree.task_prerequisite_chains(spark, read_table(spark, base, "tasks"))


def study_plan(spark: SparkSession, base: str, block: str = "SQL") -> DataFrame:
    """Per peer, the tasks still to do to finish a block, prerequisites first."""
    return tree.study_plan(spark, *_t(spark, base, "peers", "tasks", "checks", "xp"), block)


def task_tree_issues(spark: SparkSession, base: str) -> DataFrame:
    """Roots, missing parents and unreachable tasks."""
    return tree.task_tree_issues(spark, read_table(spark, base, "tasks"))


# -- social -----------------------------------------------------------------


def recommended_checkers(spark: SparkSession, base: str) -> DataFrame:
    """Reviewer most recommended by each peer's friends."""
    friends, recs = _t(spark, base, "friends", "recommendations")
    return social.recommended_checkers(friends, recs)


def recommended_checkers_literal(spark: SparkSession, base: str) -> DataFrame:
    """Recommended reviewers over one-way friendship with repeats counted."""
    peers, friends, recs = _t(spark, base, "peers", "friends", "recommendations")
    return social.recommended_checkers(friends, recs, peers, mode="literal")


def recommendation_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct recommenders per reviewer."""
    return social.recommendation_counts(read_table(spark, base, "recommendations"))


def friend_pairs_clean(spark: SparkSession, base: str) -> DataFrame:
    """Friendships as unordered, distinct, non-self pairs."""
    return social.friend_pairs_clean(read_table(spark, base, "friends"))


# -- reviews ----------------------------------------------------------------


def checker_daily_load(spark: SparkSession, base: str) -> DataFrame:
    """Reviews started per reviewer and day."""
    p2p, checks = _t(spark, base, "p2p", "checks")
    return reviews.checker_daily_load(p2p, checks)


def review_durations(spark: SparkSession, base: str) -> DataFrame:
    """Duration of every finished review."""
    p2p, checks = _t(spark, base, "p2p", "checks")
    return reviews.review_durations(p2p, checks)


def open_review_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Trios with more than one open review."""
    checks, p2p = _t(spark, base, "checks", "p2p")
    return reviews.open_review_conflicts(checks, p2p)


def autotests_without_passed_review(spark: SparkSession, base: str) -> DataFrame:
    """Autotest rows of checks without a successful review."""
    autotests, p2p = _t(spark, base, "autotests", "p2p")
    return reviews.autotests_without_passed_review(autotests, p2p)


def unpaired_stage_rows(spark: SparkSession, base: str) -> DataFrame:
    """Stages that are not one start plus at most one result."""
    p2p, autotests = _t(spark, base, "p2p", "autotests")
    return reviews.unpaired_stage_rows(p2p, autotests)


def reviewer_pass_bias(spark: SparkSession, base: str) -> DataFrame:
    """Per reviewer: pass share of finished reviews against the reviewed tasks' norm."""
    p2p, checks = _t(spark, base, "p2p", "checks")
    return reviews.reviewer_pass_bias(p2p, checks)


def checker_response_times(spark: SparkSession, base: str) -> DataFrame:
    """Per reviewer: the median wait from a check's submission to the start of the review."""
    p2p, checks, submissions = _t(spark, base, "p2p", "checks", "check_submissions")
    return reviews.checker_response_times(p2p, checks, submissions)


def mutual_review_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of peers who review each other, with how often each passed the other."""
    p2p, checks = _t(spark, base, "p2p", "checks")
    return reviews.mutual_review_pairs(p2p, checks)


def reviewer_trust_rank(spark: SparkSession, base: str) -> DataFrame:
    """Reviewers by recommendations, weighed by how recommended the recommender is."""
    return social.reviewer_trust_rank(read_table(spark, base, "recommendations"))


def stale_open_reviews(spark: SparkSession, base: str, as_of: dt.date = dt.date(2024, 9, 1), days: int = 30) -> DataFrame:
    """Per reviewer: reviews still open more than `days` days after their check date."""
    checks, p2p = _t(spark, base, "checks", "p2p")
    return reviews.stale_open_reviews(checks, p2p, as_of, days)


def distinct_reviewers_per_task_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct reviewers and reviewed peers per task."""
    checks, p2p = _t(spark, base, "checks", "p2p")
    return reviews.distinct_reviewers_per_task_approx(checks, p2p)


# -- attendance -------------------------------------------------------------
#
# ``attendance`` optionally names the folder written by
# ``maintenance.write_attendance_by_date``: it is already free of repeats and
# partitioned by visit_date, so the reports skip the de-duplication shuffle
# and date filters prune partitions.


def _visits(spark: SparkSession, base: str, attendance: str | None) -> tuple[DataFrame, bool]:
    if attendance:
        return spark.read.parquet(attendance), True
    return read_table(spark, base, "time_tracking"), False


def peers_stayed_all_day(spark: SparkSession, base: str, day: dt.date = DAY, attendance: str | None = None) -> DataFrame:
    """Peers who did not step out on a given day."""
    tt, dedup = _visits(spark, base, attendance)
    return attendance_ops.peers_stayed_all_day(tt, day, deduplicated=dedup)


def peers_stayed_all_day_literal(spark: SparkSession, base: str, day: dt.date = DAY, attendance: str | None = None) -> DataFrame:
    """Peers with one entry and no exit on a given day."""
    tt, dedup = _visits(spark, base, attendance)
    return attendance_ops.peers_stayed_all_day(tt, day, mode="literal", deduplicated=dedup)


def early_arrivals(spark: SparkSession, base: str, before_s: int = 9 * 3600, n: int = 20, attendance: str | None = None) -> DataFrame:
    """Peers who entered before a time at least n times."""
    tt, dedup = _visits(spark, base, attendance)
    return attendance_ops.early_arrivals(tt, before_s, n, deduplicated=dedup)


def frequent_leavers(
    spark: SparkSession, base: str, days: int = 30, times: int = 5, as_of: dt.date = YEAR_END, attendance: str | None = None
) -> DataFrame:
    """Peers who stepped out more than `times` times in the last `days` days."""
    tt, dedup = _visits(spark, base, attendance)
    return attendance_ops.frequent_leavers(tt, days, times, as_of, deduplicated=dedup)


def frequent_leavers_literal(
    spark: SparkSession, base: str, days: int = 30, times: int = 5, as_of: dt.date = YEAR_END, attendance: str | None = None
) -> DataFrame:
    """Frequent leavers counting every exit with no upper date bound."""
    tt, dedup = _visits(spark, base, attendance)
    return attendance_ops.frequent_leavers(tt, days, times, as_of, mode="literal", deduplicated=dedup)


def early_entry_share_by_birth_month(spark: SparkSession, base: str, attendance: str | None = None) -> DataFrame:
    """Percent of entries before noon per birth month."""
    tt, dedup = _visits(spark, base, attendance)
    return attendance_ops.early_entry_share_by_birth_month(read_table(spark, base, "peers"), tt, deduplicated=dedup)


def early_entry_share_by_birth_month_literal(spark: SparkSession, base: str, attendance: str | None = None) -> DataFrame:
    """Early-entry shares with blank-padded month names."""
    tt, dedup = _visits(spark, base, attendance)
    return attendance_ops.early_entry_share_by_birth_month(read_table(spark, base, "peers"), tt, mode="literal", deduplicated=dedup)


def visit_sessions(spark: SparkSession, base: str, attendance: str | None = None) -> DataFrame:
    """Entries paired with the following exit."""
    tt, dedup = _visits(spark, base, attendance)
    return attendance_ops.visit_sessions(tt, deduplicated=dedup)


def daily_campus_presence(spark: SparkSession, base: str, attendance: str | None = None) -> DataFrame:
    """Distinct peers and entries per day."""
    tt, dedup = _visits(spark, base, attendance)
    return attendance_ops.daily_campus_presence(tt, deduplicated=dedup)


def unbalanced_visit_days(spark: SparkSession, base: str, attendance: str | None = None) -> DataFrame:
    """Peer-days with unequal entries and exits."""
    tt, dedup = _visits(spark, base, attendance)
    return attendance_ops.unbalanced_visit_days(tt, deduplicated=dedup)


def campus_minutes_by_month(spark: SparkSession, base: str, attendance: str | None = None) -> DataFrame:
    """Closed visits, minutes on campus and open entries per peer and month."""
    tt, dedup = _visits(spark, base, attendance)
    return attendance_ops.campus_minutes_by_month(tt, deduplicated=dedup)


def campus_peak_occupancy(spark: SparkSession, base: str, attendance: str | None = None) -> DataFrame:
    """The most peers on campus at once per day, and when that was first so."""
    tt, dedup = _visits(spark, base, attendance)
    return attendance_ops.campus_peak_occupancy(tt, deduplicated=dedup)
