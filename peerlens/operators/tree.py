"""The prerequisite tree of the curriculum.

Each task names one prerequisite (``parent_task``); a root has NULL or the
text ``None``.  All tasks look up the tree at once, and each round doubles
how far they look, so a chain of thousands of tasks takes about a dozen
rounds.  Tasks in a cycle or under a missing parent never see a root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.functions.columns import block_of, is_root
from peerlens.operators.outcomes import completed_pairs
from peerlens.session import stored


def reachable_tasks(spark: SparkSession, tasks: DataFrame, chains: bool = False) -> DataFrame:
    """``task, preceding_tasks`` for every task that has a root above it; with ``chains`` also the titles from the root down.

    Between rounds each task knows the tasks directly above it, up to
    ``above``, the next one to ask; NULL once it has passed a root.
    """
    root = is_root("parent_task")
    chain = [F.when(root, F.array().cast("array<string>")).otherwise(F.array("parent_task")).alias("chain")] if chains else []
    seen = stored(spark, tasks.select(
        F.col("title").alias("task"), F.when(~root, F.col("parent_task")).alias("above"),
        F.when(root, 0).otherwise(1).cast("long").alias("preceding_tasks"), *chain), "tree")
    finished = seen.filter("above IS NULL").count()
    while True:
        upper = seen.select([F.col(name).alias(f"upper_{name}") for name in seen.columns])
        longer = [F.concat("upper_chain", "chain").alias("chain")] if chains else []
        moved = seen.join(upper, F.col("above") == F.col("upper_task")).select(
            "task", F.col("upper_above").alias("above"), (F.col("preceding_tasks") + F.col("upper_preceding_tasks")).alias("preceding_tasks"), *longer)
        seen = stored(spark, seen.filter("above IS NULL").unionByName(moved), "tree")
        # no task at this distance from a root: none is farther away, so the rest has no root
        before, finished = finished, seen.filter("above IS NULL").count()
        if finished == before:
            return seen.filter("above IS NULL").drop("above")


def task_depths(spark: SparkSession, tasks: DataFrame) -> DataFrame:
    """Number of tasks above each reachable task; roots are 0."""
    return reachable_tasks(spark, tasks)


def task_prerequisite_chains(spark: SparkSession, tasks: DataFrame) -> DataFrame:
    """The titles from the root down to each reachable task's parent, root first."""
    return reachable_tasks(spark, tasks, chains=True).select("task", "chain")


def task_tree_issues(spark: SparkSession, tasks: DataFrame) -> DataFrame:
    """Problems of the tree as ``task, issue``.

    ``root``: every root, when there is not exactly one.  ``missing_parent``:
    a parent that is not a title.  ``unreachable``: any other non-root task
    without a root above it (cycles, chains under a missing parent).
    """
    roots = tasks.filter(is_root("parent_task")).select(F.col("title").alias("task"))
    root_count = roots.agg(F.count(F.lit(1)).alias("n"))
    bad_roots = roots.crossJoin(root_count).filter(F.col("n") != 1).select("task", F.lit("root").alias("issue"))
    titles = tasks.select(F.col("title").alias("known"))
    non_roots = tasks.filter(~is_root("parent_task"))
    missing = non_roots.join(titles, F.col("parent_task") == F.col("known"), "left_anti").select(
        F.col("title").alias("task"), F.lit("missing_parent").alias("issue")
    )
    unreachable = (
        non_roots.select(F.col("title").alias("task"))
        .join(reachable_tasks(spark, tasks).select("task"), "task", "left_anti")
        .join(missing.select("task"), "task", "left_anti")
        .select("task", F.lit("unreachable").alias("issue"))
    )
    return bad_roots.unionByName(missing).unionByName(unreachable)


def study_plan(spark: SparkSession, peers: DataFrame, tasks: DataFrame, checks: DataFrame, xp: DataFrame, block: str) -> DataFrame:
    """Per peer, the tasks still to do to finish ``block``, numbered in a possible order.

    Needed are the block's tasks and all tasks above them, also those of other
    blocks; tasks without a root above them can't be reached and are left out.
    Completed are those with an XP award.  Peers who completed all get no row.
    """
    above = reachable_tasks(spark, tasks, chains=True)
    wanted = above.filter(block_of("task") == block)
    needed = wanted.select("task").union(wanted.select(F.explode("chain"))).distinct().join(above.select("task", "preceding_tasks"), "task")
    # the curriculum's tasks fit into one row, so peers need no join by task
    order = needed.agg(F.sort_array(F.collect_list(F.struct("preceding_tasks", "task"))).alias("needed"))
    done = completed_pairs(checks, xp).join(needed.select("task"), "task", "left_semi").groupBy("peer").agg(F.collect_set("task").alias("done"))
    left = F.filter("needed", lambda step: ~F.array_contains(F.coalesce("done", F.array().cast("array<string>")), step["task"]))
    plans = peers.select(F.col("nickname").alias("peer")).join(done, "peer", "left").crossJoin(F.broadcast(order)).select("peer", F.posexplode(left))
    return plans.select("peer", (F.col("pos") + 1).alias("step"), F.col("col.task").alias("task"))
