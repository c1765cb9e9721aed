"""Longest run of good items per group, in two distributed levels.

A plain window ``PARTITION BY day ORDER BY time`` sorts a whole day in one
task.  Here each group is first cut into ordered buckets (for example the
minute of the day).  Level 1 sorts only one bucket at a time and summarises
it as

* ``size``  -- number of items,
* ``bad``   -- number of items that break a run,
* ``lead``  -- good items before the first bad one,
* ``trail`` -- good items after the last bad one,
* ``inner`` -- the longest good run inside the bucket.

Level 2 stitches the summaries of one group (at most one row per bucket) in
bucket order: the run that ends at a bucket's end is ``trail`` of the last
bucket with a bad item plus the sizes of the all-good buckets after it, and a
run crossing into a bucket is that carry plus the bucket's ``lead``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def longest_runs(
    items: DataFrame,
    group: str,
    bucket: Column,
    order: Sequence[Column],
    good: Column,
) -> DataFrame:
    """``group, longest``: the longest run of consecutive good items per group.

    Items are ordered by ``order`` inside a group; ``bucket`` must be
    non-decreasing in that order (e.g. ``time_s div 60`` for ``order`` on
    ``time_s``).
    """
    staged = items.select("*", bucket.alias("_b"), good.alias("_good"))
    in_bucket = Window.partitionBy(group, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_bad = F.when(F.col("_good"), F.lit(0)).otherwise(F.lit(1))
    marked = staged.withColumn("_rb", F.sum(is_bad).over(in_bucket))
    # a segment is a bad item (none for the first) followed by the good run after it;
    # both aggregations below reuse the window's partitioning on (group, bucket)
    segments = marked.groupBy(group, "_b", "_rb").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_good")).alias("_len")
    )
    summary = segments.groupBy(group, "_b").agg(
        F.sum("_n").alias("size"),
        F.max("_rb").alias("bad"),
        F.max("_len").alias("inner"),
        F.coalesce(F.max(F.when(F.col("_rb") == 0, F.col("_len"))), F.lit(0)).alias("lead"),
        F.max_by("_len", "_rb").alias("trail"),
    )
    by_bucket = Window.partitionBy(group).orderBy("_b")
    carried = summary.withColumn(
        "_seg", F.sum(F.when(F.col("bad") > 0, 1).otherwise(0)).over(by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    seg = Window.partitionBy(group, "_seg").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = F.when(F.col("bad") > 0, F.col("trail")).otherwise(F.col("size"))
    carried = carried.withColumn("carry_out", F.sum(base).over(seg))
    carried = carried.withColumn("carry_in", F.coalesce(F.lag("carry_out").over(by_bucket), F.lit(0)))
    best = F.greatest(F.col("inner"), F.col("carry_out"), F.col("carry_in") + F.col("lead"))
    return carried.groupBy(group).agg(F.max(best).cast("long").alias("longest"))
