"""Dense, reproducible numbering without a single-task global window.

``row_number() OVER (ORDER BY seq)`` without a partition runs in one task.
Here the ordering column is cut into at most ``buckets`` value ranges; rows
are counted per range (a tiny table, whose size is bounded by ``buckets``),
the counts give each range's offset, and rows are numbered inside their
range in parallel.

Ranges have equal width, so they are balanced when the ordering column is
roughly dense, as request sequence numbers are; a range never holds more
than ``(max - min) / buckets + 1`` distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.session import stored


def max_id(df: DataFrame, col: str = "id") -> DataFrame:
    """One-row ``offset`` = max(col), 0 for an empty table."""
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("long").alias("offset"))


def rank_flags(df: DataFrame, order_col: str, flags: dict[str, Column], starts: dict[str, DataFrame], buckets: int = 1024) -> DataFrame:
    """Several dense sequences in one pass: for each ``name -> flag``, number the
    rows where the flag holds in ``order_col`` order, after ``starts[name]``'s
    ``offset``; NULL where it does not hold.

    One count per value range gives every sequence's range offset, and running
    sums inside each range give the ranks, so k sequences cost one shuffle
    and one small broadcast instead of k of each.
    """
    v = F.col(order_col).cast("long")
    bounds = df.agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    bounds = bounds.select("_lo", (F.expr(f"(_hi - _lo) div {buckets}") + F.lit(1)).alias("_w"))
    staged = df.crossJoin(F.broadcast(bounds)).withColumn("_bk", F.expr(f"(CAST(`{order_col}` AS BIGINT) - _lo) div _w"))
    for name, flag in flags.items():
        staged = staged.withColumn(f"_f_{name}", F.when(flag, 1).otherwise(0))
    counts = staged.groupBy("_bk").agg(*[F.sum(f"_f_{n}").alias(f"_n_{n}") for n in flags])
    before = Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bk", *[F.coalesce(F.sum(f"_n_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in flags])
    for name, start in starts.items():
        offsets = offsets.crossJoin(F.broadcast(start.select(F.col("offset").alias(f"_s_{name}"))))
    within = Window.partitionBy("_bk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = staged.join(F.broadcast(offsets), "_bk")
    for name in flags:
        rank = F.col(f"_o_{name}") + F.sum(f"_f_{name}").over(within) + F.coalesce(F.col(f"_s_{name}"), F.lit(0))
        numbered = numbered.withColumn(name, F.when(F.col(f"_f_{name}") == 1, rank.cast("long")))
    drop = ["_bk", "_lo", "_w"] + [c for n in flags for c in (f"_f_{n}", f"_o_{n}", f"_s_{n}")]
    return numbered.drop(*drop)


def number_by_range(df: DataFrame, order: Sequence[str], start: DataFrame, name: str = "id") -> DataFrame:
    """Number the rows in the order of columns of any type, after ``start``'s ``offset``.

    Rows are dealt into ranges by sampled bounds and stored, so that counting
    them and numbering them see the same ranges.
    """
    spark = df.sparkSession
    ranges = stored(spark, df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    numbered = ranges.join(F.broadcast(offsets.crossJoin(start)), "_range")
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return numbered.withColumn(name, F.col("offset") + F.col("_before") + within).drop("_range", "_before", "offset")
