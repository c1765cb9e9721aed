"""Joining two large tables in which a few keys have very many rows on both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a task joins at once.
SLICE_ROWS = 100_000


def join_in_slices(left: DataFrame, right: DataFrame, key: str, spread: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``left.join(right, key)``, where heavy keys of ``left`` are split over several tasks.

    Keys with more than ``slice_rows`` rows in ``left`` are heavy.  Their rows
    are dealt into slices by ``spread``, and only their rows of ``right`` are
    copied, once for each slice; all other rows join as usual.
    """
    heavy = left.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > slice_rows).select(
        key, F.ceil(F.col("_rows") / slice_rows).cast("int").alias("_slices"))
    slices = F.coalesce("_slices", F.lit(1))
    dealt = left.join(heavy, key, "left").withColumn("_slice", F.pmod(F.xxhash64(spread), slices).cast("int")).drop("_slices")
    copied = right.join(heavy, key, "left").withColumn("_slice", F.explode(F.sequence(F.lit(0), slices - 1))).drop("_slices")
    return dealt.join(copied, [key, "_slice"]).drop("_slice")
