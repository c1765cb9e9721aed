"""Mixing sources to target weights by distributed prefix sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.llm.tables import stored

BLANKS = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between runs of blanks; 0 for null."""
    words = F.size(F.split(text, BLANKS))
    edges = F.when(text.rlike(r"\A" + BLANKS), 1).otherwise(0) + F.when(text.rlike(BLANKS + r"\z"), 1).otherwise(0)
    return F.when(F.coalesce(F.length(text), F.lit(0)) == 0, 0).when(text.rlike(r"\A" + BLANKS + r"\z"), 0).otherwise(
        words - edges).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """How many words each source gives to the mix.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  The
    weights go round the sources in code point order, null last.  Together the
    targets are ``share`` times all sizes; none exceeds ``most_epochs`` times
    its source's size, and what that cuts off goes to the others by weight.
    Returns ``source``, ``source_size`` and ``target``.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(order) - 1) % len(weights) + 1
    capped = sizes.select("source", "source_size", F.element_at(F.array(*map(F.lit, map(float, weights))), place).alias("weight"),
                          (F.col("source_size") * float(most_epochs)).alias("most"))
    # Sources reach their limit in the order of limit per weight.  With the first k of them
    # at their limit, the level (words per weight) is right for the others where it is largest.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = capped.withColumn("level", left / F.sum("weight").over(after))
    target = F.least("most", F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_epochs: float = 2.0,
        seed: int = 17, row: str | None = None) -> DataFrame:
    """Take documents in random order until each source has given exactly its target.

    Every document gets a random key from its id and ``seed``.  The rows are
    range-sorted by source and key; sums per slice and within slices give the
    words before each document.  A source whose target exceeds its size is
    taken whole as often as fits, the rest of the target from the start of the
    order; the document in which it ends gives only its first words.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; further columns are
    ignored.  Documents without words take part with 0.  Rows without an id
    and repeated rows are documents of their own.  Returns one row per row of
    ``docs``: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``.
    ``row`` names a column with a different whole number in each row, which is
    then returned as well.
    """
    own = [F.col(row).cast("long").alias("row")] if row else []
    key = F.xxhash64(F.lit(seed), "doc_id")
    sized = stored(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(F.col("text")).alias("size"), key.alias("key"), *own
    ), "document-sizes")  # texts are read once, although range partitioning reads its input twice
    order = ["source", "key", "doc_id", "size", *(["row"] if row else [])]
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = stored(sized.repartitionByRange(ranges, *order).withColumn("slice", F.spark_partition_id()), "sized-documents")

    slices = sliced.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_epochs)
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    starts = slices.alias("s").join(targets.alias("t"), same_source).select("s.source", "slice", "slice_start", "source_size", "target")

    within = Window.partitionBy("source", "slice").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, -1)
    numbered = sliced.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = numbered.alias("s").join(starts.alias("t"), same_source & (F.col("s.slice") == F.col("t.slice")))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("start") - F.col("slice_start")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"),
                         *([F.col("row").alias(row)] if row else []))
