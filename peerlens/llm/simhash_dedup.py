"""Near duplicates by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.llm.components import connected_components
from peerlens.llm.simhash import fingerprint
from peerlens.llm.tables import stored
from peerlens.llm.texts import pieces, utf8_texts

_SEGMENT_BITS = 32


def fingerprints(docs: DataFrame, words: int, row: str | None = None) -> DataFrame:
    """``doc_id``, a number of the ``row`` and the SimHash of each text's word shingles as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            prints = [fingerprint(text, words) for text in utf8_texts(batch["text"])]
            signed = [p - (1 << 64) if p >> 63 else p for p in prints]
            yield pa.record_batch([batch["doc_id"], batch["row"], pa.array(signed, pa.int64())], names=["doc_id", "row", "fingerprint"])

    number = F.col(row) if row else F.monotonically_increasing_id()
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), number.cast("long").alias("row"))
    return columns.mapInArrow(run, "doc_id long, row long, fingerprint long")


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct fingerprints in ``prints`` that differ in at most ``max_bits`` bits.

    If two fingerprints differ in at most 5 bits, one of their two halves
    differs in at most 2.  Each half is entered in a table under every value
    within 1 bit of it; two halves within 2 bits meet under a common value.
    The complete distance decides about each pair that meets.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("two halves with balls of one bit find distances up to 5 bits")
    flips = [0, *(1 << bit for bit in range(_SEGMENT_BITS))]
    entries = F.array(*(F.struct(F.lit(half).alias("half"), _half(F.col("fingerprint"), half).bitwiseXOR(F.lit(flip)).alias("value"))
                        for half in (0, 1) for flip in flips))
    table = prints.select("fingerprint", F.inline(entries))
    # Spark estimates the table from its fingerprints, without the 66 entries of each, and would broadcast it.
    a, b = table.alias("a").hint("merge"), table.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    low, high = _half(differing, 0), _half(differing, 1)
    own = F.when(F.col("a.half") == 0, low).otherwise(high)
    # Of the values under which a pair meets, one is a's half with the lowest differing bit flipped.
    once = F.col("a.value") == F.when(F.col("a.half") == 0, _half(F.col("a.fingerprint"), 0)).otherwise(
        _half(F.col("a.fingerprint"), 1)).bitwiseXOR(own.bitwiseAND(-own))
    met = (F.col("a.half") == F.col("b.half")) & (F.col("a.value") == F.col("b.value")) & (
        F.col("a.fingerprint") < F.col("b.fingerprint")) & (F.bit_count(differing) <= max_bits) & once & (
        (F.col("a.half") == 0) | (F.bit_count(low) > 2))
    return a.join(b, met).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def _half(value: Column, half: int) -> Column:
    return F.shiftrightunsigned(value, half * _SEGMENT_BITS).bitwiseAND(F.lit((1 << _SEGMENT_BITS) - 1))


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4, row: str | None = None) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored.  Only
    distinct fingerprints are compared, so thousands of copies cost as much as
    one.  Texts without words (null, empty, blanks) have fingerprint 0 and are
    linked like any other.  Returns one row per row of ``docs``: ``doc_id``,
    ``fingerprint`` (16 lower-case hex digits), ``component_id`` (smallest id
    in the group; null only if no row of it has one) and ``kept``, true for one
    row of each group.  ``row`` names a column with a different whole number in
    each row, which is then returned as well.
    """
    prints = stored(fingerprints(docs, words, row), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    distinct = stored(prints.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    # These tables grow with the documents.  Ids compress so well that their files look small enough to
    # broadcast, which would gather them in the driver's memory; "merge" leaves them among the tasks.
    components = connected_components(close_pairs(distinct, max_bits)).hint("merge")
    labelled = distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("first"))
    groups = labelled.drop("first").join(smallest.hint("merge"), "component").drop("component")
    return prints.join(groups.hint("merge"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"),
        *([F.col("row").alias(row)] if row else []))
