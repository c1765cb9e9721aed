"""A stored index for finding texts in the definitions of very many routines.

Every three characters that follow one another in a definition lead to the
routines that have them.  A search intersects the routines of all threes in
the text, reads only those definitions, and checks them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.operators.metadata import searchable_definitions

_LENGTH = 3
#: Folders that definitions and index entries are dealt into; a search opens only those it needs.
FOLDERS = 64


def _folder(value: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(value), F.lit(FOLDERS)).cast("int")


def write_definition_index(routines: DataFrame, out: str) -> None:
    """Store the definitions of procedures and scalar functions in ``out``, with an index of their texts."""
    definitions = searchable_definitions(routines).filter(F.col("definition").isNotNull()).withColumn("folder", _folder(F.col("routine_id")))
    definitions.repartition("folder").write.partitionBy("folder").parquet(f"{out}/definitions")
    overlapping = F.regexp_extract_all("definition", F.lit(f"(?s)(?=({'.' * _LENGTH}))"), 1)
    entries = definitions.select("routine_id", F.explode(F.array_distinct(overlapping)).alias("piece")).withColumn("folder", _folder(F.col("piece")))
    # sorted, so that the parts of a file that can't have a piece are skipped
    entries.repartition("folder").sortWithinPartitions("folder", "piece").write.partitionBy("folder").parquet(f"{out}/pieces")


def search_definition_index(spark: SparkSession, index: str, text: str) -> DataFrame:
    """The routines whose definition contains ``text``, as :func:`~peerlens.operators.metadata.search_definitions` finds them.

    A text of fewer than three characters has no entries, so all definitions are read.
    """
    definitions = spark.read.parquet(f"{index}/definitions")
    pieces = sorted({text[at:at + _LENGTH] for at in range(len(text) - _LENGTH + 1)})
    if pieces:
        wanted = spark.createDataFrame([(piece,) for piece in pieces], "piece string").select("piece", _folder(F.col("piece")).alias("folder"))
        folders = [row.folder for row in wanted.select("folder").distinct().collect()]
        entries = spark.read.parquet(f"{index}/pieces").filter(F.col("folder").isin(folders) & F.col("piece").isin(pieces))
        found = entries.groupBy("routine_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == len(pieces)).select("routine_id", _folder(F.col("routine_id")).alias("folder"))
        # at most as many values as there are folders
        needed = [row.folder for row in found.select("folder").distinct().collect()]
        definitions = definitions.filter(F.col("folder").isin(needed)).join(found.select("routine_id"), "routine_id", "left_semi")
    return definitions.filter(F.instr("definition", text) > 0).select("routine_id", "name", "routine_type", "definition")
