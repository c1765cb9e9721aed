"""Reading the document tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlens.session import fresh_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One of the Parquet tables in ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written once to the shared work folder and read back.

    Everything that follows starts from the files: a lost executor costs a
    re-read, not a re-computation, and several readers see the same rows.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
