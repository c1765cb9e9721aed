"""Jobs that take tables in from CSV files and hand them on, as CSV or without names."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from peerlens import schemas
from peerlens.functions.pseudonyms import with_pseudonyms
from peerlens.session import fresh_dir
from peerlens.sources import loader
from peerlens.sources.csv_io import export_table, read_table_csv, write_table_csv
from peerlens.sources.tables import read_table, table_path


def import_table_csv(spark: SparkSession, base: str, path: str, table: str, sep: str = ";", multi_line: bool = False) -> DataFrame:
    """Append a headed CSV file to a table of ``base`` as it is; returns the number of rows added.

    A malformed row fails the job, and nothing is added.
    """
    counted = Observation("imported")
    rows = read_table_csv(spark, path, table, sep, multi_line).observe(counted, F.count(F.lit(1)).alias("rows"))
    rows.write.mode("append").parquet(table_path(base, table))
    return spark.createDataFrame([(table, counted.get["rows"])], "table_name string, rows_added long")


def load_dataset(spark: SparkSession, base: str, out: str, sep: str = ";", multi_line: bool = False) -> DataFrame:
    """Check the ten CSV files in ``base`` and publish the sound rows as a snapshot in ``out``."""
    return loader.load_dataset(spark, base, out, sep, multi_line=multi_line)


def append_dataset(
    spark: SparkSession, base: str, csv: str, out: str, tables: str = ",".join(schemas.DOMAIN), sep: str = ";", multi_line: bool = False
) -> DataFrame:
    """Check a delivery of CSV files against the dataset in ``base`` and publish both together in ``out``."""
    return loader.append_dataset(spark, base, csv, out, {table: table for table in tables.split(",")}, sep, multi_line)


def export_table_csv(spark: SparkSession, base: str, out: str | None = None, table: str = "transferred_points", sep: str = ",") -> DataFrame:
    """Write one table as headed CSV and return the rows read back from the written folder."""
    path = out or f"{fresh_dir(spark, 'export')}/{table}"
    return export_table(spark, read_table(spark, base, table), path, table, sep)


def export_dataset(spark: SparkSession, base: str, out: str | None = None, sep: str = ";") -> DataFrame:
    """Write all ten domain tables as CSV folders; one row per table with the rows written."""
    root = (out or fresh_dir(spark, "export")).rstrip("/")
    counts = []
    for table in schemas.DOMAIN:
        written = Observation(f"export {table}")
        rows = read_table(spark, base, table).observe(written, F.count(F.lit(1)).alias("rows"))
        write_table_csv(rows, f"{root}/{table}", table, sep)
        counts.append((table, written.get["rows"]))
    return spark.createDataFrame(counts, "table_name string, rows_written long")


def publish_pseudonymous_dataset(spark: SparkSession, base: str, out: str | None = None, secret: str | None = None) -> DataFrame:
    """Write the ten tables without nicknames and exact birthdays; one row per table with its rows and people.

    A name gets the same pseudonym wherever it occurs, so every join still
    works.  The same ``secret`` gives the same pseudonyms in a later run;
    without one a random secret is used and forgotten.  Neither the secret nor
    a list of names is written.  Birthdays become the first of their month.
    """
    root = (out or fresh_dir(spark, "pseudonymous")).rstrip("/")
    secret = secret or secrets.token_hex(32)
    summary = []
    for table in schemas.DOMAIN:
        named = [column for child, column, parent, _ in schemas.FOREIGN_KEYS if (child, parent) == (table, "peers")]
        named += ["nickname"] if table == "peers" else []
        rows = read_table(spark, base, table)
        if named:
            rows = with_pseudonyms(rows, named, secret)
        if table == "peers":
            rows = rows.withColumn("birthday", F.trunc("birthday", "month"))
        rows.write.mode("overwrite").parquet(f"{root}/{table}.parquet")
        written = spark.read.parquet(f"{root}/{table}.parquet")
        people = written.select(F.explode(F.array(*named).cast("array<string>")).alias("name")).distinct().agg(F.count("name").alias("people"))
        summary.append(written.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows_written")).crossJoin(people))
    return reduce(DataFrame.unionByName, summary)
