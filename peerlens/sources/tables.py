"""Read the domain tables from a folder of Parquet files.

Each table lives at ``<base>/<name>.parquet`` (a file or a folder of parts).
Reading is lazy: column pruning and filters of the operators reach the
Parquet scan, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_if_present(spark: SparkSession, path: str, source: str = "parquet") -> DataFrame | None:
    """The files at ``path``, None if there is no such path; every other problem is raised."""
    try:
        return spark.read.format(source).load(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_manifest(spark: SparkSession, folder: str) -> dict | None:
    """What the published snapshot in ``folder`` says about itself; None if there is none."""
    found = read_if_present(spark, f"{folder.rstrip('/')}/_manifest", "json")
    row = found.first() if found is not None else None
    return json.loads(row["body"]) if row else None


def write_manifest(spark: SparkSession, folder: str, content: dict) -> None:
    """Publish the snapshot in ``folder``; to be called once everything else is written."""
    body = spark.createDataFrame([(json.dumps(content),)], "body string")
    body.coalesce(1).write.mode("overwrite").json(f"{folder.rstrip('/')}/_manifest")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of the folder ``base``.

    If ``base`` is the snapshot of a batch, a table that it doesn't hold in
    full is that of the folder the batch was applied to, plus the new rows.
    Tables that no batch changes are in the folder the first one was applied to.
    """
    found = read_if_present(spark, table_path(base, name))
    if found is not None:
        return found
    manifest = read_manifest(spark, base) or {}
    earlier = manifest.get("base")
    if name not in manifest.get("tables", [name]):
        earlier = manifest.get("origin", earlier)
    if earlier is None:
        return spark.read.parquet(table_path(base, name))  # says what is missing
    table = read_table(spark, earlier, name)
    new = read_if_present(spark, f"{base.rstrip('/')}/{name}_new.parquet")
    return table if new is None else table.unionByName(new)


def read_tables(spark: SparkSession, base: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Several tables of the folder ``base``, keyed by name."""
    return {n: read_table(spark, base, n) for n in names}
