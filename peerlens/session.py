"""Session helpers: a tuned builder and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  AQE coalesces small shuffle partitions and
# splits skewed ones; ANSI mode makes overflow and division by zero fail
# loudly instead of returning wrong numbers.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # target size of coalesced shuffle partitions; with AQE the initial
    # partition count only needs to be an upper bound
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # let Spark delete the reliable checkpoints it wrote once they are no longer referenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # batch jobs run unattended: no web UI; pass conf={"spark.ui.enabled": "true"} to watch one
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "peerlens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or publish tables without an explicit target write
    below this folder, which on a cluster must be storage every executor
    can reach.  The setting is read from the session; without it a folder
    below ``spark.sql.warehouse.dir`` serves, which is shared as well.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    root = (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints").rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written once below the shared checkpoint folder and read back.

    What follows starts from the files, so an iteration's plan doesn't grow
    and a lost executor costs a re-read.
    """
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
