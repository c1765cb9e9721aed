"""Structured Streaming jobs that keep derived tables current as rows arrive.

All jobs follow one pattern: a file stream of new rows, optional
stateful de-duplication or aggregation, and a ``foreachBatch`` sink that
writes one output folder per micro-batch id.  ``foreachBatch`` is
at-least-once: after a failure the last batch runs again with the same
rows, and because its output folder is overwritten (never appended) the
replay changes nothing.  Progress, de-duplication state and aggregation
state live in the checkpoint folder, so a stopped job resumes where it
left off.

There are no watermarks: ledger totals and outcomes are for all time and
late rows still count.  The state kept for that (seen ids, one aggregate
per check) grows with the tables; on a cluster use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from peerlens import schemas
from peerlens.functions.columns import START, is_start
from peerlens.operators import attendance, outcomes, points
from peerlens.plans.maintenance import decide_requests
from peerlens.sources.tables import read_if_present
from peerlens.streaming.batches import batches_before, commit_batch, committed_batches, merge_batches, read_stream, trigger_options


# -- points ledger ----------------------------------------------------------


def stream_points_ledger(
    spark: SparkSession,
    p2p_source: str,
    checks: DataFrame,
    ledger: DataFrame,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    trigger: dict | None = None,
    compact_every: int = 20,
) -> StreamingQuery:
    """Keep the points ledger current while review rows arrive.

    ``checks`` is a table, or a stream of checks: then a review that arrives
    before its check waits and counts in the batch that brings the check.
    Repeated ids are dropped across batches and restarts by streaming
    de-duplication.  Batch ``k`` writes only its increment (reviews per pair
    of the rows it received), so its cost follows the batch, not the ledger;
    every ``compact_every`` batches it also writes the full ledger as of
    ``k``.  Ledger version ``k`` is the latest full ledger at or before ``k``
    plus the increments after it (:func:`ledger_as_of`).
    """
    starts = read_stream(spark, p2p_source, "p2p", max_files).filter(is_start("state")).select("id", "check_id", "checking_peer").dropDuplicates(["id"])
    own = checks.select(F.col("id").alias("check_id"), F.col("peer").alias("checked_peer"))
    reviews = starts.join(own.dropDuplicates(["check_id"]) if own.isStreaming else own, "check_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        increment = batch.groupBy("checking_peer", "checked_peer").agg(F.count(F.lit(1)).alias("reviews"))
        increment.write.mode("overwrite").parquet(f"{out}/increments/b={batch_id}")
        if batch_id % compact_every == 0:
            full = ledger_as_of(session, out, ledger, batch_id)
            full.write.mode("overwrite").parquet(f"{out}/ledger/v={batch_id}")
        commit_batch(session, out, batch_id)

    return (
        reviews.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def ledger_as_of(spark: SparkSession, out: str, initial: DataFrame, batch_id: int, include_same: bool = False) -> DataFrame:
    """The ledger after batch ``batch_id``: newest full version before it plus later increments.

    ``include_same`` lets a reader start from a full version written by batch
    ``batch_id`` itself; the compaction of that batch must not, since it is
    the one writing it.
    """
    full = read_if_present(spark, f"{out}/ledger")
    base_version = None
    if full is not None:
        bound = F.col("v") <= batch_id if include_same else F.col("v") < batch_id
        base_version = full.filter(bound).agg(F.max("v")).first()[0]
    if base_version is None:
        start, low = points.ledger_sums(initial), -1
    else:
        start = spark.read.parquet(f"{out}/ledger/v={base_version}").select(
            "checking_peer", "checked_peer", F.col("points_amount").alias("ledger_points")
        )
        low = base_version
    increments = read_if_present(spark, f"{out}/increments")
    if increments is not None:
        later = increments.filter((F.col("b") > low) & (F.col("b") <= batch_id)).groupBy("checking_peer", "checked_peer").agg(
            F.sum("reviews").alias("reviews")
        )
    else:
        later = spark.createDataFrame([], "checking_peer string, checked_peer string, reviews bigint")
    keys = ["checking_peer", "checked_peer"]
    return start.join(later, keys, "full_outer").select(
        *keys, (F.coalesce("ledger_points", F.lit(0)) + F.coalesce("reviews", F.lit(0))).cast("long").alias("points_amount")
    )


def latest_ledger(spark: SparkSession, out: str, initial: DataFrame) -> DataFrame:
    """The ledger after the last committed batch of :func:`stream_points_ledger`."""
    return ledger_as_of(spark, out, initial, committed_batches(spark, out) - 1, include_same=True)


# -- check outcomes ---------------------------------------------------------


_FLAG_NAMES = ["any_failure", "review_success", "has_autotest", "autotest_success", "start_s"]


def stream_check_outcomes(
    spark: SparkSession,
    p2p_source: str,
    autotests_source: str,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    trigger: dict | None = None,
    compact_every: int = 20,
) -> StreamingQuery:
    """Keep per-check stage flags current while review and autotest rows arrive.

    A streaming aggregation per ``check_id`` (update mode) emits only the
    checks touched by a batch; each batch writes those rows as a delta, and
    every ``compact_every`` batches the newest flags of every check are also
    written in full, so readers (:func:`current_outcomes`) combine one full
    copy with the few deltas after it.
    """
    review = read_stream(spark, p2p_source, "p2p", max_files)
    auto = read_stream(spark, autotests_source, "autotests", max_files)
    flags = outcomes.stage_flags(review, auto)

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{out}/flags/b={batch_id}")
        if batch_id % compact_every == 0:
            flags_as_of(session, out, batch_id).write.mode("overwrite").parquet(f"{out}/flags_full/v={batch_id}")
        commit_batch(session, out, batch_id)

    return (
        flags.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def flags_as_of(spark: SparkSession, out: str, batch_id: int, include_same: bool = False) -> DataFrame:
    """Newest stage flags per check after batch ``batch_id`` (``check_id, batch_id`` and the flags)."""
    full = read_if_present(spark, f"{out}/flags_full")
    base_version = None
    if full is not None:
        bound = F.col("v") <= batch_id if include_same else F.col("v") < batch_id
        base_version = full.filter(bound).agg(F.max("v")).first()[0]
    parts = []
    low = -1
    if base_version is not None:
        parts.append(spark.read.parquet(f"{out}/flags_full/v={base_version}").select("check_id", "batch_id", *_FLAG_NAMES))
        low = base_version
    deltas = read_if_present(spark, f"{out}/flags")
    if deltas is not None:
        parts.append(deltas.filter((F.col("b") > low) & (F.col("b") <= batch_id)).select("check_id", "batch_id", *_FLAG_NAMES))
    if not parts:
        return spark.createDataFrame(
            [], "check_id bigint, batch_id bigint, any_failure boolean, review_success boolean, has_autotest boolean, autotest_success boolean, start_s int"
        )
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    newest = rows.groupBy("check_id").agg(F.max_by(F.struct("batch_id", *_FLAG_NAMES), "batch_id").alias("f"))
    return newest.select("check_id", *[F.col(f"f.{n}").alias(n) for n in ["batch_id", *_FLAG_NAMES]])


def current_outcomes(spark: SparkSession, out: str, checks: DataFrame) -> DataFrame:
    """Outcome per check from the newest stage flags of each check."""
    latest = flags_as_of(spark, out, committed_batches(spark, out) - 1, include_same=True)
    return (
        checks.select(F.col("id").alias("check_id"), "peer", "task", "check_date")
        .join(latest, "check_id", "left")
        .select("check_id", "peer", "task", "check_date", F.col("start_s").cast("int").alias("start_s"), outcomes.outcome_of().alias("outcome"))
    )


# -- campus presence --------------------------------------------------------


def stream_campus_presence(
    spark: SparkSession,
    visits_source: str,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    trigger: dict | None = None,
    compact_every: int = 20,
) -> StreamingQuery:
    """Keep each peer's latest turnstile event while events arrive.

    Each batch writes the latest event per peer among its own rows.  The latest
    of those is the latest of all, whatever the order, the split or repeats, so
    the stream needs no state besides its progress.
    """
    rows = read_stream(spark, visits_source, "time_tracking", max_files)

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        attendance.latest_events(batch).write.mode("overwrite").parquet(f"{out}/latest/b={batch_id}")
        merge_batches(session, out, "latest", batch_id, compact_every, attendance.latest_events)
        commit_batch(session, out, batch_id)

    return rows.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start()


def campus_presence(spark: SparkSession, out: str, compact_every: int = 20) -> DataFrame:
    """Who is on campus after the last committed batch of :func:`stream_campus_presence`."""
    events = batches_before(spark, out, "latest", committed_batches(spark, out), compact_every)
    return attendance.presence(spark.createDataFrame([], schemas.TIME_TRACKING) if events is None else events)


# -- review requests --------------------------------------------------------


def stream_review_requests(
    spark: SparkSession,
    requests_source: str,
    tables: dict[str, DataFrame],
    out: str,
    checkpoint: str,
    as_of: dt.date | None = None,
    max_files: int | None = None,
    trigger: dict | None = None,
    compact_every: int = 20,
) -> StreamingQuery:
    """Apply request batches as they arrive, in ``seq`` order.

    Batch ``k`` sees the starting tables plus the rows accepted in batches
    ``0 .. k-1`` and writes its decisions, new rows, rejected requests and
    ledger increment under ``b=k`` (with a full ledger every
    ``compact_every`` batches, as in :func:`stream_points_ledger`).  A review
    goes on from the trio's last accepted request, so decisions and ids don't
    depend on where the stream is cut.  Replaying batch ``k`` reads the same
    earlier batches and overwrites the same folders, so a restart never
    applies a request twice.  Batches must arrive in ``seq`` order (for
    example one file per time slice).
    """
    rows = read_stream(spark, requests_source, "review_requests", max_files)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        base = f"b={batch_id}"

        def publish(df: DataFrame, name: str) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{out}/{name}/{base}")
            return session.read.parquet(f"{out}/{name}/{base}")

        state = dict(tables)
        for name in ("checks", "p2p", "autotests"):
            new = batches_before(session, out, f"{name}_new", batch_id, compact_every)
            if new is not None:
                state[name] = state[name].unionByName(new)
        decisions, review = decide_requests(state, batch, as_of, batches_before(session, out, "reviews", batch_id, compact_every))
        decided = publish(decisions, "decisions")
        accepted = publish(review.filter("accepted"), "reviews")
        new_checks = accepted.filter(F.col("state") == START).select(
            F.col("check_id").alias("id"), F.col("checked_peer").alias("peer"), "task", "check_date"
        )
        new_p2p = accepted.select(F.col("p2p_id").alias("id"), "check_id", "checking_peer", "state", "time_s")
        new_auto = decided.filter((F.col("stage") == "autotest") & F.col("accepted")).join(
            batch.select("seq", "state", "time_s"), "seq"
        ).select(F.col("stage_row_id").alias("id"), "check_id", "state", "time_s")
        publish(new_checks, "checks_new")
        publish(new_p2p, "p2p_new")
        publish(new_auto, "autotests_new")
        publish(decided.filter(~F.col("accepted")).select("seq", "reason").join(batch, "seq"), "rejected")
        # an accepted Start names both peers, so its point needs no look at the checks
        publish(accepted.filter(F.col("state") == START).groupBy("checking_peer", "checked_peer").agg(
            F.count(F.lit(1)).alias("reviews")), "increments")
        for name in ("checks_new", "p2p_new", "autotests_new", "reviews"):
            merge_batches(session, out, name, batch_id, compact_every, lambda rows: rows.coalesce(1 + compact_every // 10))
        if batch_id % compact_every == 0:
            ledger_as_of(session, out, tables["transferred_points"], batch_id).write.mode("overwrite").parquet(f"{out}/ledger/v={batch_id}")
        commit_batch(session, out, batch_id)

    return rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start()


def applied_requests(spark: SparkSession, out: str) -> DataFrame:
    """All decisions written by :func:`stream_review_requests`."""
    df = read_if_present(spark, f"{out}/decisions")
    if df is None:
        return spark.createDataFrame([], "seq bigint, stage string, accepted boolean, reason string, check_id bigint, stage_row_id bigint")
    return df.drop("b")
