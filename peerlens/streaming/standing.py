"""Awards and peers' standing, kept current while all tables of the review process arrive as streams.

Checks, review rows, autotest rows and awards meet in one record per check,
whichever comes first.  A row that arrives before its check waits there, and
a later row that overturns an outcome withdraws or admits the awards that
depend on it: each batch publishes anew what follows from the records that it
touched, and the latest version counts.

The records are streaming state without an end (one per check, with its few
reviews and awards); on a cluster use the RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from peerlens.functions.columns import FAILURE, SUCCESS, is_start
from peerlens.operators.outcomes import flag_aggregates, outcome_of
from peerlens.operators.writes import rejection_reason
from peerlens.streaming.batches import batches_before, commit_batch, committed_batches, merge_batches, publish_batch, read_stream, trigger_options

#: The tables that arrive.
SOURCES = ("checks", "p2p", "autotests", "xp")

_AWARD = "id bigint, check_id bigint, xp_amount int, reason string, batch bigint"


def check_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One record per check id that a row of any of the four tables names.

    ``own`` has the check's peer and task, NULL until the check itself is
    there.  Reviews and awards are sets, so repeated rows change nothing.
    """
    stage = ["id", "check_id", "state", "time_s"]
    events = [
        tables["checks"].select(F.col("id").alias("check_id"), F.struct("peer", "task").alias("own")),
        tables["p2p"].select(*stage, "checking_peer", F.lit(True).alias("is_review")),
        tables["autotests"].select(*stage, F.lit(False).alias("is_review")),
        tables["xp"].select("check_id", F.struct("id", "xp_amount").alias("award")),
    ]
    rows = events[0]
    for more in events[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    review = F.when(F.col("is_review") & is_start("state"), F.struct("id", "checking_peer"))
    return rows.groupBy("check_id").agg(
        F.max("own").alias("own"), *flag_aggregates(), F.collect_set(review).alias("reviews"), F.collect_set("award").alias("awards"))


def _with_maximum(records: DataFrame, tasks: DataFrame) -> DataFrame:
    """Records with their outcome and the largest award that their task allows; NULL for unknown checks and tasks."""
    limits = tasks.select(F.col("title").alias("task"), "max_xp")
    return records.withColumns({"task": F.col("own.task"), "outcome": outcome_of()}).join(limits, "task", "left")


def _reason(amount: F.Column) -> F.Column:
    return rejection_reason(F.col("max_xp"), amount, F.col("outcome") == SUCCESS)


def _newest(rows: DataFrame, key: str) -> DataFrame:
    """The row of the latest batch for each key."""
    return rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), "batch").alias("row")).select("row.*")


def stream_reviewed_checks(
    spark: SparkSession,
    sources: Mapping[str, str],
    tasks: DataFrame,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    trigger: dict | None = None,
    compact_every: int = 20,
) -> StreamingQuery:
    """Keep check records and the decisions on XP awards current while all four tables arrive.

    ``sources`` has the stream path of each table in :data:`SOURCES`.  Every
    batch writes the records that it touched, and their awards to ``accepted``
    or ``rejected``; an award may move from one to the other later.  Read the
    results with :func:`routed_awards` and :func:`peer_standing`.
    """
    records = check_records({name: read_stream(spark, sources[name], name, max_files) for name in SOURCES})

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # stored first: what follows reads the records several times, and the state shall be updated once
        touched = publish_batch(session, out, "records", batch_id, batch.withColumn("batch", F.lit(batch_id).cast("long")))
        awards = _with_maximum(touched, tasks).select("check_id", "max_xp", "outcome", "batch", F.explode("awards").alias("award"))
        decided = awards.select("award.id", "check_id", "award.xp_amount", _reason(F.col("award.xp_amount")).alias("reason"), "batch")
        for name, condition in (("accepted", "reason IS NULL"), ("rejected", "reason IS NOT NULL")):
            publish_batch(session, out, name, batch_id, decided.filter(condition))
            merge_batches(session, out, name, batch_id, compact_every, lambda rows: _newest(rows, "id"))
        merge_batches(session, out, "records", batch_id, compact_every, lambda rows: _newest(rows, "check_id"))
        commit_batch(session, out, batch_id)

    return (
        records.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def routed_awards(spark: SparkSession, out: str, compact_every: int = 20) -> DataFrame:
    """Each award with its latest decision: ``id, check_id, xp_amount, accepted, reason``."""
    done = committed_batches(spark, out)
    sinks = [batches_before(spark, out, name, done, compact_every) for name in ("accepted", "rejected")] if done else [spark.createDataFrame([], _AWARD)] * 2
    return _newest(sinks[0].unionByName(sinks[1]), "id").select("id", "check_id", "xp_amount", F.col("reason").isNull().alias("accepted"), "reason")


def standing(records: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per peer with a check or a given review: checks by outcome, admitted XP, and reviews given minus received.

    Records of checks that aren't there yet count nowhere.
    """
    known = _with_maximum(records.filter(F.col("own").isNotNull()), tasks)
    admitted = F.filter("awards", lambda award: _reason(award["xp_amount"]).isNull())
    xp = F.aggregate(admitted, F.lit(0).cast("long"), lambda total, award: total + award["xp_amount"])

    def outcome(name: str) -> F.Column:
        return (F.col("outcome") == name).cast("long")

    own = F.struct(F.col("own.peer").alias("peer"), outcome(SUCCESS).alias("successes"), outcome(FAILURE).alias("failures"),
                   outcome("Pending").alias("pending"), xp.alias("xp"), (-F.size("reviews")).cast("long").alias("points"))
    none = F.lit(0).cast("long")
    given = F.transform("reviews", lambda review: F.struct(
        review["checking_peer"].alias("peer"), none.alias("successes"), none.alias("failures"), none.alias("pending"), none.alias("xp"), F.lit(1).cast("long").alias("points")))
    sides = known.select(F.inline(F.concat(F.array(own), given)))
    return sides.groupBy("peer").agg(*(F.sum(name).alias(name) for name in sides.columns[1:]))


def peer_standing(spark: SparkSession, out: str, tasks: DataFrame, compact_every: int = 20) -> DataFrame:
    """The standing of every peer after the last committed batch of :func:`stream_reviewed_checks`."""
    done = committed_batches(spark, out)
    if not done:
        return spark.createDataFrame([], "peer string, successes bigint, failures bigint, pending bigint, xp bigint, points bigint")
    return standing(_newest(batches_before(spark, out, "records", done, compact_every), "check_id"), tasks)
