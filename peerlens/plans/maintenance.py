"""Jobs that publish tables: ledger rebuilds and updates, XP admission,
request batches and the date-partitioned turnstile log.

Each job takes ``(spark, base)`` and an optional ``out`` folder.  Without
``out`` a fresh folder below the session's ``spark.checkpoint.dir`` is used,
which on a cluster is shared storage.  Jobs return what they wrote, read
back from storage, so the result is exactly what later readers see and its
lineage starts at the written files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens import schemas
from peerlens.functions import numbering
from peerlens.functions.columns import START, SUCCESS
from peerlens.operators import points, writes
from peerlens.operators.definition_index import write_definition_index
from peerlens.session import fresh_dir, stored
from peerlens.sources.tables import read_manifest, read_table, read_tables, write_manifest


def _target(spark: SparkSession, out: str | None, label: str) -> str:
    return out.rstrip("/") if out else fresh_dir(spark, label)


def _write(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


# -- ledger -----------------------------------------------------------------


def rebuild_points_ledger(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Recompute the ledger from the review history and write it as a new table."""
    p2p, checks = (read_table(spark, base, n) for n in ("p2p", "checks"))
    path = f"{_target(spark, out, 'ledger')}/transferred_points.parquet"
    _write(points.rebuild_points_ledger(p2p, checks), path)
    return spark.read.parquet(path)


def update_points_ledger(spark: SparkSession, base: str, out: str | None = None, new_p2p: DataFrame | None = None) -> DataFrame:
    """Apply review rows (by default the whole p2p table) to the ledger and write the new version."""
    t = read_tables(spark, base, ["transferred_points", "p2p", "checks"])
    rows = new_p2p if new_p2p is not None else t["p2p"]
    path = f"{_target(spark, out, 'ledger')}/transferred_points.parquet"
    _write(points.update_points_ledger(t["transferred_points"], rows, t["checks"]), path)
    return spark.read.parquet(path)


def update_points_ledger_literal(spark: SparkSession, base: str) -> DataFrame:
    """The update-only ledger variant: every existing row of a pair gets the pair's increment."""
    t = read_tables(spark, base, ["transferred_points", "p2p", "checks"])
    return points.update_points_ledger(t["transferred_points"], t["p2p"], t["checks"], mode="literal")


# -- XP admission -----------------------------------------------------------


def admit_xp(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Judge every XP row; accepted rows go to ``xp``, rejected ones with a reason to ``xp_rejected``."""
    t = read_tables(spark, base, ["xp", "checks", "tasks", "p2p", "autotests"])
    decided = writes.admit_xp(t["xp"], t["checks"], t["tasks"], t["p2p"], t["autotests"])
    root = _target(spark, out, "xp")
    # decisions are written once; both sinks are cut from the written copy
    _write(decided, f"{root}/_decisions.parquet")
    stored = spark.read.parquet(f"{root}/_decisions.parquet")
    _write(stored.filter("accepted").select("id", "check_id", "xp_amount"), f"{root}/xp.parquet")
    _write(stored.filter("NOT accepted").select("id", "check_id", "xp_amount", "reason"), f"{root}/xp_rejected.parquet")
    accepted = spark.read.parquet(f"{root}/xp.parquet").select(
        "id", "check_id", "xp_amount", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason")
    )
    rejected = spark.read.parquet(f"{root}/xp_rejected.parquet").select(
        "id", "check_id", "xp_amount", F.lit(False).alias("accepted"), "reason"
    )
    return accepted.unionByName(rejected)


def admit_xp_literal(spark: SparkSession, base: str) -> DataFrame:
    """XP admission where a successful review alone makes a check successful."""
    t = read_tables(spark, base, ["xp", "checks", "tasks", "p2p"])
    return writes.admit_xp(t["xp"], t["checks"], t["tasks"], t["p2p"], None, mode="literal")


# -- request batches --------------------------------------------------------


def add_p2p_checks(spark: SparkSession, base: str, out: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Decisions for the review requests of a batch; writes the new checks and p2p rows.

    Accepted Starts open checks dated ``as_of``, by default the day the request
    arrived (``checks_new``); every
    accepted request becomes a p2p row with the request's checker, state and
    time (``p2p_new``).  Returns the decisions.
    """
    t = read_tables(spark, base, ["review_requests", "checks", "p2p", "peers", "tasks"])
    root = _target(spark, out, "p2p-batch")
    d = writes.add_p2p_checks(t["review_requests"], t["checks"], t["p2p"], t["peers"], t["tasks"], as_of)
    _write(d, f"{root}/decisions.parquet")
    decided = spark.read.parquet(f"{root}/decisions.parquet")
    accepted = decided.filter("accepted")
    _write(
        accepted.filter(F.col("state") == START).select(
            F.col("check_id").alias("id"), F.col("checked_peer").alias("peer"), "task", "check_date"
        ),
        f"{root}/checks_new.parquet",
    )
    _write(accepted.select(F.col("p2p_id").alias("id"), "check_id", "checking_peer", "state", "time_s"), f"{root}/p2p_new.parquet")
    return decided.select("seq", "accepted", "reason", "check_id", "p2p_id")


def _autotests(spark: SparkSession, base: str, mode: str) -> DataFrame:
    t = read_tables(spark, base, ["review_requests", "checks", "p2p", "autotests", "peers", "tasks"])
    d = writes.add_autotest_checks(t["review_requests"], t["checks"], t["p2p"], t["autotests"], t["peers"], t["tasks"], mode)
    return d.select("seq", "accepted", "reason", "check_id", "autotest_id")


def add_autotest_checks(spark: SparkSession, base: str) -> DataFrame:
    """Decisions for the autotest requests of a batch."""
    return _autotests(spark, base, "spec")


def add_autotest_checks_literal(spark: SparkSession, base: str) -> DataFrame:
    """Autotest decisions attaching to the earliest day's passed review of the task, by anyone."""
    return _autotests(spark, base, "literal")


def decide_requests(
    tables: dict[str, DataFrame], requests: DataFrame, as_of: dt.date | None, earlier: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """All decisions of a batch plus the accepted review rows.

    Returns ``(decisions, reviews)``: decisions are ``seq, stage, accepted,
    reason, check_id, stage_row_id``; reviews are the accepted p2p rows with
    the check they belong to.  Autotest requests see the successful reviews
    accepted for smaller ``seq``.  ``earlier`` has the reviews accepted in
    earlier parts of the same batch.
    """
    t = tables
    # review decisions feed several outputs; a reliable checkpoint keeps them from being recomputed
    review = writes.add_p2p_checks(requests, t["checks"], t["p2p"], t["peers"], t["tasks"], as_of, earlier).checkpoint()
    fresh = review.filter(F.col("accepted") & (F.col("state") == SUCCESS)).select(
        "seq", "checked_peer", "task", "check_id", "check_date", F.col("time_s").alias("success_s")
    )
    auto = writes.add_autotest_checks(
        requests, t["checks"], t["p2p"], t["autotests"], t["peers"], t["tasks"], "spec", new_successes=fresh
    )
    other = requests.filter(~F.col("stage").isin("p2p", "autotest") | F.col("stage").isNull()).select(
        "seq", "stage", F.lit(False).alias("accepted"), F.lit("invalid_request").alias("reason"),
        F.lit(None).cast("long").alias("check_id"), F.lit(None).cast("long").alias("stage_row_id"),
    )
    stage_of = requests.select("seq", "stage")
    decisions = (
        review.select("seq", "accepted", "reason", "check_id", F.col("p2p_id").alias("stage_row_id"))
        .unionByName(auto.select("seq", "accepted", "reason", "check_id", F.col("autotest_id").alias("stage_row_id")))
        .join(stage_of, "seq")
        .select("seq", "stage", "accepted", "reason", "check_id", "stage_row_id")
        .unionByName(other)
    )
    return decisions, review


def _identity(base: str, as_of: dt.date | None, requests: DataFrame) -> dict:
    """What tells one batch from another: where and when it applies, and its rows in any order."""
    rows = requests.agg(F.count("*"), F.sum(F.xxhash64(*requests.columns).cast("decimal(38,0)"))).first()
    return {"base": base.rstrip("/"), "as_of": as_of and as_of.isoformat(), "requests": rows[0], "digest": str(rows[1])}


def _updated_ledger(previous: DataFrame, new_p2p: DataFrame, new_checks: DataFrame) -> DataFrame:
    """The ledger with the points of new reviews, and ids and types of the stored table.

    Known pairs keep their id, new ones continue after the largest.  Old and
    new points are summed in one pass over the ledger, which is stored before
    the pairs first seen in the batch, at most one per request, are numbered.
    """
    pair = ["checking_peer", "checked_peer"]
    gained = points.review_counts(new_p2p, new_checks).withColumnRenamed("reviews", "points_amount")
    summed = previous.select("id", *pair, F.col("points_amount").cast("long")).unionByName(gained, allowMissingColumns=True).groupBy(pair).agg(
        F.min("id").alias("id"), F.coalesce(F.sum("points_amount"), F.lit(0)).alias("points_amount"))
    ledger = stored(previous.sparkSession, summed, "ledger")
    new = numbering.number_by_range(ledger.filter("id IS NULL").drop("id"), pair, numbering.max_id(previous))
    columns = [F.col(f.name).cast(f.dataType) for f in schemas.TRANSFERRED_POINTS.fields]
    return ledger.filter("id IS NOT NULL").select(columns).unionByName(new.select(columns))


def _mentioned(t: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """The rows of ``checks`` and ``p2p`` that the requests can refer to.

    These and ``autotests`` also get a row with nothing but the largest id of
    the whole table, after which new ids continue.
    """
    pairs = requests.select(F.col("checked_peer").alias("peer"), "task").distinct()
    checks = stored(requests.sparkSession, t["checks"].join(pairs, ["peer", "task"], "left_semi"), "mentioned-checks")
    p2p = t["p2p"].join(checks.select(F.col("id").alias("check_id")), "check_id", "left_semi")
    rows = {"checks": checks, "p2p": p2p, "autotests": t["autotests"].limit(0)}
    return {name: stored(requests.sparkSession, own.unionByName(t[name].agg(F.max("id").alias("id")), allowMissingColumns=True), f"mentioned-{name}")
            for name, own in rows.items()}


def apply_review_requests(
    spark: SparkSession, base: str, out: str | None = None, as_of: dt.date | None = None, requests: DataFrame | None = None,
    compact_every: int = 20, mentioned: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Daily write job: apply a request batch and publish one new snapshot.

    ``requests`` is the batch, by default the table ``review_requests`` in
    ``base``.  New checks are dated ``as_of``, by default the day on which their
    request arrived.  The snapshot folder holds the new rows of ``checks``, ``p2p``
    and ``autotests``, the full new ledger, the decisions and the rejected
    requests.  It can be the ``base`` of the next day's batch and of every
    report: readers add the new rows to the tables they belong to.  Every
    ``compact_every``-th snapshot in a row also holds these tables in full, so
    that no reader has to put more than that many parts together.

    ``mentioned`` can hold tables of ``base`` without the rows that the requests
    can't refer to; decisions are then made from these.

    A ``_manifest`` written last marks the snapshot as published.  A rerun of
    the same batch returns its recorded decisions and changes nothing; another
    batch is refused, as it would replace the published one.
    """
    root = _target(spark, out, "snapshot")
    if requests is None:
        if read_manifest(spark, base) is not None:
            raise ValueError(f"{base} is the snapshot of an earlier batch; pass the requests to apply to it")
        requests = read_table(spark, base, "review_requests")
    identity = _identity(base, as_of, requests)
    published = read_manifest(spark, root)
    if published is not None:
        if any(published.get(key) != value for key, value in identity.items()):
            raise ValueError(f"{root} holds the snapshot of another batch; choose a new folder")
        return spark.read.parquet(f"{root}/decisions.parquet")
    earlier = read_manifest(spark, base) or {}
    parts = earlier.get("parts", 0) + 1
    t = read_tables(spark, base, ["peers", "tasks", "checks", "p2p", "autotests", "transferred_points"])
    decided, review = decide_requests(t | (mentioned or {}), requests, as_of)
    _write(decided, f"{root}/decisions.parquet")
    decided = spark.read.parquet(f"{root}/decisions.parquet")
    accepted_reviews = review.filter("accepted")
    new_checks = accepted_reviews.filter(F.col("state") == START).select(
        F.col("check_id").alias("id"), F.col("checked_peer").alias("peer"), "task", F.col("check_date")
    )
    new_p2p = accepted_reviews.select(F.col("p2p_id").alias("id"), "check_id", "checking_peer", "state", "time_s")
    auto_rows = decided.filter((F.col("stage") == "autotest") & F.col("accepted")).join(
        requests.select("seq", "state", "time_s"), "seq"
    ).select(F.col("stage_row_id").alias("id"), "check_id", "state", "time_s")
    rejected = (
        decided.filter(~F.col("accepted"))
        .select("seq", "reason")
        .join(requests, "seq")
        .select(*requests.columns, "reason")
    )
    ledger = _updated_ledger(t["transferred_points"], new_p2p, new_checks)  # every new review has a new check
    for name, new in (("checks", new_checks), ("p2p", new_p2p), ("autotests", auto_rows)):
        _write(new, f"{root}/{name}_new.parquet")
        if parts >= compact_every:
            _write(t[name].unionByName(spark.read.parquet(f"{root}/{name}_new.parquet")), f"{root}/{name}.parquet")
    _write(ledger, f"{root}/transferred_points.parquet")
    _write(rejected, f"{root}/rejected_requests.parquet")
    write_manifest(spark, root, identity | {
        "tables": ["checks", "p2p", "autotests", "transferred_points"], "origin": earlier.get("origin", identity["base"]),
        "parts": parts if parts < compact_every else 0})
    return decided


def apply_request_days(spark: SparkSession, base: str, requests: DataFrame, out: str | None = None) -> DataFrame:
    """Apply the request batches of several days in order, each to the snapshot of the day before.

    ``requests`` has the columns of ``review_requests`` and ``batch_date``, the
    day to which a row belongs and on which its new check is dated.  The
    snapshot of each day is published in ``out/<day>`` as by
    :func:`apply_review_requests`: days that are there already are not applied
    again, and another batch for such a day is refused.  Returns one row per
    request with its decision and the date of its check.

    The stored checks and reviews that the requests can refer to are looked up
    once for all days; a day then reads only these and what earlier days added.
    """
    root, folder = _target(spark, out, "request-days"), base
    days = [row[0] for row in requests.select("batch_date").distinct().orderBy("batch_date").collect()]
    mentioned = _mentioned(read_tables(spark, base, ["checks", "p2p", "autotests"]), requests)
    decisions = None
    for number, day in enumerate(days, 1):
        batch = requests.filter(F.col("batch_date") == F.lit(day)).drop("batch_date")
        decided = apply_review_requests(spark, folder, f"{root}/{day}", day, batch, mentioned=mentioned).withColumn("batch_date", F.lit(day))
        decisions = decided if decisions is None else decisions.unionByName(decided)
        folder = f"{root}/{day}"
        mentioned = {name: rows.unionByName(spark.read.parquet(f"{folder}/{name}_new.parquet")) for name, rows in mentioned.items()}
        if number % 20 == 0:  # so that few parts are put together, however many days there are
            mentioned = {name: stored(spark, rows, f"mentioned-{name}") for name, rows in mentioned.items()}
    if decisions is None:
        raise ValueError("no requests to apply")
    dates = mentioned["checks"].filter("check_date IS NOT NULL").select(F.col("id").alias("check_id"), "check_date")
    # only the checks that the requests name are looked up
    named = dates.join(decisions.select("check_id").distinct(), "check_id", "left_semi")
    return decisions.join(named, "check_id", "left").select(
        "batch_date", "seq", "stage", "accepted", "reason", "check_id", "stage_row_id", "check_date")


def read_snapshot(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table as published by :func:`apply_review_requests`: base rows plus the batch's new rows."""
    if read_manifest(spark, root) is None:
        raise ValueError(f"no published snapshot at {root}")
    return read_table(spark, root, table)


# -- attendance -------------------------------------------------------------


def write_attendance_by_date(spark: SparkSession, base: str, out: str | None = None, rows_per_file: int = 2_000_000) -> DataFrame:
    """Write the turnstile log partitioned by ``visit_date``, repeats removed.

    Only the dates present in the input are overwritten (dynamic partition
    overwrite), so a day's late rows can be rewritten alone.  Each day is cut
    into ``ceil(rows / rows_per_file)`` hash slices of ``id``, sized from a
    per-day row count (one row per date, so the broadcast table is bounded
    by the number of dates): copies share an id, so de-duplication and the
    write share one shuffle, and no task writes more than about
    ``rows_per_file`` rows of a day, however busy it was.
    """
    path = f"{_target(spark, out, 'attendance')}/time_tracking"
    tt = read_table(spark, base, "time_tracking")
    cols = tt.columns
    # one row per date, read for the slices and again for the answer
    per_day = stored(spark, tt.groupBy("visit_date").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file))).cast("long").alias("_slices")
    ), "visits-per-day")
    sliced = tt.join(F.broadcast(per_day), "visit_date").withColumn("_slice", F.pmod(F.xxhash64("id"), F.col("_slices")))
    distinct = sliced.repartition("visit_date", "_slice").dropDuplicates(["visit_date", "_slice", "id"]).select(*cols)
    (
        distinct.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy("visit_date")
        .parquet(path)
    )
    written = spark.read.parquet(path)
    days = per_day.select("visit_date")
    return written.join(days, "visit_date", "left_semi").groupBy("visit_date").agg(F.count(F.lit(1)).alias("rows"))


def index_definitions(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Store an index of all routine definitions in ``out`` for ``search_definitions``; returns the number of definitions."""
    write_definition_index(read_table(spark, base, "routines"), out)
    return spark.read.parquet(f"{out}/definitions").agg(F.count(F.lit(1)).alias("definitions"))
