"""Campus attendance from the turnstile log (``time_tracking``).

State 1 is an entry and 2 an exit, alternating per peer and day; the day's
last exit is going home, every earlier exit is stepping out.  Repeated rows
share an id and count once.

One staff account holds a large share of all rows, so aggregations never
shuffle raw rows by peer: repeats are removed on ``id`` (evenly spread), and
per-peer counts are combined map-side before the shuffle by peer.  Windows
that need whole days partition by (peer, day), which spreads even the
busiest account over its days.

Every function takes ``deduplicated=True`` for input read from the folder
that ``write_attendance_by_date`` publishes: repeats are already gone there,
which saves the shuffle on id, and that folder is partitioned by
``visit_date``, so date filters read only the matching days.
"""

from __future__ import annotations

import datetime as dt
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlens.functions.columns import ENTRY, EXIT, NOON_S, month_name, percent
from peerlens.functions.dedup import distinct_by_id as _distinct_by_id

#: Rows of the log that a task puts in order, on average.
TASK_ROWS = 250_000


def _distinct(df: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per id; a no-op for input already de-duplicated by ``write_attendance_by_date``."""
    return df if deduplicated else _distinct_by_id(df)


def _as_date(day) -> F.Column:
    if isinstance(day, (dt.date, str)):
        return F.lit(day).cast("date")
    return day


def peers_stayed_all_day(time_tracking: DataFrame, day, mode: str = "spec", deduplicated: bool = False) -> DataFrame:
    """Peers who came on ``day`` and did not step out before leaving, sorted.

    ``mode="spec"``: exactly one entry and at most one exit.
    ``mode="literal"``: states sum to 1 (one entry, no exit row).
    """
    rows = _distinct(time_tracking.filter(F.col("visit_date") == _as_date(day)).select("id", "peer", "state"), deduplicated=deduplicated)
    if mode == "literal":
        per_peer = rows.groupBy("peer").agg(F.sum(F.col("state").cast("long")).alias("s"))
        kept = per_peer.filter(F.col("s") == 1)
    else:
        per_peer = rows.groupBy("peer").agg(
            F.count_if(F.col("state") == ENTRY).alias("entries"), F.count_if(F.col("state") == EXIT).alias("exits")
        )
        kept = per_peer.filter((F.col("entries") == 1) & (F.col("exits") <= 1))
    return kept.select("peer").orderBy("peer")


def early_arrivals(time_tracking: DataFrame, before_s: int, n: int, deduplicated: bool = False) -> DataFrame:
    """Peers with at least ``n`` entries strictly before ``before_s`` over all dates."""
    early = time_tracking.filter((F.col("state") == ENTRY) & (F.col("time_s") < before_s)).select("id", "peer")
    entries = _distinct(early, deduplicated=deduplicated)
    return entries.groupBy("peer").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= n).select("peer")


def frequent_leavers(time_tracking: DataFrame, days: int, times: int, as_of, mode: str = "spec", deduplicated: bool = False) -> DataFrame:
    """Peers who stepped out more than ``times`` times in the ``days`` days up to ``as_of``.

    ``mode="spec"``: per day, step-outs are exits minus the final one, in
    the window ``(as_of - days, as_of]``.  ``mode="literal"``: every exit
    counts and dates after ``as_of`` count too.
    """
    start = F.date_sub(_as_date(as_of), days)
    exits = time_tracking.filter((F.col("state") == EXIT) & (F.col("visit_date") > start))
    if mode == "literal":
        per_peer = _distinct(exits.select("id", "peer"), deduplicated=deduplicated).groupBy("peer").agg(F.count(F.lit(1)).alias("n"))
        return per_peer.filter(F.col("n") > times).select("peer")
    exits = exits.filter(F.col("visit_date") <= _as_date(as_of))
    per_day = _distinct(exits.select("id", "peer", "visit_date"), deduplicated=deduplicated).groupBy("peer", "visit_date").agg(
        F.count(F.lit(1)).alias("exits")
    )
    step_outs = per_day.groupBy("peer").agg(F.sum(F.greatest(F.col("exits") - 1, F.lit(0))).alias("n"))
    return step_outs.filter(F.col("n") > times).select("peer")


def early_entry_share_by_birth_month(peers: DataFrame, time_tracking: DataFrame, mode: str = "spec", deduplicated: bool = False) -> DataFrame:
    """Per birth month, the percent of campus entries made before noon.

    Entries are counted per peer before the join to ``peers``, so the join
    sees one row per peer however many visits it has.  ``mode="literal"``
    pads month names with blanks to 9 characters.
    """
    entries = _distinct(time_tracking.filter(F.col("state") == ENTRY).select("id", "peer", "time_s"), deduplicated=deduplicated)
    per_peer = entries.groupBy("peer").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col("time_s") < NOON_S).alias("early")
    )
    joined = per_peer.join(peers, per_peer["peer"] == peers["nickname"], "inner")
    per_month = joined.groupBy(F.month("birthday").alias("m")).agg(
        F.sum("entries").alias("entries"), F.sum("early").alias("early"), F.min("birthday").alias("any_day")
    )
    name = month_name("any_day")
    if mode == "literal":
        name = F.rpad(name, 9, " ")
    return per_month.orderBy("m").select(
        name.alias("month"), percent(F.col("early"), F.col("entries")).alias("early_entries")
    )


def visit_sessions(time_tracking: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Each entry paired with the directly following exit of the same peer and day.

    Rows of a (peer, day) are ordered by time, then id.  An entry followed by
    anything but an exit stays open (``exit_s`` NULL).
    """
    # Compressed, these rows are so small that Spark would put many millions into one task.
    tasks = max(1, ceil(time_tracking.count() / TASK_ROWS))
    rows = time_tracking.repartition(tasks, "peer", "visit_date")
    if not deduplicated:
        rows = rows.dropDuplicates(["peer", "visit_date", "id"])
    w = Window.partitionBy("peer", "visit_date").orderBy("time_s", "id")
    nxt_state = F.lead("state").over(w)
    nxt_time = F.lead("time_s").over(w)
    staged = rows.select(
        "id", "peer", "visit_date", "state", "time_s", nxt_state.alias("ns"), nxt_time.alias("nt")
    ).filter(F.col("state") == ENTRY)
    exit_s = F.when(F.col("ns") == EXIT, F.col("nt"))
    minutes = F.floor((exit_s - F.col("time_s")) / 60).cast("int")
    return staged.select(
        F.col("id").alias("entry_id"),
        "peer",
        "visit_date",
        F.col("time_s").alias("entry_s"),
        exit_s.cast("int").alias("exit_s"),
        minutes.alias("minutes"),
    )


def daily_campus_presence(time_tracking: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per day with entries: distinct peers who entered and the number of entries."""
    entries = _distinct(time_tracking.filter(F.col("state") == ENTRY).select("id", "peer", "visit_date"), deduplicated=deduplicated)
    per_peer_day = entries.groupBy("visit_date", "peer").agg(F.count(F.lit(1)).alias("n"))
    return per_peer_day.groupBy("visit_date").agg(
        F.count(F.lit(1)).alias("peers"), F.sum("n").cast("long").alias("entries")
    )


def unbalanced_visit_days(time_tracking: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Peer-days whose numbers of entries and exits differ."""
    rows = _distinct(time_tracking.filter(F.col("state").isin(ENTRY, EXIT)).select("id", "peer", "visit_date", "state"), deduplicated=deduplicated)
    per_day = rows.groupBy("peer", "visit_date").agg(
        F.count_if(F.col("state") == ENTRY).alias("entries"), F.count_if(F.col("state") == EXIT).alias("exits")
    )
    return per_day.filter(F.col("entries") != F.col("exits"))


def campus_minutes_by_month(time_tracking: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per peer and month: closed visits, their total minutes, and entries left open."""
    visits = visit_sessions(time_tracking, deduplicated)
    return visits.groupBy("peer", F.trunc("visit_date", "month").alias("month")).agg(
        F.count("minutes").alias("visits"),
        F.coalesce(F.sum("minutes"), F.lit(0)).cast("long").alias("minutes"),
        F.count_if(F.col("exit_s").isNull()).alias("open_entries"),
    )


def campus_peak_occupancy(time_tracking: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per day: the most peers on campus in the same second, and the first second with that many.

    Closed visits count from their entry up to, but not including, their exit.
    Arrivals and departures are summed per second before they are put in
    order, so a day is at most 86,400 rows however busy it was.
    """
    visits = visit_sessions(time_tracking, deduplicated).filter(F.col("exit_s").isNotNull())
    moves = F.inline(F.array(
        F.struct(F.col("entry_s").alias("at_s"), F.lit(1).alias("change")),
        F.struct(F.col("exit_s").alias("at_s"), F.lit(-1).alias("change"))))
    changes = visits.select("visit_date", moves).groupBy("visit_date", "at_s").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("visit_date").orderBy("at_s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    present = changes.select("visit_date", "at_s", F.sum("change").over(so_far).alias("present"))
    highest = present.groupBy("visit_date").agg(F.max(F.struct("present", (-F.col("at_s")).alias("earlier"))).alias("top"))
    return highest.filter("top.present > 0").select(
        "visit_date", F.col("top.present").alias("peak"), (-F.col("top.earlier")).alias("peak_s"))


def latest_events(time_tracking: DataFrame) -> DataFrame:
    """The latest entry or exit of each peer, by date, time and id."""
    event = F.struct("visit_date", "time_s", "id", "state")
    latest = time_tracking.filter(F.col("state").isin(ENTRY, EXIT)).groupBy("peer").agg(F.max(event).alias("event"))
    return latest.select("peer", "event.*")


def presence(time_tracking: DataFrame) -> DataFrame:
    """Per peer: when the turnstile saw it last, and whether it is on campus since."""
    return latest_events(time_tracking).select(
        "peer", F.col("visit_date").alias("last_date"), F.col("time_s").alias("last_s"), (F.col("state") == ENTRY).alias("on_campus"))
