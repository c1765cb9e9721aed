"""The points ledger: every review moves one point from the reviewed peer to the reviewer.

``transferred_points`` holds per (checking_peer, checked_peer) the points the
checked peer has paid the checker.  Balances are computed by exploding each
ledger row into two signed legs and summing per peer: one scan and one
shuffle of partial sums, however skewed the peers are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlens.functions.columns import is_start
from peerlens.functions.dedup import distinct_by_id


def _signed_legs(df: DataFrame, plus: str, minus: str, amount: F.Column) -> DataFrame:
    legs = F.explode(
        F.array(
            F.struct(F.col(plus).alias("peer"), amount.alias("v")),
            F.struct(F.col(minus).alias("peer"), (-amount).alias("v")),
        )
    )
    return df.select(legs.alias("leg")).select("leg.peer", "leg.v")


def points_change(transferred_points: DataFrame, sort: bool = True) -> DataFrame:
    """Per peer in the ledger: points earned as checker minus points paid as checked peer."""
    amount = F.coalesce(F.col("points_amount").cast("long"), F.lit(0))
    out = (
        _signed_legs(transferred_points, "checking_peer", "checked_peer", amount)
        .groupBy("peer")
        .agg(F.sum("v").alias("points_change"))
    )
    return out.orderBy(F.desc("points_change"), F.asc("peer")) if sort else out


def _pair_sides(transferred_points: DataFrame) -> DataFrame:
    """Per unordered pair ``lo <= hi``: statistics of both directions in one aggregation.

    Suffix ``_f`` is the direction lo -> hi (lo checked hi, so lo received),
    ``_r`` the direction hi -> lo.  A self pair only has ``_f``.
    """
    lo = F.least("checking_peer", "checked_peer")
    hi = F.greatest("checking_peer", "checked_peer")
    fwd = F.col("checking_peer") == lo
    amt = F.col("points_amount").cast("long")
    staged = transferred_points.select(lo.alias("lo"), hi.alias("hi"), fwd.alias("fwd"), amt.alias("amt"))
    f, r = F.col("fwd"), ~F.col("fwd")
    a = F.col("amt")
    return staged.groupBy("lo", "hi").agg(
        F.count_if(f).alias("rows_f"),
        F.count_if(r).alias("rows_r"),
        F.sum(F.when(f, a)).alias("sum_f"),
        F.sum(F.when(r, a)).alias("sum_r"),
        F.count(F.when(f, a)).alias("nn_f"),
        F.count(F.when(r, a)).alias("nn_r"),
        F.sum(F.when(f, F.coalesce(a, F.lit(0)))).alias("z_f"),
        F.sum(F.when(r, F.coalesce(a, F.lit(0)))).alias("z_r"),
    )


def net_points_by_pair(transferred_points: DataFrame, mode: str = "spec") -> DataFrame:
    """Net points per unordered peer pair: what peer1 got from peer2 minus the reverse.

    ``mode="spec"``: NULL amounts count 0; with both directions present peer1
    is the smaller name, otherwise the checking peer; a self pair nets 0.
    ``mode="literal"``: every forward row is paired with every reverse row,
    so m forward and n reverse rows give n * sum(forward) - m * sum(reverse).
    """
    sides = _pair_sides(transferred_points)
    both = (F.col("rows_f") > 0) & (F.col("rows_r") > 0)
    self_pair = F.col("lo") == F.col("hi")
    only_r = (F.col("rows_f") == 0) & (F.col("rows_r") > 0)
    peer1 = F.when(only_r, F.col("hi")).otherwise(F.col("lo"))
    peer2 = F.when(only_r, F.col("lo")).otherwise(F.col("hi"))
    zf = F.coalesce(F.col("z_f"), F.lit(0))
    zr = F.coalesce(F.col("z_r"), F.lit(0))
    if mode == "literal":
        # forward rows with an amount times all reverse rows; a self pair is its own reverse
        cross_self = F.col("sum_f") * F.col("rows_f") - F.col("nn_f") * zf
        cross_pair = F.col("sum_f") * F.col("rows_r") - F.col("nn_f") * zr
        value = (
            F.when(self_pair, F.when(F.col("nn_f") > 0, cross_self))
            .when(both, F.when(F.col("nn_f") > 0, cross_pair))
            .when(only_r, F.col("sum_r"))
            .otherwise(F.col("sum_f"))
        )
    else:
        value = F.when(self_pair, F.lit(0)).when(only_r, zr).otherwise(zf - zr)
    return sides.select(peer1.alias("peer1"), peer2.alias("peer2"), value.cast("long").alias("points_amount"))


def points_change_from_pairs(transferred_points: DataFrame, mode: str = "spec") -> DataFrame:
    """Balances computed from :func:`net_points_by_pair` instead of the raw ledger.

    In literal mode a peer's side with no non-NULL value counts 0, and the
    balance is NULL only if both sides have none.
    """
    pairs = net_points_by_pair(transferred_points, mode)
    legs = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("peer1").alias("peer"), F.col("points_amount").alias("plus"), F.lit(None).cast("long").alias("minus")),
                F.struct(F.col("peer2").alias("peer"), F.lit(None).cast("long").alias("plus"), F.col("points_amount").alias("minus")),
            )
        ).alias("leg")
    ).select("leg.*")
    sums = legs.groupBy("peer").agg(F.sum("plus").alias("p"), F.sum("minus").alias("m"))
    change = F.when(
        F.col("p").isNull() & F.col("m").isNull(), F.lit(None).cast("long")
    ).otherwise(F.coalesce("p", F.lit(0)) - F.coalesce("m", F.lit(0)))
    return sums.select("peer", change.alias("points_change")).orderBy(F.desc_nulls_last("points_change"), F.asc("peer"))


# -- reviews and the ledger -------------------------------------------------


def review_counts(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Reviews per ordered pair: ``checking_peer, checked_peer, reviews``.

    A review is one p2p row (repeats of an id count once) with state Start
    or NULL whose check exists; the checked peer is the check's peer.  The
    p2p rows are de-duplicated on the join key's partitioning, so the join to
    ``checks`` needs no second shuffle of p2p.
    """
    starts = distinct_by_id(p2p.filter(is_start("state")).select("id", "check_id", "checking_peer"), by=["check_id"])
    joined = starts.join(checks.select(F.col("id").alias("check_id"), F.col("peer").alias("checked_peer")), "check_id")
    return joined.groupBy("checking_peer", "checked_peer").agg(F.count(F.lit(1)).alias("reviews"))


def ledger_sums(transferred_points: DataFrame) -> DataFrame:
    """Per ordered pair: the sum of its non-NULL ledger amounts, 0 if none."""
    return transferred_points.groupBy("checking_peer", "checked_peer").agg(
        F.coalesce(F.sum(F.col("points_amount").cast("long")), F.lit(0)).alias("ledger_points")
    )


def rebuild_points_ledger(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """The ledger recomputed from the review history: one point per review."""
    return review_counts(p2p, checks).select(
        "checking_peer", "checked_peer", F.col("reviews").alias("points_amount")
    )


def ledger_reconciliation(transferred_points: DataFrame, p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Ordered pairs whose ledger total differs from their number of reviews."""
    keys = ["checking_peer", "checked_peer"]
    joined = ledger_sums(transferred_points).join(review_counts(p2p, checks), keys, "full_outer")
    out = joined.select(
        *keys,
        F.coalesce("ledger_points", F.lit(0)).cast("long").alias("ledger_points"),
        F.coalesce("reviews", F.lit(0)).cast("long").alias("review_count"),
    )
    return out.filter(F.col("ledger_points") != F.col("review_count"))


def update_points_ledger(transferred_points: DataFrame, new_p2p: DataFrame, checks: DataFrame, mode: str = "spec") -> DataFrame:
    """Add one point per new review start to its (checker, checked) pair.

    ``mode="spec"``: an upsert; one row per ordered pair of the ledger or the
    new reviews, ``points_amount`` = non-NULL ledger sum + new reviews.  Any
    split of the new rows into batches gives the same totals.
    ``mode="literal"``: existing ledger rows only; each row of a pair gets the
    pair's full increment and a NULL amount stays NULL.
    """
    keys = ["checking_peer", "checked_peer"]
    new = review_counts(new_p2p, checks)
    if mode == "literal":
        return transferred_points.join(new, keys, "left").select(
            "id",
            *keys,
            (F.col("points_amount").cast("long") + F.coalesce("reviews", F.lit(0))).alias("points_amount"),
        )
    joined = ledger_sums(transferred_points).join(new, keys, "full_outer")
    return joined.select(
        *keys,
        (F.coalesce("ledger_points", F.lit(0)) + F.coalesce("reviews", F.lit(0))).cast("long").alias("points_amount"),
    )


def peer_balance_history(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Per peer and month with a review: points earned and paid, and the balance at the month's end.

    Reviews are those of :func:`review_counts`; every balance begins at 0.
    Points are summed per peer and month first, so the running balance sorts
    one row per month however many reviews a peer has.
    """
    starts = distinct_by_id(p2p.filter(is_start("state")).select("id", "check_id", "checking_peer"), by=["check_id"])
    month = F.trunc("check_date", "month").alias("month")
    reviewed = starts.join(checks.select(F.col("id").alias("check_id"), "peer", month), "check_id")
    sides = F.inline(F.array(
        F.struct(F.col("checking_peer").alias("peer"), F.lit(1).alias("earned"), F.lit(0).alias("paid")),
        F.struct(F.col("peer"), F.lit(0).alias("earned"), F.lit(1).alias("paid"))))
    per_month = reviewed.select("month", sides).groupBy("peer", "month").agg(F.sum("earned").alias("earned"), F.sum("paid").alias("paid"))
    so_far = Window.partitionBy("peer").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.withColumn("balance", F.sum(F.col("earned") - F.col("paid")).over(so_far))
