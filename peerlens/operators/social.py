"""Friendships and reviewer recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlens.functions.skew import join_in_slices
from peerlens.session import checkpoint_root


def friend_pairs_clean(friends: DataFrame) -> DataFrame:
    """One row per unordered, non-self friendship with the number of rows naming it."""
    return (
        friends.filter(F.col("peer1") != F.col("peer2"))
        .select(F.least("peer1", "peer2").alias("peer_a"), F.greatest("peer1", "peer2").alias("peer_b"))
        .groupBy("peer_a", "peer_b")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def friend_edges(friends: DataFrame) -> DataFrame:
    """Directed ``peer -> friend`` edges: both orientations, no repeats, no self edges."""
    e = F.explode(
        F.array(
            F.struct(F.col("peer1").alias("peer"), F.col("peer2").alias("friend")),
            F.struct(F.col("peer2").alias("peer"), F.col("peer1").alias("friend")),
        )
    )
    return (
        friends.filter(F.col("peer1") != F.col("peer2"))
        .select(e.alias("e"))
        .select("e.peer", "e.friend")
        .distinct()
    )


def recommendation_counts(recommendations: DataFrame) -> DataFrame:
    """How many distinct peers recommend each reviewer (NULL and self recommendations ignored)."""
    valid = recommendations.filter(
        F.col("recommended_peer").isNotNull() & (F.col("recommended_peer") != F.col("peer"))
    )
    return (
        valid.select("peer", "recommended_peer")
        .distinct()
        .groupBy("recommended_peer")
        .agg(F.count(F.lit(1)).alias("recommenders"))
    )


def _best(scores: DataFrame) -> DataFrame:
    """Per peer, every candidate with the peer's highest score."""
    w = Window.partitionBy("peer").orderBy(F.desc("score"))
    return scores.withColumn("r", F.rank().over(w)).filter(F.col("r") == 1).select("peer", "recommended_peer")


def recommended_checkers(friends: DataFrame, recommendations: DataFrame, peers: DataFrame | None = None, mode: str = "spec") -> DataFrame:
    """For each peer, the reviewer(s) most recommended by its friends, never itself.

    ``mode="spec"``: friendship is mutual and de-duplicated; the score of a
    candidate is the number of distinct friends recommending it.  Edges and
    recommendations are de-duplicated before the two-hop join, which keeps
    its fan-out to distinct paths.  ``mode="literal"``: friendship runs from
    ``peer1`` to ``peer2`` only, for nicknames in ``peers``, and repeated
    rows count again.
    """
    if mode == "literal":
        recs = recommendations.filter(F.col("recommended_peer").isNotNull()).select(
            F.col("peer").alias("friend"), "recommended_peer"
        )
        links = friends.join(peers.select("nickname"), F.col("peer1") == F.col("nickname"), "left_semi").select(
            F.col("peer1").alias("peer"), F.col("peer2").alias("friend")
        )
        paths = links.join(recs, "friend").filter(F.col("recommended_peer") != F.col("peer"))
        scores = paths.groupBy("peer", "recommended_peer").agg(F.count(F.lit(1)).alias("score"))
        return _best(scores)
    recs = (
        recommendations.filter(F.col("recommended_peer").isNotNull() & (F.col("recommended_peer") != F.col("peer")))
        .select(F.col("peer").alias("friend"), "recommended_peer")
        .distinct()
    )
    # a peer who is everybody's friend would else put all edges into one task
    paths = join_in_slices(friend_edges(friends), recs, "friend", "peer").filter(F.col("recommended_peer") != F.col("peer"))
    scores = paths.groupBy("peer", "recommended_peer").agg(F.count(F.lit(1)).alias("score"))
    return _best(scores)


def reviewer_trust_rank(recommendations: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Trust in each named peer, where a recommendation counts by the trust in who gives it.

    Each peer shares ``damping`` of its score equally among those it
    recommends (among everybody if it recommends nobody); the rest is spread
    evenly.  Repeated, NULL and self recommendations don't count.  Scores sum
    to 1.  They are refined until no score moves by more than ``tolerance`` of
    itself; what is left to move is then below ``tolerance`` * damping / (1 -
    damping).  Every round is checkpointed, so a lost executor costs one round.
    """
    checkpoint_root(recommendations.sparkSession)
    links = recommendations.filter(F.col("recommended_peer") != F.col("peer")).select("peer", "recommended_peer").distinct()
    names = links.select(F.inline(F.array(
        F.struct(F.col("peer"), F.lit(1).alias("link")), F.struct(F.col("recommended_peer").alias("peer"), F.lit(0).alias("link")))))
    scores = names.groupBy("peer").agg(F.sum("link").alias("links")).checkpoint()
    total = scores.count()
    scores = scores.withColumn("score", F.lit(1.0 / max(total, 1)))
    # the links carry how many others share the giver's score
    links = links.join(scores.select("peer", "links"), "peer").checkpoint()
    moved = 1.0 if total else 0.0
    while moved > tolerance:
        idle = scores.filter("links = 0").agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        given = links.join(scores.select("peer", "score"), "peer").groupBy(F.col("recommended_peer").alias("peer")).agg(
            F.sum(F.col("score") / F.col("links")).alias("received"))
        evenly = (1 - damping + damping * idle) / total
        renewed = scores.join(given, "peer", "left").select(
            "peer", "links", (F.lit(evenly) + damping * F.coalesce("received", F.lit(0.0))).alias("score"), F.col("score").alias("before"),
        ).checkpoint()
        moved = renewed.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0]
        scores = renewed.drop("before")
    return scores.select("peer", "score")
