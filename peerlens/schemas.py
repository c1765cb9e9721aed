"""Declared schemas of the domain tables.

Times of day are ``time_s``: whole seconds since midnight.  Stage states are
``Start``, ``Success`` or ``Failure``; visit states are 1 (in) and 2 (out).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


PEERS = _s(("nickname", StringType(), False), ("birthday", DateType(), False))
TASKS = _s(("title", StringType(), False), ("parent_task", StringType(), True), ("max_xp", IntegerType(), False))
CHECKS = _s(
    ("id", LongType(), False),
    ("peer", StringType(), False),
    ("task", StringType(), False),
    ("check_date", DateType(), False),
)
P2P = _s(
    ("id", LongType(), False),
    ("check_id", LongType(), False),
    ("checking_peer", StringType(), False),
    ("state", StringType(), True),
    ("time_s", IntegerType(), False),
)
AUTOTESTS = _s(
    ("id", LongType(), False),
    ("check_id", LongType(), False),
    ("state", StringType(), True),
    ("time_s", IntegerType(), False),
)
TRANSFERRED_POINTS = _s(
    ("id", LongType(), False),
    ("checking_peer", StringType(), False),
    ("checked_peer", StringType(), False),
    ("points_amount", IntegerType(), True),
)
FRIENDS = _s(("id", LongType(), False), ("peer1", StringType(), False), ("peer2", StringType(), False))
RECOMMENDATIONS = _s(
    ("id", LongType(), False),
    ("peer", StringType(), False),
    ("recommended_peer", StringType(), True),
)
XP = _s(("id", LongType(), False), ("check_id", LongType(), False), ("xp_amount", IntegerType(), False))
TIME_TRACKING = _s(
    ("id", LongType(), False),
    ("peer", StringType(), False),
    ("visit_date", DateType(), False),
    ("time_s", IntegerType(), False),
    ("state", IntegerType(), False),
)
REVIEW_REQUESTS = _s(
    ("seq", LongType(), False),
    ("received_at", TimestampType(), False),
    ("stage", StringType(), False),
    ("checking_peer", StringType(), True),
    ("checked_peer", StringType(), False),
    ("task", StringType(), False),
    ("state", StringType(), True),
    ("time_s", IntegerType(), False),
)
CHECK_SUBMISSIONS = _s(
    ("check_id", LongType(), False),
    ("submitted_at", TimestampType(), False),
)
PARAM = _s(
    ("pos", IntegerType(), True),
    ("name", StringType(), True),
    ("data_type", StringType(), True),
    ("mode", StringType(), True),
)
ROUTINES = _s(
    ("routine_id", LongType(), False),
    ("schema_name", StringType(), False),
    ("name", StringType(), False),
    ("routine_type", StringType(), False),
    ("returns_set", BooleanType(), False),
    ("definition", StringType(), True),
    ("params", ArrayType(PARAM), False),
)

# The ten domain tables, parents before children (the load order).
DOMAIN = {
    "peers": PEERS,
    "tasks": TASKS,
    "checks": CHECKS,
    "p2p": P2P,
    "autotests": AUTOTESTS,
    "transferred_points": TRANSFERRED_POINTS,
    "friends": FRIENDS,
    "recommendations": RECOMMENDATIONS,
    "xp": XP,
    "time_tracking": TIME_TRACKING,
}

# Primary key of each domain table.
KEYS = {
    "peers": "nickname",
    "tasks": "title",
    "checks": "id",
    "p2p": "id",
    "autotests": "id",
    "transferred_points": "id",
    "friends": "id",
    "recommendations": "id",
    "xp": "id",
    "time_tracking": "id",
}

# Foreign keys as (table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("checks", "peer", "peers", "nickname"),
    ("checks", "task", "tasks", "title"),
    ("p2p", "check_id", "checks", "id"),
    ("p2p", "checking_peer", "peers", "nickname"),
    ("autotests", "check_id", "checks", "id"),
    ("transferred_points", "checking_peer", "peers", "nickname"),
    ("transferred_points", "checked_peer", "peers", "nickname"),
    ("friends", "peer1", "peers", "nickname"),
    ("friends", "peer2", "peers", "nickname"),
    ("recommendations", "peer", "peers", "nickname"),
    ("recommendations", "recommended_peer", "peers", "nickname"),
    ("xp", "check_id", "checks", "id"),
    ("time_tracking", "peer", "peers", "nickname"),
]

ALL = {**DOMAIN, "review_requests": REVIEW_REQUESTS, "routines": ROUTINES, "check_submissions": CHECK_SUBMISSIONS}
