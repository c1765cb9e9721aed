"""Audits on rows, made up for the tests, that break exactly the rule in question."""

from __future__ import annotations

import datetime as dt

import pytest

from peerlens import schemas
from peerlens.operators import reviews

DAY = dt.date(2024, 3, 12)
CHECKS = [(1, "ann", "C1_a", DAY), (2, "ann", "C1_a", DAY), (3, "ann", "C2_b", DAY), (4, "cy", "C1_a", DAY)]
P2P = [(1, 1, "bob", "Start", 10), (2, 2, "bob", "Start", 20), (3, 3, "bob", "Start", 30), (4, 4, "bob", "Start", 40),
       (5, 4, "bob", "Success", 50)]


def table(spark, name, rows):
    return spark.createDataFrame(rows, schemas.ALL[name])


def test_two_open_reviews_of_one_trio_conflict(spark):
    found = reviews.open_review_conflicts(table(spark, "checks", CHECKS), table(spark, "p2p", P2P)).collect()
    assert [tuple(r) for r in found] == [("bob", "ann", "C1_a", 2)]
