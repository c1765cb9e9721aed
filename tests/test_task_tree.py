"""Prerequisites of deep and broken curricula; the tasks are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from peerlens import schemas
from peerlens.operators import progress, tree


def _tasks(spark, parents):
    rows = [(title, parent, 100) for title, parent in parents.items()]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, schemas.ALL["tasks"])


def test_a_chain_of_thousands_a_cycle_and_an_orphan(spark):
    parents = {f"T{i:04}": f"T{i - 1:04}" if i else None for i in range(5000)}
    tasks = _tasks(spark, parents | {"X1": "X2", "X2": "X3", "X3": "X1", "X4": "X1", "Y1": "gone", "Y2": "Y1"})
    found = {r.task: r.preceding_tasks for r in tree.task_depths(spark, tasks).collect()}
    assert found == {f"T{i:04}": i for i in range(5000)}
    issues = {tuple(r) for r in tree.task_tree_issues(spark, tasks).collect()}
    assert issues == {(t, "unreachable") for t in ("X1", "X2", "X3", "X4", "Y2")} | {("Y1", "missing_parent")}


def test_chains_are_in_order(spark):
    parents = {"A": "None", "B": None} | {f"C{i}": f"C{i - 1}" if i else "A" for i in range(300)} | {"D": "C7", "E": "D"}
    found = {r.task: r.chain for r in tree.task_prerequisite_chains(spark, _tasks(spark, parents)).collect()}
    assert found["A"] == found["B"] == [] and found["E"] == ["A", *(f"C{i}" for i in range(8)), "D"]
    assert found["C299"] == ["A", *(f"C{i}" for i in range(299))] and len(found) == len(parents)


def test_only_tasks_open_others(spark):
    """Ann completed a task that left the curriculum; its follower stays closed to everyone."""
    day = dt.date(2024, 3, 12)
    tables = {"peers": [("ann", day)], "tasks": [("C2_b", "C1_gone", 100)], "checks": [(1, "ann", "C1_gone", day), (2, "ann", "C2_b", day)],
              "xp": [(1, 1, 50), (2, 2, 50)]}
    t = {name: spark.createDataFrame(rows, schemas.ALL[name]) for name, rows in tables.items()}
    found = progress.task_progress_funnel(t["peers"], t["tasks"], t["checks"], t["xp"]).collect()
    assert [tuple(r) for r in found] == [("C2_b", 0, 0, 0, None)]
