"""The request batch job against a one-request-at-a-time simulation in plain Python."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from peerlens.operators import attendance, points, reviews
from peerlens.plans import audits, maintenance
from peerlens.sources.tables import read_table
from tests.conftest import data_dir

STATES = {"Start", "Success", "Failure"}


def _load(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def simulate(base, as_of):
    """Apply the requests sequentially, exactly as the rules read."""
    peers = {r["nickname"] for r in _load(base, "peers")}
    tasks = {r["title"] for r in _load(base, "tasks")}
    checks = {r["id"]: r for r in _load(base, "checks")}
    p2p = _load(base, "p2p")
    autotests = _load(base, "autotests")
    max_check = max(checks, default=0)
    max_p2p = max((r["id"] for r in p2p), default=0)
    max_auto = max((r["id"] for r in autotests), default=0)
    # open reviews per trio, and successful reviews per (peer, task)
    started, finished, success_time = set(), set(), {}
    for r in p2p:
        key = (r["check_id"], r["checking_peer"])
        if r["state"] in (None, "Start"):
            started.add(key)
        if r["state"] in ("Success", "Failure"):
            finished.add(key)
        if r["state"] == "Success":
            success_time[r["check_id"]] = max(success_time.get(r["check_id"], r["time_s"]), r["time_s"])
    open_check = {}
    for check_id, checker in started - finished:
        c = checks.get(check_id)
        if c is None:
            continue
        trio = (checker, c["peer"], c["task"])
        best = open_check.get(trio)
        if best is None or (c["check_date"], check_id) > (checks[best]["check_date"], best):
            open_check[trio] = check_id
    candidates = {}
    for check_id, t in success_time.items():
        c = checks.get(check_id)
        if c is not None:
            candidates.setdefault((c["peer"], c["task"]), []).append((c["check_date"], t, check_id))
    last_state = {trio: "Start" for trio in open_check}
    current = dict(open_check)
    out = {}
    for r in sorted(_load(base, "review_requests"), key=lambda r: r["seq"]):
        seq, stage, state = r["seq"], r["stage"], r["state"]
        if stage == "p2p":
            if r["checking_peer"] not in peers or r["checked_peer"] not in peers or r["task"] not in tasks or state not in STATES:
                out[seq] = (stage, False, "invalid_request", None, None)
                continue
            if r["checking_peer"] == r["checked_peer"]:
                out[seq] = (stage, False, "self_review", None, None)
                continue
            trio = (r["checking_peer"], r["checked_peer"], r["task"])
            prev = last_state.get(trio)
            last_state[trio] = state
            if state == "Start":
                if prev == "Start":
                    out[seq] = (stage, False, "review_already_open", None, None)
                    continue
                max_check += 1
                checks[max_check] = {"id": max_check, "peer": r["checked_peer"], "task": r["task"], "check_date": as_of}
                current[trio] = max_check
                max_p2p += 1
                out[seq] = (stage, True, None, max_check, max_p2p)
            else:
                if prev != "Start":
                    out[seq] = (stage, False, "no_open_review", None, None)
                    continue
                check_id = current[trio]
                max_p2p += 1
                out[seq] = (stage, True, None, check_id, max_p2p)
                if state == "Success":
                    c = checks[check_id]
                    candidates.setdefault((c["peer"], c["task"]), []).append((c["check_date"], r["time_s"], check_id))
        elif stage == "autotest":
            if r["checked_peer"] not in peers or r["task"] not in tasks or state not in STATES:
                out[seq] = (stage, False, "invalid_request", None, None)
                continue
            found = candidates.get((r["checked_peer"], r["task"]))
            if not found:
                out[seq] = (stage, False, "no_passed_review", None, None)
                continue
            max_auto += 1
            out[seq] = (stage, True, None, max(found)[2], max_auto)
        else:
            out[seq] = (stage, False, "invalid_request", None, None)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_job_equals_sequential_simulation(spark, scratch_dir, folder):
    base = data_dir(folder)
    as_of = dt.date(2024, 9, 1)
    want = simulate(base, as_of)
    out = os.path.join(scratch_dir, "snap")
    got = {r["seq"]: (r["stage"], r["accepted"], r["reason"], r["check_id"], r["stage_row_id"]) for r in maintenance.apply_review_requests(spark, base, out=out, as_of=as_of).collect()}
    assert got == want
    # the published ledger gains exactly one point per accepted Start
    state_of = {r["seq"]: r["state"] for r in _load(base, "review_requests")}
    accepted_starts = sum(1 for seq, v in want.items() if v[0] == "p2p" and v[1] and state_of[seq] == "Start")
    ledger = maintenance.read_snapshot(spark, out, "transferred_points")
    before = read_table(spark, base, "transferred_points").agg(F.sum("points_amount")).first()[0]
    assert ledger.agg(F.sum("points_amount")).first()[0] == before + accepted_starts
    new_p2p = maintenance.read_snapshot(spark, out, "p2p")
    assert new_p2p.count() == read_table(spark, base, "p2p").count() + sum(1 for v in want.values() if v[1] and v[0] == "p2p")
    # a rerun of the published batch returns the same decisions
    again = {r["seq"]: (r["stage"], r["accepted"], r["reason"], r["check_id"], r["stage_row_id"]) for r in maintenance.apply_review_requests(spark, base, out=out, as_of=as_of).collect()}
    assert again == want


def test_workflow_audit_is_the_union_of_its_rules(spark):
    base = data_dir("odd")
    t = {n: read_table(spark, base, n) for n in ("tasks", "checks", "p2p", "autotests", "transferred_points", "time_tracking")}
    got = {r["rule"]: r["n"] for r in audits.workflow_violations(spark, base).groupBy("rule").agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = {
        "unpaired_stage": reviews.unpaired_stage_rows(t["p2p"], t["autotests"]).count(),
        "open_review_conflict": reviews.open_review_conflicts(t["checks"], t["p2p"]).count(),
        "autotest_before_review": reviews.autotests_without_passed_review(t["autotests"], t["p2p"]).count(),
        "ledger_mismatch": points.ledger_reconciliation(t["transferred_points"], t["p2p"], t["checks"]).count(),
        "unbalanced_visits": attendance.unbalanced_visit_days(t["time_tracking"]).count(),
    }
    roots = t["tasks"].filter((F.col("parent_task") == "None") | F.col("parent_task").isNull()).count()
    if roots != 1:
        parts["root_count"] = 1
    assert got == {k: v for k, v in parts.items() if v}
