"""Small hand-built cases: documented results against the compatibility (literal) results.

All names and rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from peerlens import schemas
from peerlens.operators import attendance, points, progress, social
from peerlens.plans import reports, sql_views
from tests.conftest import data_dir

D = dt.date(2024, 3, 12)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_net_points_spec_and_literal_differ_on_repeated_pairs(spark):
    # ann checked bob twice (two rows) and bob checked ann once; one NULL amount
    tp = spark.createDataFrame(
        [(1, "ann", "bob", 2), (2, "ann", "bob", 3), (3, "bob", "ann", 1), (4, "cy", "cy", 4), (5, "dan", "eve", None)],
        schemas.TRANSFERRED_POINTS,
    )
    assert rows(points.net_points_by_pair(tp)) == [("ann", "bob", 4), ("cy", "cy", 0), ("dan", "eve", 0)]
    # literal: each forward row minus every reverse row: (2-1)+(3-1); self pair 4-4; a NULL-only pair is NULL
    assert rows(points.net_points_by_pair(tp, mode="literal")) == [("ann", "bob", 3), ("cy", "cy", 0), ("dan", "eve", None)]


def test_stayed_all_day_spec_counts_the_final_exit(spark):
    tt = spark.createDataFrame(
        [
            (1, "ann", D, 100, 1), (2, "ann", D, 200, 2),                      # came and went home
            (3, "bob", D, 100, 1),                                              # lost exit read
            (4, "cy", D, 100, 1), (5, "cy", D, 150, 2), (6, "cy", D, 160, 1), (7, "cy", D, 300, 2),
            (2, "ann", D, 200, 2),                                              # repeated read
        ],
        schemas.TIME_TRACKING,
    )
    assert [r[0] for r in attendance.peers_stayed_all_day(tt, D).collect()] == ["ann", "bob"]
    assert [r[0] for r in attendance.peers_stayed_all_day(tt, D, mode="literal").collect()] == ["bob"]


def test_block_is_leading_letters_in_spec_and_a_prefix_in_literal(spark):
    tasks = spark.createDataFrame(
        [("C1_a", "None", 100), ("C2_b", "C1_a", 100), ("CPP1_c", "C2_b", 100)], schemas.TASKS
    )
    checks = spark.createDataFrame(
        [(1, "ann", "C1_a", D), (2, "ann", "C2_b", D + dt.timedelta(days=1)), (3, "bob", "C1_a", D), (4, "bob", "C2_b", D), (5, "bob", "CPP1_c", D)],
        schemas.CHECKS,
    )
    xp = spark.createDataFrame([(i, i, 100) for i in range(1, 6)], schemas.XP)
    assert rows(progress.block_finishers(tasks, checks, xp, "C")) == [("ann", D + dt.timedelta(days=1)), ("bob", D)]
    assert rows(progress.block_finishers(tasks, checks, xp, "C", mode="literal")) == [("bob", D)]
    assert rows(progress.block_finishers(tasks, checks, xp, "X")) == []


def test_recommendations_follow_mutual_distinct_friends(spark):
    friends = spark.createDataFrame([(1, "ann", "bob"), (2, "cy", "ann"), (3, "bob", "ann"), (4, "ann", "ann")], schemas.FRIENDS)
    recs = spark.createDataFrame(
        [(1, "bob", "dan"), (2, "bob", "dan"), (3, "cy", "eve"), (4, "bob", "ann"), (5, "cy", None)], schemas.RECOMMENDATIONS
    )
    peers = spark.createDataFrame([(n, D) for n in ("ann", "bob", "cy", "dan", "eve")], schemas.PEERS)
    spec = rows(social.recommended_checkers(friends, recs))
    assert ("ann", "dan") in spec and ("ann", "eve") in spec and ("ann", "ann") not in spec
    # literal: only peer1 -> peer2 and repeated rows count again, so dan wins alone for ann
    literal = rows(social.recommended_checkers(friends, recs, peers, mode="literal"))
    assert [r for r in literal if r[0] == "ann"] == [("ann", "dan")]


def test_sql_views_answer_like_the_reports(spark):
    base = data_dir("sf0.001")
    names = sql_views.register(spark, base, prefix="v_")
    assert "v_top_xp_peer" in names and "v_checks" in names
    direct = spark.sql("SELECT peer, xp FROM v_top_xp_peer").collect()
    joined = spark.sql(
        "SELECT c.peer, SUM(x.xp_amount) AS xp FROM v_xp x JOIN v_checks c ON c.id = x.check_id GROUP BY c.peer ORDER BY xp DESC, peer LIMIT 1"
    ).collect()
    assert [tuple(r) for r in direct] == [tuple(r) for r in joined]
    assert spark.table("v_points_change").agg(F.sum("points_change")).first()[0] == 0


def test_attendance_reports_read_the_published_partitioned_log(spark, scratch_dir):
    import contextlib
    import io

    from peerlens.plans import maintenance, reports

    base = data_dir("odd")
    out = f"{scratch_dir}/att"
    maintenance.write_attendance_by_date(spark, base, out=out).collect()
    folder = f"{out}/time_tracking"
    for name in ("peers_stayed_all_day", "frequent_leavers", "early_arrivals", "visit_sessions", "daily_campus_presence",
                 "unbalanced_visit_days", "early_entry_share_by_birth_month", "campus_minutes_by_month"):
        job = getattr(reports, name)
        assert rows(job(spark, base, attendance=folder)) == rows(job(spark, base)), name
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        reports.peers_stayed_all_day(spark, base, attendance=folder).explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(visit_date" in text.getvalue()


def test_p2p_batch_job_writes_new_checks_and_rows(spark, scratch_dir):
    from peerlens.plans import maintenance

    base = data_dir("sf0.01")
    out = f"{scratch_dir}/p2p"
    decided = maintenance.add_p2p_checks(spark, base, out=out)
    accepted = decided.filter("accepted").count()
    new_checks = spark.read.parquet(f"{out}/checks_new.parquet")
    new_p2p = spark.read.parquet(f"{out}/p2p_new.parquet")
    assert new_p2p.count() == accepted
    assert new_checks.select("check_date").distinct().collect() == [(dt.date(2024, 9, 1),)]
    assert new_checks.count() == new_p2p.filter("state = 'Start'").count()
    assert new_p2p.join(new_checks.withColumnRenamed("id", "check_id"), "check_id", "left_anti").filter("state = 'Start'").count() == 0


def test_literal_shares_overlap_and_can_go_negative(spark):
    peers = spark.createDataFrame([("ann", D), ("bob", D)], schemas.PEERS)
    tasks = spark.createDataFrame([("SQL1_a", "None", 100), ("A1_b", "SQL1_a", 100), ("AP1_c", "A1_b", 100)], schemas.TASKS)
    checks = spark.createDataFrame([(1, "ann", "SQL1_a", D), (2, "ann", "AP1_c", D), (3, "bob", "SQL1_a", D)], schemas.CHECKS)
    spec = progress.block_start_shares(peers, tasks, checks, "SQL", "A").first()
    assert [str(v) for v in spec] == ["100.000", "0.000", "0.000", "0.000"]
    # literal: 'A' is a prefix, so AP1 counts; both peers started SQL, ann also 'A'
    literal = progress.block_start_shares(peers, tasks, checks, "SQL", "A", mode="literal").first()
    assert [str(v) for v in literal] == ["100.000", "50.000", "50.000", "-100.000"]


def test_third_task_test_differs_between_modes(spark):
    checks = spark.createDataFrame(
        [(1, "ann", "T1", D), (2, "ann", "T2", D), (3, "ann", "T3", D), (4, "bob", "T1", D), (5, "bob", "T2", D)],
        schemas.CHECKS,
    )
    xp = spark.createDataFrame([(i, i, 10) for i in range(1, 6)], schemas.XP)
    assert rows(progress.passed_two_not_third(checks, xp, "T1", "T2", "T3")) == [("bob",)]
    assert rows(progress.passed_two_not_third(checks, xp, "T1", "T2", "T3", mode="literal")) == [("ann",), ("bob",)]


def test_literal_leavers_count_every_exit_and_later_days(spark):
    end = dt.date(2024, 8, 31)
    later = end + dt.timedelta(days=1)
    visits = []
    for i in range(3):  # three days with one step-out and the final exit each
        day = end - dt.timedelta(days=i)
        visits += [(10 * i + 1, "ann", day, 100, 1), (10 * i + 2, "ann", day, 200, 2), (10 * i + 3, "ann", day, 300, 1), (10 * i + 4, "ann", day, 400, 2)]
    visits += [(99, "ann", later, 100, 1), (98, "ann", later, 200, 2)]
    tt = spark.createDataFrame(visits, schemas.TIME_TRACKING)
    assert rows(attendance.frequent_leavers(tt, 30, 2, end)) == [("ann",)]           # 3 step-outs > 2
    assert rows(attendance.frequent_leavers(tt, 30, 3, end)) == []
    assert rows(attendance.frequent_leavers(tt, 30, 6, end, mode="literal")) == [("ann",)]  # 7 exits > 6


def test_month_names_trimmed_or_padded(spark):
    peers = spark.createDataFrame([("ann", dt.date(2000, 5, 1))], schemas.PEERS)
    tt = spark.createDataFrame([(1, "ann", D, 100, 1), (2, "ann", D, 50000, 1)], schemas.TIME_TRACKING)
    assert [tuple(r) for r in attendance.early_entry_share_by_birth_month(peers, tt).collect()] == [("May", Decimal("50.000"))]
    assert attendance.early_entry_share_by_birth_month(peers, tt, mode="literal").first()["month"] == "May      "


def test_definition_search_plain_text_versus_pattern(spark):
    from peerlens.operators import metadata

    param = {"pos": 1, "name": "p", "data_type": "int", "mode": "IN"}
    routines = spark.createDataFrame(
        [
            (1, "public", "f1", "FUNCTION", False, "select x_tmp from t", [param]),
            (2, "public", "f2", "FUNCTION", False, "select xatmp from t", [param]),   # '_' matches any one character
            (3, "public", "p3", "PROCEDURE", False, "call x_tmp()", []),             # no parameters
            (4, "public", "f4", "FUNCTION", True, "select x_tmp", [param]),           # set-returning
            (5, "public", "f5", "FUNCTION", False, None, [param]),
        ],
        schemas.ROUTINES,
    )
    assert sorted(r["routine_id"] for r in metadata.search_definitions(routines, "_tmp").collect()) == [1, 3]
    assert sorted(r["routine_id"] for r in metadata.search_definitions(routines, "_tmp", mode="literal").collect()) == [1, 2]


def test_literal_streaks_run_over_raw_stage_rows(spark):
    checks = spark.createDataFrame([(i, "ann", "T1", D) for i in (1, 2, 3)], schemas.CHECKS)
    tasks = spark.createDataFrame([("T1", "None", 100)], schemas.TASKS)
    p2p = spark.createDataFrame(
        [(1, 1, "bob", "Start", 100), (2, 1, "bob", "Success", 110),
         (3, 2, "bob", "Start", 200), (4, 2, "bob", "Success", 210),
         (5, 3, "bob", "Start", 300), (6, 3, "bob", "Success", 310)],
        schemas.P2P,
    )
    autotests = spark.createDataFrame([], schemas.AUTOTESTS)
    xp = spark.createDataFrame([(1, 1, 100), (2, 2, 90), (3, 3, 80)], schemas.XP)
    # documented: three successful checks of high XP in a row
    assert rows(progress.lucky_days(checks, p2p, autotests, xp, tasks, 3)) == [(D,)]
    # literal: Start rows break the run between the Success rows
    assert rows(progress.lucky_days_literal(checks, p2p, autotests, 2)) == []
    assert rows(progress.lucky_days_literal(checks, p2p, autotests, 1)) == [(D,)]


def test_sql_view_of_a_report_with_parameters(spark):
    base = data_dir("sf0.01")
    sql_views.register_report(spark, base, "block_finishers", "finished_a", block="A")
    assert sorted(spark.sql("SELECT * FROM finished_a").collect()) == sorted(reports.block_finishers(spark, base, "A").collect())
