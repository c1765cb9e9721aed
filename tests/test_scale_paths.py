"""Ways around single busy tasks give the same rows as the plain computation."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from peerlens.functions.numbering import number_by_range
from peerlens.functions.skew import join_in_slices
from peerlens.operators import attendance, metadata
from peerlens.operators.definition_index import search_definition_index, write_definition_index
from peerlens.sources.tables import read_tables
from tests.conftest import data_dir


def test_a_heavy_key_is_split_and_joins_the_same_rows(spark):
    rng = random.Random(1)
    left = [("all" if i % 2 else f"k{rng.randrange(40)}", f"p{i}") for i in range(3000)]
    right = [("all", f"r{i}") for i in range(20)] + [(f"k{rng.randrange(50)}", f"r{i}") for i in range(200)]
    edges, recs = spark.createDataFrame(left, "key string, peer string"), spark.createDataFrame(right, "key string, rec string")
    joined = join_in_slices(edges, recs, "key", "peer", slice_rows=100)
    assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, edges.join(recs, "key").collect()))
    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would put these few rows into one task
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = [r["count"] for r in join_in_slices(edges, recs, "key", "peer", slice_rows=100).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(tasks) == 8 and max(tasks) < 3 * sum(tasks) / len(tasks)


def test_indexed_search_reads_few_definitions(spark, scratch_dir):
    routines = read_tables(spark, data_dir("odd"), ["routines"])["routines"]
    write_definition_index(routines, scratch_dir + "/index")
    name = routines.filter("definition IS NOT NULL AND routine_type = 'PROCEDURE'").first()
    for text in ("transferred_points", "%", "", "ab", "_", name.definition, name.definition[5:40], "no such text", "é\n🙂"):
        found = search_definition_index(spark, scratch_dir + "/index", text)
        assert Counter(map(tuple, found.collect())) == Counter(map(tuple, metadata.search_definitions(routines, text).collect())), text
    plan = search_definition_index(spark, scratch_dir + "/index", name.definition)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"PartitionFilters: \[[^\]]*folder", plan)) == plan.count("FileScan") == 2


def test_numbers_follow_text_keys_over_many_ranges(spark):
    names = [(f"n{i % 70:02}", f"m{i:04}") for i in range(2000)]
    random.Random(2).shuffle(names)
    start = spark.createDataFrame([(500,)], "offset long")
    found = number_by_range(spark.createDataFrame(names, "a string, b string").repartition(5), ["a", "b"], start).collect()
    assert {(r.a, r.b): r.id for r in found} == {pair: 501 + i for i, pair in enumerate(sorted(names))}


def _visits(spark):
    """Made-up entries and exits of 20 peers on 3 days, each row twice."""
    rows = [(100 * peer + 10 * day + i, f"p{peer}", dt.date(2024, 5, day), 3600 * (8 + i) + peer, 1 + i % 2) for peer in range(20) for day in (1, 2, 3) for i in range(4)]
    return spark.createDataFrame(rows * 2, "id long, peer string, visit_date date, time_s int, state int")


def test_tasks_that_pair_visits_follow_the_rows(spark, monkeypatch):
    visits = _visits(spark)
    usual = attendance.visit_sessions(visits).collect()
    monkeypatch.setattr(attendance, "TASK_ROWS", 20)
    many = attendance.visit_sessions(visits)
    assert many.rdd.getNumPartitions() == 24
    assert len(usual) == 120 and set(many.collect()) == set(usual)


def test_minutes_by_month_from_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(attendance, "TASK_ROWS", 20)
    months = attendance.campus_minutes_by_month(_visits(spark))
    assert {tuple(row) for row in months.collect()} == {(f"p{peer}", dt.date(2024, 5, 1), 6, 360, 0) for peer in range(20)}


def test_peak_occupancy_from_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(attendance, "TASK_ROWS", 20)
    peaks = attendance.campus_peak_occupancy(_visits(spark))
    assert {tuple(row) for row in peaks.collect()} == {(dt.date(2024, 5, day), 20, 8 * 3600 + 19) for day in (1, 2, 3)}
