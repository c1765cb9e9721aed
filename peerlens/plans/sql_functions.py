"""Reports that analysts call in SQL, each call with arguments of its own.

After ``register_functions(spark, "/data/school")`` a session's SQL can say
``SELECT * FROM block_finishers('SQL')``, join several calls, or pass columns
of another table with ``LATERAL``.  What doesn't depend on the arguments is a
temporary view named ``report_source_...``.  A constant argument becomes an ordinary
filter on it, which Spark moves down to the scan where it can.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.functions.columns import ENTRY, EXIT
from peerlens.operators import metadata, outcomes, progress
from peerlens.plans.reports import YEAR_END
from peerlens.sources.tables import read_tables

# What the functions read, from the tables of a folder.
_SOURCES: dict[str, Callable[[dict[str, DataFrame]], DataFrame]] = {
    "finishers": lambda t: progress.all_block_finishers(t["tasks"], t["checks"], t["xp"]),
    "peers": lambda t: t["peers"].select("nickname"),
    "started_blocks": lambda t: progress.started_blocks(t["peers"], t["tasks"], t["checks"]),
    "completions": lambda t: outcomes.completions(t["checks"], t["xp"]).select("peer", "task"),
    "streaks": lambda t: progress.success_streaks(t["checks"], t["p2p"], t["autotests"], t["xp"], t["tasks"]),
    # copies of a read agree in every column, so filters on any of them can run before this
    "visits": lambda t: t["time_tracking"].distinct(),
    "definitions": lambda t: metadata.searchable_definitions(t["routines"]),
}

_TABLES = ("peers", "tasks", "checks", "p2p", "autotests", "xp", "time_tracking", "routines")


def _share(group: int) -> str:
    """Percent of all peers in a group, rounded half up to three decimals with whole numbers."""
    return f"CAST(CAST((200000 * count_if(sides = {group}) + count(*)) DIV nullif(2 * count(*), 0) AS DECIMAL(20, 0)) / 1000 AS DECIMAL(9, 3))"


# Parameters, columns and body of each function.
_FUNCTIONS = {
    "block_finishers": ("block STRING", "peer STRING, day DATE", "SELECT peer, day FROM report_source_finishers f WHERE f.block = block_finishers.block"),
    # sides of every peer: 0 if it started neither block, 1 if only the first, 2 if only the second, 3 if both
    "block_start_shares": ("block1 STRING, block2 STRING", "started_block1 DECIMAL(9, 3), started_block2 DECIMAL(9, 3), started_both DECIMAL(9, 3), started_neither DECIMAL(9, 3)", f"""
        SELECT {_share(1)}, {_share(2)}, {_share(3)}, {_share(0)} FROM (
          SELECT sum(side) AS sides FROM (
            SELECT nickname AS peer, 0 AS side FROM report_source_peers
            UNION ALL SELECT peer, 1 FROM report_source_started_blocks WHERE block = block_start_shares.block1
            UNION ALL SELECT peer, 2 FROM report_source_started_blocks WHERE block = block_start_shares.block2)
          GROUP BY peer)"""),
    "lucky_days": ("n INT", "day DATE", "SELECT day FROM report_source_streaks WHERE longest >= lucky_days.n"),
    "peers_stayed_all_day": ("day DATE", "peer STRING", f"""
        SELECT peer FROM report_source_visits WHERE visit_date = peers_stayed_all_day.day GROUP BY peer
        HAVING count_if(state = {ENTRY}) = 1 AND count_if(state = {EXIT}) <= 1"""),
    "passed_two_not_third": ("task1 STRING, task2 STRING, task3 STRING", "peer STRING", """
        (SELECT peer FROM report_source_completions WHERE task = passed_two_not_third.task1
         INTERSECT SELECT peer FROM report_source_completions WHERE task = passed_two_not_third.task2)
        EXCEPT SELECT peer FROM report_source_completions WHERE task = passed_two_not_third.task3"""),
    "early_arrivals": ("before_s INT, n INT", "peer STRING", f"""
        SELECT peer FROM report_source_visits WHERE state = {ENTRY} AND time_s < early_arrivals.before_s
        GROUP BY peer HAVING count(*) >= early_arrivals.n"""),
    "frequent_leavers": (f"days INT, times INT, as_of DATE DEFAULT DATE'{YEAR_END}'", "peer STRING", f"""
        SELECT peer FROM (
          SELECT peer, count(*) - 1 AS step_outs FROM report_source_visits
          WHERE state = {EXIT} AND visit_date > date_sub(frequent_leavers.as_of, frequent_leavers.days) AND visit_date <= frequent_leavers.as_of
          GROUP BY peer, visit_date)
        GROUP BY peer HAVING sum(step_outs) > frequent_leavers.times"""),
    "search_definitions": ("text STRING", "routine_id BIGINT, name STRING, routine_type STRING, definition STRING", """
        SELECT routine_id, name, routine_type, definition FROM report_source_definitions WHERE instr(definition, search_definitions.text) > 0"""),
}

#: Calls to try out; their numbers in the answers start at 1.
EXAMPLE_CALLS = (
    "block_finishers('SQL')", "block_finishers('C')", "block_start_shares('CPP', 'SQL')", "lucky_days(2)", "lucky_days(4)",
    "peers_stayed_all_day(DATE'2023-12-05')", "passed_two_not_third('C1_pipe_tools', 'C2_text_stats', 'C8_poly_calc')",
    "early_arrivals(12 * 3600, 10)", "frequent_leavers(60, 2)", "search_definitions('current_date')",
)


def register_functions(spark: SparkSession, base: str) -> list[str]:
    """Make the reports on the tables in ``base`` callable in this session's SQL; returns the functions' names."""
    tables = read_tables(spark, base, _TABLES)
    for name, source in _SOURCES.items():
        source(tables).createOrReplaceTempView(f"report_source_{name}")
    for name, (parameters, columns, body) in _FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS TABLE ({columns}) RETURN {body}")
    return list(_FUNCTIONS)


def report_calls(spark: SparkSession, base: str, calls: Sequence[str] = EXAMPLE_CALLS) -> DataFrame:
    """Answer several report calls, written as in SQL's FROM, in one table.

    One row per call and row that it returns: ``call`` is the call's number
    and ``answer`` the row's values as text, joined by ``|``, NULL as nothing.
    """
    register_functions(spark, base)
    answers = []
    for number, call in enumerate(calls, start=1):
        rows = spark.sql(f"SELECT * FROM {call}")
        values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in rows.columns]
        answers.append(rows.select(F.lit(number).alias("call"), F.concat_ws("|", *values).alias("answer")))
    return reduce(DataFrame.unionByName, answers)
