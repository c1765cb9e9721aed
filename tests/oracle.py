"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = [
    "peers", "tasks", "checks", "p2p", "autotests", "xp", "transferred_points", "friends",
    "recommendations", "time_tracking", "review_requests", "routines", "check_submissions",
]

_DUCK_TO_SPARK = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp",
    "VARCHAR[]": "array<string>",
}


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.quantize(decimal.Decimal("0.001"))) if v == v else "nan")
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("D", v.isoformat())
    if v is None:
        return ("0", "")
    return (type(v).__name__[0], v)


def duck_types(con, sql: str) -> list[tuple[str, str]]:
    rel = con.sql(sql)
    out = []
    for name, typ in zip(rel.columns, rel.types):
        t = str(typ)
        out.append((name, _DUCK_TO_SPARK.get(t, t.lower())))
    return out


def rows_of(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.sql(sql).fetchall()]


def compare(spark_df, con, sql: str, ordered: bool = False) -> None:
    """Assert equal columns, types and rows (as multisets unless ``ordered``)."""
    expected_types = duck_types(con, sql)
    got_types = [(f.name, f.dataType.simpleString()) for f in spark_df.schema.fields]
    assert got_types == expected_types, f"schema differs: {got_types} != {expected_types}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in rows_of(con, sql)]
    if not ordered:
        got, want = sorted(got), sorted(want)
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(
            f"rows differ: {len(got)} vs {len(want)}; only spark {sorted(gs - ws)[:5]}; only duckdb {sorted(ws - gs)[:5]}"
        )
