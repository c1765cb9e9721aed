"""Expose the tables and reports to Spark SQL callers as temporary views.

``register(spark, base)`` creates one view per table (``peers``, ``checks``,
...) and one per read-only report (``top_xp_peer``, ``net_points_by_pair``,
...), so analysts can write ``SELECT * FROM top_xp_peer`` or join reports in
plain SQL.  Reports have their default parameters; ``register_report`` gives
a view of one with others.  Views are lazy: nothing runs until a query uses
them, except that trust ranks are computed at once.
"""

from __future__ import annotations

import inspect

from pyspark.sql import SparkSession

from peerlens import schemas
from peerlens.plans import reports
from peerlens.sources.tables import read_table


def register_report(spark: SparkSession, base: str, report: str, view: str, **parameters) -> None:
    """Create ``view`` on a report with given parameters, e.g. ``block="A"`` or ``day=date(2024, 3, 12)``."""
    getattr(reports, report)(spark, base, **parameters).createOrReplaceTempView(view)


def register(spark: SparkSession, base: str, prefix: str = "") -> list[str]:
    """Create the views and return their names."""
    names = []
    for table in schemas.ALL:
        read_table(spark, base, table).createOrReplaceTempView(prefix + table)
        names.append(prefix + table)
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != reports.__name__:
            continue
        fn(spark, base).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
