"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

START = "Start"
SUCCESS = "Success"
FAILURE = "Failure"
STAGE_STATES = (START, SUCCESS, FAILURE)

ENTRY = 1
EXIT = 2

NOON_S = 12 * 3600


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def block_of(title: Column | str) -> Column:
    """The block of a task: the leading characters of its title before the first digit.

    ``CPP3_graph_walk`` is in ``CPP``, ``C2_text_stats`` in ``C``.
    """
    return F.regexp_extract(col_(title), r"^([^0-9]*)", 1)


def is_root(parent_task: Column | str) -> Column:
    """A task is a root when its parent is NULL or the text ``None``."""
    p = col_(parent_task)
    return p.isNull() | (p == F.lit("None"))


def is_start(state: Column | str) -> Column:
    """A stage row opens a stage when its state is Start or missing."""
    s = col_(state)
    return s.isNull() | (s == F.lit(START))


def is_result(state: Column | str) -> Column:
    s = col_(state)
    return s.isin(SUCCESS, FAILURE)


def percent(part: Column, whole: Column, precision: int = 9) -> Column:
    """``100 * part / whole`` rounded half away from zero to 3 decimals.

    Computed in exact integer arithmetic and returned as
    ``decimal(precision, 3)``.  NULL when ``whole`` is 0 or NULL.
    """
    p = part.cast("long")
    w = whole.cast("long")
    # half up at 3 decimals: floor((|p| * 100000 * 2 + w) / (2 * w)), exact in integers
    numerator = F.abs(p) * F.lit(200000) + w
    denominator = w * F.lit(2)
    exact = numerator - numerator % denominator
    quotient = (exact.cast("decimal(20,0)") / denominator.cast("decimal(20,0)")).cast("long")
    signed = quotient * F.signum(p).cast("long")
    value = (signed.cast("decimal(20,0)") / F.lit(1000)).cast(f"decimal({precision},3)")
    return F.when(w.isNull() | (w == 0), F.lit(None).cast(f"decimal({precision},3)")).otherwise(value)


def month_name(d: Column | str) -> Column:
    """English month name of a date, e.g. ``May``."""
    return F.date_format(col_(d), "MMMM")
