"""Putting rows that follow one another into the same slice of a table."""

from __future__ import annotations

from math import ceil, isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NO_KEY = -(1 << 63)


def overlapping_slices(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Cut ``df`` into slices of about ``rows`` rows that are contiguous in ``key``, a whole number.

    Adds ``slice`` and ``guard``.  The first row of each slice comes a second
    time, as the guard of the slice before it; that of the first slice guards
    the last one.  So every row has its successor in its own slice, and the
    rows cross the network only once.  Rows without a key come first.
    """
    value = F.coalesce(F.col(key).cast("long"), F.lit(_NO_KEY))
    count = max(1, ceil(df.count() / rows))
    shares = [i / count for i in range(count)]
    found = df.select(F.percentile_approx(value, shares, 20 * count + 10_000)).first()[0] or [_NO_KEY]
    starts = sorted(set(found))
    own, first = _position(starts, value)
    before = F.when(own == 1, len(starts)).otherwise(own - 1)
    entries = F.when(first == value, F.array(_entry(own, False), _entry(before, True))).otherwise(F.array(_entry(own, False)))
    return df.select("*", F.inline(entries))


def _entry(number: Column, guard: bool) -> Column:
    return F.struct(number.cast("int").alias("slice"), F.lit(guard).alias("guard"))


def _position(starts: list[int], value: Column) -> tuple[Column, Column]:
    """Number, from 1, of the last start that isn't above ``value``, and that start.

    Looks through the first start of each group, then through one group, so
    that it compares with about twice the square root of all starts.
    """
    size = max(1, isqrt(len(starts)))
    groups = [starts[at:at + size] for at in range(0, len(starts), size)]
    group = F.size(F.filter(F.lit([own[0] for own in groups]), lambda start: start <= value))
    padded = [own + [(1 << 63) - 1] * (size - len(own)) for own in groups]
    passed = F.filter(F.element_at(F.array(*map(F.lit, padded)), group), lambda start: start <= value)
    return (group - 1) * size + F.size(passed), F.element_at(passed, -1)
