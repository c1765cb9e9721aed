"""De-duplication of tables whose copies share an id.

Some event tables (review stages, turnstile reads) contain exact repeats
with the same id.  ``distinct_by_id`` keeps one copy.  When the caller
groups by ``by`` right afterwards, the rows are first hash-partitioned on
``by`` so that de-duplication and the following aggregation or window share
one shuffle instead of two (a hash partitioning on ``by`` satisfies the
clustering that a de-duplication on ``by + id`` needs).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_by_id(df: DataFrame, by: Sequence[str] = (), id_col: str = "id") -> DataFrame:
    """One row per id.  ``by`` are columns that copies share and the next step groups on."""
    by = list(by)
    if by:
        return df.repartition(*by).dropDuplicates(by + [id_col])
    return df.dropDuplicates([id_col])
