"""Vectors as whole numbers, whose inner products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXACT = 2.0**52  # whole numbers up to here are exact as double


def whole_vectors(vectors: DataFrame, scale: int, *more: Column | str) -> DataFrame:
    """``vec_id``, ``vector`` and further columns; each component becomes the floor of ``scale`` times it.

    Rows without an id, without a vector or with a component that is null or
    not finite are left out.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(sound).select(
        F.col("vec_id").cast("long"), whole.alias("vector"), *more)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values, sizes = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    rows = np.zeros((len(sizes), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def widened(rows: np.ndarray, width: int) -> np.ndarray:
    """The same vectors with so many components at least."""
    return np.pad(rows, ((0, 0), (0, max(0, width - rows.shape[1]))))


def exact_type(*factors: np.ndarray) -> type:
    """The fastest type in which inner products of the factors' rows are exact (up to 2^63)."""
    largest = np.prod([np.sqrt((factor.astype(float) ** 2).sum(-1).max(initial=0)) for factor in factors])
    return np.float64 if largest < _EXACT else np.int64
