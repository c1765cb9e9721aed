"""Pseudonyms that only the holder of a secret can trace back to a name."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BLOCK = 64


def _padded_keys(spark: SparkSession, secret: str) -> DataFrame:
    """Both keys of HMAC-SHA256 as one row.

    As a row they stay out of plans and event logs, where a literal would show.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    pads = [bytearray(byte ^ pad for byte in key) for pad in (0x36, 0x5C)]
    return spark.createDataFrame([tuple(pads)], "_inner binary, _outer binary")


def _keyed_hash(text: Column) -> Column:
    inner = F.unhex(F.sha2(F.concat("_inner", text.cast("binary")), 256))
    return F.sha2(F.concat("_outer", inner), 256)


def with_pseudonyms(df: DataFrame, columns: list[str], secret: str) -> DataFrame:
    """``df`` with the names in ``columns`` replaced by their HMAC-SHA256 in hex; NULL stays NULL."""
    keyed = df.crossJoin(F.broadcast(_padded_keys(df.sparkSession, secret)))
    return keyed.select(*(_keyed_hash(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns))
