"""Choosing labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold of each document: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_documents(docs: DataFrame, labels: DataFrame, max_documents: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of a random but fixed choice of the labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1).  Rows without id or label
    are ignored, of repeated ids the larger label counts.  At most
    ``max_documents`` ids are chosen, so they can be sent to every task.
    """
    known = labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
