"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, as a table of its own, so a
run can be resumed and every intermediate result inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlens.llm import stages
from peerlens.llm.tables import read, stored

STAGES = [
    ("quality classifier", stages.good_documents),
    ("exact dedup", stages.without_exact_duplicates),
    ("SimHash near-dedup", stages.without_near_duplicates),
    ("mixing sources to target weights", stages.mixed_sources),
    ("best-fit packing", stages.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences made of the table ``documents`` in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
