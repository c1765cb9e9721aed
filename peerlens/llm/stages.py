"""Steps from raw documents to packed sequences; each takes and, but for the last, returns documents.

Every row is a document of its own, also if its id is missing or repeated.
Further columns stay as they are, an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.llm.exact_dedup import exact_duplicates
from peerlens.llm.labelled import fold
from peerlens.llm.mixing import BLANKS, mix
from peerlens.llm.packing import pack
from peerlens.llm.quality import learn_quality, quality_of
from peerlens.llm.queries import lower_case_tokenizer
from peerlens.llm.simhash_dedup import near_duplicates
from peerlens.llm.tables import read, stored

#: Quality below which a document goes.
LEAST_QUALITY = 0.3


def _judged(docs: DataFrame, find: Callable[..., DataFrame], *columns: str) -> tuple[DataFrame, str]:
    """``docs`` with a struct of the ``columns`` that ``find`` returns for each row, and the name of that struct.

    Rows are told apart by their ids or, where ids are missing or repeated, by
    a number of their own.  Both added columns get names that are still free.
    """
    taken = {name.lower() for name in docs.columns}
    row, found = (next(n for n in (name + "_" * i for i in count()) if n not in taken) for name in ("row", "found"))
    doc_id = F.col("doc_id").cast("long")
    if docs.groupBy(doc_id.alias("id")).count().where("count > 1 or id is null").isEmpty():
        results, docs = find(docs).withColumnRenamed("doc_id", row), docs.withColumn(row, doc_id)
    else:
        docs = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
        results = find(docs, row=row)
    return docs.join(results.select(row, F.struct(*columns).alias(found)), row), found


def _kept(docs: DataFrame, find: Callable[..., DataFrame]) -> DataFrame:
    judged, found = _judged(docs, find, "kept")
    return judged.where(F.col(found)["kept"]).select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of sufficient quality, each row judged by its text and by what the table ``labels`` teaches."""
    labels = read(spark, folder, "labels").where(fold(F.col("doc_id"), 5) != 0).select("doc_id", F.col("quality").alias("label"))
    return docs.where(quality_of(F.col("text"), learn_quality(docs, labels)) >= LEAST_QUALITY)


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text; a null text counts as empty."""
    return _kept(docs, exact_duplicates)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies; texts without words are near copies of each other."""
    return _kept(docs, partial(near_duplicates, words=4, max_bits=4))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them; the one in which a source's budget ends gives its first words.

    Documents without words stay once.  A column ``n_chars`` is brought up to date if there is one.
    """
    judged, found = _judged(docs, mix, "size", "taken")
    size, taken = F.col(found)["size"], F.col(found)["taken"]
    full, rest = F.floor(taken / F.greatest(size, F.lit(1))).cast("int"), (taken % F.greatest(size, F.lit(1))).cast("int")
    words = F.filter(F.split("text", BLANKS), lambda word: word != "")
    copies = F.array_repeat(F.col("text"), F.when(size == 0, 1).otherwise(full))
    texts = F.when(rest > 0, F.concat(copies, F.array(F.array_join(F.slice(words, 1, rest), " ")))).otherwise(copies)
    mixed = judged.where((taken > 0) | (size == 0)).withColumn("text", F.explode(texts))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return pack(docs, lower_case_tokenizer(), 2048)
