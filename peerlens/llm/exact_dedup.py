"""Exact duplicates found by comparing recipes of content-defined chunks.

A text is cut where its own content says so, so equal texts have equal chunks.
Each distinct chunk crosses the network once, to prove that its short
identifier stands for one content only.  From then on documents are compared
by their ordered identifier lists, however long their texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlens.llm.tables import stored
from peerlens.llm.texts import collapse_blanks, pieces, utf8_texts

SHORTEST_CHUNK = 1024
LONGEST_CHUNK = 16384
#: One position in so many is a boundary candidate.
_SPACING = 2048
_GEAR = np.random.default_rng(2024).integers(0, 2**32, 256, np.uint32)


def chunks(text: bytes) -> list[bytes]:
    """Cut a text at positions that depend on the 32 bytes before them only.

    Chunks are 1024 to 16384 bytes long, the last one may be shorter.  Joined
    again they give the text; an empty text has none.
    """
    if len(text) <= SHORTEST_CHUNK:
        return [text] if text else []
    rolling = _GEAR[np.frombuffer(text, np.uint8)]
    for width in (1, 2, 4, 8, 16):  # sums over windows of twice the width
        rolling[width:] += rolling[:-width] << np.uint32(width)
    candidates = np.flatnonzero(rolling >> np.uint32(21) == 0) + 1  # 1 in 2048
    cuts = [0]
    while len(text) - cuts[-1] > SHORTEST_CHUNK:
        at = np.searchsorted(candidates, cuts[-1] + SHORTEST_CHUNK)
        cut = int(candidates[at]) if at < len(candidates) else len(text)
        cuts.append(min(cut, cuts[-1] + LONGEST_CHUNK, len(text)))
    if cuts[-1] < len(text):
        cuts.append(len(text))
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def _by_document(make: Callable[[tuple, bytes], list[tuple]], schema: pa.Schema) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            ids = zip(batch["doc_id"].to_pylist(), batch["row"].to_pylist(), strict=True)
            rows = [row for own, text in zip(ids, utf8_texts(batch["text"]), strict=True) for row in make(own, collapse_blanks(text))]
            columns = zip(*rows) if rows else [()] * len(schema)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
    return run


def _identifier(id_bits: int) -> Callable[[bytes], int]:
    return lambda chunk: (xxhash.xxh3_64_intdigest(chunk) >> (64 - id_bits)) - (1 << id_bits - 1)


def exact_duplicates(docs: DataFrame, id_bits: int = 64, row: str | None = None) -> DataFrame:
    """Group documents whose texts are equal once each run of blanks counts as one space.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored, a null
    text counts as empty.  Returns one row per row of ``docs``: ``doc_id``,
    ``keep_id`` (smallest id of the group), ``group_size``, ``kept`` (true for
    exactly one row of each group) and ``text_sha256`` of the text with single
    spaces.  Rows without an id stay only where no row of the group has one.
    ``id_bits`` is the length of chunk identifiers; shorter ones clash more
    often, which costs time and changes nothing else.  ``row`` names a column
    with a different whole number in each row, which is then returned as well.
    """
    number = F.col(row) if row else F.monotonically_increasing_id()
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), number.cast("long").alias("row"))
    identify = _identifier(id_bits)

    def recipe(ids: tuple, text: bytes) -> list[tuple]:
        return [(*ids, hashlib.sha256(text).hexdigest(), [identify(c) for c in chunks(text)])]

    def contents(ids: tuple, text: bytes) -> list[tuple]:
        return [(identify(c), c) for c in chunks(text)]

    recipes = stored(
        source.mapInArrow(
            _by_document(recipe, pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("text_sha256", pa.string()),
                                            ("recipe", pa.list_(pa.int64()))])),
            "doc_id long, row long, text_sha256 string, recipe array<long>",
        ), "recipes")
    distinct = source.mapInArrow(
        _by_document(contents, pa.schema([("chunk", pa.int64()), ("content", pa.binary())])),
        "chunk long, content binary",
    ).distinct()
    clashing = stored(distinct.groupBy("chunk").agg(F.count("*").alias("contents")).where("contents > 1"), "clashes")
    if clashing.isEmpty():
        recipes = recipes.withColumn("variants", F.array().cast("array<int>"))
    else:
        recipes = _with_variants(source, recipes, distinct, clashing, identify)

    key = ["recipe", "variants"]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    groups = recipes.groupBy(key).agg(first, F.count("*").alias("group_size"))
    return recipes.join(groups, key).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256", *([F.col("row").alias(row)] if row else []))


def _with_variants(source: DataFrame, recipes: DataFrame, distinct: DataFrame, clashing: DataFrame,
                   identify: Callable[[bytes], int]) -> DataFrame:
    """Add to each recipe which of several contents its clashing identifiers stand for.

    Numbers the contents of each clashing identifier and looks every affected
    chunk up by its content.  Texts are told apart by their digest here, as a
    document's id may be missing or repeated.
    """
    number = F.row_number().over(Window.partitionBy("chunk").orderBy("content"))
    numbered = distinct.join(clashing, "chunk", "left_semi").withColumn("variant", number)

    def places(ids: tuple, text: bytes) -> list[tuple]:
        digest = hashlib.sha256(text).hexdigest()
        return [(digest, place, identify(c), c) for place, c in enumerate(chunks(text))]

    schema = pa.schema([("text_sha256", pa.string()), ("place", pa.int32()), ("chunk", pa.int64()), ("content", pa.binary())])
    used = source.mapInArrow(_by_document(places, schema), "text_sha256 string, place int, chunk long, content binary")
    variants = used.join(numbered, ["chunk", "content"]).select("text_sha256", "place", "variant").distinct()
    lists = variants.groupBy("text_sha256").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", "variant"))), lambda x: x["variant"]).alias("variants"))
    return recipes.join(lists, "text_sha256", "left").withColumn(
        "variants", F.coalesce("variants", F.array().cast("array<int>")))
