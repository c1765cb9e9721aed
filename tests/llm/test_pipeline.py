"""The corpus pipeline stage by stage."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from peerlens.llm import stages
from peerlens.llm.mixing import mix
from peerlens.llm.tables import read, stored
from tests.conftest import data_dir


def test_stages_keep_documents_and_pack_them_all(spark):
    folder = data_dir("sf0.001")
    docs = read(spark, folder, "documents")
    # repeated rows and a row without id or text, made up for the test
    docs = docs.union(docs.where("doc_id < 5")).union(docs.limit(1).select(*(F.lit(None).cast(t).alias(c) for c, t in docs.dtypes)))
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, folder), "test-stage")
        assert kept.schema == docs.schema, name
        counts.append(kept.count())
        docs = kept
        if name == "exact dedup":
            assert kept.select("text").distinct().count() == kept.count()
    assert counts[0] > counts[1] >= counts[2] > 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.where("piece = 0").count() == counts[3]


def test_rows_without_an_id_stay_unless_they_are_copies(spark):
    # made-up texts; of the rows without an id only the first is a copy
    texts = ["a quiet harbour", "seven grey boats drift past the light", "nobody wakes before the morning bell", "letters lie in the garden"]
    rows = [(1, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[2]), (2, texts[3]), (2, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (stages.without_exact_duplicates, stages.without_near_duplicates):
        kept = {tuple(row) for row in stage(spark, docs, "").collect()}
        assert kept == {(1, texts[0]), (2, texts[1]), (None, texts[2]), (2, texts[3])}


def test_mix_counts_words_row_by_row(spark):
    # made-up rows without an id or with a shared one, and columns of names that the stage could want
    rows = [(None, "a", " ".join(f"w{i}" for i in range(10)), 7, 8), (None, "a", "alpha beta", 7, 8), (3, "b", "one two three four", 7, 8),
            (3, "b", "five", 7, 8), (4, "c", "", 7, 8), (5, None, None, 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, `row` int, found int")
    due = Counter()
    for r in mix(docs).collect():
        due[r.doc_id, r["size"]] += r.taken
    given = Counter()
    originals = {(row[0], text): len(text.split()) for row in rows if (text := row[2])}
    for r in stages.mixed_sources(spark, docs, "").collect():
        source = max((size for (doc_id, text), size in originals.items() if doc_id == r.doc_id and text.startswith(r.text or "-")), default=0)
        given[r.doc_id, source] += len((r.text or "").split())
        assert (r.row, r.found) == (7, 8)
    assert given == due


def test_quality_is_judged_row_by_row(spark):
    folder = data_dir("sf0.01")
    bad, good = (read(spark, folder, "labels").join(read(spark, folder, "documents"), "doc_id").where(f"quality = {q} and length(text) > 200")
                 .orderBy("doc_id").first().text for q in (0, 1))
    docs = read(spark, folder, "documents").select("doc_id", "text").union(
        spark.createDataFrame([(None, bad), (None, good), (-5, good), (-5, bad)], "doc_id long, text string"))
    kept = stages.good_documents(spark, docs, folder).where("doc_id is null or doc_id = -5").collect()
    assert Counter(map(tuple, kept)) == {(None, good): 1, (-5, good): 1}


def test_empty_documents_give_empty_results(spark):
    folder = data_dir("sf0.001")
    none = read(spark, folder, "documents").limit(0)
    assert [stage(spark, none, folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * len(corpus_pipeline.STAGES)
