"""The operators of this package over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.llm.exact_dedup import exact_duplicates
from peerlens.llm.labelled import fold
from peerlens.llm.language_model import score_documents
from peerlens.llm.lexicon_fingerprint import compare_with_edited
from peerlens.llm.mixing import mix
from peerlens.llm.packing import pack
from peerlens.llm.quality import learn_quality, quality_scores
from peerlens.llm.secret_scan import find_secrets
from peerlens.llm.simhash_dedup import near_duplicates
from peerlens.llm.tables import read
from peerlens.llm.token_alignment import align_documents
from peerlens.llm.toxicity import character_model, learn_toxic_words, toxicity_scores
from peerlens.llm.vector_search import largest_products
from peerlens.llm.web_archive import derive_records


def lower_case_tokenizer() -> str:
    """Path of the lower-casing word tokenizer below the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut all documents, and how usual the token pairs are."""
    vocabularies = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_documents(read(spark, folder, "documents"), *vocabularies)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the largest inner products for every hundredth id, among all."""
    return largest_products(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 2048 tokens."""
    return pack(read(spark, folder, "documents"), lower_case_tokenizer(), 2048)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the copy of each text that stays."""
    return exact_duplicates(read(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the group of near copies each belongs to."""
    return near_duplicates(read(spark, folder, "documents"), words=4, max_bits=4)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document gives to a mix of the sources at weights 3, 1, 2 and 1.5 epochs in all."""
    return mix(read(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most_epochs=2.0)


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of all documents, learned from four fifths of the labels; the rest can test it."""
    docs, held_out = read(spark, folder, "documents"), fold(F.col("doc_id"), 5) == 0
    labels = read(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return _judged(quality_scores(docs, learn_quality(docs, labels)), held_out)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of all documents, learned from three quarters of the labels; the rest can test it."""
    docs, held_out = read(spark, folder, "documents"), fold(F.col("doc_id"), 4) == 2
    labels = read(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return _judged(toxicity_scores(docs, learn_toxic_words(docs, labels, character_model(docs))), held_out)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in all documents, counted and as text."""
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_secrets(read(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "guess")
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def edited_text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents beside those of half-replaced copies and of the next documents."""
    return compare_with_edited(read(spark, folder, "documents"))


def corpus_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the words, pairs and triples of all documents predict each of them."""
    return score_documents(read(spark, folder, "documents"))


def web_text_records(spark: SparkSession, folder: str) -> DataFrame:
    """A metadata and a plain-text record for every page; pages carry no capture date, so all get the same one."""
    return derive_records(read(spark, folder, "pages"), created="2024-01-01T00:00:00Z")
