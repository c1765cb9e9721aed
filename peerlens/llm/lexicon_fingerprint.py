"""I-Match fingerprints over randomised subsets of a lexicon.

The lexicon holds the terms that are neither in very many nor in very few
documents.  A fingerprint has one hash for each random subset of the lexicon:
that of the document's sorted distinct terms in it.  Texts that differ in a
few terms still agree on the subsets without those terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.llm.mixing import BLANKS
from peerlens.llm.neighbours import overlapping_slices
from peerlens.llm.tables import stored

#: Subsets with 1 in 64 terms, which together hold every term, tell short texts apart.
COARSE = 64
#: Further subsets with 1 in 1024 terms tell long texts apart.
FINE = 32
_HASH_BITS = 24
_WHOLE_TEXT = COARSE + FINE
#: Rows of a lexicon that is sent to every task; a larger one is joined by shuffling.
MOST_SENT = 1_000_000


def _hashed_terms(text: Column) -> Column:
    """The hash of each distinct term, as rows."""
    return F.explode(F.transform(F.array_distinct(F.split(text, BLANKS)), lambda term: F.xxhash64(term))).alias("term")


def _subsets(term: Column) -> Column:
    """The subsets that a term is in, as rows: a coarse one, and for some terms a fine one."""
    coarse, fine = term.bitwiseAND(COARSE - 1).cast("int"), F.shiftright(term, 6).bitwiseAND(1023).cast("int")
    return F.explode(F.when(fine < FINE, F.array(coarse, fine + COARSE)).otherwise(F.array(coarse))).alias("subset")


def lexicon(docs: DataFrame, least_share: float, most_share: float) -> DataFrame:
    """Hashes of the terms that occur in a share of the documents within the band, and in two at least.

    Its size depends on ``least_share`` and the length of texts, not on their number.
    """
    documents = docs.count()
    seen = docs.select(_hashed_terms(F.col("text"))).groupBy("term").agg(F.count("*").alias("n"))
    return stored(seen.where(F.col("n").between(max(2.0, least_share * documents), max(2.0, most_share * documents))).select("term"),
                  "lexicon")


def fingerprints(texts: DataFrame, key: list[str], terms: DataFrame) -> DataFrame:
    """``key`` and ``print``, the sorted subset hashes, of each text with terms in the lexicon.

    ``texts`` has the columns in ``key``, which tell its rows apart, and ``text``.
    """
    if terms.count() <= MOST_SENT:
        terms = F.broadcast(terms)
    found = texts.select(*key, _hashed_terms(F.col("text"))).join(terms, "term").select(*key, "term", _subsets(F.col("term")))
    content = F.xxhash64(F.sort_array(F.collect_list("term"))).bitwiseAND((1 << _HASH_BITS) - 1)
    hashes = found.groupBy(*key, "subset").agg(content.alias("content"))
    entry = (F.shiftleft("subset", _HASH_BITS) + F.col("content")).cast("int")
    return hashes.groupBy(*key).agg(F.sort_array(F.collect_list(entry)).alias("print"))


def likeness(a: Column, b: Column) -> Column:
    """Share of the subsets with terms of either text on whose hash both agree."""
    def subsets(entries: Column) -> Column:
        return F.transform(entries, lambda entry: F.shiftright(entry, _HASH_BITS))

    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(subsets(a), subsets(b)))


def _written(entries: Column) -> Column:
    return F.array_join(F.transform(entries, lambda entry: F.lpad(F.lower(F.hex(entry)), 8, "0")), "")


def compare_with_edited(docs: DataFrame, least_share: float = 0.001, most_share: float = 0.03, slice_rows: int = 5000) -> DataFrame:
    """Fingerprint each text, an edited copy of it, and compare both and the next document.

    The edited text has its last half replaced by as much of the next
    document's start, by ascending ``doc_id``; the first document follows the
    last.  ``docs`` needs ``doc_id`` and ``text``; null texts count as empty,
    repeated ids are ordered by text, rows without an id come first.  A text
    without terms of the lexicon has one hash, that of the whole text.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` (8 hex digits for each subset with terms),
    ``near_edited`` and ``near_next`` (0 to 1).
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    terms = lexicon(docs, least_share, most_share)
    order = Window.partitionBy("slice").orderBy("guard", "doc_id", F.xxhash64("text"))
    n_chars = F.length("text").cast("long")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), (n_chars - half).cast("int")), F.substring(F.col("following"), F.lit(1), half))
    pairs = overlapping_slices(docs, "doc_id", slice_rows).select(
        "slice", "guard", "doc_id", "text", F.row_number().over(order).alias("place"),
        F.coalesce(F.lead("text").over(order), F.lit("")).alias("following"),
    ).select("slice", "place", "guard", "doc_id", n_chars.alias("n_chars"), "text", edited.alias("edited"))

    def whole(text: str) -> Column:
        return F.array((F.lit(_WHOLE_TEXT << _HASH_BITS) + F.xxhash64(text).bitwiseAND((1 << _HASH_BITS) - 1)).cast("int"))

    about = pairs.select("slice", "place", "guard", "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                         whole("text").alias("whole"), whole("edited").alias("edited_whole"))
    versions = pairs.select("slice", "place", F.inline(F.array(
        F.struct(F.lit(False).alias("is_edited"), "text"), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))))
    prints = fingerprints(versions, ["slice", "place", "is_edited"], terms).groupBy("slice", "place").agg(
        F.first(F.when(~F.col("is_edited"), F.col("print")), True).alias("print"),
        F.first(F.when(F.col("is_edited"), F.col("print")), True).alias("edited_print"))
    own = about.join(prints, ["slice", "place"], "left").select(
        "slice", "place", "guard", "doc_id", "n_chars", "edited_sha256",
        F.coalesce("print", "whole").alias("print"), F.coalesce("edited_print", "edited_whole").alias("edited_print"))
    following = F.lead("print").over(Window.partitionBy("slice").orderBy("place"))
    return own.withColumn("next_print", following).where("not guard").select(
        "doc_id", "n_chars", "edited_sha256", _written(F.col("print")).alias("fingerprint"),
        _written(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"))
