"""Validation audits and catalog searches over a folder of tables; each takes ``(spark, base)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlens import schemas
from peerlens.operators import metadata, validation
from peerlens.operators.definition_index import search_definition_index
from peerlens.sources.tables import read_table, read_tables


def _domain(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return read_tables(spark, base, schemas.DOMAIN)


def key_violations(spark: SparkSession, base: str) -> DataFrame:
    """NULL or repeated primary keys of the ten domain tables."""
    return validation.key_violations(_domain(spark, base))


def reference_violations(spark: SparkSession, base: str) -> DataFrame:
    """Foreign-key values without a parent row."""
    return validation.reference_violations(_domain(spark, base))


def row_violations(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking required-column, state-domain and value rules."""
    return validation.row_violations(_domain(spark, base))


def workflow_violations(spark: SparkSession, base: str) -> DataFrame:
    """Findings of the documented but unenforced workflow rules."""
    return validation.workflow_violations(_domain(spark, base))


def scalar_function_signatures(spark: SparkSession, base: str, schema: str = "public") -> DataFrame:
    """One signature line per scalar function with input parameters."""
    return metadata.scalar_function_signatures(read_table(spark, base, "routines"), schema)


def search_definitions(spark: SparkSession, base: str, text: str = "transferred_points", index: str | None = None) -> DataFrame:
    """Procedures and scalar functions whose definition contains a text; an index saves reading all of them."""
    if index is not None:
        return search_definition_index(spark, index, text)
    return metadata.search_definitions(read_table(spark, base, "routines"), text)


def search_definitions_literal(spark: SparkSession, base: str, text: str = "_tmp") -> DataFrame:
    """Definition search with a wildcard pattern, one row per parameter."""
    return metadata.search_definitions(read_table(spark, base, "routines"), text, mode="literal")
