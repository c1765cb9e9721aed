"""Analytics over exported routine catalogs (``routines``).

Each routine row carries its parameters as an array of structs, so
signatures are built with higher-order array functions inside the row: no
explode, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _scalar_or_procedure() -> F.Column:
    t = F.col("routine_type")
    return (t == "PROCEDURE") | ((t == "FUNCTION") & ~F.col("returns_set"))


def scalar_function_signatures(routines: DataFrame, schema: str) -> DataFrame:
    """``name(arg type, ...)`` per scalar function of ``schema`` with an IN parameter.

    Overloads stay separate (one row per routine id); parameters are in
    position order; a parameter without a name shows just its type.
    """
    ins = F.filter("params", lambda p: p["mode"] == "IN")
    ordered = F.array_sort(ins, lambda a, b: F.when(a["pos"] < b["pos"], -1).when(a["pos"] > b["pos"], 1).otherwise(0))
    parts = F.transform(ordered, lambda p: F.concat_ws(" ", p["name"], p["data_type"]))
    kept = routines.filter(
        (F.col("schema_name") == schema) & (F.col("routine_type") == "FUNCTION") & ~F.col("returns_set")
    ).withColumn("_ins", ordered)
    return kept.filter(F.size("_ins") > 0).select(
        "routine_id", "name", F.concat(F.col("name"), F.lit("("), F.array_join(parts, ", "), F.lit(")")).alias("signature")
    )


def searchable_definitions(routines: DataFrame) -> DataFrame:
    """Procedures and scalar functions with their definitions."""
    return routines.filter(_scalar_or_procedure()).select("routine_id", "name", "routine_type", "definition")


def search_definitions(routines: DataFrame, text: str, mode: str = "spec") -> DataFrame:
    """Procedures and scalar functions whose definition contains ``text``.

    ``mode="spec"``: a plain, case-sensitive substring; one row per routine.
    ``mode="literal"``: ``text`` is a LIKE pattern (``_`` and ``%`` are
    wildcards) and there is one row per parameter, so routines without
    parameters are missed.
    """
    if mode == "literal":
        hits = routines.filter(_scalar_or_procedure()).filter(F.col("definition").like(f"%{text}%"))
        return hits.select(
            "routine_id", F.explode("params").alias("p"), "name", "routine_type", "definition"
        ).select("routine_id", F.col("p.pos").alias("pos"), "name", "routine_type", "definition")
    return searchable_definitions(routines).filter(F.instr(F.col("definition"), text) > 0)
