"""The condition worklist: one entry per set, done and pending sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termjury.operators.joins import join_lookup

UNKNOWN_CONDITION = "Unknown"


def load_conditions(worklist: DataFrame) -> DataFrame:
    """One entry per concept set, from its lowest-position worklist entry.

    A NULL name becomes ``Unknown`` and a NULL clinical prompt ''.
    Output: ``position, concept_set_id, name, clinical_prompt``.
    """
    first = F.min_by(
        F.struct("position", "name", "clinical_prompt"), F.col("position")
    ).alias("entry")
    return worklist.groupBy("concept_set_id").agg(first).select(
        F.col("entry.position").alias("position"),
        "concept_set_id",
        F.coalesce(F.col("entry.name"), F.lit(UNKNOWN_CONDITION)).alias("name"),
        F.coalesce(F.col("entry.clinical_prompt"), F.lit("")).alias("clinical_prompt"),
    )


def processed_sets(results: DataFrame) -> DataFrame:
    """Distinct stored set ids; a single stored row marks a set done.

    A table without a ``concept_set_id`` column has no done sets.
    """
    if "concept_set_id" not in results.columns:
        return results.sparkSession.createDataFrame([], "concept_set_id bigint")
    return results.select("concept_set_id").distinct()


def pending_conditions(conditions: DataFrame, results: DataFrame) -> DataFrame:
    """Conditions whose set has no stored row at all.

    Stored ids are compared as the type that the conditions have, so text ids are
    equal only if every character is.
    """
    return conditions.join(_done(conditions, results), "concept_set_id", "left_anti").select(*conditions.columns)


def stored_conditions(conditions: DataFrame, results: DataFrame) -> DataFrame:
    """Conditions whose set has a stored row."""
    return conditions.join(_done(conditions, results), "concept_set_id", "left_semi").select(*conditions.columns)


def _done(conditions: DataFrame, results: DataFrame) -> DataFrame:
    id_type = conditions.schema["concept_set_id"].dataType
    return processed_sets(results).select(F.col("concept_set_id").cast(id_type))


def join_conditions(conditions: DataFrame, concepts: DataFrame) -> DataFrame:
    """Pair each condition with every candidate row of its set (any type)."""
    rows = concepts.select(
        "concept_set_id", "concept_id", "concept_name", "synonyms", "ancestors", "type"
    )
    return join_lookup(rows, conditions, "concept_set_id").select(
        "position",
        "concept_set_id",
        F.col("name").alias("condition"),
        "clinical_prompt",
        "concept_id",
        "concept_name",
        "synonyms",
        "ancestors",
        "type",
    )
