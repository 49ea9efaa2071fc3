"""Prepare candidate concepts: validate, filter by type, de-duplicate, render.

A prepared term is one distinct ``(concept_id, concept_name, synonyms,
ancestors)`` combination of a set, compared exactly (NULLs equal), with the
text a model grades.  The membership type is not part of the key, so a term
listed under two kept types is graded once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termjury.functions.text import concept_text
from termjury.operators.joins import join_lookup
from termjury.schema import (
    MULTI_SET_TYPES,
    REQUIRED_CONCEPT_COLUMNS,
    SINGLE_SET_TYPES,
    TERM_KEY,
)
from termjury.sources.tables import require_columns


def validate_concepts(concepts: DataFrame) -> DataFrame:
    """One row per required column with ``present = true``; raises if any is missing.

    Only column names are checked; no row is read.
    """
    require_columns(concepts.columns, REQUIRED_CONCEPT_COLUMNS)
    spark = concepts.sparkSession
    return spark.createDataFrame(
        [(c, True) for c in REQUIRED_CONCEPT_COLUMNS], "column_name string, present boolean"
    )


def type_in(types: Sequence[str]):
    """Exact membership test; a NULL type never matches."""
    return F.col("type").isin(list(types))


def filter_concepts(
    concepts: DataFrame, set_id: int, types: Sequence[str] = SINGLE_SET_TYPES
) -> DataFrame:
    """Rows of one set whose type is exactly one of ``types``; all columns kept."""
    require_columns(concepts.columns, REQUIRED_CONCEPT_COLUMNS)
    return concepts.where((F.col("concept_set_id") == F.lit(set_id)) & type_in(types))


def distinct_concepts(filtered: DataFrame) -> DataFrame:
    """Distinct terms by id, name, synonyms and ancestors."""
    return filtered.select(*TERM_KEY).distinct()


def with_concept_text(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "text", concept_text(F.col("concept_name"), F.col("synonyms"), F.col("ancestors"))
    )


def concept_text_rows(concepts: DataFrame) -> DataFrame:
    """Every candidate row with its text, repeats kept."""
    return with_concept_text(concepts).select("concept_id", "concept_set_id", "type", "text")


def prepare_concepts(
    concepts: DataFrame, set_id: int, types: Sequence[str] = SINGLE_SET_TYPES
) -> DataFrame:
    """One set's prepared terms: ``concept_id, concept_name, text``."""
    terms = distinct_concepts(filter_concepts(concepts, set_id, types))
    return with_concept_text(terms).select("concept_id", "concept_name", "text")


def prepare_sets(
    concepts: DataFrame, set_ids: DataFrame, types: Sequence[str] = MULTI_SET_TYPES
) -> DataFrame:
    """Prepared terms of every set listed in ``set_ids`` (one column, concept_set_id).

    Output: ``concept_set_id, concept_id, concept_name, text``.  The type
    filter reaches the scan; duplicates collapse in a partial aggregate before
    the shuffle, so a set holding a large share of the rows does not land in
    one task.
    """
    require_columns(concepts.columns, REQUIRED_CONCEPT_COLUMNS)
    listed = set_ids.select("concept_set_id").distinct()
    kept = concepts.where(type_in(types)).select("concept_set_id", *TERM_KEY)
    terms = join_lookup(kept, listed, "concept_set_id", "left_semi").distinct()
    return with_concept_text(terms).select("concept_set_id", "concept_id", "concept_name", "text")
