"""Grading tasks: prepared terms with their prompts, times the chosen models.

One task is one prompt sent to one model.  Identical prompts of different
terms stay separate tasks, since a model may answer each differently.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termjury.functions.rubric import DEFAULT_RUBRIC
from termjury.functions.text import prompt
from termjury.operators.concepts import prepare_sets
from termjury.operators.conditions import load_conditions, pending_conditions
from termjury.operators.joins import join_lookup
from termjury.operators.models import required_models
from termjury.schema import MULTI_SET_TYPES


def fan_out_models(prepared: DataFrame, models: DataFrame | Iterable[str]) -> DataFrame:
    """One row per prepared row and model, as column ``llm_model``.

    The model list is resolved (and checked to be non-empty) before any work;
    the fan-out is a generator over a literal array, so it needs no shuffle.
    """
    names = required_models(models)
    return prepared.withColumn("llm_model", F.explode(F.array(*[F.lit(n) for n in names])))


def prompts_for_conditions(
    concepts: DataFrame,
    conditions: DataFrame,
    rubric: str = DEFAULT_RUBRIC,
    types=MULTI_SET_TYPES,
) -> DataFrame:
    """Prepared terms of the given conditions' sets, with condition and prompt.

    ``conditions`` has one row per set (see ``load_conditions``).  Output:
    ``position, concept_set_id, condition, concept_id, concept_name, text, prompt``.
    """
    prepared = prepare_sets(concepts, conditions, types)
    lookup = conditions.select(
        "concept_set_id", "position", F.col("name").alias("condition"), "clinical_prompt"
    )
    joined = join_lookup(prepared, lookup, "concept_set_id")
    return joined.select(
        "position",
        "concept_set_id",
        "condition",
        "concept_id",
        "concept_name",
        "text",
        prompt(rubric, F.col("clinical_prompt"), F.col("text")).alias("prompt"),
    )


def build_prompts(
    concepts: DataFrame, worklist: DataFrame, rubric: str = DEFAULT_RUBRIC
) -> DataFrame:
    """The prompt of every prepared term of every worklist set."""
    rows = prompts_for_conditions(concepts, load_conditions(worklist), rubric)
    return rows.select("concept_set_id", "concept_id", "concept_name", "prompt")


def build_review_tasks(
    concepts: DataFrame,
    worklist: DataFrame,
    models: DataFrame | Iterable[str],
    results: DataFrame,
    rubric: str = DEFAULT_RUBRIC,
) -> DataFrame:
    """Every task a worklist review would send, for sets not yet stored.

    Output: ``position, concept_set_id, condition, concept_id, concept_name,
    llm_model, prompt``.
    """
    pending = pending_conditions(load_conditions(worklist), results)
    rows = prompts_for_conditions(concepts, pending, rubric)
    return fan_out_models(rows, models).select(
        "position",
        "concept_set_id",
        "condition",
        "concept_id",
        "concept_name",
        "llm_model",
        "prompt",
    )
