"""Bringing stored reviews in line with changed candidates and clinical prompts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termjury.functions.rubric import DEFAULT_RUBRIC
from termjury.operators.conditions import load_conditions, stored_conditions
from termjury.operators.evaluate import ClientFactory
from termjury.operators.models import required_models
from termjury.operators.tasks import fan_out_models, prompts_for_conditions
from termjury.plans.review import grade_commits, number_commits, remove_scratch
from termjury.schema import MULTI_SET_TYPES, REQUIRED_CONCEPT_COLUMNS
from termjury.session import remove_own_folder, work_folder
from termjury.sources.results import (
    check_target,
    finish_commits,
    finish_moves,
    has_rows,
    is_path,
    load_results,
    load_whole_rows,
    move_rows,
    stage,
)
from termjury.sources.tables import require_columns


def asked_about(row: DataFrame, term: DataFrame) -> Column:
    """Whether a stored row's prompt was about this term as it is now, whatever the rubric."""
    return (
        (row["concept_set_id"].cast(term.schema["concept_set_id"].dataType) == term["concept_set_id"])
        & row["concept_id"].eqNullSafe(term["concept_id"])
        & row["concept_name"].eqNullSafe(term["concept_name"])
        & row["raw_llm_input"].endswith(term["ending"])
    )


def refresh_stored_reviews(
    concepts: DataFrame,
    worklist: DataFrame,
    models: DataFrame | Iterable[str],
    client_factory: ClientFactory,
    target: str,
    archive: str,
    rubric: str = DEFAULT_RUBRIC,
    types: Sequence[str] = MULTI_SET_TYPES,
    sets_per_commit: int | None = 100,
    fmt: str = "parquet",
    **call_options,
) -> DataFrame:
    """Grade changed and new terms of stored sets, archive outdated rows; returns the whole table.

    A stored row is up to date if its prompt ends with the present clinical prompt and
    text of a term with its set, concept id and name.  Such rows stay, failed
    ones too, and so do all rows of sets that the worklist does not list.  Each term
    and model without an up-to-date row is graded first; only then do outdated rows
    move to the folder ``archive``.  So a stop loses nothing, and the next run
    calls only what is still missing.
    """
    require_columns(concepts.columns, REQUIRED_CONCEPT_COLUMNS)
    spark, names = concepts.sparkSession, required_models(models)
    check_target(spark, target, fmt)
    finish_moves(spark, target, archive)
    if is_path(target):
        finish_commits(spark, target)
    stored = load_results(spark, target, fmt)
    scratch, kept = work_folder(spark, "refresh"), work_folder(spark, "terms")
    try:
        conditions = stored_conditions(load_conditions(worklist), stored)
        prompts = prompts_for_conditions(concepts, conditions, rubric, types).drop("text")
        ending = F.col("prompt").substr(len(rubric) + 1, 2**31 - 1)
        # Fixed before any write: the sets that are stored now, with their present terms.
        listed = stage(conditions.select("concept_set_id"), f"{kept}/sets")
        terms = stage(prompts.withColumn("ending", ending), f"{kept}/terms")
        tasks = fan_out_models(terms, names)
        answered = asked_about(stored, tasks) & (stored["llm_model"] == tasks["llm_model"])
        unanswered = stage(tasks.join(stored, answered, "left_anti").drop("ending"), f"{scratch}-open")
        sets = unanswered.groupBy("concept_set_id").agg(F.min("position").alias("position"))
        numbered, commits = number_commits(sets, sets_per_commit, scratch)
        if commits:
            grade_commits(unanswered, None, numbered, commits, f"{scratch}-rows", client_factory, target, fmt, **call_options)

        now = load_whole_rows(spark, target, fmt)
        in_list = now["concept_set_id"].cast(listed.schema["concept_set_id"].dataType) == listed["concept_set_id"]
        outdated = stage(
            now.join(listed, in_list, "left_semi").join(terms, asked_about(now, terms), "left_anti"), f"{kept}/outdated"
        )
        if has_rows(spark, f"{kept}/outdated"):
            valid = now.join(listed, in_list, "left_anti").union(now.join(terms, asked_about(now, terms), "left_semi"))
            move_rows(outdated, valid, target, archive, fmt)
    finally:
        remove_scratch(spark, scratch)
        remove_own_folder(spark, kept)
    return load_results(spark, target, fmt)
