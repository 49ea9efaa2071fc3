"""Calling models beside a review: trying out a rubric, and settling disputes.

Neither stores anything in the results table, so no set counts as done.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termjury.operators.conditions import load_conditions
from termjury.operators.evaluate import MAX_ATTEMPTS, ClientFactory, call_stage, evaluate_with_retry, review_task
from termjury.operators.grades import disputed_prompts, settled
from termjury.operators.tasks import fan_out_models, prompts_for_conditions
from termjury.session import work_folder
from termjury.sources.results import stage


def compare_rubrics(
    concepts: DataFrame,
    worklist: DataFrame,
    models: DataFrame | Iterable[str],
    client_factory: ClientFactory,
    rubric: str,
    proposed: str,
    **call_options,
) -> DataFrame:
    """Grades of the worklist's terms that differ between two rubrics.

    Every term and model is one task that sends both prompts, so the two grades need
    no key to find each other.  A grading without a parsed reply has the score ''.
    """
    rows = prompts_for_conditions(concepts, load_conditions(worklist), rubric="")
    tasks = fan_out_models(rows, models)
    scores = T.StructType().add("score_now", "string").add("score_proposed", "string")

    def grade_both(call, prompt) -> tuple[str, str]:
        # Only here do the rubrics join the prompt, so tasks are moved with one copy of it.
        return tuple(review_task(call, r + prompt, MAX_ATTEMPTS)[0] for r in (rubric, proposed))

    keep = ["concept_set_id", "concept_id", "concept_name", "text", "llm_model"]
    graded = call_stage(tasks, client_factory, "prompt", keep, grade_both, scores, **call_options)
    return stage(graded, work_folder(concepts.sparkSession, "rubrics")).where("score_now != score_proposed")


def settle_disputed_grades(
    results: DataFrame, client_factory: ClientFactory, arbiter: str, **call_options
) -> DataFrame:
    """The arbiter model's verdict on each prompt whose stored grades disagree.

    It is called for these prompts only, each at most five times.
    """
    spark = results.sparkSession
    tasks = stage(disputed_prompts(results), work_folder(spark, "disputed")).withColumn("llm_model", F.lit(arbiter))
    tasks = tasks.withColumnRenamed("raw_llm_input", "disputed")
    answers = evaluate_with_retry(
        tasks, client_factory, "arbiter_prompt", keep=["concept_set_id", "disputed", "concept_ids"], **call_options
    )
    renamed = answers.withColumnsRenamed({"raw_llm_input": "arbiter_prompt", "disputed": "raw_llm_input"})
    return settled(stage(renamed, work_folder(spark, "settled")))
