"""Reports over candidate concepts, the worklist and stored results.

Each report is one or two aggregations.  Duplicates are collapsed by partial
(map-side) aggregation before any shuffle, and per-group arrays are built
from already de-duplicated rows, so a set or term holding a large share of
the rows is spread over many tasks until its final, small merge.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termjury.operators.concepts import prepare_sets, type_in
from termjury.operators.conditions import load_conditions
from termjury.operators.joins import join_lookup
from termjury.operators.models import model_names
from termjury.schema import MULTI_SET_TYPES, RESULT_COLUMNS, SINGLE_SET_TYPES, TERM_KEY


def _flag(cond):
    return F.when(cond, 1).otherwise(0)


# --- candidate concepts -----------------------------------------------------


def conflicting_concept_names(concepts: DataFrame) -> DataFrame:
    """Concept ids listed under two or more distinct non-NULL names."""
    per_set = concepts.groupBy("concept_id", "concept_set_id").agg(
        F.collect_set("concept_name").alias("names"), F.max(F.col("concept_name").isNull()).alias("has_null")
    )
    per_id = per_set.groupBy("concept_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("names")))).alias("names"),
        F.count("*").alias("sets"),
        F.max("has_null").alias("has_null"),
    )
    return per_id.where(F.size("names") >= 2).select(
        "concept_id", "names", F.size("names").cast("long").alias("name_count"), "sets", "has_null"
    )


def type_filter_report(concepts: DataFrame) -> DataFrame:
    """Rows per (set, exact type) and whether each type default keeps them."""
    return concepts.groupBy("concept_set_id", "type").agg(
        F.count("*").alias("rows"),
        F.coalesce(type_in(SINGLE_SET_TYPES), F.lit(False)).alias("kept_single"),
        F.coalesce(type_in(MULTI_SET_TYPES), F.lit(False)).alias("kept_multi"),
    ).select("concept_set_id", "type", "rows", F.col("kept_single"), F.col("kept_multi"))


def duplicate_candidates(concepts: DataFrame) -> DataFrame:
    """Per set: all rows, rows the single-set filter keeps, distinct terms among them."""
    keyed = concepts.withColumn("__kept", F.coalesce(type_in(SINGLE_SET_TYPES), F.lit(False)))
    per_term = keyed.groupBy("concept_set_id", *TERM_KEY, "__kept").agg(F.count("*").alias("__n"))
    per_set = per_term.groupBy("concept_set_id").agg(
        F.sum("__n").alias("rows"),
        F.sum(F.when(F.col("__kept"), F.col("__n")).otherwise(0)).alias("filtered_rows"),
        F.sum(_flag(F.col("__kept"))).cast("long").alias("prepared_rows"),
    )
    return per_set.select(
        "concept_set_id",
        "rows",
        F.col("filtered_rows").cast("long").alias("filtered_rows"),
        "prepared_rows",
        (F.col("filtered_rows") - F.col("prepared_rows")).cast("long").alias("merged_rows"),
    )


def shared_concepts(concepts: DataFrame) -> DataFrame:
    """Concept ids found in two or more sets, with the set ids ascending."""
    per_id = (
        concepts.select("concept_id", "concept_set_id")
        .distinct()
        .groupBy("concept_id")
        .agg(F.array_sort(F.collect_list("concept_set_id")).alias("set_ids"))
    )
    return per_id.where(F.size("set_ids") >= 2).select(
        "concept_id", F.size("set_ids").cast("long").alias("sets"), "set_ids"
    )


def _rows_per_set(df: DataFrame, name: str, where=None) -> DataFrame:
    rows = df if where is None else df.where(where)
    return rows.groupBy("concept_set_id").agg(F.count("*").alias(name))


def sets_without_concepts(worklist: DataFrame, concepts: DataFrame) -> DataFrame:
    """Worklist sets with no candidate row of a multi-set default type."""
    conditions = load_conditions(worklist)
    counts = concepts.groupBy("concept_set_id").agg(
        F.count("*").alias("candidate_rows"),
        F.sum(_flag(F.coalesce(type_in(MULTI_SET_TYPES), F.lit(False)))).alias("__kept"),
    )
    joined = conditions.join(counts, "concept_set_id", "left")
    return joined.where(F.coalesce(F.col("__kept"), F.lit(0)) == 0).select(
        "position",
        "concept_set_id",
        "name",
        F.coalesce(F.col("candidate_rows"), F.lit(0)).cast("long").alias("candidate_rows"),
    )


def worklist_status(worklist: DataFrame, concepts: DataFrame, results: DataFrame) -> DataFrame:
    """Every worklist set as done, pending, or empty (nothing to review)."""
    conditions = load_conditions(worklist)
    stored = _rows_per_set(results, "stored_rows")
    prepared = _rows_per_set(prepare_sets(concepts, conditions), "prepared_rows")
    joined = conditions.join(stored, "concept_set_id", "left").join(
        prepared, "concept_set_id", "left"
    )
    stored_rows = F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long")
    prepared_rows = F.coalesce(F.col("prepared_rows"), F.lit(0)).cast("long")
    status = (
        F.when(stored_rows > 0, F.lit("done"))
        .when(prepared_rows == 0, F.lit("empty"))
        .otherwise(F.lit("pending"))
    )
    return joined.select(
        "position",
        "concept_set_id",
        "name",
        stored_rows.alias("stored_rows"),
        prepared_rows.alias("prepared_rows"),
        status.alias("status"),
    )


# --- stored results ---------------------------------------------------------


def model_coverage(results: DataFrame, default_models: Iterable[str]) -> DataFrame:
    """Per stored set: models that graded it, default models it lacks, others."""
    defaults = F.array(*[F.lit(m) for m in sorted(set(default_models))]).cast("array<string>")
    per_set = (
        results.select("concept_set_id", "llm_model")
        .distinct()
        .groupBy("concept_set_id")
        .agg(F.array_sort(F.collect_set("llm_model")).alias("models"))
    )
    return per_set.select(
        "concept_set_id",
        "models",
        F.array_sort(F.array_except(defaults, F.col("models"))).alias("missing_defaults"),
        F.array_sort(F.array_except(F.col("models"), defaults)).alias("extra_models"),
    )


def reconcile_counts(results: DataFrame, concepts: DataFrame) -> DataFrame:
    """Per stored set: distinct candidate (id, name) pairs against stored rows."""
    stored = _rows_per_set(results, "result_rows")
    pairs = (
        concepts.select("concept_set_id", "concept_id", "concept_name")
        .distinct()
        .groupBy("concept_set_id")
        .agg(F.count("*").alias("candidate_pairs"))
    )
    joined = stored.join(pairs, "concept_set_id", "left")
    candidate_pairs = F.coalesce(F.col("candidate_pairs"), F.lit(0)).cast("long")
    return joined.select(
        "concept_set_id",
        candidate_pairs.alias("candidate_pairs"),
        "result_rows",
        (candidate_pairs == F.col("result_rows")).alias("matches"),
    )


def attach_concept_names(results: DataFrame, concepts: DataFrame) -> DataFrame:
    """Fill a stored row's missing name with its id's smallest candidate name."""
    nameless = results.where(F.col("concept_name").isNull()).select("concept_id").distinct()
    names = (
        join_lookup(concepts.select("concept_id", "concept_name"), nameless, "concept_id", "left_semi")
        .groupBy("concept_id")
        .agg(F.min("concept_name").alias("__name"))
    )
    joined = join_lookup(results, names, "concept_id", "left")
    return joined.select(
        *[
            F.coalesce(F.col("concept_name"), F.col("__name")).alias("concept_name")
            if c == "concept_name"
            else F.col(c)
            for c in RESULT_COLUMNS
        ]
    )


def misattached_names(results: DataFrame, concepts: DataFrame) -> DataFrame:
    """Stored names that are not candidate names of their id in their set.

    Such rows come from attaching names by row position rather than by id.
    One row per (set, id, stored name) with the stored rows affected and the
    id's candidate names in that set (ascending; empty if it has none).
    """
    stored = (
        results.where(F.col("concept_name").isNotNull())
        .groupBy("concept_set_id", "concept_id", "concept_name")
        .agg(F.count("*").alias("rows"))
    )
    candidates = (
        concepts.select("concept_set_id", "concept_id", "concept_name")
        .distinct()
        .groupBy("concept_set_id", "concept_id")
        .agg(F.array_sort(F.collect_set("concept_name")).alias("candidate_names"))
    )
    joined = join_lookup(stored, candidates, ["concept_set_id", "concept_id"], "left")
    known = F.coalesce(F.array_contains("candidate_names", F.col("concept_name")), F.lit(False))
    return joined.where(~known).select(
        "concept_set_id",
        "concept_id",
        "concept_name",
        "rows",
        F.coalesce(F.col("candidate_names"), F.array().cast("array<string>")).alias("candidate_names"),
    )


def failed_reviews(results: DataFrame) -> DataFrame:
    """Stored rows whose every attempt failed."""
    return results.where(~F.col("parse_success")).select(
        "condition",
        "concept_set_id",
        "concept_id",
        "concept_name",
        "llm_model",
        "processing_error",
        "parse_error",
        "raw_llm_output",
    )


def score_distribution(results: DataFrame) -> DataFrame:
    """Each model's successful scores, as exact texts, with their share."""
    counts = (
        results.where(F.col("parse_success"))
        .groupBy("llm_model", "relevance_score")
        .agg(F.count("*").alias("rows"))
    )
    total = F.sum("rows").over(Window.partitionBy("llm_model"))
    return counts.select(
        "llm_model", "relevance_score", "rows", (F.col("rows") / total).alias("share")
    )


def model_agreement(results: DataFrame) -> DataFrame:
    """Per (set, prompt): the models that graded it and whether they agree."""
    ok = F.col("parse_success")
    groups = results.groupBy("concept_set_id", F.col("raw_llm_input").alias("prompt")).agg(
        F.array_sort(F.collect_set("concept_id")).alias("concept_ids"),
        F.size(F.collect_set(F.when(ok, F.col("llm_model")))).cast("long").alias("models"),
        F.array_sort(F.collect_set(F.when(ok, F.col("relevance_score")))).alias("scores"),
    )
    return groups.select(
        "concept_set_id",
        "prompt",
        "concept_ids",
        "models",
        "scores",
        ((F.col("models") >= 2) & (F.size("scores") == 1)).alias("agree"),
    )


def review_failures(results: DataFrame) -> DataFrame:
    """Failed and recovered reviews per stored set and model."""
    ok = F.col("parse_success")
    call_err = F.col("processing_error") != ""
    parse_err = F.col("parse_error") != ""
    return results.groupBy("concept_set_id", "llm_model").agg(
        F.count("*").alias("rows"),
        F.sum(_flag(~ok)).cast("long").alias("failed"),
        F.sum(_flag(~ok & call_err & ~parse_err)).cast("long").alias("failed_calls"),
        F.sum(_flag(~ok & parse_err)).cast("long").alias("failed_parse"),
        F.sum(_flag(ok & (call_err | parse_err))).cast("long").alias("recovered"),
    )


def review_progress(
    concepts: DataFrame, worklist: DataFrame, models: Iterable[str], results: DataFrame
) -> DataFrame:
    """Tasks, stored rows and percent done per (set, model)."""
    names = model_names(models)
    prepared = _rows_per_set(prepare_sets(concepts, load_conditions(worklist)), "tasks")
    tasks = prepared.withColumn("llm_model", F.explode(F.array(*[F.lit(n) for n in names]).cast("array<string>")))
    completed = results.groupBy("concept_set_id", "llm_model").agg(
        F.count("*").alias("completed")
    )
    return progress_from_counts(tasks, completed)


def progress_from_counts(tasks: DataFrame, completed: DataFrame) -> DataFrame:
    joined = tasks.join(completed, ["concept_set_id", "llm_model"], "full_outer")
    t = F.coalesce(F.col("tasks"), F.lit(0)).cast("long")
    c = F.coalesce(F.col("completed"), F.lit(0)).cast("long")
    return joined.select(
        "concept_set_id",
        "llm_model",
        t.alias("tasks"),
        c.alias("completed"),
        F.when(t > 0, F.lit(100.0) * c / t).alias("percent"),
    )


# --- prompts of pending tasks ------------------------------------------------


def distinct_prompts(tasks: DataFrame) -> DataFrame:
    """Tasks and exactly distinct prompt strings per model.

    Two plain aggregations (per prompt, then per model) shuffle each prompt
    once, where a distinct count next to a row count would expand the rows.
    Prompts are told apart by their SHA-256, so that tasks keep and move 32 bytes
    for each instead of its text.
    """
    digest = F.unhex(F.sha2(F.col("prompt").cast("binary"), 256)).alias("__digest")
    per_prompt = tasks.groupBy("llm_model", digest).agg(F.count("*").alias("__n"))
    return per_prompt.groupBy("llm_model").agg(
        F.sum("__n").alias("tasks"), F.count("*").alias("distinct_prompts")
    )


def approx_distinct_prompts(tasks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Tasks and an estimate of distinct prompts per model (HyperLogLog++)."""
    return tasks.groupBy("llm_model").agg(
        F.count("*").alias("tasks"),
        F.approx_count_distinct("prompt", rsd).cast("double").alias("approx_distinct_prompts"),
    )


def estimate_model_calls(tasks: DataFrame, max_attempts: int = 5) -> DataFrame:
    """Bounds on calls and the prompt volume per (set, model), before any call."""
    return tasks.groupBy("concept_set_id", "llm_model").agg(
        F.count("*").alias("tasks"),
        F.count("*").alias("min_calls"),
        (F.count("*") * max_attempts).alias("max_calls"),
        F.sum(F.char_length("prompt")).cast("long").alias("prompt_chars"),
    )


def prompt_length_quantiles(tasks: DataFrame) -> DataFrame:
    """Prompt sizes per set: count, total, max, median and 95th percentile.

    The built-in exact quantile keeps a count per distinct length, not the rows.
    """
    chars = F.char_length("prompt").cast("long")
    return (
        tasks.select("concept_set_id", chars.alias("chars"))
        .groupBy("concept_set_id")
        .agg(
            F.count("*").alias("prompts"),
            F.sum("chars").alias("total_chars"),
            F.max("chars").alias("max_chars"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY chars)").cast("double").alias("p50_chars"),
            F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY chars)").cast("double").alias("p95_chars"),
        )
    )


def identical_prompts(prompts: DataFrame) -> DataFrame:
    """Prompts shared by two or more prepared terms of one set."""
    groups = prompts.groupBy("concept_set_id", "prompt").agg(
        F.count("*").alias("terms"), F.array_sort(F.collect_set("concept_id")).alias("concept_ids")
    )
    return groups.where(F.col("terms") >= 2)


def count_model_calls(evaluated: DataFrame) -> DataFrame:
    """Tasks, calls made and successes per (set, model) of an evaluated run."""
    return evaluated.groupBy("concept_set_id", "llm_model").agg(
        F.count("*").alias("tasks"),
        F.sum("calls").cast("long").alias("calls"),
        F.sum(_flag(F.col("parse_success"))).cast("long").alias("successes"),
    )
