"""Ready-made jobs over a folder of review tables.

Each job takes a Spark session and the folder holding the tables
(``concept_candidates``, ``condition_worklist``, ``grader_models``,
``model_replies`` and ``review_results``, each as ``<name>.parquet``) and
returns a DataFrame.  Jobs about a single concept set take ``set_id``; left
out, it is the set first in line on the worklist (lowest position).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termjury.operators import call_log, concepts as cc, conditions as cond, grades, reports
from termjury.operators.models import model_names, select_models
from termjury.operators.tasks import fan_out_models
from termjury.schema import SINGLE_SET_TYPES
from termjury.session import work_folder
from termjury.sources import results as store, sheets
from termjury.sources.tables import OWN_RESULTS, RESULTS, TableFolder


def _tables(spark: SparkSession, data_dir: str) -> TableFolder:
    return TableFolder(spark, data_dir)


def head_of_worklist(t: TableFolder) -> int:
    """The concept set of the lowest-position worklist entry."""
    row = t.worklist().orderBy("position").select("concept_set_id").first()
    if row is None:
        raise ValueError("the worklist is empty; pass set_id")
    return row.concept_set_id


def default_model_names(t: TableFolder) -> list[str]:
    return model_names(select_models(t.models()))


def results(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.load_results(spark, _tables(spark, data_dir).results_location())


# --- reading ------------------------------------------------------------------


def load_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate concepts read with the declared schema, after the column check."""
    return _tables(spark, data_dir).concepts()


def load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored results, or an empty table with the result schema."""
    return results(spark, data_dir)


def load_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cond.load_conditions(_tables(spark, data_dir).worklist())


def select_models_job(spark: SparkSession, data_dir: str, choice: str | None = None) -> DataFrame:
    return select_models(_tables(spark, data_dir).models(), choice)


# --- preparing candidates -----------------------------------------------------


def validate_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cc.validate_concepts(_tables(spark, data_dir).concepts())


def filter_concepts(
    spark: SparkSession, data_dir: str, set_id: int | None = None, types: Sequence[str] = SINGLE_SET_TYPES
) -> DataFrame:
    t = _tables(spark, data_dir)
    sid = head_of_worklist(t) if set_id is None else set_id
    return cc.filter_concepts(t.concepts(), sid, types)


def distinct_concepts(
    spark: SparkSession, data_dir: str, set_id: int | None = None, types: Sequence[str] = SINGLE_SET_TYPES
) -> DataFrame:
    return cc.distinct_concepts(filter_concepts(spark, data_dir, set_id, types))


def concept_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cc.concept_text_rows(_tables(spark, data_dir).concepts())


def prepare_concepts(
    spark: SparkSession, data_dir: str, set_id: int | None = None, types: Sequence[str] = SINGLE_SET_TYPES
) -> DataFrame:
    t = _tables(spark, data_dir)
    sid = head_of_worklist(t) if set_id is None else set_id
    return cc.prepare_concepts(t.concepts(), sid, types)


def prepare_all_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return cc.prepare_sets(t.concepts(), t.worklist())


def join_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return cond.join_conditions(cond.load_conditions(t.worklist()), t.concepts())


def fan_out_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    prepared = cc.prepare_sets(t.concepts(), t.worklist())
    return fan_out_models(prepared, default_model_names(t)).select(
        "concept_set_id", "concept_id", "concept_name", "text", "llm_model"
    )


# --- the worklist and stored sets ----------------------------------------------


def processed_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return cond.processed_sets(results(spark, data_dir))


def pending_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return cond.pending_conditions(cond.load_conditions(t.worklist()), results(spark, data_dir))


def sets_without_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.sets_without_concepts(t.worklist(), t.concepts())


def worklist_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.worklist_status(t.worklist(), t.concepts(), results(spark, data_dir))


# --- candidate reports ----------------------------------------------------------


def conflicting_concept_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.conflicting_concept_names(_tables(spark, data_dir).concepts())


def type_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.type_filter_report(_tables(spark, data_dir).concepts())


def duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_candidates(_tables(spark, data_dir).concepts())


def shared_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shared_concepts(_tables(spark, data_dir).concepts())


# --- stored-result reports --------------------------------------------------------


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.model_coverage(results(spark, data_dir), default_model_names(t))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reconcile_counts(results(spark, data_dir), _tables(spark, data_dir).concepts())


def attach_concept_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attach_concept_names(results(spark, data_dir), _tables(spark, data_dir).concepts())


def misattached_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose name does not belong to their concept id in their set."""
    return reports.misattached_names(results(spark, data_dir), _tables(spark, data_dir).concepts())


def failed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.failed_reviews(results(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_distribution(results(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.model_agreement(results(spark, data_dir))


def final_concept_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored concepts belong to their sets, by majority of the models."""
    return grades.final_concept_sets(results(spark, data_dir))


def export_review_sheets(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """A CSV file per reviewed set for people to check; returns the lines of all files, read back."""
    rows = grades.review_sheet_rows(results(spark, data_dir))
    folder = folder or work_folder(spark, "sheets")
    sheets.write_sheets(rows, folder)
    return sheets.read_sheets(spark, folder, ", ".join(f"{name} {kind}" for name, kind in rows.dtypes))


def grader_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each pair of models agrees beyond chance."""
    return grades.grader_reliability(results(spark, data_dir))


def review_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.review_failures(results(spark, data_dir))


def review_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.review_progress(
        t.concepts(), t.worklist(), default_model_names(t), results(spark, data_dir)
    )


def reparse_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return call_log.reparse_stored_results(results(spark, data_dir))


# --- the call log -------------------------------------------------------------------


def extract_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return call_log.extract_tables(_tables(spark, data_dir).call_log())


def parse_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return call_log.parse_verdicts(_tables(spark, data_dir).call_log())


def reply_parse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return call_log.reply_parse_summary(_tables(spark, data_dir).call_log())


def call_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return call_log.call_error_summary(_tables(spark, data_dir).call_log())


def call_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return call_log.call_latency(_tables(spark, data_dir).call_log())


def model_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What reviews have used per model: calls, tokens and characters."""
    t = _tables(spark, data_dir)
    return call_log.model_cost_report(t.call_log(), t.call_usage(), results(spark, data_dir))


def replay_attempt_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return call_log.replay_attempt_log(_tables(spark, data_dir).call_log())


def attempts_per_task(spark: SparkSession, data_dir: str) -> DataFrame:
    return call_log.attempts_per_task(_tables(spark, data_dir).call_log())


# --- reviews ---------------------------------------------------------------------------


def review_worklist(
    spark: SparkSession,
    data_dir: str,
    client_factory,
    target: str | None = None,
    model: str | None = None,
    rubric: str | None = None,
    sets_per_commit: int | None = 100,
    **call_options,
) -> DataFrame:
    """Resumable review of every pending worklist set with the chosen models.

    ``target`` defaults to the folder's ``review_results_by_set`` table, which
    the first run fills with the rows of ``review_results``; ``model``
    picks one model instead of the defaults.  For remote models pass, e.g.,
    ``termjury.clients.factory_from_models(rows, base_url, key_variable)``.
    """
    from termjury.functions.rubric import DEFAULT_RUBRIC
    from termjury.plans.review import review_conditions

    t = _tables(spark, data_dir)
    names = model_names(select_models(t.models(), model))
    if target is None:
        target = t.path(OWN_RESULTS)
        store.import_results(t.path(RESULTS), target, spark)
    return review_conditions(
        t.concepts(),
        t.worklist(),
        names,
        client_factory,
        target,
        rubric=rubric or DEFAULT_RUBRIC,
        sets_per_commit=sets_per_commit,
        **call_options,
    )
