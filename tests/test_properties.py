"""Properties of the review operators on the given tables."""

import os

import pyarrow.parquet as pq
import pytest

from termjury.operators.concepts import prepare_sets
from termjury.operators.evaluate import evaluate_with_retry, invoke_models
from termjury.operators.models import select_models
from termjury.operators.tasks import build_review_tasks, fan_out_models
from termjury.plans.review import built_in_reviewer, review_conditions
from termjury.sources.results import load_results
from termjury.sources.tables import TableFolder
from tests.clients import VariedClient
from tests.compare import diff_rows
from tests.conftest import data_dir


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def tables(spark):
    return TableFolder(spark, data_dir("odd"))


def varied_factory(counter=None):
    """Made-up replies: by prompt length, good, failing first, prose first, or always failing."""
    return lambda model: VariedClient(counter)


def test_fan_out_is_prepared_rows_times_distinct_models(tables):
    prepared = prepare_sets(tables.concepts(), tables.worklist())
    fanned = fan_out_models(prepared, ["a", "b", "a", "c"])
    assert fanned.count() == prepared.count() * 3


def test_results_do_not_depend_on_partitioning(spark, tables):
    tasks = build_review_tasks(tables.concepts(), tables.worklist(), ["a", "b"], load_results(spark, "/nonexistent/results"))
    one = evaluate_with_retry(tasks, varied_factory(), partitions=1)
    many = evaluate_with_retry(tasks, varied_factory(), partitions=7, calls_in_flight=3)
    assert diff_rows(rows(one), rows(many)) == []


def test_invoke_calls_each_task_once(spark, tables):
    tasks = build_review_tasks(tables.concepts(), tables.worklist(), ["a"], load_results(spark, "/nonexistent/results"))
    calls = spark.sparkContext.accumulator(0)
    out = invoke_models(tasks, varied_factory(calls), partitions=4).collect()
    assert calls.value == len(out) == tasks.count()


def test_interrupted_run_ends_like_an_uninterrupted_one(spark, tables, scratch):
    concepts, worklist = tables.concepts(), tables.worklist()
    whole, parts = os.path.join(scratch, "whole"), os.path.join(scratch, "parts")
    review_conditions(concepts, worklist, ["a", "b"], varied_factory(), whole)
    built_in, commits = built_in_reviewer(["a", "b"], varied_factory()), []

    def stops_at_third_commit(conditions, candidates):
        commits.append(1)
        if len(commits) == 3:
            raise InterruptedError("stopped")
        return built_in(conditions, candidates)

    with pytest.raises(InterruptedError):
        review_conditions(concepts, worklist, None, None, parts, sets_per_commit=2, reviewer=stops_at_third_commit)
    assert 0 < load_results(spark, parts).count() < load_results(spark, whole).count()
    calls = spark.sparkContext.accumulator(0)
    final = review_conditions(concepts, worklist, ["a", "b"], varied_factory(calls), parts, sets_per_commit=2)
    assert diff_rows(rows(final), rows(load_results(spark, whole))) == []
    again = spark.sparkContext.accumulator(0)
    review_conditions(concepts, worklist, ["a", "b"], varied_factory(again), parts)
    assert again.value == 0 and calls.value > 0


def test_candidate_file_missing_columns_is_refused(spark, scratch):
    table = pq.read_table(f"{data_dir('sf0.001')}/concept_candidates.parquet").drop_columns(["synonyms", "type"])
    pq.write_table(table, os.path.join(scratch, "concept_candidates.parquet"))
    with pytest.raises(ValueError, match="synonyms, type"):
        TableFolder(spark, scratch).concepts()


def test_unknown_model_is_refused(tables):
    with pytest.raises(ValueError, match="grader_nobody"):
        select_models(tables.models(), "grader_nobody")
    assert [r.model_name for r in select_models(tables.models(), "grader_delta").collect()] == ["grader_delta"]
