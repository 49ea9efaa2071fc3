"""Whole-worklist runs: the ready-made job, and the stream across a restart."""

import os
import shutil
import threading

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termjury import jobs
from termjury.operators.concepts import prepare_sets
from termjury.operators.evaluate import evaluate_with_retry
from termjury.operators.tasks import fan_out_models
from termjury.plans.review import built_in_reviewer, review_conditions
from termjury.sources import results
from termjury.sources.results import load_results
from termjury.sources.tables import TableFolder
from termjury.streaming.worklist import review_worklist_stream
from tests.clients import VariedClient
from tests.compare import diff_rows
from tests.conftest import data_dir
from tests.test_streaming import split_copy


def factory(model):
    return VariedClient()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_review_worklist_job_reviews_every_set_once(spark, scratch):
    folder = data_dir("odd")
    target = os.path.join(scratch, "results")
    out = jobs.review_worklist(spark, folder, factory, target=target, sets_per_commit=5)
    tables = TableFolder(spark, folder)
    prepared = prepare_sets(tables.concepts(), tables.worklist()).count()
    assert out.count() == prepared * len(jobs.default_model_names(tables))
    assert jobs.review_worklist(spark, folder, factory, target=target).count() == out.count()


def test_worklist_stream_restart_equals_batch_run(spark, scratch):
    src, dst = data_dir("odd"), os.path.join(scratch, "tables")
    os.makedirs(dst)
    # Keep the worklist's stored order, so entries arrive by position.
    table = pq.read_table(f"{src}/condition_worklist.parquet").sort_by("position")
    split_copy(src, dst, "condition_worklist", 1, 0)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{dst}/condition_worklist.parquet/part-000.parquet")
    tables = TableFolder(spark, dst)
    names = jobs.default_model_names(tables)
    stream_target, batch_target = os.path.join(scratch, "stream"), os.path.join(scratch, "batch")
    checkpoint = os.path.join(scratch, "ck")
    review_worklist_stream(spark, dst, tables.concepts(), names, factory, stream_target, checkpoint)
    pq.write_table(table.slice(half), f"{dst}/condition_worklist.parquet/part-001.parquet")
    got = review_worklist_stream(spark, dst, tables.concepts(), names, factory, stream_target, checkpoint)
    whole = TableFolder(spark, src)
    want = review_conditions(whole.concepts(), whole.worklist(), names, factory, batch_target)
    assert diff_rows(rows(got), rows(want)) == []
    assert diff_rows(rows(load_results(spark, stream_target)), rows(want)) == []


def copied(source, scratch):
    """A writable copy of a folder of tables."""
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    for name in ("concept_candidates", "condition_worklist", "grader_models", "review_results"):
        shutil.copyfile(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def test_review_worklist_into_the_folders_own_results(spark, scratch):
    folder = copied(data_dir("sf0.001"), scratch)
    delivered = jobs.load_results(spark, folder).count()
    calls = spark.sparkContext.accumulator(0)

    def counting(model):
        class Client(VariedClient):
            def invoke(self, prompt):
                calls.add(1)
                return super().invoke(prompt)

        return Client()

    with pytest.raises(ValueError, match="orc"):
        jobs.review_worklist(spark, folder, counting, target=os.path.join(scratch, "orc"), fmt="orc")
    with pytest.raises(ValueError, match="single file"):
        jobs.review_worklist(spark, folder, counting, target=f"{folder}/review_results.parquet")
    assert calls.value == 0
    out = jobs.review_worklist(spark, folder, factory)
    assert out.count() > delivered and jobs.load_results(spark, folder).count() == out.count()
    jobs.review_worklist(spark, folder, counting)
    assert calls.value == 0


def test_callers_reviewer_is_used_for_every_commit(spark, scratch):
    tables = TableFolder(spark, data_dir("odd"))
    given = []

    def first_terms(conditions, concepts):
        """Grades each set's smallest concept id with a fixed verdict, made up for this test."""
        given.append(conditions.count())
        terms = concepts.groupBy("concept_set_id").agg(F.min("concept_id").alias("concept_id"))
        verdict = {"relevance_score": "4", "reasoning": "r", "llm_model": "mine"}
        texts = ["concept_name", "llm_model", "relevance_score", "reasoning", "commentary", "looked_up_ancestor",
                 "raw_llm_output", "raw_llm_input", "processing_error", "parse_error"]
        return terms.join(conditions, "concept_set_id").select(
            "concept_set_id", "concept_id", *[F.lit(verdict.get(c, "")).alias(c) for c in texts], F.lit(True).alias("parse_success")
        )

    out = review_conditions(tables.concepts(), tables.worklist(), None, None, os.path.join(scratch, "r"), sets_per_commit=3, reviewer=first_terms)
    lowest = tables.concepts().groupBy("concept_set_id").agg(F.min("concept_id"))
    listed = {r[0] for r in tables.worklist().select("concept_set_id").collect()}
    assert len(given) > 1
    assert sorted((r.concept_set_id, r.concept_id, r.llm_model, r.relevance_score) for r in out.collect()) == sorted(
        (s, c, "mine", "4") for s, c in lowest.collect() if s in listed
    )


def test_model_lists_of_any_length(spark, scratch):
    tables = TableFolder(spark, data_dir("odd"))
    terms = prepare_sets(tables.concepts(), tables.worklist()).limit(2)
    assert fan_out_models(terms, [f"m{n}" for n in range(1001)]).count() == 2002
    folder = copied(data_dir("odd"), scratch)
    models = pq.read_table(f"{folder}/grader_models.parquet")
    none = models.set_column(models.schema.get_field_index("is_default"), "is_default", [[False] * models.num_rows])
    pq.write_table(none, f"{folder}/grader_models.parquet")
    assert jobs.model_coverage(spark, folder).count() > 0
    assert jobs.review_progress(spark, folder).where("tasks > 0").count() == 0


def test_partitions_follow_the_number_of_tasks(spark):
    few, many = (evaluate_with_retry(spark.range(n).selectExpr("'m' as llm_model", "string(id) as prompt"), factory) for n in (10, 100_000))
    assert many.rdd.getNumPartitions() >= 20 > few.rdd.getNumPartitions()


def test_a_commit_takes_few_jobs_and_files(spark, scratch):
    tables = TableFolder(spark, data_dir("odd"))
    names, context = jobs.default_model_names(tables), spark.sparkContext

    def run(size):
        group, target = f"commits of {size}", os.path.join(scratch, str(size))
        context.setJobGroup(group, group)
        review_conditions(tables.concepts(), tables.worklist(), names, factory, target, sets_per_commit=size)
        context.setLocalProperty("spark.jobGroup.id", None)
        files = [f for _, _, found in os.walk(target) for f in found if f.endswith(".parquet")]
        sets = [name for name in os.listdir(target) if name.startswith("concept_set_id=")]
        return len(context.statusTracker().getJobIdsForGroup(group)), len(files), len(sets)

    (many, _, sets), (few, files, _) = run(1), run(1000)
    assert many - few <= 3 * sets
    assert files <= sets + context.defaultParallelism


def five_sets(spark):
    """Candidates and worklist of five sets, made up for the tests."""
    terms = [(s, 10 * s + i, f"term {s}{'x' * i}", None, None, "resolved_standard") for s in range(5) for i in range(4)]
    concepts = spark.createDataFrame(
        terms, "concept_set_id long, concept_id long, concept_name string, synonyms string, ancestors string, type string"
    )
    listed = [(s, s, f"condition {s}", "prompt") for s in range(5)]
    return concepts, spark.createDataFrame(listed, "position long, concept_set_id long, name string, clinical_prompt string")


def test_commits_look_up_once_how_the_table_is_divided(spark, scratch, monkeypatch):
    concepts, worklist = five_sets(spark)
    found = []
    look_up = results.stored_by_commit
    monkeypatch.setattr(results, "stored_by_commit", lambda *given: found.append(given) or look_up(*given))
    looked_up = []
    for size in (1, 1000):
        found.clear()
        review_conditions(concepts, worklist, ["m"], factory, os.path.join(scratch, str(size)), sets_per_commit=size)
        looked_up.append(len(found))
    assert looked_up[0] == looked_up[1]


def test_commit_stopped_while_published_is_not_called_again(spark, scratch, monkeypatch):
    (concepts, worklist), target = five_sets(spark), os.path.join(scratch, "results")
    calls = spark.sparkContext.accumulator(0)

    def review(where):
        return review_conditions(concepts, worklist, ["m"], lambda model: VariedClient(calls), where, sets_per_commit=1000)

    want = rows(review(os.path.join(scratch, "whole")))
    made = calls.value

    def stop(*given):
        raise InterruptedError("stopped")

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(results, "_publish_sets", stop)
        review(target)
    assert calls.value == 2 * made and load_results(spark, target).count() == 0
    assert diff_rows(rows(review(target)), want) == [] and calls.value == 2 * made


def test_small_commits_are_computed_at_the_same_time(spark, scratch, monkeypatch):
    concepts, worklist = five_sets(spark)
    own, write = built_in_reviewer(["m"], factory), results._stage_sets
    for name, reviewer in (("models", None), ("reviewer", own)):
        all_five = threading.Barrier(5)

        def wait_for_others(*given):
            all_five.wait(timeout=60)
            return write(*given)

        monkeypatch.setattr(results, "_stage_sets", wait_for_others)
        target = os.path.join(scratch, name)
        out = review_conditions(concepts, worklist, ["m"], factory, target, sets_per_commit=1, reviewer=reviewer)
        assert out.count() == 20


def test_failed_commit_loses_only_its_own_rows(spark, scratch, monkeypatch):
    (concepts, worklist), target = five_sets(spark), os.path.join(scratch, "results")
    calls = spark.sparkContext.accumulator(0)

    def review(where):
        return review_conditions(concepts, worklist, ["m"], lambda model: VariedClient(calls), where, sets_per_commit=1)

    want = rows(review(os.path.join(scratch, "whole")))
    made, write = calls.value, results._stage_sets

    def fail_at_second_set(new, location):
        if new.select("concept_set_id").first()[0] == 1:
            raise InterruptedError("stopped")
        return write(new, location)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(results, "_stage_sets", fail_at_second_set)
        review(target)
    assert {r.concept_set_id for r in load_results(spark, target).collect()} == {0}
    before = calls.value
    assert diff_rows(rows(review(target)), want) == []
    assert 0 < calls.value - before < made / 2
