"""Preparation, retries and resumable reviews on small made-up tables."""

import os

import pytest
from pyspark.sql import functions as F

from termjury.operators.concepts import prepare_concepts, prepare_sets, validate_concepts
from termjury.operators.evaluate import evaluate_with_retry, review_task
from termjury.operators.tasks import fan_out_models
from termjury.plans.review import review_concept_set, review_conditions
from termjury.schema import MULTI_SET_TYPES, RESULT_COLUMNS
from termjury.sources.results import load_results
from tests.clients import GOOD, PROSE, ScriptClient, plain_factory, script_factory, step_reply

CONCEPTS = "concept_id bigint, concept_name string, synonyms string, ancestors string, type string, concept_set_id bigint"
# Made-up candidate rows covering merges, NULL fallbacks and type filters.
ROWS = [
    (1, "Asthma", "Wheeze", "Lung disease", "resolved_standard", 1),
    (1, "Asthma", "Wheeze", "Lung disease", "resolved_source", 1),
    (1, "Asthma", "Bronchial asthma", "Lung disease", "resolved_source", 1),
    (2, "Cough", None, None, "resolved_standard", 1),
    (3, None, None, "Finding", "resolved_standard", 1),
    (4, 'Say "ah"', "", "Exam", "resolved_source", 1),
    (5, "Rhinitis", None, None, "recommended", 1),
    (6, "Fracture", None, None, "excluded", 1),
    (7, "Gout", None, None, "resolved_standard", 2),
]
WORKLIST = "position bigint, concept_set_id bigint, name string, clinical_prompt string"


@pytest.fixture()
def concepts(spark):
    return spark.createDataFrame(ROWS, CONCEPTS)


def test_prepare_single_set(concepts):
    got = {(r.concept_id, r.text) for r in prepare_concepts(concepts, 1).collect()}
    assert len(prepare_concepts(concepts, 1).collect()) == 6
    assert (2, 'concept_name: "Cough"; concept_synonym: "Cough"; concept_ancestor: "Cough"') in got
    assert (3, 'concept_name: ""; concept_synonym: ""; concept_ancestor: "Finding"') in got
    assert (4, 'concept_name: "Say "ah""; concept_synonym: ""; concept_ancestor: "Exam"') in got


def test_prepare_worklist_default(spark, concepts):
    sets = spark.createDataFrame([(1,)], "concept_set_id bigint")
    assert prepare_sets(concepts, sets, MULTI_SET_TYPES).count() == 5


def test_missing_columns_are_all_named(concepts):
    with pytest.raises(ValueError, match="synonyms, ancestors"):
        validate_concepts(concepts.drop("synonyms", "ancestors"))


def test_no_models_fails_before_work(concepts):
    with pytest.raises(ValueError):
        fan_out_models(concepts, [])


RETRY_CASES = [
    (["good"], 1, True, "", False, GOOD),
    (["raise x", "good"], 2, True, "x", False, GOOD),
    (["prose", "good"], 2, True, "", True, GOOD),
    (["raise x", "prose", "raise y", "prose", "good"], 5, True, "y", True, GOOD),
    (["raise x"] * 5, 5, False, "x", False, ""),
    (["prose"] * 5 + ["good"], 5, False, "", True, PROSE),
    (["prose"] + ["raise x"] * 4, 5, False, "x", True, PROSE),
]


@pytest.mark.parametrize("script,calls,ok,call_error,parse_failed,raw", RETRY_CASES)
def test_retry_rule(script, calls, ok, call_error, parse_failed, raw):
    seen = []

    def call(prompt, attempt):
        seen.append(attempt)
        return step_reply(script[attempt - 1])

    out = review_task(call, "p")
    assert seen == list(range(1, calls + 1))
    assert out[-1] == calls and out[8] is ok
    assert out[6] == call_error and (out[7] != "") is parse_failed and out[4] == raw


def test_retry_rule_on_executors(spark):
    scripts = {f"case{i}": c[0] for i, c in enumerate(RETRY_CASES)}
    tasks = spark.createDataFrame(
        [(i, "m", f"RUBRIC\n\ncase{i}") for i in range(len(RETRY_CASES))],
        "concept_id bigint, llm_model string, prompt string",
    )
    calls = spark.sparkContext.accumulator(0)
    out = evaluate_with_retry(tasks, script_factory(scripts, calls), partitions=3).collect()
    by_id = {r.concept_id: r for r in out}
    for i, (_, n, ok, err, _, raw) in enumerate(RETRY_CASES):
        assert (by_id[i].calls, by_id[i].parse_success, by_id[i].processing_error, by_id[i].raw_llm_output) == (n, ok, err, raw)
    assert calls.value == sum(c[1] for c in RETRY_CASES)


def _worklist(spark, rows):
    return spark.createDataFrame(rows, WORKLIST)


def test_resume_skips_done_sets_and_rerun_makes_no_calls(spark, concepts, scratch):
    target = os.path.join(scratch, "results")
    worklist = _worklist(spark, [(0, 1, "Asthma", "c1"), (1, 2, None, None), (2, 1, "Again", "c2")])
    calls = spark.sparkContext.accumulator(0)
    first = review_conditions(concepts, worklist, ["m1", "m2"], plain_factory(calls), target, sets_per_commit=1)
    assert first.columns == list(RESULT_COLUMNS)
    rows = first.collect()
    assert len(rows) == (5 + 1) * 2
    assert {r.condition for r in rows if r.concept_set_id == 1} == {"Asthma"}
    assert {r.condition for r in rows if r.concept_set_id == 2} == {"Unknown"}
    made = calls.value
    assert made == 12
    again = review_conditions(concepts, worklist, ["m1", "m2", "m3"], plain_factory(calls), target)
    assert calls.value == made and again.count() == 12


def test_set_without_concepts_stays_pending(spark, concepts, scratch):
    target = os.path.join(scratch, "results")
    worklist = _worklist(spark, [(0, 99, "Nothing", None)])
    out = review_conditions(concepts, worklist, ["m"], plain_factory(), target)
    assert out.count() == 0
    assert load_results(spark, target).count() == 0


def test_stored_failed_set_is_done(spark, concepts, scratch):
    target = os.path.join(scratch, "results")
    worklist = _worklist(spark, [(0, 1, "Asthma", "")])
    review_conditions(concepts, worklist, ["m"], lambda m: ScriptClient({}, None, "raise down"), target)
    stored = load_results(spark, target)
    assert stored.where(F.col("parse_success")).count() == 0 and stored.count() == 5
    calls = spark.sparkContext.accumulator(0)
    review_conditions(concepts, worklist, ["m"], plain_factory(calls), target)
    assert calls.value == 0


def test_unreadable_table_raises_and_is_left_alone(spark, concepts, scratch):
    target = os.path.join(scratch, "results")
    os.makedirs(target)
    with open(os.path.join(target, "part-0.parquet"), "w") as fh:
        fh.write("not parquet")  # deliberately corrupted file, made up for the test
    worklist = _worklist(spark, [(0, 1, "Asthma", "")])
    with pytest.raises(Exception):
        review_conditions(concepts, worklist, ["m"], plain_factory(), target)
    assert os.listdir(target) == ["part-0.parquet"]


def test_single_set_review_replaces_table(spark, concepts, scratch):
    target = os.path.join(scratch, "one-set")
    worklist = _worklist(spark, [(0, 1, "Asthma", "c1")])
    out = review_concept_set(concepts, worklist, ["m1", "m2"], plain_factory(), target, 1)
    assert out.count() == 12 and "condition" not in out.columns
    empty = review_concept_set(concepts, worklist, ["m1"], plain_factory(), os.path.join(scratch, "none"), 99)
    assert empty.count() == 0 and not os.path.exists(os.path.join(scratch, "none"))


@pytest.mark.parametrize("k", [1, 3, 10, None])
def test_commit_numbers_follow_worklist_order(spark, scratch, k):
    from termjury.plans.review import number_commits

    positions = [p * 7 + (p % 3) for p in range(200)]
    pending = spark.createDataFrame([(p, 1000 + i) for i, p in enumerate(reversed(positions))], WORKLIST.rsplit(",", 2)[0])
    numbered, commits = number_commits(pending.repartition(5), k, os.path.join(scratch, "pending"))
    got = sorted((r.position, r.commit) for r in numbered.collect())
    assert got == [(p, i // k if k else 0) for i, p in enumerate(sorted(positions))]
    assert commits == (-(-200 // k) if k else 1)


def test_review_into_catalog_table(spark, concepts):
    name = "termjury_review_catalog"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    worklist = _worklist(spark, [(0, 1, "Asthma", "c1"), (1, 2, "Gout", "")])
    calls = spark.sparkContext.accumulator(0)
    out = review_conditions(concepts, worklist, ["m"], plain_factory(calls), name, sets_per_commit=1)
    assert out.columns == list(RESULT_COLUMNS) and out.count() == 6 and calls.value == 6
    again = review_conditions(concepts, worklist, ["m"], plain_factory(calls), name)
    assert again.count() == 6 and calls.value == 6
    spark.sql(f"DROP TABLE {name}")
