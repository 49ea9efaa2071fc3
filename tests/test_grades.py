"""Grades of several models together, against a plain reading of the stored rows."""

import re

from pyspark.sql import functions as F

from termjury import jobs
from termjury.operators.grades import grade
from termjury.plans.second_opinion import compare_rubrics, settle_disputed_grades
from termjury.sources.tables import TableFolder
from tests.clients import VariedClient
from tests.conftest import data_dir


def plain_grade(row):
    found = re.fullmatch(r"[\s*]*([1-5])[\s*]*", row.relevance_score)
    return int(found[1]) if row.parse_success and found else None


def test_scores_that_are_grades(spark):
    texts = ["4", " **5** ", "* 3 *", "\x1c2", "0", "6", "4.0", "44", "", None, "4 5", "\n1\n", "٣"]
    table = spark.createDataFrame([(t,) for t in texts], "score string")
    assert [r[0] for r in table.select(grade("score")).collect()] == [4, 5, 3, 2, None, None, None, None, None, None, None, 1, None]


def test_disputed_prompts_are_settled(spark):
    results = jobs.load_results(spark, data_dir("sf0.01"))
    prompts = {}
    for row in results.collect():
        prompts.setdefault((row.concept_set_id, row.raw_llm_input), []).append((plain_grade(row), row))
    expected = {}
    for key, rows in prompts.items():
        grades = {g for g, _ in rows if g}
        if grades & {4, 5} and grades & {1, 2, 3}:
            reasons = sorted({f"{g}: {r.reasoning}" for g, r in rows if g})
            expected[key] = (sorted({r.concept_id for _, r in rows}), key[1] + "\n\n" + "\n".join(reasons))
    calls = spark.sparkContext.accumulator(0)
    out = settle_disputed_grades(results, lambda model: VariedClient(calls), "arbiter").collect()
    assert {(r.concept_set_id, r.raw_llm_input): (r.concept_ids, r.arbiter_prompt) for r in out} == expected
    assert len(out) == len(expected) > 0 and len(out) <= calls.value <= 5 * len(out)
    for r in out:  # this client always gives a 5, or nothing
        failed = len(r.arbiter_prompt) % 4 == 3
        assert (r.grade, r.decision, r.reasoning == "") == ((None, "undecided", True) if failed else (5, "include", False))


def test_rubrics_that_change_nothing_or_something(spark):
    tables = TableFolder(spark, data_dir("sf0.001"))
    args = tables.concepts(), tables.worklist(), ["m"], lambda model: VariedClient()
    assert compare_rubrics(*args, "same", "same").count() == 0
    changed = compare_rubrics(*args, "four", "seven")  # one character more: other replies of this client
    assert changed.count() > 0 and changed.where(F.col("score_now") == F.col("score_proposed")).count() == 0


def test_comparing_rubrics_moves_each_prompt_once(spark, monkeypatch):
    from termjury.plans import second_opinion

    tables, given, stage = TableFolder(spark, data_dir("sf0.001")), [], second_opinion.call_stage
    monkeypatch.setattr(second_opinion, "call_stage", lambda tasks, *rest: given.append(tasks) or stage(tasks, *rest))
    compare_rubrics(tables.concepts(), tables.worklist(), ["m"], lambda model: VariedClient(), "four", "seven")
    assert dict(given[0].dtypes)["prompt"] == "string"
