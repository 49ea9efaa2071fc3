"""Completing stored reviews, the journal of calls, call limits, and text ids."""

import os
import sys
import time

import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termjury import jobs
from termjury.operators import evaluate
from termjury.operators.journal import read_journal
from termjury.plans.review import complete_stored_reviews, review_conditions
from termjury.sources.results import commit_results, load_results
from termjury.sources.tables import TableFolder
from tests.clients import GOOD, VariedClient
from tests.compare import diff_rows
from tests.conftest import data_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Stopped(BaseException):
    """Ends a task as a kill would: no retry loop catches it."""


class StoppingClient(VariedClient):
    """Counts its calls in a file each, and stops for good at one prompt while a flag file is missing."""

    def __init__(self, folder, stop_at=None):
        super().__init__()
        self.folder, self.stop_at = folder, stop_at

    def invoke_attempt(self, prompt, attempt):
        if self.stop_at and self.stop_at in prompt and not os.path.exists(f"{self.folder}/go-on"):
            raise Stopped
        with open(f"{self.folder}/{time.time_ns()}-{os.getpid()}-{id(prompt)}-{attempt}", "x"):
            pass
        return super().invoke_attempt(prompt, attempt)


def calls(folder):
    return len([f for f in os.listdir(folder) if f != "go-on"])


def rows(df):
    return [tuple(r) for r in df.collect()]


def odd(spark, scale="odd"):
    """Some small sets with their listings, and the default models."""
    t = TableFolder(spark, data_dir(scale))
    listed = t.worklist().select("concept_set_id").distinct()
    sizes = t.concepts().join(listed, "concept_set_id").groupBy("concept_set_id").count().where("count < 60")
    small = F.col("concept_set_id").isin([r[0] for r in sizes.orderBy(F.desc("count"), "concept_set_id").limit(6).collect()])
    return t.concepts().where(small), t.worklist().where(small), jobs.default_model_names(t)


@pytest.mark.parametrize("catalog", [False, True])
def test_completing_calls_open_tasks_only(spark, scratch, catalog):
    concepts, worklist, models = odd(spark)
    whole = review_conditions(concepts, worklist, models, lambda m: VariedClient(), os.path.join(scratch, "whole"))
    target = f"termjury_completed_{time.time_ns()}" if catalog else os.path.join(scratch, "part")
    # Lost: one model's rows, and every third concept's.
    kept = whole.where((F.col("llm_model") != models[0]) & (F.col("concept_id") % 3 != 0))
    commit_results(kept, target)
    before = rows(load_results(spark, target))
    sets = {r[1] for r in before}
    counted = os.path.join(scratch, "calls")
    os.makedirs(counted)
    out = complete_stored_reviews(concepts, worklist, models, lambda m: StoppingClient(counted), target, sets_per_commit=2)
    of_sets = whole.where(F.col("concept_set_id").isin(sets))
    key = ["concept_set_id", "concept_id", "concept_name", "llm_model"]
    succeeded = {tuple(r) for r in kept.where("parse_success").select(*key).collect()}
    expected = [r for r in of_sets.collect() if tuple(r[c] for c in key) not in succeeded]
    assert diff_rows(rows(out), before + [tuple(r) for r in expected]) == []
    made, stored = calls(counted), out.count()
    done = {tuple(r) for r in out.where("parse_success").select(*key).collect()}
    failed = sum(tuple(r[c] for c in key) not in done for r in expected)
    assert made >= len(expected) > failed > 0
    again = complete_stored_reviews(concepts, worklist, models, lambda m: StoppingClient(counted), target)
    assert again.count() == stored + failed and calls(counted) == made + 5 * failed


def test_restarted_run_repeats_no_answered_call(spark, scratch):
    concepts, worklist, models = odd(spark)
    log, counted, target = (os.path.join(scratch, name) for name in ("log", "calls", "results"))
    os.makedirs(counted)
    plain = review_conditions(concepts, worklist, models, lambda m: VariedClient(), os.path.join(scratch, "plain"))
    last = plain.orderBy(F.desc("raw_llm_input")).first().raw_llm_input
    options = {"call_log": log, "sets_per_commit": 5}
    with pytest.raises(Exception, match="Stopped"):
        review_conditions(concepts, worklist, models, lambda m: StoppingClient(counted, last), target, **options)
    assert calls(counted) > 0
    open(f"{counted}/go-on", "w").close()
    out = review_conditions(concepts, worklist, models, lambda m: StoppingClient(counted, last), target, **options)
    assert diff_rows(rows(out), rows(plain)) == []
    columns = T.StructType([out.schema[c] for c in ("concept_set_id", "concept_id", "llm_model", "raw_llm_input")])
    logged = read_journal(spark, log, columns)
    assert logged.count() == calls(counted)
    assert logged.select("task", "copy", "attempt").distinct().count() == logged.count()


def test_repeated_spark_task_takes_its_logged_answers(scratch):
    """Runs one partition as a Spark task does: killed half-way, then begun again."""
    counted = os.path.join(scratch, "calls")
    os.makedirs(counted)
    prompts = [f"prompt {'x' * (i % 5)}" for i in range(40)]  # many are equal
    batch = pd.DataFrame({"llm_model": "m", "__prompt": prompts, "__task": prompts, "__logged": None})

    def run(stop_at):
        client = StoppingClient(counted, stop_at)
        work = lambda call, prompt: evaluate.review_task(call, prompt)
        names = evaluate._REVIEW_FIELDS.fieldNames()
        return pd.concat(evaluate._run_partition(iter([batch]), lambda m: client, ["llm_model"], work, names, 3, f"file://{scratch}/log"))

    with pytest.raises(Stopped):
        run("xxxx")
    assert calls(counted) > 0
    open(f"{counted}/go-on", "w").close()
    out = run("xxxx")
    assert len(out) == 40 and calls(counted) == out["calls"].sum()


class SlowClient:
    """Takes a while for each call, as remote models do."""

    def invoke(self, prompt):
        time.sleep(0.02)
        return GOOD


def test_text_ids_are_reviewed_once(spark, scratch):
    concepts, worklist, models = odd(spark)
    text_id = F.concat(F.lit(" 0"), F.col("concept_set_id").cast("string"))
    concepts, worklist = (t.withColumn("concept_set_id", text_id) for t in (concepts, worklist))
    counted = os.path.join(scratch, "calls")
    os.makedirs(counted)
    run = lambda: review_conditions(concepts, worklist, models, lambda m: StoppingClient(counted), os.path.join(scratch, "r"))
    out = run()
    ids = {r[0] for r in out.select("concept_set_id").distinct().collect()}
    assert ids and all(i.startswith(" 0") for i in ids)
    made = calls(counted)
    assert run().count() == out.count() and calls(counted) == made > 0
