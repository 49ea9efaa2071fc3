"""Refreshing stored reviews after changes of candidates and clinical prompts."""

import os

import pytest
from pyspark.sql import functions as F

from termjury.plans.refresh import refresh_stored_reviews
from termjury.plans.review import review_conditions
from termjury.sources import results as store
from tests.clients import VariedClient
from tests.compare import diff_rows
from tests.test_resuming import StoppingClient, calls, odd, rows


def changed(concepts, worklist, sets):
    """Some texts change, some candidates go, some ids are new; one set has a new prompt, one is no longer listed."""
    kept = concepts.where(F.coalesce(F.col("concept_id") % 5, F.lit(0)) != 1)
    other = F.when(F.col("concept_id") % 5 == 2, F.lit("another synonym")).otherwise(F.col("synonyms"))
    kept = kept.withColumn("synonyms", other).withColumn(
        "concept_id", F.when(F.col("concept_id") % 5 == 3, -F.col("concept_id")).otherwise(F.col("concept_id"))
    )
    prompt = F.when(F.col("concept_set_id") == sets[0], F.lit("A new prompt.")).otherwise(F.col("clinical_prompt"))
    return kept, worklist.withColumn("clinical_prompt", prompt).where(F.col("concept_set_id") != sets[1])


def test_refresh_after_a_stop(spark, scratch, monkeypatch):
    concepts, worklist, models = odd(spark, "sf0.001")
    target, archive, counted = (os.path.join(scratch, name) for name in ("results", "archive", "calls"))
    os.makedirs(counted)
    old = rows(review_conditions(concepts, worklist, models, lambda m: VariedClient(), target))
    sets = sorted({r[1] for r in old})
    concepts, worklist = changed(concepts, worklist, sets)
    fresh = rows(review_conditions(concepts, worklist, models, lambda m: VariedClient(), os.path.join(scratch, "fresh")))
    unlisted = [r for r in old if r[1] == sets[1]]
    outdated = [r for r in old if r[1] != sets[1] and r not in fresh]
    assert outdated and unlisted and set(fresh) & set(old)

    last = max((r for r in fresh if r not in old), key=lambda r: str(r[10]))[10]
    run = lambda: refresh_stored_reviews(
        concepts, worklist, models, lambda m: StoppingClient(counted, last), target, archive, sets_per_commit=1
    )
    with pytest.raises(Exception, match="Stopped"):
        run()
    assert not set(old) - set(rows(store.load_results(spark, target)))
    open(f"{counted}/go-on", "w").close()

    # Stopped again, after the table gave up its outdated rows and before the archive shows them.
    with monkeypatch.context() as patch:
        patch.setattr(store, "finish_moves", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    made = calls(counted)
    out = rows(run())
    assert diff_rows(out, fresh + unlisted) == []
    assert diff_rows(rows(store.load_results(spark, archive)), outdated) == []
    assert diff_rows(rows(run()), out) == [] and calls(counted) == made
    assert store.load_results(spark, archive).count() == len(outdated)
