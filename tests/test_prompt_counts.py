"""Counting prompts without moving their text."""

import re

from termjury.operators.reports import distinct_prompts


def test_distinct_prompts_are_counted_by_digest(spark):
    # Made-up tasks; a NULL prompt counts as one of its own.
    tasks = spark.createDataFrame(
        [("m", "p"), ("m", "p"), ("m", "q"), ("m", ""), ("n", None), ("n", None)], "llm_model string, prompt string"
    )
    counted = distinct_prompts(tasks)
    assert sorted(tuple(r) for r in counted.collect()) == [("m", 4, 3), ("n", 2, 1)]
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[llm_model#\d+, prompt#", plan)
