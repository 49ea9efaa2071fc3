"""Streaming jobs end equal to their batch forms, also across restarts."""

import os

import pyarrow.parquet as pq

from termjury import jobs
from termjury.streaming.concepts import prepare_concepts_stream
from termjury.streaming.progress import review_progress_stream
from termjury.streaming.replies import parse_replies_stream
from tests.compare import diff_rows
from tests.conftest import data_dir

TABLES = ("concept_candidates", "condition_worklist", "grader_models", "model_replies", "review_results")


def split_copy(src: str, dst: str, streamed: str, parts: int, upto: int):
    """Copy the tables; the streamed table becomes a folder of its first `upto` of `parts` slices."""
    for name in TABLES:
        table = pq.read_table(f"{src}/{name}.parquet")
        if name != streamed:
            pq.write_table(table, f"{dst}/{name}.parquet")
            continue
        os.makedirs(f"{dst}/{name}.parquet", exist_ok=True)
        # Reverse the rows so that arrival order differs from the stored order.
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
        step = -(-table.num_rows // parts)
        for i in range(upto):
            pq.write_table(table.slice(i * step, step), f"{dst}/{name}.parquet/part-{i:03d}.parquet")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_parse_replies_stream_restarts(spark, scratch):
    src, dst = data_dir("odd"), os.path.join(scratch, "tables")
    os.makedirs(dst)
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    split_copy(src, dst, "model_replies", 4, 2)
    parse_replies_stream(spark, dst, sink, ck)
    split_copy(src, dst, "model_replies", 4, 4)
    got = parse_replies_stream(spark, dst, sink, ck)
    assert diff_rows(rows(got), rows(jobs.parse_verdicts(spark, src))) == []


def test_prepare_concepts_stream_restarts(spark, scratch):
    src, dst = data_dir("odd"), os.path.join(scratch, "tables")
    os.makedirs(dst)
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    split_copy(src, dst, "concept_candidates", 3, 1)
    prepare_concepts_stream(spark, dst, sink, ck)
    split_copy(src, dst, "concept_candidates", 3, 3)
    got = prepare_concepts_stream(spark, dst, sink, ck)
    assert diff_rows(rows(got), rows(jobs.prepare_all_sets(spark, src))) == []


def test_review_progress_stream_restarts(spark, scratch):
    src, dst = data_dir("odd"), os.path.join(scratch, "tables")
    os.makedirs(dst)
    counts, ck = os.path.join(scratch, "counts"), os.path.join(scratch, "ck")
    split_copy(src, dst, "review_results", 3, 2)
    review_progress_stream(spark, dst, counts, ck)
    split_copy(src, dst, "review_results", 3, 3)
    got = review_progress_stream(spark, dst, counts, ck)
    assert diff_rows(rows(got), rows(jobs.review_progress(spark, src))) == []


def test_long_running_stream_starts_and_stops(spark, scratch):
    from termjury.streaming.replies import start_parse_replies_stream

    src = data_dir("odd")
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    query = start_parse_replies_stream(spark, src, sink, ck, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.parquet(sink)
    assert diff_rows(rows(got.select(*jobs.parse_verdicts(spark, src).columns)), rows(jobs.parse_verdicts(spark, src))) == []


def test_long_running_prepare_and_progress_streams(spark, scratch):
    from termjury.streaming.concepts import start_prepare_concepts_stream
    from termjury.streaming.progress import progress_report, start_review_progress_stream

    src = data_dir("odd")
    terms, counts = os.path.join(scratch, "terms"), os.path.join(scratch, "counts")
    queries = [
        start_prepare_concepts_stream(spark, src, terms, os.path.join(scratch, "ck1"), every="1 second"),
        start_review_progress_stream(spark, src, counts, os.path.join(scratch, "ck2"), every="1 second"),
    ]
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    prepared = jobs.prepare_all_sets(spark, src)
    assert diff_rows(rows(spark.read.parquet(terms).select(*prepared.columns)), rows(prepared)) == []
    assert diff_rows(rows(progress_report(spark, src, counts)), rows(jobs.review_progress(spark, src))) == []


def test_streams_work_beside_the_reviews_own_results(spark, scratch):
    """A review stores its results by set beside the tables; every stream still equals its batch form."""
    from tests.clients import VariedClient

    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    split_copy(data_dir("odd"), folder, "none", 1, 0)
    path = f"{folder}/condition_worklist.parquet"
    pq.write_table(pq.read_table(path).sort_by("position").slice(0, 3), path)
    counts, ck = os.path.join(scratch, "counts"), os.path.join(scratch, "ck")
    for _ in range(2):
        progress = review_progress_stream(spark, folder, counts, ck)
        assert diff_rows(rows(progress), rows(jobs.review_progress(spark, folder))) == []
        jobs.review_worklist(spark, folder, lambda model: VariedClient())
    assert diff_rows(rows(parse_replies_stream(spark, folder)), rows(jobs.parse_verdicts(spark, folder))) == []
    assert diff_rows(rows(prepare_concepts_stream(spark, folder)), rows(jobs.prepare_all_sets(spark, folder))) == []
