"""The corpus pipeline's stages, one by one and as a whole."""

import random

from pyspark.sql import functions as F

from corpus_pipeline import drop_contaminated, drop_near_duplicates, drop_repeated_passages, run
from termjury.llm.jobs import table
from tests.conftest import data_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id long"


def documents(spark, texts):
    """Made-up documents with one column more than the pipeline needs."""
    rows = [(i, t, "en", None if i % 2 else "web", None if t is None else len(t), -i) for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS)


def words(draw, count):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(count))


def test_repeated_passages_go_from_later_documents(spark):
    draw = random.Random(3)
    first, shared, own, again = (words(draw, 60) for _ in range(4))
    texts = [(1, f"{first}. é{shared}é"), (2, f"{own}! é{shared}"), (3, shared), (4, None), (5, ""), (6, again), (6, again)]
    docs = documents(spark, texts)
    left = drop_repeated_passages(spark, docs, "")
    assert left.dtypes == docs.dtypes
    got = sorted((r.doc_id, r.text, r.n_chars) for r in left.where("doc_id not in (4)").collect())
    assert got == sorted([(1, texts[0][1], len(texts[0][1])), (2, f"{own}!", len(own) + 1), (5, "", 0)] + [(6, again, len(again))] * 2)
    assert left.where("doc_id = 4 and text is null").count() == 1


def test_texts_are_cut_once_and_decoded_once(spark):
    left = drop_repeated_passages(spark, documents(spark, [(1, "one"), (2, "two")]), "")
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 2


def test_near_duplicates_leave_one_document(spark):
    text = words(random.Random(4), 80)
    docs = documents(spark, [(3, text), (2, text.upper()), (2, text), (5, words(random.Random(5), 80)), (7, None), (8, "")])
    left = drop_near_duplicates(spark, docs, "")
    assert left.dtypes == docs.dtypes
    assert sorted(r.doc_id for r in left.collect()) == [2, 5, 7]


def test_documents_with_benchmark_items_go(spark):
    folder = data_dir("sf0.001")
    item = table(spark, folder, "benchmark").where("length(text) > 100").orderBy("item_id").first().text
    draw = random.Random(6)
    texts = [(1, f"{words(draw, 50)} {item} {words(draw, 50)}"), (2, words(draw, 200)), (3, None), (4, ""), (2, words(draw, 20))]
    left = drop_contaminated(spark, documents(spark, texts), folder)
    assert sorted(r.doc_id for r in left.collect()) == [2, 2, 3, 4]


def test_whole_pipeline(spark):
    folder = data_dir("sf0.001")
    mix = run(spark, folder)
    docs = table(spark, folder, "documents")
    assert mix.count() > 0 and mix.join(docs, "doc_id", "left_anti").count() == 0
    assert mix.where(F.length("text") > 0).count() > 0
