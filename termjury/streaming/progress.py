"""Keep per-set, per-model review progress current while results are appended.

Stored result rows stream in and are counted per (set, model) in checkpointed
streaming state, so each arriving row counts exactly once, also across a
restart.  Each micro-batch writes a small table of all counts beside the earlier
ones, so that a report never reads one that is being written; the progress report
joins the latest to the task counts read whole.

The results are those that reviews store into, as soon as there are any, else those
delivered.  Each of the two has its own counts and checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termjury.operators.conditions import load_conditions
from termjury.operators.concepts import prepare_sets
from termjury.operators.models import model_names, select_models
from termjury.operators.reports import progress_from_counts
from termjury.schema import RESULT_SCHEMA
from termjury.session import work_folder
from termjury.sources.results import children, location_exists, rename
from termjury.sources.tables import TableFolder
from termjury.streaming.common import run_available, start_every


BATCH = "batch="


def _of_results(tables: TableFolder, folder: str) -> str:
    """The part of a folder that belongs to the table's present results."""
    return f"{folder}/{tables.results_location().rsplit('/', 1)[-1]}"


def _counts_writer(tables: TableFolder, counts: str):
    stream = tables.stream_location(tables.results_location(), RESULT_SCHEMA)
    counts = _of_results(tables, counts)
    completed = stream.groupBy("concept_set_id", "llm_model").count().withColumnRenamed(
        "count", "completed"
    )

    def add_counts(batch: DataFrame, batch_id: int) -> None:
        making = f"{counts}/_{BATCH}{batch_id:09}-{uuid.uuid4().hex}"
        batch.write.parquet(making)
        if not location_exists(batch.sparkSession, f"{counts}/{BATCH}{batch_id:09}"):
            rename(batch.sparkSession, making, f"{counts}/{BATCH}{batch_id:09}")

    return completed.writeStream.outputMode("complete").foreachBatch(add_counts)


def progress_report(spark: SparkSession, data_dir: str, counts: str) -> DataFrame:
    """The progress table from the latest stored counts and the current tasks."""
    tables = TableFolder(spark, data_dir)
    names = model_names(select_models(tables.models()))
    prepared = prepare_sets(tables.concepts(), load_conditions(tables.worklist()))
    tasks = (
        prepared.groupBy("concept_set_id")
        .agg(F.count("*").alias("tasks"))
        .withColumn("llm_model", F.explode(F.array(*[F.lit(n) for n in names])))
    )
    schema = "concept_set_id bigint, llm_model string, completed long"
    batches = [str(st.getPath()) for st in children(spark, _of_results(tables, counts))]
    stored = spark.read.schema(schema).parquet(max(batches)) if batches else spark.createDataFrame([], schema)
    return progress_from_counts(tasks, stored)


def review_progress_stream(
    spark: SparkSession, data_dir: str, counts: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Count all results available now into ``counts``; return the progress table."""
    base = work_folder(spark, "progress")
    counts = counts or f"{base}/counts"
    checkpoint = checkpoint or f"{base}/checkpoint"
    tables = TableFolder(spark, data_dir)
    run_available(_counts_writer(tables, counts), _of_results(tables, checkpoint))
    return progress_report(spark, data_dir, counts)


def start_review_progress_stream(
    spark: SparkSession, data_dir: str, counts: str, checkpoint: str, every: str = "1 minute"
) -> StreamingQuery:
    """Keep ``counts`` current; read the table any time with ``progress_report``."""
    tables = TableFolder(spark, data_dir)
    return start_every(_counts_writer(tables, counts), _of_results(tables, checkpoint), every)
