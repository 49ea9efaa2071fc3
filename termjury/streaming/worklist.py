"""Review conditions as they are added to the worklist.

Worklist entries stream in; each micro-batch takes its entries in position
order, keeps the first entry of each set, skips sets that already have rows
in the results table, and reviews and commits the rest in commits of whole
sets, exactly as a worklist run does.  The
results table is the record of what is done, so re-running a micro-batch
after a failure, or restarting from the checkpoint, never calls a committed
set again.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termjury.functions.rubric import DEFAULT_RUBRIC
from termjury.operators.evaluate import ClientFactory
from termjury.operators.models import model_names
from termjury.plans.review import review_conditions
from termjury.schema import MULTI_SET_TYPES, WORKLIST_SCHEMA
from termjury.sources.results import load_results
from termjury.sources.tables import WORKLIST, TableFolder
from termjury.streaming.common import run_available, start_every


def _worklist_writer(
    spark, data_dir, concepts, models, client_factory, target, rubric, types, fmt, sets_per_commit
):
    names = model_names(models)
    entries = TableFolder(spark, data_dir).stream(WORKLIST, WORKLIST_SCHEMA)

    def review_entries(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch of entries is a worklist of its own: first entry per
        # set by position, stored sets skipped, commits of whole sets.
        review_conditions(
            concepts, batch, names, client_factory, target, rubric=rubric, types=types,
            sets_per_commit=sets_per_commit, fmt=fmt,
        )

    return entries.writeStream.foreachBatch(review_entries)


def review_worklist_stream(
    spark: SparkSession,
    data_dir: str,
    concepts: DataFrame,
    models: Iterable[str],
    client_factory: ClientFactory,
    target: str,
    checkpoint: str,
    rubric: str = DEFAULT_RUBRIC,
    types: Sequence[str] = MULTI_SET_TYPES,
    fmt: str = "parquet",
    sets_per_commit: int | None = 100,
) -> DataFrame:
    """Review every worklist entry of ``data_dir`` available now; return the table."""
    writer = _worklist_writer(
        spark, data_dir, concepts, models, client_factory, target, rubric, types, fmt, sets_per_commit
    )
    run_available(writer, checkpoint)
    return load_results(spark, target, fmt)


def start_review_worklist_stream(
    spark: SparkSession,
    data_dir: str,
    concepts: DataFrame,
    models: Iterable[str],
    client_factory: ClientFactory,
    target: str,
    checkpoint: str,
    rubric: str = DEFAULT_RUBRIC,
    types: Sequence[str] = MULTI_SET_TYPES,
    fmt: str = "parquet",
    sets_per_commit: int | None = 100,
    every: str = "1 minute",
) -> StreamingQuery:
    """Review new worklist entries every ``every`` until stopped."""
    writer = _worklist_writer(
        spark, data_dir, concepts, models, client_factory, target, rubric, types, fmt, sets_per_commit
    )
    return start_every(writer, checkpoint, every)
