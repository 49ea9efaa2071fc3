"""Keep the prepared terms of every worklist set current as candidates arrive.

Candidate rows stream in; the worklist is read whole.  A term (set, id,
name, synonyms, ancestors) seen in an earlier micro-batch adds no row: the
streaming de-duplication keeps every key seen in its checkpointed state.
There is no watermark, so rows exported long before others of their set are
never dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termjury.operators.concepts import type_in, with_concept_text
from termjury.schema import CONCEPT_SCHEMA, MULTI_SET_TYPES, TERM_KEY
from termjury.session import work_folder
from termjury.sources.tables import CANDIDATES, TableFolder
from termjury.streaming.common import run_available, start_every


def prepared_term_stream(candidates: DataFrame, worklist: DataFrame, types=MULTI_SET_TYPES) -> DataFrame:
    sets = worklist.select("concept_set_id").distinct()
    kept = candidates.where(type_in(types)).select("concept_set_id", *TERM_KEY)
    terms = kept.join(sets, "concept_set_id", "left_semi").dropDuplicates(["concept_set_id", *TERM_KEY])
    return with_concept_text(terms).select("concept_set_id", "concept_id", "concept_name", "text")


def prepare_concepts_stream(
    spark: SparkSession, data_dir: str, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream the candidates of ``data_dir`` into a prepared-term table and read it."""
    base = work_folder(spark, "prepared-terms")
    sink = sink or f"{base}/table"
    checkpoint = checkpoint or f"{base}/checkpoint"
    tables = TableFolder(spark, data_dir)
    terms = prepared_term_stream(tables.stream(CANDIDATES, CONCEPT_SCHEMA), tables.worklist())
    run_available(terms.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.schema(terms.schema).parquet(sink)


def start_prepare_concepts_stream(
    spark: SparkSession, data_dir: str, sink: str, checkpoint: str, every: str = "1 minute"
) -> StreamingQuery:
    """Keep ``sink`` current with the prepared terms of newly arriving candidates."""
    tables = TableFolder(spark, data_dir)
    terms = prepared_term_stream(tables.stream(CANDIDATES, CONCEPT_SCHEMA), tables.worklist())
    writer = terms.writeStream.format("parquet").option("path", sink).outputMode("append")
    return start_every(writer, checkpoint, every)
