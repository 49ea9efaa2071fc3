"""Parse model replies continuously as the call log grows.

Rows may arrive late, out of order and twice.  Copies share a ``reply_id``,
so streaming de-duplication on that id keeps one row per reply across all
micro-batches; its state is kept in the checkpoint, so a restart neither
loses nor repeats a row.  There is no watermark: a copy arriving any time
later is still recognised.  Use the RocksDB state store provider when the
number of reply ids is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from termjury.operators.call_log import parse_replies
from termjury.schema import CALL_LOG_SCHEMA, VERDICT_FIELDS
from termjury.session import work_folder
from termjury.sources.tables import CALL_LOG, TableFolder
from termjury.streaming.common import run_available, start_every

OUTPUT = ("reply_id", *VERDICT_FIELDS, "parse_ok", "error_kind")


def parsed_reply_stream(log_stream: DataFrame) -> DataFrame:
    """The verdict of every new reply id with a reply, as a stream."""
    replies = log_stream.where(F.col("raw_llm_output").isNotNull()).select(
        "reply_id", "raw_llm_output"
    )
    return parse_replies(replies.dropDuplicates(["reply_id"])).select(*OUTPUT)


def parse_replies_stream(
    spark: SparkSession, data_dir: str, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream the call log of ``data_dir`` into a table of verdicts and read it."""
    base = work_folder(spark, "parsed-replies")
    sink = sink or f"{base}/table"
    checkpoint = checkpoint or f"{base}/checkpoint"
    stream = TableFolder(spark, data_dir).stream(CALL_LOG, CALL_LOG_SCHEMA)
    parsed = parsed_reply_stream(stream)
    run_available(parsed.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.schema(parsed.schema).parquet(sink)


def start_parse_replies_stream(
    spark: SparkSession, data_dir: str, sink: str, checkpoint: str, every: str = "1 minute"
) -> StreamingQuery:
    """Keep ``sink`` current with the verdicts of new call-log rows."""
    parsed = parsed_reply_stream(TableFolder(spark, data_dir).stream(CALL_LOG, CALL_LOG_SCHEMA))
    writer = parsed.writeStream.format("parquet").option("path", sink).outputMode("append")
    return start_every(writer, checkpoint, every)
