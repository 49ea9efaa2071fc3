"""Running a streaming job over everything available, then reading its sink."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all input available now, in micro-batches, and stop.

    State and progress live in ``checkpoint``; running again with the same
    checkpoint continues where the last run stopped.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def start_every(writer: DataStreamWriter, checkpoint: str, every: str) -> StreamingQuery:
    """Start a long-running query that processes new input every ``every``."""
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()
