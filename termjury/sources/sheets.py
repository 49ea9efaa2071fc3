"""Spreadsheet files: one CSV file for each concept set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SET_FOLDER = "set"
# Every value is quoted and a quote is doubled, so line breaks, backslashes and outer white space survive.
FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_sheets(rows: DataFrame, folder: str) -> None:
    """Write the rows of each ``concept_set_id`` to one file, ``set=<id>/part-*.csv``, by concept id.

    ``folder`` must not exist yet.  One task writes a set's file from a sorted stream, so
    it never holds the set in memory.
    """
    (
        rows.withColumn(SET_FOLDER, F.col("concept_set_id"))
        .repartition(SET_FOLDER)
        .sortWithinPartitions(SET_FOLDER, "concept_id")
        .write.partitionBy(SET_FOLDER)
        .options(**FORMAT, quoteAll=True, maxRecordsPerFile=0)
        .csv(folder)
    )


def read_sheets(spark: SparkSession, folder: str, columns: str) -> DataFrame:
    """The rows of all files, with the columns that a DDL string declares; text is never NULL."""
    # Without a declared line end, the reader would guess one from the texts.
    reader = spark.read.schema(columns).options(**FORMAT, multiLine=True, lineSep="\n", recursiveFileLookup=True)
    rows = reader.csv(folder)
    return rows.select(*[F.coalesce(c, F.lit("")).alias(c) if kind == "string" else c for c, kind in rows.dtypes])
