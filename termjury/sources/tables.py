"""Read the review's input tables with declared schemas.

Tables live in a folder as ``<name>.parquet`` (a file or a folder of files).
Every read names its schema, so column types never depend on inference; the
required columns of a candidate table are checked by name against the stored
schema before any row is read.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from termjury.schema import (
    CALL_LOG_SCHEMA,
    CALL_USAGE_SCHEMA,
    CONCEPT_SCHEMA,
    MODELS_SCHEMA,
    REQUIRED_CONCEPT_COLUMNS,
    WORKLIST_SCHEMA,
)
from termjury.sources.results import location_exists

CANDIDATES = "concept_candidates"
WORKLIST = "condition_worklist"
MODELS = "grader_models"
CALL_LOG = "model_replies"
CALL_USAGE = "call_usage"
RESULTS = "review_results"
OWN_RESULTS = "review_results_by_set"
# The file source skips files older than this beside the newest one; no delivery is that late.
MAX_FILE_AGE = "36500d"


def require_columns(
    columns: Iterable[str], required: Sequence[str], what: str = "these candidates"
) -> None:
    """Raise ValueError naming every required column that is missing.

    Names are matched exactly and case-sensitively; only names are checked.
    """
    present = set(columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"cannot review {what}, it lacks: {', '.join(missing)}")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names as stored, read from file footers only."""
    return spark.read.parquet(path).columns


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema; columns keep the declared order."""
    return spark.read.schema(schema).parquet(path)


class TableFolder:
    """The review's tables, stored side by side in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def concepts(self) -> DataFrame:
        """Candidate concepts, validated for the six review columns."""
        path = self.path(CANDIDATES)
        require_columns(stored_columns(self.spark, path), REQUIRED_CONCEPT_COLUMNS)
        return read_declared(self.spark, path, CONCEPT_SCHEMA)

    def worklist(self) -> DataFrame:
        return read_declared(self.spark, self.path(WORKLIST), WORKLIST_SCHEMA)

    def models(self) -> DataFrame:
        return read_declared(self.spark, self.path(MODELS), MODELS_SCHEMA)

    def call_log(self) -> DataFrame:
        return read_declared(self.spark, self.path(CALL_LOG), CALL_LOG_SCHEMA)

    def call_usage(self) -> DataFrame:
        return read_declared(self.spark, self.path(CALL_USAGE), CALL_USAGE_SCHEMA)

    def results_location(self) -> str:
        """The folder that reviews store into if there is one, else the results as delivered."""
        own = self.path(OWN_RESULTS)
        return own if location_exists(self.spark, own) else self.path(RESULTS)

    def stream(self, name: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a stream of newly arriving files.

        A table stored as a folder streams its files; a table stored as one
        file streams that file from its folder, whatever else lies there.
        """
        return self.stream_location(self.path(name), schema, files_per_trigger)

    def stream_location(self, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        reader = self.spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        if fs.getFileStatus(hpath).isDirectory():
            return reader.parquet(path)
        # Without recursive lookup, tables stored by set beside the file would clash with it.
        one_file = {"pathGlobFilter": hpath.getName(), "recursiveFileLookup": True}
        return reader.options(**one_file).parquet(str(hpath.getParent()))
