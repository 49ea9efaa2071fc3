"""A journal of model calls: every answer is stored before its task's next call.

Each Spark task that calls models appends its answers, one JSON line each, to a file
of its own in the journal folder.  A task that Spark begins again reads the
lines of its earlier tries; a run that is started again gets all earlier lines
joined to its tasks.  Either way logged answers count as a task's first attempts,
and only the calls still needed are made.

The folder must be reachable from all executors through pyarrow (a mounted path,
HDFS), where written lines can be read before their file is closed.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections import Counter
from collections.abc import Callable
from typing import Any

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ANSWER = "copy int, attempt int, raw_llm_output string, call_error string"
LOGGED = f"array<struct<{ANSWER.replace(' ', ':').replace(',:', ',')}>>"
# A task is known by a hash of its columns; equal tasks are told apart by their copy number.
LINE = T.StructType().add("task", "string").add("started_ns", "long").add("ended_ns", "long")
LONGEST_TEXT = 2**31 - 1


def journal_uri(folder: str) -> str:
    return (folder if ":" in folder else f"file://{folder}").rstrip("/")


def has_answers(folder: str) -> bool:
    """Whether any run has logged into the folder yet."""
    store, path = fs.FileSystem.from_uri(journal_uri(folder))
    return bool(store.get_file_info(fs.FileSelector(path, allow_not_found=True)))


def task_key(tasks: DataFrame) -> Column:
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in tasks.columns])).cast("binary"), 256)


def read_journal(spark: SparkSession, folder: str, columns: T.StructType) -> DataFrame:
    """All logged answers: the tasks' ``columns``, then those of ANSWER and LINE.

    A line that was cut off by a stop is no answer.
    """
    schema = T.StructType([*columns, *T.StructType.fromDDL(ANSWER), *LINE])
    store, path = fs.FileSystem.from_uri(journal_uri(folder))
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return spark.createDataFrame([], schema)
    lines = spark.read.schema(schema).options(recursiveFileLookup=True, maxStringLen=LONGEST_TEXT).json(folder)
    return lines.where(F.col("attempt").isNotNull() & F.col("task").isNotNull())


def with_logged_answers(tasks: DataFrame, folder: str) -> DataFrame:
    """The tasks with their key and what earlier runs logged for it.

    Tasks that have that column already keep it, and the log is not read.
    """
    if "__logged" in tasks.columns:
        known = "__task" in tasks.columns
        return tasks if known else tasks.withColumn("__task", task_key(tasks.drop("__logged", "__place")))
    keyed = tasks.withColumn("__task", task_key(tasks.drop("__place")))
    if not has_answers(folder):
        return keyed.withColumn("__logged", F.lit(None).cast(LOGGED))
    answers = read_journal(tasks.sparkSession, folder, T.StructType()).groupBy(F.col("task").alias("__task")).agg(
        F.collect_list(F.struct("copy", "attempt", "raw_llm_output", "call_error")).alias("__logged")
    )
    return keyed.join(answers, "__task", "left")


class TaskJournal:
    """The answers of one Spark task: those known from earlier tries, and a file for new ones."""

    def __init__(self, run: str, partition: int):
        self.store, path = fs.FileSystem.from_uri(run)
        folder = f"{path}/part-{partition}"
        self.known: dict[tuple[str, int], dict[int, tuple]] = {}
        self.store.create_dir(folder)
        for file in self.store.get_file_info(fs.FileSelector(folder)):
            with self.store.open_input_stream(file.path) as lines:
                for line in lines.read().split(b"\n")[:-1]:  # the last one is empty or cut off
                    self.remember(**json.loads(line))
        self.file = self.store.open_output_stream(f"{folder}/{uuid.uuid4().hex}.json")
        self.copies: Counter[str] = Counter()
        self.lock = threading.Lock()

    def remember(self, task: str, copy: int, attempt: int, raw_llm_output=None, call_error=None, **_) -> None:
        self.known.setdefault((task, copy), {})[attempt] = (raw_llm_output, call_error)

    def caller(self, call: Callable[[str, int], Any], task: str, logged, columns: dict) -> Callable[[str, int], Any]:
        """``call`` for one task, which takes logged answers first and logs new ones."""
        copy = self.copies[task]
        self.copies[task] += 1
        for answer in logged if logged is not None else []:
            self.remember(task, **(answer if isinstance(answer, dict) else answer.asDict()))
        known = self.known.pop((task, copy), {})

        def answered(prompt: str, attempt: int) -> Any:
            if attempt in known:
                reply, error = known[attempt]
                if error is not None:
                    raise RuntimeError(error)
                return reply
            line = {**columns, "task": task, "copy": copy, "attempt": attempt, "started_ns": time.time_ns()}
            try:
                reply = call(prompt, attempt)
            except Exception as exc:
                self.write(line | {"ended_ns": time.time_ns(), "call_error": str(exc)})
                raise
            self.write(line | {"ended_ns": time.time_ns(), "raw_llm_output": str(getattr(reply, "content", reply))})
            return reply

        return answered

    def write(self, line: dict) -> None:
        with self.lock:
            self.file.write(json.dumps(line, default=str).encode() + b"\n")
            self.file.flush()
