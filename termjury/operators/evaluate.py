"""Call the models from the executors: once per task, or with retries.

Clients are built on the executors from a picklable *client factory*
``factory(model_name) -> client``, once per task partition and model, so no
live connection or credential travels in a plan or a column.  A client has
``invoke(prompt)``, returning text or an object whose ``content`` is the
text; a client that also defines ``invoke_attempt(prompt, attempt)`` is told
the attempt number (1 to 5) instead.

Calls are IO-bound, so each task runs up to ``calls_in_flight`` of them at
once; the calls in flight across the cluster are running tasks times that.
Adaptive execution sizes partitions by bytes rather than by call cost, so the
tasks are spread over an explicit number of partitions.  Spark re-runs a
failed task, which makes calls at-least-once: keep speculation off, and write
the records once (the review plans do) instead of acting on them twice.  With a
``call_log`` a repeated task makes no answered call again.

A ``call_limit`` bounds the calls in progress at each model over the whole
cluster: a model's tasks go to a fixed number of Spark tasks, whose threads add up to the
limit.  No place can be lost, since a Spark task that dies takes its threads along.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termjury.functions.verdicts import error_message, parse_reply
from termjury.operators.journal import TaskJournal, journal_uri, with_logged_answers

MAX_ATTEMPTS = 5
DEFAULT_CALLS_IN_FLIGHT = 4

ClientFactory = Callable[[str], Any]

_REVIEW_FIELDS = T.StructType(
    [
        T.StructField("relevance_score", T.StringType()),
        T.StructField("reasoning", T.StringType()),
        T.StructField("commentary", T.StringType()),
        T.StructField("looked_up_ancestor", T.StringType()),
        T.StructField("raw_llm_output", T.StringType()),
        T.StructField("raw_llm_input", T.StringType()),
        T.StructField("processing_error", T.StringType()),
        T.StructField("parse_error", T.StringType()),
        T.StructField("parse_success", T.BooleanType()),
        T.StructField("calls", T.IntegerType()),
    ]
)
_CALL_FIELDS = T.StructType(
    [
        T.StructField("raw_llm_output", T.StringType()),
        T.StructField("call_error", T.StringType()),
    ]
)


def _ship_library() -> None:
    """Send this library's code with the Python functions of the plan.

    Executors then run the model-call stage even where the package is not
    installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules["termjury"])


def _attempt_caller(client: Any) -> Callable[[str, int], Any]:
    if hasattr(client, "invoke_attempt"):
        return client.invoke_attempt
    return lambda prompt, attempt: client.invoke(prompt)


def _reply_text(reply: Any) -> Any:
    return reply.content if hasattr(reply, "content") else str(reply)


def review_task(call: Callable[[str, int], Any], prompt: str, max_attempts: int = MAX_ATTEMPTS):
    """Call and parse one prompt until a reply parses, at most ``max_attempts`` times.

    Call and parse failures share the attempts.  Error fields are never
    cleared, and a failed call keeps the previous reply.  Returns the values
    of the review columns, ending with the number of calls made.
    """
    fields = ("", "", "", "")
    raw, call_error, parse_error, parsed, calls = "", "", "", False, 0
    for attempt in range(1, max_attempts + 1):
        calls += 1
        try:
            text = _reply_text(call(prompt, attempt))
        except Exception as exc:
            call_error = str(exc)
            continue
        if not isinstance(text, str):
            raw, parse_error = str(text), "reply content is not text"
            continue
        raw = text
        verdict, kind = parse_reply(text)
        if kind is not None:
            parse_error = error_message(kind)
            continue
        fields, parsed = verdict, True
        break
    return (*fields, raw, prompt, call_error, parse_error, parsed, calls)


def call_once(call: Callable[[str, int], Any], prompt: str):
    """One call: ``(reply text, None)`` or ``(None, error message)``."""
    try:
        text = _reply_text(call(prompt, 1))
    except Exception as exc:
        return None, str(exc)
    return (text if isinstance(text, str) else str(text)), None


def answer_all(pool: ThreadPoolExecutor, work: Callable, jobs: Sequence, prompts: Sequence[str], threads: int) -> list:
    """The outcome of every job, in order; each thread takes the next job as soon as it is free."""
    outcomes, places = [None] * len(jobs), iter(range(len(jobs)))

    def take_jobs(_: int) -> None:
        for at in places:
            outcomes[at] = work(jobs[at], prompts[at])

    list(pool.map(take_jobs, range(threads)))
    return outcomes


def _run_partition(
    batches: Iterator[pd.DataFrame],
    factory: ClientFactory,
    keep: Sequence[str],
    work: Callable[[Callable[[str, int], Any], str], tuple],
    out_names: Sequence[str],
    calls_in_flight: int,
    journal_run: str | None = None,
) -> Iterator[pd.DataFrame]:
    callers: dict[str, Callable[[str, int], Any]] = {}
    context = TaskContext.get()
    journal = TaskJournal(journal_run, context.partitionId() if context else 0) if journal_run else None
    with ThreadPoolExecutor(max_workers=max(1, calls_in_flight)) as pool:
        for pdf in batches:
            for name in pdf["llm_model"].unique():
                if name not in callers:
                    callers[name] = _attempt_caller(factory(name))
            jobs = [callers[m] for m in pdf["llm_model"]]
            if journal:
                logged = pdf[[*dict.fromkeys([*keep, "llm_model"])]].assign(raw_llm_input=pdf["__prompt"])
                # Numbers beside NULLs arrive as fractions; ids are whole.
                logged = logged.astype({c: "Int64" for c in logged.select_dtypes("float")}).astype(object)
                columns = logged.where(logged.notna(), None).to_dict("records")
                jobs = [journal.caller(*job) for job in zip(jobs, pdf["__task"], pdf["__logged"], columns)]
            outcomes = answer_all(pool, work, jobs, list(pdf["__prompt"]), max(1, calls_in_flight))
            out = pdf[list(keep)].reset_index(drop=True)
            values = pd.DataFrame(outcomes, columns=list(out_names))
            yield pd.concat([out, values], axis=1)


TASKS_PER_PARTITION = 5000
THREADS_PER_TASK = 16


def _spread(tasks: DataFrame, partitions: int | None) -> DataFrame:
    """Spread tasks evenly by a hash of the whole task.

    Hash partitioning is deterministic, so a re-run task gets the same rows
    without the local sort that round-robin partitioning needs for that.  The
    number of partitions follows the number of tasks, so a lost executor repeats
    at most TASKS_PER_PARTITION tasks' calls for each partition it worked on.  Tasks with
    a place (``__place``, from 0 to 1) go to the partitions in that order instead.
    """
    n = partitions or partitions_for(tasks, tasks.count())
    if "__place" in tasks.columns:
        return tasks.repartitionById(n, F.floor(F.col("__place") * n).cast("int"))
    return tasks.repartition(n, _task_hash(tasks))


def partitions_for(tasks: DataFrame, count: int, at_once: int = 1) -> int:
    """Partitions for so many tasks; ``at_once`` such stages, running together, fill the cluster."""
    share = -(-tasks.sparkSession.sparkContext.defaultParallelism // at_once)
    return max(share, -(-count // TASKS_PER_PARTITION))


def _task_hash(tasks: DataFrame) -> Column:
    """Equal for equal tasks, whatever was logged of them."""
    return F.xxhash64(*[F.col(c) for c in tasks.columns if c not in ("__logged", "__place")])


def _by_model(tasks: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """One group of partitions for each model, and the threads of each partition.

    Partitions times threads are at most ``limit`` for each model, and exactly
    that where THREADS_PER_TASK allows.  There are as many partitions as can run at once,
    since the threads of one share a processor.
    """
    if limit < 1:
        raise ValueError("a call limit is at least 1")
    if tasks.sparkSession.conf.get("spark.speculation", "false") == "true":
        raise ValueError("a call limit needs spark.speculation off, as copies of a task would call as well")
    models = [r.llm_model for r in tasks.select("llm_model").distinct().orderBy("llm_model").collect()]
    at_once = max(1, tasks.sparkSession.sparkContext.defaultParallelism // max(1, len(models)))
    divisors = [t for t in range(min(limit, THREADS_PER_TASK), 0, -1) if limit % t == 0]
    threads = next((t for t in reversed(divisors) if limit // t <= at_once), divisors[0])
    lanes = limit // threads
    model = F.array_position(F.array(*[F.lit(m) for m in models]), F.col("llm_model")) - 1 if models else F.lit(0)
    lane = F.floor(F.col("__place") * lanes) if "__place" in tasks.columns else F.pmod(_task_hash(tasks), F.lit(lanes))
    return tasks.repartitionById(max(1, len(models)) * lanes, (model * lanes + lane).cast("int")), threads


def call_columns(tasks: DataFrame, prompt_col: str, keep: Sequence[str]) -> DataFrame:
    """What the call stage needs of its tasks."""
    own = [c for c in ("__task", "__logged", "__place") if c in tasks.columns and c not in keep]
    return tasks.select(*dict.fromkeys([*keep, "llm_model"]), tasks[prompt_col].alias("__prompt"), *own)


def call_stage(
    tasks: DataFrame,
    client_factory: ClientFactory,
    prompt_col: str,
    keep: Sequence[str] | None,
    work: Callable[[Callable[[str, int], Any], str], tuple],
    fields: T.StructType,
    calls_in_flight: int = DEFAULT_CALLS_IN_FLIGHT,
    partitions: int | None = None,
    call_log: str | None = None,
    call_limit: int | None = None,
) -> DataFrame:
    """The one Python stage that calls the models: the ``keep`` columns, then ``fields``."""
    _ship_library()
    keep = [c for c in tasks.columns if c != prompt_col] if keep is None else list(keep)
    staged = call_columns(tasks, prompt_col, keep)
    in_schema = {f.name: f for f in staged.schema.fields}
    out_schema = T.StructType([in_schema[c] for c in keep] + fields.fields)
    run = None
    if call_log:
        run = f"{journal_uri(call_log)}/run-{uuid.uuid4().hex}"
        staged = with_logged_answers(staged, call_log)
    if call_limit is None:
        spread = _spread(staged, partitions)
    else:
        spread, calls_in_flight = _by_model(staged, call_limit)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _run_partition(batches, client_factory, keep, work, fields.fieldNames(), calls_in_flight, run)

    return spread.mapInPandas(call, out_schema)


def evaluate_with_retry(
    tasks: DataFrame,
    client_factory: ClientFactory,
    prompt_col: str = "prompt",
    keep: Sequence[str] | None = None,
    max_attempts: int = MAX_ATTEMPTS,
    calls_in_flight: int = DEFAULT_CALLS_IN_FLIGHT,
    partitions: int | None = None,
    call_log: str | None = None,
    call_limit: int | None = None,
) -> DataFrame:
    """One review record per task, calling with retries.

    ``tasks`` needs ``llm_model`` and the prompt column.  Output: the ``keep``
    columns (default: every column but the prompt), then ``relevance_score,
    reasoning, commentary, looked_up_ancestor, raw_llm_output, raw_llm_input,
    processing_error, parse_error, parse_success`` and ``calls``.

    ``call_log`` names a folder for a journal of all answers (see
    :mod:`termjury.operators.journal`); ``call_limit`` bounds the calls in progress at
    each model, in place of ``calls_in_flight`` and ``partitions``.
    """
    attempts = int(max_attempts)

    def work(call, prompt):
        return review_task(call, prompt, attempts)

    return call_stage(
        tasks, client_factory, prompt_col, keep, work, _REVIEW_FIELDS, calls_in_flight, partitions, call_log, call_limit
    )


def invoke_models(
    tasks: DataFrame,
    client_factory: ClientFactory,
    prompt_col: str = "prompt",
    keep: Sequence[str] | None = None,
    calls_in_flight: int = DEFAULT_CALLS_IN_FLIGHT,
    partitions: int | None = None,
) -> DataFrame:
    """Send each task's prompt to its model exactly once.

    Output: the ``keep`` columns, ``raw_llm_output`` (NULL if the call raised)
    and ``call_error`` (NULL if a reply came).
    """
    return call_stage(tasks, client_factory, prompt_col, keep, call_once, _CALL_FIELDS, calls_in_flight, partitions)
