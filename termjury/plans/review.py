"""Review runs: one concept set, or the whole worklist resumably.

A worklist run is resumable because a set is the unit of work: a set with any
stored row is done and never called again, and sets are stored whole.  The
run reads the stored set ids once, fixes the numbered pending list in its
work folder before writing, and commits the pending sets ``sets_per_commit``
at a time in worklist order.  A commit that fails loses only its own batch.  Several
commits are computed at once in a results folder, so a run that is killed loses the
calls of those in progress, unless it has a call log.  The driver only ever holds one
commit's set ids.  Sets without prepared terms store nothing and stay pending.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termjury.functions.rubric import DEFAULT_RUBRIC
from termjury.functions.text import prompt
from termjury.operators.concepts import prepare_concepts
from termjury.operators.conditions import load_conditions, pending_conditions, stored_conditions
from termjury.operators.joins import join_lookup
from termjury.operators.evaluate import ClientFactory, call_columns, evaluate_with_retry, partitions_for
from termjury.operators.journal import LOGGED, has_answers, with_logged_answers
from termjury.operators.models import required_models
from termjury.operators.records import as_results, tag_condition
from termjury.operators.tasks import fan_out_models, prompts_for_conditions
from termjury.schema import MULTI_SET_TYPES, RECORD_COLUMNS, RECORD_SCHEMA, REQUIRED_CONCEPT_COLUMNS, SINGLE_SET_TYPES
from termjury.sources.results import (
    COMMITS_AT_ONCE,
    append_results,
    catalog_writer,
    check_target,
    commit_results,
    finish_commits,
    folder_writer,
    is_path,
    load_results,
    location_exists,
    overwrite_results,
    spread_writes,
    stage,
)
from termjury.sources.tables import require_columns

# A per-set reviewer: given the conditions of one batch (position,
# concept_set_id, name, clinical_prompt) and the candidate concepts, return
# one record per task with concept_set_id and the twelve record columns.
Reviewer = Callable[[DataFrame, DataFrame], DataFrame]


def review_concept_set(
    concepts: DataFrame,
    worklist: DataFrame,
    models: DataFrame | Iterable[str],
    client_factory: ClientFactory,
    target: str,
    set_id: int,
    rubric: str = DEFAULT_RUBRIC,
    types: Sequence[str] = SINGLE_SET_TYPES,
    fmt: str = "parquet",
    **call_options,
) -> DataFrame:
    """Review one set with every model; replace ``target`` with the records.

    The clinical prompt is that of the set's first worklist entry ('' if it
    has none).  A set without prepared terms makes no call and no write and
    gives an empty result.  Returns the records read back from ``target``.
    """
    require_columns(concepts.columns, REQUIRED_CONCEPT_COLUMNS)
    names = required_models(models)
    spark = concepts.sparkSession
    entry = (
        load_conditions(worklist.where(F.col("concept_set_id") == F.lit(set_id)))
        .select("clinical_prompt")
        .first()
    )
    clinical = entry.clinical_prompt if entry is not None else ""
    prepared = prepare_concepts(concepts, set_id, types)
    if prepared.limit(1).count() == 0:
        return spark.createDataFrame([], RECORD_SCHEMA)
    tasks = fan_out_models(
        prepared.withColumn("prompt", prompt(rubric, F.lit(clinical), F.col("text"))), names
    )
    evaluated = evaluate_with_retry(
        tasks, client_factory, keep=["concept_id", "concept_name", "llm_model"], **call_options
    )
    return overwrite_results(evaluated.select(*RECORD_COLUMNS), target, fmt)


def built_in_reviewer(
    models: DataFrame | Iterable[str],
    client_factory: ClientFactory,
    rubric: str = DEFAULT_RUBRIC,
    types: Sequence[str] = MULTI_SET_TYPES,
    **call_options,
) -> Reviewer:
    """The standard per-set review: prepare, prompt, fan out, call with retries."""
    names = required_models(models)

    def review(conditions: DataFrame, concepts: DataFrame) -> DataFrame:
        rows = prompts_for_conditions(concepts, conditions, rubric, types)
        tasks = fan_out_models(rows, names)
        keep = ["concept_set_id", "concept_id", "concept_name", "llm_model"]
        return evaluate_with_retry(tasks, client_factory, keep=keep, **call_options)

    return review


def number_commits(
    pending: DataFrame, sets_per_commit: int | None, folder: str
) -> tuple[DataFrame, int]:
    """Give every pending condition its commit number, in worklist order.

    Commit ``i`` holds the pending sets ranked ``i*k`` to ``i*k + k - 1`` by
    position.  The exact rank is computed without gathering the list
    anywhere: rows are range-partitioned by position, each partition is
    ranked locally, and partition offsets come from the (few) per-partition
    counts.  The numbered list is written to ``folder``; returns it and the
    number of commits.
    """
    rows = pending.select("position", "concept_set_id")
    if not sets_per_commit:
        numbered = stage(rows.withColumn("commit", F.lit(0).cast("long")), folder)
        return numbered, 1 if numbered.limit(1).count() else 0
    k = int(sets_per_commit)
    parts = max(1, rows.sparkSession.sparkContext.defaultParallelism)
    ranged = stage(
        rows.repartitionByRange(parts, "position").withColumn("part", F.spark_partition_id()),
        f"{folder}-ranged",
    )
    counts = ranged.groupBy("part").agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    local = Window.partitionBy("part").orderBy("position")
    numbered = stage(
        join_lookup(ranged, offsets, "part").select(
            "position",
            "concept_set_id",
            F.floor((F.col("offset") + F.row_number().over(local) - 1) / k).cast("long").alias("commit"),
        ),
        folder,
    )
    last = numbered.agg(F.max("commit")).first()[0]
    return numbered, 0 if last is None else int(last) + 1


@dataclass
class CommitRows:
    """Rows stored by commit: how many each commit has, and what reads them."""

    counts: dict[int, int]
    read: Callable[[int], DataFrame]


def by_commit(rows: DataFrame, numbered: DataFrame, folder: str) -> CommitRows:
    """Store the numbered sets' rows by commit.

    ``rows`` is stored as it comes, counted, and then divided into as many files for
    each commit as its rows need.  Each row gets its place in its commit, from 0 to 1
    (``__place``): a set's rows lie side by side there, so tasks of equal size
    take few sets each.
    """
    spark = rows.sparkSession
    commits = numbered.select("concept_set_id", "commit").distinct()
    flat = stage(join_lookup(rows, commits, "concept_set_id"), f"{folder}-flat")
    counted = stage(flat.groupBy("commit", "concept_set_id").agg(F.count("*").alias("rows")), f"{folder}-sets")
    sizes = counted.groupBy("commit").agg(F.sum("rows").alias("rows"))
    counts = {r.commit: r.rows for r in sizes.collect()}
    whole = Window.partitionBy("commit")
    before = F.sum("rows").over(whole.orderBy("concept_set_id")) - F.col("rows")
    sets = counted.select(
        "concept_set_id", F.col("rows").alias("__own"), before.alias("__before"), F.sum("rows").over(whole).alias("__all")
    )
    place = (F.col("__before") + F.pmod(F.xxhash64(*rows.columns), F.col("__own"))) / F.col("__all")
    placed = join_lookup(flat, sets, "concept_set_id").select(*rows.columns, "commit", place.alias("__place"))
    spread_writes(placed, "commit", sizes).write.partitionBy("commit").parquet(folder)
    schema = T.StructType([*rows.schema, T.StructField("__place", T.DoubleType())])

    def read(commit: int) -> DataFrame:
        if commit not in counts:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{folder}/commit={commit}")

    return CommitRows(counts, read)


def _commit_sets(numbered: DataFrame, i: int, sets_per_commit: int | None) -> DataFrame | list[int]:
    """The set ids of commit ``i``: a list of at most ``sets_per_commit`` ids,
    or, with a single unbounded commit, a one-column DataFrame."""
    chosen = numbered.where(F.col("commit") == i).select("concept_set_id")
    if not sets_per_commit:
        return chosen
    return [r.concept_set_id for r in chosen.collect()]


def _only_sets(df: DataFrame, sets: DataFrame | list[int]) -> DataFrame:
    if isinstance(sets, DataFrame):
        return join_lookup(df, sets, "concept_set_id", "left_semi")
    return df.where(F.col("concept_set_id").isin(sets))


def review_batch(
    concepts: DataFrame,
    worklist: DataFrame,
    set_ids: DataFrame | Sequence[int],
    reviewer: Reviewer,
    target: str,
    fmt: str = "parquet",
) -> bool:
    """Review and commit one batch of worklist sets; False when it stored nothing.

    ``set_ids`` is a list of ids or a one-column DataFrame of them.
    """
    sets = set_ids if isinstance(set_ids, DataFrame) else list(set_ids)
    conditions = load_conditions(_only_sets(worklist, sets))
    return review_conditions_batch(conditions, concepts, reviewer, target, fmt)


def review_conditions_batch(
    conditions: DataFrame,
    concepts: DataFrame,
    reviewer: Reviewer,
    target: str,
    fmt: str = "parquet",
) -> bool:
    """Review the sets of ``conditions`` (one row per set) and commit them together."""
    return _commit_if_any(reviewed(conditions, concepts, reviewer), target, fmt)


def reviewed(conditions: DataFrame, concepts: DataFrame, reviewer: Reviewer) -> DataFrame:
    """A reviewer's records of the given sets, as they are stored."""
    records = reviewer(conditions, concepts)
    names = conditions.select("concept_set_id", F.col("name").alias("__name"))
    tagged = tag_condition(
        join_lookup(records, names, "concept_set_id"), F.col("__name"), F.col("concept_set_id")
    ).drop("__name")
    return as_results(tagged)


def _commit_if_any(results: DataFrame, target: str, fmt: str) -> bool:
    """Evaluate the batch once into a flat staging folder, then store it by set.

    Writing by set directly on top of the model-call stage forces a sort of
    the Python output per task, which measured about three times slower than
    a flat write followed by a by-set write from the staged Parquet.
    """
    from termjury.session import remove_own_folder, work_folder
    from termjury.sources.results import has_rows

    spark = results.sparkSession
    folder = work_folder(spark, "batch")
    staged = stage(results, folder)
    try:
        if is_path(target) and fmt == "parquet":
            return append_results(staged, target, staged=True) > 0
        if not has_rows(spark, folder):
            return False
        commit_results(staged, target, fmt)
        return True
    finally:
        remove_own_folder(spark, folder)


RECORD_KEY = ("condition", "concept_set_id", "concept_id", "concept_name", "llm_model")


def grade_commits(
    tasks: DataFrame,
    models: Sequence[str] | None,
    numbered: DataFrame,
    commits: int,
    folder: str,
    client_factory: ClientFactory,
    target: str,
    fmt: str,
    **call_options,
) -> None:
    """Call the models for one commit's tasks after another, and store each commit's records.

    ``tasks`` are prompts for each of ``models``, or have ``llm_model`` themselves (None).
    They are stored by commit first, with what earlier runs logged of them, so that a
    commit reads only its own rows.  It takes one job: the calls get their
    tasks set by set, and their records are written by set where they arise.
    """
    spark, log = tasks.sparkSession, call_options.get("call_log")
    if log and has_answers(log):
        tasks = tasks if models is None else fan_out_models(tasks, models)
        models = None
        asked = with_logged_answers(call_columns(tasks, "prompt", RECORD_KEY), log)
        tasks = asked.withColumnRenamed("__prompt", "prompt")
    stored = by_commit(tasks, numbered, folder)
    # Both options bound the calls of the whole run, so its commits take turns.
    bounded = call_options.get("call_limit") or call_options.get("partitions")
    at_once = COMMITS_AT_ONCE if is_path(target) and not bounded else 1
    write, finish = None, None
    try:
        for i in range(commits):
            if i not in stored.counts:
                continue
            rows = stored.read(i)
            if log and "__logged" not in rows.columns:  # earlier commits' answers are not about these tasks
                rows = rows.withColumn("__logged", F.lit(None).cast(LOGGED))
            asked = rows if models is None else fan_out_models(rows, models)
            count = stored.counts[i] * len(models or [""])
            options = {"partitions": partitions_for(asked, count, min(at_once, len(stored.counts)))} | call_options
            records = as_results(evaluate_with_retry(asked, client_factory, keep=RECORD_KEY, **options))
            if write is None:
                write, finish = results_writer(records, target, fmt, at_once)
            write(records)
    finally:
        if finish is not None:
            finish()


def review_commits(
    candidates: CommitRows,
    worklist: DataFrame,
    numbered: DataFrame,
    commits: int,
    sets_per_commit: int | None,
    reviewer: Reviewer,
    target: str,
    fmt: str,
) -> None:
    """Let a caller's reviewer review one commit after another, and store each commit's records.

    The reviewer is called for one commit at a time; the records of several are computed at once.
    """
    write, finish = None, None
    try:
        for i in range(commits):
            sets, concepts = _commit_sets(numbered, i, sets_per_commit), candidates.read(i).drop("__place")
            if not is_path(target):
                review_batch(concepts, worklist, sets, reviewer, target, fmt)
                continue
            records = reviewed(load_conditions(_only_sets(worklist, sets)), concepts, reviewer)
            if write is None:
                write, finish = folder_writer(records, target, spread=False)
            write(records)
    finally:
        if finish is not None:
            finish()


def results_writer(
    like: DataFrame, target: str, fmt: str, at_once: int
) -> tuple[Callable[[DataFrame], object], Callable[[], None]]:
    """What stores one commit's records, whose sets lie in few partitions each, and what ends the writing."""
    if is_path(target):
        return folder_writer(like, target, at_once=at_once)
    return catalog_writer(like, target, fmt, spread=True)


def remove_scratch(spark: SparkSession, folder: str) -> None:
    """Remove what a run stored for itself under names that start with ``folder``."""
    from termjury.session import remove_own_folder

    for part in ("", "-ranged", "-rows", "-rows-flat", "-rows-sets", "-open"):
        remove_own_folder(spark, folder + part)


def review_conditions(
    concepts: DataFrame,
    worklist: DataFrame,
    models: DataFrame | Iterable[str],
    client_factory: ClientFactory | None,
    target: str,
    rubric: str = DEFAULT_RUBRIC,
    types: Sequence[str] = MULTI_SET_TYPES,
    sets_per_commit: int | None = 100,
    reviewer: Reviewer | None = None,
    fmt: str = "parquet",
    **call_options,
) -> DataFrame:
    """Resumable review of every pending worklist set; returns the whole table.

    Pending sets are committed ``sets_per_commit`` at a time (None: all in
    one commit), so a commit that fails loses at most one batch.
    ``reviewer`` replaces the built-in per-set review; it gets each commit's
    conditions and candidates.  A run that stops is resumed by calling again.
    A run with nothing pending makes no model call, and neither does one whose
    ``target`` cannot be stored into: that raises first.  Further options go to
    ``evaluate_with_retry``; with ``call_log``, a run that is started again takes all
    answers that it had.
    """
    require_columns(concepts.columns, REQUIRED_CONCEPT_COLUMNS)
    spark = concepts.sparkSession
    from termjury.session import work_folder

    check_target(spark, target, fmt)
    if is_path(target):
        finish_commits(spark, target)
    stored = load_results(spark, target, fmt)
    pending = pending_conditions(load_conditions(worklist), stored)
    # Fixed before any write, so the run's own commits do not change it.
    scratch = work_folder(spark, "pending")
    numbered, commits = number_commits(pending, sets_per_commit, scratch)
    try:
        if reviewer is not None:
            candidates = by_commit(concepts, numbered, f"{scratch}-rows")
            review_commits(candidates, worklist, numbered, commits, sets_per_commit, reviewer, target, fmt)
        elif commits:
            names = required_models(models)
            conditions = load_conditions(join_lookup(worklist, numbered.select("concept_set_id"), "concept_set_id", "left_semi"))
            prompts = prompts_for_conditions(concepts, conditions, rubric, types).drop("text")
            grade_commits(prompts, names, numbered, commits, f"{scratch}-rows", client_factory, target, fmt, **call_options)
    finally:
        remove_scratch(spark, scratch)
    return load_results(spark, target, fmt)


def complete_stored_reviews(
    concepts: DataFrame,
    worklist: DataFrame,
    models: DataFrame | Iterable[str],
    client_factory: ClientFactory,
    target: str,
    rubric: str = DEFAULT_RUBRIC,
    types: Sequence[str] = MULTI_SET_TYPES,
    sets_per_commit: int | None = 100,
    fmt: str = "parquet",
    **call_options,
) -> DataFrame:
    """Grade what stored sets still lack; returns the whole table.

    A task of a stored set is open if no stored row of its set, concept id, name and
    model was parsed: it failed, a stopped run never reached it, or its term or model
    is new.  Each open task adds one row.  Stored rows stay as they are, and
    sets without any are left to ``review_conditions``.  A run that stops is
    resumed by calling again, which calls only tasks still without a grade.
    """
    from termjury.session import work_folder

    require_columns(concepts.columns, REQUIRED_CONCEPT_COLUMNS)
    spark, names = concepts.sparkSession, required_models(models)
    check_target(spark, target, fmt)
    if is_path(target):
        finish_commits(spark, target)
    stored = load_results(spark, target, fmt)
    conditions = stored_conditions(load_conditions(worklist), stored)
    tasks = fan_out_models(prompts_for_conditions(concepts, conditions, rubric, types).drop("text"), names)
    scratch = work_folder(spark, "open")
    try:
        # Fixed before any write, so the run's own commits do not change it.
        unanswered = stage(without_grade(tasks, stored), f"{scratch}-open")
        sets = unanswered.groupBy("concept_set_id").agg(F.min("position").alias("position"))
        numbered, commits = number_commits(sets, sets_per_commit, scratch)
        if commits:
            grade_commits(unanswered, None, numbered, commits, f"{scratch}-rows", client_factory, target, fmt, **call_options)
    finally:
        remove_scratch(spark, scratch)
    return load_results(spark, target, fmt)


def without_grade(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """Tasks whose set, concept id, name and model have no parsed row; NULL equals NULL."""
    key = ("concept_set_id", "concept_id", "concept_name", "llm_model")
    done = results.where("parse_success").select(*[F.col(c).cast(tasks.schema[c].dataType).alias(f"__{c}") for c in key]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in key]
    return tasks.join(done, same, "left_anti")
