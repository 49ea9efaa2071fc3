"""The results store: load, overwrite, append by set, union and re-align.

A results table is either a Parquet folder (a location containing ``/`` or a
URI scheme) or a catalog table name.  Folders are stored by
``concept_set_id``, one sub-folder per set, which gives partition pruning and
lets a commit publish whole sets:

* new rows are first written to a hidden staging folder inside the table
  (names starting with ``_`` are invisible to readers);
* each set's staged sub-folder is then moved into the table with one rename,
  so a reader sees all of a set that is new, or none of it.  Rows for a set that is
  already stored are added file by file; a commit stopped while it does so is
  finished by the next one (``finish_commits``), so it is stored whole or not at all.

Tables that are not divided by set (catalog tables, and folders of sets whose ids
are text, which folder names cannot hold exactly) take every commit as one
sub-folder, named with one rename.

On object stores without atomic rename, pass a transactional table format
through ``fmt`` and a catalog table name instead.
"""

from __future__ import annotations

import threading
import uuid
from collections import deque
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from termjury.schema import ID_COLUMNS, RESULT_COLUMNS, RESULT_SCHEMA

PARTITION_COLUMN = "concept_set_id"
STAGING = "_staging"
PUBLISHING = "_publishing"
COMMIT = "commit-"
MOVING = "_moving-"


def is_path(location: str) -> bool:
    return "/" in location or "://" in location


def _fs_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def has_entries(spark: SparkSession, location: str, names: str = "[!_.]*") -> bool:
    """Whether a folder has an entry of such a name, by default any that is not hidden.

    The listing stays in the file system's client, however long it is.
    """
    fs, pattern = _fs_path(spark, f"{location.rstrip('/')}/{names}")
    return len(fs.globStatus(pattern) or []) > 0


def children(spark: SparkSession, location: str) -> list:
    """Entries of a folder, hidden ones left out; none if it does not exist."""
    fs, path = _fs_path(spark, location)
    if not fs.exists(path) or not fs.getFileStatus(path).isDirectory():
        return []
    return [st for st in fs.listStatus(path) if not st.getPath().getName().startswith(("_", "."))]


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, path = _fs_path(spark, source)
    renamed = _fs_path(spark, target)[1]
    fs.mkdirs(renamed.getParent())
    if not fs.rename(path, renamed):
        raise OSError(f"could not rename {source} to {target}")


def location_exists(spark: SparkSession, location: str) -> bool:
    if is_path(location):
        fs, path = _fs_path(spark, location)
        return bool(fs.exists(path))
    return bool(spark.catalog.tableExists(location))


def stored_by_commit(spark: SparkSession, location: str) -> bool:
    """Whether a results folder keeps each commit in a sub-folder of its own."""
    return has_entries(spark, location, f"{COMMIT}*")


def empty_results(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RESULT_SCHEMA)


def align_results(df: DataFrame, extra: bool = False) -> DataFrame:
    """The result columns in declared order and types; missing ones NULL.

    Ids keep the type they are stored with.  Other columns are dropped, or kept
    after the result columns with ``extra``.
    """
    have = set(df.columns)

    def column(f: T.StructField):
        if f.name not in have:
            return F.lit(None).cast(f.dataType)
        return F.col(f.name) if f.name in ID_COLUMNS else F.col(f.name).cast(f.dataType)

    cols = [column(f).alias(f.name) for f in RESULT_SCHEMA.fields]
    if extra:
        cols += [F.col(c) for c in df.columns if c not in RESULT_COLUMNS]
    return df.select(*cols)


def read_results_folder(spark: SparkSession, location: str, schema: T.StructType = RESULT_SCHEMA) -> DataFrame:
    """Read a results folder with a declared schema, columns in declared order.

    Reading a folder stored by set puts the set column last and infers its
    type; the declared schema fixes both.  Stored columns outside the schema
    are not read.
    """
    return spark.read.schema(schema).parquet(location).select(*schema.fieldNames())


def load_results(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Stored results, or an empty table with the result schema if none exists.

    Only a missing table counts as empty; any other failure to read is raised
    and nothing is written.
    """
    finish_replacement(spark, location)
    if not location_exists(spark, location):
        return empty_results(spark)
    if is_path(location):
        if fmt == "parquet" and stored_by_commit(spark, location):
            return align_results(_read_commits(spark, location))
        if fmt == "parquet":
            return read_results_folder(spark, location)
        return align_results(spark.read.format(fmt).load(location))
    return align_results(spark.table(location))


def load_whole_rows(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Stored results with all columns of the table, the result columns first."""
    finish_replacement(spark, location)
    if not is_path(location):
        return align_results(spark.table(location), extra=True)
    if fmt != "parquet":
        return align_results(spark.read.format(fmt).load(location), extra=True)
    if stored_by_commit(spark, location):
        return align_results(_read_commits(spark, location), extra=True)
    declared = {f.name: f.dataType for f in RESULT_SCHEMA}
    stored = _stored_schema(spark, location) or RESULT_SCHEMA
    schema = T.StructType([T.StructField(f.name, declared.get(f.name, f.dataType)) for f in stored])
    return align_results(spark.read.schema(schema).parquet(location), extra=True)


def _partitioned(df: DataFrame) -> list[str]:
    return [PARTITION_COLUMN] if PARTITION_COLUMN in df.columns else []


def stage(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` once to ``folder`` and return it read back.

    Cuts the lineage: later actions read the written rows instead of
    recomputing them (and re-calling models).
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _read_commits(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.options(recursiveFileLookup=True, mergeSchema=True).parquet(location)


def _beside(location: str, part: str, token: str) -> str:
    """Name of a copy that lies beside a results table while it is replaced."""
    if not is_path(location):
        return f"{location}_{part}_{token}"
    parent, name = location.rstrip("/").rsplit("/", 1)
    return f"{parent}/_{name}-{part}-{token}"


def overwrite_results(df: DataFrame, location: str, fmt: str = "parquet", token: str | None = None) -> DataFrame:
    """Replace a table's rows and schema with ``df``; return the rows read back.

    The new table is complete, under another name, before the old one gives up its
    name.  A stop before that leaves the old table; a stop between the two
    renames is finished by the next read or write (``finish_replacement``).  The
    replaced table stays beside the new one, as ``replaced``, until its
    owner deletes it.  ``token`` ends the names of both; by default it is random.
    """
    spark = df.sparkSession
    finish_replacement(spark, location)
    token = token or uuid.uuid4().hex[:12]
    following, replaced = (_beside(location, part, token) for part in ("next", "replaced"))
    if not is_path(location):
        df.write.format(fmt).saveAsTable(following)
    elif fmt != "parquet":
        df.write.format(fmt).save(following)
    else:
        append_results(df, following)
        if not location_exists(spark, following):
            df.limit(0).write.parquet(following)
    if location_exists(spark, location):
        _rename_table(spark, location, replaced)
    _rename_table(spark, following, location)
    if not is_path(location):
        return spark.table(location).select(*df.columns)
    by_commit = fmt == "parquet" and stored_by_commit(spark, location)
    reader = spark.read.format(fmt).option("recursiveFileLookup", by_commit)
    return reader.schema(df.schema).load(location).select(*df.columns)


def _rename_table(spark: SparkSession, old: str, new: str) -> None:
    if is_path(old):
        rename(spark, old, new)
    else:
        spark.sql(f"ALTER TABLE {old} RENAME TO {new}")


def finish_replacement(spark: SparkSession, location: str) -> None:
    """Give a table its name if a stop came just after the replaced one lost it."""
    if location_exists(spark, location):
        return
    mark = _beside(location, "replaced", "").rsplit("/", 1)[-1]
    if is_path(location):
        fs, parent = _fs_path(spark, location.rstrip("/").rsplit("/", 1)[0] or "/")
        names = [st.getPath().getName() for st in fs.listStatus(parent)] if fs.exists(parent) else []
    else:
        database, _, table = mark.rpartition(".")
        names = [f"{database}.{t.name}" if database else t.name for t in spark.catalog.listTables(database or None, f"{table}*")]
    for name in names:
        following = _beside(location, "next", name.removeprefix(mark))
        if name.startswith(mark) and location_exists(spark, following):
            _rename_table(spark, following, location)
            return


def move_rows(moved: DataFrame, left: DataFrame, location: str, archive: str, fmt: str = "parquet") -> None:
    """Add the ``moved`` rows to the archive folder and leave the others as the table.

    The moved rows lie hidden in the archive until the table is replaced, and appear
    with one rename afterwards.  A stop in between is finished by ``finish_moves``;
    one before it changes neither side.
    """
    spark, token = moved.sparkSession, uuid.uuid4().hex[:12]
    moved.write.parquet(f"{archive.rstrip('/')}/{MOVING}{token}")
    overwrite_results(left, location, fmt, token)
    finish_moves(spark, location, archive)


def finish_moves(spark: SparkSession, location: str, archive: str) -> None:
    """Show the archived rows that the table has given up."""
    finish_replacement(spark, location)
    fs, folder = _fs_path(spark, archive)
    for entry in fs.listStatus(folder) if fs.exists(folder) else []:
        name = entry.getPath().getName()
        token = name.removeprefix(MOVING)
        if name != token and location_exists(spark, _beside(location, "replaced", token)):
            rename(spark, f"{archive.rstrip('/')}/{name}", f"{archive.rstrip('/')}/{COMMIT}{token}")


def union_results(old: DataFrame, new: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns one side lacks are NULL there.

    The result columns come first in declared order, then any column only the
    new side has.
    """
    union = old.unionByName(new, allowMissingColumns=True)
    front = [c for c in RESULT_COLUMNS if c in union.columns]
    return union.select(*front, *[c for c in union.columns if c not in front])


def check_target(spark: SparkSession, location: str, fmt: str = "parquet") -> None:
    """Refuse a results location that a review could not store into.

    Called before any model is: a folder must be Parquet, stored by set, and
    not a single file.
    """
    if not is_path(location):
        return
    if fmt != "parquet":
        raise ValueError(f"results folders are stored as parquet, not {fmt}; use a catalog table for {fmt}")
    fs, path = _fs_path(spark, location)
    if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
        raise ValueError(f"{location} is a single file; results are stored in a folder by set")


def _check_types(new: T.StructType, stored: T.StructType | None) -> None:
    """Columns are matched by name; one name cannot hold two types.

    The set column's type is inferred from folder names, so it is not compared.
    """
    types = {f.name: f.dataType for f in stored or [] if f.name != PARTITION_COLUMN}
    clash = [f.name for f in new if types.get(f.name, f.dataType) != f.dataType]
    if clash:
        raise ValueError(f"stored columns have other types: {', '.join(clash)}")


def _publish_sets(spark: SparkSession, staged: str, location: str) -> int:
    """Move each staged set folder into the table, with one rename for each set that is new to it.

    Returns the number of entries moved.  Each set takes few calls to the file system's client,
    since a large worklist has many sets.
    """
    fs, table = _fs_path(spark, location)
    path_in = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(table)
    moved = children(spark, staged)
    for status in moved:
        source = status.getPath()
        target = path_in(table, source.getName())
        if not status.isDirectory():
            # Rows without a set are stored at the top of the table.
            rename(spark, str(source), f"{location.rstrip('/')}/{uuid.uuid4().hex[:8]}-{source.getName()}")
        elif not fs.exists(target):
            if not fs.rename(source, target):
                raise OSError(f"could not rename {source} to {target}")
        else:
            for part in children(spark, str(source)):
                file = part.getPath()
                rename(spark, str(file), f"{target}/{uuid.uuid4().hex[:8]}-{file.getName()}")
    return len(moved)


def has_rows(spark: SparkSession, folder: str) -> bool:
    """Whether a flat folder written by ``stage`` holds any row.

    Of the tasks without rows only the first writes a file, so any other file's name
    answers without running a job.
    """
    fs, path = _fs_path(spark, folder)
    if not fs.exists(path):
        return False
    entries = fs.listStatusIterator(path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if entry.isFile() and not name.startswith(("_", ".")):
            if name.startswith("part-") and not name.startswith("part-00000-"):
                return True
            if entry.getLen() > 0 and spark.read.parquet(str(entry.getPath())).limit(1).count() > 0:
                return True
    return False


def _stored_schema(spark: SparkSession, location: str) -> T.StructType | None:
    """All columns of the stored files, the set column last; None when no file is stored yet."""
    if stored_by_commit(spark, location):
        return _read_commits(spark, location).schema
    if has_entries(spark, location):
        return spark.read.option("mergeSchema", "true").parquet(location).schema
    return None


def finish_commits(spark: SparkSession, location: str) -> None:
    """Publish what is left of commits that were stopped while being published."""
    fs, staging = _fs_path(spark, f"{location.rstrip('/')}/{STAGING}")
    for commit in fs.listStatus(staging) if fs.exists(staging) else []:
        path = str(commit.getPath())
        if location_exists(spark, f"{path}/{PUBLISHING}"):
            _publish_sets(spark, path, location)


def publish_commit(new: DataFrame, folder: str) -> bool:
    """Add rows to a folder as one sub-folder, which gets its name with one rename."""
    spark, token = new.sparkSession, uuid.uuid4().hex
    staging = f"{folder.rstrip('/')}/{STAGING}/{token}"
    new.write.mode("errorifexists").parquet(staging)
    if not has_rows(spark, staging):
        return False
    rename(spark, staging, f"{folder.rstrip('/')}/{COMMIT}{token}")
    return True


def append_results(new: DataFrame, location: str, staged: bool = False, spread: bool = False) -> int:
    """Append ``new`` to a results folder; return the number of folders published.

    ``new`` is first computed once into the work folder unless ``staged``
    says it already reads stored files (sizing the sets reads it twice), or
    ``spread`` that each set's rows lie in few of its partitions already.  The
    rows are then written by set into a hidden staging folder inside the
    table, and each set's folder is published with one rename.  Stored files
    are never moved or rewritten: columns are read by name, so sets with other
    columns lie side by side, and what a set lacks reads as NULL.  Rows with text
    set ids or none are not divided: their commit is one folder.
    """
    if _takes_whole_commits(new, location):
        return int(publish_commit(new, location))
    from termjury.session import remove_own_folder, work_folder

    spark = new.sparkSession
    finish_commits(spark, location)
    if staged and not spread:
        new = spread_writes(new)
    staging = _stage_sets(new, location) if staged or spread else _stage_any_rows(new, location)
    return _publish_staged(spark, staging, location)


def _stage_any_rows(new: DataFrame, location: str) -> str:
    """Compute rows once, then write them by set into a new hidden folder of the table."""
    from termjury.session import remove_own_folder, work_folder

    own_copy = work_folder(new.sparkSession, "commit")
    try:
        return _stage_sets(spread_writes(stage(new, own_copy)), location)
    finally:
        remove_own_folder(new.sparkSession, own_copy)


def _takes_whole_commits(new: DataFrame, location: str) -> bool:
    """Whether a results folder stores such rows as one sub-folder for each commit, not by set."""
    spark = new.sparkSession
    numbered = dict(new.dtypes).get(PARTITION_COLUMN, "string") != "string"
    return stored_by_commit(spark, location) or not (numbered or has_entries(spark, location))


def _stage_sets(divided: DataFrame, location: str) -> str:
    """Write rows by set into a new hidden folder of the table, and mark it as complete.

    Each task moves its own files there.  That is safe, since nothing reads or publishes
    the folder before its mark, and much faster than moving all of them at the end.
    """
    spark = divided.sparkSession
    staging = f"{location.rstrip('/')}/{STAGING}/{uuid.uuid4().hex}"
    writer = divided.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    try:
        writer.partitionBy(*_partitioned(divided)).parquet(staging)
    except Exception:
        from termjury.session import remove_own_folder

        remove_own_folder(spark, staging)
        raise
    if has_entries(spark, staging):
        fs, mark = _fs_path(spark, f"{staging}/{PUBLISHING}")
        fs.create(mark).close()
    return staging


def _stage_whole(new: DataFrame, location: str) -> str:
    """Write a commit as one sub-folder of a new hidden folder of the table, and mark it as complete."""
    from termjury.session import remove_own_folder

    spark, token = new.sparkSession, uuid.uuid4().hex
    staging = f"{location.rstrip('/')}/{STAGING}/{token}"
    new.write.mode("errorifexists").parquet(f"{staging}/{COMMIT}{token}")
    if has_rows(spark, f"{staging}/{COMMIT}{token}"):
        fs, mark = _fs_path(spark, f"{staging}/{PUBLISHING}")
        fs.create(mark).close()
    else:
        remove_own_folder(spark, staging)
    return staging


def _publish_staged(spark: SparkSession, staging: str, location: str) -> int:
    from termjury.session import remove_own_folder

    published = _publish_sets(spark, staging, location) if has_entries(spark, staging) else 0
    remove_own_folder(spark, staging)
    return published


# Commits of a folder that are computed at the same time.
COMMITS_AT_ONCE = 8


def folder_writer(
    like: DataFrame, location: str, spread: bool = True, at_once: int = COMMITS_AT_ONCE
) -> tuple[Callable[[DataFrame], None], Callable[[], None]]:
    """What appends one commit after another to a results folder, and what ends the writing.

    With ``spread``, each set's rows must lie in few partitions already.  How the folder is
    divided is looked up once, since listing it takes longer the more sets it has.

    Up to ``at_once`` commits are computed at the same time, since small ones leave most of
    a cluster idle, but they are published in the order in which they came.  If one
    fails, only its own rows are lost: later ones are completed and marked, but stay
    hidden until the next run publishes them (``finish_commits``).
    """
    spark = like.sparkSession
    whole = _takes_whole_commits(like, location)
    finish_commits(spark, location)
    workers, publisher = ThreadPoolExecutor(max_workers=at_once), ThreadPoolExecutor(max_workers=1)
    waiting: deque[Future] = deque()
    failed = threading.Event()

    def compute(new: DataFrame) -> str:
        if whole:
            return _stage_whole(new, location)
        return _stage_sets(new, location) if spread else _stage_any_rows(new, location)

    def publish(staged: Future) -> None:
        if failed.is_set():
            return
        try:
            _publish_staged(spark, staged.result(), location)
        except BaseException:
            failed.set()
            raise

    def write(new: DataFrame) -> None:
        staged = workers.submit(inheritable_thread_target(spark)(compute), new)
        waiting.append(publisher.submit(publish, staged))
        while len(waiting) > at_once:
            waiting.popleft().result()

    def finish() -> None:
        try:
            while waiting:
                waiting.popleft().result()
        finally:
            workers.shutdown()
            publisher.shutdown()

    return write, finish


def import_results(delivered: str, own: str, spark: SparkSession) -> None:
    """Store delivered results by set in a new folder, unless it is there already.

    The folder appears with one rename once it is complete.
    """
    if location_exists(spark, own):
        return
    fs, target = _fs_path(spark, own)
    jvm = spark.sparkContext._jvm
    making = f"{target.getParent()}/_{target.getName()}-{uuid.uuid4().hex}"
    rows = load_results(spark, delivered)
    spread_writes(rows).write.partitionBy(PARTITION_COLUMN).parquet(making)
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(making), target):
        raise OSError(f"could not name {making} {own}")


# Rows of one set written by one task: a set's rows are spread over
# ceil(rows / ROWS_PER_WRITE_TASK) tasks, so a set holding a large share of
# the rows is written in parallel while a small set stays in one file.
ROWS_PER_WRITE_TASK = 200_000


def spread_writes(df: DataFrame, column: str = PARTITION_COLUMN, sizes: DataFrame | None = None) -> DataFrame:
    """Route the rows of each value of ``column`` to a number of write tasks that fits their number.

    ``sizes`` has the column and ``rows``, at least as many as ``df`` has; by default
    the rows are counted.
    """
    if column not in df.columns:
        return df
    from termjury.operators.joins import join_lookup

    sizes = df.groupBy(column).agg(F.count("*").alias("rows")) if sizes is None else sizes
    buckets = sizes.select(column, F.greatest(F.ceil(F.col("rows") / ROWS_PER_WRITE_TASK), F.lit(1)).alias("__buckets"))
    rest = [F.col(c) for c in df.columns if c != column]
    # A left join keeps rows without a value, which match no size.
    salted = join_lookup(df, buckets, column, "left").withColumn(
        "__bucket", F.pmod(F.xxhash64(*rest), F.coalesce("__buckets", F.lit(64)))
    )
    return salted.repartition(F.col(column), F.col("__bucket")).select(*df.columns)


def commit_results(new: DataFrame, location: str, fmt: str = "parquet") -> DataFrame:
    """Append reviewed sets to the table and return the whole table read back.

    Stored rows are not rewritten; see :func:`append_results`.  The result has
    the columns of both sides, the result columns first.
    """
    spark = new.sparkSession
    if not is_path(location):
        return _commit_catalog(new, location, fmt)
    check_target(spark, location, fmt)
    _check_types(new.schema, _stored_schema(spark, location))
    append_results(new, location)
    if stored_by_commit(spark, location):
        return align_results(_read_commits(spark, location), extra=True)
    stored = _stored_schema(spark, location)
    if stored is None:
        return spark.createDataFrame([], new.schema)
    declared = {f.name: f.dataType for f in (*new.schema, *RESULT_SCHEMA)}
    schema = T.StructType([T.StructField(f.name, declared.get(f.name, f.dataType), True) for f in stored])
    front = [c for c in RESULT_COLUMNS if c in schema.names]
    return spark.read.schema(schema).parquet(location).select(*front, *[c for c in schema.names if c not in front])


def _commit_catalog(new: DataFrame, name: str, fmt: str) -> DataFrame:
    """Append to a catalog table and return the whole table; see :func:`catalog_writer`."""
    write, finish = catalog_writer(new, name, fmt)
    try:
        write(new)
    finally:
        finish()
    return align_results(new.sparkSession.table(name), extra=True)


def catalog_writer(
    like: DataFrame, name: str, fmt: str, spread: bool = False
) -> tuple[Callable[[DataFrame], None], Callable[[], None]]:
    """What appends one commit after another to a catalog table, and what ends the writing.

    New columns of ``like`` are added to the table first; stored rows stay as they are.
    Sets of a Parquet table that is stored by set are published one by one like
    those of a folder, then registered.  Any other Parquet table takes each commit as one
    folder inside its own, named with one rename, so a stop leaves all of
    its rows or none; the table is told to read such folders.  Tables of other formats
    take a commit in one insert.  The session lists the table's files anew only at the
    end, since that takes longer the more commits are stored.
    """
    spark = like.sparkSession
    if not spark.catalog.tableExists(name):
        spark.createDataFrame([], like.schema).write.format(fmt).saveAsTable(name)
    stored = spark.table(name)
    _check_types(like.schema, stored.schema)
    added = [f for f in like.schema if f.name not in stored.columns]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in added)})")
    details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE FORMATTED {name}").collect()}
    divided = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    if details.get("Provider", "").lower() != "parquet" or divided not in ([], [PARTITION_COLUMN]):
        order = spark.table(name).columns

        def insert(new: DataFrame) -> None:
            new.select(*[F.col(c) if c in new.columns else F.lit(None).alias(c) for c in order]).write.insertInto(name)

        return insert, lambda: None
    folder = details["Location"]
    if divided:

        def finish() -> None:
            spark.catalog.recoverPartitions(name)
            spark.catalog.refreshTable(name)

        return lambda new: append_results(new, folder, spread=spread), finish
    if "recursiveFileLookup=true" not in details.get("Storage Properties", ""):
        spark.sql(f"ALTER TABLE {name} SET SERDEPROPERTIES ('recursiveFileLookup' = 'true')")
    return lambda new: publish_commit(new, folder), lambda: spark.catalog.refreshTable(name)
