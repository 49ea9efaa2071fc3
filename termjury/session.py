"""Where jobs keep intermediate tables and streaming checkpoints.

Jobs that must cut lineage, stage a commit or keep streaming state write to a
fresh folder under the cluster's shared checkpoint folder, which the session
names in ``spark.checkpoint.dir``.  Only a local session without that setting
gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="termjury-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs that stage results or keep "
        "streaming state need a folder every executor can reach"
    )


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/termjury/{purpose}-{uuid.uuid4().hex[:12]}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that this run created itself.

    Only for folders named by ``work_folder`` or staging folders a commit
    made, once nothing reads them any more; never for a caller's path.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)
