"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termjury.session import work_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write the rows once and read them back, so later steps do not recompute them.

    The files survive lost executors, unlike cached blocks.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
