"""Cleaning a document corpus and mixing its sources, stage by stage.

Every stage takes (spark, docs, data_dir) and returns the documents that it
keeps, each with its columns; the last one returns the mix.  Between stages the
documents are stored and read again, so that a lost executor costs one stage.

A NULL text counts as empty.  Only the stage for near duplicates drops repeated rows:
of all empty documents, as of any group, it leaves one.  The others treat equal rows alike.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termjury.llm.contamination import leaked_items
from termjury.llm.jobs import fold, table
from termjury.llm.mixing import mixed_documents
from termjury.llm.repeats import remove_repeats
from termjury.llm.simhash import drop_simhash_duplicates
from termjury.llm.stored import stored
from termjury.llm.toxicity import toxicity, train_toxicity

TOXIC_SCORE = 0.2


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below TOXIC_SCORE."""
    labels = table(spark, data_dir, "labels").where(fold(4) != 2)
    model = train_toxicity(table(spark, data_dir, "documents"), labels)
    return docs.where(toxicity(F.col("text"), model) < TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_simhash_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing left go.

    Where a cut splits a character, what is left of it goes too.
    """

    def decode(kept: pd.Series) -> pd.Series:
        return kept.map(lambda b: b.decode("utf-8", "ignore"))

    text = F.when(F.col("n_removed") > 0, F.pandas_udf(decode, "string")("kept")).otherwise(F.col("doc.text"))
    left = remove_repeats(docs).where("n_removed = 0 or n_removed < n_bytes").withColumn("text", text)
    changed = {"text": F.col("text"), "n_chars": F.coalesce(F.length("text"), F.lit(0)).cast("long")}
    return left.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return docs.where(F.size(leaked_items(docs, table(spark, data_dir, "benchmark"))) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix: every document as often as its source's weight asks for."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
