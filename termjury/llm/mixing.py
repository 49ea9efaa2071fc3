"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target share of the mix, in words.  A document's expected
number of copies is its source's target over its source's size: the whole part
is allocated to all documents, and the fraction is the probability of one more
copy.  Who gets that copy is decided by Pareto order sampling: documents are
ranked by their random odds divided by their inclusion odds, and the lowest
ranks are taken until the source's remaining words are used up.  The random
number of a document is a hash of it, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termjury.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
RANK_BUCKETS = 4096
SOURCE_PARTS = 256  # a source's rows are joined in this many parts, as one source may hold most rows


def word_count(text: Column) -> Column:
    """Words are runs of anything but ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, most: float) -> DataFrame:
    """Targets for the per-source table (source, source_size).

    Sources in code point order, NULL last, take the weights in turn and share
    ``total`` times all words; none gets more than ``most`` times its size, and
    what is left over goes to the others by weight.  The water level is the
    words left for the sources that are not full, over their weights.
    """
    everything = Window.partitionBy()
    ranked = sizes.select(
        "*",
        (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1).alias("place"),
        (F.col("source_size") * most).alias("room"),
    )
    turns = F.array(*[F.lit(float(w)) for w in weights])
    weighted = ranked.withColumn("weight", F.element_at(turns, (F.col("place") % len(weights) + 1).cast("int")))
    by_fill = Window.orderBy(F.col("room") / F.col("weight"), "place")
    filling = weighted.select(
        "*",
        F.row_number().over(by_fill).alias("nth"),
        (
            (F.sum("source_size").over(everything) * total - F.sum("room").over(by_fill) + F.col("room"))
            / (F.sum("weight").over(everything) - F.sum("weight").over(by_fill) + F.col("weight"))
        ).alias("level"),
    )
    open_level = F.when(F.col("room") > F.col("level") * F.col("weight"), F.col("level"))
    first_open = F.min_by(open_level, F.when(open_level.isNotNull(), F.col("nth"))).over(everything)
    return filling.select(
        "source",
        "source_size",
        F.least("room", F.coalesce(first_open * F.col("weight"), F.col("room"))).alias("target"),
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    total: float = 1.5,
    most: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 7,
) -> DataFrame:
    """One row (doc, size, source_size, target, copies) per input row; doc holds its columns.

    ``copies`` is how often the mix takes the document, 0 to ceil(most).  NULL
    texts and texts without words have size 0; a source of size 0 has target 0.
    A NULL source is a source of its own.  Rows equal in id and text share one
    rank and are taken together.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), f"`{id_column}`", f"`{text_column}`"), 11) + 0.5) / 2**53
    marked = docs.select(
        row.alias("doc"),
        F.col(f"`{source_column}`").alias("source"),
        word_count(F.col(f"`{text_column}`")).alias("size"),
        draw.alias("draw"),
    )
    sized = stored(marked.drop("doc"), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total, most)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = stored(
        targets.withColumn("whole", F.floor(expected))
        .withColumn("chance", expected - F.col("whole"))
        .withColumn("words_left", F.col("target") - F.col("whole") * F.col("source_size")),
        "targets",
    )
    picked = with_source(marked, taken_ranks(with_rank(sized, plan), plan))
    extra = (rank() <= F.col("last_rank")) | (rank() == F.col("filling_rank"))
    return picked.select(
        "doc",
        "size",
        "source_size",
        "target",
        (F.col("whole") + F.coalesce(extra, F.lit(False)).cast("int")).alias("copies"),
    )


def rank() -> Column:
    """Random odds over inclusion odds; NULL where no further copy is due."""
    return F.when(
        F.col("chance") > 0, F.col("draw") / (1 - F.col("draw")) / (F.col("chance") / (1 - F.col("chance")))
    )


def with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join rows to their source's row of ``sources``, in parts that a hash of ``draw`` picks."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(SOURCE_PARTS - 1)))
    copied = sources.withColumnRenamed("source", "of").withColumn("part", parts)
    part = F.pmod(F.xxhash64("draw"), F.lit(SOURCE_PARTS)).cast("int")
    return rows.join(copied, F.col("source").eqNullSafe(F.col("of")) & (part == F.col("part"))).drop("of", "part")


def with_rank(sized: DataFrame, plan: DataFrame) -> DataFrame:
    due = with_source(sized, plan.select("source", "chance", "words_left"))
    return due.select("source", "size", "draw", "words_left", rank().alias("rank")).where("rank is not null")


def taken_ranks(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    """The plan with each source's last taken rank, and the rank that fills the words left.

    Words are summed by bucket of the rank first, so only the one bucket where
    a source reaches its target is sorted document by document.  The last place
    goes to the document whose size fits the remaining words best.
    """
    ranked = ranked.withColumn("bucket", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_BUCKETS))
    in_order = Window.partitionBy("source").orderBy("bucket")
    sums = ranked.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.first("words_left").alias("words_left"))
    reached = (
        sums.withColumn("before", F.sum("words").over(in_order) - F.col("words"))
        .where("before <= words_left")
        .groupBy("source")
        .agg(F.max("bucket").alias("last_bucket"), F.max_by("before", "bucket").alias("before"))
    )
    edge = with_source(ranked, reached).where("bucket = last_bucket")
    by_rank = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    taken = edge.withColumn("after", F.col("before") + F.sum("size").over(by_rank)).groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("after") <= F.col("words_left"), F.col("rank"))), F.min("rank") * (1 - 1e-12)).alias("last_rank"),
        F.coalesce(F.max(F.when(F.col("after") <= F.col("words_left"), F.col("after"))), F.first("before")).alias("taken"),
    )
    gap = F.col("words_left") - F.col("taken")
    fits = F.abs(F.col("size") - gap)
    filling = (
        with_source(ranked, taken)
        .where((F.col("rank") > F.col("last_rank")) & (fits < gap))
        .groupBy("source")
        .agg(F.min_by("rank", F.struct(fits, "rank")).alias("filling_rank"))
        .withColumnRenamed("source", "filled")
    )
    found = taken.join(filling, F.col("source").eqNullSafe(F.col("filled")), "left").select(
        F.col("source").alias("of"), "last_rank", "filling_rank"
    )
    return plan.join(found, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its columns."""
    return mix(docs, **options).select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")
