"""Ready-made corpus jobs over a folder of tables: (spark, data_dir) -> DataFrame.

The folder holds documents, benchmark, labels, pages, conversations and
embeddings, each as <name>.parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termjury.llm.contamination import leaked_items
from termjury.llm.infill import fill_in_middle, restored_text
from termjury.llm.licences import licences
from termjury.llm.mixing import mix
from termjury.llm.neighbours import build_index, search_index
from termjury.llm.quality import quality, train_quality
from termjury.llm.repeats import remove_repeats
from termjury.llm.simhash import simhash_groups
from termjury.llm.stored import stored
from termjury.llm.toxicity import toxicity, train_toxicity
from termjury.llm.vectorcodes import compress_vectors
from termjury.llm.webtext import main_text


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus takes from every document."""
    return mix(table(spark, data_dir, "documents")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def scored(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    return docs.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = train_quality(docs, labels.where(fold(5) != 0))
    return scored(docs, quality(F.col("text"), model), fold(5) == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = train_toxicity(docs, labels.where(fold(4) != 2))
    return scored(docs, toxicity(F.col("text"), model), fold(4) == 2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    cut = remove_repeats(table(spark, data_dir, "documents"))
    return cut.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items every document holds, copied or paraphrased."""
    docs = table(spark, data_dir, "documents")
    found = docs.select("doc_id", leaked_items(docs, table(spark, data_dir, "benchmark")).alias("leaks"))
    return found.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.col("leaks.item_id").alias("item_ids"),
        F.coalesce(F.array_max("leaks.share"), F.lit(0.0)).alias("largest_share"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document, with the share of the notice that it holds."""
    return table(spark, data_dir, "documents").select("doc_id", licences(F.col("text")).alias("licences"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error summed over each label."""
    rows = table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    codes, books = compress_vectors(rows, "embedding", "vec_id")
    codes = stored(codes, "vector-codes")
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(books and books.sha256()).alias("codebooks_sha256"),
    )


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text, and of the text restored from it."""
    made = table(spark, data_dir, "documents").select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("made"))
    return made.select(
        "doc_id",
        F.col("made.n_units").alias("n"),
        "made.form",
        "made.prefix_chars",
        "made.middle_chars",
        F.sha2("made.output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("made.output"), F.col("made.form")), 256).alias("restored_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth id."""
    rows = table(spark, data_dir, "embeddings")
    found = search_index(build_index(rows, "vec_id", "embedding"), rows.where("vec_id % 20 = 0"), "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
