"""What the stored grades of several models say together.

A stored row carries a grade if its reply was parsed and its score, without white
space and asterisks at either end, is a whole number from 1 to 5.  Repeated rows
never count twice: a model's grade is the highest one it gave.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termjury.functions.text import WHITESPACE_CLASS_BODY

IN_FAVOUR = 4  # this grade and higher ones say that a term belongs to the set
_EDGE = rf"[{WHITESPACE_CLASS_BODY}*]*"


def grade(score: Column | str = "relevance_score") -> Column:
    """The whole number that a score text stands for, NULL if none."""
    return F.regexp_extract(score, rf"\A{_EDGE}([1-5]){_EDGE}\z", 1).try_cast("int")


def graded(results: DataFrame) -> DataFrame:
    """The results with their ``grade``, NULL where a row carries none."""
    return results.withColumn("grade", F.when(F.col("parse_success"), grade()))


def decision(in_favour: Column, votes: Column) -> Column:
    return (
        F.when(in_favour * 2 > votes, "include").when(in_favour * 2 < votes, "exclude").otherwise("undecided")
    )


def concept_votes(results: DataFrame) -> DataFrame:
    """Each stored concept's votes, one per set, concept and model, with the models' comments.

    Half the votes, or none, leave a concept undecided.
    """
    remark = F.when(~F.col("commentary").isin("", "N/A"), F.col("commentary"))
    by_model = graded(results).groupBy("concept_set_id", "concept_id", "llm_model").agg(
        F.max("grade").alias("vote"), F.min("concept_name").alias("name"), F.collect_set(remark).alias("remarks")
    )
    vote = F.concat(F.coalesce("llm_model", F.lit("")), F.lit(": "), F.col("vote").cast("string"))
    counted = by_model.groupBy("concept_set_id", "concept_id").agg(
        F.min("name").alias("concept_name"),
        F.count("vote").alias("votes"),
        F.count_if(F.col("vote") >= IN_FAVOUR).alias("in_favour"),
        F.sort_array(F.collect_list(vote)).alias("grades"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("remarks")))).alias("comments"),
    )
    return counted.withColumn("decision", decision(F.col("in_favour"), F.col("votes")))


def final_concept_sets(results: DataFrame) -> DataFrame:
    """Include or exclude each stored concept by majority, or leave it to a person."""
    return concept_votes(results).select("concept_set_id", "concept_id", "concept_name", "votes", "in_favour", "decision")


def review_sheet_rows(results: DataFrame) -> DataFrame:
    """One line per stored concept for people who check a set: the decision, all grades and all comments.

    Missing text is empty, never NULL.
    """
    return concept_votes(results).select(
        "concept_set_id",
        "concept_id",
        F.coalesce("concept_name", F.lit("")).alias("concept_name"),
        "decision",
        F.array_join("grades", "; ").alias("grades"),
        F.array_join("comments", "\n").alias("comments"),
    )


def grader_reliability(results: DataFrame) -> DataFrame:
    """How far each pair of models agrees on the prompts that both graded.

    ``kappa`` is Cohen's kappa with quadratic weights: 1 less the mean squared
    difference of the pair's grades, relative to that of grades paired at random.
    It is NULL if the latter is 0.  Five sums per pair give it exactly.
    """
    votes = graded(results).where("grade is not null").groupBy("concept_set_id", "raw_llm_input", "llm_model").agg(F.max("grade").alias("grade"))
    # Prompts hold whole texts, so only their hashes are paired.
    prompt = F.sha2(F.concat_ws("\n", F.col("concept_set_id").cast("string"), "raw_llm_input").cast("binary"), 256)
    grades = votes.groupBy(prompt.alias("prompt")).agg(F.sort_array(F.collect_list(F.struct("llm_model", "grade"))).alias("g"))
    pairs = grades.select(F.posexplode("g").alias("place", "a"), "g").select(
        "a", F.explode(F.slice("g", F.col("place") + 2, F.size("g"))).alias("b")
    )
    a, b = F.col("a.grade"), F.col("b.grade")
    sums = pairs.groupBy(F.col("a.llm_model").alias("model_a"), F.col("b.llm_model").alias("model_b")).agg(
        F.count("*").alias("prompts"),
        F.count_if(a == b).alias("same_grade"),
        F.sum(a).alias("sum_a"),
        F.sum(b).alias("sum_b"),
        F.sum(a * a + b * b).alias("squares"),
        F.sum((a - b) * (a - b)).alias("apart"),
    )
    n, sum_a, sum_b, squares, apart = (F.col(c).cast("decimal(19,0)") for c in ("prompts", "sum_a", "sum_b", "squares", "apart"))
    by_chance = (n * squares - 2 * sum_a * sum_b).cast("double")
    return sums.select(
        "model_a",
        "model_b",
        "prompts",
        "same_grade",
        ((F.col("sum_a") - F.col("sum_b")) / F.col("prompts")).alias("mean_difference"),
        F.when(by_chance != 0, 1 - (n * apart).cast("double") / by_chance).alias("kappa"),
    )


def disputed_prompts(results: DataFrame) -> DataFrame:
    """Prompts that some grades put in the set and others leave out, with a prompt for an arbiter.

    The arbiter sees the prompt and each distinct grade with its reasoning.
    Output: ``concept_set_id, raw_llm_input, concept_ids, arbiter_prompt``.
    """
    reason = F.when(F.col("grade").isNotNull(), F.concat(F.col("grade").cast("string"), F.lit(": "), F.coalesce("reasoning", F.lit(""))))
    prompts = graded(results).groupBy("concept_set_id", "raw_llm_input").agg(
        F.max("grade").alias("highest"),
        F.min("grade").alias("lowest"),
        F.sort_array(F.collect_set("concept_id")).alias("concept_ids"),
        F.sort_array(F.collect_set(reason)).alias("reasons"),
    )
    arbiter = F.concat("raw_llm_input", F.lit("\n\n"), F.array_join("reasons", "\n"))
    return prompts.where((F.col("highest") >= IN_FAVOUR) & (F.col("lowest") < IN_FAVOUR)).select(
        "concept_set_id", "raw_llm_input", "concept_ids", arbiter.alias("arbiter_prompt")
    )


def settled(evaluated: DataFrame) -> DataFrame:
    """The arbiter's grade, reasoning and decision for each disputed prompt it was asked about."""
    found = graded(evaluated).withColumn("votes", F.when(F.col("grade").isNotNull(), 1).otherwise(0))
    return found.select(
        "concept_set_id",
        "raw_llm_input",
        "concept_ids",
        "arbiter_prompt",
        "grade",
        F.when(F.col("grade").isNotNull(), F.col("reasoning")).otherwise("").alias("reasoning"),
        decision(F.when(F.col("grade") >= IN_FAVOUR, 1).otherwise(0), F.col("votes")).alias("decision"),
    )
