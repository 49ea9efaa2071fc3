"""Column names, declared schemas and membership-type defaults."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns a candidate-concept table must have for a review.
REQUIRED_CONCEPT_COLUMNS = (
    "concept_id",
    "concept_name",
    "synonyms",
    "ancestors",
    "type",
    "concept_set_id",
)

# Membership types kept when reviewing a single set, and when reviewing the
# whole worklist (the worklist default leaves out `recommended`).
SINGLE_SET_TYPES = ("recommended", "resolved_standard", "resolved_source")
MULTI_SET_TYPES = ("resolved_standard", "resolved_source")

# Key that makes a candidate row a distinct prepared term.
TERM_KEY = ("concept_id", "concept_name", "synonyms", "ancestors")

CONCEPT_SCHEMA = T.StructType(
    [
        T.StructField("concept_id", T.LongType()),
        T.StructField("concept_name", T.StringType()),
        T.StructField("synonyms", T.StringType()),
        T.StructField("ancestors", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("concept_set_id", T.LongType()),
        T.StructField("vocabulary_id", T.StringType()),
        T.StructField("concept_code", T.StringType()),
        T.StructField("domain_id", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

WORKLIST_SCHEMA = T.StructType(
    [
        T.StructField("position", T.LongType()),
        T.StructField("concept_set_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("clinical_prompt", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

MODELS_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("deployment", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("is_default", T.BooleanType()),
        T.StructField("listed_at", T.TimestampType()),
    ]
)

CALL_LOG_SCHEMA = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("task_id", T.LongType()),
        T.StructField("concept_set_id", T.LongType()),
        T.StructField("concept_id", T.LongType()),
        T.StructField("llm_model", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("raw_llm_output", T.StringType()),
        T.StructField("call_error", T.StringType()),
    ]
)

CALL_USAGE_SCHEMA = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("prompt_tokens", T.LongType()),
        T.StructField("completion_tokens", T.LongType()),
        T.StructField("metered_at", T.TimestampType()),
    ]
)

# The four verdict cells read from a model's one-row Markdown table.
VERDICT_FIELDS = ("relevance_score", "reasoning", "commentary", "looked_up_ancestor")

# One review record per task: what a model said about one prepared term.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("concept_id", T.LongType()),
        T.StructField("concept_name", T.StringType()),
        T.StructField("llm_model", T.StringType()),
        T.StructField("relevance_score", T.StringType()),
        T.StructField("reasoning", T.StringType()),
        T.StructField("commentary", T.StringType()),
        T.StructField("looked_up_ancestor", T.StringType()),
        T.StructField("raw_llm_output", T.StringType()),
        T.StructField("raw_llm_input", T.StringType()),
        T.StructField("processing_error", T.StringType()),
        T.StructField("parse_error", T.StringType()),
        T.StructField("parse_success", T.BooleanType()),
    ]
)

# The stored results table: condition and set first, then the record.
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("condition", T.StringType()),
        T.StructField("concept_set_id", T.LongType()),
        *RECORD_SCHEMA.fields,
    ]
)
# Ids keep the type that the reviewed tables give them: numbers or text.
ID_COLUMNS = ("concept_set_id", "concept_id")
RESULT_COLUMNS = tuple(RESULT_SCHEMA.fieldNames())
RECORD_COLUMNS = tuple(RECORD_SCHEMA.fieldNames())
