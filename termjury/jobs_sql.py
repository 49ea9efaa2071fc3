"""What the jobs of :mod:`termjury.jobs` compute, stated as SQL.

Each statement reads the review tables as views under their own names
(``concept_candidates``, ``condition_worklist``, ``grader_models``,
``model_replies``, ``review_results``) and returns the job's rows.  Tests run
them on DuckDB and compare with the Spark jobs.
"""

# Membership types of the single-set and the worklist defaults.
SINGLE_TYPES = "('recommended', 'resolved_standard', 'resolved_source')"
MULTI_TYPES = "('resolved_standard', 'resolved_source')"

TERM_TEXT = (
    "'concept_name: \"' || coalesce(concept_name, '') || '\"; concept_synonym: \"' "
    "|| coalesce(synonyms, concept_name, '') || '\"; concept_ancestor: \"' "
    "|| coalesce(ancestors, concept_name, '') || '\"'"
)

CONDITIONS = """
SELECT w.position, w.concept_set_id, coalesce(w.name, 'Unknown') AS name,
       coalesce(w.clinical_prompt, '') AS clinical_prompt
FROM condition_worklist w
WHERE w.position = (SELECT min(x.position) FROM condition_worklist x
                    WHERE x.concept_set_id = w.concept_set_id)
"""

PREPARED_ALL_TERMS = f"""
SELECT DISTINCT concept_set_id, concept_id, concept_name, synonyms, ancestors
FROM concept_candidates
WHERE type IN {MULTI_TYPES}
  AND concept_set_id IN (SELECT concept_set_id FROM condition_worklist)
"""

DEFAULT_MODELS = "SELECT DISTINCT model_name FROM grader_models WHERE is_default"

HEAD_SET = "(SELECT concept_set_id FROM condition_worklist ORDER BY position LIMIT 1)"

CANDIDATE_COLUMNS = (
    "concept_id, concept_name, synonyms, ancestors, type, concept_set_id, "
    "vocabulary_id, concept_code, domain_id, exported_at"
)
RESULT_COLUMNS = (
    "condition, concept_set_id, concept_id, concept_name, llm_model, relevance_score, "
    "reasoning, commentary, looked_up_ancestor, raw_llm_output, raw_llm_input, "
    "processing_error, parse_error, parse_success"
)

DISTINCT_REPLIES = """
SELECT * FROM model_replies
QUALIFY row_number() OVER (PARTITION BY reply_id ORDER BY reply_id) = 1
"""

LOAD_CONCEPTS_SQL = f"SELECT {CANDIDATE_COLUMNS} FROM concept_candidates"

VALIDATE_CONCEPTS_SQL = """
SELECT * FROM (VALUES ('concept_id', true), ('concept_name', true), ('synonyms', true),
                      ('ancestors', true), ('type', true), ('concept_set_id', true))
     AS t(column_name, present)
"""

FILTER_CONCEPTS_SQL = f"""
SELECT {CANDIDATE_COLUMNS} FROM concept_candidates
WHERE concept_set_id = {HEAD_SET} AND type IN {SINGLE_TYPES}
"""

DISTINCT_CONCEPTS_SQL = f"""
SELECT DISTINCT concept_id, concept_name, synonyms, ancestors FROM ({FILTER_CONCEPTS_SQL})
"""

CONCEPT_TEXT_SQL = f"SELECT concept_id, concept_set_id, type, {TERM_TEXT} AS text FROM concept_candidates"

PREPARE_CONCEPTS_SQL = f"""
SELECT concept_id, concept_name, {TERM_TEXT} AS text FROM ({DISTINCT_CONCEPTS_SQL})
"""

PREPARE_ALL_SETS_SQL = f"""
SELECT concept_set_id, concept_id, concept_name, {TERM_TEXT} AS text FROM ({PREPARED_ALL_TERMS})
"""

JOIN_CONDITIONS_SQL = f"""
SELECT c.position, c.concept_set_id, c.name AS condition, c.clinical_prompt,
       k.concept_id, k.concept_name, k.synonyms, k.ancestors, k.type
FROM ({CONDITIONS}) c JOIN concept_candidates k ON k.concept_set_id = c.concept_set_id
"""

FAN_OUT_MODELS_SQL = f"""
SELECT p.concept_set_id, p.concept_id, p.concept_name, p.text, m.model_name AS llm_model
FROM ({PREPARE_ALL_SETS_SQL}) p CROSS JOIN ({DEFAULT_MODELS}) m
"""

SELECT_MODELS_SQL = "SELECT model_name, deployment, temperature FROM grader_models WHERE is_default"

LOAD_CONDITIONS_SQL = CONDITIONS

LOAD_RESULTS_SQL = f"SELECT {RESULT_COLUMNS} FROM review_results"

PROCESSED_SETS_SQL = "SELECT DISTINCT concept_set_id FROM review_results"

PENDING_CONDITIONS_SQL = f"""
SELECT * FROM ({CONDITIONS}) c
WHERE NOT EXISTS (SELECT 1 FROM review_results r WHERE r.concept_set_id = c.concept_set_id)
"""

SETS_WITHOUT_CONCEPTS_SQL = f"""
SELECT c.position, c.concept_set_id, c.name,
       (SELECT count(*) FROM concept_candidates k WHERE k.concept_set_id = c.concept_set_id)
         AS candidate_rows
FROM ({CONDITIONS}) c
WHERE NOT EXISTS (SELECT 1 FROM concept_candidates k
                  WHERE k.concept_set_id = c.concept_set_id AND k.type IN {MULTI_TYPES})
"""

WORKLIST_STATUS_SQL = f"""
SELECT position, concept_set_id, name, stored_rows, prepared_rows,
       CASE WHEN stored_rows > 0 THEN 'done' WHEN prepared_rows = 0 THEN 'empty'
            ELSE 'pending' END AS status
FROM (
  SELECT c.*,
    (SELECT count(*) FROM review_results r WHERE r.concept_set_id = c.concept_set_id) AS stored_rows,
    (SELECT count(*) FROM ({PREPARED_ALL_TERMS}) p WHERE p.concept_set_id = c.concept_set_id)
      AS prepared_rows
  FROM ({CONDITIONS}) c
)
"""

CONFLICTING_CONCEPT_NAMES_SQL = """
SELECT concept_id,
       list_sort(list(DISTINCT concept_name) FILTER (WHERE concept_name IS NOT NULL)) AS names,
       count(DISTINCT concept_name) AS name_count,
       count(DISTINCT concept_set_id) AS sets,
       bool_or(concept_name IS NULL) AS has_null
FROM concept_candidates GROUP BY concept_id HAVING count(DISTINCT concept_name) >= 2
"""

TYPE_FILTER_REPORT_SQL = f"""
SELECT concept_set_id, type, count(*) AS rows,
       coalesce(type IN {SINGLE_TYPES}, false) AS kept_single,
       coalesce(type IN {MULTI_TYPES}, false) AS kept_multi
FROM concept_candidates GROUP BY concept_set_id, type
"""

DUPLICATE_CANDIDATES_SQL = f"""
WITH kept AS (SELECT * FROM concept_candidates WHERE type IN {SINGLE_TYPES})
SELECT s.concept_set_id, s.rows, coalesce(f.n, 0) AS filtered_rows,
       coalesce(p.n, 0) AS prepared_rows, coalesce(f.n, 0) - coalesce(p.n, 0) AS merged_rows
FROM (SELECT concept_set_id, count(*) AS rows FROM concept_candidates GROUP BY 1) s
LEFT JOIN (SELECT concept_set_id, count(*) AS n FROM kept GROUP BY 1) f USING (concept_set_id)
LEFT JOIN (SELECT concept_set_id, count(*) AS n FROM
             (SELECT DISTINCT concept_set_id, concept_id, concept_name, synonyms, ancestors FROM kept)
           GROUP BY 1) p USING (concept_set_id)
"""

SHARED_CONCEPTS_SQL = """
SELECT concept_id, count(DISTINCT concept_set_id) AS sets,
       list_sort(list(DISTINCT concept_set_id)) AS set_ids
FROM concept_candidates GROUP BY concept_id HAVING count(DISTINCT concept_set_id) >= 2
"""

MODEL_COVERAGE_SQL = """
WITH d AS (SELECT list_sort(list(DISTINCT model_name)) AS defaults FROM grader_models WHERE is_default),
     s AS (SELECT concept_set_id, list_sort(list(DISTINCT llm_model)) AS models
           FROM review_results GROUP BY concept_set_id)
SELECT s.concept_set_id, s.models,
       list_sort(list_filter(d.defaults, lambda x: NOT list_contains(s.models, x))) AS missing_defaults,
       list_sort(list_filter(s.models, lambda x: NOT list_contains(d.defaults, x))) AS extra_models
FROM s, d
"""

RECONCILE_COUNTS_SQL = """
SELECT r.concept_set_id, coalesce(p.n, 0) AS candidate_pairs, r.n AS result_rows,
       coalesce(p.n, 0) = r.n AS matches
FROM (SELECT concept_set_id, count(*) AS n FROM review_results GROUP BY 1) r
LEFT JOIN (SELECT concept_set_id, count(*) AS n FROM
             (SELECT DISTINCT concept_set_id, concept_id, concept_name FROM concept_candidates)
           GROUP BY 1) p USING (concept_set_id)
"""

ATTACH_CONCEPT_NAMES_SQL = """
SELECT r.condition, r.concept_set_id, r.concept_id, coalesce(r.concept_name, n.name) AS concept_name,
       r.llm_model, r.relevance_score, r.reasoning, r.commentary, r.looked_up_ancestor,
       r.raw_llm_output, r.raw_llm_input, r.processing_error, r.parse_error, r.parse_success
FROM review_results r
LEFT JOIN (SELECT concept_id, min(concept_name) AS name FROM concept_candidates GROUP BY 1) n
  ON n.concept_id = r.concept_id
"""

MISATTACHED_NAMES_SQL = """
WITH s AS (SELECT concept_set_id, concept_id, concept_name, count(*) AS rows
           FROM review_results WHERE concept_name IS NOT NULL GROUP BY 1, 2, 3),
     c AS (SELECT concept_set_id, concept_id,
                  list_sort(list(DISTINCT concept_name) FILTER (WHERE concept_name IS NOT NULL))
                    AS candidate_names
           FROM concept_candidates GROUP BY 1, 2)
SELECT s.concept_set_id, s.concept_id, s.concept_name, s.rows,
       coalesce(c.candidate_names, []) AS candidate_names
FROM s LEFT JOIN c ON c.concept_set_id = s.concept_set_id AND c.concept_id = s.concept_id
WHERE NOT coalesce(list_contains(c.candidate_names, s.concept_name), false)
"""

FAILED_REVIEWS_SQL = """
SELECT condition, concept_set_id, concept_id, concept_name, llm_model, processing_error,
       parse_error, raw_llm_output
FROM review_results WHERE NOT parse_success
"""

SCORE_DISTRIBUTION_SQL = """
SELECT llm_model, relevance_score, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY llm_model) AS share
FROM review_results WHERE parse_success GROUP BY llm_model, relevance_score
"""

MODEL_AGREEMENT_SQL = """
SELECT concept_set_id, prompt, concept_ids, models, scores,
       models >= 2 AND len(scores) = 1 AS agree
FROM (
  SELECT concept_set_id, raw_llm_input AS prompt,
         list_sort(list(DISTINCT concept_id)) AS concept_ids,
         count(DISTINCT llm_model) FILTER (WHERE parse_success) AS models,
         coalesce(list_sort(list(DISTINCT relevance_score) FILTER (WHERE parse_success)), [])
           AS scores
  FROM review_results GROUP BY concept_set_id, raw_llm_input
)
"""

REVIEW_FAILURES_SQL = """
SELECT concept_set_id, llm_model, count(*) AS rows,
       count(*) FILTER (WHERE NOT parse_success) AS failed,
       count(*) FILTER (WHERE NOT parse_success AND processing_error <> '' AND parse_error = '')
         AS failed_calls,
       count(*) FILTER (WHERE NOT parse_success AND parse_error <> '') AS failed_parse,
       count(*) FILTER (WHERE parse_success AND (processing_error <> '' OR parse_error <> ''))
         AS recovered
FROM review_results GROUP BY concept_set_id, llm_model
"""

REVIEW_PROGRESS_SQL = f"""
WITH t AS (SELECT p.concept_set_id, m.model_name AS llm_model, count(*) AS tasks
           FROM ({PREPARED_ALL_TERMS}) p CROSS JOIN ({DEFAULT_MODELS}) m GROUP BY 1, 2),
     c AS (SELECT concept_set_id, llm_model, count(*) AS completed FROM review_results GROUP BY 1, 2)
SELECT coalesce(t.concept_set_id, c.concept_set_id) AS concept_set_id,
       coalesce(t.llm_model, c.llm_model) AS llm_model,
       coalesce(t.tasks, 0) AS tasks, coalesce(c.completed, 0) AS completed,
       CASE WHEN coalesce(t.tasks, 0) > 0 THEN 100.0 * coalesce(c.completed, 0) / t.tasks END
         AS percent
FROM t FULL OUTER JOIN c ON t.concept_set_id = c.concept_set_id AND t.llm_model = c.llm_model
"""

CALL_ERROR_SUMMARY_SQL = f"""
SELECT llm_model, call_error, count(*) AS failures, count(DISTINCT task_id) AS tasks
FROM ({DISTINCT_REPLIES}) WHERE call_error IS NOT NULL GROUP BY llm_model, call_error
"""

CALL_LATENCY_SQL = f"""
WITH l AS (
  SELECT llm_model, epoch_us(received_at) - epoch_us(requested_at) AS us
  FROM ({DISTINCT_REPLIES}) WHERE received_at IS NOT NULL
), r AS (
  SELECT llm_model, us, row_number() OVER (PARTITION BY llm_model ORDER BY us) AS k,
         count(*) OVER (PARTITION BY llm_model) AS n
  FROM l
)
SELECT llm_model, count(*) AS replies, avg(us) / 1e6 AS mean_seconds,
       min(us) FILTER (WHERE k >= ceil(0.5 * n)) / 1e6 AS p50_seconds,
       min(us) FILTER (WHERE k >= ceil(0.95 * n)) / 1e6 AS p95_seconds,
       max(us) / 1e6 AS max_seconds
FROM r GROUP BY llm_model
"""

# Job name -> the SQL stating its rows.
MODEL_COST_REPORT_SQL = """
WITH log AS (SELECT DISTINCT reply_id, llm_model, raw_llm_output FROM model_replies),
meter AS (SELECT DISTINCT reply_id, prompt_tokens, completion_tokens FROM call_usage),
joined AS (SELECT l.reply_id AS logged, m.reply_id AS metered, llm_model, raw_llm_output, prompt_tokens, completion_tokens
           FROM log l FULL JOIN meter m ON l.reply_id = m.reply_id),
a AS (SELECT llm_model, count(logged) AS calls, count(metered) AS metered_calls, sum(prompt_tokens) AS prompt_tokens,
             sum(completion_tokens) AS completion_tokens, sum(length(raw_llm_output)) AS reply_chars
      FROM joined GROUP BY llm_model),
b AS (SELECT llm_model, count(*) AS stored_rows, sum(length(raw_llm_input)) AS stored_prompt_chars,
             sum(length(raw_llm_output)) AS stored_reply_chars FROM review_results GROUP BY llm_model)
SELECT coalesce(a.llm_model, b.llm_model) AS llm_model, coalesce(calls, 0)::BIGINT AS calls,
       coalesce(metered_calls, 0)::BIGINT AS metered_calls, coalesce(prompt_tokens, 0)::BIGINT AS prompt_tokens,
       coalesce(completion_tokens, 0)::BIGINT AS completion_tokens, coalesce(reply_chars, 0)::BIGINT AS reply_chars,
       coalesce(stored_rows, 0)::BIGINT AS stored_rows, coalesce(stored_prompt_chars, 0)::BIGINT AS stored_prompt_chars,
       coalesce(stored_reply_chars, 0)::BIGINT AS stored_reply_chars
FROM a FULL JOIN b ON a.llm_model = b.llm_model
"""

GRADED = r"""
SELECT *, CASE WHEN parse_success THEN TRY_CAST(regexp_extract(
  relevance_score, '^[\s\x0b\x1c-\x1f\x85\p{Z}*]*([1-5])[\s\x0b\x1c-\x1f\x85\p{Z}*]*$', 1) AS INTEGER) END AS grade
FROM review_results
"""

FINAL_CONCEPT_SETS_SQL = f"""
SELECT concept_set_id, concept_id, min(name) AS concept_name, count(vote) AS votes,
       count(*) FILTER (vote >= 4) AS in_favour,
       CASE WHEN count(*) FILTER (vote >= 4) * 2 > count(vote) THEN 'include'
            WHEN count(*) FILTER (vote >= 4) * 2 < count(vote) THEN 'exclude'
            ELSE 'undecided' END AS decision
FROM (SELECT concept_set_id, concept_id, llm_model, max(grade) AS vote, min(concept_name) AS name
      FROM ({GRADED}) GROUP BY ALL)
GROUP BY concept_set_id, concept_id
"""

GRADER_RELIABILITY_SQL = f"""
WITH votes AS (
  SELECT concept_set_id, raw_llm_input, llm_model, max(grade) AS g FROM ({GRADED}) WHERE grade IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT a.llm_model AS model_a, b.llm_model AS model_b, a.g AS ga, b.g AS gb
  FROM votes a JOIN votes b USING (concept_set_id, raw_llm_input) WHERE a.llm_model < b.llm_model
), counts AS (
  SELECT model_a, model_b, ga, gb, count(*) AS n FROM pairs GROUP BY ALL
), chance AS (
  SELECT a.model_a, a.model_b, sum(a.n * b.n * (a.ga - b.gb) * (a.ga - b.gb)) AS apart
  FROM counts a JOIN counts b ON a.model_a = b.model_a AND a.model_b = b.model_b GROUP BY ALL
)
SELECT p.model_a, p.model_b, count(*) AS prompts, count(*) FILTER (ga = gb) AS same_grade,
       avg(ga - gb) AS mean_difference,
       CASE WHEN any_value(c.apart) != 0
            THEN 1 - avg((ga - gb) * (ga - gb)) / (any_value(c.apart) / (count(*) * count(*))) END AS kappa
FROM pairs p JOIN chance c ON p.model_a = c.model_a AND p.model_b = c.model_b
GROUP BY p.model_a, p.model_b
"""

JOB_SQL = {
    "load_concepts": LOAD_CONCEPTS_SQL,
    "validate_concepts": VALIDATE_CONCEPTS_SQL,
    "filter_concepts": FILTER_CONCEPTS_SQL,
    "distinct_concepts": DISTINCT_CONCEPTS_SQL,
    "concept_text": CONCEPT_TEXT_SQL,
    "prepare_concepts": PREPARE_CONCEPTS_SQL,
    "prepare_all_sets": PREPARE_ALL_SETS_SQL,
    "join_conditions": JOIN_CONDITIONS_SQL,
    "fan_out_models": FAN_OUT_MODELS_SQL,
    "select_models": SELECT_MODELS_SQL,
    "load_conditions": LOAD_CONDITIONS_SQL,
    "load_results": LOAD_RESULTS_SQL,
    "processed_sets": PROCESSED_SETS_SQL,
    "pending_conditions": PENDING_CONDITIONS_SQL,
    "sets_without_concepts": SETS_WITHOUT_CONCEPTS_SQL,
    "worklist_status": WORKLIST_STATUS_SQL,
    "conflicting_concept_names": CONFLICTING_CONCEPT_NAMES_SQL,
    "type_filter_report": TYPE_FILTER_REPORT_SQL,
    "duplicate_candidates": DUPLICATE_CANDIDATES_SQL,
    "shared_concepts": SHARED_CONCEPTS_SQL,
    "model_coverage": MODEL_COVERAGE_SQL,
    "reconcile_counts": RECONCILE_COUNTS_SQL,
    "attach_concept_names": ATTACH_CONCEPT_NAMES_SQL,
    "misattached_names": MISATTACHED_NAMES_SQL,
    "failed_reviews": FAILED_REVIEWS_SQL,
    "score_distribution": SCORE_DISTRIBUTION_SQL,
    "model_agreement": MODEL_AGREEMENT_SQL,
    "final_concept_sets": FINAL_CONCEPT_SETS_SQL,
    "grader_reliability": GRADER_RELIABILITY_SQL,
    "review_failures": REVIEW_FAILURES_SQL,
    "review_progress": REVIEW_PROGRESS_SQL,
    "call_error_summary": CALL_ERROR_SUMMARY_SQL,
    "call_latency": CALL_LATENCY_SQL,
    "model_cost_report": MODEL_COST_REPORT_SQL,
}
