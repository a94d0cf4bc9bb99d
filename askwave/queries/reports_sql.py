"""DuckDB reference SQL for the usage reports."""

from askwave.queries.common_sql import (
    CLASSIFIED,
    MERGED,
    SPOKEN_MATCHES,
    USABLE,
    cleaned,
    index,
    terms,
    utc_day,
)

DAILY_SERVICE_REPORT = f"""
WITH {MERGED}
SELECT {utc_day("c.ts")} AS day, count(*) AS n_requests, count(*) FILTER (status <> 'ok') AS n_unusable,
       count(*) FILTER (route = 'corpus') AS n_corpus, count(*) FILTER (route = 'replied') AS n_replied,
       count(*) FILTER (route = 'failed') AS n_failed, count(*) FILTER (route = 'pending') AS n_pending,
       avg(score) AS avg_score
FROM classified c LEFT JOIN merged USING (query_id) LEFT JOIN best USING (query_id) GROUP BY 1"""

FALLBACK_SERVICE_REPORT = f"""
WITH {CLASSIFIED},
calls AS (
    SELECT query_id, {utc_day("c.ts")} AS day, count(*) AS n_calls, count(*) FILTER (reply IS NULL) AS n_failed,
           min(greatest(epoch_us(r.ts) - epoch_us(c.ts), 0) / 1e6) FILTER (reply IS NOT NULL) AS wait
    FROM classified c JOIN (SELECT DISTINCT * FROM fallback_replies) r USING (query_id) GROUP BY 1, 2)
SELECT day, count(*) AS n_queries, sum(n_calls)::BIGINT AS n_calls, sum(n_failed)::BIGINT AS n_failed_calls,
       count(wait) AS n_answered, median(wait) AS median_wait_s, max(wait) AS max_wait_s
FROM calls GROUP BY day"""

UNANSWERED_QUESTIONS = f"""
WITH {SPOKEN_MATCHES}
SELECT question_processed, count(*) AS n_asked, min(ts) AS first_ts, max(ts) AS last_ts,
       min(qa_id) FILTER (score > 0) AS nearest_qa_id, max(score) AS best_score
FROM (SELECT *, {cleaned("text")} AS question_processed FROM best WHERE NOT confident)
WHERE question_processed <> '' GROUP BY 1"""

UNKNOWN_TERMS = f"""
WITH {CLASSIFIED}, {index()},
questions AS (SELECT query_id, text, true AS typed FROM typed_questions
              UNION ALL SELECT query_id, text, false FROM ({USABLE}))
SELECT term, count(DISTINCT query_id) FILTER (typed) AS n_typed,
       count(DISTINCT query_id) FILTER (NOT typed) AS n_spoken,
       count(*) AS n_occurrences, term IN (SELECT term FROM answer_vocabulary) AS in_answers
FROM (SELECT query_id, typed, unnest({terms(cleaned("text"))}) AS term FROM questions)
ANTI JOIN vocabulary USING (term) GROUP BY term"""

LINK_USAGE = f"""
WITH {SPOKEN_MATCHES}
SELECT link, n_pairs, count(query_id) AS n_served, avg(score) AS avg_score, max(ts) AS last_served
FROM (SELECT link, count(*) AS n_pairs FROM train GROUP BY link) LEFT JOIN (FROM best WHERE confident) USING (link)
GROUP BY link, n_pairs"""

SPOKEN_QUESTIONS = f"""
WITH {CLASSIFIED}
SELECT * FROM (SELECT {utc_day("ts")} AS day, {cleaned("text")} AS question_processed FROM ({USABLE}))
WHERE question_processed <> ''"""
