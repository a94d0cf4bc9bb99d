"""DuckDB reference SQL for the evaluation queries."""

from askwave.queries.common_sql import EDITED, EVALUATED, TYPED_MATCHES, index, matches

EVALUATE_PREDICTIONS = f"WITH {index()}, {EVALUATED} SELECT * FROM evaluated"

METRIC_AGGREGATES = """count(*) AS n_test, count(*) FILTER (is_correct) AS n_correct,
       100 * avg(is_correct::INT) AS precision_at_1, avg(answer_similarity) AS avg_similarity"""

EVALUATION_METRICS = (
    f"WITH {index()}, {EVALUATED} SELECT {METRIC_AGGREGATES} FROM evaluated"
)

EVALUATION_BY_TOPIC = f"""
WITH {index()}, {EVALUATED}
SELECT 'all' AS scope, '' AS topic, {METRIC_AGGREGATES} FROM evaluated
UNION ALL
SELECT 'topic', coalesce(topic, ''), {METRIC_AGGREGATES} FROM evaluated JOIN test USING (qa_id) GROUP BY 2"""

RANKING_METRICS = f"""
WITH {index()}, {EVALUATED},
rights AS (SELECT test.qa_id AS query_id, train.qa_id FROM test JOIN train USING (answer, link)),
outcomes AS (
    SELECT query_id, count(qa_id) > 0 AS answerable, min(position) AS position
    FROM asked LEFT JOIN rights USING (query_id) LEFT JOIN scores USING (query_id, qa_id) GROUP BY query_id)
SELECT k, count(query_id) AS n_test, count(*) FILTER (answerable) AS n_answerable,
       count(*) FILTER (position <= k) AS n_hits, n_hits / nullif(n_test, 0) AS hit_rate,
       sum(if(position <= k, 1 / position, 0)) / nullif(n_test, 0) AS mrr
FROM (SELECT unnest([1, 3, 5, 10]) AS k) LEFT JOIN outcomes ON true GROUP BY k"""

THRESHOLD_SWEEP = f"""
WITH {index()}, {EVALUATED}
SELECT threshold_pct, count(*) FILTER (served) AS n_served, count(*) FILTER (NOT served) AS n_fallback,
       count(*) FILTER (served AND is_correct) AS n_correct, 100 * n_correct / nullif(n_served, 0) AS served_precision
FROM (SELECT *, round(score, 9) >= threshold_pct / 100 AS served
      FROM (SELECT unnest(generate_series(0, 100, 5))::INT AS threshold_pct) LEFT JOIN evaluated ON true)
GROUP BY threshold_pct"""

FOLD = "('0x' || left(md5('42:' || qa_id), 8))::BIGINT % 5"

CROSS_VALIDATE = " UNION ALL ".join(f"""
    SELECT * FROM (
        WITH {index(held_out=f"{FOLD} = {fold}")}, {EVALUATED}
        SELECT {fold} AS fold, (SELECT count(*) FROM train) AS n_train, n_test,
               if(EXISTS (FROM train), precision_at_1, NULL) AS precision_at_1,
               if(EXISTS (FROM train), avg_similarity, NULL) AS avg_similarity
        FROM (SELECT {METRIC_AGGREGATES} FROM evaluated))""" for fold in range(5))

SHADOWED_ANSWERS = f"""
WITH {index()}, {matches("SELECT qa_id AS query_id, question AS text FROM train")}
SELECT own.qa_id,
       CASE WHEN own.qa_id NOT IN (SELECT id FROM stored) THEN 'no_terms' WHEN NOT confident THEN 'weak'
            WHEN own.answer <> best.answer OR own.link <> best.link THEN 'other_answer' END AS reason,
       best.qa_id AS matched_qa_id, score
FROM train own JOIN best ON query_id = own.qa_id WHERE reason IS NOT NULL"""

ANSWER_CHANGES_AFTER_EDITS = f"""
SELECT query_id,
       CASE WHEN b.confident AND NOT a.confident THEN 'gained' WHEN a.confident AND NOT b.confident THEN 'lost'
            WHEN a.confident AND (a.answer <> b.answer OR a.link <> b.link) THEN 'different' END AS change,
       a.qa_id AS old_qa_id, a.score AS old_score, b.qa_id AS new_qa_id, b.score AS new_score
FROM (WITH {TYPED_MATCHES} FROM best) a
JOIN (WITH {EDITED}, {index("edited")}, {matches("SELECT query_id, text FROM typed_questions")}
    FROM best) b USING (query_id)
WHERE change IS NOT NULL"""
