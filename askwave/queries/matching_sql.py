"""DuckDB reference SQL for the matching queries."""

from askwave.queries.common_sql import (
    TYPED_MATCHES,
    index,
    matches,
    pagerank_ctes,
    strip_whitespace,
)

DROP_BLANK_QUERIES = f"SELECT * FROM (SELECT query_id, {strip_whitespace('text')} AS text FROM typed_questions) WHERE text <> ''"

VECTORIZE_QUERIES = f"WITH {TYPED_MATCHES} SELECT id AS query_id, term, tf, plain_weight AS weight FROM asked_terms"

BEST_MATCH = f"""
WITH {TYPED_MATCHES}
SELECT query_id, qa_id, text AS input_question, matched_question, answer, link, score AS similarity_score FROM best"""

SHARED_TERMS = """
    shared AS (
        SELECT query_id, a.term, qa_id, a.plain_weight AS query_weight, s.weight AS stored_weight, s.plain_weight
        FROM best JOIN asked_terms a ON a.id = query_id JOIN stored s ON s.id = qa_id AND s.term = a.term),
    alike AS (SELECT query_id, sum(query_weight * plain_weight) AS cosine FROM shared GROUP BY query_id)"""

RESCORE_MATCHES = f"""
WITH {TYPED_MATCHES}, {SHARED_TERMS}
SELECT query_id, qa_id, score, coalesce(cosine, 0) AS similarity_score FROM best LEFT JOIN alike USING (query_id)"""

EXPLAIN_MATCHES = f"""
WITH {TYPED_MATCHES}, {SHARED_TERMS}
SELECT * EXCLUDE (plain_weight), query_weight * stored_weight AS contribution FROM shared"""

TOP_MATCHES = f"""
WITH {TYPED_MATCHES}
SELECT query_id, position, qa_id, link, score FROM scores JOIN train USING (qa_id) WHERE position <= 5"""

MATCHES_ABOVE_THRESHOLD = f"WITH {TYPED_MATCHES} SELECT query_id, qa_id, score FROM scores WHERE round(score, 9) >= 0.6"

RELATED_QUESTIONS = f"""
WITH {index()}, {matches("SELECT qa_id AS query_id, question AS text FROM train")}
SELECT * FROM (
    SELECT query_id AS qa_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY s.position))::INT AS position,
           s.qa_id AS related_qa_id, score
    FROM scores s JOIN train own ON own.qa_id = query_id JOIN train other ON other.qa_id = s.qa_id
    WHERE own.link <> other.link)
WHERE position <= 3"""

COMPARE_WEIGHTINGS = f"""
SELECT query_id, a.qa_id, a.score, b.qa_id AS plain_qa_id, b.score AS plain_score,
       a.qa_id IS DISTINCT FROM b.qa_id AS match_changed, a.confident <> b.confident AS route_changed
FROM (WITH {TYPED_MATCHES} FROM best) a
JOIN (WITH {index()}, {matches("SELECT query_id, text FROM typed_questions", "plain_weight")}
    FROM best) b USING (query_id)"""

RERANK_MATCHES_BY_PAGE_RANK = f"""
WITH RECURSIVE {TYPED_MATCHES}, {pagerank_ctes()}
SELECT query_id, qa_id, link, score, coalesce(rank, 0) AS page_rank, position <> 1 AS changed
FROM scores JOIN train USING (qa_id) LEFT JOIN ranks ON page = link
WHERE round(score, 9) >= 0.6
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY round(page_rank, 12) DESC, position) = 1"""
