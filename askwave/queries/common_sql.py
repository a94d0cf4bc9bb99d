"""Shared SQL fragments for the DuckDB reference queries.

The statements are deliberately naive: they score every pair and sort whole groups. They share no
code with the library, so they can validate it independently on small datasets.
"""

from __future__ import annotations

WHITE_SPACE = r"\t\n\v\f\r\x{85}\p{Z}"
IS_COMPLETE = "question IS NOT NULL AND answer IS NOT NULL AND link IS NOT NULL"
IS_TEST_SPLIT = "md5('42:' || qa_id) < '33333333'"


def cleaned(text: str, keep_later_questions: bool = False) -> str:
    sql = f"lower(regexp_replace({text}, '<[^>]+>', '', 'g'))"
    sql = rf"regexp_replace({sql}, '(?m)^https?://.*[\r\n]*', '', 'g')"
    sql = rf"regexp_replace({sql}, '[^\p{{L}}\p{{N}}_.:,?]', ' ', 'g')"
    if not keep_later_questions:
        sql = rf"regexp_replace({sql}, '([.?])(?:[^.?]*\?)+', '\1', 'g')"
    return rf"regexp_replace(trim(regexp_replace({sql}, ' +', ' ', 'g')), '\.{{2,3}}', '.', 'g')"


def terms(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}_]{{2,}}')"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def utc_day(ts: str) -> str:
    return f"make_timestamp(epoch_us({ts}))::DATE"


def vocabulary(table: str, text: str) -> str:
    return f"""
        SELECT term, count(*) AS df, ln((1 + (SELECT count(*) FROM {table})) / (1 + count(*))) + 1 AS idf
        FROM (SELECT unnest(list_distinct({terms(text)})) AS term FROM {table}) GROUP BY term"""


def vectors(table: str, key: str, text: str, vocabulary_table: str) -> str:
    """Build a TF-IDF query for ``id, term, tf, idf``, ``plain_weight`` (IDF applied once) and ``weight`` (twice)."""
    return f"""
        SELECT id, term, tf, idf,
               tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY id)) AS plain_weight,
               tf * idf * idf / sqrt(sum(pow(tf * idf * idf, 2)) OVER (PARTITION BY id)) AS weight
        FROM (SELECT id, term, count(*) AS tf
              FROM (SELECT {key} AS id, unnest({terms(text)}) AS term FROM {table}) GROUP BY ALL)
        JOIN {vocabulary_table} USING (term)"""


def index(pairs_table: str = "qa_pairs", held_out: str = IS_TEST_SPLIT) -> str:
    """Build the ``train, test, vocabulary, answer_vocabulary`` and ``stored`` CTEs."""
    return f"""
    train AS (SELECT * FROM {pairs_table} WHERE {IS_COMPLETE} AND NOT ({held_out})),
    test AS (SELECT * FROM {pairs_table} WHERE {IS_COMPLETE} AND ({held_out})),
    vocabulary AS ({vocabulary("train", cleaned("question"))}),
    answer_vocabulary AS ({vocabulary("train", "answer")}),
    stored AS ({vectors("train", "qa_id", cleaned("question"), "vocabulary")})"""


def matches(questions_sql: str, stored_weight_col: str = "weight") -> str:
    """Build the ``asked, asked_terms, scores`` and ``best`` CTEs from a query that returns ``query_id, text``."""
    return f"""
    asked AS ({questions_sql}),
    asked_terms AS ({vectors("asked", "query_id", cleaned("text"), "vocabulary")}),
    scores AS (
        SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, qa_id))::INT AS position
        FROM (SELECT a.id AS query_id, s.id AS qa_id, sum(a.plain_weight * s.{stored_weight_col}) AS score
              FROM asked_terms a JOIN stored s USING (term) GROUP BY ALL)),
    best AS (
        SELECT m.*, round(score, 9) >= 0.6 AS confident, t.question AS matched_question, t.answer, t.link
        FROM (SELECT a.*, coalesce(s.qa_id, (SELECT min(qa_id) FROM train)) AS qa_id, coalesce(s.score, 0) AS score
              FROM asked a LEFT JOIN (SELECT * FROM scores WHERE position = 1) s USING (query_id)) m
        LEFT JOIN train t USING (qa_id))"""


EVALUATED = f"""
    {matches("SELECT qa_id AS query_id, question AS text FROM test")},
    answer_cosines AS (
        SELECT id, sum(a.plain_weight * b.plain_weight) AS cosine
        FROM ({vectors("test", "qa_id", "answer", "answer_vocabulary")}) a
        JOIN ({vectors("best", "query_id", "answer", "answer_vocabulary")}) b USING (id, term) GROUP BY id),
    evaluated AS (
        SELECT t.qa_id, b.qa_id AS matched_qa_id, b.score,
               coalesce(b.answer = t.answer AND b.link = t.link, false) AS is_correct,
               coalesce(cosine, 0) AS answer_similarity
        FROM test t JOIN best b ON b.query_id = t.qa_id LEFT JOIN answer_cosines ON id = t.qa_id)"""

EDITED = """
    deciding AS (SELECT * FROM qa_edits
        QUALIFY row_number() OVER (PARTITION BY qa_id ORDER BY ts DESC, edit_id DESC) = 1),
    edited AS (
        SELECT qa_id, question, answer, link, topic, ts AS edited_at, edit_id FROM deciding WHERE NOT is_deleted
        UNION ALL
        SELECT qa_id, question, answer, link, topic, NULL, NULL FROM qa_pairs ANTI JOIN deciding USING (qa_id))"""

CLASSIFIED = """
    classified AS (
        SELECT *, CASE status WHEN 'ok' THEN NULL WHEN 'no_audio' THEN 'Không thu được âm thanh' ELSE text END
            AS message
        FROM (SELECT DISTINCT *,
                     CASE WHEN text IS NULL THEN 'no_audio' WHEN text = '' THEN 'empty'
                          WHEN contains(text, 'Không thể nhận diện') THEN 'unrecognized'
                          WHEN contains(text, 'Lỗi khi kết nối') THEN 'service_error' ELSE 'ok' END AS status
              FROM transcripts))"""

TYPED_MATCHES = f"{index()}, {matches('SELECT query_id, text FROM typed_questions')}"

USABLE = "SELECT query_id, ts, text FROM classified WHERE status = 'ok'"
SPOKEN_MATCHES = f"{CLASSIFIED}, {index()}, {matches(USABLE)}"

MERGED = f"""
    {SPOKEN_MATCHES},
    last_results AS (
        SELECT * FROM fallback_replies
        QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY ts DESC, reply_id DESC) = 1),
    merged AS (
        SELECT query_id,
               CASE WHEN confident THEN 'corpus' WHEN reply IS NOT NULL THEN 'replied'
                    WHEN reply_id IS NOT NULL THEN 'failed' ELSE 'pending' END AS route,
               text AS input_question,
               if(confident, matched_question, text) AS matched_question,
               if(confident, answer, coalesce(reply, error)) AS answer,
               if(confident, link, '') AS link,
               if(NOT confident AND reply IS NOT NULL, 0, score) AS similarity_score
        FROM best LEFT JOIN last_results USING (query_id))"""

VALID_EDGES = (
    "SELECT src, dst FROM page_links WHERE src IS NOT NULL AND dst IS NOT NULL"
)
CRAWLED_EDGES = f"""
    SELECT fields[1] AS src, fields[2] AS dst
    FROM (SELECT regexp_extract_all(line, '[^{WHITE_SPACE}]+') AS fields FROM edge_lines) WHERE len(fields) >= 2"""

FIRST_SOURCE_RESTARTS = "SELECT 0 AS run, 0.85::DOUBLE AS d, min(source_page) AS page, 1::DOUBLE AS weight FROM source_pages"


def graph(edges_sql: str = VALID_EDGES) -> str:
    """Build the ``edges, pages`` and ``links`` CTEs."""
    return f"""
    edges AS ({edges_sql}),
    pages AS (SELECT src AS page FROM edges UNION SELECT dst FROM edges),
    links AS MATERIALIZED (
        SELECT src, dst, count(*) AS n_links, count(*) / sum(count(*)) OVER (PARTITION BY src) AS share
        FROM edges GROUP BY src, dst)"""


def pagerank_ctes(
    restarts_sql: str = FIRST_SOURCE_RESTARTS,
    max_steps: int = 100,
    edges_sql: str = VALID_EDGES,
) -> str:
    """Build the ``graph`` CTEs, ``trace`` and final ``ranks`` from a query that returns ``run, d, page, weight``."""
    return f"""
    {graph(edges_sql)},
    wanted AS MATERIALIZED ({restarts_sql}),
    restarts AS MATERIALIZED (SELECT * FROM wanted SEMI JOIN pages USING (page)),
    walk AS (
        SELECT run, d, 0 AS step, page, weight AS rank FROM restarts
        UNION ALL
        SELECT run, d, step + 1, page, sum(rank) FROM (
            SELECT run, d, step, dst AS page, d * rank * share AS rank FROM walk JOIN links ON page = src
            UNION ALL
            SELECT run, d, step, page, (1 - d) * weight FROM (SELECT DISTINCT run, step FROM walk)
            JOIN restarts USING (run))
        WHERE step < {max_steps} GROUP BY run, d, step, page),
    measured AS (
        SELECT run, step, max(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) AS change,
               sum(a.rank) AS total_rank, count(*) FILTER (a.rank > 0) AS n_reached
        FROM walk a FULL JOIN (SELECT run, step + 2 AS step, page, rank FROM walk) b USING (run, step, page)
        GROUP BY run, step),
    all_steps AS (
        SELECT run, step::INT AS step, if(step >= 2, if(change >= 1e-12, change, 0), NULL) AS max_change,
               coalesce(total_rank, 0) AS total_rank, coalesce(n_reached, 0) AS n_reached,
               step >= 2 AND coalesce(change, 0) < 1e-6 AS converged
        FROM (SELECT run, unnest(generate_series(1, {max_steps})) AS step FROM (SELECT DISTINCT run FROM wanted))
        LEFT JOIN measured USING (run, step) WHERE EXISTS (FROM edges)),
    stops AS (SELECT run, coalesce(min(step) FILTER (converged), {max_steps}) AS last_step FROM all_steps GROUP BY run),
    trace AS (SELECT * FROM all_steps JOIN stops USING (run) WHERE step <= last_step),
    ranks AS (
        SELECT run, page, coalesce(rank, 0) AS rank, step AS iterations, converged, total_rank
        FROM (SELECT * FROM trace, pages WHERE step = last_step) LEFT JOIN walk USING (run, step, page))"""


LEDGER = """
    ledger AS (
        SELECT *, coalesce(sum(n_bytes) OVER earlier, 0)::BIGINT AS byte_offset,
               last(ts) OVER earlier AS previous_ts, max(ts) OVER earlier AS latest_ts
        FROM (SELECT DISTINCT recording_id, seq, ts, sender, coalesce(hex(payload), '') AS digits,
                     coalesce(octet_length(payload), 0)::INT AS n_bytes FROM audio_packets)
        WINDOW earlier AS (PARTITION BY recording_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


def recordings(packets_table: str = "ledger") -> str:
    """Build the ``recordings`` CTE, with the audio of the full frames hex-encoded in ``digits``."""
    return f"""
    recordings AS (
        SELECT recording_id, count(*) AS n_packets, (sum(n_bytes) // 2048)::BIGINT AS n_frames,
               (sum(n_bytes) % 2048)::INT AS leftover_bytes, n_frames >= 156 AS complete,
               count(*) FILTER (n_bytes <> 2048) AS n_irregular,
               left(string_agg(digits, '' ORDER BY seq), n_frames * 4096) AS digits
        FROM {packets_table} WHERE byte_offset < 319488 GROUP BY recording_id)"""
