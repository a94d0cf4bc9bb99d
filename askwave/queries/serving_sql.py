"""DuckDB reference SQL for the serving queries."""

from askwave.queries.common_sql import (
    CLASSIFIED,
    LEDGER,
    MERGED,
    SPOKEN_MATCHES,
    cleaned,
    index,
    matches,
    recordings,
    strip_whitespace,
)
from askwave.queries.matching_sql import SHARED_TERMS

CLASSIFY_TRANSCRIPTS = (
    f"WITH {CLASSIFIED} SELECT query_id, status, message FROM classified"
)

ROUTE_BY_CONFIDENCE = f"""
WITH {SPOKEN_MATCHES} SELECT query_id, if(confident, 'corpus', 'fallback') AS route, score AS similarity_score
FROM best"""

LINES_BEFORE_EXIT = f"""
    SELECT query_id, text FROM (SELECT * REPLACE ({strip_whitespace("text")} AS text) FROM typed_questions) WHERE text <> ''
    QUALIFY NOT bool_or(lower(text) = 'exit')
        OVER (PARTITION BY session_id, if(session_id IS NULL, query_id, 0) ORDER BY ts, query_id)"""

ANSWER_TYPED_QUESTIONS = f"""
WITH {index()}, {matches(LINES_BEFORE_EXIT)}, {SHARED_TERMS}
SELECT query_id, qa_id, text AS input_question, matched_question, answer, link, coalesce(cosine, 0) AS similarity_score
FROM best LEFT JOIN alike USING (query_id)"""

ANSWER_TRANSCRIPTS = f"""
WITH {SPOKEN_MATCHES}
SELECT query_id, if(status = 'ok', 'success', 'error') AS status, message,
       best.text AS input_question, matched_question, answer, link, score AS similarity_score
FROM classified LEFT JOIN best USING (query_id)"""

ANSWER_VOICE_REQUESTS = f"""
WITH {MERGED}, {LEDGER}, {recordings()},
heard AS (FROM classified QUALIFY row_number() OVER (PARTITION BY recording_id ORDER BY ts DESC, query_id DESC) = 1)
SELECT r.recording_id, n_frames,
       CASE WHEN NOT complete THEN 'error' WHEN status IS NULL THEN 'pending'
            WHEN status = 'ok' THEN 'success' ELSE 'error' END AS status,
       if(complete, message, 'Không thu được âm thanh') AS message,
       input_question, matched_question, answer, link, similarity_score
FROM recordings r LEFT JOIN heard h ON h.recording_id = r.recording_id AND complete LEFT JOIN merged USING (query_id)"""

PROMPT = "'Câu hỏi: ' || text || chr(10) || 'Vui lòng cung cấp câu trả lời ngắn gọn bằng tiếng Việt.'"

FALLBACK_REQUESTS = f"""
WITH {SPOKEN_MATCHES}
SELECT query_id, score AS similarity_score,
       {PROMPT} AS prompt
FROM best WHERE NOT confident"""

MERGE_FALLBACK = f"WITH {MERGED} SELECT * FROM merged"

REUSE_FALLBACK_REPLIES = f"""
WITH {SPOKEN_MATCHES},
worded AS (SELECT query_id, ts, confident, nullif({cleaned("text")}, '') AS wording FROM best),
given AS (SELECT r.*, wording FROM fallback_replies r JOIN worded USING (query_id) WHERE reply <> '')
SELECT w.query_id, reply_id, reply, (epoch_us(w.ts) - epoch_us(g.ts)) / 1e6 AS age_s
FROM worded w LEFT JOIN given g ON g.wording = w.wording AND g.ts < w.ts AND g.query_id <> w.query_id
WHERE NOT confident
QUALIFY row_number() OVER (PARTITION BY w.query_id ORDER BY g.ts DESC, reply_id DESC) = 1"""

MODEL_REPLIES = f"""
replied AS (
    SELECT best.*, reply, CASE WHEN result_id IS NULL THEN 'not recorded' WHEN reply IS NULL THEN error END AS error
    FROM best LEFT JOIN model_results ON prompt = {PROMPT}
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY result_id) = 1)"""

GENERATE_FALLBACK_REPLIES = f"""
WITH {SPOKEN_MATCHES}, {MODEL_REPLIES}
SELECT -1 - query_id AS reply_id, query_id, reply, error FROM replied
WHERE NOT confident AND query_id NOT IN (SELECT query_id FROM fallback_replies WHERE reply IS NOT NULL)"""

# Text-to-speech CTEs. Expects an ``answered`` table with ``query_id``, the answer columns and an error ``message``.
SPOKEN = """
voiced AS (
    SELECT answered.*, audio, CASE WHEN coalesce(answer, '') = '' THEN 'No text to speak'
        WHEN result_id IS NULL THEN 'not recorded' ELSE coalesce(error, 'no audio') END AS reason
    FROM answered LEFT JOIN speech_results s ON s.text = answer AND s.text <> '' AND language = 'vi'
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY result_id) = 1),
spoken AS (
    SELECT query_id, 'error' AS status, coalesce(message, 'Đã xảy ra lỗi: ' || reason) AS message
    FROM voiced WHERE audio IS NULL
    UNION ALL BY NAME
    SELECT query_id, 'success' AS status, input_question, matched_question, answer, link, similarity_score,
           'speech/answer_' || sha256(answer) || '.mp3' AS audio_url, md5(audio) AS audio_md5
    FROM voiced WHERE audio IS NOT NULL)"""

SPEAK_ANSWERS = f"""
WITH {MERGED}, answered AS (FROM classified LEFT JOIN merged USING (query_id)), {SPOKEN} FROM spoken"""
