"""DuckDB SQL for the expected output of each stream after all input has been processed."""

from askwave.queries.audio_sql import FRAME_PACKETS
from askwave.queries.common_sql import (
    CLASSIFIED,
    EDITED,
    IS_COMPLETE,
    LEDGER,
    SPOKEN_MATCHES,
    cleaned,
    recordings,
)
from askwave.queries.serving_sql import ANSWER_TYPED_QUESTIONS

STREAM_TYPED_QUESTIONS = ANSWER_TYPED_QUESTIONS

STREAM_FRAMES = FRAME_PACKETS

BEFORE_SILENCE = f"""
{LEDGER},
before_silence AS (
    FROM ledger QUALIFY NOT bool_or(coalesce(epoch_us(ts) - epoch_us(latest_ts) > 60000000, false))
        OVER (PARTITION BY recording_id ORDER BY seq))"""

STREAM_RECORDING_REPORTS = f"""
WITH {BEFORE_SILENCE},
taken AS (
    SELECT *, (byte_offset + n_bytes) // 2048 AS frames_after,
           (epoch_us(ts) - epoch_us(first(ts) OVER (PARTITION BY recording_id ORDER BY seq))) / 1e6 AS elapsed_s
    FROM before_silence WHERE byte_offset < 319488),
reports AS (
    SELECT *, 'progress' AS kind, unnest(range(byte_offset // 2048 + 1, frames_after + 1)) AS frames_done FROM taken
    UNION ALL SELECT *, 'irregular', frames_after FROM taken WHERE n_bytes <> 2048)
SELECT recording_id, seq, kind, frames_done, 156 AS target_frames, elapsed_s, sender, n_bytes
FROM reports WHERE kind = 'irregular' OR frames_done % 10 = 0"""

STREAM_RECORDINGS = f"""
WITH {BEFORE_SILENCE}, {recordings("before_silence")}
SELECT recording_id, n_packets, n_frames, complete, md5(unhex(digits)) AS pcm_md5 FROM recordings"""

STREAM_ANSWERS = f"""
WITH {SPOKEN_MATCHES}
SELECT query_id, CASE WHEN confident THEN 'corpus' WHEN NOT confident THEN 'fallback' ELSE 'error' END AS route,
       message,
       if(confident, matched_question, best.text) AS matched_question, if(confident, answer, NULL) AS answer,
       if(NOT confident, '', link) AS link, score AS similarity_score
FROM classified LEFT JOIN best USING (query_id)"""

STREAM_FALLBACK_MERGE = f"""
WITH {SPOKEN_MATCHES}
SELECT b.query_id,
       CASE WHEN reply IS NOT NULL THEN 'replied' WHEN reply_id IS NOT NULL THEN 'failed' ELSE 'timed_out' END AS route,
       reply_id, coalesce(reply, error) AS answer, if(reply IS NULL, score, 0) AS similarity_score
FROM best b LEFT JOIN fallback_replies r
    ON r.query_id = b.query_id AND epoch_us(r.ts) - epoch_us(b.ts) BETWEEN 0 AND 600000000
WHERE NOT confident
QUALIFY row_number() OVER (PARTITION BY b.query_id ORDER BY r.ts DESC, reply_id DESC) = 1"""

STREAM_PACKET_RATES = f"""
WITH {LEDGER}
SELECT to_timestamp(floor(epoch_us(ts) / 60e6) * 60) AS window_start, coalesce(sender, '') AS sender,
       count(*) AS n_packets,
       sum(n_bytes)::BIGINT AS n_bytes, count(*) FILTER (n_bytes <> 2048) AS n_irregular,
       sum(n_bytes) / 32000 AS audio_s
FROM ledger GROUP BY 1, 2"""

STREAM_TRANSCRIPT_STATUS = f"""
WITH {CLASSIFIED}
SELECT to_timestamp(floor(epoch_us(ts) / 3600e6) * 3600) AS window_start, count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'no_audio') AS n_no_audio, count(*) FILTER (status = 'empty') AS n_empty,
       count(*) FILTER (status = 'unrecognized') AS n_unrecognized,
       count(*) FILTER (status = 'service_error') AS n_service_error, (count(*) - n_ok) / count(*) AS failure_share
FROM classified GROUP BY 1"""

STREAM_CORPUS_EDITS = f"""
WITH {EDITED} SELECT qa_id, {cleaned("question")} AS question_processed, answer, link, edit_id FROM edited
WHERE {IS_COMPLETE}"""
