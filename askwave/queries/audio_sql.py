"""DuckDB reference SQL for the audio queries. Binary data is handled as hex strings."""

from askwave.queries.common_sql import CLASSIFIED, LEDGER, recordings

FRAMES = """
    frames AS (
        SELECT recording_id, frame_no, arg_max(ts, seq) AS ts, string_agg(piece, '' ORDER BY seq) AS digits
        FROM (SELECT recording_id, frame_no, seq, ts,
                     digits[2 * greatest(frame_no * 2048 - byte_offset, 0) + 1
                            : 2 * ((frame_no + 1) * 2048 - byte_offset)] AS piece
              FROM (SELECT *, unnest(generate_series(byte_offset // 2048,
                                                     (byte_offset + n_bytes - 1) // 2048)) AS frame_no
                    FROM ledger WHERE n_bytes > 0))
        GROUP BY recording_id, frame_no HAVING sum(length(piece)) = 4096)"""

SAMPLES = """[((('0x' || right(pair, 2) || left(pair, 2))::INT + 32768) % 65536 - 32768)::SMALLINT
     FOR pair IN regexp_extract_all(digits, '....')]"""

LEVELS = f"""
    levels AS (
        SELECT recording_id, count(*) AS n_samples, max(abs(level)) AS peak, sqrt(avg(level * level)) AS rms,
               count(*) FILTER (level IN (32767, -32768)) AS n_clipped
        FROM (SELECT recording_id, unnest({SAMPLES})::INT AS level FROM recordings) GROUP BY recording_id)"""


def little_endian(int_expr: str) -> str:
    return " || ".join(
        f"printf('%02X', (({int_expr}) >> {shift}) & 255)" for shift in (0, 8, 16, 24)
    )


FRAME_PACKETS = f"WITH {LEDGER}, {FRAMES} SELECT recording_id, frame_no, ts, md5(unhex(digits)) AS pcm_md5 FROM frames"

DECODE_SAMPLES = f"WITH {LEDGER}, {FRAMES} SELECT recording_id, frame_no, {SAMPLES} AS samples FROM frames"

ASSEMBLE_RECORDINGS = f"""
WITH {LEDGER}, {recordings()}
SELECT recording_id, n_packets, n_sent - n_packets AS n_ignored, n_frames, leftover_bytes, complete,
       md5(unhex(digits)) AS pcm_md5
FROM recordings JOIN (SELECT recording_id, count(*) AS n_sent FROM ledger GROUP BY 1) USING (recording_id)"""

# WAV fmt chunk size and fields: PCM, mono, 16,000 Hz, 32,000 bytes/s, block align 2, 16 bits per sample.
WAV_FORMAT_HEX = "10000000 0100 0100 803E0000 007D0000 0200 1000".replace(" ", "")

RECORD_WAV_FILES = f"""
WITH {LEDGER}, {recordings()}
SELECT recording_id, 'audio_' || recording_id || '.wav' AS file_name, n_frames, complete, n_irregular,
       44 + 2048 * n_frames AS file_bytes,
       md5(unhex(hex('RIFF') || {little_endian("36 + 2048 * n_frames")} || hex('WAVEfmt ') || '{WAV_FORMAT_HEX}'
                 || hex('data') || {little_endian("2048 * n_frames")} || digits)) AS file_md5
FROM recordings"""

RECORDING_PROGRESS = f"""
WITH {LEDGER}, {FRAMES}, {recordings()}
SELECT recording_id, frame_no + 1 AS frames_done, 156 AS target_frames,
       (epoch_us(ts) - epoch_us(started)) / 1e6 AS elapsed_s
FROM frames JOIN recordings USING (recording_id)
JOIN (SELECT recording_id, arg_min(ts, seq) AS started FROM ledger GROUP BY 1) USING (recording_id)
WHERE frame_no < n_frames AND frame_no % 10 = 9"""

IRREGULAR_PACKETS = f"""
WITH {LEDGER}
SELECT recording_id, seq, ts, sender, n_bytes, byte_offset FROM ledger WHERE byte_offset < 319488 AND n_bytes <> 2048"""

PACKET_STALLS = f"""
WITH {LEDGER}
SELECT recording_id, seq, previous_ts AS stalled_at, (epoch_us(ts) - epoch_us(previous_ts)) / 1e6 AS gap_s,
       byte_offset // 2048 AS frames_done
FROM ledger WHERE gap_s > 1"""

PACKET_GAPS = f"""
WITH {LEDGER}
SELECT sender, list_sort(list(epoch_us(ts) - epoch_us(previous_ts))) AS gaps
FROM ledger WHERE sender IS NOT NULL AND previous_ts IS NOT NULL GROUP BY sender"""

SENDER_HEALTH = f"""
WITH {LEDGER}, {recordings()}
SELECT sender, count(*) AS n_packets, sum(n_bytes)::BIGINT AS n_bytes, count(*) FILTER (n_bytes <> 2048) AS n_irregular,
       count(DISTINCT recording_id) AS n_recordings, count(DISTINCT recording_id) FILTER (NOT complete) AS n_incomplete,
       count(DISTINCT recording_id) FILTER (n_senders > 1) AS n_mixed, max(ts) AS last_ts
FROM ledger JOIN (SELECT recording_id, complete FROM recordings) USING (recording_id)
JOIN (SELECT recording_id, count(DISTINCT sender) AS n_senders FROM ledger GROUP BY 1) USING (recording_id)
WHERE sender IS NOT NULL GROUP BY sender"""

RECORDING_LEVELS = f"WITH {LEDGER}, {recordings()}, {LEVELS} SELECT * FROM levels"

RECOGNITION_BY_LOUDNESS = f"""
WITH {LEDGER}, {recordings()}, {LEVELS}, {CLASSIFIED},
heard AS (FROM classified QUALIFY row_number() OVER (PARTITION BY recording_id ORDER BY ts DESC, query_id DESC) = 1)
SELECT (floor(20 * log10(greatest(rms, 1) / 32768) / 10) * 10)::INT AS band_db, count(*) AS n_recordings,
       count(*) FILTER (status = 'unrecognized') AS n_unrecognized, n_unrecognized / n_recordings AS unrecognized_share
FROM recordings JOIN levels USING (recording_id) JOIN heard USING (recording_id)
WHERE complete AND status IN ('ok', 'unrecognized') GROUP BY 1"""
