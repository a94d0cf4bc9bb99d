"""DuckDB reference SQL for the training-data queries, covering columns that involve no model or sampling.

The statements are deliberately naive and share no code with the operators.
"""

LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
WORDS = rf"regexp_extract_all({LOWERED}, '[^\x20\x09-\x0D]+')"
BARE_WORDS = rf"regexp_extract_all({LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

URL_VERDICTS = f"""
WITH rules(host, path) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
parsed AS (
    SELECT page_id, {LOWERED} AS host, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM (SELECT *, regexp_extract(url, '://([^/?#]*)', 1) AS text FROM pages))
SELECT page_id, p.host, p.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule
FROM parsed p LEFT JOIN rules r
    ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY ALL"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20"""

DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {WORDS} AS words FROM documents),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, least(len(words), 1))), lambda i: array_to_string(words[i + 1:i + 5], ' ')
    )) AS shingles FROM worded),
shingles AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)"""

DOCUMENT_LIKELIHOODS = f"""
WITH checksums AS (
    -- CRC-32, one bit at a time, with the reflected polynomial EDB88320.
    SELECT doc_id, text, xor(4294967295, list_reduce(
        list_transform(
            range(8 * length(doc_id::TEXT)), lambda i: (ascii((doc_id::TEXT)[i // 8 + 1])::BIGINT >> (i % 8)) & 1),
        lambda crc, digit: xor(crc >> 1, (xor(crc, digit) & 1) * 3988292384), 4294967295)) AS crc
    FROM documents),
tokens AS MATERIALIZED (
    SELECT doc_id, crc % 7 = 2 AS held_out, unnest(list_append({WORDS}, ' end')) AS token FROM checksums),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (train_tokens + v + 1))) AS base_score
FROM totals, tokens LEFT JOIN counts USING (token) GROUP BY ALL"""

SOURCE_MIX = f"""
WITH RECURSIVE sized AS MATERIALIZED (SELECT doc_id, source, len({WORDS}) AS size FROM documents),
sources AS MATERIALIZED (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source),
sharing AS (
    SELECT 0 AS step, 0::DOUBLE AS per_weight
    UNION ALL
    SELECT step + 1, (1.5::DOUBLE * sum(source_size) - sum(if(is_full, 2 * source_size, 0)))
        / nullif(sum(if(is_full, 0, weight)), 0)
    FROM (SELECT *, per_weight * weight > 2 * source_size AS is_full FROM sharing, sources)
    GROUP BY step HAVING step <= count(*))
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(per_weight) FROM sharing)) AS target
FROM sized d JOIN sources s ON d.source IS NOT DISTINCT FROM s.source"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {BARE_WORDS} AS words FROM documents),
windows AS MATERIALIZED (
    SELECT item_id, n, unnest(list_transform(
        range(len(words) - n + 1), lambda i: array_to_string(words[i + 1:i + n], ' '))) AS phrase
    FROM (SELECT item_id, {BARE_WORDS} AS words, least(len(words), 13) AS n FROM benchmark) WHERE n > 0),
phrases AS (
    SELECT doc_id, unnest(range(len(words) - n + 1)) AS start, unnest(list_transform(
        range(len(words) - n + 1), lambda i: array_to_string(words[i + 1:i + n], ' '))) AS phrase
    FROM docs, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::TEXT)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + n)) AS word FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""
