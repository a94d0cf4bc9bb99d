"""DuckDB reference SQL for the corpus queries."""

from askwave.queries.common_sql import (
    EDITED,
    IS_COMPLETE,
    IS_TEST_SPLIT,
    cleaned,
    index,
    terms,
    vectors,
)

CLEAN_TEXT = f"SELECT qa_id, {cleaned('question')} AS question_processed FROM qa_pairs"

CLEAN_TEXT_LIGHT = (
    "SELECT qa_id, replace(lower(question), '.', ',') AS question_light FROM qa_pairs"
)

TOKENIZE = f"""
SELECT qa_id, generate_subscripts(terms, 1)::INT AS position, unnest(terms) AS term
FROM (SELECT qa_id, {terms(cleaned("question"))} AS terms FROM qa_pairs)"""

CLEANING_LOSSES = f"""
SELECT qa_id, len(whole) AS n_before, len(kept) AS n_after,
       list_sort(list_distinct([term FOR term IN whole IF NOT list_contains(kept, term)])) AS lost_terms
FROM (SELECT qa_id, {terms(cleaned("question", keep_later_questions=True))} AS whole,
             {terms(cleaned("question"))} AS kept
      FROM qa_pairs)
WHERE len(kept) < len(whole)"""

DROP_INCOMPLETE = f"SELECT * FROM qa_pairs WHERE {IS_COMPLETE}"

SPLIT_TRAIN_TEST = f"""
SELECT qa_id, CASE WHEN NOT ({IS_COMPLETE}) THEN 'dropped' WHEN {IS_TEST_SPLIT} THEN 'test' ELSE 'train' END AS split
FROM qa_pairs"""

SPLIT_EXACT_SIZE = f"""
SELECT qa_id,
       if(row_number() OVER (ORDER BY md5('42:' || qa_id), qa_id) <= ceil(count(*) OVER () / 5),
          'test', 'train') AS split
FROM qa_pairs WHERE {IS_COMPLETE}"""

FIT_VOCABULARIES = f"""
WITH {index()}
SELECT 'question' AS field, * FROM vocabulary UNION ALL SELECT 'answer', * FROM answer_vocabulary"""

ANSWER_VECTORS = f"""
WITH {index()}
SELECT id AS qa_id, term, tf, plain_weight AS weight
FROM ({vectors("train", "qa_id", "answer", "answer_vocabulary")})"""

BUILD_INDEX = (
    f"WITH {index()} SELECT id AS qa_id, term, tf, plain_weight, weight FROM stored"
)

REFRESH_INDEX = f"WITH {EDITED}, {index('edited')} SELECT id AS qa_id, term, tf, idf, weight FROM stored"

EXPORT_PROCESSED_CORPUS = f"""
WITH {index()}
SELECT qa_id, question, answer, link, nullif(topic, '') AS topic, {cleaned("question")} AS question_processed
FROM train"""

APPLY_CORPUS_EDITS = f"WITH {EDITED} SELECT * EXCLUDE (edit_id) FROM edited"
