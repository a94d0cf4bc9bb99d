"""Match input questions to indexed questions.

Texts are deduplicated on both sides before the search and the results are joined back, so repeated
questions and duplicate Q&A pairs add no search cost.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    struct,
    zeroifnull,
)

from askwave.functions.scores import (
    CONFIDENT_SCORE,
    is_confident,
    round_rank,
    round_score,
)
from askwave.functions.text import clean_text, text_key, tokenize
from askwave.operators import search, tfidf
from askwave.operators.index import Index
from askwave.plans.scratch import materialize, materialize_result
from askwave.plans.skew import lookup, top_per_key


def build_question_vectors(
    questions: DataFrame, index: Index, text: Column | str = "text"
) -> DataFrame:
    """Build one unnormalized vector per distinct text with an in-vocabulary term; ``query`` is the text key."""
    texts = tfidf.deduplicate_texts(questions, text)
    vectors = tfidf.build_term_vectors(
        texts, ["key"], tokenize(clean_text("text")), index.vocabulary
    )
    return vectors.withColumnRenamed("key", "query").withColumn(
        "weights", tfidf.raw_weights(tfidf.QUERY_IDF_POWER)
    )


def vectorize(questions: DataFrame, index: Index) -> DataFrame:
    """Return ``query_id, term, tf, idf, weight`` for the in-vocabulary terms of each question's ``text``."""
    vectors = _join_by_text(
        questions,
        "text",
        build_question_vectors(questions, index).drop("weights"),
        "inner",
    )
    return tfidf.build_postings(vectors, "query_id", weight=tfidf.QUERY_IDF_POWER)


def find_best_matches(
    questions: DataFrame, index: Index, text: Column | str = "text"
) -> DataFrame:
    """Add the ``qa_id`` and ``score`` of the best-matching indexed question to every row.

    Ties are broken by lowest ``qa_id``. A text that shares no terms with the index scores 0 against
    every indexed question, so it matches the first one.
    """
    matches = _with_matches(
        questions,
        text,
        search.nearest(
            build_question_vectors(questions, index, text), index.questions, 1
        ),
    )
    return matches.withColumn(
        "qa_id", coalesce("qa_id", lit(index.first_qa_id).cast("bigint"))
    )


def find_confident_matches(
    questions: DataFrame, index: Index, threshold: float = CONFIDENT_SCORE
) -> DataFrame:
    """Add each row's best match if it meets ``threshold``, otherwise a null ``qa_id`` with score 0.

    This skips ranking low-scoring matches, which accounts for most of the cost of an exact search.
    """
    matches = search.nearest(
        build_question_vectors(questions, index), index.questions, 1, threshold
    )
    return _with_matches(questions, "text", matches)


def find_approx_matches(questions: DataFrame, index: Index) -> DataFrame:
    """Approximate ``find_best_matches`` at a per-question cost that is independent of corpus size.

    Candidates are the indexed questions with the highest weights for the query's top terms. Each row gets
    its best candidate with the exact score, or null. A confident match is nearly always found if one exists.
    """
    return _with_matches(
        questions,
        "text",
        search.find_approx_nearest(
            build_question_vectors(questions, index), index.questions
        ),
    )


def attach_answers(matches: DataFrame, index: Index) -> DataFrame:
    """Add ``matched_question, answer, link``. Texts are fetched only now, for the winners."""
    qa_pairs = index.rows.select(
        "qa_id", col("question").alias("matched_question"), "answer", "link"
    )
    return matches.join(qa_pairs, "qa_id", "left")


def answer_questions(
    questions: DataFrame, index: Index, text: Column | str = "text"
) -> DataFrame:
    """Add ``input_question, qa_id, matched_question, answer, link, similarity_score`` to every row."""
    queries = questions.withColumn(
        "input_question", col(text) if isinstance(text, str) else text
    )
    answers = attach_answers(find_best_matches(queries, index, "input_question"), index)
    return answers.withColumnRenamed("score", "similarity_score")


def rescore(answers: DataFrame, index: Index) -> DataFrame:
    """Recompute ``similarity_score`` with the same weighting for the input and matched questions.

    Use this score for display: unlike the retrieval score, it is 1 for an exact text match.
    ``answers`` must have a unique ``query_id``.
    """
    answers = materialize(answers.drop("similarity_score"), "answers")
    input_tokens, matched_tokens = (
        tokenize(clean_text(name)) for name in ("input_question", "matched_question")
    )
    similarities = tfidf.compute_paired_similarity(
        answers, ["query_id"], input_tokens, matched_tokens, index.vocabulary
    )
    rescored = answers.join(similarities, "query_id", "left")
    return rescored.withColumn("similarity_score", zeroifnull("similarity")).drop(
        "similarity"
    )


def find_top_matches(questions: DataFrame, index: Index, k: int) -> DataFrame:
    """Return up to ``k`` matches per row, with ``position, qa_id, score``. A match must share a term."""
    matches = search.nearest(
        build_question_vectors(questions, index), index.questions, k
    ).drop("position")
    # Only the first k duplicates of an indexed question can appear in the top k.
    duplicates = top_per_key(
        index.rows.select("key", "qa_id"), ["key"], ["qa_id"], k
    ).drop("position")
    ranked = top_per_key(
        _expand_duplicates(matches, duplicates, index),
        ["query"],
        [round_score("score").desc(), "qa_id"],
        k,
    )
    return _join_by_text(questions, "text", ranked, "inner")


def find_matches_above_threshold(
    questions: DataFrame, index: Index, threshold: float = CONFIDENT_SCORE
) -> DataFrame:
    """Return one row per input row and match scoring at least ``threshold``, with ``qa_id, score``."""
    matches = search.cosine_join(
        build_question_vectors(questions, index), index.questions, threshold
    )
    return _join_by_text(
        questions,
        "text",
        _expand_duplicates(matches, index.rows.select("key", "qa_id"), index),
        "inner",
    )


def explain_matches(questions: DataFrame, index: Index) -> DataFrame:
    """Return one row per term that a question shares with its best match, with its score contribution."""
    query_vectors = materialize(build_question_vectors(questions, index), "queries")
    matches = search.nearest(query_vectors, index.questions, 1).select("query", "id")
    indexed_vectors = index.questions.vectors.selectExpr(
        "id", "terms AS stored_terms", "weights AS stored_weights"
    )
    # Join whole vectors before exploding to avoid shuffling one row per term.
    vector_pairs = matches.join(indexed_vectors, "id").join(
        query_vectors.select("query", "terms", "weights"), "query"
    )
    weights_by_term = map_zip_with(
        map_from_arrays("terms", tfidf.l2_normalize(col("weights"))),
        map_from_arrays("stored_terms", tfidf.l2_normalize(col("stored_weights"))),
        lambda term, left, right: struct(
            term.alias("term"), left.alias("query_weight"), right.alias("stored_weight")
        ),
    )
    shared_terms = vector_pairs.select(
        "query", col("id").alias("qa_id"), inline(map_values(weights_by_term))
    ).dropna()
    contribution = (col("query_weight") * col("stored_weight")).alias("contribution")
    explanations = shared_terms.select(
        "query", "term", "qa_id", "query_weight", "stored_weight", contribution
    )
    return _join_by_text(questions, "text", explanations, "inner")


def find_related_questions(index: Index, k: int) -> DataFrame:
    """Return ``qa_id, position, related_qa_id, score`` for each question's ``k`` nearest neighbors with a different link."""
    rows = index.rows.select("qa_id", "key", col("link").alias("label"))
    vectors = index.questions.vectors.drop("id")
    # Rows with the same question and link are interchangeable, so keep only k of them. Each query
    # excludes one link, so the first 2k remaining rows per question are enough.
    top_duplicates = materialize(
        top_per_key(rows, ["key", "label"], ["qa_id"], k), "first-copies"
    )
    candidates = top_per_key(top_duplicates, ["key"], ["qa_id"], 2 * k).join(
        vectors, "key"
    )
    candidates = candidates.select(
        col("qa_id").alias("id"), "label", "terms", "weights"
    )
    search_tables = search.build_tables(candidates, index.settings.slice_postings)

    queries = top_duplicates.filter(col("position") == 1).select(
        col("qa_id").alias("query"), "key", "label"
    )
    weights = tfidf.raw_weights(tfidf.QUERY_IDF_POWER).alias("weights")
    matches = search.nearest(
        queries.join(vectors, "key").select("query", "label", "terms", weights),
        search_tables,
        k,
    )
    related = lookup(rows, matches.join(queries, "query"), ["key", "label"], "inner")
    return related.select(
        "qa_id", "position", col("id").alias("related_qa_id"), "score"
    )


def compare_weightings(questions: DataFrame, index: Index) -> DataFrame:
    """Compare each question's best match with its match when IDF is applied only once to indexed questions."""

    def find_plain_matches() -> DataFrame:
        matches = find_best_matches(
            questions, replace(index, questions=index.reweighted(tfidf.QUERY_IDF_POWER))
        )
        return matches.select(
            "query_id",
            col("qa_id").alias("plain_qa_id"),
            col("score").alias("plain_score"),
        )

    # Materialize first so the reweighted search tables are cleaned up before the default search starts.
    plain_matches = materialize_result(
        questions.sparkSession, "plain-matches", find_plain_matches
    )
    return (
        find_best_matches(questions, index)
        .join(plain_matches, "query_id")
        .withColumns(
            {
                "match_changed": ~col("qa_id").eqNullSafe(col("plain_qa_id")),
                "route_changed": is_confident("score") != is_confident("plain_score"),
            }
        )
    )


def rerank_by_page_rank(
    questions: DataFrame, index: Index, ranks: DataFrame
) -> DataFrame:
    """Among each question's confident matches, select the one whose link has the highest PageRank.

    ``ranks`` has ``page, rank``. Adds ``qa_id, link, score, page_rank`` and ``changed``, which is true if
    reranking changed the top match. Questions without a confident match are dropped.
    """
    page_ranks = ranks.select(col("page").alias("link"), "rank")
    rows = lookup(index.rows.select("key", "qa_id", "link"), page_ranks, "link")
    rows = rows.withColumn("page_rank", zeroifnull("rank"))
    # Duplicates of a question have the same score, so select the highest-ranked one once, up front.
    by_rank = (-round_rank("page_rank")).alias("by_rank")
    best_duplicate = F.min(struct(by_rank, "qa_id", "link", "page_rank")).alias("copy")
    deduplicated = (
        rows.groupBy("key")
        .agg(F.min("qa_id").alias("id"), best_duplicate)
        .select("id", "copy.*")
    )

    matches = search.cosine_join(
        build_question_vectors(questions, index), index.questions, CONFIDENT_SCORE
    )
    by_score = (-round_score("score")).alias("by_score")
    reranked = (
        lookup(matches, deduplicated, "id", "inner")
        .groupBy("query")
        .agg(
            F.min(
                struct("by_rank", by_score, "qa_id", "link", "score", "page_rank")
            ).alias("winner"),
            F.min(struct(by_score, "id"))["id"].alias("best_id"),
        )
        .select(
            "query",
            "winner.*",
            (col("winner.qa_id") != col("best_id")).alias("changed"),
        )
        .drop("by_rank", "by_score")
    )
    return _join_by_text(questions, "text", reranked, "inner")


def _with_matches(
    questions: DataFrame, text: Column | str, matches: DataFrame
) -> DataFrame:
    joined = _join_materialized(
        questions,
        text,
        matches.select("query", col("id").alias("qa_id"), "score"),
        "left",
    )
    return joined.withColumn("score", zeroifnull("score"))


def _expand_duplicates(
    matches: DataFrame, duplicates: DataFrame, index: Index
) -> DataFrame:
    """Expand matches on deduplicated questions into one ``query, qa_id, score`` row per duplicate."""
    id_mapping = duplicates.join(
        index.questions.vectors.select("key", "id"), "key"
    ).drop("key")
    return lookup(matches, id_mapping, "id", "inner").drop("id")


def _join_by_text(
    questions: DataFrame, text: Column | str, results: DataFrame, how: str
) -> DataFrame:
    return _join_materialized(questions, text, materialize(results, "lookup"), how)


def _join_materialized(
    questions: DataFrame, text: Column | str, results: DataFrame, how: str
) -> DataFrame:
    """Join on the text key. As in ``lookup``, ``results`` must be materialized so skewed keys can be split across tasks."""
    return (
        questions.withColumn("query", text_key(text))
        .join(results, "query", how)
        .drop("query")
    )
