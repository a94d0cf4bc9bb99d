"""Vocabularies and TF-IDF vectors.

The vocabulary grows with the corpus, so it is joined as a table rather than held in a per-task
dictionary. Terms are compared as strings, so there are no hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from askwave.functions.text import text_key, tokenize
from askwave.plans.skew import commonest, join_by_frequency
from askwave.sources.tables import fits_broadcast_threshold

# IDF exponents for term weights. Stored questions use squared IDF so that their rare terms dominate;
# as a result, even a verbatim query usually scores slightly below 1.
QUERY_IDF_POWER = 1
STORED_IDF_POWER = 2


def compute_document_frequencies(
    docs: DataFrame, text: Column | str, doc_weight: Column | None = None
) -> DataFrame:
    """Return ``term, df``, the number of documents containing each term, weighted by ``doc_weight`` (default 1)."""
    doc_weight = lit(1) if doc_weight is None else doc_weight
    occurrences = docs.select(
        explode(array_distinct(tokenize(text))).alias("term"), doc_weight.alias("df")
    )
    return occurrences.groupBy("term").agg(F.sum("df").alias("df"))


def with_idf(frequencies: DataFrame, n_documents: int | Column) -> DataFrame:
    """Add the smoothed inverse document frequency, which is at least 1."""
    return frequencies.withColumn(
        "idf", log((lit(n_documents) + 1) / (col("df") + 1)) + 1
    )


def fit_vocabulary(docs: DataFrame, text: Column | str, n_documents: int) -> DataFrame:
    """Compute ``term, df, idf`` for every term in ``docs``, which has ``n_documents`` rows."""
    return with_idf(compute_document_frequencies(docs, text), n_documents)


def update_vocabulary(
    vocabulary: DataFrame,
    removed: DataFrame,
    added: DataFrame,
    text: str,
    n_documents: int,
) -> DataFrame:
    """Update the vocabulary incrementally, reading only the removed and added documents."""
    changed = removed.select(text, lit(-1).alias("sign")).union(
        added.select(text, lit(1))
    )
    frequencies = vocabulary.select("term", "df").union(
        compute_document_frequencies(changed, text, col("sign"))
    )
    return with_idf(
        frequencies.groupBy("term").agg(F.sum("df").alias("df")).filter(col("df") > 0),
        n_documents,
    )


def deduplicate_texts(
    docs: DataFrame, text: Column | str, *aggregations: Column
) -> DataFrame:
    """Return ``key, text`` and any ``aggregations`` per distinct non-null text, to avoid reprocessing duplicates."""
    keyed = docs.withColumn("key", text_key(text)).filter(isnotnull(text))
    return keyed.groupBy("key").agg(first(text).alias("text"), *aggregations)


def build_term_vectors(
    docs: DataFrame, id_cols: Sequence[str], terms: Column, vocabulary: DataFrame
) -> DataFrame:
    """Build one sparse vector per document, with its ``id_cols`` and parallel arrays ``terms, counts, idfs``.

    Out-of-vocabulary terms are dropped, as are documents with no known terms. Terms are sorted rarest
    first, in the same order for all vectors of a vocabulary; the search relies on this ordering.
    """
    entries = sort_array(collect_list(struct("df", "term", "tf", "idf")))
    return (
        _join_vocabulary(docs, id_cols, terms, vocabulary)
        .groupBy(*id_cols)
        .agg(entries.alias("entries"))
        .select(
            *id_cols,
            col("entries.term").alias("terms"),
            col("entries.tf").alias("counts"),
            col("entries.idf").alias("idfs"),
        )
    )


def raw_weights(idf_power: int) -> Column:
    """Compute the weights ``count * idf ** idf_power`` for a row from ``build_term_vectors``."""
    return zip_with("counts", "idfs", lambda count, idf: count * F.pow(idf, idf_power))


def normalized_weights(idf_power: int) -> Column:
    """Return the L2-normalized ``raw_weights``."""
    return l2_normalize(raw_weights(idf_power))


def l2_normalize(weights: Column) -> Column:
    """Scale an array of weights to unit L2 norm."""
    return aggregate(
        weights,
        lit(0.0),
        lambda acc, weight: acc + weight * weight,
        lambda squared_norm: transform(
            weights, lambda weight: weight / sqrt(squared_norm)
        ),
    )


def build_postings(vectors: DataFrame, *id_cols: str, **idf_powers: int) -> DataFrame:
    """Explode vectors into ``id_cols, term, tf, idf`` rows, with one weight column per keyword argument."""
    weighted = vectors.select(
        *id_cols,
        col("terms").alias("term"),
        col("counts").alias("tf"),
        col("idfs").alias("idf"),
        *(normalized_weights(power).alias(name) for name, power in idf_powers.items()),
    )
    return weighted.select(
        *id_cols, inline(arrays_zip("term", "tf", "idf", *idf_powers))
    )


def compute_paired_similarity(
    pairs: DataFrame,
    id_cols: Sequence[str],
    left_terms: Column,
    right_terms: Column,
    vocabulary: DataFrame,
) -> DataFrame:
    """Return ``id_cols, similarity``, the cosine similarity of each row's two TF-IDF-weighted term lists.

    Pairs with no known terms are dropped, and pairs with one empty side score 0. Terms are expected to
    come from ``tokenize`` and must not contain spaces.
    """
    texts = pairs.groupBy(*id_cols).agg(
        _concat_terms(left_terms).alias("left"),
        _concat_terms(right_terms).alias("right"),
    )
    counts = texts.mapInArrow(
        _count_pair_terms,
        f"{pairs.select(*id_cols).schema.toDDL()}, term string, left int, right int",
    )
    left = col("left") * col("idf")
    right = col("right") * col("idf")
    cosine = try_divide(
        F.sum(left * right), sqrt(F.sum(left * left) * F.sum(right * right))
    )
    known_terms = join_by_frequency(counts, vocabulary, "term", "df")
    return known_terms.groupBy(*id_cols).agg(zeroifnull(cosine).alias("similarity"))


def _join_vocabulary(
    docs: DataFrame, id_cols: Sequence[str], terms: Column, vocabulary: DataFrame
) -> DataFrame:
    """Return ``id_cols, term, tf, df, idf`` for each in-vocabulary term of each document.

    If the vocabulary is too large to broadcast, only its most frequent terms are broadcast. The rest are
    joined and co-partitioned with their documents, which are shuffled as text and tokenized afterwards.
    """
    tokens = docs.select(*id_cols, explode(terms).alias("term"))
    if fits_broadcast_threshold(vocabulary):
        return (
            tokens.groupBy(*id_cols, "term")
            .agg(F.count("*").alias("tf"))
            .join(vocabulary, "term")
        )
    common_terms = commonest(vocabulary, "term", "df")
    is_document = isnull("_term")
    rare_terms = tokens.join(common_terms, "term", "left_anti").join(vocabulary, "term")
    rare_terms = rare_terms.select(
        *id_cols, *(col(name).alias(f"_{name}") for name in ("term", "df", "idf"))
    )
    return (
        docs.unionByName(rare_terms, allowMissingColumns=True)
        .repartition(*id_cols)
        .withColumn("term", explode(when(is_document, terms).otherwise(array("_term"))))
        .groupBy(*id_cols, "term")
        .agg(
            count_if(is_document).alias("tf"),
            F.max("_df").alias("_df"),
            F.max("_idf").alias("_idf"),
        )
        .join(common_terms, "term", "left")
        .select(
            *id_cols,
            "term",
            "tf",
            coalesce("df", "_df").alias("df"),
            coalesce("idf", "_idf").alias("idf"),
        )
        .filter(isnotnull("df"))
    )


def _concat_terms(terms: Column) -> Column:
    """Concatenate a group's terms into one string, which is much smaller to shuffle than an array."""
    return concat_ws(" ", collect_list(concat_ws(" ", terms)))


def _count_pair_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per pair and ``term``, with its counts in the space-delimited ``left`` and ``right`` columns.

    Exploding and grouping would give the same result, but would buffer and shuffle one row per token.
    """
    for batch in batches:
        sides = [pc.split_pattern(batch[name], " ") for name in ("left", "right")]
        terms = pa.concat_arrays(
            [side.flatten().cast(pa.string()) for side in sides]
        ).dictionary_encode()
        rows = [
            np.repeat(
                np.arange(len(batch)), side.value_lengths().fill_null(0).to_numpy()
            )
            for side in sides
        ]
        packed_keys, inverse = np.unique(
            np.concatenate(rows) << 32 | terms.indices.to_numpy(), return_inverse=True
        )
        counts = batch.drop_columns(["left", "right"]).take(packed_keys >> 32)
        counts = counts.append_column(
            "term", terms.dictionary.take(packed_keys & 0xFFFFFFFF)
        )
        for name, indices in zip(("left", "right"), np.split(inverse, [len(rows[0])])):
            counts = counts.append_column(
                name,
                pa.array(np.bincount(indices, minlength=len(packed_keys)), pa.int32()),
            )
        yield counts
