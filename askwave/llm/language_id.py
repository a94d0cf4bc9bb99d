"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams, after
lower-casing and replacing everything except letters and marks with spaces. Document frequencies and
rejection thresholds are computed from all labelled rows; only the centroids are fitted on a sample.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    log2,
    percentile,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from askwave.llm.columns import select_keyed_texts, exclude_documents
from askwave.llm.text_arrays import (
    SPARSE_COLUMNS,
    SparseRows,
    to_list_array,
    count_features,
    map_texts,
    materialize_in_small_batches,
    reduce_by_group,
    split_batch,
    to_sparse_columns,
    to_sparse_rows,
    sum_partials_by_index,
)
from askwave.plans.scratch import materialize
from askwave.plans.skew import top_per_key
from askwave.sources.tables import spread

UNDETERMINED = "und"
MODEL_CELLS = 1 << 24
SPACE = ord(" ")
# The odd number nearest to 2 ** 32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class Settings:
    """Settings for centroid fitting and text rejection.

    Each language's centroids are fitted on its ``sample_texts`` distinct texts with the lowest hashes.
    The largest cluster is always kept. Any other centroid is kept only if at least ``min_purity`` of
    the sampled texts assigned to it share its language, which removes clusters of mislabelled rows.
    With very many languages, ``feature_bits`` is reduced until the centroid matrix fits in
    ``MODEL_CELLS`` elements.

    A text is rejected if its cosine similarity is below ``quantile_margin`` times the ``low_quantile``
    of the language's labelled texts of similar length. A text below ``min_closeness`` times their mean
    is always rejected and is excluded from that quantile, so labelled noise can't lower the threshold.
    """

    longest_ngram: int = 3
    feature_bits: int = 16
    centroids_per_language: int = 4
    sample_texts: int = 2_000
    iterations: int = 10
    min_purity: float = 0.8
    min_closeness: float = 0.35
    low_quantile: float = 0.01
    quantile_margin: float = 0.7


@dataclass(frozen=True)
class Centroids:
    """A fitted model. Column ``j`` of ``vectors`` is a unit-length centroid of ``languages[j]``."""

    longest_ngram: int
    idf: np.ndarray
    languages: list[str]
    vectors: np.ndarray


def identify_languages(
    docs: DataFrame,
    label: Column,
    settings: Settings = Settings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on rows with a non-null ``label`` and predict every row's language from its text alone.

    Returns ``doc_id, text_hash, lang_pred, score, rejected`` for each row, including duplicates and rows
    with a null id. ``score`` is the cosine similarity to the nearest centroid; ties go to the first
    language by name. A rejected text keeps its predicted language. Texts that are null or have no
    letters get ``und`` with score 0 and are rejected. If no labelled text contains a letter, all other
    texts also get ``und`` but are not rejected.
    """
    texts = select_keyed_texts(
        docs, id_col, text_col, label.cast("string").alias("label")
    )

    def fit_and_predict() -> DataFrame:
        centroids = fit_centroids(texts.filter(col("label").isNotNull()), settings)
        scored = materialize(predict_language(spread(texts), centroids), "cosines")
        return _with_rejection(scored, settings).select(
            "doc_id", "text_hash", "lang_pred", "score", "rejected"
        )

    return materialize_in_small_batches(docs.sparkSession, "languages", fit_and_predict)


def drop_unidentified(
    docs: DataFrame,
    label: Column,
    settings: Settings = Settings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects and return the rest unchanged."""
    rejected = identify_languages(docs, label, settings, id_col, text_col).filter(
        "rejected"
    )
    return exclude_documents(
        docs,
        materialize(rejected.select("doc_id", "text_hash"), "rejected"),
        id_col,
        text_col,
    )


def fit_centroids(labelled: DataFrame, settings: Settings = Settings()) -> Centroids:
    """Fit centroids on ``label, text`` rows using spherical k-means within each language."""
    labelled = labelled.filter(col("text").rlike(r"\p{L}")).select(
        "label", "text", xxhash64("text").alias("draw")
    )
    sampled_hashes = top_per_key(
        labelled.select("label", "draw").distinct(),
        ["label"],
        ["draw"],
        settings.sample_texts,
    )
    cutoffs = materialize(
        sampled_hashes.groupBy("label").agg(F.max("draw").alias("cutoff")), "cutoffs"
    )
    sample = labelled.join(cutoffs, "label").filter(col("draw") <= col("cutoff"))
    sample = materialize(
        sample.dropDuplicates(["label", "draw"]).select("label", "draw", "text"),
        "sample",
    )

    max_centroids = max(1, cutoffs.count()) * settings.centroids_per_language
    bits = max(
        1, min(settings.feature_bits, int(math.log2(MODEL_CELLS / max_centroids)))
    )
    idf = _compute_idf(spread(labelled.select("text")), settings.longest_ngram, bits)
    clusters = (
        _fit_language_clusters(sample, idf, settings)
        .toArrow()
        .sort_by([("label", "ascending"), ("rank", "ascending")])
    )
    vectors = (
        clusters["vector"].combine_chunks().flatten().to_numpy().reshape(-1, len(idf)).T
    )
    languages = clusters["label"].to_pylist()

    predictions = predict_language(
        sample, Centroids(settings.longest_ngram, idf, languages, vectors)
    )
    purities = predictions.groupBy("centroid").agg(
        avg((col("label") == col("lang_pred")).cast("int"))
    )
    pure_centroids = {
        centroid
        for centroid, purity in purities.collect()
        if purity >= settings.min_purity
    }
    selected = [
        index
        for index, rank in enumerate(clusters["rank"].to_pylist())
        if rank == 0 or index in pure_centroids
    ]
    return Centroids(
        settings.longest_ngram,
        idf,
        [languages[index] for index in selected],
        vectors[:, selected],
    )


def predict_language(texts: DataFrame, centroids: Centroids) -> DataFrame:
    """Find each text's nearest centroid, replacing ``text`` with ``n_letters, centroid, lang_pred, score``."""
    languages = pa.array([*centroids.languages, UNDETERMINED])
    max_ngram = centroids.longest_ngram
    # Append a zero centroid for the undetermined language. It comes last, so argmax never picks it on a tie.
    padded = np.ascontiguousarray(np.pad(centroids.vectors, ((0, 0), (0, 1))))
    broadcast_model = texts.sparkSession.sparkContext.broadcast((centroids.idf, padded))

    def predict_batch(batch: pa.Array) -> list:
        idf, vectors = broadcast_model.value
        counts, n_letters = _ngram_counts(batch, max_ngram, len(idf).bit_length() - 1)
        similarities = _cosine_similarities(_normalized_tfidf(counts, idf), vectors)
        nearest = np.where(
            n_letters > 0, similarities.argmax(axis=1), len(languages) - 1
        )
        scores = similarities[np.arange(len(nearest)), nearest].astype(float)
        return [n_letters, nearest, languages.take(nearest), scores.clip(0, 1)]

    return map_texts(
        texts,
        predict_batch,
        "n_letters bigint, centroid bigint, lang_pred string, score double",
    )


def _with_rejection(scored: DataFrame, settings: Settings) -> DataFrame:
    """Add the ``rejected`` flag using a threshold per language and length band.

    Short texts have low similarity to every centroid, so texts are bucketed by log2 of their length.
    A band without labelled texts falls back to the nearest band that has some. When extrapolating to
    shorter texts, the threshold scales with the square root of the length.
    """
    banded = scored.withColumn("band", floor(log2(col("n_letters") + 1)))
    thresholds = _compute_rejection_thresholds(
        banded.filter(col("label") == col("lang_pred")), settings
    )
    curves = thresholds.groupBy("lang_pred").agg(
        collect_list(struct("band", "cosine")).alias("curve")
    )

    def build_candidate(point: Column) -> Column:
        offset = col("band") - point["band"]
        return struct(
            F.abs(offset),
            (point["cosine"] * F.pow(2.0, least(offset, lit(0)) / 2)).alias("cosine"),
        )

    threshold = array_min(transform("curve", build_candidate))["cosine"]
    rejected = (col("n_letters") == 0) | coalesce(col("score") < threshold, lit(False))
    return banded.join(materialize(curves, "curves"), "lang_pred", "left").withColumn(
        "rejected", rejected
    )


def _compute_rejection_thresholds(labelled: DataFrame, settings: Settings) -> DataFrame:
    """Return the minimum accepted similarity per language and band as ``lang_pred, band, cosine``.

    A band with few texts underestimates the spread of scores, so its quantile relative to the mean is
    capped at that of the language as a whole.
    """
    band_keys = ["lang_pred", "band"]
    means = materialize(
        labelled.groupBy(*band_keys).agg(F.round(avg("score"), 6).alias("mean")),
        "means",
    )
    # An exact quantile keeps a count per distinct value, so round to reduce cardinality.
    normalized = labelled.join(means, band_keys).withColumn(
        "closeness", F.round(try_divide("score", "mean"), 3)
    )
    normalized = normalized.filter(col("closeness") >= settings.min_closeness)
    quantile = percentile("closeness", settings.low_quantile)
    quantiles = normalized.groupBy(*band_keys, "mean").agg(quantile.alias("of_band"))
    quantiles = quantiles.join(
        normalized.groupBy("lang_pred").agg(quantile.alias("of_language")), "lang_pred"
    )
    min_ratio = greatest(
        settings.quantile_margin * least("of_band", "of_language"),
        lit(settings.min_closeness),
    )
    return quantiles.select(*band_keys, (min_ratio * col("mean")).alias("cosine"))


def _compute_idf(texts: DataFrame, max_ngram: int, bits: int) -> np.ndarray:
    n_features = 1 << bits

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total number of texts.
        totals = np.zeros(n_features + 1, np.int64)
        for batch in batches:
            for chunk in split_batch(batch):
                features = _ngram_counts(chunk["text"], max_ngram, bits)[0].features
                totals += np.append(
                    np.bincount(features, minlength=n_features), len(chunk)
                )
        yield pa.record_batch(
            [np.flatnonzero(totals), totals[totals > 0]], names=["place", "n_texts"]
        )

    frequencies = sum_partials_by_index(
        texts.mapInArrow(count_doc_frequencies, "place bigint, n_texts bigint"),
        n_features + 1,
    )[:, 0]
    return (np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1).astype(
        np.float32
    )


def _fit_language_clusters(
    sample: DataFrame, idf: np.ndarray, settings: Settings
) -> DataFrame:
    """Return ``label, rank, vector`` for each language's clusters, ranked from 0 by descending size."""

    def vectorize(batch: pa.Array) -> list:
        counts, _ = _ngram_counts(
            batch, settings.longest_ngram, len(idf).bit_length() - 1
        )
        return to_sparse_columns(_normalized_tfidf(counts, idf))

    def cluster_language(group: pa.Table) -> pa.Table:
        vectors = _spherical_kmeans(
            to_sparse_rows(group.sort_by("draw")), len(idf), settings
        )
        ranks = np.arange(len(vectors))
        vector_column = to_list_array(
            vectors.reshape(-1), np.full(len(vectors), len(idf))
        )
        return pa.table(
            {
                "label": group["label"].take(ranks),
                "rank": ranks,
                "vector": vector_column,
            }
        )

    vectors = map_texts(sample, vectorize, SPARSE_COLUMNS)
    return vectors.groupBy("label").applyInArrow(
        cluster_language, "label string, rank bigint, vector array<float>"
    )


def _spherical_kmeans(
    rows: SparseRows, n_features: int, settings: Settings
) -> np.ndarray:
    """Return unit-length centroids, largest cluster first, using round-robin initial assignments."""
    assignments = np.arange(len(rows.sizes)) % settings.centroids_per_language
    for _ in range(settings.iterations):
        sizes = np.bincount(assignments)
        sums = np.zeros((len(sizes), n_features))
        for cluster, (features, values) in zip(assignments, _iter_sparse_rows(rows)):
            sums[cluster, features] += values
        sums = sums[np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]]
        vectors = (
            sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-12)
        ).astype(np.float32)
        assignments = _cosine_similarities(
            rows, np.ascontiguousarray(vectors.T)
        ).argmax(axis=1)
    return vectors


def _ngram_counts(
    texts: pa.Array, max_ngram: int, bits: int
) -> tuple[SparseRows, np.ndarray]:
    """Return each text's hashed n-gram counts for lengths 1 to ``max_ngram``, and its letter count."""
    padded = [
        f" {raw.decode(errors='replace')} "
        for raw in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    sizes = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    char_map, is_letter = _build_char_tables(np.bincount(code_points))
    n_letters = reduce_by_group(is_letter[code_points], sizes)

    characters = char_map[code_points]
    rows = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
    keep_mask = np.append(
        True,
        (characters[1:] != SPACE)
        | (characters[:-1] != SPACE)
        | (rows[1:] != rows[:-1]),
    )
    characters = characters[keep_mask]
    rows = rows[keep_mask]

    ngram_groups = []
    hashes = np.zeros(len(characters) + 1, np.uint32)
    for offset in range(min(max_ngram, len(characters))):
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> 15)) + characters[offset:]
        ) * HASH_MULTIPLIER
        is_valid = (
            rows[offset:] == rows[: len(hashes)] if offset else characters != SPACE
        )
        ngram_groups.append((rows[offset:][is_valid], hashes[is_valid]))
    return count_features(len(sizes), bits, *ngram_groups), n_letters


def _build_char_tables(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables mapping each observed code point to its normalized character and letter flag."""
    char_map = np.full(len(occurrences), SPACE, np.uint32)
    is_letter = np.zeros(len(occurrences), bool)
    for code_point in np.flatnonzero(occurrences).tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            char_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return char_map, is_letter


def _normalized_tfidf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    weights = counts.values.astype(np.float32) * idf.take(counts.features)
    norms = np.sqrt(reduce_by_group(weights * weights, counts.sizes))
    return SparseRows(
        counts.sizes, counts.features, weights / np.repeat(norms, counts.sizes)
    )


def _cosine_similarities(rows: SparseRows, vectors: np.ndarray) -> np.ndarray:
    """Multiply sparse rows by a dense matrix, which gives cosine similarities for unit-length inputs."""
    return np.array(
        [
            values.dot(vectors.take(features, axis=0))
            for features, values in _iter_sparse_rows(rows)
        ]
    )


def _iter_sparse_rows(rows: SparseRows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    offsets = np.cumsum(rows.sizes)[:-1]
    return zip(np.split(rows.features, offsets), np.split(rows.values, offsets))
