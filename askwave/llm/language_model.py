"""Document scoring with a hidden Markov language model, trained by Baum-Welch on all training text.

Texts are tokenized on ASCII whitespace, with A to Z lower-cased and one end token appended per text.
Each state emits a symbol, which is either a common word or a suffix class of rare words. Within a class,
a word's probability is proportional to its add-one smoothed count, with a single pseudocount for all
unseen words. This gives every word in the corpus its own probability while bounding the size of the
broadcast model. Rare word counts stay in a DataFrame and are joined in during scoring.

Words are identified by 64-bit keys: a 56-bit hash followed by an 8-bit class id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
)

from askwave.llm.hidden_markov import (
    HiddenMarkovModel,
    expected_counts,
    log10_likelihoods,
)
from askwave.llm.text_arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    hash_words,
    map_texts,
    materialize_in_small_batches,
    reduce_by_group,
    split_batch,
    split_words,
    sum_partials_by_index,
)
from askwave.plans.scratch import materialize
from askwave.sources.tables import spread

CLASS_BITS = 8
N_CLASSES = 1 << CLASS_BITS
END_KEY = 0
CHUNKS_PER_PARTIAL_COUNT = 80
BATCHES_PER_RECURSION = 4
SYMBOL_DTYPE = np.dtype("<u2")
# Dictionary-encoding hashed keys takes longer than writing them and saves no space.
HASH_TABLE_OPTIONS = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class TrainingSettings:
    """Model size and training hyperparameters.

    The ``n_common`` most frequent words that occur at least ``min_count`` times get their own symbols.
    ``backoff`` is the interpolation weight of the unigram distribution in the emission probabilities,
    and of the uniform distribution in the start and transition probabilities.
    """

    n_states: int = 8
    iterations: int = 4
    n_common: int = 32_768
    min_count: int = 5
    backoff: float = 0.001
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.n_common + N_CLASSES > np.iinfo(SYMBOL_DTYPE).max
            or not 0 < self.backoff <= 1
        ):
            raise ValueError(
                "symbols must fit in 16 bits, and backoff must be above 0 and at most 1"
            )


@dataclass(frozen=True)
class _Vocabulary:
    """Word counts and symbol table for the training corpus.

    ``counts`` has ``key, count`` for every word. Symbol ids cover the classes first, then ``common_keys``.
    ``shares`` holds the sum of the add-one smoothed counts of each symbol's words, plus one pseudocount
    per class for unseen words.
    """

    counts: DataFrame
    n_tokens: int
    n_words: int
    common_keys: np.ndarray
    shares: np.ndarray


def score_documents(
    docs: DataFrame,
    held_out: Column,
    settings: TrainingSettings = TrainingSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on rows where ``held_out`` is false or null, and score all rows.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity``.
    ``score`` is the text's log10 probability under the model, and ``base_score`` is the same under an
    add-one smoothed unigram baseline. A null or blank text consists of only the end token. Each row is
    counted and scored separately, even if its id is null or duplicated. Without training rows, every
    token is out of vocabulary.
    """
    texts = docs.select(
        col(id_col).alias("doc_id"),
        coalesce(held_out, lit(False)).alias("held_out"),
        col(text_col).cast("string").alias("text"),
    )

    def train_and_score() -> DataFrame:
        vocabulary = _build_vocabulary(
            spread(texts.filter(~col("held_out")).select("text")), settings
        )
        encoded = _encode(spread(texts), vocabulary).withColumn(
            "row", monotonically_increasing_id()
        )
        encoded = materialize(encoded, "symbols", options=HASH_TABLE_OPTIONS)
        hmm = fit_hmm(
            encoded.filter(~col("held_out")),
            vocabulary.shares / vocabulary.shares.sum(),
            settings,
        )
        return _score_encoded_documents(encoded, vocabulary, hmm)

    return materialize_in_small_batches(
        docs.sparkSession, "likelihoods", train_and_score
    )


def fit_hmm(
    sequences: DataFrame, frequencies: np.ndarray, settings: TrainingSettings
) -> HiddenMarkovModel:
    """Fit an HMM on the binary column ``symbols`` using Baum-Welch.

    Expected counts are computed per partition, summed in Spark and normalized on the driver. The model
    starts with high self-transition probabilities and randomly perturbed emissions, so states quickly
    specialize by language and genre.
    """
    n_states = settings.n_states
    uniform = np.full(n_states, 1 / n_states)
    background = frequencies[:, None]
    initial_emissions = background * np.random.default_rng(settings.seed).lognormal(
        size=(len(frequencies), n_states)
    )
    hmm = HiddenMarkovModel(
        uniform,
        0.9 * np.eye(n_states) + 0.1 * uniform,
        initial_emissions / initial_emissions.sum(axis=0),
    )

    def normalize(counts: np.ndarray, prior: np.ndarray, axis: int) -> np.ndarray:
        counts = counts + prior
        return (1 - settings.backoff) * counts / counts.sum(
            axis, keepdims=True
        ) + settings.backoff * prior

    for _ in range(settings.iterations):
        start, transitions, emissions = _aggregate_expected_counts(sequences, hmm)
        hmm = HiddenMarkovModel(
            normalize(start, uniform, 0),
            normalize(transitions, uniform, 1),
            normalize(emissions, background, 0),
        )
    return hmm


def _aggregate_expected_counts(
    sequences: DataFrame, hmm: HiddenMarkovModel
) -> HiddenMarkovModel:
    n_states = len(hmm.start)
    shape = np.vstack(hmm).shape
    state_cols = [f"state_{state}" for state in range(n_states)]
    broadcast_params = sequences.sparkSession.sparkContext.broadcast(
        [param.astype(np.float32) for param in hmm]
    )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in _merge_batches(batches):
            totals += np.vstack(
                expected_counts(
                    HiddenMarkovModel(*broadcast_params.value),
                    *_unpack(batch["symbols"]),
                )
            )
        indices = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            [indices, *totals[indices].T.astype(np.float32)],
            names=["place", *state_cols],
        )

    schema = ", ".join(["place bigint", *(f"{name} float" for name in state_cols)])
    totals = sum_partials_by_index(
        sequences.select("symbols").mapInArrow(compute_partial_counts, schema), shape[0]
    )
    broadcast_params.destroy()
    return HiddenMarkovModel(
        totals[0], totals[1 : n_states + 1], totals[n_states + 1 :]
    )


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge batches to speed up the HMM recursions, whose step count is the length of a batch's longest sequence."""
    for batch_group in batched(batches, BATCHES_PER_RECURSION):
        yield from pa.Table.from_batches(batch_group).combine_chunks().to_batches()


def _token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all token keys and the token count of each text."""
    words = split_words(pc.ascii_lower(texts))
    penultimate_bytes = np.where(
        words.ends - words.starts > 1, words.data[words.ends - 2], 0
    )
    suffixes = (penultimate_bytes.astype(np.uint64) << 8) | words.data[words.ends - 1]
    keys = (hash_words(words) << CLASS_BITS) | (
        (suffixes * GOLDEN_RATIO_64) >> (64 - CLASS_BITS)
    )
    return (
        np.insert(keys.view(np.int64), np.cumsum(words.counts), END_KEY),
        words.counts + 1,
    )


def _build_vocabulary(texts: DataFrame, settings: TrainingSettings) -> _Vocabulary:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (
            _token_keys(chunk["text"])[0]
            for batch in batches
            for chunk in split_batch(batch)
        )
        for key_chunks in batched(keys, CHUNKS_PER_PARTIAL_COUNT):
            yield pa.record_batch(
                pa.chunked_array(key_chunks).value_counts().flatten(),
                names=["key", "count"],
            )

    partial_counts = texts.mapInArrow(count_tokens, "key bigint, count bigint")
    counts = materialize(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count")), "word-counts"
    )
    frequent = counts.filter(col("count") >= settings.min_count)
    common = frequent.orderBy(desc("count"), "key").limit(settings.n_common).toArrow()
    class_totals = (
        counts.groupBy(pmod("key", lit(N_CLASSES)))
        .agg(F.sum("count"), count("*"))
        .toArrow()
    )
    classes, n_tokens, n_words = (column.to_numpy() for column in class_totals.columns)

    common_keys = common["key"].to_numpy()
    common_counts = common["count"].to_numpy() + 1
    class_counts = np.ones(N_CLASSES, np.int64)
    class_counts[classes] += n_tokens + n_words
    np.subtract.at(class_counts, common_keys % N_CLASSES, common_counts)
    return _Vocabulary(
        counts,
        int(n_tokens.sum()),
        int(n_words.sum()),
        common_keys,
        np.append(class_counts, common_counts),
    )


def _encode(texts: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Encode each text as packed ``symbols``, plus the ``rare_keys`` of words mapped to class symbols."""
    broadcast_keys = texts.sparkSession.sparkContext.broadcast(vocabulary.common_keys)

    def encode_batch(batch: pa.Array) -> list:
        keys, lengths = _token_keys(batch)
        indices = (
            pc.index_in(keys, pa.array(broadcast_keys.value)).fill_null(-1).to_numpy()
        )
        is_rare = indices < 0
        symbols = np.where(is_rare, keys & (N_CLASSES - 1), indices + N_CLASSES)
        return [
            _pack(symbols, lengths),
            to_list_array(keys[is_rare], reduce_by_group(is_rare, lengths)),
        ]

    return map_texts(texts, encode_batch, "symbols binary, rare_keys array<bigint>")


def _pack(symbols: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths) * SYMBOL_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(symbols.astype(SYMBOL_DTYPE))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = (
        pc.binary_length(packed).to_numpy().astype(np.int64) // SYMBOL_DTYPE.itemsize
    )
    return np.frombuffer(b"".join(packed.to_pylist()), SYMBOL_DTYPE), lengths


def _score_encoded_documents(
    encoded: DataFrame, vocabulary: _Vocabulary, hmm: HiddenMarkovModel
) -> DataFrame:
    rare_words = encoded.select("row", explode("rare_keys").alias("key")).join(
        vocabulary.counts, "key"
    )
    rare_stats = rare_words.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("rare_shares")
    )
    rare_log_counts = coalesce("rare_shares", lit(0.0))
    log_normalizer = math.log10(vocabulary.n_tokens + vocabulary.n_words + 1)
    score = col("symbol_score") + rare_log_counts - col("class_shares")
    return (
        _score_symbols(encoded.drop("rare_keys"), vocabulary, hmm)
        .join(rare_stats, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("n_common") + coalesce("n_rare", lit(0))).alias("n_known"),
            lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
            (
                col("common_shares")
                + rare_log_counts
                - col("n_tokens") * log_normalizer
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )
    )


def _score_symbols(
    encoded: DataFrame, vocabulary: _Vocabulary, hmm: HiddenMarkovModel
) -> DataFrame:
    """Compute each row's symbol log10 likelihood and its sums of log10 smoothed counts for common words and classes."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        [np.log10(vocabulary.shares), *hmm]
    )
    schema = (
        encoded.drop("symbols")
        .withColumns(
            dict.fromkeys(["n_tokens", "n_common"], lit(None).cast("long"))
            | dict.fromkeys(
                ["symbol_score", "common_shares", "class_shares"],
                lit(None).cast("double"),
            )
        )
        .schema
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts, *hmm_params = broadcast_model.value
        is_common = np.arange(len(log_counts)) >= N_CLASSES
        for batch in _merge_batches(batches):
            symbols, lengths = _unpack(batch["symbols"])
            score_columns = [
                lengths,
                reduce_by_group(symbols >= N_CLASSES, lengths),
                log10_likelihoods(HiddenMarkovModel(*hmm_params), symbols, lengths),
                reduce_by_group((log_counts * is_common)[symbols], lengths),
                reduce_by_group((log_counts * ~is_common)[symbols], lengths),
            ]
            yield pa.record_batch(
                [*batch.drop_columns("symbols").columns, *score_columns],
                names=schema.names,
            )

    return encoded.mapInArrow(score_batches, schema)
