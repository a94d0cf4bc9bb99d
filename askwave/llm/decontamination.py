"""Detect benchmark contamination in training documents and remove the affected spans or documents.

Words are runs of ASCII alphanumeric or non-ASCII characters, with A to Z lowercased, so matching ignores
ASCII punctuation, whitespace and case. Each benchmark item is split into n-grams of ``width`` words; a shorter
item forms a single n-gram. Only built-in Spark functions are used, and the documents are not shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from askwave.llm.columns import (
    ascii_lower,
    evaluate_once,
    select_keyed_texts,
    exclude_documents,
)
from askwave.plans.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)
from askwave.sources.tables import spread

# All non-alphanumeric ASCII characters. Java regex checks a character list in one step, but ranges one by one.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
BLOCK_WORDS = 512


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark n-grams of ``width`` words cover at least ``percent`` of its words.

    Each broadcast holds at most about ``broadcast_bytes`` of n-grams. A larger benchmark is split
    into shards of that size, and the documents are scanned once per shard.
    """

    width: int = 13
    percent: int = 5
    broadcast_bytes: int = 128 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Measure each document's n-gram overlap with the benchmark items ``item_id, text``.

    Returns ``doc_id, text_hash, n_words, n_hit, item_ids, spans, contaminated``. ``n_hit`` counts the words
    covered by any matching n-gram. ``spans`` are the contiguous ranges of those words, as ``start``
    (zero-based) and ``end`` (exclusive), and ``item_ids`` are the sorted ids of the matching items.

    Null and empty texts have no words. Rows with the same id and text are deduplicated, even if the id is null.
    Duplicate items count once. Items with a null id still match but are omitted from ``item_ids``.
    """

    def scan_documents() -> DataFrame:
        ngrams, metrics = materialize_with_metrics(
            _build_benchmark_ngrams(benchmark, rule.width),
            "windows",
            lengths=collect_set("n_window"),
            size=F.sum("n_bytes"),
        )
        texts = spread(select_keyed_texts(docs, id_col, text_col))
        n_shards = max(1, math.ceil((metrics["size"] or 0) / rule.broadcast_bytes))
        shards = (
            ngrams.filter(pmod("key", lit(n_shards)) == shard_id)
            for shard_id in range(n_shards)
        )
        matches = [
            materialize(
                _find_ngram_matches(
                    texts, shard, sorted(metrics["lengths"]) or [rule.width]
                ),
                "hits",
            )
            for shard in shards
        ]
        return _aggregate_by_document(reduce(DataFrame.unionByName, matches), rule)

    return materialize_result(docs.sparkSession, "contamination", scan_documents)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop contaminated documents, leaving the remaining rows unchanged."""
    flagged = find_contamination(docs, benchmark, rule, id_col, text_col).filter(
        "contaminated"
    )
    return exclude_documents(
        docs,
        materialize(flagged.select("doc_id", "text_hash"), "contaminated"),
        id_col,
        text_col,
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove matched words and their trailing separators from the text, keeping all rows and other content."""
    matches = find_contamination(docs, benchmark, rule, id_col, text_col).filter(
        col("n_hit") > 0
    )
    matches = materialize(
        matches.select("doc_id", "text_hash", "spans").toDF(
            "hit_id", "hit_hash", "spans"
        ),
        "spans",
    )
    keyed_docs = select_keyed_texts(docs, id_col, text_col, struct("*").alias("row"))
    join_cond = col("doc_id").eqNullSafe(col("hit_id")) & (
        col("text_hash") == col("hit_hash")
    )
    text, spans = col("text"), col("spans")
    cleaned_text = when(spans.isNull(), text).otherwise(_remove_spans(text, spans))
    updated_row = col("row").withField(f"`{text_col}`", cleaned_text).alias("row")
    return (
        keyed_docs.join(matches, join_cond, "left").select(updated_row).select("row.*")
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(f"[^{SEPARATORS}]+"), 0)


def _explode_word_positions(texts: DataFrame, max_ngram_length: int) -> DataFrame:
    """Explode texts to one row per word, with its ``block`` of words and one-based position in it (``starts``).

    A text without words still produces one row. Blocks keep rows small regardless of text length, and overlap
    so that no n-gram is split. ``hashes`` use Unicode lowercasing, which is faster than ASCII-only lowercasing
    and safe because matches are verified afterwards.
    """
    keys = texts.drop("text").columns
    tokenized = texts.select(*keys, _tokenize(col("text")).alias("words"))
    offsets = sequence(lit(0), greatest(size("words") - 1, lit(0)), lit(BLOCK_WORDS))
    blocks = tokenized.select(*keys, "words", explode(offsets).alias("offset")).select(
        *keys,
        "offset",
        size("words").alias("n_words"),
        F.slice("words", col("offset") + 1, BLOCK_WORDS + max_ngram_length - 1).alias(
            "block"
        ),
    )
    starts = sequence(lit(1), greatest(least(size("block"), lit(BLOCK_WORDS)), lit(1)))
    hashed = blocks.withColumn(
        "hashes", transform("block", lambda word: xxhash64(lower(word)))
    )
    return hashed.withColumn("starts", explode(starts))


def _ngram_text(length: Column) -> Column:
    return ascii_lower(array_join(F.slice("block", "starts", length), " "))


def _build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Return ``key, window, n_window, item_ids, n_bytes`` for each distinct benchmark n-gram."""
    length = least("n_words", lit(width))
    positions = _explode_word_positions(
        benchmark.select("item_id", col("text").cast("string")), width
    )
    ngrams = positions.filter(
        (length > 0) & (col("starts") + length - 1 <= size("block"))
    ).select(
        "item_id",
        xxhash64(F.slice("hashes", "starts", length)).alias("key"),
        _ngram_text(length).alias("window"),
        length.alias("n_window"),
    )
    return (
        ngrams.groupBy("key", "window", "n_window")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn(
            "n_bytes", octet_length("window") + 16 * size("item_ids").cast("long") + 64
        )
    )


def _find_ngram_matches(
    texts: DataFrame, ngrams: DataFrame, lengths: list[int]
) -> DataFrame:
    """Match n-grams by hash and verify them by text. Returns at least one row per document."""
    probes = _explode_word_positions(texts, max(lengths)).withColumn(
        "length", explode(lit(lengths))
    )
    same_hash = xxhash64(F.slice("hashes", "starts", "length")) == col("key")
    same_words = _ngram_text(col("n_window")) == col("window")
    start = col("offset") + col("starts") - 1
    return (
        probes.join(broadcast(ngrams), same_hash & same_words, "left")
        .filter(col("key").isNotNull() | (start == 0))
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            "item_ids",
            start.alias("start"),
            (start + col("n_window")).alias("end"),
        )
    )


def _aggregate_by_document(matches: DataFrame, rule: ContaminationRule) -> DataFrame:
    doc_keys = ["doc_id", "text_hash"]
    preceding_window = (
        Window.partitionBy(*doc_keys)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = matches.withColumn("reached", F.max("end").over(preceding_window))
    is_span_start = col("end").isNotNull() & (
        col("start") > coalesce("reached", lit(-1))
    )
    aggregated = with_max_end.groupBy(*doc_keys).agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.sum(greatest(col("end") - greatest("start", "reached"), lit(0))).alias(
            "n_hit"
        ),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
        sort_array(collect_list(when(is_span_start, col("start")))).alias("start"),
        array_compact(
            array_append(
                sort_array(collect_list(when(is_span_start, col("reached")))),
                F.max("end"),
            )
        ).alias("end"),
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= rule.percent * col("n_words")
    )
    spans = arrays_zip("start", "end").alias("spans")
    return aggregated.select(
        *doc_keys,
        "n_words",
        "n_hit",
        "item_ids",
        spans,
        is_contaminated.alias("contaminated"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_unmatched_words(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        return array_join(
            flatten(
                zip_with(
                    starts,
                    ends,
                    lambda start, end: F.slice(words, start + 1, end - start),
                )
            ),
            "",
        )

    words_with_separators = regexp_extract_all(
        text, lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0
    )
    leading_separators = regexp_extract(text, f"^[{SEPARATORS}]*", 0)
    return concat(
        leading_separators, evaluate_once(words_with_separators, concat_unmatched_words)
    )
