"""Queries that run the training-data operators with production settings on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    rint,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from askwave.llm import (
    decontamination,
    language_id,
    language_model,
    mixing,
    near_duplicates,
    quality,
    sharding,
)
from askwave.llm.columns import assign_fold, word_count
from askwave.llm.pivot_search import top_inner_products
from askwave.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, PAGES
from askwave.llm.url_templates import ALLOW, BLOCK, UrlRule, classify_urls
from askwave.plans.scratch import materialize
from askwave.sources.tables import spread

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Keywords from common spam categories.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "viagra",
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = mixing.MixSettings(scale=1.5, max_copies=2)
SHARDS = range(256)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. Labels come from fetched pages: any containing a spam keyword is spam."""
    is_spam = col("html").rlike(rf"(?i)(?<![a-z])(?:{'|'.join(SPAM_WORDS)})(?![a-z])")
    return classify_urls(PAGES.load(spark, data_dir), is_spam, URL_RULES)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a shard and repartition so that each shard's rows are written together."""
    return sharding.group_by_shard(
        sharding.assign_shards(DOCUMENTS.load(spark, data_dir), SHARDS)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th vector, with components quantized to units of 1/64."""
    # Keep the values as doubles, since an integer cast would hide non-finite components.
    quantized = transform(
        "embedding", lambda x: rint(64 * x) - (rint(64 * x) > 64 * x).cast("double")
    )
    vectors = EMBEDDINGS.load(spark, data_dir).withColumn("embedding", quantized)
    neighbours = top_inner_products(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )
    return neighbours.withColumn("score", col("score").try_cast("long"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return near_duplicates.find_near_duplicate_groups(
        DOCUMENTS.load(spark, data_dir)
    ).drop("n_rows")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained with one of seven folds held out."""
    return language_model.score_documents(
        DOCUMENTS.load(spark, data_dir), assign_fold(col("doc_id"), 7) == 2
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using centroids trained with one of three folds held out."""
    held_out = assign_fold(col("doc_id"), 3) == 1
    predictions = language_id.identify_languages(
        DOCUMENTS.load(spark, data_dir), when(~held_out, col("lang"))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality score and whether to keep it."""
    return quality.classify_quality(DOCUMENTS.load(spark, data_dir)).drop("text_hash")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a training mix 1.5 times the size of the corpus."""
    docs = DOCUMENTS.load(spark, data_dir)
    sizes = materialize(
        spread(docs).select("doc_id", "source", word_count(col("text")).alias("size")),
        "sizes",
    )
    allocations = mixing.allocate_copies(
        sizes,
        mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        col("size"),
        MIX_SETTINGS,
    )
    return allocations.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark text, and summarize the matching items."""
    contamination = decontamination.find_contamination(
        DOCUMENTS.load(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
