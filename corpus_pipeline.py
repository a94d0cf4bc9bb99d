"""Build a sharded training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, processes the previous stage's full output, and is written
as Parquet before the next one reads it. ``sf_dir`` is the folder of input tables.

Usage: ``corpus_pipeline.py <input folder> <new output folder>``.
"""

from __future__ import annotations

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from askwave.llm import decontamination, language_id, mixing, near_duplicates, sharding
from askwave.llm.columns import word_count
from askwave.llm.queries import MIX_SETTINGS, SHARDS, SOURCE_WEIGHTS
from askwave.llm.tables import BENCHMARK, DOCUMENTS
from askwave.plans.scratch import materialize_result
from askwave.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labeled languages."""
    return language_id.drop_unidentified(docs, col("lang"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return decontamination.drop_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of the word count."""
    return mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        word_count(col("text")),
        MIX_SETTINGS,
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a ``shard`` column and colocate each shard's documents."""
    return sharding.group_by_shard(sharding.assign_shards(docs, SHARDS))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each in the shared checkpoint folder."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_result(spark, name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session("corpus pipeline"), sys.argv[1]).write.partitionBy(
        "shard"
    ).parquet(sys.argv[2])
