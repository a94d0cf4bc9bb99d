"""Helpers for building small test documents. All words and texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": ("sk", "ja", "ør", "fj", "el", "vik", "ny", "and"),
    "northwest": ("sk", "ja", "ør", "fj", "el", "vik", "hu", "bet"),
    "south": ("la", "ci", "ón", "que", "ro", "mi", "ta", "es"),
    "east": ("ши", "ко", "ва", "ни", "да", "то", "ре", "му"),
    "unknown": ("ξα", "ψε", "θη", "λο", "πυ", "γω", "δι", "φα"),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "text_hash",
    "row",
    "size",
    "score",
    "label",
    "key",
    "count",
    "node",
    "component",
    "bucket",
    "draw",
    "rank",
    "words",
    "spans",
    "start",
    "slot",
    "shard",
    "weight",
    "target",
    "copies",
    "odds",
    "host",
    "path",
    "segment",
    "position",
    "votes",
    "held_out",
    "kept",
    "id",
    "vector",
    "offset",
    "col",
    "docs",
)


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding columns that collide with the operators' internal column names."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.withColumns(
        {
            name: lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in arrow_schema.names
        }
    )


def make_unique_words(start: int, stop: int, prefix: str = "w") -> str:
    """Return a space-separated string of distinct, numbered words."""
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def generate_sentences(
    rng: random.Random, n_words: int, language: str = "north"
) -> str:
    """Generate ``n_words`` random words, grouped into sentences of up to eight words."""
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 8]).capitalize() + "."
        for start in range(0, n_words, 8)
    )
