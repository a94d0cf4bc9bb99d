"""Text file I/O for edge lists and page ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    left,
    length,
    lit,
    regexp_extract_all,
    size,
    substring_index,
)

FIELD_PATTERN = r"\P{IsWhite_Space}+"
# Tab-separated page and rank, with the rank formatted to six decimal places.
RANK_LINE_FORMAT = "%s\t%.6f"


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read ``src, dst`` edges from the UTF-8 text files under ``path``. Fails if the path is missing."""
    return parse_edges(spark.read.text(path, recursiveFileLookup=True), "value")


def parse_edges(lines: DataFrame, line_col: str) -> DataFrame:
    """Parse each line's first two fields as an edge, skipping lines with fewer. Comments are not supported."""
    fields = lines.select(
        regexp_extract_all(line_col, lit(FIELD_PATTERN), 0).alias("fields")
    )
    return fields.filter(size("fields") >= 2).select(
        col("fields")[0].alias("src"), col("fields")[1].alias("dst")
    )


def write_ranks(ranks: DataFrame, folder: str, *partition_cols: str) -> None:
    """Write ``page, rank`` as text files to a new directory, partitioned by ``partition_cols``."""
    lines = ranks.select(
        *partition_cols, format_string(RANK_LINE_FORMAT, "page", "rank")
    )
    lines.write.partitionBy(*partition_cols).text(folder)


def read_rank_lines(
    spark: SparkSession, folder: str, *partition_cols: str
) -> DataFrame:
    """Read the partition columns and ``page, rank_text`` from the output of ``write_ranks``."""
    schema = ", ".join(f"{name} string" for name in ("value", *partition_cols))
    rank = substring_index("value", "\t", -1)
    page = left("value", length("value") - length(rank) - 1)
    lines = spark.read.schema(schema).text(folder, lineSep="\n")
    return lines.select(*partition_cols, page.alias("page"), rank.alias("rank_text"))


def read_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``page, rank`` from the files of a single ranking."""
    return read_rank_lines(spark, folder).select(
        "page", col("rank_text").cast("double").alias("rank")
    )
