"""CSV I/O for question-answer pairs: external input files and the library's own export format."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    element_at,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substr,
    transform,
    when,
)

from askwave.operators.corpus import REQUIRED_FIELDS
from askwave.plans.scratch import materialize
from askwave.sources.files import read_files

# Values parsed as null. These match the pandas defaults because the input files are produced with pandas.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A field is an optional quoted part followed by unquoted text up to the next comma or line ending. All
# quantifiers are possessive, so matching takes linear time and constant stack space for any field length.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
UNQUOTED_CONTENT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"?+)?+{UNQUOTED_CONTENT_PATTERN}'
CLOSED_FIELD_PATTERN = (
    rf'(?:"{QUOTED_CONTENT_PATTERN}"|(?!")){UNQUOTED_CONTENT_PATTERN}'
)
RECORD_PATTERN = rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\r?\n|\z)"
CLOSED_RECORD_PATTERN = rf"\A{CLOSED_FIELD_PATTERN}(?:,{CLOSED_FIELD_PATTERN})*+\z"
LEADING_BOM_PATTERN = "\\A\N{BYTE ORDER MARK}"

EXPORT_SCHEMA = "qa_id bigint, question string, answer string, link string, topic string, question_processed string"
# Escape quotes by doubling, disable trimming, and pin the line separator to preserve CR and LF inside fields.
EXPORT_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvParseResult:
    """Valid ``rows`` (``path, row_no`` and the parsed fields) and ``rejects`` (``path, row_no, reason, record``).

    A rejected file appears as a single row in ``rejects`` with a null ``row_no``.
    """

    rows: DataFrame
    rejects: DataFrame


def read_csv_files(
    spark: SparkSession, folder: str, optional: Sequence[str] = ()
) -> CsvParseResult:
    """Read each file under ``folder`` using its own header. ``optional`` lists additional columns to keep."""
    return parse_csv_files(read_files(spark, folder), optional)


def parse_csv_files(files: DataFrame, optional: Sequence[str] = ()) -> CsvParseResult:
    """Parse ``path, content`` rows, rejecting malformed files and records with too many fields.

    Spark's CSV reader applies one column order to all files, doesn't number records and accepts files
    truncated inside a quoted field, so each file is split with regular expressions instead.
    As with any multiline CSV, parsing is parallel across files but not within a file.
    """
    text = regexp_replace(col("content").cast("string"), LEADING_BOM_PATTERN, "")
    split_files = files.select(
        "path",
        is_valid_utf8(col("content").cast("string")).alias("is_utf8"),
        array_remove(regexp_extract_all(text, lit(RECORD_PATTERN)), "").alias(
            "records"
        ),
    ).withColumn("header", transform(_split_fields(get("records", 0)), _unquote))
    file_reject_reason = (
        when(~col("is_utf8"), "not_utf8")
        .when(size("records") == 0, "empty_file")
        .when(
            ~element_at("records", -1).rlike(CLOSED_RECORD_PATTERN),
            "ends_inside_quotes",
        )
        .when(
            size(array_except(lit(list(REQUIRED_FIELDS)), "header")) > 0,
            "missing_column",
        )
    )
    data_records = when(isnull("reason"), F.slice("records", 2, size("records")))
    exploded_records = posexplode_outer(data_records).alias("place", "record")
    records = split_files.withColumn("reason", file_reject_reason).select(
        "path", "header", "reason", exploded_records
    )
    records = records.withColumn("fields", _split_fields(col("record")))

    field_names = [*REQUIRED_FIELDS, *optional]
    has_extra_fields = size("fields") > size("header")
    parsed = records.select(
        "path",
        (col("place") + 1).cast("bigint").alias("row_no"),
        *(_extract_value(name) for name in field_names),
        coalesce("reason", when(has_extra_fields, "too_many_fields")).alias("reason"),
        when(has_extra_fields, col("record")).alias("record"),
    )
    parsed = materialize(parsed, "deliveries")
    return CsvParseResult(
        rows=parsed.where(isnull("reason") & isnotnull("row_no")).drop(
            "reason", "record"
        ),
        rejects=parsed.where(isnotnull("reason")).drop(*field_names),
    )


def write_corpus_csv(df: DataFrame, folder: str) -> None:
    """Write training rows and their cleaned questions to a new directory as CSV files with headers."""
    columns = [column.split()[0] for column in EXPORT_SCHEMA.split(", ")]
    df.select(*columns).write.options(**EXPORT_OPTIONS, quoteAll=True).csv(folder)


def read_corpus_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export losslessly. CSV can't distinguish null from empty strings; only ``topic`` is nullable."""
    df = (
        spark.read.schema(EXPORT_SCHEMA)
        .options(**EXPORT_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(folder)
    )
    return df.fillna("", [*REQUIRED_FIELDS, "question_processed"])


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(f"({FIELD_PATTERN}),"))


def _unquote(field: Column) -> Column:
    quoted = regexp_extract(field, rf'\A"({QUOTED_CONTENT_PATTERN})', 1)
    suffix = substr(field, length(quoted) + 3)
    return when(
        field.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def _extract_value(field_name: str) -> Column:
    value = _unquote(
        get("fields", (array_position("header", field_name) - 1).cast("int"))
    )
    return when(~value.isin(*NULL_VALUES), value).alias(field_name)
