"""Tests for CSV ingestion and training from CSV files. The malformed files are synthetic."""

import csv
import io
from hashlib import md5

import pyarrow as pa
import pytest

from askwave.jobs import training
from askwave.queries.common_sql import EVALUATED, index
from askwave.sources import qa_csv
from askwave.sources.index_store import load_index
from askwave.sources.versions import get_current_version
from tests.compare import index_by_key, collect_rows, fetch_sql_rows
from tests.tables import given, write_folder, write_tables

FIELDS = ("question", "answer", "link")

CSV_FILES = {
    "quoted.csv": '\N{BYTE ORDER MARK}question,answer,link\r\n"a,\r\nb","say ""hi""", c\\\r\n\r\n5" tall,"NA",\r\n',
    "sub/reordered.csv": "link,extra,question,answer\nl,x,q,a\n1,2,3,4,5\nshort\nl,x,q,a",
    "header_only.csv": "question,answer,link\n",
    "wrong_header.csv": "question,answer,url\nq,a,l\n",
    "cut.csv": 'question,answer,link\nq,a,l\n"never ""closed""',
    "empty.csv": "",
}
EXPECTED_RECORDS = {
    ("quoted.csv", 1): ("a,\r\nb", 'say "hi"', " c\\"),
    ("quoted.csv", 2): ('5" tall', None, None),
    ("sub/reordered.csv", 1): ("q", "a", "l"),
    ("sub/reordered.csv", 3): (None, None, "short"),
    ("sub/reordered.csv", 4): ("q", "a", "l"),
}


def parse_with_python_csv(files: dict[str, str]) -> dict:
    """Parse records with the stdlib CSV reader, appending a sentinel line to detect unclosed quotes."""
    records = {}
    for path, content in files.items():
        text = content.removeprefix("\N{BYTE ORDER MARK}") + "\nend"
        header, *rows = filter(None, csv.reader(io.StringIO(text, newline="")))
        if set(FIELDS) <= set(header) and rows[-1:] == [["end"]]:
            for row_no, row in enumerate(rows[:-1], 1):
                values = {
                    name: value
                    for name, value in zip(header, row)
                    if value not in qa_csv.NULL_VALUES
                }
                if len(row) <= len(header):
                    records[path, row_no] = tuple(map(values.get, FIELDS))
    return records


def write_csv_files(files: dict[str, str], folder) -> str:
    return write_folder(
        folder, {path: content.encode() for path, content in files.items()}
    )


def to_file_contents(table: pa.Table) -> dict[str, str]:
    return index_by_key(table.to_pylist(), "path", "content")


def compute_expected_summary(files: dict[str, str], folder) -> dict:
    """Parse and split in Python, then fit and evaluate in DuckDB."""
    records = parse_with_python_csv(files)
    complete_keys = sorted(key for key in records if None not in records[key])
    hash_ordered_keys = sorted(
        complete_keys, key=lambda key: md5("42:{}:{}".format(*key).encode()).hexdigest()
    )
    test_keys = set(hash_ordered_keys[: (len(complete_keys) + 4) // 5])
    pairs = [
        (n, *records[key], "test" if key in test_keys else "train")
        for n, key in enumerate(complete_keys)
    ]
    sql = f"""
        WITH {index(held_out="topic = 'test'")}, {EVALUATED}
        SELECT {len(records)} AS n_read, (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
               (SELECT count(*) FROM vocabulary) AS question_terms,
               (SELECT count(*) FROM answer_vocabulary) AS answer_terms,
               100 * avg(is_correct::INT) AS precision_at_1, avg(answer_similarity) AS avg_similarity
        FROM evaluated"""
    return fetch_sql_rows(sql, write_tables(folder, qa_pairs=pairs))[0]


def test_reference_parser_matches_expected_records():
    assert parse_with_python_csv(CSV_FILES) == EXPECTED_RECORDS


def test_malformed_files_and_records_are_rejected_with_reason(spark, tmp_path):
    parsed = qa_csv.read_csv_files(spark, write_csv_files(CSV_FILES, tmp_path))
    assert (
        index_by_key(collect_rows(parsed.rows), "path row_no", *FIELDS)
        == EXPECTED_RECORDS
    )
    assert index_by_key(collect_rows(parsed.rejects), "path row_no", "reason") == {
        ("sub/reordered.csv", 2): "too_many_fields",
        ("wrong_header.csv", None): "missing_column",
        ("cut.csv", None): "ends_inside_quotes",
        ("empty.csv", None): "empty_file",
    }


def test_csv_import_matches_reference_parser(spark, data_dir, tmp_path):
    files = to_file_contents(given(data_dir, "qa_files"))
    imported_df = training.import_csv(
        spark, write_csv_files(files, tmp_path / "in"), str(tmp_path / "out")
    )
    assert index_by_key(
        collect_rows(imported_df), "path row_no", *FIELDS
    ) == parse_with_python_csv(files)


def test_training_end_to_end(spark, data_dir, tmp_path):
    files = to_file_contents(given(data_dir, "qa_files")) | CSV_FILES
    model_path = str(tmp_path / "model")
    (summary,) = collect_rows(
        training.train_from_csv(
            spark, write_csv_files(files, tmp_path / "in"), model_path
        )
    )
    assert summary == pytest.approx(
        compute_expected_summary(files, tmp_path / "tables")
    )
    assert load_index(spark, model_path).n_rows == summary["n_train"]
    assert (
        qa_csv.read_corpus_csv(
            spark, get_current_version(spark, model_path).path("training_csv")
        ).count()
        == summary["n_train"]
    )
