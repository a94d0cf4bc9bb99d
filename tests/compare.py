"""Helpers for comparing the columns, types and rows of Spark results with DuckDB reference queries."""

from __future__ import annotations

import json
from collections.abc import Callable
from importlib import import_module
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
    return connection


def get_reference_sql(query: Callable) -> str | None:
    """Return the query's reference SQL from its sibling ``_sql`` module, or None if it isn't defined there."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def fetch_sql_rows(sql: str, data_dir: str) -> list[dict]:
    with connect(data_dir) as connection:
        return pa.table(connection.sql(sql)).to_pylist()


def read_json_lines(folder: str) -> list[dict]:
    return [
        json.loads(line)
        for file in Path(folder).glob("part-*")
        for line in file.read_bytes().splitlines()
    ]


def index_by_key(rows: list[dict], key: str, *columns: str) -> dict:
    """Index rows, or just the given ``columns``, by a unique key of space-separated column names."""
    get_value = itemgetter(*columns) if columns else dict
    result = {itemgetter(*key.split())(row): get_value(row) for row in rows}
    assert len(result) == len(rows), f"{key} is not unique"
    return result


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        assert_same_table(result.toArrow(), pa.table(connection.sql(sql)))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that tables are equal, ignoring row order and tolerating float error from summation order."""
    assert actual.column_names == expected.column_names
    assert [_normalize_arrow_type(field.type) for field in actual.schema] == [
        _normalize_arrow_type(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending") for field in actual.schema if _is_sortable(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = (
            table[name].cast(_normalize_arrow_type(table[name].type))
            for table in (actual, expected)
        )
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-14,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            actual_row, expected_row = (
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(f"{name} differs: {actual_row} against {expected_row}")


def _is_sortable(data_type: pa.DataType) -> bool:
    return not (pa.types.is_floating(data_type) or pa.types.is_nested(data_type))


def _normalize_arrow_type(data_type: pa.DataType) -> pa.DataType:
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
