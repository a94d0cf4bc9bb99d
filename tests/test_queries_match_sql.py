"""Tests that each query with DuckDB reference SQL returns exactly the reference rows."""

import inspect

import pytest

from askwave.queries import audio, corpus, graph, reports, serving, streams
from tests.compare import assert_matches_sql, get_reference_sql

QUERIES = [
    query
    for module in (corpus, serving, reports, graph, audio, streams)
    for _, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and get_reference_sql(query)
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)
