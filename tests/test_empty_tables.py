"""Tests that queries run on empty tables. Model queries are excluded because training requires data."""

import pytest

from moderato.cli.queries import discover_queries
from moderato.plans import models
from tests.support import run_side_by_side, write_tables

QUERIES = [
    query
    for query in discover_queries().values()
    if query.__module__ != models.__name__
]


@pytest.fixture(scope="module")
def runs(spark, request, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})

    def assert_empty_result(query):
        assert query(spark.newSession(), empty_dir).collect() == []

    with run_side_by_side(request, assert_empty_result) as futures:
        yield futures


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(runs, request, query):
    runs[request.node.name].result()
