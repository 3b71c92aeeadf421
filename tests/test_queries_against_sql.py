"""Tests that each query with a reference SQL statement returns the same columns and rows as it."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from ridegrid.cli import available_queries
from tests.building import write_tables
from tests.comparing import assert_matches_sql

QUERIES = available_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
    and (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(spark, tables, name):
    assert_matches_sql(QUERIES[name](spark, tables), tables, STATEMENTS[name])


@pytest.mark.parametrize(
    "name",
    ["area_supply_demand", "congestion_requests", "congestion_delay", "layer_changes"],
)
def test_query_matches_sql_with_broadcast_disabled(spark, tables, no_broadcast, name):
    assert_matches_sql(QUERIES[name](spark, tables), tables, STATEMENTS[name])


@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - set(STATEMENTS)) + ["stream_ratio"]
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path)).collect() == []
