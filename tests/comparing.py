"""Helpers for comparing Spark results with DuckDB results or each other, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ridegrid.sources.warehouse import SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").to_view(name)
        return pa.table(connection.sql(statement))


def read_sorted_lines(output_dir: Path) -> list[str]:
    """Return the sorted lines of the text part files that Spark wrote to a directory."""
    return sorted(
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text().splitlines()
    )


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted by their non-float values and then by their floats."""
    if isinstance(result, DataFrame | pa.Table):
        result = zip(*(column.to_pylist() for column in to_arrow_table(result).columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that ``result`` has the same schema and rows as the DuckDB query result."""
    actual = to_arrow_table(result)
    expected = to_arrow_table(run_sql(data_dir, statement))
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert_same_rows(actual, expected)
