"""Helpers for comparing Spark results with DuckDB results over the same data folder."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scholarlake.registry import Query


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return rows as tuples, with timestamps as naive UTC datetimes."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [column.to_pylist() for column in table.columns]
    return [tuple(map(_strip_timezone, row)) for row in zip(*columns)]


def sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return rows in ascending order, nulls first."""
    return sorted(
        to_tuples(table), key=lambda row: [(value is not None, value) for value in row]
    )


def row_multiset(table: pa.Table | DataFrame) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(to_tuples(table))


def run_queries_concurrently(
    spark: SparkSession, queries: Mapping[str, Query], data_dir: str
) -> dict[str, Future[pa.Table]]:
    """Run small queries concurrently, since a single one leaves most cores idle."""

    def run_query(query: Query) -> pa.Table:
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_query, query) for name, query in queries.items()}


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match DuckDB's, ignoring row order and float rounding error."""
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(expected)
    if not any(pa.types.is_floating(field.type) for field in actual.schema):
        got = row_multiset(actual)
        wanted = row_multiset(expected)
        assert ((got - wanted).most_common(5), (wanted - got).most_common(5)) == (
            [],
            [],
        )
        return
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        *(sorted(to_tuples(t), key=_non_float_key) for t in (actual, expected))
    ):
        assert all(map(_values_match, got, wanted)), (got, wanted)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
