"""Profile the core tables to compare runs or warehouses without a row-level diff."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from scholarlake.sources.tables import (
    PAPER,
    PAPER_REPO,
    PAPER_REPO_ACTIVITY,
    PAPER_REPO_DEPS,
    Table,
)
from scholarlake.sources.warehouse import Warehouse

_ENTITY_COLUMNS = {
    PAPER: "paper_url",
    PAPER_REPO: "repo_url",
    PAPER_REPO_DEPS: "repo_url",
    PAPER_REPO_ACTIVITY: "name",
}


def count_rows_by_entity(warehouse: Warehouse) -> DataFrame:
    """Return row counts per table and entity (paper or repository)."""
    counts = [
        _rows_per_entity(warehouse, table).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in _ENTITY_COLUMNS
    ]
    return reduce(DataFrame.unionByName, counts)


def profile_tables(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count and distinct entity (paper or repository) count."""
    profiles = [
        _rows_per_entity(warehouse, table).agg(
            lit(table.name).alias("table_name"),
            zeroifnull(F.sum("row_count")).alias("row_count"),
            count("*").alias("entity_count"),
        )
        for table in _ENTITY_COLUMNS
    ]
    return reduce(DataFrame.unionByName, profiles)


def profile_duplicates(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return total and distinct row counts per table and entity (paper or repository)."""
    profiles = [
        warehouse.read(table)
        .groupBy(table.columns)
        .count()
        .groupBy(lit(table.name), _ENTITY_COLUMNS[table])
        .agg(F.sum("count"), count("*"))
        .toDF("table_name", "entity", "row_count", "distinct_count")
        for table in tables
    ]
    return reduce(DataFrame.unionByName, profiles)


def profile_dependencies(warehouse: Warehouse) -> DataFrame:
    """The distinct papers, distinct dependencies and rows that each stored repository has."""
    by_repo = warehouse.read(PAPER_REPO_DEPS).groupBy("repo_url")
    return by_repo.agg(
        count_distinct("paper_url").alias("paper_count"),
        count_distinct("repo_dep").alias("dep_count"),
        count("*").alias("row_count"),
    )


def _rows_per_entity(warehouse: Warehouse, table: Table) -> DataFrame:
    entity = col(_ENTITY_COLUMNS[table]).alias("entity")
    return warehouse.read(table).groupBy(entity).agg(count("*").alias("row_count"))
