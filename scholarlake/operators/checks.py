"""Data quality checks for unique keys and required columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, zeroifnull

from scholarlake.operators.copies import copy_count
from scholarlake.sources.tables import Table


class DataTestError(Exception):
    """Raised when existing or incoming rows violate a table constraint."""


@dataclass(frozen=True)
class NullCheck:
    row_count: int
    null_counts: dict[str, int]

    @property
    def passed(self) -> bool:
        return not any(self.null_counts.values())


def find_duplicate_keys(df: DataFrame, key: Column) -> DataFrame:
    """Return duplicate non-null keys as key_value (string) and row_count."""
    keys = df.select(key.alias("key")).where(col("key").isNotNull())
    duplicates = (
        keys.groupBy("key").agg(count("*").alias("row_count")).where("row_count > 1")
    )
    return duplicates.select(col("key").cast("string").alias("key_value"), "row_count")


def check_required(table: Table, df: DataFrame) -> NullCheck:
    """Count total rows and nulls per required column in a single pass."""
    conditions = [lit(True), *map(isnull, table.required_columns)]
    counts = [
        zeroifnull(F.sum(when(condition, copy_count(df)))) for condition in conditions
    ]
    row_count, *null_counts = df.agg(*counts).first()
    return NullCheck(row_count, dict(zip(table.required_columns, null_counts)))
