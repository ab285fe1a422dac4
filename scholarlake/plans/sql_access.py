"""Expose the core tables by name to SQL clients that share the Spark catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from scholarlake.sources.tables import CORE_TABLES
from scholarlake.sources.views import qualified_name
from scholarlake.sources.warehouse import Warehouse


def publish_core_tables(warehouse: Warehouse, database: str) -> None:
    """Register the four core tables, creating any that are missing. This is idempotent.

    Raises an error if a name is already registered to another warehouse's table.
    """
    for table in CORE_TABLES:
        warehouse.create(table)
        warehouse.register(table, database)


def column_profile(spark: SparkSession, database: str) -> DataFrame:
    """Return the type and row, null and distinct counts per column of the published core tables."""
    profiles = []
    for table in CORE_TABLES:
        df = spark.table(qualified_name(database, table))
        column_stats = [
            struct(
                lit(table.name).alias("table_name"),
                lit(name).alias("column_name"),
                lit(data_type).alias("data_type"),
                count("*").alias("row_count"),
                count_if(isnull(name)).alias("null_count"),
                count_distinct(name).alias("distinct_count"),
            )
            for name, data_type in df.dtypes
        ]
        profiles.append(
            df.agg(array(column_stats).alias("columns")).select(inline("columns"))
        )
    return reduce(DataFrame.union, profiles)
