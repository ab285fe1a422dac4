"""Streaming sources that read Parquet files from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarlake.sources.archive import EVENT_SCHEMA, REPO_FILE_SCHEMA, flatten_events


def event_stream(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    return flatten_events(_file_stream(spark, inbox, EVENT_SCHEMA, files_per_batch))


def repo_file_stream(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    return _file_stream(spark, inbox, REPO_FILE_SCHEMA, files_per_batch)


def _file_stream(
    spark: SparkSession, inbox: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox)
