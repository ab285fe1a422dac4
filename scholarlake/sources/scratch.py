"""Scratch tables in the cluster's shared checkpoint directory.

Materializing an intermediate result truncates its lineage, protects it from executor loss, and
gives the optimizer its actual size. Each scratch directory has a unique name, and only those
directories are ever deleted.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from scholarlake.sources import storage

_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted when the application exits."""
    folder = f"{get_checkpoint_folder(spark)}/scholarlake-{label}-{uuid4().hex}"
    file_system, path = storage.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """Yield an empty directory that is deleted when the context exits, even on failure."""
    folder = create_scratch_folder(spark, "staging")
    try:
        yield folder
    finally:
        _remove(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch table that is kept until `drop_materialized` or application exit."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "work")
    try:
        materialized_df = _write_and_read(spark, rows, folder)
    except Exception:
        _remove(spark, folder)
        raise
    _SCRATCH_FOLDERS[materialized_df] = folder
    return materialized_df


def materialize_with_metric(
    rows: DataFrame, measure: Column | None = None
) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return a metric (default: row count) observed on write."""
    observed_df, get_metric = _observe_metric(
        rows, count("*") if measure is None else measure
    )
    return materialize(observed_df), get_metric() or 0


def union_materialized(*tables: DataFrame) -> DataFrame:
    """Union any number of scratch tables with the same schema in a single scan."""
    locations = [f"{_SCRATCH_FOLDERS[table]}/rows" for table in tables]
    return tables[0].sparkSession.read.schema(tables[0].schema).parquet(*locations)


def drop_materialized(*tables: DataFrame) -> None:
    """Drop scratch tables returned by `materialize`. They must not be read afterwards."""
    for table in tables:
        _remove(table.sparkSession, _SCRATCH_FOLDERS.pop(table))


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Write rows to a staging table that is dropped when the context exits, even on failure.

    The table is read back with ``spark``, which defaults to the input DataFrame's session.
    """
    spark = spark or rows.sparkSession
    with staging_folder(spark) as folder:
        yield _write_and_read(spark, rows, folder)


@contextmanager
def staged_measured(
    rows: DataFrame, measure: Column, spark: SparkSession | None = None
) -> Iterator[tuple[DataFrame, Any]]:
    """Like `staged`, but also yield a metric observed on write."""
    observed_df, get_metric = _observe_metric(rows, measure)
    with staged(observed_df, spark) as staged_df:
        yield staged_df, get_metric()


def _observe_metric(
    rows: DataFrame, measure: Column
) -> tuple[DataFrame, Callable[[], Any]]:
    observation = Observation()
    return (
        rows.observe(observation, measure.alias("value")),
        lambda: observation.get["value"],
    )


def _write_and_read(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    location = f"{folder}/rows"
    rows.write.parquet(location, compression="zstd")
    return spark.read.schema(rows.schema).parquet(location)


def _remove(spark: SparkSession, folder: str) -> None:
    file_system, path = storage.resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)
