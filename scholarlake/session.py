"""Spark session setup and parallelism helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from scholarlake.sources import storage

T = TypeVar("T")

# Below this compressed input size, scheduling a task takes longer than parsing the data.
_MIN_TASK_BYTES = 512 * 1024

_STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and micro-batches repeat their plans; these let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Applied unless set by the cluster or the caller. None of these affect query results.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "scholarlake", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` or options."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_OPTIONS, **(options or {})}).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few large files so that expensive parsing can use idle cores.

    A gzip file or Parquet row group is read by a single task. A scan with more partitions than
    cores is returned unchanged, so large inputs never incur this shuffle.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > parallelism:
        return df
    files = df.inputFiles()
    n_tasks = min(
        parallelism, sum(storage.size(spark, file) for file in files) // _MIN_TASK_BYTES
    )
    return df.repartition(n_tasks) if n_tasks > len(files) else df


def concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
