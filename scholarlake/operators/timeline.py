"""Skew-aware lookups of the previous or next non-null value per key, ordered by timestamp."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    floor,
    isnotnull,
    last,
    lit,
    pmod,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from scholarlake.operators.joins import skew_join
from scholarlake.session import shuffle_partitions

_HOUR_SECONDS = 3600
_MIN_HOUR_SENTINEL = -(2**62)

_BUCKETS_PER_TASK = 16
# A key is hot if its row count exceeds both this fraction of the mean task size and the minimum.
_HOT_SHARE = 0.25
_MIN_HOT_KEY_ROWS = 512


def has_hot_key(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Return a non-null predicate that matches keys with too many rows for a single task.

    Rows are counted per hash bucket, so the driver collects a fixed number of counts per shuffle
    partition regardless of key cardinality. Keys that share a bucket with a hot key also match.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    bucket = pmod(xxhash64(*key_cols), lit(num_partitions * _BUCKETS_PER_TASK))
    counts = dict(df.groupBy(bucket).count().collect())
    threshold = max(
        _MIN_HOT_KEY_ROWS, _HOT_SHARE * sum(counts.values()) / num_partitions
    )
    return bucket.isin(
        [bucket_id for bucket_id, count in counts.items() if count > threshold]
    )


def with_nearest_non_null(
    df: DataFrame,
    key_cols: Sequence[str],
    ts_col: str,
    columns: Mapping[str, str],
    ahead: bool = False,
    skewed: bool = True,
) -> DataFrame:
    """Add the previous non-null value per key for each ``output: source`` pair in ``columns``.

    With ``ahead``, add the next non-null value instead. Timestamps must be unique per key, and a
    null timestamp is treated as the earliest. Rows with a null in any key column are dropped.

    Regular keys use a single window. Hot keys use one window within each hour and another across
    hours, whose size is bounded by the time range. This scans the input several times, so pass a
    materialised DataFrame. With ``skewed=False`` the input is scanned once, and is not shuffled
    if it is already partitioned by key.
    """
    order = desc if ahead else asc

    def nearest(column: str, partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order(order_col))
        return last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def boundary_value(column: str) -> Column:
        non_null = when(isnotnull(column), struct(ts_col, col(column).alias("value")))
        return (F.min if ahead else F.max)(non_null)["value"]

    df = df.dropna(subset=list(key_cols))
    window_exprs = {c: nearest(columns[c], key_cols, ts_col) for c in columns}
    if not skewed:
        return df.withColumns(window_exprs)

    is_hot = has_hot_key(df, key_cols)
    hour = coalesce(
        floor(unix_seconds(ts_col) / _HOUR_SECONDS), lit(_MIN_HOUR_SENTINEL)
    )
    hot_df = df.where(is_hot).withColumn("_hour", hour)
    hour_key = [*key_cols, "_hour"]
    hourly = hot_df.groupBy(hour_key).agg(
        *(boundary_value(columns[c]).alias(c) for c in columns)
    )
    hourly = hourly.select(
        *hour_key, *(nearest(c, key_cols, "_hour").alias(f"_{c}") for c in columns)
    )
    hot_df = hot_df.withColumns(
        {c: nearest(columns[c], hour_key, ts_col) for c in columns}
    )
    output_cols = [coalesce(c, f"_{c}").alias(c) for c in columns]
    hot_result = skew_join(hot_df, hourly.hint("merge"), hour_key).select(
        *df.columns, *output_cols
    )
    return df.where(~is_hot).withColumns(window_exprs).unionByName(hot_result)
