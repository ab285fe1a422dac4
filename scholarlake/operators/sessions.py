"""Sessionization of push events based on an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lag,
    lit,
    unix_micros,
    unix_seconds,
)


def sessionize(events: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Group events into sessions per key, with session_start, session_end and push_count.

    Events in the same time bucket of width ``gap`` always share a session, so they are aggregated
    per bucket first. The window then sorts only buckets, whose count is bounded by the time range.
    """
    bucket = floor(unix_seconds("created_at") / int(gap.total_seconds()))
    buckets = events.groupBy(*keys, bucket).agg(
        *_session_aggregates("created_at", "created_at", lit(1))
    )
    return merge_sessions(buckets, keys, gap)


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge each key's non-overlapping sessions that are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    idle_micros = unix_micros("session_start") - unix_micros(
        lag("session_end").over(window)
    )
    flagged = sessions.withColumn(
        "is_new", idle_micros > gap // timedelta(microseconds=1)
    )
    return (
        flagged.withColumn("number", count_if("is_new").over(window))
        .groupBy(*keys, "number")
        .agg(*_session_aggregates("session_start", "session_end", col("push_count")))
        .drop("number")
    )


def _session_aggregates(
    start_col: str, end_col: str, push_count: Column
) -> list[Column]:
    return [
        F.min(start_col).alias("session_start"),
        F.max(end_col).alias("session_end"),
        F.sum(push_count).alias("push_count"),
    ]
