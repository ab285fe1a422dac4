"""Transformations on the flattened event archive, which may contain duplicate events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from scholarlake.functions.text import is_bot
from scholarlake.operators.joins import Lookup, bloom_prefilter

# Event type values used in the archive.
PUSH = "PushEvent"
WATCH = "WatchEvent"
FORK = "ForkEvent"

# Deduplication key for events.
EVENT_KEY = ("event_id", "name", "created_at")


def push_rows(events: DataFrame) -> DataFrame:
    """Return all push events, including duplicates and those without a repository name."""
    return events.where(col("type") == PUSH)


def named_push_rows(events: DataFrame) -> DataFrame:
    return push_rows(events).where(col("name").isNotNull())


def filter_human_events(events: DataFrame) -> DataFrame:
    """Return events that have an actor_id and were not triggered by a bot."""
    return events.where(col("actor_id").isNotNull() & ~is_bot(col("login")))


def push_totals(events: DataFrame, repos: DataFrame, *periods: Column) -> DataFrame:
    """Compute the deduplicated push_count and last_push_at per name and optional periods.

    ``repos`` has one row per name to include, and its other columns are preserved. Pushes are
    partitioned by event key and aggregated before the join, so even a hot repository contributes
    only one row per period to it.
    """
    pushes = (
        bloom_prefilter(push_rows(events), repos, "name").select(*EVENT_KEY).distinct()
    )
    totals = pushes.groupBy("name", *periods).agg(
        count("*").alias("push_count"), F.max("created_at").alias("last_push_at")
    )
    return totals.join(repos, "name")


def tracked_pushes(events: DataFrame, repo_lookup: Lookup) -> DataFrame:
    """Return pushes to `tracked_repos`, including duplicates; ``copies`` is the link count."""
    matched = repo_lookup.join(push_rows(events), "name")
    return matched.select("archive_day", "name", "created_at", "copies")
