"""Keyed tables that preserve the history lost when a snapshot is overwritten.

These tables cannot be rebuilt from the latest dump, so a merge never overwrites its input. It
reads the latest version before its own day and writes a new ``as_of`` partition, which makes
merges idempotent and safe to retry after a failure.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from scholarlake.sources.tables import (
    MENTION_FLAGS,
    PAPER_URL,
    PROCEEDING,
    PUBLICATION_DATE,
    REPO_URL,
    TITLE,
    Field,
    Table,
)
from scholarlake.sources.warehouse import Warehouse

_AS_OF = Field(
    "as_of", "date", "Day of the dump that produced this version.", internal=True
)

PAPER_STATE = Table(
    "paper_state",
    "One row per paper that was ever listed, in one version per merged dump.",
    (
        PAPER_URL,
        TITLE,
        PROCEEDING,
        PUBLICATION_DATE,
        Field(
            "status",
            "string",
            "inserted, updated, unchanged or withdrawn.",
            required=True,
        ),
        _AS_OF,
    ),
    partition_by="as_of",
)

LINK_HISTORY = Table(
    "link_history",
    "One row per link that was ever listed, in one version per merged dump.",
    (
        PAPER_URL,
        REPO_URL,
        *MENTION_FLAGS,
        Field(
            "first_seen", "date", "Day of the first dump with the link.", required=True
        ),
        Field(
            "last_seen", "date", "Day of the last dump with the link.", required=True
        ),
        Field(
            "active", "boolean", "The latest merged dump lists the link.", required=True
        ),
        _AS_OF,
    ),
    partition_by="as_of",
)


def read_version_as_of(
    warehouse: Warehouse, table: Table, day: date = date.max
) -> DataFrame:
    """Return the latest table version on or before ``day``, or an empty DataFrame if none."""
    versions = [
        as_of
        for as_of in warehouse.partitions(table)
        if date.fromisoformat(as_of) <= day
    ]
    return warehouse.read_partitions(table, sorted(versions)[-1:])


def merge_papers(warehouse: Warehouse, papers: DataFrame, day: date) -> int:
    """Upsert a day's papers into paper_state, deduplicating by max (date, proceeding, title)."""
    values = struct("date", "proceeding", "title")
    incoming = papers.groupBy("paper_url").agg(F.max(values).alias("new"))
    existing = _read_version_before(warehouse, PAPER_STATE, day).select(
        "paper_url",
        values.alias("old"),
        (col("status") == "withdrawn").alias("was_withdrawn"),
    )
    new, old = col("new"), col("old")
    status = (
        when(new.isNull(), "withdrawn")
        .when(old.isNull() | col("was_withdrawn"), "inserted")
        .when(new.eqNullSafe(old), "unchanged")
        .otherwise("updated")
    )
    merged = existing.join(incoming, "paper_url", "full").select(
        "paper_url", coalesce(new, old).alias("kept"), status.alias("status")
    )
    return _write_version(warehouse, PAPER_STATE, merged.select("*", "kept.*"), day)


def merge_links(warehouse: Warehouse, links: DataFrame, day: date) -> int:
    """Upsert a day's links into link_history, marking links missing from the dump as inactive."""
    key_cols = ["paper_url", "repo_url"]
    flag_cols = [flag.name for flag in MENTION_FLAGS]
    incoming = links.groupBy(key_cols).agg(
        struct([bool_or(flag).alias(flag) for flag in flag_cols]).alias("new")
    )
    existing = _read_version_before(warehouse, LINK_HISTORY, day)
    is_active = col("new").isNotNull()
    merged = existing.join(incoming, key_cols, "full").select(
        *key_cols,
        coalesce("new", struct(flag_cols)).alias("kept"),
        coalesce("first_seen", lit(day)).alias("first_seen"),
        when(is_active, lit(day)).otherwise(col("last_seen")).alias("last_seen"),
        is_active.alias("active"),
    )
    return _write_version(warehouse, LINK_HISTORY, merged.select("*", "kept.*"), day)


def _read_version_before(warehouse: Warehouse, table: Table, day: date) -> DataFrame:
    warehouse.create(table)
    latest = max(warehouse.partitions(table), default=None)
    if latest and date.fromisoformat(latest) > day:
        raise ValueError(
            f"{table.name} has a version of {latest}; merge dumps in order of day"
        )
    return read_version_as_of(warehouse, table, day - timedelta(days=1))


def _write_version(warehouse: Warehouse, table: Table, df: DataFrame, day: date) -> int:
    return warehouse.replace_partitions(table, df.withColumn("as_of", lit(day)), [day])
