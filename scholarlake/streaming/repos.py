"""Streaming jobs that maintain aggregates per repository, or per repository and month.

Spark's state store holds the aggregates and emits those that a batch changed. They are running
totals rather than deltas, so upserting a replayed batch does not double-count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from scholarlake.functions.dates import utc_midnight, utc_month
from scholarlake.operators.events import named_push_rows, tracked_pushes
from scholarlake.operators.joins import Lookup
from scholarlake.reports.definitions import REPO_ACTIONS
from scholarlake.sources.catalogue import Catalogue
from scholarlake.sources.tables import Field, Table
from scholarlake.sources.warehouse import Warehouse
from scholarlake.streaming.job import REPO, StreamJob


class RepoActionsStream(StreamJob):
    """Maintains the monthly push report, including late-arriving events.

    A push counts once per link known when it arrives, as in `ActivityStream`. Restarting with a
    newer catalogue therefore affects only pushes that arrive after the restart.
    """

    table = Table(
        "live_repo_actions",
        "The report repo_actions over all pushes received so far.",
        REPO_ACTIONS.table.fields,
        key=("push_month", "repo"),
    )

    def __init__(self, warehouse: Warehouse, catalogue: Catalogue):
        super().__init__(warehouse)
        self.tracked = Lookup.of(catalogue.tracked())

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        month = utc_midnight(utc_month("created_at")).alias("push_month")
        grouped = tracked_pushes(stream_df, self.tracked).groupBy(
            month, col("name").alias("repo")
        )
        return grouped.agg(F.sum("copies").alias("push_count"))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.upsert(self.table, batch_df)


class LastPushStream(StreamJob):
    """Tracks each paper repository's earliest and latest push, regardless of arrival order."""

    table = Table(
        "repo_last_push",
        "When each paper repository was first and last pushed to, and by whom.",
        (
            REPO,
            Field("first_push_at", "timestamp", "Time of the earliest push."),
            Field("last_push_at", "timestamp", "Time of the latest push."),
            Field(
                "last_event_id",
                "bigint",
                "The latest push; of simultaneous ones the greatest.",
            ),
            Field("last_login", "string", "Who made it, if known."),
        ),
        key=("repo",),
    )

    def __init__(self, warehouse: Warehouse, catalogue: Catalogue):
        super().__init__(warehouse)
        self.repos = Lookup.of(catalogue.linked())

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        pushes_df = self.repos.join(named_push_rows(stream_df), "name", "left_semi")
        return pushes_df.groupBy("name").agg(
            F.min("created_at").alias("first_push_at"),
            F.max(struct("created_at", "event_id", "login")).alias("last"),
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.select(
            col("name").alias("repo"),
            "first_push_at",
            col("last.created_at").alias("last_push_at"),
            col("last.event_id").alias("last_event_id"),
            col("last.login").alias("last_login"),
        )
        self.warehouse.upsert(self.table, updates_df)
