"""Streaming jobs that ingest push events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from scholarlake.operators.copies import expand_copies
from scholarlake.operators.events import EVENT_KEY, push_rows, tracked_pushes
from scholarlake.operators.joins import Lookup
from scholarlake.sources.catalogue import Catalogue
from scholarlake.sources.tables import PUSH_FIELDS, Field, Table
from scholarlake.sources.warehouse import Warehouse
from scholarlake.streaming.job import StreamJob
from scholarlake.streaming.ledger import ledger_table, record_events


class ActivityStream(StreamJob):
    """Appends push events for tracked papers' repositories, committing each batch with its ID."""

    table = Table(
        "live_paper_repo_activity",
        "All pushes received so far to repositories of tracked papers, once per link.",
        PUSH_FIELDS,
    )

    def __init__(
        self, warehouse: Warehouse, catalogue: Catalogue, table: Table = table
    ):
        self.table = table
        super().__init__(warehouse)
        self.tracked = Lookup.of(catalogue.tracked())

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return tracked_pushes(stream_df, self.tracked).drop("archive_day")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        (total_copies,) = batch_df.agg(F.sum("copies")).first()
        if total_copies:
            self.append_once(
                self.table, expand_copies(batch_df, total_copies), batch_id
            )


class PushDedupStream(StreamJob):
    """Stores deduplicated pushes for all repositories and quarantines those with a null name."""

    table = ledger_table("push_event", "Every push received so far, once.")
    rejects = Table(
        "rejected/push_event",
        "Deliveries kept out of push_event because a required column is null.",
        (
            *(field for field in table.rejects.fields if field.name in EVENT_KEY),
            Field("batch_id", "bigint", "The batch that brought the delivery."),
        ),
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return push_rows(stream_df).select(*EVENT_KEY)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = batch_df.where(col("name").isNull()).withColumn(
            "batch_id", lit(batch_id)
        )
        self.append_once(self.rejects, rejected_df.hint("rebalance"), batch_id)
        record_events(
            self.warehouse, self.table, batch_df.where(col("name").isNotNull())
        )
