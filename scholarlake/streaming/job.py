"""Base class and shared definitions for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scholarlake.sources.scratch import staged
from scholarlake.sources.tables import Field, Table
from scholarlake.sources.warehouse import Warehouse

REPO = Field("repo", "string", "The repository's owner/repo name.", required=True)


class StreamJob(ABC):
    """Maintains one warehouse table, checkpointing to the warehouse so it can resume on restart.

    Spark replays interrupted batches, so `merge` must be idempotent.
    """

    table: Table

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        warehouse.create(self.table)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 hour"``, or ``availableNow`` if None."""
        checkpoint_path = f"{self.warehouse.root}/_progress/{self.table.name}"
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def result(self) -> DataFrame:
        return self.warehouse.read(self.table)

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of `prepare` output into the target tables."""

    def append_once(self, table: Table, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping a replay of the last committed batch."""
        self.warehouse.create(table)
        if self.warehouse.describe(table).get("last_batch") != batch_id:
            self.warehouse.append(table, df, last_batch=batch_id)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage the batch so it is computed once and merged in a session with adaptive execution."""
        with staged(batch_df, self.warehouse.spark) as staged_df:
            self.merge(staged_df, batch_id)
