"""Deduplicate events, however late they arrive, without keeping every event in streaming state.

A ledger is a table of deduplicated events, partitioned by event date. Duplicates always fall in the
same partition, so each batch reads only the partitions for the dates it contains.
"""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from scholarlake.functions.dates import utc_day
from scholarlake.operators.events import EVENT_KEY
from scholarlake.operators.joins import bloom_prefilter
from scholarlake.plans.compaction import compact
from scholarlake.sources.tables import Field, Table
from scholarlake.sources.warehouse import Warehouse, partition_of

_DAY = Field("day", "date", "UTC day by which the table is partitioned.", internal=True)
_APPENDS_PER_COMPACTION = 32


def ledger_table(name: str, description: str) -> Table:
    fields = (
        Field(
            "event_id", "bigint", "The archive's number for the event.", required=True
        ),
        Field("name", "string", "The owner/repo that it concerns.", required=True),
        Field("created_at", "timestamp", "When it happened.", required=True),
        _DAY,
    )
    return Table(name, description, fields, partition_by=_DAY.name)


def record_events(
    warehouse: Warehouse, ledger: Table, events_df: DataFrame
) -> list[date]:
    """Append events not already in the ledger; return the distinct UTC dates of all input events."""
    warehouse.create(ledger)
    incoming_df = events_df.select(*EVENT_KEY, utc_day("created_at").alias(_DAY.name))
    (days,) = incoming_df.agg(collect_set(_DAY.name)).first()
    if days:
        existing_df = bloom_prefilter(
            warehouse.read_partitions(ledger, days), incoming_df, "event_id"
        )
        new_df = incoming_df.distinct().join(existing_df, list(EVENT_KEY), "left_anti")
        new_df = new_df.hint("rebalance", _DAY.name).sortWithinPartitions(
            _DAY.name, "event_id"
        )
        warehouse.append(ledger, new_df)
        folders = (
            path for path in warehouse.paths(ledger) if not path.endswith(".parquet")
        )
        if (
            max(Counter(map(partition_of, folders)).values(), default=0)
            > _APPENDS_PER_COMPACTION
        ):
            compact(warehouse, ledger)
    return days
