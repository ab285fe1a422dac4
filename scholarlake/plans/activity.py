"""Load push events from the event archive."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from scholarlake.operators.copies import expanded
from scholarlake.operators.events import named_push_rows, push_rows, tracked_pushes
from scholarlake.operators.joins import Lookup
from scholarlake.plans.loading import LoadResult, load_valid_rows
from scholarlake.sources.archive import DayRange, read_events, require_day
from scholarlake.sources.catalogue import Catalogue
from scholarlake.sources.tables import (
    PAPER_REPO_ACTIVITY,
    PAPER_REPO_ACTIVITY_BY_DAY,
    PUSH_FIELDS,
    REPO_ACTIVITY,
    Table,
)
from scholarlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ActivityRun:
    days: DayRange
    stored_rows: int


def stage_pushes(
    warehouse: Warehouse, archive: str, run_day: date, *, backfill: bool = False
) -> LoadResult:
    """Overwrite repo_activity with the run day's archived pushes (year to date for a backfill)."""
    days = DayRange.year_to(run_day) if backfill else DayRange.single(run_day)
    events = read_events(warehouse.spark, archive, days)
    return load_valid_rows(warehouse, REPO_ACTIVITY, push_rows(events))


def push_export_table(name: str) -> Table:
    return Table(name, "One archive day's pushes, exported once.", PUSH_FIELDS)


def export_pushes(warehouse: Warehouse, archive: str, day: date, target: Table) -> bool:
    """Write a day's pushes to a table unless it already has rows; tells whether it did."""
    pushes = named_push_rows(
        read_events(warehouse.spark, archive, DayRange.single(day))
    )
    return warehouse.write_once(target, pushes)


def refresh_activity(
    warehouse: Warehouse, catalogue: Catalogue, archive: str, run_day: date
) -> ActivityRun:
    """Overwrite paper_repo_activity: year to date on the initial load, then only the run day.

    Rerunning the initial day repeats the backfill, so retrying a pipeline that failed after this
    step does not lose the backfilled data.
    """
    table = PAPER_REPO_ACTIVITY
    ytd = DayRange.year_to(run_day)
    backfill = not warehouse.is_loaded(table) or warehouse.describe(table)[
        "covers"
    ] == str(ytd)
    days = ytd if backfill else DayRange.single(run_day)
    with activity_rows(
        catalogue, read_events(warehouse.spark, archive, days), table
    ) as df:
        row_count = warehouse.replace(table, df, covers=str(days))
    log.info("%s: stored %d rows for %s", table.name, row_count, days)
    return ActivityRun(days, row_count)


def refresh_activity_if_available(
    warehouse: Warehouse, catalogue: Catalogue, archive: str, run_day: date
) -> ActivityRun:
    """Run a scheduled `refresh_activity`, failing on a late archive to avoid emptying the table."""
    require_day(warehouse.spark, archive, run_day)
    return refresh_activity(warehouse, catalogue, archive, run_day)


def merge_activity(
    warehouse: Warehouse, catalogue: Catalogue, archive: str, days: DayRange
) -> ActivityRun:
    """Overwrite only these days' partitions of paper_repo_activity_by_day, so reruns are safe."""
    table = PAPER_REPO_ACTIVITY_BY_DAY
    with activity_rows(
        catalogue, read_events(warehouse.spark, archive, days), table
    ) as df:
        row_count = warehouse.replace_partitions(table, df, days.days())
    log.info("%s: stored %d rows for %s", table.name, row_count, days)
    return ActivityRun(days, row_count)


@contextmanager
def activity_rows(
    catalogue: Catalogue, events: DataFrame, table: Table
) -> Iterator[DataFrame]:
    """Yield each push to a tracked repository once per link. Valid only within the context."""
    with Lookup.staged(catalogue.tracked()) as tracked:
        pushes = tracked_pushes(events, tracked).select(*table.columns, "copies")
        with expanded(pushes, by=table.partition_by) as df:
            yield df
