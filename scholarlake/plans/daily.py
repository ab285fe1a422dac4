"""The daily pipeline, triggered by a scheduler once the day's dumps and events have arrived."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from functools import partial

from scholarlake.operators.manifests import PyprojectMode
from scholarlake.plans.activity import ActivityRun, refresh_activity
from scholarlake.plans.dependencies import DependencyRun, update_dependencies
from scholarlake.plans.ingest import ingest_dumps
from scholarlake.plans.loading import LoadResult
from scholarlake.session import concurrently
from scholarlake.sources.archive import read_repo_files, require_day
from scholarlake.sources.catalogue import Catalogue
from scholarlake.sources.lake import Lake
from scholarlake.sources.tables import (
    PAPER,
    PAPER_REPO,
    PAPER_REPO_ACTIVITY,
    PAPER_REPO_DEPS,
)
from scholarlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Sources:
    """Locations of the dump directory, the fetched repository files and the event archive."""

    dumps: str
    repo_files: str
    archive: str


@dataclass(frozen=True)
class DailyRun:
    day: date
    loads: list[LoadResult]
    dependencies: DependencyRun
    activity: ActivityRun


def utc_today() -> date:
    return datetime.now(timezone.utc).date()


def utc_yesterday() -> date:
    return utc_today() - timedelta(days=1)


def run_daily(
    warehouse: Warehouse,
    sources: Sources,
    run_day: date | None = None,
    *,
    mode: PyprojectMode = PyprojectMode.SECTIONS,
    check_arrival: bool = True,
    after_step: Callable[[str], None] = lambda step: None,
) -> DailyRun:
    """Update the four core tables for ``run_day``, which defaults to yesterday (UTC).

    Runs ``ingest`` and ``create_tables``, then ``dependencies`` and ``activity`` concurrently.
    ``after_step`` is called with each step's name on completion. The last two steps backfill until
    their first successful run, so the pipeline can be rerun after a failure at any point. Unless
    ``check_arrival`` is disabled, a day not yet in the archive fails before anything is written.
    """
    spark = warehouse.spark
    day = run_day or utc_yesterday()
    if check_arrival:
        require_day(spark, sources.archive, day)

    loads = ingest_dumps(warehouse, sources.dumps)
    after_step("ingest")

    for table in (PAPER_REPO_DEPS, PAPER_REPO_ACTIVITY):
        warehouse.create(table)
    after_step("create_tables")

    catalogue = Catalogue.stored_in(warehouse)

    def load_dependencies() -> DependencyRun:
        files = read_repo_files(spark, sources.repo_files)
        run = update_dependencies(warehouse, catalogue, files, day, mode)
        after_step("dependencies")
        return run

    def load_activity() -> ActivityRun:
        run = refresh_activity(warehouse, catalogue, sources.archive, day)
        after_step("activity")
        return run

    return DailyRun(
        day, loads, *concurrently(spark, [load_dependencies, load_activity])
    )


def populate_core_tables(warehouse: Warehouse, lake: Lake) -> None:
    """Run the initial load of the core tables from the Parquet inputs in a data directory."""
    catalogue = lake.catalogue()
    jobs = [
        partial(warehouse.replace, PAPER, catalogue.papers),
        partial(warehouse.replace, PAPER_REPO, catalogue.links),
        partial(update_dependencies, warehouse, catalogue, lake.repo_files(), lake.day),
        partial(refresh_activity, warehouse, catalogue, lake.archive, lake.day),
    ]
    concurrently(warehouse.spark, jobs)
