"""Dry runs of the warehouse jobs, each using a data directory and a temporary warehouse."""

from __future__ import annotations

from contextlib import suppress
from datetime import timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from scholarlake.operators.events import named_push_rows, push_rows, tracked_pushes
from scholarlake.operators.joins import Lookup
from scholarlake.operators.papers import with_typed_date
from scholarlake.plans import (
    activity,
    dependencies,
    history,
    manifest_changes,
    sql_access,
)
from scholarlake.plans.census import profile_dependencies
from scholarlake.plans.daily import populate_core_tables
from scholarlake.plans.loading import load_all_or_nothing
from scholarlake.session import concurrently
from scholarlake.sources.archive import DayRange
from scholarlake.sources.lake import Lake
from scholarlake.sources.scratch import create_scratch_folder
from scholarlake.sources.tables import (
    PAPER,
    PAPER_REPO,
    PAPER_REPO_ACTIVITY,
    PAPER_REPO_ACTIVITY_BY_DAY,
    PAPER_REPO_DEPS,
    REPO_ACTIVITY,
)
from scholarlake.sources.warehouse import Warehouse


def activity_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paper_repo_activity after the initial load: year-to-date pushes per tracked link."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    activity.refresh_activity(warehouse, lake.catalogue(), lake.archive, lake.day)
    return warehouse.read(PAPER_REPO_ACTIVITY)


def activity_daily_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paper_repo_activity after two daily runs, leaving only the second day's pushes."""
    latest = Lake(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for lake in (latest.previous(), latest):
        activity.refresh_activity(warehouse, lake.catalogue(), lake.archive, lake.day)
    return warehouse.read(PAPER_REPO_ACTIVITY)


def activity_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paper_repo_activity_by_day after a backfill and two runs for the following day."""
    latest = Lake(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    backfill = (latest.previous().catalogue(), DayRange.year_to(latest.previous().day))
    daily = (latest.catalogue(), DayRange.single(latest.day))
    for catalogue, days in (backfill, daily, daily):
        activity.merge_activity(warehouse, catalogue, latest.archive, days)
    return warehouse.read(PAPER_REPO_ACTIVITY_BY_DAY)


def deps_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table paper_repo_deps after a first run: the dependencies of all tracked papers' links."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    dependencies.update_dependencies(
        warehouse, lake.catalogue(), lake.repo_files(), lake.day
    )
    return warehouse.read(PAPER_REPO_DEPS)


def deps_daily_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paper_repo_deps after the initial load and the next day's incremental load."""
    latest = Lake(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for lake in (latest.previous(), latest):
        dependencies.update_dependencies(
            warehouse, lake.catalogue(), lake.repo_files(), lake.day
        )
    return warehouse.read(PAPER_REPO_DEPS)


def deps_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a catch-up run over all tracked dates appends to the previous day's table.

    Daily runs process a single publication date, so they miss late-arriving papers and links.
    """
    lake = Lake(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    previous = lake.previous()
    files = lake.repo_files()
    dependencies.update_dependencies(
        warehouse, previous.catalogue(), files, previous.day
    )
    catch_up_dates = DayRange(lake.settings.tracked_since, lake.day + timedelta(days=1))
    run = dependencies.append_dependencies(
        warehouse, lake.catalogue(), files, catch_up_dates
    )
    return warehouse.read(PAPER_REPO_DEPS, run.paths)


def deps_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile paper_repo_deps by repository after interrupting and resuming a backfill."""

    def interrupt_if_rows_appended(appended_rows: int) -> None:
        if appended_rows:
            raise InterruptedError

    lake = Lake(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    args = (warehouse, lake.catalogue(), lake.repo_files(), lake.tracked_dates())
    with suppress(InterruptedError):
        dependencies.append_dependencies(
            *args, commits=2, after_commit=interrupt_if_rows_appended
        )
    dependencies.append_dependencies(*args)
    return profile_dependencies(warehouse)


def deps_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill paper_repo_deps, apply later fetches and return it with refreshed rows flagged."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    args = (warehouse, lake.catalogue(), lake.repo_files())
    dependencies.update_dependencies(*args, lake.day)
    manifest_changes.refresh_dependencies(
        *args, lake.file_fetches(), lake.tracked_dates()
    )
    return manifest_changes.with_refreshed_flag(warehouse)


def library_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage periods per repository and library, derived from successive file fetches."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    manifest_changes.store_library_history(
        warehouse, lake.repo_files(), lake.file_fetches()
    )
    return warehouse.read(manifest_changes.LIBRARY_HISTORY)


def warehouse_sql_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the four core tables, queried by name from a second Spark session."""
    warehouse = Warehouse.temporary(spark)
    database = f"scholarlake_{uuid4().hex}"
    populate_core_tables(warehouse, Lake(spark, data_dir))
    spark.sql(
        f"CREATE DATABASE {database} LOCATION '{create_scratch_folder(spark, 'database')}'"
    )
    try:
        sql_access.publish_core_tables(warehouse, database)
        profile = sql_access.column_profile(spark.newSession(), database)
        # Collect from the second session (one row per column) before the database is dropped.
        return spark.createDataFrame(profile.collect(), profile.schema)
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def push_events_write_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of exporting two consecutive days' pushes to the same write-once table."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    target = activity.push_export_table("push_export")
    attempts = []
    for attempt, day in enumerate((lake.previous().day, lake.day), start=1):
        input_count = named_push_rows(lake.events(DayRange.single(day))).count()
        written = activity.export_pushes(warehouse, lake.archive, day, target)
        attempts.append(
            (attempt, day, input_count, written, warehouse.read(target).count())
        )
    return spark.createDataFrame(
        attempts,
        "attempt int, archive_day date, offered_rows bigint, written boolean, stored_rows bigint",
    )


def required_column_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts per required column and the strict validation result for four loads."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    ytd_events = lake.events(DayRange.year_to(lake.day))
    with Lookup.staged(lake.catalogue().tracked()) as tracked:
        inputs = {
            PAPER: with_typed_date(lake.paper_dump()),
            PAPER_REPO: lake.link_dump(),
            REPO_ACTIVITY: push_rows(lake.events()),
            PAPER_REPO_ACTIVITY: tracked_pushes(ytd_events, tracked),
        }
        jobs = [
            partial(load_all_or_nothing, warehouse, *args) for args in inputs.items()
        ]
        checks = concurrently(spark, jobs)
    results = [
        (table.name, column, check.row_count, null_count, check.passed)
        for table, check in zip(inputs, checks)
        for column, null_count in check.null_counts.items()
    ]
    return spark.createDataFrame(
        results,
        "table_name string, column_name string, row_count long, null_count long, loaded boolean",
    )


def paper_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two consecutive dumps and return one row per paper with its latest change status."""
    latest = Lake(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for lake in (latest.previous(), latest):
        history.merge_papers(warehouse, lake.papers(), lake.day)
    return history.read_version_as_of(warehouse, history.PAPER_STATE)


def link_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two consecutive dumps and return each link's first-seen and last-seen dates."""
    latest = Lake(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for lake in (latest.previous(), latest):
        history.merge_links(warehouse, lake.links(), lake.day)
    return history.read_version_as_of(warehouse, history.LINK_HISTORY)
