"""Run the daily pipeline from dumps to tested reports and record which report counts changed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from scholarlake.functions.dates import utc_day
from scholarlake.plans.daily import DailyRun, Sources, run_daily
from scholarlake.reports.build import build_reports
from scholarlake.reports.definitions import REPORTS, Report
from scholarlake.sources.tables import Field, Table
from scholarlake.sources.warehouse import Warehouse

REPORT_CHANGE = Table(
    "report_change",
    "The counts in which the latest build of the reports differs from the build before.",
    (
        Field("model", "string", "Name of the report.", required=True),
        Field("month", "date", "The month in the report's key, if it has one."),
        Field("item", "string", "The text in the report's key, if it has one."),
        Field("measure", "string", "Name of the count.", required=True),
        Field("old_value", "bigint", "The count before; null if the key is new."),
        Field("new_value", "bigint", "The count now; null if the key is gone."),
    ),
)


def run_daily_with_reports(
    warehouse: Warehouse,
    sources: Sources,
    run_day: date | None = None,
    **options: object,
) -> DailyRun:
    """Call `run_daily` with the given options, then `rebuild_and_compare`."""
    run = run_daily(warehouse, sources, run_day, **options)
    rebuild_and_compare(warehouse)
    return run


def rebuild_and_compare(
    warehouse: Warehouse, reports: Sequence[Report] = REPORTS
) -> int:
    """Rebuild and test the reports, overwrite report_change, and return the number of changes."""
    for report in reports:
        warehouse.create(report.table)
    # These snapshots remain readable through one overwrite of the report tables.
    before = [_unpivot_counts(warehouse, report, is_new=False) for report in reports]
    build_reports(warehouse, reports)
    after = [_unpivot_counts(warehouse, report, is_new=True) for report in reports]
    is_new, value = col("is_new"), col("value")
    comparison = (
        reduce(DataFrame.union, before + after)
        .groupBy("model", "month", "item", "measure")
        .agg(
            F.max(when(~is_new, value)).alias("old_value"),
            F.max(when(is_new, value)).alias("new_value"),
        )
    )
    return warehouse.replace(
        REPORT_CHANGE, comparison.where("old_value IS DISTINCT FROM new_value")
    )


def _unpivot_counts(warehouse: Warehouse, report: Report, is_new: bool) -> DataFrame:
    """Unpivot to one row per key and measure. A key has at most one month and one string column."""
    months = [
        *report.columns_of_type("date"),
        *map(utc_day, report.columns_of_type("timestamp")),
    ]
    id_columns = [
        lit(report.table.name).alias("model"),
        coalesce(*months, lit(None).cast("date")).alias("month"),
        coalesce(*report.columns_of_type("string"), lit(None).cast("string")).alias(
            "item"
        ),
        lit(is_new).alias("is_new"),
    ]
    count_columns = report.columns_of_type("bigint")
    return warehouse.read(report.table).unpivot(
        id_columns, count_columns, "measure", "value"
    )
