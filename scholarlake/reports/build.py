"""Write the report tables and run their data tests."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from scholarlake.operators.checks import DataTestError, find_duplicate_keys
from scholarlake.reports.definitions import REPORTS, Report
from scholarlake.session import concurrently
from scholarlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuiltReport:
    """A report's build result. ``failures`` is the duplicate key count, or None if untested."""

    report: Report
    row_count: int
    failures: int | None


def publish_report(
    warehouse: Warehouse, report: Report, rows: DataFrame
) -> BuiltReport:
    """Overwrite a report's table and run its uniqueness test, if any, on the written rows.

    Raises `DataTestError` if the report's unique column contains duplicates.
    """
    table, failures = report.table, None
    row_count = warehouse.replace(table, rows)
    log.info("%s: stored %d rows", table.name, row_count)
    if report.unique_column:
        duplicates = find_duplicate_keys(
            warehouse.read(table), col(report.unique_column)
        )
        failures = 0 if duplicates.isEmpty() else duplicates.count()
    if failures:
        raise DataTestError(f"{table.name}: {failures} repeated {report.unique_column}")
    return BuiltReport(report, row_count, failures)


def build_reports(
    warehouse: Warehouse,
    reports: Sequence[Report] = REPORTS,
    database: str | None = None,
) -> list[BuiltReport]:
    """Build reports from the core tables. They are independent, so they run concurrently.

    If ``database`` is given, each table is also registered in that Spark SQL database.
    """
    jobs = [
        partial(publish_report, warehouse, report, report.rows_from(warehouse))
        for report in reports
    ]
    results = concurrently(warehouse.spark, jobs)
    if database:
        for report in reports:
            warehouse.register(report.table, database)
    return results


def build_summary(warehouse: Warehouse, results: Sequence[BuiltReport]) -> DataFrame:
    """Return one row per report with its row count, count column total and test result."""
    summaries = [
        warehouse.read(result.report.table).agg(
            lit(result.report.table.name).alias("model"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(result.report.count_column)).alias("count_total"),
            lit(result.report.unique_column).cast("string").alias("tested_column"),
            lit(result.failures).cast("bigint").alias("failures"),
        )
        for result in results
    ]
    return reduce(DataFrame.unionByName, summaries)
