"""Report queries over a data directory: write to a temporary warehouse, test and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scholarlake.operators.dependencies import candidate_links, explode_dependencies
from scholarlake.operators.events import push_rows
from scholarlake.operators.joins import bloom_prefilter
from scholarlake.operators.manifests import preferred_manifests
from scholarlake.plans.daily import populate_core_tables
from scholarlake.reports import definitions, models
from scholarlake.reports.build import build_reports, build_summary, publish_report
from scholarlake.sources.archive import DayRange
from scholarlake.sources.lake import Lake
from scholarlake.sources.scratch import materialize
from scholarlake.sources.warehouse import Warehouse


def by_conference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogue entries per conference proceeding."""
    df = models.by_conference(Lake(spark, data_dir).papers())
    return _published(definitions.BY_CONFERENCE, df)


def monthly_paper_with_repo_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly paper counts and the share of papers that link to a repository."""
    lake = Lake(spark, data_dir)
    df = models.monthly_paper_with_repo_ratio(lake.papers(), lake.links())
    return _published(definitions.MONTHLY_PAPER_WITH_REPO_RATIO, df)


def top_github_paper_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct linked papers per repository owner."""
    df = models.top_github_paper_publishers(Lake(spark, data_dir).links())
    return _published(definitions.TOP_GITHUB_PAPER_PUBLISHERS, df)


def top_libs_in_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each dependency in the repositories of tracked papers."""
    df = models.top_libs_in_research(_dependencies(Lake(spark, data_dir)))
    return _published(definitions.TOP_LIBS_IN_RESEARCH, df)


def dl_framework_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each deep-learning framework in the repositories of tracked papers."""
    df = models.dl_framework_counts(_dependencies(Lake(spark, data_dir)))
    return _published(definitions.DL_FRAMEWORK_COUNTS, df)


def repo_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-to-date pushes per month and tracked repository, weighted by link count."""
    weighted_count = col("push_count") * col("copies")
    df = _monthly_pushes(Lake(spark, data_dir)).withColumn("push_count", weighted_count)
    return _published(definitions.REPO_ACTIONS, df)


def repo_actions_once_per_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-to-date pushes per month and tracked repository, regardless of link count."""
    return _monthly_pushes(Lake(spark, data_dir)).drop("copies")


def report_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the four core tables, build all reports, and return a summary row for each."""
    warehouse = Warehouse.temporary(spark)
    populate_core_tables(warehouse, Lake(spark, data_dir))
    return build_summary(warehouse, build_reports(warehouse))


def _published(report: definitions.Report, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.temporary(df.sparkSession)
    publish_report(warehouse, report, df)
    return report.ordered(warehouse.read(report.table))


def _dependencies(lake: Lake) -> DataFrame:
    """Return the initial load of paper_repo_deps, with links per repository summed as copies."""
    candidates = candidate_links(lake.papers(), lake.links(), lake.tracked_dates())
    repos = (
        candidates.groupBy("root_url").agg(F.sum("copies")).toDF("repo_url", "copies")
    )
    repos = materialize(repos)
    manifests = preferred_manifests(
        bloom_prefilter(lake.repo_files(), repos, "repo_url")
    )
    return explode_dependencies(repos.join(manifests, "repo_url"))


def _monthly_pushes(lake: Lake) -> DataFrame:
    """Count year-to-date pushes per month and tracked repository, with its link count as copies.

    Aggregating before the join avoids skew: even the busiest repository has one row per month.
    """
    pushes = push_rows(lake.events(DayRange.year_to(lake.day)))
    tracked_repos = materialize(lake.catalogue().tracked())
    monthly_counts = models.repo_actions(bloom_prefilter(pushes, tracked_repos, "name"))
    return monthly_counts.join(tracked_repos, col("repo") == col("name")).drop("name")
