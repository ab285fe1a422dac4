"""Data quality audit queries, each run against a full data directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from scholarlake.audits import archive, catalogue, dependencies
from scholarlake.operators.checks import find_duplicate_keys
from scholarlake.operators.dependencies import (
    candidate_links,
    pending_links,
    join_manifest_entries,
)
from scholarlake.operators.links import paper_repos
from scholarlake.operators.manifests import preferred_manifests
from scholarlake.plans.queries import deps_daily_append
from scholarlake.sources.lake import Lake


def source_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw inputs, which inflate report counts."""
    lake = Lake(spark, data_dir)
    checks = {
        "paper_url": find_duplicate_keys(lake.paper_dump(), col("paper_url")),
        "arxiv_id": find_duplicate_keys(lake.paper_dump(), col("arxiv_id")),
        "link": find_duplicate_keys(
            lake.link_dump(), concat("paper_url", lit(" "), "repo_url")
        ),
        "event_id": find_duplicate_keys(lake.events(), col("event_id")),
    }
    results = [
        df.select(lit(name).alias("test_name"), "*") for name, df in checks.items()
    ]
    return reduce(DataFrame.unionByName, results)


def paper_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find papers added, removed or changed since the previous day's dump."""
    lake = Lake(spark, data_dir)
    return catalogue.snapshot_diff(lake.previous().papers(), lake.papers())


def paper_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find papers that daily runs skip because of a missing, partial or future date."""
    lake = Lake(spark, data_dir)
    return catalogue.audit_date_formats(lake.paper_dump(), lake.links(), lake.day)


def link_host_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links per host that are usable, orphaned, or confirmed by paper and repository."""
    lake = Lake(spark, data_dir)
    return catalogue.links_by_host(lake.papers(), lake.links())


def manifest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dependency manifest coverage of linked repositories by publication month."""
    lake = Lake(spark, data_dir)
    return catalogue.manifest_coverage(lake.papers(), lake.links(), lake.repo_files())


def deps_pending_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List links that produce no rows in a dependency run, with the reason for each."""
    lake = Lake(spark, data_dir)
    candidates = candidate_links(lake.papers(), lake.links(), lake.tracked_dates())
    return pending_links(candidates, preferred_manifests(lake.repo_files()))


def deps_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dependency table drift between two daily runs and a full backfill, with causes."""
    lake = Lake(spark, data_dir)
    candidates = candidate_links(lake.papers(), lake.links(), lake.tracked_dates())
    expected = join_manifest_entries(candidates, preferred_manifests(lake.repo_files()))
    return dependencies.dependency_drift(deps_daily_append(spark, data_dir), expected)


def library_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each library's usage is reported under alternative spellings."""
    return dependencies.library_spellings(Lake(spark, data_dir).repo_files())


def archive_day_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps, late events, duplicate deliveries and missing names per archive day."""
    return archive.daily_quality_metrics(Lake(spark, data_dir).events())


def archive_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly distribution of event arrival delays, in days."""
    return archive.arrival_delay_distribution(Lake(spark, data_dir).events())


def repo_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find renamed or moved paper repositories, whose aliases a join on name would miss."""
    lake = Lake(spark, data_dir)
    return archive.renamed_repos(lake.events(), paper_repos(lake.links()))


def activity_missed_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pushes left unmatched by a link's casing, URL fragment or .git suffix."""
    lake = Lake(spark, data_dir)
    return archive.missed_pushes(lake.events(), paper_repos(lake.links()))
