"""Entry points that run each analysis over a full data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarlake.analytics import estimates, libraries, mart, papers, people, timelines
from scholarlake.operators.fetches import count_library_migrations
from scholarlake.plans.queries import library_history
from scholarlake.sources.lake import Lake
from scholarlake.sources.warehouse import Warehouse


def paper_code_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the per-paper mart of repository, library, framework and push metrics."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    mart_df = mart.paper_code_mart(
        lake.papers(), lake.links(), lake.repo_files(), lake.events()
    )
    warehouse.replace(mart.PAPER_CODE_MART, mart_df)
    return warehouse.read(mart.PAPER_CODE_MART)


def code_ratio_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of papers with code by venue and year, with all subtotals."""
    lake = Lake(spark, data_dir)
    return papers.code_ratio_cube(lake.papers(), lake.links())


def task_code_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers and papers with code per research task and year, with year-over-year growth."""
    lake = Lake(spark, data_dir)
    return papers.task_code_trends(lake.papers(), lake.links())


def author_code_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by their number of papers with code."""
    lake = Lake(spark, data_dir)
    return papers.author_code_ranking(lake.papers(), lake.links())


def publisher_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers, repositories, pushes and watchers per repository owner."""
    lake = Lake(spark, data_dir)
    return people.publisher_profile(lake.links(), lake.events())


def repo_community_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paper repository's community size and its top pusher's share of pushes."""
    lake = Lake(spark, data_dir)
    return people.community_profile(lake.links(), lake.events())


def framework_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deep-learning framework's share of repositories by publication month."""
    lake = Lake(spark, data_dir)
    return libraries.framework_share_by_month(
        lake.papers(), lake.links(), lake.repo_files()
    )


def top_libraries_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten libraries for each research task, ranked by repository count."""
    lake = Lake(spark, data_dir)
    return libraries.top_libraries_by_task(
        lake.papers(), lake.links(), lake.repo_files()
    )


def library_version_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repositories per library and pinned version, including unpinned usage."""
    return libraries.version_pins(Lake(spark, data_dir).repo_files())


def library_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find library pairs that co-occur in at least five repositories and compute their lift."""
    return libraries.library_pairs(Lake(spark, data_dir).repo_files())


def library_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four libraries used by at least 1% of repositories."""
    return libraries.frequent_library_sets(Lake(spark, data_dir).repo_files())


def library_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count migrations from one library to another, along with the reverse migrations."""
    return count_library_migrations(library_history(spark, data_dir))


def similar_repos_by_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repository pairs that share at least 80% of their libraries, a sign of code reuse."""
    return libraries.similar_repos(Lake(spark, data_dir).repo_files())


def conference_push_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly distribution of pushes to each proceeding's repositories."""
    lake = Lake(spark, data_dir)
    return timelines.conference_push_profile(lake.papers(), lake.links(), lake.events())


def pushes_around_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pushes and active repositories by week relative to paper publication."""
    lake = Lake(spark, data_dir)
    return timelines.pushes_around_publication(
        lake.papers(), lake.links(), lake.events()
    )


def repo_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly repository retention, measured by pushes, per publication-month cohort."""
    lake = Lake(spark, data_dir)
    return timelines.retention_cohorts(lake.papers(), lake.links(), lake.events())


def repo_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly push series per paper repo, with deltas and a running total."""
    lake = Lake(spark, data_dir)
    return timelines.monthly_trend(lake.links(), lake.events())


def repo_pushes_across_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly pushes per paper repository, resolving renames and misspelled links."""
    lake = Lake(spark, data_dir)
    return timelines.pushes_across_renames(lake.links(), lake.events())


def top_repos_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten paper repositories by pushes, with their previous-month rank."""
    lake = Lake(spark, data_dir)
    return timelines.top_repos_by_month(lake.links(), lake.events())


def repo_push_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily push spikes per paper repository relative to the preceding four weeks."""
    lake = Lake(spark, data_dir)
    return timelines.push_bursts(lake.links(), lake.events())


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct repositories and pushers per month for paper vs. other repositories."""
    lake = Lake(spark, data_dir)
    return estimates.approx_monthly_distinct_counts(lake.links(), lake.events())


def approx_push_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of monthly push counts for paper vs. other repositories."""
    lake = Lake(spark, data_dir)
    return estimates.push_count_quantiles(lake.links(), lake.events())


def approx_busiest_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repositories with an estimated 0.1% or more of all pushes, flagging paper repos."""
    lake = Lake(spark, data_dir)
    return estimates.busiest_repos(lake.links(), lake.events())
