"""Transformations that compute each report from the core tables.

The dependency models also accept rows weighted by a ``copies`` column, producing the same
report without exploding them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, try_divide

from scholarlake.functions.dates import month_of, utc_midnight, utc_month
from scholarlake.functions.manifests import FRAMEWORKS
from scholarlake.functions.urls import url_owner
from scholarlake.operators.copies import copy_count


def by_conference(papers: DataFrame) -> DataFrame:
    """Count rows per raw proceeding name, including a null group for papers without one."""
    return papers.groupBy("proceeding").agg(count("*").alias("paper_count"))


def monthly_paper_with_repo_ratio(papers: DataFrame, links: DataFrame) -> DataFrame:
    """Count distinct papers per publication month and compute the share with a repository link.

    Both sides are deduplicated first, so a paper enters the join at most once per month.
    """
    paper_months = papers.select(
        "paper_url", month_of("date").alias("month")
    ).distinct()
    linked_papers = links.select("paper_url").distinct().withColumn("linked", lit(True))
    monthly_counts = (
        paper_months.join(linked_papers, "paper_url", "left")
        .groupBy("month")
        .agg(
            count("*").alias("paper_count"),
            count("linked").alias("paper_with_repo_count"),
        )
    )
    ratio = try_divide("paper_with_repo_count", "paper_count")
    return monthly_counts.withColumn("paper_with_repo_ratio", ratio)


def top_github_paper_publishers(links: DataFrame) -> DataFrame:
    """Count distinct papers per owner on any host, including papers not in the catalogue."""
    owner = url_owner("repo_url").alias("github_user")
    return links.groupBy(owner).agg(count_distinct("paper_url").alias("paper_count"))


def top_libs_in_research(dependencies: DataFrame) -> DataFrame:
    """Count rows per raw dependency name. A repository counts once per link and manifest line."""
    return dependencies.groupBy("repo_dep").agg(
        F.sum(copy_count(dependencies)).alias("dep_count")
    )


def dl_framework_counts(dependencies: DataFrame) -> DataFrame:
    """Count the dependency rows that exactly match each framework's package name."""
    return (
        dependencies.where(col("repo_dep").isin(*FRAMEWORKS))
        .groupBy(col("repo_dep").alias("dl_framework"))
        .agg(F.sum(copy_count(dependencies)).alias("repo_count"))
    )


def repo_actions(activity: DataFrame) -> DataFrame:
    """Count rows per repository and UTC month by event time, even for late-arriving pushes."""
    push_month = utc_midnight(utc_month("created_at")).alias("push_month")
    grouped = activity.groupBy(push_month, col("name").alias("repo"))
    return grouped.agg(count("*").alias("push_count"))
