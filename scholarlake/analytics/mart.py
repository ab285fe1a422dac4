"""Denormalised data mart with one row per paper, so that dashboards need no joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, count, explode, when

from scholarlake.functions.manifests import FRAMEWORKS
from scholarlake.operators.events import push_totals
from scholarlake.operators.joins import skew_join
from scholarlake.operators.links import named_links, paper_repos
from scholarlake.operators.manifests import library_sets
from scholarlake.operators.papers import publication_days
from scholarlake.sources.tables import PAPER_URL, Field, Table

PAPER_CODE_MART = Table(
    "paper_code_mart",
    "Each paper once, with what is known about its code on the code host.",
    (
        PAPER_URL,
        Field("date", "date", "Earliest day under which the paper is listed."),
        Field("repo_count", "bigint", "Distinct repositories that it links."),
        Field("library_count", "bigint", "Distinct libraries that those use."),
        Field(
            "frameworks",
            "string",
            "Deep-learning frameworks among them, comma-separated.",
        ),
        Field("push_count", "bigint", "Distinct pushes to its repositories."),
        Field("last_push_at", "timestamp", "The latest of those pushes."),
    ),
)


def paper_code_mart(
    papers: DataFrame, links: DataFrame, files: DataFrame, events: DataFrame
) -> DataFrame:
    """Build the mart, pre-aggregating pushes per repository before joining them to papers."""
    repo_links = named_links(links).select("paper_url", "name", "root_url").distinct()
    activity = (
        skew_join(repo_links, push_totals(events, paper_repos(links)), "name", "left")
        .groupBy("paper_url")
        .agg(
            count("*").alias("repo_count"),
            F.sum("push_count").alias("push_count"),
            F.max("last_push_at").alias("last_push_at"),
        )
    )
    library = col("library")
    frameworks = [when(bool_or(library == name), name) for name in sorted(FRAMEWORKS)]
    library_stats = (
        skew_join(
            repo_links,
            library_sets(files).withColumnRenamed("repo_url", "root_url"),
            "root_url",
        )
        .select("paper_url", explode("libraries").alias("library"))
        .distinct()
        .groupBy("paper_url")
        .agg(
            count("*").alias("library_count"),
            concat_ws(",", *frameworks).alias("frameworks"),
        )
    )
    return (
        publication_days(papers)
        .join(activity, "paper_url", "left")
        .join(library_stats, "paper_url", "left")
        .fillna(
            {"repo_count": 0, "library_count": 0, "frameworks": "", "push_count": 0}
        )
        .select(PAPER_CODE_MART.columns)
    )
