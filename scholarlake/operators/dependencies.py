"""Join paper links to the dependency manifests of their repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, explode, lit, when

from scholarlake.operators.joins import skew_join
from scholarlake.operators.links import join_paper_links
from scholarlake.sources.archive import DayRange


def candidate_links(
    papers: DataFrame, links: DataFrame, date_range: DayRange
) -> DataFrame:
    """Return the code-host links, with their ``copies``, for papers in the date range."""
    papers_in_range = papers.where(col("date").between(*date_range))
    candidates = join_paper_links(papers_in_range, links.where("on_code_host"))
    return candidates.select("paper_url", "repo_url", "root_url", "copies")


def exclude_stored_repos(candidates: DataFrame, existing_deps: DataFrame) -> DataFrame:
    """Drop the candidates whose repo_url already has dependencies, under whichever paper."""
    existing_repos = existing_deps.select("repo_url").distinct()
    return skew_join(candidates, existing_repos, "repo_url", "left_anti")


def join_manifest_entries(candidates: DataFrame, manifests: DataFrame) -> DataFrame:
    """Inner join candidates to `preferred_manifests` to add their ``entries``."""
    joined_df = skew_join(candidates, _key_by_root_url(manifests), "root_url")
    return joined_df.select("paper_url", "repo_url", "entries", "copies")


def explode_dependencies(df: DataFrame) -> DataFrame:
    """Explode ``entries`` into one row per dependency, in the repo_dep column."""
    return df.withColumn("repo_dep", explode("entries")).drop("entries")


def pending_links(candidates: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return candidates that yield no dependencies and so remain pending, with a reason code."""
    manifest_status = _key_by_root_url(manifests).select(
        "root_url",
        lit(True).alias("fetched"),
        array_size("entries").alias("entry_count"),
    )
    reason = (
        when(col("root_url").isNull(), "bad_url")
        .when(col("fetched").isNull(), "no_manifest")
        .when(col("entry_count").isNull(), "unreadable")
        .when(col("entry_count") == 0, "no_deps")
    )
    joined_df = skew_join(candidates, manifest_status, "root_url", "left")
    return (
        joined_df.select("paper_url", "repo_url", reason.alias("reason"))
        .dropna()
        .distinct()
    )


def _key_by_root_url(manifests: DataFrame) -> DataFrame:
    return manifests.withColumnRenamed("repo_url", "root_url")
