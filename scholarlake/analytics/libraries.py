"""Library usage in paper repositories, grouped by normalised library name."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    size,
)

from scholarlake.functions.dates import month_of
from scholarlake.functions.manifests import (
    FRAMEWORKS,
    clean_requirement,
    extract_pinned_version,
    extract_library_name,
)
from scholarlake.operators.itemsets import (
    frequent_itemsets,
    frequent_pairs,
    item_counts,
)
from scholarlake.operators.joins import skew_join
from scholarlake.operators.links import repos_by_group
from scholarlake.operators.manifests import library_sets, requirements_lines
from scholarlake.operators.papers import paper_tasks
from scholarlake.operators.ranking import top_n_per_group
from scholarlake.operators.similarity import find_similar_baskets
from scholarlake.sources.scratch import materialize_with_metric


def framework_share_by_month(
    papers: DataFrame, links: DataFrame, files: DataFrame
) -> DataFrame:
    """Compute each framework's share of repos with parsed libraries, by publication month."""
    paper_months = (
        papers.select("paper_url", month_of("date").alias("month")).dropna().distinct()
    )
    usage = library_sets(files).select(
        col("repo_url").alias("root_url"),
        (size("libraries") > 0).alias("parsed"),
        *[array_contains("libraries", name).alias(name) for name in FRAMEWORKS],
    )
    framework_counts = [count_if(name).alias(name) for name in FRAMEWORKS]
    share = (col("repo_count") / col("parsed_repo_count")).alias("repo_share")
    return (
        repos_by_group(paper_months, links, "month", "root_url")
        .join(usage, "root_url")
        .groupBy("month")
        .agg(count_if("parsed").alias("parsed_repo_count"), *framework_counts)
        .where("parsed_repo_count > 0")
        .unpivot(
            ["month", "parsed_repo_count"],
            list(FRAMEWORKS),
            "dl_framework",
            "repo_count",
        )
        .select("month", "dl_framework", "repo_count", "parsed_repo_count", share)
    )


def top_libraries_by_task(
    papers: DataFrame, links: DataFrame, files: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top libraries for each research task, ranked by repository count."""
    task_repos = repos_by_group(paper_tasks(papers), links, "task", "root_url")
    libraries = library_sets(files).select(
        col("repo_url").alias("root_url"), "libraries"
    )
    usage = (
        skew_join(task_repos, libraries, "root_url")
        .select("task", explode("libraries").alias("library"))
        .groupBy("task", "library")
        .agg(count("*").alias("repo_count"))
    )
    ranked = top_n_per_group(
        usage, "task", [desc("repo_count"), "library"], top_n, "library_rank"
    )
    return ranked.select("task", "library_rank", "library", "repo_count")


def version_pins(files: DataFrame) -> DataFrame:
    """Count repositories per library and pinned major.minor version (null if unpinned)."""
    lines = requirements_lines(files).select(
        "repo_url", clean_requirement("line").alias("line")
    )
    pins = lines.select(
        "repo_url",
        extract_library_name("line").alias("library"),
        extract_pinned_version("line").alias("version"),
    )
    return (
        pins.where("library <> ''")
        .groupBy("library", "version")
        .agg(count_distinct("repo_url").alias("repo_count"))
    )


def library_pairs(files: DataFrame, min_repos: int = 5) -> DataFrame:
    """Find frequently co-occurring library pairs and compute their lift."""
    usage, total_repos = _library_baskets(files)
    pair_count = col("baskets").cast("double")
    count_a = col("baskets_a").cast("double")
    return frequent_pairs(usage, item_counts(usage), min_repos).select(
        least("item_a", "item_b").alias("library_a"),
        greatest("item_a", "item_b").alias("library_b"),
        col("baskets").alias("repo_count"),
        (pair_count * total_repos / (count_a * col("baskets_b"))).alias("lift"),
    )


def frequent_library_sets(
    files: DataFrame,
    min_repos: int = 5,
    min_support: Fraction = Fraction(1, 100),
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of up to ``max_size`` libraries and compute their support."""
    usage, total_repos = _library_baskets(files)
    min_count = max(min_repos, math.ceil(min_support * total_repos))
    return frequent_itemsets(usage, item_counts(usage), min_count, max_size).select(
        array_join("items", ",").alias("bundle"),
        size("items").alias("library_count"),
        col("baskets").alias("repo_count"),
        (col("baskets") / total_repos).alias("support"),
    )


def similar_repos(
    files: DataFrame, threshold: Fraction = Fraction(4, 5), min_libraries: int = 10
) -> DataFrame:
    """Find all repo pairs with similar library sets, skipping small sets, which match by chance."""
    usage, _ = _library_baskets(files)
    return find_similar_baskets(usage, threshold, min_libraries).toDF(
        "repo_a", "repo_b", "similarity"
    )


def _library_baskets(files: DataFrame) -> tuple[DataFrame, int]:
    """Parse manifests once; return (basket=repo, item=library) rows and the non-empty basket count."""
    repo_libraries, total_repos = materialize_with_metric(
        library_sets(files).drop("path"), count_if(size("libraries") > 0)
    )
    usage = repo_libraries.select(
        col("repo_url").alias("basket"), explode("libraries").alias("item")
    )
    return usage, total_repos
