"""Transformations on the links from papers to repositories.

Apply `with_repo_names` to the links before passing them to any other function here.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from scholarlake.functions.urls import normalise_repo_name, repo_name
from scholarlake.operators.joins import skew_join
from scholarlake.operators.papers import publication_days


def with_repo_names(links: DataFrame, code_host: str) -> DataFrame:
    """Add on_code_host, name (join key for events) and root_url (join key for manifests)."""
    url = col("repo_url")
    with_names = links.withColumns(
        {"on_code_host": url.startswith(code_host), "name": repo_name(url, code_host)}
    )
    return with_names.withColumn("root_url", concat(lit(code_host), "name"))


def named_links(links: DataFrame) -> DataFrame:
    """Return the links that point to a repository on the code host."""
    return links.where(col("on_code_host") & col("name").isNotNull())


def paper_repos(links: DataFrame) -> DataFrame:
    """Return the distinct names of the repositories linked by any paper."""
    return named_links(links).select("name").distinct()


def link_spellings(repos: DataFrame) -> DataFrame:
    """Deduplicate `paper_repos` by loose_name, keeping the name that sorts first as link_name."""
    normalised_name = normalise_repo_name("name").alias("loose_name")
    return repos.groupBy(normalised_name).agg(F.min("name").alias("link_name"))


def join_paper_links(papers: DataFrame, links: DataFrame) -> DataFrame:
    """Return the links of the given papers, with each paper's row count as ``copies``."""
    row_counts = papers.groupBy("paper_url").agg(count("*").alias("copies"))
    return skew_join(links, row_counts, "paper_url")


def tracked_repos(papers: DataFrame, links: DataFrame, since: date) -> DataFrame:
    """Count the links (``copies``) per repository name from papers dated ``since`` or later."""
    tracked_links = join_paper_links(
        papers.where(col("date") >= since), named_links(links)
    )
    return tracked_links.groupBy("name").agg(F.sum("copies").alias("copies"))


def repos_by_group(
    groups: DataFrame, links: DataFrame, group_col: str, repo_col: str
) -> DataFrame:
    """Return the distinct pairs of paper group and linked repository (name or root_url).

    ``groups`` must contain distinct rows of paper_url and ``group_col``.
    """
    joined = skew_join(
        named_links(links).select("paper_url", repo_col), groups, "paper_url"
    )
    return joined.select(group_col, repo_col).distinct()


def repo_publication_days(papers: DataFrame, links: DataFrame) -> DataFrame:
    """Return the earliest linking paper's date (published_on) per name, ignoring undated papers."""
    dated_papers = publication_days(papers).where(col("date").isNotNull())
    joined = skew_join(named_links(links), dated_papers, "paper_url")
    return joined.groupBy("name").agg(F.min("date").alias("published_on"))
