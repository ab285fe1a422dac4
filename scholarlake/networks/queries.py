"""Entry points that run each network analysis on a full data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarlake.networks import communities, components, distance, pagerank
from scholarlake.sources.lake import Lake


def paper_repo_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of papers linked by shared repositories."""
    return components.paper_components(Lake(spark, data_dir).links())


def similar_repo_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster repositories with near-identical library sets, returning one row per member."""
    return components.repo_families(Lake(spark, data_dir).repo_files())


def coauthor_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's PageRank in the co-authorship network."""
    return pagerank.coauthor_pagerank(Lake(spark, data_dir).papers())


def coauthor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect co-authorship communities and report how often each publishes code."""
    lake = Lake(spark, data_dir)
    return communities.coauthor_communities(lake.papers(), lake.links())


def repo_distance_from_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-contributor hops from each repository to the nearest paper repository."""
    lake = Lake(spark, data_dir)
    return distance.distance_from_research(lake.links(), lake.events())
