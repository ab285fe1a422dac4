"""Breadth-first search from paper repositories over the repository-contributor graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from scholarlake.operators.events import filter_human_events, named_push_rows
from scholarlake.operators.joins import skew_join
from scholarlake.operators.links import paper_repos
from scholarlake.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metric,
    staged,
)


def distance_from_research(links: DataFrame, events: DataFrame) -> DataFrame:
    """Return the nearest paper repository and its distance for each reachable repository.

    Each hop goes from repositories to their contributors, keeping one origin per contributor, and
    on to their other repositories. Visited contributors are pruned, so each hop has fewer rows.
    """
    edges = checkpoint = _multi_repo_contributor_edges(events)
    frontier, frontier_size = materialize_with_metric(
        paper_repos(links).withColumn("origin", col("name"))
    )
    layers = [frontier]
    min_origin = F.min("origin").alias("origin")
    while frontier_size:
        contributors = (
            skew_join(edges, frontier, "name").groupBy("actor_id").agg(min_origin)
        )
        previous = checkpoint
        checkpoint = materialize(skew_join(edges, contributors, "actor_id", "left"))
        drop_materialized(previous)
        reached = checkpoint.where("origin IS NOT NULL").groupBy("name").agg(min_origin)
        # Excluding the frontier is enough: contributors to earlier layers were already pruned.
        frontier, frontier_size = materialize_with_metric(
            reached.join(frontier, "name", "left_anti")
        )
        layers.append(frontier)
        edges = checkpoint.where("origin IS NULL").drop("origin")
    drop_materialized(checkpoint)
    distance_dfs = [
        layer.select("name", lit(distance), "origin")
        for distance, layer in enumerate(layers)
    ]
    return reduce(DataFrame.union, distance_dfs).toDF(
        "repo", "distance", "nearest_repo"
    )


def _multi_repo_contributor_edges(events: DataFrame) -> DataFrame:
    """Return push edges, excluding the many single-repository contributors, who add no paths."""
    edges = (
        filter_human_events(named_push_rows(events))
        .select("name", "actor_id")
        .distinct()
    )
    with staged(edges) as edges:
        multi_repo_contributors = edges.groupBy("actor_id").count().where("count > 1")
        return materialize(
            skew_join(edges, multi_repo_contributors, "actor_id", "left_semi")
        )
