"""Connected components of papers and repositories."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, struct

from scholarlake.operators.graphs import component_roots
from scholarlake.operators.joins import skew_join
from scholarlake.operators.links import named_links
from scholarlake.operators.manifests import repo_libraries
from scholarlake.operators.similarity import cluster_baskets
from scholarlake.sources.scratch import materialize


def paper_components(links: DataFrame) -> DataFrame:
    """Group papers connected by shared repositories, labelling each component by its min paper_url.

    Each paper is represented by its most-linked repository (``anchor``). The graph to contract
    then only needs edges for the few papers with a second repository that other papers also link.
    """
    pairs = named_links(links).select("paper_url", "name").distinct()
    pairs = materialize(skew_join(pairs, pairs.groupBy("name").count(), "name"))
    most_linked = F.max(struct("count", "name"))["name"].alias("anchor")
    with_anchor = skew_join(
        pairs, pairs.groupBy("paper_url").agg(most_linked), "paper_url"
    )
    edges = with_anchor.where("count > 1").select("name", "anchor").toDF("a", "b")
    with_root = skew_join(
        with_anchor, component_roots(edges).toDF("anchor", "root"), "anchor", "left"
    )
    with_root = materialize(
        with_root.withColumn("root", coalesce("root", "anchor")).drop("anchor")
    )
    components = with_root.groupBy("root").agg(
        F.min("paper_url").alias("component"),
        count_distinct("paper_url").alias("paper_count"),
        count_distinct("name").alias("repo_count"),
    )
    return skew_join(
        with_root.select("paper_url", "root").distinct(), components, "root"
    ).drop("root")


def repo_families(
    files: DataFrame, threshold: Fraction = Fraction(4, 5), min_libraries: int = 10
) -> DataFrame:
    """Transitively cluster repositories with similar library sets into families.

    Each family is labelled by its min repo_url. Row counts grow linearly, not quadratically, with
    the number of duplicate and near-duplicate manifests.
    """
    usage = repo_libraries(files).select("repo_url", "library").toDF("basket", "item")
    clustered = cluster_baskets(materialize(usage), threshold, min_libraries).toDF(
        "repo_url", "root"
    )
    clustered = materialize(clustered)
    families = clustered.groupBy("root").agg(
        F.min("repo_url").alias("family"), count("*").alias("family_size")
    )
    return skew_join(clustered, families.where("family_size > 1"), "root").drop("root")
