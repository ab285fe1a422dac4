"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from scholarlake.operators.joins import skew_join
from scholarlake.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metric,
)


def component_roots(
    edges: DataFrame,
    solver: Callable[[DataFrame], DataFrame] | None = None,
    solver_limit: int = 0,
) -> DataFrame:
    """Map each ``node`` in the edge list (a, b) to the ``root`` of its connected component.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours.
    Reseeding the hash per iteration removes a constant fraction of the nodes for any topology, so
    even a long chain converges in a logarithmic number of iterations, each on a smaller graph.
    The optional ``solver`` finds the remaining roots once at most ``solver_limit`` edges are left.

    The result is materialized as a scratch table, and intermediate tables are dropped.
    """
    mappings: list[DataFrame] = []
    graph, edge_count = materialize_with_metric(_normalize_edges(edges))
    while edge_count > solver_limit or not (mappings or solver):
        mappings.append(materialize(_choose_roots(graph, seed=len(mappings))))
        previous_graph = edges = graph
        for endpoint in ("a", "b"):
            joined = skew_join(
                edges, mappings[-1].withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined.drop(endpoint).withColumnRenamed("root", endpoint)
        graph, edge_count = materialize_with_metric(_normalize_edges(edges))
        drop_materialized(previous_graph)
    *earlier_mappings, roots = [*mappings, solver(graph)] if solver else mappings
    for mapping in reversed(earlier_mappings):
        resolved = skew_join(mapping, roots.toDF("root", "final"), "root", "left")
        roots = resolved.select("node", coalesce("final", "root").alias("root"))
    roots = materialize(roots)
    drop_materialized(graph, *mappings)
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.where("a <> b").distinct()


def _choose_roots(edges: DataFrame, seed: int) -> DataFrame:
    hashed = [
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("root"))
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*hashed).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["root"].alias("root"))
