"""Exact top-k inner product search over a sharded `MTree` index stored as one row per page."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from scholarlake.llm.mtree import NO_SCORE, MTree, Page, BestFirstSearch
from scholarlake.llm.tasks import prepare_workers
from scholarlake.session import shuffle_partitions
from scholarlake.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metric,
)

_PAGE_SCHEMA = (
    "tree long, page long, sphere double, is_leaf boolean,"
    " ids array<long>, vectors array<long>, radii array<double>, parent_distances array<double>"
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` component to ``floor(scale * x)``, returning vec_id and vector.

    Rows are dropped if the vec_id or embedding is null, any component is null or non-finite, or
    the scaled norm exceeds 2^31, which could overflow a 64-bit score.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.where(isnotnull("vec_id") & (squared_norm <= 2.0**62))
    vector = transform(scaled, lambda x: floor(x))
    return valid_embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))


def build_index(
    vectors: DataFrame, tree_rows: int = 16_384, page_size: int = 128
) -> DataFrame:
    """Index all vectors from `quantize` in M-trees of about ``tree_rows`` vectors each.

    The result has one row per page and can be persisted and searched later. Rows are deduplicated
    by vec_id, keeping the minimum vector. Shorter vectors are zero-padded.
    """
    if page_size < 2:
        raise ValueError("a page must hold at least two entries")

    def load_tree(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        tree = MTree.load(
            rows["vec_id"].to_numpy(), _to_matrix(rows["vector"]), page_size
        )
        pages = [
            {
                "tree": key[0].as_py(),
                "page": page_id,
                "sphere": tree.sphere,
                **vars(page),
            }
            | {"vectors": page.vectors.ravel()}
            for page_id, page in enumerate(tree.pages)
        ]
        return pa.Table.from_pylist(pages)

    prepare_workers(vectors.sparkSession)
    vectors, n_vectors = materialize_with_metric(_deduplicate_vectors(vectors))
    bucketed = vectors.withColumn(
        "tree", _hash_bucket_id(math.ceil(n_vectors / tree_rows))
    )
    index = materialize(
        _group_without_coalescing(bucketed, "tree").applyInArrow(
            load_tree, _PAGE_SCHEMA
        )
    )
    drop_materialized(vectors)
    return index


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own: bool = True,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the top k matches for each query from `quantize`: query_id, rank, vec_id and score.

    Each block of about ``block_rows`` queries is run against every tree, so a task holds one block
    and one tree at a time. Ties are broken by ascending vec_id. ``exclude_own`` excludes the
    query's own vec_id. A query returns fewer than k rows if there are too few candidates, and none
    if the index is empty.
    """

    def search_tree(pages: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (len(pages) and len(query_block)):
            return pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), np.zeros(0, np.int64))
            )
        query_ids = query_block["vec_id"].to_numpy()
        excluded_ids = query_ids if exclude_own else None
        results = BestFirstSearch(
            _deserialise_tree(pages), _to_matrix(query_block["vector"]), k, excluded_ids
        )
        hits = np.nonzero(results.scores != NO_SCORE)
        columns = [query_ids[hits[0]], results.ids[hits], results.scores[hits]]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    prepare_workers(index.sparkSession)
    queries, n_queries = materialize_with_metric(_deduplicate_vectors(queries))
    n_blocks = math.ceil(n_queries / block_rows)
    n_trees = 1 + (index.agg(F.max("tree")).first()[0] or 0)
    pages = index.withColumn("block", _explode_bucket_ids(n_blocks))
    queries = queries.withColumn("block", _hash_bucket_id(n_blocks)).withColumn(
        "tree", _explode_bucket_ids(n_trees)
    )
    cogrouped = _group_without_coalescing(pages, "tree", "block").cogroup(
        _group_without_coalescing(queries, "tree", "block")
    )
    candidates = cogrouped.applyInArrow(
        search_tree, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _hash_bucket_id(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(max(1, n_buckets)))


def _explode_bucket_ids(n_buckets: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(max(1, n_buckets) - 1)))


def _group_without_coalescing(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so AQE cannot coalesce small but expensive partitions."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    vectors = column.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _deserialise_tree(rows: pa.Table) -> MTree:
    pages = []
    for row in rows.sort_by("page").to_struct_array():
        ids, vectors, radii, parent_distances = (
            row[name].values.to_numpy()
            for name in ("ids", "vectors", "radii", "parent_distances")
        )
        vectors = vectors.reshape(len(ids), len(vectors) // len(ids))
        pages.append(
            Page(row["is_leaf"].as_py(), ids, vectors, radii, parent_distances)
        )
    return MTree(pages, rows["sphere"][0].as_py())
