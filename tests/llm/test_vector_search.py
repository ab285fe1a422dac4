"""Tests for M-tree vector search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from scholarlake.llm.mtree import MTree, BestFirstSearch
from scholarlake.llm.vector_search import build_index, quantize, top_k
from tests.comparison import sorted_rows
from tests.llm.texts import table, with_clashing_columns


def make_quantized_vectors(spark, rows):
    embeddings_df = table(spark, rows, "vec_id long, embedding array<double>")
    return quantize(with_clashing_columns(embeddings_df))


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    neighbors = []
    for query_id in sorted(query_ids):
        candidates = [
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], start=1):
            neighbors.append((query_id, rank, vec_id, -neg_score))
    return neighbors


def make_clustered_vectors(rng: np.random.Generator, count: int) -> np.ndarray:
    centroids = rng.integers(-200, 200, (50, 16))
    return centroids[rng.integers(50, size=count)] + rng.integers(-9, 9, (count, 16))


VECTOR_GENERATORS = {
    "clusters": lambda rng: make_clustered_vectors(rng, 900),
    "ties and copies": lambda rng: rng.integers(-1, 2, (900, 3)),
    "all alike": lambda rng: np.full((900, 4), 7),
    "unequal lengths": lambda rng: rng.integers(-9, 9, (900, 8))
    * np.arange(900)[:, None],
    "beyond floats": lambda rng: 2**29 + rng.integers(3, size=(900, 4)),
}


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_mtree_top_k_matches_brute_force(shape):
    vectors = VECTOR_GENERATORS[shape](np.random.default_rng(1))
    ids = np.arange(900)[::-1] - 450
    search = BestFirstSearch(
        MTree.load(ids, vectors, page_size=8), vectors[:40], 5, own=ids[:40]
    )
    rows = [
        (ids[row], rank + 1, search.ids[row, rank], search.scores[row, rank])
        for row, rank in np.ndindex(40, 5)
    ]
    assert sorted(rows) == brute_force_top_k(
        dict(zip(ids, vectors.tolist())), ids[:40], 5
    )


def test_pruning_skips_most_computations_on_clustered_vectors():
    vectors = make_clustered_vectors(np.random.default_rng(2), 10_000)
    tree = MTree.load(np.arange(10_000), vectors, page_size=32)
    assert max(len(page.ids) for page in tree.pages) <= 32
    assert BestFirstSearch(tree, vectors[:200], 5).computed < 0.15 * 200 * 10_000


def test_batched_queries_on_persisted_index_match_brute_force(spark, tmp_path):
    embeddings = np.random.default_rng(3).normal(size=(600, 6)).round(1)
    vectors_df = make_quantized_vectors(spark, enumerate(embeddings.tolist()))
    build_index(vectors_df, tree_rows=150, page_size=16).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    result_df = top_k(index_df, vectors_df.where("vec_id % 10 = 0"), 5, block_rows=25)
    quantized = dict(enumerate(np.floor(256 * embeddings).astype(int).tolist()))
    assert sorted_rows(result_df) == brute_force_top_k(quantized, range(0, 600, 10), 5)


def test_drops_invalid_and_duplicate_vectors(spark):
    valid_rows = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (3, []),
        (4, [0.0, 0.0, 1.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (9, [1e30]),
    ]
    invalid_rows += [(None, [1.0])]
    vectors_df = make_quantized_vectors(spark, valid_rows + invalid_rows)
    quantized = {1: [256, -1], 2: [128], 3: [], 4: [0, 0, 256]}
    result_df = top_k(build_index(vectors_df), vectors_df, 5)
    assert sorted_rows(result_df) == brute_force_top_k(quantized, quantized, 5)


def test_empty_index_or_queries_return_no_results(spark):
    empty_df = make_quantized_vectors(spark, [])
    single_row_df = make_quantized_vectors(spark, [(1, [1.0])])
    index_df = build_index(single_row_df)
    assert (
        top_k(build_index(empty_df), single_row_df, 5).isEmpty()
        and top_k(index_df, empty_df, 5).isEmpty()
    )
    assert sorted_rows(top_k(index_df, single_row_df, 5, exclude_own=False)) == [
        (1, 1, 1, 65_536)
    ]
