"""Test frequent itemsets and the similarity join against brute-force results on random baskets."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from scholarlake.analytics.libraries import library_pairs
from scholarlake.operators import itemsets
from scholarlake.operators.itemsets import (
    frequent_itemsets,
    frequent_pairs,
    item_counts,
)
from scholarlake.operators.similarity import find_similar_baskets
from scholarlake.sources.scratch import materialize
from tests.comparison import sorted_rows
from tests.rows import create_dataframe, repo_file
from tests.test_scale import get_max_partition_fraction, get_query_plan


def create_baskets_df(spark, baskets: list[set[str]]):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return materialize(create_dataframe(spark, rows, "basket int, item string"))


def generate_near_duplicate_baskets(
    sizes: list[int], vocabulary_size: int
) -> list[set[str]]:
    """Generate exact and near duplicates of one random basket for each size."""
    rng = random.Random(1)
    items = [f"i{i}" for i in range(vocabulary_size)]
    baskets = []
    for size in sizes:
        base_basket = rng.sample(items, size)
        for _ in range(12):
            num_dropped, num_added = (rng.randint(0, size // 5 + 1) for _ in range(2))
            baskets.append(
                {
                    *rng.sample(base_basket, size - num_dropped),
                    *rng.sample(items, num_added),
                }
            )
        baskets += [set(base_basket)] * 3
    return baskets


@pytest.mark.parametrize("max_size, sizes", [(2, [3, 8, 40, 70]), (4, [3, 6, 9, 36])])
def test_itemset_counts_are_exact(spark, max_size, sizes):
    baskets = generate_near_duplicate_baskets(sizes, 80)
    subset_counts = Counter(
        subset
        for basket in baskets
        for size in range(2, max_size + 1)
        for subset in combinations(sorted(basket), size)
    )
    baskets_df = create_baskets_df(spark, baskets)
    itemsets_df = frequent_itemsets(baskets_df, item_counts(baskets_df), 12, max_size)
    assert sorted_rows(itemsets_df) == sorted(
        (list(s), n) for s, n in subset_counts.items() if n >= 12
    )


@pytest.mark.parametrize("tasks", [1, 8, 40])
def test_pair_counts_are_exact_regardless_of_common_item_count(spark, set_conf, tasks):
    set_conf({"spark.sql.shuffle.partitions": str(tasks)})
    baskets = [
        basket | {"numpy", "torch"}
        for basket in generate_near_duplicate_baskets([3, 8, 40, 70], 80)
    ]
    baskets += [{"numpy", "torch"}] * 40 + [{"i1", "i2"}, {"numpy"}]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    baskets_df = create_baskets_df(spark, baskets)
    pairs_df = frequent_pairs(baskets_df, item_counts(baskets_df), 12)
    normalized_df = pairs_df.selectExpr(
        "least(item_a, item_b)", "greatest(item_a, item_b)", "baskets"
    )
    assert sorted_rows(normalized_df) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= 12
    )


def test_uncommon_items_are_paired_after_final_shuffle_in_balanced_partitions(
    spark, monkeypatch
):
    captured_dfs = []
    original_set_counts = itemsets._set_counts

    def record_input_and_count(candidates_df, prefix):
        captured_dfs.append(candidates_df)
        return original_set_counts(candidates_df, prefix)

    monkeypatch.setattr(itemsets, "_set_counts", record_input_and_count)
    rng = random.Random(1)
    items = [f"i{i}" for i in range(500)]
    baskets_df = create_baskets_df(
        spark, [{"numpy", "torch", *rng.sample(items, 3)} for _ in range(400)]
    )
    plan = get_query_plan(
        frequent_itemsets(baskets_df, item_counts(baskets_df), 1, max_size=2)
    )
    uncommon_df, common_df = captured_dfs
    assert (uncommon_df.count(), common_df.select("item_1").distinct().count()) == (
        1200,
        2,
    )
    assert get_max_partition_fraction(uncommon_df) < 0.1
    # Only the common items are shuffled after pair generation.
    assert len(re.findall(r"hashpartitioning\(item_1#\w+, item#", plan)) == 1


def test_library_pairs_handles_nulls_duplicates_and_empty_files(make_lake):
    pair_files = [repo_file(f"a/{i}", "torch\nNumPy\nnumpy") for i in range(4)]
    empty_files = [
        repo_file("b/empty", ""),
        {**repo_file("b/null", ""), "content": None},
    ]
    files = [
        *pair_files,
        {**pair_files[0], "repo_url": None},
        repo_file("b/one", "scipy"),
        *empty_files,
    ]
    assert sorted_rows(library_pairs(make_lake(files=files * 2).repo_files())) == [
        ("numpy", "torch", 5, 1.2)
    ]
    assert sorted_rows(library_pairs(make_lake(files=empty_files).repo_files())) == []


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_similarity_join_finds_all_pairs_meeting_threshold(spark, threshold):
    baskets = generate_near_duplicate_baskets(
        [9, 10, 12, 15, 19, 20, 22, 38, 40, 45, 80, 160], 300
    )
    expected = [
        (left_id, right_id, len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(enumerate(baskets), 2)
        if min(len(left), len(right)) >= 8
        and len(left & right) >= threshold * len(left | right)
    ]
    assert (
        sorted_rows(
            find_similar_baskets(create_baskets_df(spark, baskets), threshold, 8)
        )
        == expected
    )


def test_similarity_join_rejects_threshold_without_recall_guarantee(spark):
    with pytest.raises(ValueError):
        find_similar_baskets(create_baskets_df(spark, []), Fraction(1, 4), 20)
