"""Exact level-wise mining of frequent itemsets up to a maximum size.

MLlib's FP-growth has no size limit, and one widely copied 40-line manifest has 2^40 frequent
subsets. Input rows are distinct (``basket``, ``item``) pairs. A basket is the content of a single
file, so its items fit in one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from scholarlake.operators.joins import skew_join
from scholarlake.session import shuffle_partitions
from scholarlake.sources.scratch import materialize

_HEADS_PER_CHUNK = 32
# An item is common if it exceeds this many baskets per task or this share of a task's mean rows.
_COMMON_BASKETS_PER_TASK = 64
_COMMON_SHARE = 0.25
# Partition-local aggregation holds partial and final counts at once, so use smaller partitions.
_IN_PLACE_SPLIT = 3


def item_counts(df: DataFrame) -> DataFrame:
    """Return a materialized table of each item, its basket count and a unique numeric code."""
    counts = df.groupBy("item").agg(count("*").alias("baskets"))
    return materialize(counts.withColumn("code", monotonically_increasing_id()))


def sort_items_by_frequency(
    df: DataFrame, counts: DataFrame, *aggs: Column
) -> DataFrame:
    """Collect each basket's ``items`` as an array of codes sorted by ascending frequency.

    Only items in ``counts`` (see `item_counts`) are kept. ``aggs`` are extra aggregates over them.
    """
    sorted_codes = sort_array(collect_list(struct("baskets", "code")))["code"]
    return (
        skew_join(df, counts, "item")
        .groupBy("basket")
        .agg(sorted_codes.alias("items"), *aggs)
    )


def frequent_pairs(df: DataFrame, counts: DataFrame, min_support: int) -> DataFrame:
    """Return each unordered item pair that occurs in at least ``min_support`` baskets.

    Columns: item_a, item_b, baskets (the pair's support), baskets_a and baskets_b (each item's).
    """
    # Materialize so that no task holds all its pair counts and the item names at the same time.
    pairs = materialize(_frequent_codes(df, counts, min_support, max_size=2))
    for index, side in enumerate("ab"):
        item_lookup = counts.toDF(f"item_{side}", f"baskets_{side}", "code")
        pairs = skew_join(
            pairs.withColumn("code", col("codes")[index]), item_lookup, "code"
        )
    return pairs.drop("codes", "code")


def frequent_itemsets(
    df: DataFrame, counts: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return itemsets of 2 to ``max_size`` items in at least ``min_support`` baskets.

    Columns: items and baskets (the support count).
    """
    itemsets = _frequent_codes(df, counts, min_support, max_size)
    exploded = itemsets.withColumn("code", explode("codes"))
    return (
        skew_join(exploded, counts.select("code", "item"), "code")
        .groupBy("codes", "baskets")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", "baskets")
    )


def _frequent_codes(
    df: DataFrame, counts: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return the frequent itemsets as arrays of ``codes``, with their basket counts.

    Three optimizations avoid enumerating all subsets: infrequent items are pruned first, baskets
    that are then identical are collapsed into one weighted row, and an itemset is extended only by
    items that were frequent with its parent. Counts are pre-aggregated before the shuffle, except
    where only pairs are needed and `_pair_counts` can avoid shuffling them at all.
    """
    counts = counts.where(col("baskets") >= min_support)
    baskets = sort_items_by_frequency(
        df, counts, count_if(_is_common(counts)).alias("common")
    )
    weighted = baskets.groupBy("items").agg(
        count("*").alias("weight"), F.max("common").alias("common")
    )
    chunks = _chunk_baskets(weighted.where(F.size("items") > 1))
    if max_size > 2:
        chunks = materialize(chunks.drop("common"))
    prefix, results = ["item_1"], []
    growing = _extend_prefix(chunks, F.slice("rest", 1, _HEADS_PER_CHUNK), prefix)
    for size in range(2, max_size + 1):
        support = (
            _pair_counts(growing, prefix)
            if max_size == 2
            else _set_counts(growing, prefix)
        )
        frequent = support.where(col("baskets") >= min_support)
        codes = array(*prefix, "item").alias("codes")
        if size < max_size:
            frequent = materialize(frequent)
            growing = _keep_frequent(growing, frequent, prefix)
            prefix = [*prefix, f"item_{size}"]
            growing = _extend_prefix(growing, col("rest"), prefix)
        results.append(frequent.select(codes, "baskets"))
    return reduce(DataFrame.unionByName, results)


def _set_counts(growing: DataFrame, prefix: list[str]) -> DataFrame:
    """Count the ``baskets`` containing each prefix and each candidate extension ``item``."""
    extended = growing.select(*prefix, explode("rest").alias("item"), "weight")
    return extended.groupBy(*prefix, "item").agg(F.sum("weight").alias("baskets"))


def _pair_counts(growing: DataFrame, prefix: list[str]) -> DataFrame:
    """Compute `_set_counts` for one-item prefixes; ``common`` counts the trailing common items.

    Pairs with an uncommon prefix rarely repeat within a task, so map-side aggregation would still
    shuffle almost one row per pair. Their arrays are instead repartitioned by prefix and exploded
    after the shuffle. A common prefix could skew that partitioning, but it is followed only by
    common items, so map-side aggregation works well for it.
    """
    is_common = F.size("rest") < col("common")
    num_partitions = _IN_PLACE_SPLIT * shuffle_partitions(growing.sparkSession)
    uncommon = growing.where(~is_common).repartition(num_partitions, *prefix)
    return _set_counts(uncommon, prefix).unionByName(
        _set_counts(growing.where(is_common), prefix)
    )


def _is_common(counts: DataFrame) -> Column:
    """Check whether an item's pairs repeat within each task or its baskets would overload one."""
    num_partitions = shuffle_partitions(counts.sparkSession)
    avg_rows = counts.agg(F.sum("baskets") / num_partitions).scalar()
    threshold = least(
        lit(_COMMON_BASKETS_PER_TASK * num_partitions), _COMMON_SHARE * avg_rows
    )
    return col("baskets") > threshold


def _chunk_baskets(baskets: DataFrame) -> DataFrame:
    """Spread long baskets across partitions as suffixes, each expanding only its leading items."""
    start = explode(sequence(lit(1), F.size("items"), lit(_HEADS_PER_CHUNK)))
    suffix = F.slice("items", col("start"), F.size("items")).alias("rest")
    chunks = baskets.withColumn("start", start).select(suffix, "weight", "common")
    return chunks.repartition(shuffle_partitions(baskets.sparkSession))


def _extend_prefix(
    growing: DataFrame, next_items: Column, prefix: list[str]
) -> DataFrame:
    """Explode ``next_items`` into the last prefix column, keeping later items as extensions."""
    suffix = F.slice("rest", col("index") + 2, F.size("rest"))
    exploded = growing.select("*", posexplode(next_items).alias("index", prefix[-1]))
    return exploded.withColumn("rest", suffix).drop("index")


def _keep_frequent(
    growing: DataFrame, frequent: DataFrame, prefix: list[str]
) -> DataFrame:
    """Prune infrequent extensions. Each prefix's list is bounded by the frequent item count."""
    extensions = frequent.groupBy(prefix).agg(collect_list("item").alias("extensions"))
    suffix = array_intersect("rest", "extensions").alias("rest")
    extendable = growing.where(F.size("rest") > 1)
    return skew_join(extendable, extensions, prefix).select(*prefix, suffix, "weight")
