"""Exact Jaccard similarity self-join using prefix filtering.

With items sorted by ascending frequency, two sets that meet the threshold share at least l items
among the first d + l of each, where d is the maximum number of a set's items missing from the
other. Hashing the items into m buckets and taking l = 2m + 1 guarantees that some bucket holds
three shared items. Comparing only sets that share such a triple of rare items (a signature) thus
misses no similar pair. Since m grows with set size, a set has about as many signatures as items.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from scholarlake.operators.graphs import component_roots
from scholarlake.operators.itemsets import item_counts, sort_items_by_frequency
from scholarlake.operators.joins import block_join, shuffle_join
from scholarlake.sources.scratch import drop_materialized, materialize

_SIGNATURE_ITEMS = 3
_ITEMS_PER_CLASS = 10


def find_similar_baskets(
    df: DataFrame, threshold: Fraction, min_items: int
) -> DataFrame:
    """Return all pairs basket_a < basket_b with a Jaccard ``similarity`` of at least the threshold.

    Input rows are distinct (basket, item) pairs. Identical baskets are deduplicated into one set
    for the search, and that set is then paired with itself.
    """
    sets, members = _distinct_sets(df, threshold, min_items)
    self_pairs = sets.where("copies > 1").selectExpr(
        "set_id AS set_a", "set_id AS set_b", "1.0D"
    )
    candidates = _candidate_pairs(*_signature_sides(sets, threshold), threshold)
    return _basket_pairs(
        _verified(candidates, sets, threshold).union(self_pairs), members
    )


def cluster_baskets(df: DataFrame, threshold: Fraction, min_items: int) -> DataFrame:
    """Map each basket to the ``root`` of its connected component in the similarity graph.

    Each set is first compared with one representative per signature, which clusters most
    near-duplicates. After that, only sets in different clusters are compared, so n near-duplicates
    cost about n comparisons.
    """
    sets, members = _distinct_sets(df, threshold, min_items)
    smaller, larger = map(materialize, _signature_sides(sets, threshold))
    representatives = smaller.groupBy("signature").agg(F.min("set_a").alias("set_a"))
    seed_pairs = shuffle_join(larger, representatives, "signature").where(
        "set_a <> set_b"
    )
    seed_pairs = seed_pairs.select("set_a", "set_b").distinct()
    roots = component_roots(_pairs_to_edges(_verified(seed_pairs, sets, threshold)))
    candidates = _candidate_pairs(
        *_cross_group_signatures(smaller, larger, roots), threshold
    )
    clusters = component_roots(
        _pairs_to_edges(_verified(candidates, sets, threshold)).union(roots)
    )
    drop_materialized(smaller, larger, roots)
    with_roots = shuffle_join(
        members, clusters.toDF("set_id", "root"), "set_id", "left"
    )
    return with_roots.select("basket", coalesce("root", "set_id").alias("root"))


def _distinct_sets(
    df: DataFrame, threshold: Fraction, min_items: int
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated sets (set_id, items, copies) and the basket-to-set_id mapping."""
    if (
        not Fraction(1, 2) <= threshold <= 1
        or math.ceil(threshold * min_items) < _SIGNATURE_ITEMS
    ):
        raise ValueError(
            "similar baskets must share half their items, and at least three"
        )
    baskets = sort_items_by_frequency(df, item_counts(df)).where(
        F.size("items") >= min_items
    )
    set_id = unhex(md5(to_json("items"))).alias("set_id")
    baskets = materialize(baskets.select("basket", set_id, "items"))
    sets = materialize(
        baskets.groupBy("set_id", "items").agg(count("*").alias("copies"))
    )
    return sets, baskets.select("set_id", "basket")


def _signature_sides(
    sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Generate each set's signatures as the smaller (a) and as the larger (b) side of a pair."""
    p, q = threshold.numerator, threshold.denominator
    size = F.size("items")
    min_match_size = ceil(size * p / q)
    # Both sets must use the bucket count of the smaller one, which allows fewer unmatched items.
    as_smaller = _signatures(
        sets, array(_class_count(size)), floor(size * (q - p) / (q + p))
    )
    bucket_counts = array_distinct(
        array(_class_count(min_match_size), _class_count(size))
    )
    as_larger = _signatures(sets, bucket_counts, size - min_match_size)
    return (
        as_smaller.toDF("signature", "set_a", "size_a", "passed_a"),
        as_larger.toDF("signature", "set_b", "size_b", "passed_b"),
    )


def _cross_group_signatures(
    smaller: DataFrame, larger: DataFrame, roots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rekey both sides so that sets in a signature's largest cluster no longer match each other."""

    def add_roots(side: DataFrame, id_col: str) -> DataFrame:
        joined = shuffle_join(side, roots.toDF(id_col, "root"), id_col, "left")
        return joined.withColumn("root", coalesce("root", id_col))

    def rekey(
        side: DataFrame, main_salts: list[int], other_salts: list[int]
    ) -> DataFrame:
        salts = when(col("root") == col("main"), lit(main_salts)).otherwise(
            lit(other_salts)
        )
        salted = shuffle_join(side, largest, "signature").withColumn(
            "lane", explode(salts)
        )
        salted = salted.withColumn("signature", xxhash64("signature", "lane"))
        return materialize(salted.drop("root", "main", "lane"))

    smaller = add_roots(smaller, "set_a")
    larger = add_roots(larger, "set_b")
    sizes = smaller.groupBy("signature", "root").count()
    largest = sizes.groupBy("signature").agg(
        F.max(struct("count", "root"))["root"].alias("main")
    )
    return rekey(smaller, [0], [1]), rekey(larger, [1], [0, 1])


def _candidate_pairs(
    smaller: DataFrame, larger: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs of different sets that share a signature, with set_a no larger than set_b.

    Within a bucket, a pair is kept only at its first shared triple, where the two sets have no
    skipped items in common.
    """
    size_a, size_b = col("size_a"), col("size_b")
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (col("set_a") < col("set_b"))
    )
    is_first_match = ~arrays_overlap("passed_a", "passed_b")
    pairs = block_join(smaller, larger, "signature")
    pairs = pairs.where(
        is_ordered & (size_a * threshold.denominator >= size_b * threshold.numerator)
    )
    return pairs.where(is_first_match).select("set_a", "set_b").distinct()


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select("set_a", "set_b").toDF("a", "b")


def _class_count(size: Column) -> Column:
    """Return the largest power-of-two bucket count (at least 1) with enough items per bucket."""
    return F.pow(2, F.length(F.bin(floor(size / _ITEMS_PER_CLASS))) - 1).cast("int")


def _signatures(
    sets: DataFrame, bucket_counts: Column, max_unmatched: Column
) -> DataFrame:
    """Hash each triple of prefix items in the same bucket; ``passed`` holds the skipped items."""
    num_buckets = col("classes")
    length = (max_unmatched + (_SIGNATURE_ITEMS - 1) * num_buckets + 1).cast("int")
    prefixes = sets.withColumn("classes", explode(bucket_counts)).select(
        "set_id",
        F.size("items").alias("size"),
        "classes",
        transform(F.slice("items", 1, length), lambda item: xxhash64(item)).alias(
            "prefix"
        ),
    )
    by_bucket = prefixes.withColumn("class", explode(sequence(lit(0), num_buckets - 1)))
    bucket_items = F.filter(
        "prefix", lambda item: pmod(item, num_buckets) == col("class")
    )
    empty_array = array().cast("array<bigint>").alias("passed")
    signatures = by_bucket.select(
        num_buckets.alias("signature"),
        "set_id",
        "size",
        empty_array,
        bucket_items.alias("rest"),
    )
    for _ in range(_SIGNATURE_ITEMS):
        signatures = signatures.select(
            "*", posexplode("rest").alias("index", "item")
        ).select(
            xxhash64("signature", "item").alias("signature"),
            "set_id",
            "size",
            concat("passed", F.slice("rest", 1, col("index"))).alias("passed"),
            F.slice("rest", col("index") + 2, F.size("rest")).alias("rest"),
        )
    return signatures.drop("rest")


def _verified(candidates: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    for side in "ab":
        set_items = sets.select("set_id", "items").toDF(f"set_{side}", f"items_{side}")
        candidates = shuffle_join(candidates, set_items, f"set_{side}")
    overlap = F.size(array_intersect("items_a", "items_b"))
    union_size = F.size("items_a") + F.size("items_b") - overlap
    matches = candidates.where(
        overlap * threshold.denominator >= union_size * threshold.numerator
    )
    return matches.select("set_a", "set_b", (overlap / union_size).alias("similarity"))


def _basket_pairs(set_pairs: DataFrame, members: DataFrame) -> DataFrame:
    left_expanded = materialize(
        shuffle_join(set_pairs, members.toDF("set_a", "one"), "set_a")
    )
    pairs = block_join(left_expanded, members.toDF("set_b", "other"), "set_b")
    is_canonical = (col("set_a") != col("set_b")) | (col("one") < col("other"))
    return pairs.where(is_canonical).select(
        least("one", "other").alias("basket_a"),
        greatest("one", "other").alias("basket_b"),
        "similarity",
    )
