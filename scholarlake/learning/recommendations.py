"""Recommend libraries based on their co-occurrence across repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    get,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from scholarlake.operators.itemsets import frequent_pairs, item_counts
from scholarlake.operators.joins import skew_join
from scholarlake.operators.manifests import library_sets
from scholarlake.operators.ranking import top_n_per_group
from scholarlake.sources.scratch import materialize

# Shrinkage term: gains from a library used by this many repositories are halved.
_SHRINKAGE_REPOS = 50
# Minimum gain in usage probability for an association rule; weaker rules are noise.
_MIN_GAIN = 0.1
# Minimum support for a pair, as an absolute repository count regardless of dataset size.
_MIN_SHARED_REPOS = 5
_MIN_LIBRARIES_FOR_HOLDOUT = 5


def recommend(repo_libraries: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` new libraries for each row of repo_url and distinct ``libraries``.

    A candidate's score is the fraction of repositories that use it, plus its co-occurrence gain
    from each library the repository already uses. Only co-occurring libraries and the most popular
    remaining ones can therefore rank. The input is scanned repeatedly, so materialize it first.
    """
    repo_count, max_libraries = repo_libraries.agg(
        F.count("*"), F.max(size("libraries"))
    ).first()
    usage = repo_libraries.select(
        col("repo_url").alias("basket"), explode("libraries").alias("item")
    )
    counts = item_counts(usage)
    matched_rules = skew_join(
        usage, materialize(_cooccurrence_gains(usage, counts, repo_count)), "item"
    )
    candidate_gains = (
        matched_rules.selectExpr(
            "basket", "companion AS item", "companion_users AS baskets", "gain"
        )
        .unionByName(
            _popular_candidates(
                repo_libraries, counts, count, max_libraries or 0
            ).withColumn("gain", lit(0.0))
        )
        .unionByName(usage.withColumn("owned", lit(True)), allowMissingColumns=True)
    )
    # Floating-point sums depend on order, so round to keep tie-breaking deterministic.
    score = F.round(F.max("baskets") / repo_count + F.sum("gain"), 9).alias("score")
    candidates = (
        candidate_gains.groupBy("basket", "item")
        .agg(score, F.count("owned").alias("owned"))
        .where("owned = 0")
    )
    top = top_n_per_group(
        candidates, "basket", [desc("score"), "item"], count, "library_rank"
    )
    return top.select("basket", "library_rank", "item").toDF(
        "repo_url", "library_rank", "library"
    )


def recommend_with_holdout(files: DataFrame, count: int = 10) -> DataFrame:
    """Return recommendations with a held-out hidden_library for leave-one-out evaluation.

    One library is held out from every repository that has enough of them. It is selected by the
    length of the repository URL so that the split is deterministic.
    """
    library_count = size("libraries")
    selected = get(sort_array("libraries"), length("repo_url") % library_count)
    held_out = when(library_count >= _MIN_LIBRARIES_FOR_HOLDOUT, selected)
    repo_libraries = materialize(
        library_sets(files)
        .select("repo_url", "libraries", held_out.alias("hidden_library"))
        .withColumn("libraries", array_except("libraries", array("hidden_library")))
    )
    test_set = repo_libraries.select("repo_url", "hidden_library").dropna()
    return recommend(repo_libraries.where(library_count > 0), count).join(
        test_set, "repo_url"
    )


def _cooccurrence_gains(
    usage: DataFrame, counts: DataFrame, repo_count: int
) -> DataFrame:
    """Build association rules with the ``gain`` in a companion's probability given an item."""
    pairs = frequent_pairs(usage, counts, _MIN_SHARED_REPOS)
    excess_support = col("baskets") - col("baskets_a") * (col("baskets_b") / repo_count)
    rules = [
        struct(
            col(f"item_{lhs}").alias("item"),
            col(f"item_{rhs}").alias("companion"),
            col(f"baskets_{rhs}").alias("companion_users"),
            (excess_support / (col(f"baskets_{lhs}") + _SHRINKAGE_REPOS)).alias("gain"),
        )
        for lhs, rhs in ("ab", "ba")
    ]
    return pairs.select(inline(array(rules))).where(col("gain") >= _MIN_GAIN)


def _popular_candidates(
    repo_libraries: DataFrame, counts: DataFrame, count: int, max_libraries: int
) -> DataFrame:
    """Return the ``count`` most popular libraries that each repository does not use yet.

    The broadcast ranking is limited to the size of the largest manifest plus ``count``.
    """
    most_used = (
        counts.drop("code")
        .orderBy(desc("baskets"), "item")
        .limit(max_libraries + count)
    )
    ranked_items = sort_array(collect_list(struct(-col("baskets"), "item")))["item"]
    top_items = F.slice(
        most_used.agg(ranked_items).scalar(), 1, size("libraries") + count
    )
    unused_items = F.slice(array_except(top_items, "libraries"), 1, count).alias(
        "items"
    )
    candidate_lists = repo_libraries.select(
        col("repo_url").alias("basket"), unused_items
    )
    candidates = candidate_lists.select("basket", explode("items").alias("item"))
    return candidates.join(broadcast(most_used), "item")
