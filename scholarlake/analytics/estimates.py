"""Approximate metrics for paper repos vs. the full archive, using fixed-size mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from scholarlake.functions.dates import utc_month
from scholarlake.operators.events import named_push_rows
from scholarlake.operators.joins import Lookup
from scholarlake.operators.links import named_links, paper_repos
from scholarlake.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Tracking 10x the maximum number of heavy hitters keeps the error below 35% of the threshold.
_TRACKED_ITEMS_PER_HEAVY_HITTER = 10
_SKETCH_MERGE_GROUPS = 256


def approx_monthly_distinct_counts(links: DataFrame, events: DataFrame) -> DataFrame:
    """Estimate distinct repositories and pushers per month; totals merge the monthly sketches."""
    pushes = Lookup.of(_with_paper_repo_flag(paper_repos(links))).join(
        named_push_rows(events), "name", "left"
    )
    sketches = (
        pushes.fillna(False, ["is_paper_repo"])
        .groupBy("is_paper_repo", utc_month("created_at").alias("month"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("name", _HLL_BITS).alias("repos"),
            hll_sketch_agg("actor_id", _HLL_BITS).alias("pushers"),
        )
    )
    grouping_sets = [["is_paper_repo", "month"], ["is_paper_repo"]]
    return sketches.groupingSets(grouping_sets, "is_paper_repo", "month").agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("repos")).alias("repo_estimate"),
        hll_sketch_estimate(hll_union_agg("pushers")).alias("pusher_estimate"),
    )


def push_count_quantiles(links: DataFrame, events: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of monthly pushes per repository."""
    month = utc_month("created_at").alias("month")
    monthly_counts = named_push_rows(events).groupBy("name", month).count()
    flagged = monthly_counts.join(
        _with_paper_repo_flag(paper_repos(links)), "name", "left"
    )
    quantiles = percentile_approx(
        "count", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    monthly_stats = (
        flagged.fillna(False, ["is_paper_repo"])
        .groupBy("month", "is_paper_repo")
        .agg(count("*").alias("repo_count"), quantiles.alias("quantiles"))
    )
    quantile_cols = [
        col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return monthly_stats.select("month", "is_paper_repo", "repo_count", *quantile_cols)


def busiest_repos(
    links: DataFrame, events: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Find heavy hitters: repositories with at least ``1 / share_denominator`` of all pushes.

    Only frequent-item sketches are shuffled, in two stages so that no single task merges them all.
    They never underestimate, so there are no false negatives, but repositories just below the
    threshold may be included. Each broadcast has at most ``2 * share_denominator`` rows.
    """
    capacity = share_denominator * _TRACKED_ITEMS_PER_HEAVY_HITTER
    sketches = (
        named_push_rows(events)
        .select(
            "name",
            pmod(spark_partition_id(), lit(_SKETCH_MERGE_GROUPS)).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(name, {capacity}) sketch"),
        )
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {2 * share_denominator}) top"
    heavy_hitters = materialize(
        sketches.groupBy(lit(True))
        .agg(F.sum("rows").alias("total"), expr(top_k_sql))
        .select("total", inline("top").alias("name", "push_estimate"))
        .where(col("push_estimate") * share_denominator >= col("total"))
    )
    matched_links = named_links(links).join(
        broadcast(heavy_hitters), "name", "left_semi"
    )
    flagged = heavy_hitters.join(
        broadcast(_with_paper_repo_flag(paper_repos(matched_links))), "name", "left"
    )
    return flagged.fillna(False, ["is_paper_repo"]).select(
        col("name").alias("repo"), "push_estimate", "is_paper_repo"
    )


def _with_paper_repo_flag(repos: DataFrame) -> DataFrame:
    return repos.withColumn("is_paper_repo", lit(True))
