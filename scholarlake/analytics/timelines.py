"""Time series of push activity in paper repositories.

Pushes are pre-aggregated per repository and day or month before any join or window. This limits
skew: even the busiest repository sends a task at most one row per period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    expr,
    floor,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from scholarlake.functions.dates import (
    month_of,
    calendar_months_between,
    utc_day,
    utc_month,
)
from scholarlake.functions.urls import normalise_repo_name
from scholarlake.operators.events import EVENT_KEY, push_rows, push_totals
from scholarlake.operators.joins import bloom_prefilter, skew_join
from scholarlake.operators.links import (
    link_spellings,
    paper_repos,
    repo_publication_days,
    repos_by_group,
)
from scholarlake.operators.ranking import top_n_per_group
from scholarlake.sources.scratch import materialize


def conference_push_profile(
    papers: DataFrame, links: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute the monthly distribution of pushes to each proceeding's repositories."""
    proceedings = papers.select("paper_url", "proceeding").dropna().distinct()
    repos = repos_by_group(proceedings, links, "proceeding", "name")
    profile = (
        skew_join(repos, _monthly_pushes(links, events), "name")
        .groupBy("proceeding", "month")
        .agg(F.sum("push_count").alias("push_count"), count("*").alias("repo_count"))
    )
    window = Window.partitionBy("proceeding")
    return profile.withColumns(
        {
            "push_share": col("push_count") / F.sum("push_count").over(window),
            "is_peak": row_number().over(window.orderBy(desc("push_count"), "month"))
            == 1,
        }
    )


def pushes_around_publication(
    papers: DataFrame, links: DataFrame, events: DataFrame
) -> DataFrame:
    """Count pushes and active repositories by week relative to each repository's first paper."""
    daily_counts = push_totals(
        events, materialize(repo_publication_days(papers, links)), _push_day()
    )
    week_offset = (
        floor(datediff("push_day", "published_on") / 7).cast("int").alias("week_offset")
    )
    weekly_counts = daily_counts.groupBy("name", week_offset).agg(
        F.sum("push_count").alias("push_count")
    )
    return weekly_counts.groupBy("week_offset").agg(
        F.sum("push_count").alias("push_count"), count("*").alias("repo_count")
    )


def retention_cohorts(
    papers: DataFrame, links: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute the share of repositories with pushes per publication cohort and month offset."""
    cohort_month = month_of("published_on").alias("cohort_month")
    cohorts = materialize(
        repo_publication_days(papers, links).select("name", cohort_month)
    )
    active_months = (
        bloom_prefilter(push_rows(events), cohorts, "name")
        .select("name", utc_month("created_at").alias("month"))
        .distinct()
    )
    active_counts = (
        active_months.join(cohorts, "name")
        .where(col("month") >= col("cohort_month"))
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("month_offset"),
        )
        .agg(count("*").alias("active_count"))
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    share = (col("active_count") / col("cohort_size")).alias("active_share")
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "active_count", share
    )


def monthly_trend(links: DataFrame, events: DataFrame) -> DataFrame:
    """Return gap-filled monthly pushes per paper repo, from its first push to the archive's end."""
    window = Window.partitionBy("repo").orderBy("month")
    last_month = events.agg(utc_month(F.max("created_at"))).scalar()
    fill_until = add_months(lead("month").over(window), -1)
    monthly_counts = (
        _monthly_pushes(links, events)
        .withColumnRenamed("name", "repo")
        .withColumn("until", fill_until)
    )
    months = sequence("month", coalesce("until", last_month), expr("INTERVAL 1 MONTH"))
    series = monthly_counts.select(
        "repo", "push_count", posexplode(months).alias("idle", "month")
    )
    push_count = when(col("idle") == 0, col("push_count")).otherwise(0)
    return series.select(
        "repo",
        "month",
        push_count.alias("push_count"),
        (push_count - lag(push_count).over(window)).alias("push_change"),
        F.sum(push_count).over(window).alias("running_total"),
    )


def pushes_across_renames(links: DataFrame, events: DataFrame) -> DataFrame:
    """Count monthly pushes per stable repo_id, matching links on normalised current or past names.

    recovered_count is the portion of push_count that an exact name match would miss.
    """
    repos = paper_repos(links)
    month = utc_month("created_at").alias("month")
    repo_names = events.select("repo_id", "name").dropna().distinct()
    normalised_names = materialize(
        repo_names.withColumn("loose_name", normalise_repo_name("name"))
    )
    matched = skew_join(normalised_names, link_spellings(repos), "loose_name")
    repo_ids = materialize(
        matched.groupBy("repo_id").agg(F.min("link_name").alias("link_name"))
    )
    pushes = (
        bloom_prefilter(push_rows(events), repo_ids, "repo_id")
        .select("repo_id", *EVENT_KEY)
        .distinct()
    )
    counts_by_name = pushes.groupBy("repo_id", "name", month).count()
    recovered_count = when(col("exact"), 0).otherwise(col("count"))
    return (
        skew_join(counts_by_name, repos.withColumn("exact", lit(True)), "name", "left")
        .groupBy("repo_id", "month")
        .agg(
            F.sum("count").alias("push_count"),
            F.sum(recovered_count).alias("recovered_count"),
        )
        .join(repo_ids, "repo_id")
        .select("repo_id", "link_name", "month", "push_count", "recovered_count")
    )


def top_repos_by_month(
    links: DataFrame, events: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's top paper repositories by pushes, with their previous-month rank.

    The previous rank is computed by counting higher-ranked repositories, which avoids ranking an
    entire month. Each broadcast has at most ``top_n`` rows per month.
    """
    monthly_counts = materialize(_monthly_pushes(links, events))
    top_repos = top_n_per_group(
        monthly_counts, "month", [desc("push_count"), "name"], top_n, "push_rank"
    )
    prev_counts = monthly_counts.withColumn("month", add_months("month", 1))
    top_prev_counts = prev_counts.join(
        broadcast(top_repos), ["name", "month"], "left_semi"
    )
    peer_counts = prev_counts.withColumnsRenamed(
        {"name": "rival", "push_count": "rival_count"}
    )
    prev_ranks = (
        peer_counts.join(broadcast(top_prev_counts), "month")
        .where(
            "rival_count > push_count OR (rival_count = push_count AND rival <= name)"
        )
        .groupBy("name", "month")
        .agg(count("*").alias("previous_rank"))
    )
    return top_repos.join(prev_ranks, ["name", "month"], "left").select(
        "month", "push_rank", col("name").alias("repo"), "push_count", "previous_rank"
    )


def push_bursts(
    links: DataFrame,
    events: DataFrame,
    lookback_days: int = 28,
    min_pushes: int = 5,
    min_factor: int = 5,
) -> DataFrame:
    """Find days when a paper repo's pushes reach ``min_factor`` times its trailing daily mean."""
    lookback_window = (
        Window.partitionBy("name")
        .orderBy(unix_date("push_day"))
        .rangeBetween(-lookback_days, -1)
    )
    prior_count = zeroifnull(F.sum("push_count").over(lookback_window)).alias(
        "prior_count"
    )
    daily_counts = push_totals(events, paper_repos(links), _push_day()).select(
        col("name").alias("repo"), "push_day", "push_count", prior_count
    )
    first_full_window_day = events.agg(
        date_add(utc_day(F.min("created_at")), lookback_days)
    ).scalar()
    push_count = col("push_count")
    return daily_counts.where(
        (push_count >= min_pushes)
        & (push_count * lookback_days >= col("prior_count") * min_factor)
        & (col("push_day") >= first_full_window_day)
    )


def _monthly_pushes(links: DataFrame, events: DataFrame) -> DataFrame:
    month = utc_month("created_at").alias("month")
    return push_totals(events, paper_repos(links), month).drop("last_push_at")


def _push_day() -> Column:
    return utc_day("created_at").alias("push_day")
