"""Data quality audits for the event archive and name-based matching of events to links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    lower,
    sequence,
    struct,
    unix_micros,
)

from scholarlake.functions.dates import utc_day, utc_month
from scholarlake.operators.events import PUSH, named_push_rows, push_totals
from scholarlake.operators.joins import bloom_prefilter, skew_join
from scholarlake.operators.links import link_spellings
from scholarlake.sources.scratch import materialize


def daily_quality_metrics(events: DataFrame) -> DataFrame:
    """Count total, push, late, null-name and duplicate rows per archive day, zero-filling gaps."""
    daily_counts = events.groupBy("archive_day").agg(
        count("*").alias("row_count"),
        count_if(col("type") == PUSH).alias("push_count"),
        count_if(utc_day("created_at") < col("archive_day")).alias("late_count"),
        count_if(col("name").isNull()).alias("nameless_count"),
    )
    daily_counts = materialize(daily_counts)
    first_arrival_counts = (
        events.groupBy("event_id")
        .agg(F.min("archive_day").alias("archive_day"))
        .groupBy("archive_day")
        .agg(count("*").alias("first_count"))
    )
    date_range = daily_counts.agg(
        sequence(F.min("archive_day"), F.max("archive_day")).alias("days")
    )
    return (
        date_range.select(explode("days").alias("archive_day"))
        .join(daily_counts, "archive_day", "left")
        .join(first_arrival_counts, "archive_day", "left")
        .fillna(0)
        .withColumn("repeat_count", col("row_count") - col("first_count"))
        .drop("first_count")
    )


def arrival_delay_distribution(events: DataFrame) -> DataFrame:
    """Count events by month and first-arrival delay in days, with the cumulative share.

    Shows how long to wait for late-arriving data before treating a month's counts as final.
    """
    first_arrivals = events.groupBy("event_id", "created_at").agg(
        F.min("archive_day").alias("filed")
    )
    delays = first_arrivals.groupBy(
        utc_month("created_at").alias("month"),
        datediff("filed", utc_day("created_at")).alias("delay_days"),
    ).agg(count("*").alias("event_count"))
    window = Window.partitionBy("month")
    event_sum = F.sum("event_count")
    cumulative_share = event_sum.over(window.orderBy("delay_days")) / event_sum.over(
        window
    )
    return delays.withColumn("arrived_share", cumulative_share)


def renamed_repos(events: DataFrame, repos: DataFrame) -> DataFrame:
    """Return the name history of renamed repositories with at least one name linked by a paper.

    A first pass over distinct names finds the few renamed repositories, so only their events are
    shuffled for the distinct count.
    """
    events = events.where(col("repo_id").isNotNull() & col("name").isNotNull())
    name_counts = events.groupBy("repo_id").agg(count_distinct("name").alias("names"))
    name_history = (
        bloom_prefilter(events, name_counts.where("names > 1"), "repo_id")
        .groupBy("repo_id", "name")
        .agg(
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            count_distinct("event_id").alias("event_count"),
        )
    )
    flagged_names = skew_join(
        name_history, repos.withColumn("linked", lit(True)), "name", "left"
    )
    flagged_names = materialize(flagged_names.fillna(False, ["linked"]))
    latest_first_key = struct(-unix_micros("last_seen"), "name")
    current_names = flagged_names.groupBy("repo_id").agg(
        F.min(latest_first_key)["name"].alias("current_name"),
        ((count("*") > 1) & bool_or("linked")).alias("wanted"),
    )
    is_current = (col("name") == col("current_name")).alias("is_current")
    return skew_join(flagged_names, current_names.where("wanted"), "repo_id").select(
        *name_history.columns, "linked", is_current
    )


def misspelled_repos(events: DataFrame, repos: DataFrame) -> DataFrame:
    """Find pushed-to names that match a link only after normalisation, with the min link_name."""
    unmatched = (
        named_push_rows(events)
        .select("name")
        .distinct()
        .join(repos, "name", "left_anti")
    )
    lowercased = unmatched.withColumn("loose_name", lower("name"))
    return skew_join(lowercased, link_spellings(repos), "loose_name").drop("loose_name")


def missed_pushes(events: DataFrame, repos: DataFrame) -> DataFrame:
    """Return the push count and latest push time for each repository in `misspelled_repos`."""
    missed_totals = push_totals(events, materialize(misspelled_repos(events, repos)))
    return missed_totals.select(
        col("name").alias("repo"), "link_name", "push_count", "last_push_at"
    )
