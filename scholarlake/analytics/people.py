"""Owner, contributor and watcher metrics for paper repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, try_divide, when

from scholarlake.functions.urls import name_owner
from scholarlake.operators.events import FORK, PUSH, WATCH, filter_human_events
from scholarlake.operators.joins import bloom_prefilter, skew_join
from scholarlake.operators.links import named_links, paper_repos


def publisher_profile(links: DataFrame, events: DataFrame) -> DataFrame:
    """Count papers, repositories, pushes and watchers per repository owner.

    Both event types are processed in one pass. Pushes are keyed by event and watches by actor,
    so a single shuffle deduplicates both.
    """
    repos = paper_repos(links)
    owner = name_owner("name").alias("owner")
    is_push = col("type") == PUSH
    event_keys = bloom_prefilter(
        events.where(col("type").isin(PUSH, WATCH)), repos, "name"
    ).select(
        "name",
        when(is_push, col("event_id")).alias("push"),
        when(is_push, col("created_at")).alias("pushed_at"),
        when(~is_push, col("actor_id")).alias("watcher"),
    )
    repo_activity = (
        event_keys.distinct()
        .groupBy("name", "watcher")
        .agg(count("push").alias("pushes"))
    )
    owner_activity = (
        skew_join(repo_activity, repos, "name")
        .groupBy(owner)
        .agg(
            count_if(col("pushes") > 0).alias("active_repo_count"),
            F.sum("pushes").alias("push_count"),
            count_distinct("watcher").alias("watcher_count"),
        )
    )
    publication_counts = (
        named_links(links)
        .groupBy(owner)
        .agg(
            count_distinct("paper_url").alias("paper_count"),
            count_distinct("name").alias("repo_count"),
        )
    )
    return publication_counts.join(owner_activity, "owner", "left").fillna(0)


def community_profile(links: DataFrame, events: DataFrame) -> DataFrame:
    """Count human watchers, forkers and pushers per paper repo, with the top pusher's share."""
    repos = paper_repos(links)
    type_col = col("type")
    human_events = bloom_prefilter(
        filter_human_events(events).where(type_col.isin(WATCH, FORK, PUSH)),
        repos,
        "name",
    )
    actor_activity = human_events.groupBy("name", "actor_id", "type").agg(
        count_distinct(when(type_col == PUSH, col("event_id"))).alias("pushes")
    )
    metrics = {"watcher_count": WATCH, "forker_count": FORK, "pusher_count": PUSH}
    repo_stats = actor_activity.groupBy("name").agg(
        *[
            count_if(type_col == event_type).alias(name)
            for name, event_type in metrics.items()
        ],
        try_divide(F.max("pushes"), F.sum("pushes")).alias("top_pusher_share"),
    )
    profiles = repos.join(repo_stats, "name", "left").fillna(0, list(metrics))
    return profiles.withColumnRenamed("name", "repo")
