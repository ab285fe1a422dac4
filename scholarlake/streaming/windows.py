"""Streaming jobs for event-time windows that must count each event exactly once.

Each batch is first deduplicated into a ledger table. The affected windows are then recomputed from
the ledger and upserted. Both steps are idempotent.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, sequence

from scholarlake.functions.dates import utc_day, utc_midnight
from scholarlake.operators.events import EVENT_KEY, PUSH, WATCH
from scholarlake.operators.joins import Lookup, bloom_prefilter, skew_join
from scholarlake.operators.sessions import merge_sessions, sessionize
from scholarlake.sources.catalogue import Catalogue
from scholarlake.sources.tables import Field, Table
from scholarlake.sources.warehouse import Warehouse
from scholarlake.streaming.job import REPO, StreamJob
from scholarlake.streaming.ledger import ledger_table, record_events

SESSION_GAP = timedelta(minutes=30)
TREND_DAYS = 7
TREND_MIN_WATCHES = 3


class _PaperRepoEventStream(StreamJob):
    event_type: str

    def __init__(self, warehouse: Warehouse, catalogue: Catalogue):
        super().__init__(warehouse)
        self.repos = Lookup.of(catalogue.linked())

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        filtered_df = stream_df.where(col("type") == self.event_type)
        return self.repos.join(filtered_df, "name", "left_semi").select(*EVENT_KEY)


class PushSessionStream(_PaperRepoEventStream):
    """Groups the pushes to each paper repository into work sessions.

    Stored sessions are split at UTC midnight, so a late push recomputes only one day for one
    repository, even if the session spans months. `result` merges the daily segments.
    """

    event_type = PUSH
    ledger = ledger_table(
        "paper_repo_push", "Every push to a paper repository so far, once."
    )
    table = Table(
        "push_session_by_day",
        "Work sessions on paper repositories, cut at UTC midnight.",
        (
            REPO,
            Field("day", "date", "The UTC day of this piece of a session."),
            Field("session_start", "timestamp", "Its first push."),
            Field("session_end", "timestamp", "Its last push."),
            Field("push_count", "bigint", "Its number of pushes."),
        ),
        key=("repo", "day"),
    )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        days = record_events(self.warehouse, self.ledger, batch_df)
        keys = ["repo", "day"]
        pushes_df = _select_repo_and_day(
            self.warehouse.read_partitions(self.ledger, days)
        )
        affected_keys_df = _select_repo_and_day(batch_df).select(keys).distinct()
        sessions_df = sessionize(
            skew_join(pushes_df, affected_keys_df, keys, "left_semi"), keys, SESSION_GAP
        )
        self.warehouse.upsert(self.table, sessions_df)

    def result(self) -> DataFrame:
        return merge_sessions(super().result(), ["repo"], SESSION_GAP)


class TrendingRepoStream(_PaperRepoEventStream):
    """Flags paper repositories that reach the watch threshold in a seven-day sliding window."""

    event_type = WATCH
    ledger = ledger_table(
        "paper_repo_watch", "Every watch of a paper repository so far, once."
    )
    table = Table(
        "trending_repo",
        "Seven-day windows, one starting every UTC midnight, in which a repository was trending.",
        (
            Field("window_start", "timestamp", "First instant of the window."),
            REPO,
            Field("watch_count", "bigint", "Watches within the window."),
        ),
        key=("window_start", "repo"),
    )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert affected windows that meet the threshold. Counts only grow, so none need deleting."""
        days = record_events(self.warehouse, self.ledger, batch_df)
        watches_df = self.warehouse.read_partitions(
            self.ledger, _days_within_trend_window(days)
        )
        watches_df = bloom_prefilter(watches_df, batch_df, "name")
        window_start = explode(sequence(date_sub("day", TREND_DAYS - 1), "day")).alias(
            "first_day"
        )
        affected_keys_df = (
            _select_repo_and_day(batch_df).select("repo", "day").distinct()
        )
        counts_df = (
            _select_repo_and_day(watches_df)
            .groupBy("repo", "day")
            .count()
            .select("repo", window_start, "count")
            .join(
                affected_keys_df.select("repo", window_start),
                ["repo", "first_day"],
                "left_semi",
            )
            .groupBy("repo", "first_day")
            .agg(F.sum("count").alias("watch_count"))
        )
        trending_df = counts_df.where(col("watch_count") >= TREND_MIN_WATCHES)
        trending_df = trending_df.withColumn("window_start", utc_midnight("first_day"))
        self.warehouse.upsert(self.table, trending_df)


def _select_repo_and_day(events_df: DataFrame) -> DataFrame:
    day = utc_day("created_at").alias("day")
    return events_df.select(col("name").alias("repo"), day, "created_at")


def _days_within_trend_window(days: list[date]) -> set[date]:
    return {
        day + timedelta(offset)
        for day in days
        for offset in range(1 - TREND_DAYS, TREND_DAYS)
    }
