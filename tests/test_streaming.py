"""Test streaming jobs with late, duplicate and replayed input, restarting between batches."""

from __future__ import annotations

from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from scholarlake.streaming.inbox import event_stream, repo_file_stream
from scholarlake.streaming.libraries import LibraryCountStream
from scholarlake.streaming.pushes import ActivityStream, PushDedupStream
from scholarlake.streaming.repos import LastPushStream, RepoActionsStream
from scholarlake.streaming.windows import PushSessionStream, TrendingRepoStream
from tests.comparison import row_multiset, sorted_rows
from tests.rows import (
    EVENT_SCHEMA,
    FILE_SCHEMA,
    at,
    event,
    link,
    paper,
    pyproject,
    repo_file,
    write_rows,
)


class StreamingTestHarness:
    def __init__(self, spark, folder, schema=EVENT_SCHEMA, open_stream=event_stream):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.numbers = count()
        self.stream = open_stream(spark, str(folder), files_per_batch=1)

    def deliver(self, *rows: dict) -> None:
        write_rows(self.folder / f"{next(self.numbers)}.parquet", rows, self.schema)

    def feed(self, job, *rows: dict) -> list[tuple]:
        self.deliver(*rows)
        job.catch_up(self.stream)
        return sorted_rows(job.result())

    def feed_with_replay(self, job, *rows: dict) -> list[tuple]:
        """Fail after writing the batch but before the checkpoint commit, then replay it."""

        def merge_then_fail(batch_df, batch_id):
            type(job).merge(job, batch_df, batch_id)
            raise InterruptedError

        self.deliver(*rows)
        job.merge = merge_then_fail
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job.catch_up(self.stream)
        del job.merge
        job.catch_up(self.stream)
        return sorted_rows(job.result())


@pytest.fixture
def inbox(spark, tmp_path) -> StreamingTestHarness:
    return StreamingTestHarness(spark, tmp_path / "inbox")


@pytest.fixture(scope="module")
def catalogue(make_lake):
    papers = [paper("p1"), paper("p2"), paper("old", "2020")]
    links = [link("p1", "a/x"), link("p2", "a/x"), link("old", "b/y")]
    return make_lake(papers=papers, links=links).catalogue()


def test_activity_is_appended_once_across_restarts(warehouse, catalogue, inbox):
    inbox.deliver(
        event("a/x", "2023-05-01"), event("b/y"), event("a/x", kind="ForkEvent")
    )
    inbox.feed(ActivityStream(warehouse, catalogue), event("a/x", "2023-05-01"))
    restarted_job = ActivityStream(warehouse, catalogue)
    inbox.feed(restarted_job, event("a/x", "2021-01-01"), event(None))
    assert row_multiset(restarted_job.result()) == {
        ("a/x", at("2023-05-01")): 4,
        ("a/x", at("2021-01-01")): 2,
    }


def test_small_activity_batch_writes_single_file(warehouse, catalogue, inbox):
    job = ActivityStream(warehouse, catalogue)
    inbox.feed(job, *(event("a/x", f"2023-05-{day}") for day in range(10, 30)))
    assert len(job.result().inputFiles()) == 1


def test_monthly_counts_include_late_events_exactly_once_on_replay(
    warehouse, catalogue, inbox
):
    job = RepoActionsStream(warehouse, catalogue)
    inbox.feed(
        job, event("a/x", "2023-01-31 23:59"), event("a/x", "2023-06-01"), event("b/y")
    )
    assert inbox.feed_with_replay(job, event("a/x", "2023-01-01")) == [
        (at("2023-01-01"), "a/x", 4),
        (at("2023-06-01"), "a/x", 2),
    ]


def test_pushes_are_deduplicated_within_and_across_batches(warehouse, inbox):
    job = PushDedupStream(warehouse)
    push = event("c/z", "2023-01-01", event_id=1)
    inbox.feed(job, push, push, event(None))
    late_duplicate = event("c/z", "2023-01-01", filed="2023-09-09", event_id=1)
    same_timestamp_push = event("c/z", "2023-01-01", event_id=2)
    assert inbox.feed_with_replay(
        job, late_duplicate, same_timestamp_push, event(None)
    ) == [
        (1, "c/z", at("2023-01-01")),
        (2, "c/z", at("2023-01-01")),
    ]
    assert warehouse.read(job.rejects).count() == 2


def test_late_push_merges_sessions_across_month_boundary(warehouse, catalogue, inbox):
    job = PushSessionStream(warehouse, catalogue)
    first_push = event("a/x", "2023-01-31 23:30")
    after_gap_ts = at("2023-02-01 01:00:00.000001")
    first_batch = [
        first_push,
        event("a/x", "2023-02-01 00:30"),
        event("a/x", str(after_gap_ts)),
        event("c/z"),
    ]
    assert len(inbox.feed(job, *first_batch)) == 3
    assert inbox.feed_with_replay(
        job, first_push, event("a/x", "2023-02-01 00:00")
    ) == [
        ("a/x", at("2023-01-31 23:30"), at("2023-02-01 00:30"), 3),
        ("a/x", after_gap_ts, after_gap_ts, 1),
    ]


def test_late_watch_event_updates_windows_starting_in_previous_month(
    warehouse, catalogue, inbox
):
    job = TrendingRepoStream(warehouse, catalogue)
    watches = [
        event("b/y", f"2023-{day}", "WatchEvent") for day in ("01-29", "01-31", "02-03")
    ]
    assert inbox.feed(job, *watches[:2], watches[0], event("b/y", "2023-01-30")) == []
    assert inbox.feed_with_replay(job, watches[2]) == [
        (at("2023-01-28"), "b/y", 3),
        (at("2023-01-29"), "b/y", 3),
    ]


def test_out_of_order_push_does_not_overwrite_latest_push(warehouse, catalogue, inbox):
    job = LastPushStream(warehouse, catalogue)
    inbox.feed(job, event("a/x", "2023-05-01", event_id=8, actor=None), event("c/z"))
    late_events = [
        event("a/x", "2023-05-01", event_id=7),
        event("a/x", "2023-01-01", event_id=9),
    ]
    assert inbox.feed_with_replay(job, *late_events) == [
        ("a/x", at("2023-01-01"), at("2023-05-01"), 8, None)
    ]


def test_requirements_file_overrides_pyproject_dependencies(spark, warehouse, tmp_path):
    job = LibraryCountStream(warehouse)
    inbox = StreamingTestHarness(
        spark, tmp_path / "inbox", FILE_SCHEMA, repo_file_stream
    )
    first_batch = [
        pyproject("r/1", "old", "kept"),
        repo_file("r/2", "Kept"),
        pyproject("r/3", "kept"),
    ]
    assert inbox.feed(job, *first_batch, pyproject("r/4", "old")) == [
        ("kept", 3),
        ("old", 2),
    ]
    new_files = [
        repo_file("r/1", "kept\nnew"),
        pyproject("r/2", "never"),
        repo_file("r/3", b"\xff"),
    ]
    counts = inbox.feed_with_replay(job, *first_batch, *new_files, repo_file("r/4", ""))
    assert counts == [("kept", 3), ("new", 1)]


def test_restart_with_new_catalogue_preserves_weights_of_earlier_pushes(
    warehouse, catalogue, inbox, make_lake
):
    pushes = [event(name, "2023-05-01") for name in ("a/x", "c/z")]
    inbox.feed(RepoActionsStream(warehouse, catalogue), *pushes)
    updated_lake = make_lake(
        papers=[paper("p1")], links=[link("p1", "a/x"), link("p1", "c/z")]
    )
    assert inbox.feed(
        RepoActionsStream(warehouse, updated_lake.catalogue()), *pushes
    ) == [
        (at("2023-05-01"), "a/x", 2 + 1),
        (at("2023-05-01"), "c/z", 0 + 1),
    ]


@pytest.mark.parametrize(
    "job_type, rows_written",
    [
        (PushSessionStream, 1),
        (TrendingRepoStream, 7),
        (LastPushStream, 1),
        (RepoActionsStream, 1),
    ],
)
def test_single_event_skips_other_day_partitions_and_writes_only_affected_rows(
    warehouse, catalogue, inbox, job_type, rows_written
):
    job = job_type(warehouse, catalogue)
    event_type = getattr(job, "event_type", "PushEvent")
    days = ("2023-05-01", "2023-05-20")
    inbox.feed(
        job,
        *(event(name, day, event_type) for name in ("a/x", "b/y") for day in days * 3),
    )
    for file in Path(warehouse.root).glob(f"*/*/day={days[0]}/*.parquet"):
        file.write_text("made unreadable for the test")
    original_paths = warehouse.paths(job.table)
    inbox.feed(job, event("a/x", days[1], event_type))
    *retained_paths, new_path = warehouse.paths(job.table)
    assert (retained_paths, warehouse.read(job.table, [new_path]).count()) == (
        original_paths,
        rows_written,
    )


def test_single_manifest_writes_only_changed_counts(spark, warehouse, tmp_path):
    job = LibraryCountStream(warehouse)
    inbox = StreamingTestHarness(
        spark, tmp_path / "inbox", FILE_SCHEMA, repo_file_stream
    )
    inbox.feed(job, pyproject("r/1", "kept"), repo_file("r/2", "a\nb\nc"))
    inbox.feed(job, repo_file("r/1", "kept\na"))
    assert sorted_rows(warehouse.read(job.table, warehouse.paths(job.table)[1:])) == [
        ("a", 2, 1)
    ]


@pytest.mark.parametrize(
    "job_type", [RepoActionsStream, PushSessionStream, TrendingRepoStream]
)
def test_batch_without_relevant_events_is_noop(warehouse, catalogue, inbox, job_type):
    assert (
        inbox.feed(job_type(warehouse, catalogue), event("c/z", kind="ForkEvent")) == []
    )
