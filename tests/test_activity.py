"""Tests for loading push events from an archive partitioned by day."""

from __future__ import annotations

import pytest

from scholarlake.plans import activity
from scholarlake.sources.archive import DayRange
from scholarlake.sources.tables import (
    PAPER_REPO_ACTIVITY,
    PAPER_REPO_ACTIVITY_BY_DAY,
    REPO_ACTIVITY,
)
from tests.comparison import row_multiset, sorted_rows
from tests.rows import at, day, event, link, paper, write_archive

FIRST = day("2023-03-01")
QUIET = day("2023-03-02")
LAST = day("2023-03-03")


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    events = [
        event("a/x", "2022-12-30 10:00"),
        event("a/x", "2022-12-31 10:00", filed="2023-01-01"),
        event("b/y", "2023-03-01 10:00"),
        event(None, "2023-03-01 11:00"),
        event("a/x", "2023-03-01 12:00", "WatchEvent"),
        event("a/x", "2023-03-02 23:00", filed="2023-03-03"),
        event("A/X", "2023-03-03 10:00"),
    ]
    return write_archive(tmp_path_factory.mktemp("archive"), events)


@pytest.fixture(scope="module")
def lake(make_lake):
    return make_lake(
        earlier_papers=[paper("p1"), paper("p2"), paper("old", "2022-12-31")],
        earlier_links=[link("p1", "a/x"), link("p2", "a/x"), link("old", "b/y")],
        papers=[paper("p3")],
        links=[link("p3", "b/y")],
    )


def test_staging_filters_by_archive_day_and_rejects_null_repo_names(warehouse, archive):
    assert (
        activity.stage_pushes(warehouse, archive, FIRST, backfill=True).rejected_rows
        == 1
    )
    assert sorted_rows(warehouse.read(REPO_ACTIVITY)) == [
        ("a/x", at("2022-12-31 10:00")),
        ("b/y", at("2023-03-01 10:00")),
    ]
    assert sorted_rows(warehouse.read(REPO_ACTIVITY.rejects)) == [
        (None, at("2023-03-01 11:00"))
    ]
    activity.stage_pushes(warehouse, archive, QUIET)
    assert warehouse.read(REPO_ACTIVITY).isEmpty()


def test_export_does_not_overwrite_non_empty_table(warehouse, archive):
    target = activity.push_export_table("export")
    written = [
        activity.export_pushes(warehouse, archive, d, target)
        for d in (QUIET, FIRST, LAST)
    ]
    assert written == [True, True, False]
    assert sorted_rows(warehouse.read(target)) == [("b/y", at("2023-03-01 10:00"))]


def test_refresh_backfills_year_only_once_even_after_empty_day(
    warehouse, archive, lake
):
    snapshots = []
    for run_day in (FIRST, QUIET, LAST):
        activity.refresh_activity(
            warehouse, lake.previous().catalogue(), archive, run_day
        )
        snapshots.append(row_multiset(warehouse.read(PAPER_REPO_ACTIVITY)))
    assert snapshots == [
        {("a/x", at("2022-12-31 10:00")): 2},
        {},
        {("a/x", at("2023-03-02 23:00")): 2},
    ]


def test_merge_overwrites_days_in_range_even_without_new_rows(warehouse, archive, lake):
    activity.merge_activity(
        warehouse, lake.previous().catalogue(), archive, DayRange.year_to(LAST)
    )
    for _ in range(2):
        activity.merge_activity(
            warehouse, lake.catalogue(), archive, DayRange(FIRST, LAST)
        )
        assert row_multiset(
            warehouse.read(PAPER_REPO_ACTIVITY_BY_DAY).drop("created_at")
        ) == {
            (day("2023-01-01"), "a/x"): 2,
            (FIRST, "b/y"): 1,
        }
