"""Tests for the keyed history tables that persist across dumps."""

from __future__ import annotations

import pytest

from scholarlake.plans.history import (
    LINK_HISTORY,
    PAPER_STATE,
    merge_links,
    merge_papers,
    read_version_as_of,
)
from tests.comparison import sorted_rows
from tests.rows import HOST, day, link, paper

MONDAY = day("2023-05-01")
TUESDAY = day("2023-05-02")
FRIDAY = day("2023-05-05")


def test_merge_papers_tracks_inserts_updates_withdrawals_and_reinserts(
    make_lake, warehouse
):
    def merge_and_read(dump_date, *papers):
        merge_papers(warehouse, make_lake(papers=papers).papers(), dump_date)
        return sorted_rows(
            read_version_as_of(warehouse, PAPER_STATE).select(
                "paper_url", "title", "status"
            )
        )

    duplicates = [paper("a", None, title="z"), paper("a", title="newer")]
    assert merge_and_read(MONDAY, *duplicates, paper("b", title="b")) == [
        ("a", "newer", "inserted"),
        ("b", "b", "inserted"),
    ]
    for _ in range(2):
        assert merge_and_read(TUESDAY, paper("a")) == [
            ("a", None, "updated"),
            ("b", "b", "withdrawn"),
        ]
    assert merge_and_read(FRIDAY, paper("a"), paper("b", title="b")) == [
        ("a", None, "unchanged"),
        ("b", "b", "inserted"),
    ]
    wednesday_df = read_version_as_of(warehouse, PAPER_STATE, day("2023-05-03"))
    assert sorted_rows(wednesday_df.select("status")) == [("updated",), ("withdrawn",)]


def test_merge_links_keeps_first_seen_date_and_latest_flags(make_lake, warehouse):
    dumps = {
        MONDAY: [link("p", "a/back", mentioned_in_paper=True), link("p", "a/gone")],
        TUESDAY: [
            link("p", "a/gone", mentioned_in_paper=flag) for flag in (None, False, True)
        ],
        FRIDAY: [link("p", "a/back", mentioned_in_github=False)],
    }
    for dump_date in (MONDAY, TUESDAY, FRIDAY, FRIDAY):
        merge_links(warehouse, make_lake(links=dumps[dump_date]).links(), dump_date)
    assert sorted_rows(read_version_as_of(warehouse, LINK_HISTORY)) == [
        ("p", f"{HOST}a/back", None, False, MONDAY, FRIDAY, True),
        ("p", f"{HOST}a/gone", True, None, MONDAY, TUESDAY, False),
    ]


def test_merge_links_rejects_out_of_order_dump(make_lake, warehouse):
    links_df = make_lake(links=[link("p", "a/x")]).links()
    merge_links(warehouse, links_df, TUESDAY)
    with pytest.raises(ValueError, match="in order"):
        merge_links(warehouse, links_df, MONDAY)
