"""Tests for the audit queries, using one example of each data quality issue."""

from __future__ import annotations

from scholarlake.analytics.timelines import pushes_across_renames
from scholarlake.audits import queries
from tests.comparison import sorted_rows
from tests.rows import day, event, link, paper, repo_file


def test_deps_drift_classifies_each_cause(spark, make_lake):
    earlier = {"same": "a/same", "gone": "a/gone", "twice": "a/twice"}
    latest = {
        "same": "a/same",
        "twice": "a/twice",
        "second": "a/same",
        "late": "a/late",
    }
    lake = make_lake(
        earlier_papers=[paper(url) for url in earlier],
        earlier_links=[link(*pair) for pair in earlier.items()],
        papers=[paper(url) for url in [*latest, "twice"]],
        links=[link(*pair) for pair in latest.items()],
        files=[
            repo_file(repo, "one\ntwo")
            for repo in {*earlier.values(), *latest.values()}
        ],
    )
    assert sorted_rows(queries.deps_drift(spark, lake.data_dir).drop("repo_url")) == [
        ("gone", 2, 0, "withdrawn"),
        ("late", 0, 2, "listed_late"),
        ("second", 0, 2, "repo_known"),
        ("twice", 2, 4, "relisted"),
    ]


def test_spelling_audit_counts_library_name_variants(spark, make_lake):
    lake = make_lake(
        files=[repo_file("a/x", "torch\nTorch==1\ntorch >= 2\ntorch\n-r torch")]
    )
    audit_df = queries.library_spelling_audit(spark, lake.data_dir)
    assert sorted_rows(audit_df) == [("torch", 4, 3, 2, 0.5)]


def test_date_audit_classifies_dates_by_format(spark, make_lake):
    dates = [None, " ", "2023-02-30", "2023-10", "2023", "2023-9", "2023-9-30 10:00"]
    papers = [paper(f"p{i}", raw_date) for i, raw_date in enumerate(dates)]
    lake = make_lake(
        papers=[*papers, papers[0], paper(None)], links=[link("p0", "a/x")] * 2
    )
    assert sorted_rows(queries.paper_date_audit(spark, lake.data_dir)) == [
        ("full", 1, 1, 0),
        ("future", 1, 1, 0),
        ("missing", 3, 2, 1),
        ("month_only", 1, 1, 0),
        ("unreadable", 1, 1, 0),
        ("year_only", 1, 1, 0),
    ]


def test_archive_lateness_uses_first_delivery_of_each_event(spark, make_lake):
    deliveries = [(1, "2023-03-31"), (1, "2023-04-09"), (2, "2023-04-02")]
    events = [
        event("a/x", "2023-03-31 23:59", filed=archive_day, event_id=event_id)
        for event_id, archive_day in deliveries
    ]
    assert sorted_rows(
        queries.archive_lateness(spark, make_lake(events=events).data_dir)
    ) == [
        (day("2023-03-01"), 0, 1, 0.5),
        (day("2023-03-01"), 2, 1, 1.0),
    ]


def test_missed_pushes_found_by_audits_are_recovered_by_repo_id(spark, make_lake):
    repos = [
        (1, "old/name"),
        (1, "new/name"),
        (1, None),
        (2, "b/Case"),
        (3, "not/linked"),
    ]
    lake = make_lake(
        links=[link("p", "old/name"), link("p", "B/case.git")],
        events=[event(name, repo_id=repo_id) for repo_id, name in repos] * 2,
    )
    renamed_df = queries.repo_name_history(spark, lake.data_dir).select(
        "name", "linked"
    )
    assert sorted_rows(renamed_df) == [("new/name", False), ("old/name", True)]
    missed_df = queries.activity_missed_pushes(spark, lake.data_dir).drop(
        "last_push_at"
    )
    assert sorted_rows(missed_df) == [("b/Case", "B/case.git", 1)]
    assert sorted_rows(
        pushes_across_renames(lake.links(), lake.events()).drop("month")
    ) == [
        (1, "old/name", 3, 2),
        (2, "B/case.git", 1, 1),
    ]
