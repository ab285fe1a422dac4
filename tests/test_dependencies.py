"""Extracting dependencies, day after day and after a stop."""

from __future__ import annotations

import pytest

from scholarlake.operators.manifests import PyprojectMode
from scholarlake.plans.dependencies import (
    append_dependencies,
    rebuild_dependencies,
    update_dependencies,
)
from scholarlake.plans.manifest_changes import RefreshResult, refresh_dependencies
from scholarlake.sources.archive import DayRange
from scholarlake.sources.tables import PAPER_REPO_DEPS
from tests.comparison import row_multiset, sorted_rows
from tests.rows import HOST, day, fetch, link, paper, pyproject, repo_file

YEAR = DayRange(day("2023-01-01"), day("2023-12-31"))


def read_stored_dependencies(warehouse):
    return row_multiset(warehouse.read(PAPER_REPO_DEPS).select("paper_url", "repo_dep"))


def test_prefers_requirements_over_pyproject_unless_unreadable(make_lake, warehouse):
    lake = make_lake(
        papers=[paper(name) for name in ("both", "empty", "broken")],
        links=[
            link(name, f"r/{name}/tree/main") for name in ("both", "empty", "broken")
        ],
        files=[
            repo_file("r/both", "chosen"),
            repo_file("r/empty", ""),
            repo_file("r/broken", b"\xff"),
            *[
                pyproject(f"r/{name}", "fallback")
                for name in ("both", "empty", "broken")
            ],
        ],
    )
    append_dependencies(warehouse, lake.catalogue(), lake.repo_files(), YEAR)
    assert sorted_rows(warehouse.read(PAPER_REPO_DEPS)) == [
        ("both", f"{HOST}r/both/tree/main", "chosen"),
        ("broken", f"{HOST}r/broken/tree/main", "fallback"),
    ]


def test_duplicate_papers_links_and_lines_fan_out_but_files_are_deduplicated(
    make_lake, warehouse
):
    lake = make_lake(
        papers=[paper("p")] * 2,
        links=[link("p", "a/x")] * 3
        + [link("p", "owner"), link("p", "https://else.example/a/x")],
        files=[repo_file("a/x", "lib\n" * 5)] * 7,
    )
    run = append_dependencies(warehouse, lake.catalogue(), lake.repo_files(), YEAR)
    assert (run.candidates, run.appended_rows) == (8, 30)
    assert read_stored_dependencies(warehouse) == {("p", "lib"): 30}


def test_daily_runs_skip_known_repos_and_backfill_loads_late_papers(
    make_lake, warehouse
):
    todays_papers = ["known", "twin1", "twin2"]
    lake = make_lake(
        earlier_papers=[paper("first"), paper("untracked", "2022-12-31")],
        earlier_links=[link("first", "a/x"), link("untracked", "a/z")],
        papers=[
            *(paper(name, "2023-09-30") for name in todays_papers),
            paper("late", "2023-02-02"),
        ],
        links=[
            link("known", "a/x"),
            link("twin1", "a/y"),
            link("twin2", "a/y"),
            link("late", "a/z"),
        ],
        files=[repo_file(f"a/{name}", name) for name in "xyz"],
    )
    runs = [
        update_dependencies(
            warehouse, snapshot.catalogue(), snapshot.repo_files(), snapshot.day
        )
        for snapshot in (lake.previous(), lake, lake)
    ]
    assert [run.dates.first for run in runs] == [YEAR.first, lake.day, lake.day]
    assert [run.appended_rows for run in runs] == [1, 2, 0]
    append_dependencies(warehouse, lake.catalogue(), lake.repo_files(), YEAR)
    assert read_stored_dependencies(warehouse) == dict.fromkeys(
        [("first", "x"), ("twin1", "y"), ("twin2", "y"), ("late", "z")], 1
    )


def test_rebuild_drops_removed_links_and_adds_new_papers(make_lake, warehouse):
    lake = make_lake(
        earlier_papers=[paper("gone")],
        earlier_links=[link("gone", "a/x"), link("gone", "a/y")],
        papers=[paper("later")],
        links=[link("later", "a/x")],
        files=[repo_file("a/x", "x"), repo_file("a/y", "y")],
    )
    files_df = lake.repo_files()
    append_dependencies(
        warehouse, lake.previous().catalogue(), files_df, YEAR, commits=2
    )
    assert rebuild_dependencies(warehouse, lake.catalogue(), files_df, YEAR) == 1
    assert read_stored_dependencies(warehouse) == {("later", "x"): 1}


def test_interrupted_backfill_is_atomic_per_repo_and_resumes_on_next_run(
    make_lake, warehouse
):
    repos = [f"owner/{i}" for i in range(30)]
    lake = make_lake(
        papers=[paper("p1"), paper("p2")],
        links=[link(name, repo) for name in ("p1", "p2") for repo in repos],
        files=[repo_file(repo, "lib") for repo in repos],
    )
    job_args = (warehouse, lake.catalogue(), lake.repo_files())

    def interrupt(appended_rows: int) -> None:
        raise InterruptedError

    with pytest.raises(InterruptedError):
        append_dependencies(*job_args, YEAR, commits=3, after_commit=interrupt)
    committed = row_multiset(warehouse.read(PAPER_REPO_DEPS).select("repo_url"))
    assert 0 < len(committed) < len(repos) and set(committed.values()) == {2}

    assert update_dependencies(*job_args, lake.day).appended_rows == 2 * (
        len(repos) - len(committed)
    )
    assert read_stored_dependencies(warehouse) == {("p1", "lib"): 30, ("p2", "lib"): 30}


def test_multiple_commits_write_same_rows_as_single_commit(make_lake, warehouse):
    repos = [f"owner/{i}" for i in range(10)]
    lake = make_lake(
        papers=[paper("p")],
        links=[link("p", f"{repo}/docs") for repo in repos],
        files=[repo_file(repo, repo) for repo in repos],
    )
    append_dependencies(warehouse, lake.catalogue(), lake.repo_files(), YEAR, commits=3)
    assert read_stored_dependencies(warehouse) == {("p", repo): 1 for repo in repos}
    assert warehouse.is_loaded(PAPER_REPO_DEPS)


def test_skewed_repo_write_is_distributed_across_all_tasks(make_lake, warehouse):
    lake = make_lake(
        papers=[paper(f"p{i}") for i in range(4000)],
        links=[link(f"p{i}", "a/x") for i in range(4000)],
        files=[repo_file("a/x", "\n".join(f"lib{i}" for i in range(2000)))],
    )
    run = append_dependencies(warehouse, lake.catalogue(), lake.repo_files(), YEAR)
    assert (run.appended_rows, len(warehouse.files(PAPER_REPO_DEPS))) == (8_000_000, 8)


def test_refresh_rewrites_only_changed_files_and_handles_reverted_edits(
    make_lake, warehouse
):
    def make_lake_with_fetches(*fetches: dict):
        return make_lake(
            earlier_papers=[paper("p")],
            earlier_links=[link("p", "a/same")],
            papers=[paper("p")],
            links=[
                link("p", name)
                for name in ("a/same", "a/edited/docs", "a/gone", "a/new")
            ],
            files=[repo_file(f"a/{name}", name) for name in ("same", "edited", "gone")],
            fetches=fetches,
        )

    def refresh(lake) -> RefreshResult:
        job_args = (warehouse, lake.catalogue(), lake.repo_files(), lake.file_fetches())
        return refresh_dependencies(*job_args, YEAR)

    fetches = [
        fetch(
            {**repo_file("a/same", ""), "encoding": "utf-8", "content": "same"},
            "2023-10-02",
        ),
        fetch(repo_file("a/edited", "other"), "2023-10-02"),
        fetch(repo_file("a/gone", ""), "2023-10-02", 404),
        fetch(pyproject("a/new", "new"), "2023-10-02"),
    ]
    lake = make_lake_with_fetches(*fetches)
    for snapshot in (lake.previous(), lake):
        append_dependencies(
            warehouse, snapshot.catalogue(), snapshot.repo_files(), YEAR
        )
    assert [refresh(lake), refresh(lake)] == [
        RefreshResult(3, rewritten_files=1),
        RefreshResult(0, 0),
    ]
    assert {dep for _, dep in read_stored_dependencies(warehouse)} == {
        "same",
        "other",
        "new",
    }
    refresh(
        make_lake_with_fetches(
            *fetches, fetch(repo_file("a/edited", "edited"), "2023-10-03")
        )
    )
    assert read_stored_dependencies(warehouse) == {
        ("p", dep): 1 for dep in ("same", "edited", "new")
    }
    rebuild_dependencies(warehouse, lake.catalogue(), lake.repo_files(), YEAR)
    assert refresh(lake).changed_repos == 3


def test_whole_file_mode_stores_every_line(make_lake, warehouse):
    mixed_style_toml = "[tool.poetry.dependencies]\n lib = 1\ndependencies = []"
    lake = make_lake(
        papers=[paper("p")],
        links=[link("p", "a/both"), link("p", "a/one")],
        files=[
            repo_file("a/both", mixed_style_toml, "pyproject.toml"),
            pyproject("a/one", "skipped"),
        ],
    )
    mode = PyprojectMode.WHOLE_FILE
    append_dependencies(warehouse, lake.catalogue(), lake.repo_files(), YEAR, mode=mode)
    deps = {dep for _, dep in read_stored_dependencies(warehouse)}
    assert deps == {"[tool.poetry.dependencies]", "lib ", "dependencies "}
