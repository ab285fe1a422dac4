"""End-to-end tests from dumps to reports on a small catalogue, via the Python API and the CLI."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from scholarlake.cli import main
from scholarlake.operators.checks import DataTestError
from scholarlake.plans.census import profile_tables
from scholarlake.plans.daily import Sources, run_daily, utc_yesterday
from scholarlake.plans.history import LINK_HISTORY
from scholarlake.reports.build import build_reports
from scholarlake.reports.definitions import BY_CONFERENCE, REPORTS
from scholarlake.sources.archive import DayNotArrivedError
from scholarlake.sources.tables import PAPER_REPO_ACTIVITY_BY_DAY, REPO_ACTIVITY
from scholarlake.sources.warehouse import Warehouse
from scholarlake.streaming.repos import LastPushStream
from tests.comparison import sorted_rows, to_tuples
from tests.rows import (
    FETCH_SCHEMA,
    FILE_SCHEMA,
    at,
    day,
    event,
    fetch,
    link,
    paper,
    pyproject,
    repo_file,
    write_archive,
    write_dumps,
    write_rows,
)

RUN_DAY = day("2023-02-28")
PAPERS = [
    paper("p1", "2023-01-05", proceeding="VENB 2022 11"),
    paper("p2", "2023-01-20", proceeding="VENB 2022 11"),
    paper("p3", "2023-02-01"),
    paper("p4", "2022-12-31", proceeding="VENA 2023"),
    paper("p5", None),
    paper("p6", "2023-02-10", proceeding="VENA 2023"),
]
LINKS = [
    link("p1", "a/x"),
    link("p1", "a/y"),
    link("p2", "a/x"),
    link("p3", "https://forge.example/b/z"),
    link("p3", "d"),
    link("p4", "c/old"),
    link("p9", "e/orphan"),
]
FILES = [
    repo_file(
        "a/x", "torch==1.0\nnumpy >= 1\r\n# c\n\n-r base.txt\npandas~=2.0\ntorch"
    ),
    pyproject("a/x", "torch", "numpy"),
    pyproject("a/y", "torch", "numpy"),
]
EVENTS = [
    event("a/x", "2023-01-31 23:59:59"),
    event("a/x", "2023-02-01 00:00"),
    event("a/x", "2023-02-01 01:00", "WatchEvent"),
    event("a/y", "2023-02-03 00:00"),
    event("c/old", "2023-02-03 00:00"),
    event("A/X", "2023-02-04 00:00"),
    event("a/y", "2023-03-01 00:00"),
]
EXPECTED_FIRST_RUN_COUNTS = [
    ("paper", 6, 6),
    ("paper_repo", 7, 6),
    ("paper_repo_activity", 5, 2),
    ("paper_repo_deps", 12, 2),
]


@pytest.fixture(scope="module")
def sources(tmp_path_factory) -> Sources:
    folder = tmp_path_factory.mktemp("sources")
    write_rows(folder / "files.parquet", FILES, FILE_SCHEMA)
    return Sources(
        write_dumps(folder / "dumps", PAPERS, LINKS),
        str(folder / "files.parquet"),
        write_archive(folder / "archive", EVENTS),
    )


@pytest.fixture(scope="module")
def filled(spark, sources, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("filled")))
    run_daily(warehouse, sources, RUN_DAY)
    return warehouse


def test_reports_contain_expected_rows_in_display_order(filled):
    assert build_reports(filled) == build_reports(filled)
    actual = {
        report.table.name: to_tuples(report.ordered(filled.read(report.table)))
        for report in REPORTS
    }
    assert actual == {
        "by_conference": [(None, 2), ("VENA 2023", 2), ("VENB 2022 11", 2)],
        "monthly_paper_with_repo_ratio": [
            (None, 1, 0, 0.0),
            (day("2022-12-01"), 1, 1, 1.0),
            (day("2023-01-01"), 2, 2, 1.0),
            (day("2023-02-01"), 2, 1, 0.5),
        ],
        "top_github_paper_publishers": [
            ("a", 2),
            ("b", 1),
            ("c", 1),
            ("d", 1),
            ("e", 1),
        ],
        "top_libs_in_research": [
            ("torch", 5),
            ("-r base.txt", 2),
            ("numpy ", 2),
            ("pandas~", 2),
            ("numpy", 1),
        ],
        "dl_framework_counts": [("torch", 5)],
        "repo_actions": [
            (at("2023-01-01"), "a/x", 2),
            (at("2023-02-01"), "a/x", 2),
            (at("2023-02-01"), "a/y", 1),
        ],
    }
    assert all(filled.describe(report.table)["description"] for report in REPORTS)


def test_build_fails_on_duplicate_keys_but_allows_duplicate_nulls(filled):
    def make_reports_with_duplicates(condition: str):
        def model(papers_df):
            report_df = BY_CONFERENCE.model(papers_df)
            return report_df.union(report_df.where(condition))

        return [replace(BY_CONFERENCE, model=model)]

    assert (
        build_reports(filled, make_reports_with_duplicates("proceeding IS NULL"))[
            0
        ].failures
        == 0
    )
    with pytest.raises(DataTestError, match="2 repeated proceeding"):
        build_reports(filled, make_reports_with_duplicates("true"))


def test_next_daily_run_keeps_dependencies_and_overwrites_activity(warehouse, sources):
    run_daily(warehouse, sources, RUN_DAY)
    assert sorted_rows(profile_tables(warehouse)) == EXPECTED_FIRST_RUN_COUNTS
    run = run_daily(warehouse, sources, day("2023-03-01"))
    assert (run.dependencies.appended_rows, run.activity.stored_rows) == (0, 1)
    folders = {folder.name for folder in Path(warehouse.root).iterdir()}
    assert folders == {
        "_catalog",
        "rejected",
        *(name for name, _, _ in EXPECTED_FIRST_RUN_COUNTS),
    }


@pytest.mark.parametrize(
    "last_step", ["ingest", "create_tables", "dependencies", "activity"]
)
def test_interrupted_first_run_completes_on_retry(warehouse, sources, last_step):
    def interrupt(step: str) -> None:
        if step == last_step:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_daily(warehouse, sources, RUN_DAY, after_step=interrupt)
    run_daily(warehouse, sources, RUN_DAY)
    assert sorted_rows(profile_tables(warehouse)) == EXPECTED_FIRST_RUN_COUNTS


def test_run_day_defaults_to_yesterday(warehouse, sources):
    assert run_daily(warehouse, sources, check_arrival=False).day == utc_yesterday()


@pytest.mark.parametrize(
    "command", ["daily", "activity", "merge-activity", "stage-pushes"]
)
def test_missing_archive_partition_fails_before_any_write(filled, sources, command):
    options = [
        "--warehouse",
        filled.root,
        "--archive",
        sources.archive,
        "--day",
        "2023-03-02",
    ]
    if command == "daily":
        options += ["--dumps", sources.dumps, "--repo-files", sources.repo_files]
    paths_before = set(Path(filled.root).rglob("*"))
    with pytest.raises(DayNotArrivedError):
        main([command, *options])
    assert set(Path(filled.root).rglob("*")) == paths_before


def test_daily_run_cleans_up_intermediate_tables_on_failure_and_success(
    warehouse, sources, tmp_path, left_behind
):
    corrupt_file = tmp_path / f"archive_day={RUN_DAY}" / "events.parquet"
    corrupt_file.parent.mkdir()
    corrupt_file.write_text("made up for the test: not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_daily(warehouse, replace(sources, archive=str(tmp_path)), RUN_DAY)
    assert not left_behind()
    run_daily(warehouse, sources, RUN_DAY)
    assert not left_behind()


def test_daily_command_runs_pipeline(warehouse, sources):
    options = ["--dumps", sources.dumps, "--repo-files", sources.repo_files]
    options += ["--archive", sources.archive, "--day", str(RUN_DAY)]
    main(["daily", "--warehouse", warehouse.root, *options, "--reports"])
    assert sorted_rows(profile_tables(warehouse)) == EXPECTED_FIRST_RUN_COUNTS
    changes_df = warehouse.sql("FROM {report_change}").where(
        "model = 'dl_framework_counts'"
    )
    assert sorted_rows(changes_df) == [
        ("dl_framework_counts", None, "torch", "repo_count", None, 5)
    ]


def test_maintenance_commands(spark, warehouse, sources, tmp_path, capsys):
    def run_cli(*args: str) -> None:
        main([*args, "--warehouse", warehouse.root])

    write_rows(
        tmp_path / "fetches",
        [fetch(pyproject("a/y", "keras"), "2023-10-02")],
        FETCH_SCHEMA,
    )
    fetch_options = (
        "--repo-files",
        sources.repo_files,
        "--fetches",
        str(tmp_path / "fetches"),
    )
    run_daily(warehouse, sources, RUN_DAY)
    run_cli("publish", "--database", "maintained")
    run_cli("refresh-dependencies", *fetch_options)
    run_cli("compact", "paper_repo_deps", "paper")
    refreshed_df = spark.table("maintained.paper_repo_deps").where("repo_url LIKE '%y'")
    assert sorted_rows(refreshed_df.select("repo_dep")) == [("keras",)]
    run_cli("library-history", *fetch_options)
    assert sorted_rows(
        warehouse.sql("SELECT count(valid_to) FROM {library_history}")
    ) == [(2,)]
    run_cli("unused", "paper_repo_deps")
    assert capsys.readouterr().out.count("paper_repo_deps/write=") >= 1


def test_each_job_has_cli_command(spark, warehouse, sources, capsys):
    def run_cli(*args: str) -> None:
        main([*args, "--warehouse", warehouse.root])

    archive_options = ("--archive", sources.archive, "--day", "2023-02-03")
    run_cli("ingest", "--dumps", sources.dumps)
    run_cli("dependencies", "--repo-files", sources.repo_files)
    run_cli("activity", *archive_options)
    assert sorted_rows(profile_tables(warehouse)) == EXPECTED_FIRST_RUN_COUNTS
    run_cli("census")
    assert "paper_repo_deps" in capsys.readouterr().out

    run_cli(
        "sql",
        "SELECT max(repo_dep) FROM {paper} JOIN {paper_repo_deps} USING (paper_url)",
    )
    assert "torch" in capsys.readouterr().out

    run_cli("reports", "--only", "dl_framework_counts", "--database", "from_command")
    assert sorted_rows(spark.table("from_command.dl_framework_counts")) == [
        ("torch", 5)
    ]
    assert not warehouse.exists(BY_CONFERENCE.table)

    run_cli("stage-pushes", *archive_options, "--backfill")
    run_cli("merge-activity", *archive_options, "--since", "2023-02-01")
    run_cli("history")
    run_cli("stream", "last-push", "--inbox", sources.archive)
    tables = (
        REPO_ACTIVITY,
        PAPER_REPO_ACTIVITY_BY_DAY,
        LINK_HISTORY,
        LastPushStream.table,
    )
    assert [warehouse.read(table).count() for table in tables] == [4, 3, 7, 3]
    run_cli("reports", "--only", "repo_actions", "--all-days")
    assert sorted_rows(warehouse.sql("SELECT sum(push_count) FROM {repo_actions}")) == [
        (3,)
    ]

    run_cli("export-pushes", *archive_options, "--table", "export")
    with pytest.raises(SystemExit, match="already has rows"):
        run_cli("export-pushes", *archive_options, "--table", "export")


def test_named_queries_can_be_listed_and_exported(spark, sources, tmp_path, capsys):
    main(["list"])
    assert "by_conference" in capsys.readouterr().out
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "result")
    main(["convert-dumps", "--dumps", sources.dumps, "--data", data_dir])
    main(["query", "by_conference", "--data", data_dir, "--output", output_dir])
    assert spark.read.parquet(output_dir).count() == 3
