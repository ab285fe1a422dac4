"""Build and query a warehouse of research papers and their code."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scholarlake.operators.manifests import PyprojectMode
from scholarlake.plans import activity, history, manifest_changes
from scholarlake.plans.census import profile_tables
from scholarlake.plans.compaction import TARGET_BYTES, compact_tables
from scholarlake.plans.daily import Sources, run_daily, utc_today, utc_yesterday
from scholarlake.plans.dependencies import append_dependencies, rebuild_dependencies
from scholarlake.plans.ingest import convert_dumps, ingest_dumps
from scholarlake.plans.sql_access import publish_core_tables
from scholarlake.registry import named_queries
from scholarlake.reports.build import build_reports
from scholarlake.reports.changes import run_daily_with_reports
from scholarlake.reports.definitions import REPORTS
from scholarlake.session import build_session
from scholarlake.sources.archive import (
    DayRange,
    read_file_fetches,
    read_repo_files,
    require_day,
)
from scholarlake.sources.catalogue import Catalogue
from scholarlake.sources.lake import Lake
from scholarlake.sources.warehouse import Warehouse
from scholarlake.streaming.inbox import event_stream, repo_file_stream
from scholarlake.streaming.libraries import LibraryCountStream
from scholarlake.streaming.pushes import ActivityStream, PushDedupStream
from scholarlake.streaming.repos import LastPushStream, RepoActionsStream
from scholarlake.streaming.windows import PushSessionStream, TrendingRepoStream

_CATALOGUE_STREAMS = {
    "activity": ActivityStream,
    "repo-actions": RepoActionsStream,
    "last-push": LastPushStream,
    "sessions": PushSessionStream,
    "trending": TrendingRepoStream,
}

_DAY = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_SHARED_OPTIONS = {
    "--warehouse": {"required": True, "help": "folder of the warehouse tables"},
    "--dumps": {
        "required": True,
        "help": "folder with the gzip JSON dumps papers* and links*",
    },
    "--data": {"required": True, "help": "data folder: the inputs as Parquet"},
    "--archive": {"required": True, "help": "the event archive (Parquet)"},
    "--repo-files": {
        "required": True,
        "help": "the fetched repository files (Parquet)",
    },
    "--fetches": {
        "required": True,
        "help": "the answers to later requests for files (Parquet)",
    },
    "--output": {"help": "write all rows to this new folder (default: show some)"},
    "--day": {**_DAY, "help": "the day to run for (default: yesterday in UTC)"},
    "--first-date": {**_DAY, "help": "of the papers (default: the first tracked day)"},
    "--last-date": {**_DAY, "help": "of the papers (default: today in UTC)"},
    "--pyproject-mode": {
        "choices": [mode.value for mode in PyprojectMode],
        "default": PyprojectMode.SECTIONS.value,
        "help": "how pyproject files are read (default: %(default)s)",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scholarlake").setLevel(logging.INFO)
    args.run(args)


def _run_daily(args: Namespace) -> None:
    """Ingest the dumps, then update dependencies and activity; safe to start again."""
    sources = Sources(args.dumps, args.repo_files, args.archive)
    run = run_daily_with_reports if args.reports else run_daily
    run(
        _open_warehouse(args),
        sources,
        _resolve_day(args),
        mode=PyprojectMode(args.pyproject_mode),
    )


def _ingest(args: Namespace) -> None:
    """Overwrite the paper and paper_repo tables from the dumps."""
    ingest_dumps(_open_warehouse(args), args.dumps)


def _append_dependencies(args: Namespace) -> None:
    """Append the missing dependencies of the papers dated in a range."""
    warehouse = _open_warehouse(args)
    catalogue = Catalogue.stored_in(warehouse)
    files = read_repo_files(warehouse.spark, args.repo_files)
    dates = _resolve_paper_date_range(args, catalogue)
    mode = PyprojectMode(args.pyproject_mode)
    if args.rebuild:
        rebuild_dependencies(warehouse, catalogue, files, dates, mode=mode)
    else:
        append_dependencies(
            warehouse, catalogue, files, dates, mode=mode, commits=args.commits
        )


def _refresh_dependencies(args: Namespace) -> None:
    """Replace the stored dependencies of the repositories whose manifest has changed."""
    warehouse = _open_warehouse(args)
    catalogue = Catalogue.stored_in(warehouse)
    dates = _resolve_paper_date_range(args, catalogue)
    mode = PyprojectMode(args.pyproject_mode)
    manifest_changes.refresh_dependencies(
        warehouse, catalogue, *_fetched(args), dates, mode
    )


def _rebuild_library_history(args: Namespace) -> None:
    """Rebuild the history table of library usage intervals per repository."""
    manifest_changes.store_library_history(_open_warehouse(args), *_fetched(args))


def _load_activity(args: Namespace) -> None:
    """Overwrite paper_repo_activity with the day's pushes, or backfill the year on a first run."""
    warehouse = _open_warehouse(args)
    catalogue = Catalogue.stored_in(warehouse)
    activity.refresh_activity_if_available(
        warehouse, catalogue, args.archive, _resolve_day(args)
    )


def _merge_activity(args: Namespace) -> None:
    """Merge one or more days into the cumulative activity table, preserving all other days."""
    warehouse = _open_warehouse(args)
    days = DayRange(args.since or _resolve_day(args), _resolve_arrived_day(args))
    activity.merge_activity(
        warehouse, Catalogue.stored_in(warehouse), args.archive, days
    )


def _stage_pushes(args: Namespace) -> None:
    """Overwrite repo_activity with the pushes to all repositories."""
    day = _resolve_arrived_day(args)
    activity.stage_pushes(
        _open_warehouse(args), args.archive, day, backfill=args.backfill
    )


def _export_pushes(args: Namespace) -> None:
    """Export a day's pushes to a new or empty table."""
    target = activity.push_export_table(args.table)
    if not activity.export_pushes(
        _open_warehouse(args), args.archive, _resolve_arrived_day(args), target
    ):
        raise SystemExit(f"{args.table} already has rows; nothing was written")


def _merge_history(args: Namespace) -> None:
    """Merge the ingested papers and links into their history tables."""
    warehouse = _open_warehouse(args)
    catalogue = Catalogue.stored_in(warehouse)
    history.merge_papers(warehouse, catalogue.papers, _resolve_day(args))
    history.merge_links(warehouse, catalogue.links, _resolve_day(args))


def _build_reports(args: Namespace) -> None:
    """Rebuild and validate the report tables."""
    selected = [
        report for report in REPORTS if not args.only or report.table.name in args.only
    ]
    if args.all_days:
        selected = [report.over_all_days() for report in selected]
    build_reports(_open_warehouse(args), selected, args.database)


def _publish(args: Namespace) -> None:
    """Register the four core tables in a SQL database."""
    publish_core_tables(_open_warehouse(args), args.database)


def _compact(args: Namespace) -> None:
    """Compact small files in the given tables without changing their data."""
    warehouse = _open_warehouse(args)
    compact_tables(
        warehouse, list(map(warehouse.declared, args.tables)), args.target_bytes
    )


def _list_unused_folders(args: Namespace) -> None:
    """List table directories superseded by later writes."""
    warehouse = _open_warehouse(args)
    for table in map(warehouse.declared, args.tables):
        for folder in warehouse.unused_folders(table):
            print(folder)


def _show_row_counts(args: Namespace) -> None:
    """Show row counts for the core tables."""
    profile_tables(_open_warehouse(args)).show(truncate=False)


def _run_sql(args: Namespace) -> None:
    """Run Spark SQL against the warehouse, with table names in braces."""
    _write_or_show(_open_warehouse(args).sql(args.statement), args.output)


def _run_stream(args: Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in a directory."""
    warehouse = _open_warehouse(args)
    read_stream = event_stream
    if args.job == "library-counts":
        job = LibraryCountStream(warehouse)
        read_stream = repo_file_stream
    elif args.job == "pushes":
        job = PushDedupStream(warehouse)
    else:
        job = _CATALOGUE_STREAMS[args.job](warehouse, Catalogue.stored_in(warehouse))
    stream = read_stream(warehouse.spark, args.inbox, args.files_per_batch)
    job.start(stream, args.every).awaitTermination()


def _convert_dumps(args: Namespace) -> None:
    """Convert the dumps to Parquet in a data directory for use by the named queries."""
    convert_dumps(
        Lake(_create_session(args), args.data, day_before=args.day_before), args.dumps
    )


def _run_query(args: Namespace) -> None:
    """Run a named query against a data directory."""
    _write_or_show(
        named_queries()[args.name](_create_session(args), args.data), args.output
    )


def _list_queries(args: Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _create_session(args: Namespace) -> SparkSession:
    return build_session(f"scholarlake {args.command}")


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_create_session(args), args.warehouse)


def _resolve_day(args: Namespace) -> date:
    return args.day or utc_yesterday()


def _resolve_arrived_day(args: Namespace) -> date:
    require_day(_create_session(args), args.archive, _resolve_day(args))
    return _resolve_day(args)


def _resolve_paper_date_range(args: Namespace, catalogue: Catalogue) -> DayRange:
    return DayRange(
        args.first_date or catalogue.tracked_since, args.last_date or utc_today()
    )


def _fetched(args: Namespace) -> tuple[DataFrame, DataFrame]:
    spark = _create_session(args)
    return read_repo_files(spark, args.repo_files), read_file_fetches(
        spark, args.fetches
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="scholarlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_SHARED_OPTIONS[option])
        return subparser

    archive_options = ("--warehouse", "--archive", "--day")
    manifest_options = ("--repo-files", "--pyproject-mode")

    daily = add_command(
        "daily", _run_daily, *archive_options, "--dumps", *manifest_options
    )
    daily.add_argument(
        "--reports", action="store_true", help="then build and compare the reports"
    )
    add_command("ingest", _ingest, "--warehouse", "--dumps")

    dependency_options = (
        "--warehouse",
        *manifest_options,
        "--first-date",
        "--last-date",
    )
    dependencies = add_command(
        "dependencies", _append_dependencies, *dependency_options
    )
    write_mode = dependencies.add_mutually_exclusive_group()
    write_mode.add_argument(
        "--commits", type=int, default=1, help="append in this many parts"
    )
    write_mode.add_argument(
        "--rebuild", action="store_true", help="replace the table instead"
    )
    add_command(
        "refresh-dependencies", _refresh_dependencies, *dependency_options, "--fetches"
    )
    add_command(
        "library-history",
        _rebuild_library_history,
        "--warehouse",
        "--repo-files",
        "--fetches",
    )

    add_command("activity", _load_activity, *archive_options)
    merge = add_command("merge-activity", _merge_activity, *archive_options)
    merge.add_argument("--since", **_DAY, help="also load the days from this one on")
    stage = add_command("stage-pushes", _stage_pushes, *archive_options)
    stage.add_argument(
        "--backfill", action="store_true", help="the whole year up to the day"
    )
    export = add_command("export-pushes", _export_pushes, *archive_options)
    export.add_argument("--table", required=True, help="name of the target table")

    add_command("history", _merge_history, "--warehouse", "--day")
    reports = add_command("reports", _build_reports, "--warehouse")
    reports.add_argument(
        "--only", nargs="+", choices=[report.table.name for report in REPORTS]
    )
    reports.add_argument(
        "--database", help="also register the reports in this SQL database"
    )
    reports.add_argument(
        "--all-days", action="store_true", help="count what merge-activity keeps"
    )
    publish = add_command("publish", _publish, "--warehouse")
    publish.add_argument("--database", required=True, help="name of the SQL database")
    compact = add_command("compact", _compact, "--warehouse")
    compact.add_argument(
        "--target-bytes", type=int, default=TARGET_BYTES, help="default: 128 MiB"
    )
    for table_parser in (
        compact,
        add_command("unused", _list_unused_folders, "--warehouse"),
    ):
        table_parser.add_argument("tables", nargs="+", metavar="TABLE")
    add_command("census", _show_row_counts, "--warehouse")
    sql = add_command("sql", _run_sql, "--warehouse", "--output")
    sql.add_argument("statement", help="such as 'SELECT count(*) FROM {paper}'")

    stream = add_command("stream", _run_stream, "--warehouse")
    stream.add_argument(
        "job", choices=[*_CATALOGUE_STREAMS, "pushes", "library-counts"]
    )
    stream.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--every", help="such as '1 hour' (default: catch up, then stop)"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )

    convert = add_command("convert-dumps", _convert_dumps, "--dumps", "--data")
    convert.add_argument(
        "--day-before", action="store_true", help="as the earlier day's dumps"
    )
    query = add_command("query", _run_query, "--data", "--output")
    query.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="see command list"
    )
    add_command("list", _list_queries)
    return parser
