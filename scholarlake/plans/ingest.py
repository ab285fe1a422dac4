"""Ingest the daily dumps. Each is a full snapshot, so it overwrites its table."""

from __future__ import annotations

from functools import partial

from scholarlake.operators.papers import with_typed_date
from scholarlake.plans.loading import LoadResult, PendingLoad
from scholarlake.session import concurrently
from scholarlake.sources.dumps import (
    LINK_DUMP_SCHEMA,
    PAPER_DUMP_SCHEMA,
    PAPER_LISTING_SCHEMA,
    parse_dump,
)
from scholarlake.sources.lake import Lake
from scholarlake.sources.scratch import staging_folder
from scholarlake.sources.tables import PAPER, PAPER_REPO
from scholarlake.sources.warehouse import Warehouse

# Each glob matches a dump's gzip file or a directory of gzip part files.
_PAPERS_GLOB = "papers*"
_LINKS_GLOB = "links*"


def ingest_papers(warehouse: Warehouse, dump_dir: str) -> LoadResult:
    """Overwrite the paper table, parsing dates and quarantining rows without a paper_url."""
    with warehouse.draft(PAPER) as staged_write:
        return _write_papers(PendingLoad(warehouse, staged_write), dump_dir).publish()


def ingest_links(warehouse: Warehouse, dump_dir: str) -> LoadResult:
    """Overwrite the paper_repo table, quarantining rows that are missing either URL."""
    with warehouse.draft(PAPER_REPO) as staged_write:
        return _write_links(PendingLoad(warehouse, staged_write), dump_dir).publish()


def ingest_dumps(warehouse: Warehouse, dump_dir: str) -> list[LoadResult]:
    """Stage both dumps concurrently, and publish the tables only after both are fully read."""
    with warehouse.draft(PAPER) as staged_papers, warehouse.draft(
        PAPER_REPO
    ) as staged_links:
        jobs = [
            partial(_write_papers, PendingLoad(warehouse, staged_papers), dump_dir),
            partial(_write_links, PendingLoad(warehouse, staged_links), dump_dir),
        ]
        return [load.publish() for load in concurrently(warehouse.spark, jobs)]


def convert_dumps(lake: Lake, dump_dir: str) -> None:
    """Write both raw dumps, with all columns, as Parquet to a data directory that has no dumps."""
    spark = lake.spark
    dumps = {
        "paper_dump": (_PAPERS_GLOB, PAPER_DUMP_SCHEMA),
        "link_dump": (_LINKS_GLOB, LINK_DUMP_SCHEMA),
    }

    def convert(file_glob: str, schema: str, output_path: str) -> None:
        pattern = f"{dump_dir}/{file_glob}"
        parse_dump(
            spark,
            pattern,
            schema,
            lambda df: df.write.parquet(output_path, "overwrite"),
        )

    with staging_folder(spark) as staging:
        concurrently(
            spark,
            [partial(convert, *dumps[name], f"{staging}/{name}") for name in dumps],
        )
        for name in dumps:
            spark.read.parquet(f"{staging}/{name}").write.parquet(
                lake.dump_location(name)
            )


def _write_papers(load: PendingLoad, dump_dir: str) -> PendingLoad:
    spark = load.warehouse.spark
    pattern = f"{dump_dir}/{_PAPERS_GLOB}"
    parse_dump(
        spark, pattern, PAPER_LISTING_SCHEMA, lambda df: load.write(with_typed_date(df))
    )
    return load


def _write_links(load: PendingLoad, dump_dir: str) -> PendingLoad:
    parse_dump(
        load.warehouse.spark, f"{dump_dir}/{_LINKS_GLOB}", LINK_DUMP_SCHEMA, load.write
    )
    return load
