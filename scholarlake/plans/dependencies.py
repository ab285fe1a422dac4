"""Extract the dependencies of paper repositories from their manifests."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, size, xxhash64, zeroifnull

from scholarlake.operators.copies import expanded
from scholarlake.operators.dependencies import (
    candidate_links,
    explode_dependencies,
    join_manifest_entries,
    exclude_stored_repos,
)
from scholarlake.operators.joins import bloom_prefilter
from scholarlake.operators.manifests import PyprojectMode, preferred_manifests
from scholarlake.sources.archive import DayRange
from scholarlake.sources.catalogue import Catalogue
from scholarlake.sources.scratch import staged, staged_measured
from scholarlake.sources.tables import CHANGED_MANIFEST, PAPER_REPO_DEPS
from scholarlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DependencyRun:
    """Summary of a dependency load; ``paths`` lists the table paths that the run appended."""

    dates: DayRange
    candidates: int
    appended_rows: int
    paths: list[str]


def append_dependencies(
    warehouse: Warehouse,
    catalogue: Catalogue,
    files: DataFrame,
    dates: DayRange,
    *,
    mode: PyprojectMode = PyprojectMode.SECTIONS,
    commits: int = 1,
    after_commit: Callable[[int], None] = lambda appended_rows: None,
) -> DependencyRun:
    """Append to paper_repo_deps for papers in a date range, skipping repositories already loaded.

    Reruns, even over a wider range, therefore never duplicate rows. Commits are atomic, so a
    repository is loaded for all of its candidate links or none. A long backfill can be split into
    several ``commits`` so that a failure loses only the one in progress. ``after_commit`` is called
    with the cumulative number of appended rows.
    """
    if commits < 1:
        raise ValueError("commits must be at least 1")
    warehouse.create(PAPER_REPO_DEPS)
    paths_before = len(warehouse.paths(PAPER_REPO_DEPS))
    row_count = 0
    candidates = candidate_links(catalogue.papers, catalogue.links, dates)
    if paths_before:
        candidates = exclude_stored_repos(candidates, warehouse.read(PAPER_REPO_DEPS))
    with staged_measured(candidates, zeroifnull(F.sum("copies"))) as (
        candidates,
        total,
    ):
        log.info("%d candidate links for papers dated %s", total, dates)
        for commit in range(commits):
            batch_links = candidates.where(_is_in_commit(commit, commits, "root_url"))
            batch_files = files.where(_is_in_commit(commit, commits, "repo_url"))
            with rows_of_links(batch_links, batch_files, mode) as deps:
                row_count += warehouse.append(PAPER_REPO_DEPS, deps)
            log.info(
                "commit %d of %d: %d rows appended so far",
                commit + 1,
                commits,
                row_count,
            )
            after_commit(row_count)
    warehouse.mark_loaded(PAPER_REPO_DEPS, covers=str(dates))
    return DependencyRun(
        dates, total, row_count, warehouse.paths(PAPER_REPO_DEPS)[paths_before:]
    )


def update_dependencies(
    warehouse: Warehouse,
    catalogue: Catalogue,
    files: DataFrame,
    run_day: date,
    mode: PyprojectMode = PyprojectMode.SECTIONS,
) -> DependencyRun:
    """Load the run day's papers, or backfill all tracked papers if no run has completed yet."""
    start = run_day if warehouse.is_loaded(PAPER_REPO_DEPS) else catalogue.tracked_since
    return append_dependencies(
        warehouse, catalogue, files, DayRange(start, run_day), mode=mode
    )


def rebuild_dependencies(
    warehouse: Warehouse,
    catalogue: Catalogue,
    files: DataFrame,
    dates: DayRange,
    *,
    mode: PyprojectMode = PyprojectMode.SECTIONS,
) -> int:
    """Overwrite paper_repo_deps with a full backfill and return the number of rows written.

    Only a rebuild drops withdrawn links and adds newer papers for repositories already loaded.
    It also clears the refresh state, so the next refresh reapplies every changed manifest.
    """
    if warehouse.exists(CHANGED_MANIFEST):
        warehouse.replace(CHANGED_MANIFEST, warehouse.read(CHANGED_MANIFEST, paths=[]))
    candidates = candidate_links(catalogue.papers, catalogue.links, dates)
    with staged(candidates) as candidates, rows_of_links(
        candidates, files, mode
    ) as deps:
        row_count = warehouse.replace(PAPER_REPO_DEPS, deps, covers=str(dates))
    log.info("%s: rebuilt with %d rows", PAPER_REPO_DEPS.name, row_count)
    return row_count


@contextmanager
def rows_of_links(
    candidates: DataFrame, files: DataFrame, mode: PyprojectMode
) -> Iterator[DataFrame]:
    """Yield paper_repo_deps rows for materialised `candidate_links`. Valid only within the context.

    Files with no matching candidate (nearly all on a daily run) are filtered out before decoding.
    """
    join_keys = candidates.select(col("root_url").alias("repo_url"))
    manifests = preferred_manifests(bloom_prefilter(files, join_keys, "repo_url"), mode)
    matched = join_manifest_entries(candidates, manifests).where(size("entries") > 0)
    with expanded(matched, rows_each=size("entries")) as links:
        yield explode_dependencies(links)


def _is_in_commit(commit_index: int, commits: int, root_url_col: str) -> Column:
    """Return a predicate that hash-partitions repositories so each is in exactly one commit."""
    if commits == 1:
        return lit(True)
    return pmod(xxhash64(root_url_col), lit(commits)) == commit_index
