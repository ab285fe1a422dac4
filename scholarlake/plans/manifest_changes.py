"""Jobs that track manifest changes across fetches."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    input_file_name,
    isnotnull,
    isnull,
    lit,
    when,
)

from scholarlake.operators.dependencies import candidate_links
from scholarlake.operators.fetches import (
    current_files,
    file_versions,
    library_changes,
    library_periods,
    build_fetch_snapshots,
)
from scholarlake.operators.joins import Lookup, skew_join
from scholarlake.operators.links import with_repo_names
from scholarlake.operators.manifests import PyprojectMode, manifest_digests
from scholarlake.operators.timeline import has_hot_key
from scholarlake.plans.dependencies import rows_of_links
from scholarlake.settings import Settings
from scholarlake.sources.archive import DayRange
from scholarlake.sources.catalogue import Catalogue
from scholarlake.sources.scratch import staged, staged_measured
from scholarlake.sources.tables import CHANGED_MANIFEST, PAPER_REPO_DEPS, Field, Table
from scholarlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LIBRARY_HISTORY = Table(
    "library_history",
    "One row per repository, library and unbroken period of use.",
    (
        Field("repo_url", "string", "Root of the repository.", required=True),
        Field("library", "string", "Normalised package name.", required=True),
        Field(
            "valid_from",
            "timestamp",
            "The fetch that first showed it; null from the start.",
        ),
        Field(
            "valid_to",
            "timestamp",
            "The fetch that no longer showed it; null if it lasts.",
        ),
    ),
)


@dataclass(frozen=True)
class RefreshResult:
    changed_repos: int
    rewritten_files: int


def refresh_dependencies(
    warehouse: Warehouse,
    catalogue: Catalogue,
    files: DataFrame,
    fetches: DataFrame,
    dates: DayRange,
    mode: PyprojectMode = PyprojectMode.SECTIONS,
) -> RefreshResult:
    """Replace, in one step, the stored dependencies of the repositories whose manifest changed.

    They get the rows of their links from papers dated in the range, which may be none. Another
    encoding of the same text is no change. The manifests that were applied are remembered, so a
    repeated refresh writes nothing, and an edit that is undone later is undone in the table too.
    """
    warehouse.create(CHANGED_MANIFEST)
    applied = warehouse.read(CHANGED_MANIFEST).selectExpr(
        "root_url", "struct(digest) AS applied"
    )
    stored_digest = when(isnull("applied"), col("first")).otherwise(
        col("applied.digest")
    )
    is_stale = ~stored_digest.eqNullSafe(col("digest"))
    rewritten_count = 0
    with staged(current_files(files, fetches)) as current:
        digests = (
            manifest_digests(current)
            .toDF("root_url", "digest")
            .join(manifest_digests(files).toDF("root_url", "first"), "root_url", "full")
            .join(applied, "root_url", "full")
        )
        with staged_measured(digests, count_if(is_stale)) as (digests, stale_count):
            if stale_count:
                candidates = candidate_links(catalogue.papers, catalogue.links, dates)
                with Lookup.staged(digests.where(is_stale).select("root_url")) as stale:
                    rewritten_count = _replace_rows(
                        warehouse, stale, candidates, current, mode
                    )
                warehouse.replace(
                    CHANGED_MANIFEST, digests.where("digest IS DISTINCT FROM first")
                )
    log.info(
        "%d manifests changed; %d files were rewritten", stale_count, rewritten_count
    )
    return RefreshResult(stale_count, rewritten_count)


def with_refreshed_flag(warehouse: Warehouse) -> DataFrame:
    """Return paper_repo_deps with a ``refreshed`` flag for repositories whose manifest changed."""
    changed = warehouse.read(CHANGED_MANIFEST).select(
        "root_url", lit(True).alias("refreshed")
    )
    flagged = skew_join(
        _with_root_urls(warehouse.read(PAPER_REPO_DEPS)), changed, "root_url", "left"
    )
    return flagged.select(
        *PAPER_REPO_DEPS.columns, isnotnull("refreshed").alias("refreshed")
    )


def store_library_history(
    warehouse: Warehouse, files: DataFrame, fetches: DataFrame
) -> int:
    """Overwrite library_history and return the number of validity periods written.

    Regular repositories are shuffled once, and each is processed from snapshots to periods in a
    single task. Only hot repositories, with too many fetch records for one task, are materialised
    after each step and distributed across tasks.
    """
    is_hot = has_hot_key(file_versions(files, fetches), ["repo_url"])
    snapshots = build_fetch_snapshots(
        files.where(~is_hot), fetches.where(~is_hot), skewed=False
    )
    periods = library_periods(library_changes(snapshots, skewed=False), skewed=False)
    with (
        staged(
            build_fetch_snapshots(files.where(is_hot), fetches.where(is_hot))
        ) as hot_snapshots,
        staged(library_changes(hot_snapshots)) as hot_changes,
    ):
        return warehouse.replace(
            LIBRARY_HISTORY, periods.unionByName(library_periods(hot_changes))
        )


def _replace_rows(
    warehouse: Warehouse,
    stale: Lookup,
    candidates: DataFrame,
    files: DataFrame,
    mode: PyprojectMode,
) -> int:
    """Rewrite only the data files that contain stale repositories and return the file count."""
    table = PAPER_REPO_DEPS
    deps = _with_root_urls(warehouse.read(table).withColumn("file", input_file_name()))
    (file_uris,) = (
        stale.join(deps, "root_url", "left_semi").agg(collect_set("file")).first()
    )
    file_names = set(map(basename, file_uris))
    to_rewrite = [
        file for file in warehouse.files(table) if basename(file) in file_names
    ]
    unchanged = stale.join(
        _with_root_urls(warehouse.read(table, to_rewrite)), "root_url", "left_anti"
    )
    with (
        staged(stale.join(candidates, "root_url", "left_semi")) as links,
        rows_of_links(links, files, mode) as updates,
    ):
        warehouse.replace_files(
            table, unchanged.select(table.columns).unionByName(updates), to_rewrite
        )
    return len(to_rewrite)


def _with_root_urls(dependencies: DataFrame) -> DataFrame:
    return with_repo_names(
        dependencies, Settings.of(dependencies.sparkSession).code_host
    )
