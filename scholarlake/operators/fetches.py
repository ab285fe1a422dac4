"""Manifest history, built from the initially fetched files and later fetch responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
    when,
)

from scholarlake.functions.manifests import PYPROJECT, REQUIREMENTS, extract_libraries
from scholarlake.operators.joins import skew_join
from scholarlake.operators.manifests import parsed_manifests
from scholarlake.operators.timeline import with_nearest_non_null
from scholarlake.session import shuffle_partitions

# HTTP statuses that indicate whether a file exists; any other status is a failed request.
_FOUND, _ABSENT = 200, 404


def file_versions(files: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return all file versions. fetched_at is null for the first, and content for a deletion."""
    responses = fetches.where(col("status").isin(_FOUND, _ABSENT))
    responses = responses.withColumn(
        "content", when(col("status") == _FOUND, col("content"))
    )
    return files.unionByName(responses.drop("status"), allowMissingColumns=True)


def current_files(files: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the latest of each file's `file_versions`, with the same columns as ``files``."""
    latest = F.max(struct("fetched_at", "encoding", "content")).alias("latest")
    per_file = file_versions(files, fetches).groupBy("repo_url", "path").agg(latest)
    return per_file.select("repo_url", "path", "latest.encoding", "latest.content")


def build_fetch_snapshots(
    files: DataFrame, fetches: DataFrame, skewed: bool = True
) -> DataFrame:
    """Build a snapshot of ``requirements`` and ``pyproject`` per repo_url and fetched_at.

    Each is null without a valid response, and has null ``libraries`` if the file is missing or
    unreadable. With ``skewed=False`` the data is partitioned by repository. `library_changes` and
    `library_periods`, given the same flag, reuse that partitioning without a shuffle or
    materialization.
    """
    parsed = parsed_manifests(file_versions(files, fetches))
    parsed = parsed.withColumn(
        "answer", struct(extract_libraries("entries").alias("libraries"))
    )
    responses = parsed.select(
        "repo_url",
        "fetched_at",
        when(col("path") == REQUIREMENTS, col("answer")).alias("requirements"),
        when(col("path") == PYPROJECT, col("answer")).alias("pyproject"),
    )
    if not skewed:
        responses = responses.repartition(
            shuffle_partitions(files.sparkSession), "repo_url"
        )
    return responses.groupBy("repo_url", "fetched_at").agg(
        F.max("requirements").alias("requirements"),
        F.max("pyproject").alias("pyproject"),
    )


def library_changes(snapshots: DataFrame, skewed: bool = True) -> DataFrame:
    """Return one row for each time a repository added (``is_added``) or removed a library.

    ``snapshots`` comes from `build_fetch_snapshots`. If ``skewed`` is true, it is scanned
    multiple times, so materialize it first.
    """
    lag_cols = {"old_requirements": "requirements", "old_pyproject": "pyproject"}
    lagged = with_nearest_non_null(
        snapshots, ["repo_url"], "fetched_at", lag_cols, skewed=skewed
    )
    before = _preferred_libraries(*map(col, lag_cols))
    after = _preferred_libraries(*(coalesce(new, old) for old, new in lag_cols.items()))

    def tag_changes(libraries: Column, is_added: bool) -> Column:
        flag = lit(is_added).alias("is_added")
        return transform(
            libraries, lambda library: struct(library.alias("library"), flag)
        )

    added = array_except(after, before)
    removed = array_except(before, after)
    changes = inline(concat(tag_changes(added, True), tag_changes(removed, False)))
    return lagged.select("repo_url", "fetched_at", changes)


def library_periods(changes: DataFrame, skewed: bool = True) -> DataFrame:
    """Return a validity interval for each continuous use of a library by a repository.

    valid_from is null for the initial snapshot, and valid_to is null while still in use. If
    ``skewed`` is true, the `library_changes` are scanned multiple times, so materialize them first.
    """
    keys = ["repo_url", "library"]
    lead_cols = {"valid_to": "fetched_at"}
    spans = with_nearest_non_null(
        changes, keys, "fetched_at", lead_cols, ahead=True, skewed=skewed
    )
    periods = spans.where("is_added")
    return periods.select(*keys, col("fetched_at").alias("valid_from"), "valid_to")


def count_library_migrations(periods: DataFrame) -> DataFrame:
    """Count the repositories that removed one library and added another in the same snapshot.

    reverse_count counts the opposite migration, and move_share is the share of all repositories
    that ever removed from_library. ``periods`` is scanned multiple times, so materialize it first.
    """
    removed = periods.selectExpr(
        "repo_url", "valid_to AS at", "library AS from_library"
    ).dropna()
    added = periods.selectExpr(
        "repo_url", "valid_from AS at", "library AS to_library"
    ).dropna()
    migrations = _count_bidirectional_migrations(
        skew_join(removed, added, ["repo_url", "at"])
    )
    removals = removed.groupBy("from_library").agg(
        count_distinct("repo_url").alias("leavers")
    )
    share = (col("repo_count") / col("leavers")).alias("move_share")
    return skew_join(migrations, removals, "from_library").select(
        *migrations.columns, share
    )


def _count_bidirectional_migrations(migrations: DataFrame) -> DataFrame:
    """Count the repositories migrating in each direction per from_library and to_library.

    Both directions are aggregated under the unordered pair, which avoids a self-join.
    """
    old = col("from_library")
    new = col("to_library")
    pair_counts = (
        migrations.select(old, new, "repo_url")
        .distinct()
        .groupBy(least(old, new).alias("one"), greatest(old, new).alias("other"))
        .agg(count_if(old <= new).alias("forth"), count_if(old >= new).alias("back"))
    )
    from_library = explode(array_distinct(array("one", "other")))
    directed = pair_counts.withColumn("from_library", from_library).selectExpr(
        "from_library",
        "if(from_library = one, other, one) AS to_library",
        "if(from_library = one, forth, back) AS repo_count",
        "if(from_library = one, back, forth) AS reverse_count",
    )
    return directed.where("repo_count > 0")


def _preferred_libraries(requirements: Column, pyproject: Column) -> Column:
    return coalesce(requirements["libraries"], pyproject["libraries"], array())
