"""Audits of errors in the dependency table that propagate to the library reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, explode, lit, when, zeroifnull

from scholarlake.functions.manifests import library_of
from scholarlake.operators.joins import skew_join
from scholarlake.operators.manifests import preferred_manifests

_LINK = ["paper_url", "repo_url"]


def dependency_drift(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Find links whose stored row count differs from a fresh backfill and classify the cause.

    ``expected`` is the output of `join_manifest_entries` for the current candidates. Daily runs are
    append-only, process one publication date and skip known repositories, which allows this drift:

    withdrawn: the link is no longer a candidate, but its rows remain.
    relisted: the number of duplicates of the paper or link in the snapshots has changed.
    repo_known: the repository was stored for another paper, so no run will add this link.
    listed_late: the link arrived after its paper's publication date; a catch-up run adds it.
    """
    expected_rows = zeroifnull(col("copies") * array_size("entries")).alias(
        "expected_rows"
    )
    mismatches = (
        stored.select(
            *_LINK, lit(1).alias("stored_rows"), lit(0).alias("expected_rows")
        )
        .unionByName(
            expected.select(*_LINK, lit(0).alias("stored_rows"), expected_rows)
        )
        .groupBy(_LINK)
        .agg(*[F.sum(name).alias(name) for name in ("stored_rows", "expected_rows")])
        .where("stored_rows <> expected_rows")
    )
    known_repos = stored.select("repo_url").distinct().withColumn("known", lit(True))
    cause = (
        when(col("expected_rows") == 0, "withdrawn")
        .when(col("stored_rows") > 0, "relisted")
        .when(col("known"), "repo_known")
        .otherwise("listed_late")
    )
    return skew_join(mismatches, known_repos, "repo_url", "left").select(
        *mismatches.columns, cause.alias("cause")
    )


def library_spellings(files: DataFrame) -> DataFrame:
    """Count manifest entries and distinct spellings per library, with the non-canonical share.

    The reports group entries by exact text, so that share is missing from the library's count.
    """
    entries = preferred_manifests(files).select(explode("entries").alias("entry"))
    spellings = (
        entries.groupBy("entry").count().withColumn("library", library_of("entry"))
    )
    canonical_count = when(col("entry") == col("library"), col("count")).otherwise(0)
    library_counts = spellings.groupBy("library").agg(
        F.sum("count").alias("entry_count"),
        count("*").alias("spelling_count"),
        F.sum(canonical_count).alias("plain_count"),
    )
    missed_share = (col("entry_count") - col("plain_count")) / col("entry_count")
    return library_counts.where("library <> ''").withColumn(
        "missed_share", missed_share
    )
