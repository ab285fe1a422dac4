"""Data quality audits for papers, their links and the linked repositories' manifests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    trim,
    when,
    xxhash64,
)

from scholarlake.functions.dates import month_of, parse_date
from scholarlake.functions.manifests import PYPROJECT, REQUIREMENTS
from scholarlake.functions.urls import url_host
from scholarlake.operators.joins import skew_join
from scholarlake.operators.links import repos_by_group
from scholarlake.operators.manifests import preferred_manifests
from scholarlake.operators.papers import paper_counts, with_code_flags
from scholarlake.sources.tables import PAPER

_COMPARED_COLUMNS = [name for name in PAPER.columns if name != "paper_url"]


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the papers that were added, removed or changed between two snapshots.

    A column counts as changed if its set of values across a paper's rows differs. Values are
    compared by 64-bit hash to avoid shuffling abstracts. Only the few papers with a row present
    in just one snapshot are unpivoted for column-level comparison.
    """
    hashes = [xxhash64(name).alias(name) for name in _COMPARED_COLUMNS]
    hashed_rows = old.select(
        "paper_url", *hashes, lit(False).alias("is_new")
    ).unionByName(new.select("paper_url", *hashes, lit(True).alias("is_new")))
    row_versions = hashed_rows.groupBy("paper_url", *_COMPARED_COLUMNS).agg(
        bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new")
    )
    is_unmatched = col("in_old") != col("in_new")
    presence_flags = [bool_or(flag).alias(flag) for flag in ("in_old", "in_new")]
    candidates = row_versions.where(is_unmatched).select("paper_url").distinct()
    column_values = (
        skew_join(row_versions, candidates, "paper_url", "left_semi")
        .unpivot(
            ["paper_url", "in_old", "in_new"], _COMPARED_COLUMNS, "column", "value"
        )
        .groupBy("paper_url", "column", "value")
        .agg(*presence_flags)
    )
    changed_cols = [
        when(bool_or(is_unmatched & (col("column") == name)), name)
        for name in sorted(_COMPARED_COLUMNS)
    ]
    diffs = column_values.groupBy("paper_url").agg(
        *presence_flags, concat_ws(",", *changed_cols).alias("names")
    )
    change_type = when(~col("in_old"), "added").when(~col("in_new"), "removed")
    return diffs.where("names <> ''").select(
        "paper_url",
        change_type.otherwise("changed").alias("change"),
        when(~is_unmatched, col("names")).alias("changed_columns"),
    )


def audit_date_formats(
    snapshot: DataFrame, links: DataFrame, snapshot_date: date
) -> DataFrame:
    """Count rows, papers and papers with code for each date format in the raw snapshot.

    Undated papers are never tracked. Daily runs miss year-only and month-only dates, which parse
    as the first day of the period, and process future-dated papers only once that date is reached.
    """
    raw_date = col("date")
    parsed_date = col("day")
    date_format = (
        when(raw_date.isNull() | (trim(raw_date) == ""), "missing")
        .when(parsed_date.isNull(), "unreadable")
        .when(parsed_date > snapshot_date, "future")
        .when(~raw_date.contains("-"), "year_only")
        .when(~raw_date.like("%-%-%"), "month_only")
        .otherwise("full")
    )
    valid_rows = snapshot.where(PAPER.accepts()).withColumn("day", parse_date(raw_date))
    papers = with_code_flags(
        valid_rows.groupBy("paper_url", date_format.alias("form")).count(), links
    )
    return papers.groupBy("form").agg(
        F.sum("count").alias("row_count"), *paper_counts()
    )


def links_by_host(papers: DataFrame, links: DataFrame) -> DataFrame:
    """Count total, usable, orphaned and mutually referenced links per host."""
    known_papers = papers.select("paper_url").distinct().withColumn("known", lit(True))
    host_counts = (
        skew_join(links, known_papers, "paper_url", "left")
        .groupBy(url_host(col("repo_url")).alias("host"))
        .agg(
            count("*").alias("link_count"),
            count("name").alias("named_count"),
            count_if(col("known").isNull()).alias("orphan_count"),
            count_if(expr("mentioned_in_paper AND mentioned_in_github")).alias(
                "mutual_count"
            ),
        )
    )
    share = (col("link_count") / links.agg(count("*")).scalar()).alias("link_share")
    return host_counts.select(
        "host", "link_count", share, "named_count", "orphan_count", "mutual_count"
    )


def manifest_coverage(
    papers: DataFrame, links: DataFrame, files: DataFrame
) -> DataFrame:
    """Count repositories by manifest type for each publication month."""
    paper_months = papers.select(
        "paper_url", month_of("date").alias("month")
    ).distinct()
    manifests = preferred_manifests(files).select(
        col("repo_url").alias("root_url"),
        coalesce("path", lit("unreadable")).alias("kind"),
    )
    manifest_type = col("kind")
    return (
        repos_by_group(paper_months, links, "month", "root_url")
        .join(manifests, "root_url", "left")
        .groupBy("month")
        .agg(
            count("*").alias("repo_count"),
            count_if(manifest_type == REQUIREMENTS).alias("requirements_count"),
            count_if(manifest_type == PYPROJECT).alias("pyproject_count"),
            count_if(manifest_type == "unreadable").alias("unreadable_count"),
            count_if(manifest_type.isNull()).alias("missing_count"),
        )
    )
