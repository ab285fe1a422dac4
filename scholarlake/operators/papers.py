"""Transformations on the paper catalogue. A paper is keyed by paper_url and may have many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    lower,
    sort_array,
    trim,
    try_divide,
)

from scholarlake.functions.dates import parse_date
from scholarlake.operators.joins import skew_join


def with_typed_date(raw_papers: DataFrame) -> DataFrame:
    """Parse the date string column; rows with an invalid value are kept with a null date."""
    return raw_papers.withColumn("date", parse_date("date"))


def publication_days(papers: DataFrame) -> DataFrame:
    """Return one row per paper with its earliest date, or null if it has none."""
    return papers.groupBy("paper_url").agg(F.min("date").alias("date"))


def paper_terms(papers: DataFrame, terms: Column) -> DataFrame:
    """Return each paper's earliest date and the sorted, distinct ``terms`` across its rows."""
    term = explode_outer(array_distinct(terms)).alias("term")
    exploded = papers.select("paper_url", "date", term)
    return exploded.groupBy("paper_url").agg(
        F.min("date").alias("date"), sort_array(collect_set("term")).alias("terms")
    )


def paper_tasks(papers: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return distinct rows of paper_url, any extra columns and the trimmed, lowercased task."""
    exploded = papers.select("paper_url", *extra_cols, explode("tasks").alias("task"))
    return (
        exploded.withColumn("task", lower(trim("task"))).where("task <> ''").distinct()
    )


def paper_authors(papers: DataFrame) -> DataFrame:
    """Return distinct (paper_url, author) pairs, with names trimmed but otherwise unchanged."""
    exploded = papers.select("paper_url", explode("authors").alias("author"))
    return (
        exploded.withColumn("author", trim("author")).where("author <> ''").distinct()
    )


def with_code_flags(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add has_code (the paper has a link) and has_own_code (a link is mentioned in the paper)."""
    flags = links.groupBy("paper_url").agg(
        lit(True).alias("has_code"), bool_or("mentioned_in_paper").alias("has_own_code")
    )
    return skew_join(df, flags, "paper_url", "left").fillna(
        False, ["has_code", "has_own_code"]
    )


def paper_counts() -> list[Column]:
    """Return count aggregates for groups with one row per paper, flagged by `with_code_flags`."""
    return [
        count("*").alias("paper_count"),
        count_if("has_code").alias("paper_with_repo_count"),
    ]


def code_ratio() -> Column:
    """Compute the share of papers with code from the `paper_counts` columns."""
    return try_divide("paper_with_repo_count", "paper_count").alias(
        "paper_with_repo_ratio"
    )
