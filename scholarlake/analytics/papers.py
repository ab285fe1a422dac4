"""Code availability of papers by venue, research task and author."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, grouping_id, lit, year

from scholarlake.functions.text import extract_venue
from scholarlake.operators.papers import (
    code_ratio,
    paper_authors,
    paper_counts,
    paper_tasks,
    with_code_flags,
)
from scholarlake.operators.ranking import with_count_rank
from scholarlake.sources.scratch import materialize

# Aggregation levels of the (venue, year) cube, indexed by grouping id.
_CUBE_LEVELS = ["venue_year", "venue", "year", "total"]


def code_ratio_cube(papers: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the share of papers with code by venue and year, with subtotals and a grand total."""
    paper_venues = papers.select(
        "paper_url",
        extract_venue("proceeding").alias("venue"),
        year("date").alias("year"),
    )
    keys = ["paper_url", "has_code"]
    grouping_sets = [[*keys, "venue", "year"], [*keys, "venue"], [*keys, "year"], keys]
    level = lit(_CUBE_LEVELS)[grouping_id()].alias("level")
    deduplicated = (
        with_code_flags(paper_venues, links)
        .groupingSets(grouping_sets, *keys, "venue", "year")
        .agg(level)
    )
    counts = deduplicated.groupBy("level", "venue", "year").agg(*paper_counts())
    return counts.select("*", code_ratio())


def task_code_trends(papers: DataFrame, links: DataFrame) -> DataFrame:
    """Count papers and papers with code per research task and year, with year-over-year growth."""
    tasks = paper_tasks(papers, year("date").alias("year")).where(
        col("year").isNotNull()
    )
    yearly_counts = (
        with_code_flags(tasks, links).groupBy("task", "year").agg(*paper_counts())
    )
    prev_year_window = Window.partitionBy("task").orderBy("year").rangeBetween(-1, -1)
    growth = col("paper_count") / F.sum("paper_count").over(prev_year_window)
    return yearly_counts.withColumn("growth", growth)


def author_code_ranking(papers: DataFrame, links: DataFrame) -> DataFrame:
    """Rank all authors by their number of papers with a linked repository."""
    author_counts = (
        with_code_flags(paper_authors(papers), links)
        .groupBy("author")
        .agg(*paper_counts(), count_if("has_own_code").alias("own_code_count"))
    )
    return with_count_rank(
        materialize(author_counts), "paper_with_repo_count", "code_rank"
    )
