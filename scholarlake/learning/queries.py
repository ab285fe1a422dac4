"""Queries that train and apply each model on a full data directory.

Predictions cover the calendar quarter of the snapshot date, using models trained on earlier data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scholarlake.learning import clusters, dormancy, papers, recommendations
from scholarlake.sources.lake import Lake


def predict_paper_has_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each new paper has a repository, alongside the true label."""
    lake = Lake(spark, data_dir)
    return papers.predict_has_code(
        lake.papers(), lake.links(), _quarter_start(lake.day)
    )


def suggest_paper_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a research task for each new paper, so task reports can include untagged papers."""
    lake = Lake(spark, data_dir)
    return papers.suggest_task(lake.papers(), _quarter_start(lake.day))


def guess_conference_from_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new paper's venue from the timing of its pushes, alongside the true venue."""
    lake = Lake(spark, data_dir)
    return papers.predict_venue(
        lake.papers(), lake.links(), lake.events(), _quarter_start(lake.day)
    )


def predict_repo_dormancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each recently active paper repository is to get no pushes this quarter."""
    lake = Lake(spark, data_dir)
    return dormancy.predict_dormancy(
        lake.links(), lake.events(), _quarter_start(lake.day)
    )


def recommend_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten libraries per repository, alongside its held-out library for evaluation."""
    return recommendations.recommend_with_holdout(Lake(spark, data_dir).repo_files())


def cluster_repo_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster repositories into eight technology stacks by the common libraries they use."""
    return clusters.cluster_stacks(Lake(spark, data_dir).repo_files())


def abstract_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster abstracts into topics and report monthly paper counts and the fraction with code."""
    lake = Lake(spark, data_dir)
    return clusters.topic_trends(lake.papers(), lake.links())


def _quarter_start(day: date) -> date:
    return date(day.year, day.month - (day.month - 1) % 3, 1)
