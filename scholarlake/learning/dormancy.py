"""Predict which repositories are about to become dormant."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from scholarlake.functions.dates import utc_day
from scholarlake.learning.classifiers import with_logistic_score
from scholarlake.operators.events import push_rows
from scholarlake.operators.joins import bloom_prefilter
from scholarlake.operators.links import paper_repos
from scholarlake.sources.scratch import materialize

_QUARTER_MONTHS = 3
_MONTH_DAYS = 30
_PENALTY = 1.0


def predict_dormancy(links: DataFrame, events: DataFrame, cutoff: date) -> DataFrame:
    """Predict next-quarter dormancy for paper repositories active in the quarter before the cutoff.

    Training uses a cutoff one quarter earlier, so all training labels are known by ``cutoff``.
    Pushes from the cutoff onwards affect only the ground truth column, ``dormant``.
    """
    repos = paper_repos(links)
    day = utc_day("created_at").alias("day")
    push_days = (
        bloom_prefilter(push_rows(events), repos, "name").select("name", day).distinct()
    )
    active_days = materialize(push_days.join(repos, "name"))
    previous_quarter = _build_features_and_labels(
        active_days, add_months(lit(cutoff), -_QUARTER_MONTHS)
    )
    train_df = materialize(
        previous_quarter.select("features", col("dormant").alias("label"))
    )
    scored = with_logistic_score(
        _build_features_and_labels(active_days, lit(cutoff)), train_df, _PENALTY
    )
    return scored.select(col("name").alias("repo"), "dormant", "score")


def _build_features_and_labels(active_days: DataFrame, cutoff: Column) -> DataFrame:
    """Build features and dormancy labels for repositories active in the quarter before the cutoff."""
    age_days = when(col("day") < cutoff, datediff(cutoff, "day"))
    activity_features = array(
        log1p(count(age_days)),
        log1p(count_if(age_days <= _MONTH_DAYS)),
        F.min(age_days) / _MONTH_DAYS,
        F.max(age_days) / _MONTH_DAYS,
    )
    in_window = (col("day") >= add_months(cutoff, -_QUARTER_MONTHS)) & (
        col("day") < add_months(cutoff, _QUARTER_MONTHS)
    )
    repos = (
        active_days.where(in_window)
        .groupBy("name")
        .agg(
            activity_features.alias("rhythm"),
            (F.min("day") < cutoff).alias("was_active"),
            (F.max("day") < cutoff).alias("dormant"),
        )
    )
    features = array_to_vector(col("rhythm")).alias("features")
    return repos.where("was_active").select("name", "dormant", features)
