"""Logistic regression and naive Bayes classifiers shared by the prediction jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, log, sqrt, struct

from scholarlake.learning.convergence import MAX_ITERATIONS, require_convergence
from scholarlake.operators.joins import skew_join
from scholarlake.sources.scratch import (
    materialize,
    materialize_with_metric,
    create_scratch_folder,
)

# Additive smoothing for observed and expected counts, which down-weights rare tokens.
_PSEUDO_COUNT = 3
# Significance threshold for a token-label count, in standard deviations above its expected value.
_MIN_DEVIATIONS = 2


def with_logistic_score(
    df: DataFrame,
    train_df: DataFrame,
    penalty: float,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit a logistic regression and add the positive-class probability to ``df`` as ``score``.

    Both inputs need a ``features`` vector; ``train_df`` also needs a boolean ``label``. The L2
    penalty is a fixed prior, so its effect shrinks as the training set grows. If the training set
    is empty or has only one class, every row gets the Laplace-smoothed positive rate.
    """
    row_count, positive_count = train_df.agg(count("*"), count_if("label")).first()
    if positive_count in (0, row_count):
        return df.withColumn("score", lit((positive_count + 1) / (row_count + 2)))
    estimator = LogisticRegression(
        regParam=penalty / row_count,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    )
    fitted = estimator.fit(train_df.withColumn("label", col("label").cast("double")))
    require_convergence(
        "logistic regression", fitted.summary.totalIterations, max_iterations
    )
    # Save and reload to drop the training summary: Spark 4.1 cannot serialize its session to tasks.
    model_path = f"{create_scratch_folder(df.sparkSession, 'model')}/logistic"
    fitted.save(model_path)
    model = LogisticRegressionModel.load(model_path)
    score = vector_to_array("probability")[1].alias("score")
    return model.transform(df).select(*df.columns, score)


@dataclass(frozen=True)
class SparseNaiveBayes:
    """Naive Bayes that stores weights only for significant positive token-label associations.

    Labels and vocabulary both grow with the catalogue, so the model uses two DataFrames instead of
    MLlib's local dense matrix. Uninformative tokens have no weights and are dropped by the join.

    ``priors`` columns: label, log_prior. ``weights`` columns: token, label, log_lift.
    """

    priors: DataFrame
    weights: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: DataFrame, min_lift: float = 1
    ) -> SparseNaiveBayes:
        """Fit on one ``label`` row per example and the examples' (label, token, weight) features.

        On large training sets even a small lift is significant; ``min_lift`` filters those out.
        """
        priors = materialize(
            train_df.groupBy("label").agg(log(count("*")).alias("log_prior"))
        )
        counts = features.groupBy("token", "label").agg(
            F.sum("weight").alias("observed")
        )
        counts, total = materialize_with_metric(counts, F.sum("observed"))
        observed, contingency = col("observed"), counts
        for dimension in ("token", "label"):
            marginals = counts.groupBy(dimension).agg(
                F.sum(observed).alias(f"{dimension}_total")
            )
            contingency = skew_join(contingency, marginals, dimension)
        expected = col("token_total") * col("label_total") / total
        log_lift = log((observed + _PSEUDO_COUNT) / (expected + _PSEUDO_COUNT)).alias(
            "log_lift"
        )
        is_significant = observed - expected > _MIN_DEVIATIONS * sqrt(expected + 1)
        significant_pairs = contingency.where(
            is_significant & (observed >= min_lift * expected)
        )
        return cls(
            priors, materialize(significant_pairs.select("token", "label", log_lift))
        )

    def predict(self, df: DataFrame, features: DataFrame, key: str) -> DataFrame:
        """Add the most likely ``label`` to each row, given its (key, token, weight) features.

        Rows without informative tokens get the majority class, or null if the training set was empty.
        """
        prior_sort_key = struct((-col("log_prior")).alias("cost"), "label")
        majority_class = self.priors.agg(F.min(prior_sort_key)).scalar()
        label_scores = (
            skew_join(features, self.weights, "token")
            .groupBy(key, "label")
            .agg(F.sum(col("weight") * col("log_lift")).alias("support"))
        )
        cost = (-col("log_prior") - col("support")).alias("cost")
        best_labels = (
            skew_join(label_scores, self.priors, "label")
            .groupBy(key)
            .agg(F.min(struct(cost, "label")).alias("best"))
        )
        label = least("best", majority_class)["label"].alias("label")
        return df.join(best_labels, key, "left").select(*df.columns, label)
