"""Paper classifiers, trained on papers dated before a cutoff and applied to the held-out rest."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    lower,
    transform,
    trim,
    trunc,
    when,
    year,
)

from scholarlake.functions.dates import utc_day
from scholarlake.functions.text import extract_venue, extract_words
from scholarlake.learning.classifiers import SparseNaiveBayes, with_logistic_score
from scholarlake.operators.events import push_totals
from scholarlake.operators.joins import skew_join
from scholarlake.operators.links import named_links
from scholarlake.operators.papers import paper_tasks, paper_terms, with_code_flags
from scholarlake.sources.scratch import materialize

_HASHED_FEATURES = 2**16
_WORD_PENALTY = 50.0
_MIN_WORD_LIFT = 2
# Cap on the effective sample size per paper, since pushes come in bursts and are not independent.
_INDEPENDENT_PUSHES = 5


def predict_has_code(papers: DataFrame, links: DataFrame, cutoff: date) -> DataFrame:
    """Score how likely each held-out paper is to have code, from text, venue, tasks and methods."""
    terms = concat(
        extract_words("title", "abstract"),
        _prefix_terms("task", col("tasks")),
        _prefix_terms("method", col("methods.name")),
        _prefix_terms("venue", array(extract_venue("proceeding"))),
        _prefix_terms("year", array(year("date").cast("string"))),
    )
    hashing_tf = HashingTF(
        numFeatures=_HASHED_FEATURES,
        binary=True,
        inputCol="terms",
        outputCol="features",
    )
    vectors = hashing_tf.transform(_dated_paper_terms(papers, terms))
    examples = materialize(with_code_flags(vectors.drop("terms"), links))
    is_train = col("date") < cutoff
    train_df = examples.where(is_train).withColumnRenamed("has_code", "label")
    scored = with_logistic_score(examples.where(~is_train), train_df, _WORD_PENALTY)
    return scored.select("paper_url", "has_code", "score")


def suggest_task(papers: DataFrame, cutoff: date) -> DataFrame:
    """Suggest a research task for each held-out paper from its title and abstract."""
    docs = materialize(_dated_paper_terms(papers, extract_words("title", "abstract")))
    tasks = paper_tasks(papers).withColumnRenamed("task", "label")
    token_cols = [explode("terms").alias("token"), lit(1.0).alias("weight")]
    is_train = col("date") < cutoff

    train_df = materialize(skew_join(tasks, docs.where(is_train), "paper_url"))
    model = SparseNaiveBayes.fit(
        train_df, train_df.select("label", *token_cols), _MIN_WORD_LIFT
    )

    test_docs = docs.where(~is_train)
    tagged = tasks.select("paper_url").distinct().withColumn("tagged", lit(True))
    test_df = (
        test_docs.select("paper_url").join(tagged, "paper_url", "left").fillna(False)
    )
    predictions = model.predict(
        test_df, test_docs.select("paper_url", *token_cols), "paper_url"
    )
    return predictions.withColumnRenamed("label", "suggested_task")


def predict_venue(
    papers: DataFrame, links: DataFrame, events: DataFrame, cutoff: date
) -> DataFrame:
    """Predict each held-out paper's venue from the weekly push counts of its repositories.

    Activity peaks before a venue's deadline. Deadlines vary by year, so only papers from the
    cutoff year are included. Each must have exactly one venue and at least one push.
    """
    venue = extract_venue("proceeding")
    paper_venues = (
        papers.groupBy("paper_url")
        .agg(
            F.min("date").alias("published_on"),
            when(F.min(venue) == F.max(venue), F.min(venue)).alias("venue"),
        )
        .where((year("published_on") == cutoff.year) & col("venue").isNotNull())
    )
    paper_cols = ["paper_url", "published_on", "venue"]
    repo_links = (
        skew_join(named_links(links), paper_venues, "paper_url")
        .select(*paper_cols, "name")
        .distinct()
    )
    repo_links = materialize(repo_links)
    week = trunc(utc_day("created_at"), "week").alias("token")
    weekly_pushes = (
        skew_join(
            repo_links,
            push_totals(events, repo_links.select("name").distinct(), week),
            "name",
        )
        .groupBy(*paper_cols, "token")
        .agg(F.sum("push_count").alias("pushes"))
    )
    total_pushes = F.sum("pushes").over(Window.partitionBy("paper_url"))
    weight = (
        col("pushes") * _INDEPENDENT_PUSHES / (total_pushes + _INDEPENDENT_PUSHES - 1)
    )
    features = materialize(weekly_pushes.withColumn("weight", weight))

    is_train = col("published_on") < cutoff
    train_features = features.where(is_train).withColumnRenamed("venue", "label")
    model = SparseNaiveBayes.fit(
        train_features.select("paper_url", "label").distinct(), train_features
    )
    test_features = features.where(~is_train)
    test_df = test_features.select("paper_url", "venue").distinct()
    predictions = model.predict(
        test_df, test_features.select("paper_url", "token", "weight"), "paper_url"
    )
    return predictions.withColumnRenamed("label", "guessed_venue")


def _dated_paper_terms(papers: DataFrame, terms: Column) -> DataFrame:
    return paper_terms(papers, terms).where(col("date").isNotNull())


def _prefix_terms(namespace: str, values: Column) -> Column:
    """Prefix values with a namespace to avoid collisions with words or other feature types."""
    prefix = lit(f"#{namespace}")
    terms = transform(values, lambda value: concat_ws(":", prefix, lower(trim(value))))
    return coalesce(terms, array())
