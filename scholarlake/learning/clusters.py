"""Cluster repositories into technology stacks and abstracts into topics."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IDF, CountVectorizerModel, ElementwiseProduct, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    size,
    sort_array,
    struct,
)

from scholarlake.functions.dates import month_of
from scholarlake.functions.text import extract_words
from scholarlake.learning.convergence import MAX_ITERATIONS, require_convergence
from scholarlake.operators.manifests import library_sets
from scholarlake.operators.papers import (
    code_ratio,
    paper_counts,
    paper_terms,
    with_code_flags,
)
from scholarlake.operators.ranking import top_n_per_group
from scholarlake.session import concurrently
from scholarlake.sources.scratch import materialize, materialize_with_metric

_SEED = 1
_HASHED_WORDS = 2**15


def cluster_stacks(
    files: DataFrame, num_clusters: int = 8, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Cluster repositories by the common libraries they use, skipping those with no libraries."""
    has_libraries = size("libraries") > 0
    repo_libraries, repo_count = materialize_with_metric(
        library_sets(files), count_if(has_libraries)
    )
    repos = repo_libraries.where(has_libraries)
    vocab = _frequent_elements(repos, "libraries", min_support * repo_count)
    if not vocab:
        return repos.selectExpr("repo_url", "0 AS common_count", "0 AS cluster_id")
    vectors = CountVectorizerModel.from_vocabulary(
        vocab, "libraries", "features"
    ).transform(repos)
    common_count = size(array_remove(vector_to_array("features"), 0.0)).alias(
        "common_count"
    )
    clustered = _with_cluster(vectors, num_clusters, "cluster_id", "euclidean")
    return clustered.select("repo_url", common_count, "cluster_id")


def assign_paper_topics(papers: DataFrame, topics: int = 12) -> DataFrame:
    """Return one row per paper with its month, the words from all its abstracts, and a topic_id.

    Word sets are clustered by cosine similarity, with IDF weighting to down-weight common words.
    The topic_id is null only for papers with no words.
    """
    docs = paper_terms(papers, extract_words("abstract")).withColumnRenamed(
        "terms", "words"
    )
    docs = materialize(
        docs.select("paper_url", month_of("date").alias("month"), "words")
    )
    has_words = size("words") > 0
    nonempty_docs = docs.where(has_words)
    empty_docs = docs.where(~has_words).withColumn("topic_id", lit(None).cast("int"))
    if nonempty_docs.isEmpty():
        return empty_docs
    hashing_tf = HashingTF(
        numFeatures=_HASHED_WORDS, inputCol="words", outputCol="counts"
    )
    # Add an empty document so that words present in every paper still have a non-zero IDF.
    dummy_doc = papers.sparkSession.range(1).select(array().cast("array<string>"))
    idf = (
        IDF(inputCol="counts")
        .fit(hashing_tf.transform(nonempty_docs.select("words").union(dummy_doc)))
        .idf
    )
    # Scale by sqrt(IDF) so that a shared word contributes IDF, not IDF squared, to the dot product.
    idf_scaler = ElementwiseProduct(
        scalingVec=idf.toArray() ** 0.5, inputCol="counts", outputCol="features"
    )
    vectors = idf_scaler.transform(hashing_tf.transform(nonempty_docs))
    clustered = _with_cluster(vectors, topics, "topic_id", "cosine")
    return clustered.select(empty_docs.columns).union(empty_docs)


def topic_trends(
    papers: DataFrame, links: DataFrame, topics: int = 12, num_keywords: int = 5
) -> DataFrame:
    """Return paper counts and the fraction with code per topic and month, with topic keywords."""
    paper_topics = materialize(assign_paper_topics(papers, topics))
    monthly = (
        with_code_flags(paper_topics, links)
        .groupBy("topic_id", "month")
        .agg(*paper_counts())
    )
    return monthly.join(
        _topic_keywords(paper_topics, num_keywords), "topic_id", "left"
    ).select(
        "topic_id",
        "keywords",
        "month",
        "paper_count",
        "paper_with_repo_count",
        code_ratio(),
    )


def _frequent_elements(df: DataFrame, array_col: str, min_count: Fraction) -> list[str]:
    """Collect the array elements that occur at least ``min_count`` times, in sorted order.

    With a threshold of support * row count, the result size is at most mean array length / support.
    """
    counts = df.select(explode(array_col).alias("element")).groupBy("element").count()
    frequent = counts.where(col("count") * min_count.denominator >= min_count.numerator)
    return sorted(row.element for row in frequent.collect())


def _topic_keywords(paper_topics: DataFrame, num_keywords: int) -> DataFrame:
    """Return each topic's top keywords, ranked by frequency in and specificity to the topic."""
    words = paper_topics.select("topic_id", explode("words").alias("word"))
    counts = words.groupBy("topic_id", "word").count()
    counts = counts.withColumn(
        "overall", F.sum("count").over(Window.partitionBy("word"))
    )
    candidates = counts.where(
        col("overall") < paper_topics.agg(count("topic_id")).scalar()
    )
    scored = candidates.withColumn(
        "rating", col("count") * (col("count") / col("overall")) ** 2
    )
    top_words = top_n_per_group(
        scored, "topic_id", [desc("rating"), "word"], num_keywords, "place"
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top_words.groupBy("topic_id").agg(
        array_join(sorted_words, ", ").alias("keywords")
    )


def _with_cluster(
    vectors: DataFrame, num_clusters: int, output_col: str, distance: str
) -> DataFrame:
    """Assign clusters using the lower-cost of two k-means fits: k-means|| and random initialisation.

    k-means|| finds small clusters, but on text data it tends to pick outliers. The row solver is
    used because the block solver fails when there are fewer distinct vectors than clusters.
    """

    def fit(init_mode: str) -> KMeansModel:
        estimator = KMeans(
            k=num_clusters, seed=_SEED, maxIter=MAX_ITERATIONS, solver="row"
        )
        estimator.setInitMode(init_mode).setDistanceMeasure(distance).setPredictionCol(
            output_col
        )
        model = estimator.fit(vectors.select("features"))
        require_convergence("k-means", model.summary.numIter, MAX_ITERATIONS)
        return model

    models = concurrently(
        vectors.sparkSession, [partial(fit, "k-means||"), partial(fit, "random")]
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)
