"""Toxicity classification using a `SubwordModel` trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    greatest,
    lit,
    log,
    signum,
    xxhash64,
)

from scholarlake.llm.ragged import Ragged
from scholarlake.llm.subwords import BUCKETS, SubwordBags, SubwordModel
from scholarlake.llm.tasks import (
    Batches,
    Columns,
    document_texts,
    map_batches,
    prepare_workers,
    slice_batches,
    slices_by_bytes,
    sanitised_text,
)
from scholarlake.sources.scratch import staged_measured

# Critical value of the log-likelihood ratio (G-test) at p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.1
_MIN_SUBWORDS = 256


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    max_subwords: int = 2048,
) -> SubwordModel:
    """Train a classifier on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Up to ``max_rows`` documents are sampled by a hash of doc_id. Spark computes each subword's
    document frequency per class, and at most ``max_subwords`` discriminative subwords get an
    embedding, so fitting holds at most ``max_rows * max_subwords`` feature values in memory.

    Null labels and doc_ids are ignored. Rows are deduplicated by doc_id, keeping the minimum text,
    and a document is toxic if any of its labels is. If either class has no examples, the model
    gives every text the same score.
    """
    labels = labels.select("doc_id", col("toxic").cast("int")).where("toxic IN (0, 1)")
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = document_texts(documents)
    sampled_labels = (
        labels.join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    examples = texts.join(broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "toxic"
    )
    examples = examples.agg(F.min("text").alias("text"))

    class_counts_expr = array(*(count_if(col("toxic") == label) for label in (0, 1)))
    with staged_measured(examples, class_counts_expr) as (examples, class_counts):
        vocabulary, g_scores = _select_toxic_subwords(
            examples, *class_counts, max_subwords
        )
        schema = "doc_id long, toxic int, entries binary, shares binary"
        features = map_batches(
            examples, partial(_compute_subword_shares, vocabulary), schema
        ).toArrow()
    _, toxic, indices, frequencies = map(
        pa.ChunkedArray.combine_chunks, features.sort_by("doc_id").columns
    )
    bags = Ragged.of_bytes(indices, np.int32), Ragged.of_bytes(frequencies, np.float32)
    return SubwordModel.fit(vocabulary, g_scores, *bags, toxic.to_numpy())


def score_documents(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Return each row's doc_id and ``score``, the toxicity probability of its full text.

    Null or empty texts have no subwords, so their score depends only on the model's bias.
    """
    return documents.select("doc_id", _score(documents, model).alias("score"))


def drop_toxic(
    documents: DataFrame, model: SubwordModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows with a toxicity score below ``threshold``, preserving all columns."""
    return documents.where(_score(documents, model) < threshold)


def _score(documents: DataFrame, model: SubwordModel) -> Column:
    def toxicity(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        margins = model.margins()
        for texts in text_batches:
            scores = [
                model.probabilities(SubwordBags.of(texts[rows]), margins)
                for rows in slices_by_bytes(texts)
            ]
            yield pa.array(np.concatenate([[], *scores]))

    prepare_workers(documents.sparkSession)
    return arrow_udf(toxicity, "double")(sanitised_text())


def _select_toxic_subwords(
    examples: DataFrame, n_clean: int, n_toxic: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most associated with toxicity and their log-likelihood ratios (G-test)."""
    partial_counts = map_batches(
        examples, _count_subwords, "bucket int, clean int, toxic int"
    )
    clean_freq = F.sum("clean")
    toxic_freq = F.sum("toxic")
    n_total = lit(n_clean + n_toxic)
    cells = (
        clean_freq,
        toxic_freq,
        n_clean - clean_freq,
        n_toxic - toxic_freq,
        n_total,
    )
    marginals = (
        clean_freq + toxic_freq,
        n_total - clean_freq - toxic_freq,
        lit(n_clean),
        lit(n_toxic),
    )
    g_score = 2 * (sum(map(_x_log_x, cells)) - sum(map(_x_log_x, marginals)))
    g_score *= signum(toxic_freq * n_clean - clean_freq * n_toxic)
    scored = partial_counts.groupBy("bucket").agg(F.round(g_score, 6).alias("evidence"))
    top_buckets = (
        scored.where("evidence > 0")
        .orderBy(desc("evidence"), "bucket")
        .limit(limit)
        .toArrow()
    )
    buckets, g_scores = (column.to_numpy() for column in top_buckets.columns)
    n_selected = max(
        _MIN_SUBWORDS, np.count_nonzero(g_scores >= _SIGNIFICANCE_THRESHOLD)
    )
    return buckets[:n_selected], g_scores[:n_selected]


def _x_log_x(count: Column) -> Column:
    return count * log(greatest(count, lit(1)))


def _count_subwords(batches: Batches) -> Iterator[Columns]:
    doc_frequencies = np.zeros((2, BUCKETS), np.int32)
    for batch in slice_batches(batches):
        bags = SubwordBags.of(batch["text"])
        for row_index, label in enumerate(batch["toxic"].to_pylist()):
            # NumPy fancy indexing increments a duplicate index only once.
            doc_frequencies[label, bags.distinct_buckets(row_index)] += 1
    buckets = np.flatnonzero(doc_frequencies.any(axis=0)).astype(np.int32)
    yield buckets, doc_frequencies[0, buckets], doc_frequencies[1, buckets]


def _compute_subword_shares(
    vocabulary: np.ndarray, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        indices, frequencies = SubwordBags.of(batch["text"]).shares(vocabulary)
        yield batch["doc_id"], batch[
            "toxic"
        ], indices.to_binary(), frequencies.to_binary()
