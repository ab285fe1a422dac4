"""Tests for the toxicity classifier on unseen texts. All toxic examples are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from scholarlake.llm.toxicity import drop_toxic, score_documents, train
from tests.comparison import sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose, table

INSULTS = ["blockhead", "nincompoop", "dunderpate"]
MISSPELLED = ["blokhead", "NINCOMP00P", "dunnderpates!!"]


def prose_with_words(seed: int, extra_words: list[str], length: int = 60) -> str:
    rng = Random(seed)
    words = generate_prose(seed, length).split()
    for _ in range(length // 15):
        words.insert(rng.randrange(len(words)), rng.choice(extra_words))
    return " ".join(words)


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


def scores(spark, model, texts) -> list[float]:
    scored_df = score_documents(documents(spark, enumerate(texts)), model)
    return [score for _, score in sorted_rows(scored_df)]


@pytest.fixture(scope="module")
def examples(spark):
    doc_rows = [
        (n, generate_prose(n, 60) if n % 5 else prose_with_words(n, INSULTS))
        for n in range(400)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)]
    doc_rows += [doc_rows[0], (400, None), (401, ""), (None, "no id")]
    label_rows += [label_rows[0], (400, 0), (401, None), (None, 1), (999, 1)]
    return documents(spark, doc_rows), labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(examples):
    return train(*examples)


def test_generalizes_to_unseen_texts_and_misspellings(spark, model):
    seeds = range(1000, 1050)
    assert max(scores(spark, model, [generate_prose(seed, 60) for seed in seeds])) < 0.5
    assert (
        min(scores(spark, model, [prose_with_words(seed, INSULTS) for seed in seeds]))
        > 0.5
    )
    misspelled_scores = scores(
        spark, model, [prose_with_words(seed, MISSPELLED) for seed in seeds]
    )
    assert sum(score > 0.5 for score in misspelled_scores) >= 45


def test_scores_long_text_in_full_and_edge_cases_as_non_toxic(spark, model):
    toxic_suffix_text = (
        f"{generate_prose(1, 10_000)} {prose_with_words(2, INSULTS, 20_000)}"
    )
    *edge_scores, long_text_score = scores(
        spark, model, [*EDGE_CASE_TEXTS, toxic_suffix_text]
    )
    assert (
        edge_scores[0] == edge_scores[1]
        and 0 <= min(edge_scores) <= max(edge_scores) < 0.5 < long_text_score
    )


def test_drop_toxic_filters_by_text_regardless_of_doc_id(spark, model):
    input_df = documents(
        spark, [(1, "blockhead"), (1, "ta ri"), (None, "nincompoop"), (None, None)]
    )
    clean_df = drop_toxic(input_df, model)
    assert clean_df.columns == input_df.columns
    assert sorted_rows(clean_df.select("doc_id", "text")) == [
        (None, None),
        (1, "ta ri"),
    ]


def test_capped_training_sample_is_independent_of_partitioning(examples):
    docs_df, labels_df = examples
    baseline, repartitioned = (
        train(docs_df.repartition(n_partitions), labels_df, max_rows=150)
        for n_partitions in (1, 5)
    )
    assert (
        baseline.embeddings == repartitioned.embeddings
    ).all() and baseline.embeddings.any()


def test_empty_training_set_predicts_non_toxic(spark):
    model = train(documents(spark, []), labels(spark, []))
    assert scores(spark, model, ["blockhead", None]) == pytest.approx([1 / 3, 1 / 3])
    assert scores(spark, model, []) == []


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_set_always_predicts_that_class(spark, label):
    docs_df = documents(spark, [(n, generate_prose(n, 20)) for n in range(5)])
    model = train(docs_df, labels(spark, [(n, label) for n in range(5)]))
    (score,) = set(scores(spark, model, ["blockhead", generate_prose(1, 20), None]))
    assert round(score) == label
