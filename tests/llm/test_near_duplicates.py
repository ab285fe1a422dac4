"""Tests for b-bit MinHash near-duplicate detection against brute-force shingle set comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from scholarlake.llm import near_duplicates
from scholarlake.llm.minhash import MinHash
from scholarlake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.comparison import row_multiset, sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose

STRICT_MINHASH = MinHash(Fraction(85, 100))


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicate_groups(
    texts: dict[int, str | None], threshold: Fraction
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (n, len(shingle_sets[n]), min(groups[n]), n == min(groups[n]))
        for n in shingle_sets
    )


def edited(text: str, n_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimate_corrects_for_random_collisions(bits):
    minhash = MinHash(bits=bits)
    for n_shared in (0, 100, 180):
        texts = [
            f"{generate_prose(n % 100, n_shared)} {generate_prose(1000 + n, 200 - n_shared)}"
            for n in range(200)
        ]
        _, signatures = minhash.sketch(minhash.shingle_sets(pa.array(texts)))
        shingle_sets = list(map(shingles, texts))
        expected = [
            len(a & b) / len(a | b) for a, b in zip(shingle_sets, shingle_sets[100:])
        ]
        assert signatures.nbytes == len(texts) * 256 * bits // 8
        assert (
            abs(
                np.mean(minhash.estimate(signatures[:100], signatures[100:]) - expected)
            )
            < 0.02
        )


@pytest.mark.parametrize("minhash, cell_rows", [(STRICT_MINHASH, 256), (MinHash(), 4)])
def test_duplicate_groups_match_brute_force(spark, monkeypatch, minhash, cell_rows):
    monkeypatch.setattr(near_duplicates, "_LINKS_IN_A_TASK", 20 * cell_rows)
    rng = Random(1)
    chain_words = generate_prose(9, 400).split()
    texts = [
        edited(generate_prose(n % 3, 150), rng.randrange(7), rng) for n in range(240)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 5)]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "ONE\t",
        "É",
        "é",
        generate_prose(4, 20_000),
        generate_prose(4, 19_000),
    ]
    texts += [" ".join(map(str, range(n_words))) for n_words in (104, 89, 75)]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), minhash, cell_rows
    )
    assert sorted_rows(result_df) == brute_force_duplicate_groups(
        dict(enumerate(texts)), minhash.threshold
    )


def test_compared_rows_scale_linearly_with_near_duplicates(spark, monkeypatch):
    row_counts = []
    original_links_in_cells = near_duplicates._links_in_cells

    def spy_links_in_cells(*args):
        row_counts.append(args[-1].count())
        return original_links_in_cells(*args)

    monkeypatch.setattr(near_duplicates, "_links_in_cells", spy_links_in_cells)
    template = generate_prose(1, 100)
    rows = [(doc_id, f"{template} {doc_id % 4000}") for doc_id in range(6000)]
    result_df = find_near_duplicates(documents(spark, rows), STRICT_MINHASH)
    assert row_multiset(result_df.select("component_id", "kept")) == {
        (0, True): 1,
        (0, False): 5999,
    }
    assert sum(row_counts) < 3 * 4000


def test_handles_null_and_duplicate_doc_ids(spark):
    text = generate_prose(1, 50)
    other_text = generate_prose(2, 50)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, other_text),
        (3, other_text),
        (None, text),
    ]
    assert sorted_rows(
        find_near_duplicates(documents(spark, rows)).drop("n_shingles")
    ) == [
        (None, None, True),
        *[(1, 1, True)] * 2,
        *[(2, 1, False)] * 2,
        (3, 1, False),
    ]


def test_deduplication_preserves_columns_above_broadcast_limit(spark, set_conf):
    set_conf({"spark.scholarlake.broadcastLimitBytes": "0"})
    input_df = documents(spark, [(2, "a b"), (1, "A b"), (3, None)])
    input_df = input_df.selectExpr("kept", "text", "int(doc_id)")
    assert sorted_rows(drop_near_duplicates(input_df)) == [
        ("extra", None, 3),
        ("extra", "A b", 1),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
