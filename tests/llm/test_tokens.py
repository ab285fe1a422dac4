"""Tests for token encoding and counting against the tokenizers library run on unsplit texts."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scholarlake.llm.ragged import Ragged
from scholarlake.llm.token_counts import count_tokens
from scholarlake.llm.tokenizer import Encoder, tokenizer_file
from scholarlake.llm.words import WordMemo
from tests.comparison import row_multiset, sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    BYTE_BPE,
    WORD_BPE,
    documents,
    get_reference_token_ids,
    generate_prose,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.,!%&\"<|=×aZsÉéßÿİ7\u0301\u0338漢😀"
]
FRAGMENTS += ["'ll", "'re", "  ", " the", "<|endoftext|>", "<|endof"]


@pytest.fixture(scope="module")
def encoders(spark) -> dict[str, Encoder]:
    return {
        name: Encoder.load(spark, tokenizer_file(name)) for name in (BYTE_BPE, WORD_BPE)
    }


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
)
def test_word_cache_preserves_token_ids(encoders, texts):
    for name, encoder in encoders.items():
        assert encoder.is_wordwise
        ids = encoder.encode(pa.array(texts, pa.string()), end_id=1)
        assert ids.to_lists().to_pylist() == [
            [*get_reference_token_ids(name, text), 1] for text in texts
        ]


def test_cross_word_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(Path(tokenizer_file(BYTE_BPE)).read_bytes())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    ids = Encoder.load(spark, (tmp_path / "other.json").as_uri()).encode(
        pa.array(["a b d"])
    )
    assert ids[0].tolist() == Tokenizer.from_str(json.dumps(config)).encode("a b d").ids


def test_full_cache_evicts_rare_words_without_changing_results():
    cache_misses = Counter()

    def compute_lengths(words: list[str]) -> Ragged:
        cache_misses.update(words)
        return Ragged.of_lists(([len(word)] for word in words), np.int64)

    cache = WordMemo(compute_lengths, max_bytes=2000)
    for seed in [1, 2, 1]:
        text = " often" * 50 + " " + generate_prose(seed, 200)
        assert cache.expand(pa.array([text])).values.sum() == len(text)
    assert cache_misses[" often"] == 1 and max(cache_misses.values()) > 1


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_chunked_counts_match_full_text_counts(spark, name):
    rng = Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=1500)) for _ in range(60)]
    texts += [*EDGE_CASE_TEXTS, generate_prose(1, 20_000)]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        (None, "short"),
    ]
    counts_df = count_tokens(
        documents(spark, rows), tokenizer_file(name), 100, overlap_chars=40
    )
    assert row_multiset(counts_df.drop("n_chunks")) == Counter(
        (doc_id, len((text or "").encode()), len(get_reference_token_ids(name, text)))
        for doc_id, text in rows
    )
    assert counts_df.where("n_chunks > 10").count() > 50


def test_overlap_widens_until_chunks_share_a_boundary(spark):
    long_word_text = f"{generate_prose(2, 450)} {'ab' * 150} {generate_prose(3, 450)}"
    texts = [generate_prose(1, 900), long_word_text, "ab" * 1500, " " * 3000]
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), tokenizer_file(BYTE_BPE), 100, 40
    )
    _, _, token_counts, chunk_counts = zip(*sorted_rows(counts_df))
    assert list(token_counts) == [
        len(get_reference_token_ids(BYTE_BPE, text)) for text in texts
    ]
    assert chunk_counts[0] > 4 * chunk_counts[1] > 4 and chunk_counts[2:] == (1, 1)


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(documents(spark, []), tokenizer_file(BYTE_BPE)).collect() == []
