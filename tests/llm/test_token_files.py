"""Round-trip tests for token files and variable-byte encoding. All corruption is simulated."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scholarlake.llm import files, varbyte
from scholarlake.llm.token_files import read_token_files, write_token_files
from scholarlake.llm.tokenizer import tokenizer_file
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    WORD_BPE,
    documents,
    get_reference_token_ids,
    generate_prose,
    unpack_token_ids,
)


def write(spark, rows, output_dir, **options) -> None:
    write_token_files(
        documents(spark, rows), str(output_dir), tokenizer_file(WORD_BPE), 1, **options
    )


def test_varbyte_stores_lengths_in_separate_control_bytes():
    control, data = varbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 0]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [*range(1, 11), 0]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_varbyte_round_trip(numbers):
    encoded = varbyte.encode(np.array(numbers, np.uint32))
    assert varbyte.decode(*encoded, len(numbers)).tolist() == numbers


def test_documents_round_trip_in_order_across_shards(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(n, 5 * n) for n in range(100)),
        generate_prose(0, 70_000),
    ]
    rows = [((-1) ** n * n * 2**33, text) for n, text in enumerate(texts)] + [
        (7, "twice")
    ] * 2
    output_dir = tmp_path / "with space%20"
    write(spark, [*rows, (None, "left out")], output_dir, shard_tokens=20_000)

    expected = [
        (doc_id, [*get_reference_token_ids(WORD_BPE, text), 1])
        for doc_id, text in sorted(rows)
    ]
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in actual] == expected
    end_offsets = list(accumulate(len(ids) for _, ids in expected))
    assert [row.start + row.n_tokens for row in actual] == end_offsets

    frequencies = Counter(token for _, ids in expected for token in ids)
    ranked_ids = unpack_token_ids((output_dir / "ranks.u32").read_bytes())
    assert ranked_ids[: len(frequencies)] == sorted(
        frequencies, key=lambda token: (-frequencies[token], token)
    )
    shard_sizes = [shard.stat().st_size for shard in output_dir.glob("*.svb")]
    assert len(shard_sizes) > 5 and sum(shard_sizes) < 1.4 * frequencies.total()


def test_reading_corrupted_shard_raises(spark, tmp_path):
    write(spark, [(1, generate_prose(1, 100))], tmp_path)
    (shard,) = tmp_path.glob("*.svb")
    original = shard.read_bytes()
    for corrupted in (original[:-1] + bytes([original[-1] ^ 1]), b""):
        shard.write_bytes(corrupted)
        with pytest.raises(Exception, match="is damaged"):
            read_token_files(spark, str(tmp_path)).collect()


def test_empty_corpus_is_written_and_cannot_be_overwritten(spark, tmp_path):
    write(spark, [], tmp_path)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write(spark, [(1, "text")], tmp_path)


def test_publish_is_atomic_and_idempotent(tmp_path):
    uri = f"file:{tmp_path}/shard"
    with pytest.raises(InterruptedError), files.publish(uri) as file:
        file.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        with files.publish(uri) as file:
            file.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]
