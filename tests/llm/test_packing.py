"""Tests for sequence packing against a sequential best-fit-decreasing reference."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scholarlake.llm.best_fit import plan_runs
from scholarlake.llm.packing import assemble_sequences, split_documents, pack
from scholarlake.llm.tokenizer import tokenizer_file
from tests.comparison import sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    WORD_BPE,
    documents,
    get_reference_token_ids,
    generate_prose,
    table,
    unpack_token_ids,
)


def brute_force_bin_loads(lengths: list[int], capacity: int) -> list[int]:
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def contiguous_bin_loads(placements: list[tuple[int, int, int]]) -> list[int]:
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return sorted(map(sum, sequences.values()))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_planned_runs_match_sequential_best_fit(case):
    capacity, lengths = case[0], case[1] * 3
    placements = []
    for run in plan_runs(Counter(lengths), capacity):
        for sequence_index, slot in (
            divmod(n, run.per_sequence) for n in range(run.pieces)
        ):
            offset = run.first_offset + slot * run.length
            placements.append((run.first_sequence + sequence_index, offset, run.length))
    assert contiguous_bin_loads(placements) == brute_force_bin_loads(lengths, capacity)


def test_plan_stays_small_for_trillions_of_pieces():
    runs = list(
        plan_runs({length: 10**9 + length**3 for length in range(1, 2049)}, 2048)
    )
    assert len(runs) < 10 * 2048


def test_splits_only_oversized_documents_and_preserves_all_tokens(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_prose(n, n % 40) for n in range(200)),
    ]
    rows = [*enumerate([*texts, generate_prose(0, 5000)]), (3, "one"), (None, "no id")]
    packed_df = pack(
        split_documents(documents(spark, rows), tokenizer_file(WORD_BPE), 64), 64
    )
    pieces = packed_df.collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = [*get_reference_token_ids(WORD_BPE, text), 0]
        for piece, start in enumerate(range(0, len(ids), 64)):
            expected[doc_id, piece, start, tuple(ids[start : start + 64])] += 1
    assert (
        Counter((*row[:3], tuple(unpack_token_ids(row.ids))) for row in pieces)
        == expected
    )
    loads = contiguous_bin_loads(
        [(row.sequence_id, row.offset, row.length) for row in pieces]
    )
    assert loads == brute_force_bin_loads([row.length for row in pieces], 64)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in pieces:
        sequence = sequences[row.sequence_id]
        assert unpack_token_ids(sequence.ids)[row.offset :][
            : row.length
        ] == unpack_token_ids(row.ids)
        assert (
            sequence.doc_ids[[0, *accumulate(sequence.lengths)].index(row.offset)]
            == row.doc_id
        )


def test_packing_is_unaffected_by_partitioning_and_column_name_collisions(spark):
    input_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 50 + 1) AS length"
    )
    input_df = input_df.selectExpr(
        "*", "0 AS rank", "0 AS pieces", "0 AS row", "-1 AS offset"
    )
    baseline, repartitioned = (
        sorted_rows(pack(input_df.repartition(n_partitions), 50))
        for n_partitions in (1, 7)
    )
    assert baseline == repartitioned
    assert (
        max(contiguous_bin_loads([(row[-2], row[-1], row[1]) for row in baseline]))
        == 50
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack(table(spark, [(length,)], "length int"), 8)


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack(split_documents(documents(spark, []), tokenizer_file(WORD_BPE))).collect()
        == []
    )
