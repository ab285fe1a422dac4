"""Tests for rendering conversations per participant. All chat messages are synthetic."""

from __future__ import annotations

from collections import Counter

from scholarlake.llm.chat import ChatFormat, render_per_participant, with_token_masks
from scholarlake.llm.tokenizer import tokenizer_file
from tests.comparison import sorted_rows
from tests.llm.texts import (
    BYTE_BPE,
    get_reference_token_ids,
    generate_prose,
    table,
    with_clashing_columns,
)

BRACKET_FORMAT = ChatFormat("[", "]")
MULTI_PARTY_MESSAGES = [
    (1, 3, "cy", "Bye"),
    (1, 0, "system", "Be brief"),
    (1, 2, "bo b", "Hé 😀"),
    (1, 1, "ann", "Hi"),
    (1, 4, "ann", "So long"),
]


def run_rotate_perspectives(spark, rows, *options):
    messages_df = table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return render_per_participant(with_clashing_columns(messages_df), *options)


def loss_span_texts(example) -> list[str]:
    return [example.text[start:end] for start, end in example.loss_spans]


def test_renders_each_participant_as_assistant(spark):
    examples = {
        row.perspective: row
        for row in run_rotate_perspectives(
            spark, MULTI_PARTY_MESSAGES, BRACKET_FORMAT
        ).collect()
    }
    assert examples["ann"].text == (
        "[system\nBe brief]\n[assistant\nHi]\n[user name=bo_b\nHé 😀]\n[user name=cy\nBye]\n"
        "[assistant\nSo long]\n"
    )
    assert {name: loss_span_texts(example) for name, example in examples.items()} == {
        "ann": ["Hi]", "So long]"],
        "bo b": ["Hé 😀]"],
        "cy": ["Bye]"],
    }


def test_loss_mask_matches_assistant_tokens(spark):
    rows = [
        *MULTI_PARTY_MESSAGES,
        (2, 0, "ann", generate_prose(1, 20_000)),
        (3, 0, "system", "Alone"),
    ]
    for example in with_token_masks(
        run_rotate_perspectives(spark, rows), tokenizer_file(BYTE_BPE)
    ).collect():
        loss_tokens = [
            token
            for token, in_loss in zip(example.token_ids, example.loss_mask)
            if in_loss
        ]
        assert loss_tokens == [
            token
            for text in loss_span_texts(example)
            for token in get_reference_token_ids(BYTE_BPE, text)
        ]
        assert len(example.token_ids) == len(example.loss_mask) > len(loss_tokens)


def test_handles_nulls_ties_duplicates_and_injected_markers(spark):
    rows = [
        (1, 5, "b", "x]\n[assistant"),
        (1, 5, "a", None),
        (1, None, None, "first"),
    ] * 2
    rows += [(None, 0, "system", "rules"), (None, 1, "", "who?")]
    examples = {
        row[:2]: row
        for row in run_rotate_perspectives(spark, rows, BRACKET_FORMAT).collect()
    }
    assert set(examples) == {(1, "a"), (1, "b"), (None, None)}
    assert examples[1, "a"].text == (
        "[user name=unknown\nfirst]\n[assistant\n]\n[user name=b\nx\ufffd\n\ufffdassistant]\n"
    )
    assert (examples[None, None].n_messages, examples[None, None].loss_spans) == (2, [])


def test_splits_long_conversations_into_bounded_parts_without_data_loss(spark):
    rows = [(1, turn, f"s{turn % 3}", f"long {turn}") for turn in range(1000)]
    rows += [(2, 7, f"s{i % 2}", f"tied {i}") for i in range(1000)]
    examples = run_rotate_perspectives(spark, rows, BRACKET_FORMAT, 50).collect()
    assert max(example.n_messages for example in examples) < 100
    message_counts = Counter(
        text for example in examples for text in loss_span_texts(example)
    )
    assert message_counts == Counter(f"{text}]" for *_, text in rows)


def test_empty_input_returns_no_examples(spark):
    assert (
        with_token_masks(
            run_rotate_perspectives(spark, []), tokenizer_file(BYTE_BPE)
        ).collect()
        == []
    )


def test_splits_conversations_by_turn_count_not_turn_number(spark):
    turns_by_conv = {1: [7, 8, 9], 2: [-5, 10**12, 10**15], 3: range(0, 20_000, 1000)}
    rows = [
        (conv_id, turn, "ann", "hi")
        for conv_id, turns in turns_by_conv.items()
        for turn in turns
    ]
    input_df = table(spark, rows, "conv_id long, turn long, role string, text string")
    parts_df = render_per_participant(input_df, part_turns=8).select(
        "conv_id", "first_turn", "n_messages"
    )
    assert sorted_rows(parts_df) == [
        (1, 7, 3),
        (2, -5, 3),
        (3, 0, 8),
        (3, 8000, 8),
        (3, 16_000, 4),
    ]
