"""Convert multi-speaker conversations into chat training examples, one per participant."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode_outer,
    floor,
    isnull,
    length,
    lit,
    nullif,
    pmod,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from scholarlake.llm.ragged import Ragged
from scholarlake.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    slice_batches,
    sanitised_text,
)
from scholarlake.llm.tokenizer import Encoder
from scholarlake.operators.joins import Lookup
from scholarlake.sources.scratch import staged

_SYSTEM = "system"
_UNKNOWN = "unknown"
# A turn with more distinct messages than this is rendered separately from its conversation.
_MAX_TIES = 16


@dataclass(frozen=True)
class ChatFormat:
    """The markers that delimit a message. Defaults to ChatML."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def without_markers(self, text: Column) -> Column:
        """Replace each marker in the text with U+FFFD to prevent message injection."""
        return regexp_replace(
            text, f"{re.escape(self.begin)}|{re.escape(self.end)}", "\ufffd"
        )

    def header(self, speaker: Column, perspective: Column) -> Column:
        name = regexp_replace(self.without_markers(speaker), r"(?U)\s+", "_")
        user = concat(lit("user name="), coalesce(name, lit(_UNKNOWN)))
        role = when(speaker == _SYSTEM, _SYSTEM).when(
            speaker == perspective, "assistant"
        )
        return concat(lit(self.begin), role.otherwise(user), lit("\n"))


def render_per_participant(
    messages: DataFrame, chat_format: ChatFormat = ChatFormat(), part_turns: int = 512
) -> DataFrame:
    """Render each conversation in ``messages`` (conv_id, turn, role, text) once per participant.

    ``role`` identifies the speaker. The selected participant becomes the assistant, the others
    become named users, and ``system`` is unchanged. Each example has conv_id, perspective,
    first_turn, n_messages, text and loss_spans. The spans are the start and end offsets, in code
    points, of each assistant message, including its end marker.

    Conversations of up to ``part_turns`` turns are not split, regardless of turn numbering. To keep
    rows small enough for a task, longer ones are split into parts of fewer than ``2 * part_turns``
    turns, each rendered for its own speakers, and turns with over 16 messages are rendered
    separately. No messages are dropped by splitting.

    Rows are deduplicated. Messages in the same turn are ordered by role and text, and null turns
    sort first. Null text is treated as empty. A null or empty role becomes a user named ``unknown``
    with no perspective. A conversation without participants produces one example with a null
    perspective and no loss spans. Rows with a null conv_id form a single conversation.
    """
    message = struct("turn", "speaker", "text")
    parts = _assign_parts(messages, chat_format, part_turns).groupBy("conv_id", "part")
    parts = parts.agg(array_sort(collect_set(message)).alias("messages"))
    speakers = array_remove(array_compact(array_distinct("messages.speaker")), _SYSTEM)
    perspective = col("perspective")

    def render_message(message: Column) -> Column:
        return struct(
            chat_format.header(message["speaker"], perspective).alias("header"),
            concat(message["text"], lit(chat_format.end)).alias("body"),
            (message["speaker"] == perspective).alias("is_own"),
        )

    lines = transform(
        "rendered", lambda msg: concat(msg["header"], msg["body"], lit("\n"))
    )
    return (
        parts.withColumn("perspective", explode_outer(speakers))
        .withColumn("rendered", transform("messages", render_message))
        .select(
            "conv_id",
            "perspective",
            array_min("messages.turn").alias("first_turn"),
            size("messages").alias("n_messages"),
            array_join(lines, "").alias("text"),
            _assistant_spans(col("rendered")).alias("loss_spans"),
        )
    )


def with_token_masks(examples: DataFrame, tokenizer: str) -> DataFrame:
    """Add token_ids and a loss_mask that is true for the assistant's tokens.

    The text is split at loss span boundaries before encoding, as it is at inference time, so no
    token crosses a boundary. Existing token_ids and loss_mask columns are replaced.
    """
    examples = examples.drop("token_ids", "loss_mask")
    schema = (
        f"{examples.schema.toDDL()}, token_ids array<int>, loss_mask array<boolean>"
    )
    encoder = Encoder.load(examples.sparkSession, tokenizer)
    return map_batches(examples, partial(_mask_tokens, encoder), schema)


def _assign_parts(
    messages: DataFrame, chat_format: ChatFormat, part_turns: int
) -> DataFrame:
    messages = messages.select(
        "conv_id",
        col("turn").cast("long"),
        nullif(sanitised_text("role"), lit("")).alias("speaker"),
        chat_format.without_markers(sanitised_text()).alias("text"),
    ).withColumn("stretch", floor(col("turn") / part_turns))
    content_hash = xxhash64("speaker", "text")
    message_count = count_distinct(content_hash).alias("ties")
    with staged(
        messages.groupBy("conv_id", "stretch", "turn").agg(message_count)
    ) as turns:
        oversized_turns = Lookup.of(
            turns.where(col("ties") > _MAX_TIES).select(_key("turn"), "ties")
        )
        later_ranges = Lookup.of(_later_turn_ranges(turns, part_turns))
    messages = messages.select("*", _key("turn"), _key("stretch"))
    messages = later_ranges.join(
        oversized_turns.join(messages, "turn_key", "left"), "stretch_key", "left"
    )
    part_number = when(isnull("ties"), zeroifnull("number")).otherwise(col("turn"))
    salt = pmod(content_hash, ceil(col("ties") / part_turns))
    return messages.withColumn("part", struct(part_number, salt))


def _later_turn_ranges(turns: DataFrame, part_turns: int) -> DataFrame:
    """Return the part ``number`` of each turn range after its conversation's first part."""
    turn_ranges = turns.groupBy("conv_id", "stretch").count()
    preceding_turns = F.sum("count").over(
        Window.partitionBy("conv_id").orderBy("stretch")
    ) - col("count")
    part_number = floor(preceding_turns / part_turns).alias("number")
    return turn_ranges.select(_key("stretch"), part_number).where("number > 0")


def _key(column: str) -> Column:
    """Build a null-safe composite join key from conv_id and ``column``."""
    return struct("conv_id", column).cast("string").alias(f"{column}_key")


def _assistant_spans(rendered: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["offset"] + length(message["header"])
        end = start + length(message["body"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["is_own"], appended).otherwise(acc["spans"])
        return struct((end + 1).alias("offset"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("offset"), empty_spans.alias("spans"))
    return aggregate(rendered, initial_state, accumulate_spans)["spans"]


def _mask_tokens(encoder: Encoder, batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        segments, is_assistant, bounds = [], [], [0]
        for text, spans in zip(
            batch["text"].to_pylist(), batch["loss_spans"].to_pylist()
        ):
            offsets = [
                0,
                *(offset for span in spans for offset in span.values()),
                len(text),
            ]
            segments += [text[start:end] for start, end in zip(offsets, offsets[1:])]
            is_assistant += [False, True] * len(spans) + [False]
            bounds.append(len(segments))
        ids = encoder.encode(pa.array(segments, pa.string()))
        columns = (ids.values.view(np.int32), np.repeat(is_assistant, ids.lengths))
        yield *batch.columns, *(
            Ragged(values, ids.bounds[bounds]).to_lists() for values in columns
        )
