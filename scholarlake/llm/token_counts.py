"""Exact token counting, with large documents split across tasks as overlapping chunks.

A tokenizer splits text into pre-tokens in a single left-to-right pass and encodes each one
independently. A chunk's tokenization can therefore only be wrong at its edges: at the start until
the pass resynchronises, and at the end where it has no lookahead. Once two overlapping chunks start
a pre-token at the same offset, away from both edges, their passes are in the same state. The left
chunk is correct up to that offset, so the right chunk is correct from it, and they can be merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count,
    count_if,
    every,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    octet_length,
    sequence,
    when,
    xxhash64,
)

from scholarlake.llm.tasks import (
    Batches,
    Columns,
    document_texts,
    map_batches,
    slice_batches,
)
from scholarlake.llm.tokenizer import Encoder
from scholarlake.llm.words import MEMO_SLICE_BYTES
from scholarlake.operators.joins import bloom_prefilter, skew_join
from scholarlake.session import shuffle_partitions
from scholarlake.sources.scratch import materialize_with_metric

_WIDENING_FACTOR = 8
# Maximum lookahead, in characters, needed to determine where a pre-token ends (e.g. "'ll").
_LOOKAHEAD = 4

_DOCUMENT = "doc_id long, row_key string, n_bytes long, n_chunks int"
_BOUNDARIES = "array<struct<mark: long, tokens_before: long>>"


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Count the tokens in each row, returning doc_id, n_bytes, n_tokens and n_chunks.

    Counts match encoding the full text with the tokenizer at ``tokenizer_path``. Texts longer than
    one chunk are split into chunks that extend ``overlap_chars`` into their neighbours. If adjacent
    chunks share no boundary, the text is retried with a wider overlap, at worst as a single chunk.

    Null or empty texts have zero bytes and tokens. Duplicate rows and rows with a null doc_id are
    counted normally. Empty input produces an empty result.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunk_chars and overlap_chars must be positive")
    encoder = Encoder.load(documents.sparkSession, tokenizer_path)
    texts = document_texts(documents)
    is_large = octet_length("text") > chunk_chars
    schema = "doc_id long, n_bytes long, n_tokens long, n_chunks int"
    counts = [
        map_batches(texts.where(~is_large), partial(_count_unchunked, encoder), schema)
    ]

    row_key = concat_ws(":", "doc_id", xxhash64("text"))
    pending = large_texts = texts.where(is_large).withColumn("row_key", row_key)
    while True:
        merged = _merge_chunk_counts(
            _encoded_chunks(pending, encoder, chunk_chars, overlap_chars)
        )
        merged, n_unaligned = materialize_with_metric(
            merged, count_if(~col("is_aligned"))
        )
        copy_index = explode(sequence(lit(1), "copies"))
        counts.append(
            merged.where("is_aligned").select("*", copy_index).select(counts[0].columns)
        )
        if not n_unaligned:
            return reduce(DataFrame.union, counts)
        retry_keys = merged.where("NOT is_aligned").select("row_key")
        pending = skew_join(
            bloom_prefilter(large_texts, retry_keys, "row_key"),
            retry_keys,
            "row_key",
            "left_semi",
        )
        overlap_chars *= _WIDENING_FACTOR


def _encoded_chunks(
    texts: DataFrame, encoder: Encoder, size: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and the boundaries in its head and tail overlaps."""
    # A chunk's head and tail overlaps must be disjoint, or its merge points could cross.
    split_fn = partial(_split_into_chunks, max(size, 2 * overlap), overlap)
    chunks = map_batches(
        texts, split_fn, f"{_DOCUMENT}, chunk int, start long, text string"
    )
    chunks = chunks.repartition(
        shuffle_partitions(texts.sparkSession), "row_key", "chunk"
    )
    schema = (
        f"{_DOCUMENT}, chunk int, tokens long, head {_BOUNDARIES}, tail {_BOUNDARIES}"
    )
    return map_batches(chunks, partial(_encode_chunks, encoder, overlap), schema)


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum tokens per document, trimming chunks to the first boundary shared with each neighbour."""
    group_keys = ["doc_id", "row_key", "n_bytes", "n_chunks", "copies"]
    chunks = chunks.groupBy(chunks.columns).agg(count("*").alias("copies"))
    window = Window.partitionBy("row_key").orderBy("chunk")
    chunks = chunks.withColumns(
        {"left": lag("tail.mark").over(window), "right": lead("head.mark").over(window)}
    )
    shared_head = F.filter(
        "head", lambda boundary: array_contains("left", boundary["mark"])
    )
    shared_tail = F.filter(
        "tail", lambda boundary: array_contains("right", boundary["mark"])
    )
    start = when(isnull("left"), 0).otherwise(get(shared_head, 0)["tokens_before"])
    end = when(isnull("right"), col("tokens")).otherwise(
        get(shared_tail, 0)["tokens_before"]
    )
    return (
        chunks.withColumn("owned", end - start)
        .groupBy(group_keys)
        .agg(
            F.sum("owned").alias("n_tokens"),
            every(isnotnull("owned")).alias("is_aligned"),
        )
    )


def _count_unchunked(encoder: Encoder, batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches, size=MEMO_SLICE_BYTES):
        doc_ids, texts = batch.columns
        yield doc_ids, pc.binary_length(texts), encoder.count(texts), np.ones(
            len(batch), np.int32
        )


def _split_into_chunks(size: int, overlap: int, batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        chunks = []
        for row in batch.to_pylist():
            text = row["text"]
            split_offsets = range(0, max(len(text) - overlap, 1), size)
            metadata = (
                row["doc_id"],
                row["row_key"],
                len(text.encode()),
                len(split_offsets),
            )
            for chunk_index, offset in enumerate(split_offsets):
                start = max(offset - overlap, 0)
                chunks.append(
                    (
                        *metadata,
                        chunk_index,
                        start,
                        text[start : offset + size + overlap],
                    )
                )
        yield list(zip(*chunks))


def _encode_chunks(
    encoder: Encoder, overlap: int, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        *keys, starts, texts = batch.columns
        encode_fn = partial(_encode_chunk, encoder, overlap)
        yield *keys, *zip(*map(encode_fn, starts.to_pylist(), texts.to_pylist()))


def _encode_chunk(
    encoder: Encoder, overlap: int, start: int, text: str
) -> tuple[int, list, list]:
    encoding = encoder.encode_with_offsets(text)
    ids = np.array(encoding.ids, np.uint32)
    pre_token_starts = np.flatnonzero(
        np.diff(np.array(encoding.word_ids, np.int64), prepend=-1)
    ).tolist()
    margin = encoder.longest_added_token + _LOOKAHEAD

    def find_boundaries(
        pre_token_indices: range, low: int, high: int
    ) -> list[tuple[int, int]]:
        """Return (mark, tokens_before) for each boundary.

        The mark is a hash of the boundary's offset and the ids of the two adjacent pre-tokens.
        """
        boundaries = []
        for i in pre_token_indices:
            offset = encoding.token_to_chars(pre_token_starts[i])[0]
            if not low <= offset <= high:
                break
            if low + margin <= offset <= high - margin:
                context_ids = ids[pre_token_starts[i - 1] : pre_token_starts[i + 1]]
                boundaries.append(
                    (
                        xxhash.xxh3_64_intdigest(context_ids, start + offset) >> 1,
                        pre_token_starts[i],
                    )
                )
        return boundaries

    interior_indices = range(1, len(pre_token_starts) - 1)
    tail = find_boundaries(interior_indices[::-1], len(text) - 2 * overlap, len(text))
    return len(ids), find_boundaries(interior_indices, 0, 2 * overlap), tail[::-1]
