"""Best-fit packing of documents into training sequences, to reduce truncation and padding.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Token ids are stored in
binary columns as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from scholarlake.llm.best_fit import PackingRun, plan_runs
from scholarlake.llm.ragged import Ragged, concat_ranges
from scholarlake.llm.tasks import (
    Batches,
    Columns,
    document_texts,
    map_batches,
    slice_batches,
)
from scholarlake.llm.tokenizer import Encoder
from scholarlake.llm.words import MEMO_SLICE_BYTES
from scholarlake.sources.scratch import materialize

# Number of salt values used to avoid skew when ranking, since most pieces may share one length.
_SALTS = 1024


def split_documents(
    documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents and split only those that exceed the capacity.

    Returns one row per piece: doc_id, piece (0-based), start (token offset in the document), length
    and ids. Every document ends in ``end_id``, so a null or empty text yields one piece of length
    1. Duplicate rows and rows with a null doc_id are processed like any other.
    """
    split_fn = partial(
        _encode_and_split,
        Encoder.load(documents.sparkSession, tokenizer),
        capacity,
        end_id,
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(document_texts(documents), split_fn, schema)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a sequence_id and offset based on its ``length``, overwriting those columns.

    The result matches best-fit decreasing over the whole table, regardless of partitioning: the
    plan is built from a length histogram, and each piece is mapped into it by its rank among pieces
    of the same length. Ties are broken by row hash. Duplicate rows are each placed, and empty input
    gives empty output. Raises ValueError if a length is null or outside [1, capacity].
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length").cast("long"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    schema = ", ".join(f"{name} long" for name in PackingRun._fields)
    plan = spark.createDataFrame(list(plan_runs(histogram, capacity)), schema)

    rank_in_run = col("rank") - col("first_rank")
    with_runs = _rank_within_length(pieces).join(broadcast(plan), "length")
    return with_runs.where((rank_in_run >= 0) & (rank_in_run < col("pieces"))).select(
        "row.*",
        expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: sequence_id, ids, doc_ids, lengths."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    salted = pieces.select(
        struct("*").alias("row"),
        col("length").cast("long"),
        xxhash64("*").alias("draw"),
    ).withColumn("salt", pmod("draw", lit(_SALTS)))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    groups = salted.groupBy("length", "salt").count()
    groups = groups.select(
        "length", "salt", (running_count - col("count")).alias("before")
    )
    row_num = row_number().over(Window.partitionBy("length", "salt").orderBy("draw"))
    return salted.join(groups, ["length", "salt"]).withColumn(
        "rank", col("before") + row_num - 1
    )


def _encode_and_split(
    encoder: Encoder, capacity: int, end_id: int, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_batches(batches, size=MEMO_SLICE_BYTES):
        ids = encoder.encode(batch["text"], end_id)
        piece_counts = -(-ids.lengths // capacity)
        rows = np.repeat(np.arange(len(ids)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        starts = piece_indices * capacity
        lengths = np.minimum(ids.lengths[rows] - starts, capacity)
        pieces = Ragged.of_lengths(ids.values, lengths).to_binary()
        yield batch["doc_id"].take(rows), piece_indices.astype(
            np.int32
        ), starts, lengths, pieces
