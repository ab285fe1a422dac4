"""Read and write a corpus as compressed shards of token ids, in ascending doc_id order.

Token ids are remapped to their frequency rank in the corpus, so most take a single byte in the
`varbyte` encoding. All integers are little-endian. The output folder contains:

``ranks.u32``
    The token id for each rank, as uint32. Frequency ties are broken by id.
``tokens-NNNNNN.svb``
    Blocks of complete documents. Each block contains the magic bytes ``SVB1``; the document count,
    data size in bytes and CRC-32 of the block body (32 bits each); each document's doc_id (64
    bits); each document's token count (32 bits); the control bytes; and the data bytes.
``index``
    A Parquet table, written last, with the name, n_documents and n_tokens of each shard.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, xxhash64

from scholarlake.llm import files, varbyte
from scholarlake.llm.ragged import Ragged
from scholarlake.llm.tasks import (
    Batches,
    Columns,
    document_texts,
    map_batches,
    slice_batches,
)
from scholarlake.llm.tokenizer import Encoder
from scholarlake.llm.words import MEMO_SLICE_BYTES
from scholarlake.sources import storage
from scholarlake.sources.scratch import staged

_MAGIC = b"SVB1"
_HEADER = struct.Struct("<4sIII")
_BLOCK_TOKENS = 128 * 1024


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**24,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them to a new or empty folder.

    Each shard holds about ``shard_tokens`` tokens. Null or empty texts are stored as just
    ``end_id``. Rows with duplicate doc_ids are all written, ordered by a hash of their token ids.
    Rows with a null doc_id have no sort key and are dropped. Empty input produces no shards.
    """
    spark = documents.sparkSession
    folder = files.create_output_folder(spark, folder)
    encoder = Encoder.load(spark, tokenizer_path)
    vocab_size = max(encoder.vocabulary_size, end_id + 1)
    id_type = np.min_scalar_type(vocab_size - 1)

    texts = document_texts(documents).where("doc_id IS NOT NULL")
    encode_fn = partial(_encode, encoder, end_id, id_type)
    with staged(map_batches(texts, encode_fn, "doc_id long, ids binary")) as encoded:
        frequencies = _count_token_frequencies(encoded, id_type, vocab_size)
        id_of_rank = np.argsort(-frequencies, kind="stable").astype("<u4")
        storage.write_bytes(spark, f"{folder}/ranks.u32", id_of_rank.tobytes())

        shards = encoded.repartitionByRange(
            1 + int(frequencies.sum()) // shard_tokens, "doc_id"
        )
        shards = shards.sortWithinPartitions("doc_id", xxhash64("ids"))
        write_fn = partial(
            _write_shard, folder, id_type, np.argsort(id_of_rank).astype("<u4")
        )
        index = map_batches(
            shards, write_fn, "name string, n_documents long, n_tokens long"
        )
        index.write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: doc_id, start (global token offset), n_tokens and ids.

    ``ids`` is a binary column of packed uint32 values. Corrupt or truncated shards raise an error.
    """
    folder = storage.qualify_path(spark, folder)
    id_of_rank = np.frombuffer(storage.read_bytes(spark, f"{folder}/ranks.u32"), "<u4")
    index = spark.read.parquet(f"{folder}/index")
    # An unpartitioned window is safe here because the index has only one row per shard.
    window = Window.orderBy(length("name"), "name")
    start = F.sum("n_tokens").over(window) - col("n_tokens")
    shards = index.select("name", start.alias("start"), "n_tokens")
    shards = shards.repartition(max(1, index.count()))
    read_fn = partial(_read_shards, folder, id_of_rank)
    return map_batches(
        shards, read_fn, "doc_id long, start long, n_tokens long, ids binary"
    )


def _count_token_frequencies(
    encoded: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    def count_ids(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                Ragged.of_bytes(batch["ids"], id_type).values, minlength=vocab_size
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(encoded.select("ids"), count_ids, "id long, uses long")
    totals = np.zeros(vocab_size, np.int64)
    for token_id, total in partial_counts.groupBy("id").sum("uses").collect():
        totals[token_id] = total
    return totals


def _encode(
    encoder: Encoder, end_id: int, id_type: np.dtype, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_batches(batches, size=MEMO_SLICE_BYTES):
        ids = encoder.encode(batch["text"], end_id)
        yield batch["doc_id"], Ragged(
            ids.values.astype(id_type), ids.bounds
        ).to_binary()


def _write_shard(
    folder: str, id_type: np.dtype, rank_of_id: np.ndarray, batches: Batches
) -> Iterator[Columns]:
    blocks = iter(slice_batches(batches, "ids", _BLOCK_TOKENS * id_type.itemsize))
    first_block = next(blocks, None)
    if first_block is None:
        return
    shard_name = f"tokens-{TaskContext.get().partitionId():06d}.svb"
    n_documents = n_tokens = 0
    with files.publish(f"{folder}/{shard_name}") as shard:
        for block in chain([first_block], blocks):
            ids = Ragged.of_bytes(block["ids"], id_type)
            control, data = varbyte.encode(rank_of_id.take(ids.values))
            doc_ids = block["doc_id"].to_numpy().astype("<i8")
            body = b"".join([doc_ids, ids.lengths.astype("<u4"), control, data])
            shard.write(
                _HEADER.pack(_MAGIC, len(ids), len(data), zlib.crc32(body)) + body
            )
            n_documents += len(ids)
            n_tokens += len(ids.values)
    yield [shard_name], [n_documents], [n_tokens]


def _read_shards(
    folder: str, id_of_rank: np.ndarray, batches: Batches
) -> Iterator[Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = f"{folder}/{entry['name']}"
        start = entry["start"]
        with files.open_file(path) as shard:
            while start < entry["start"] + entry["n_tokens"]:
                try:
                    doc_ids, ranks = _read_block(shard)
                except (ValueError, struct.error) as error:
                    raise ValueError(f"{path} is damaged: {error}") from error
                ids = Ragged(id_of_rank.take(ranks.values), ranks.bounds)
                yield doc_ids, start + ids.bounds[:-1], ids.lengths, ids.to_binary()
                start += len(ids.values)


def _read_block(shard: pa.NativeFile) -> tuple[np.ndarray, Ragged]:
    magic, n_documents, data_size, checksum = _HEADER.unpack(shard.read(_HEADER.size))
    if magic != _MAGIC:
        raise ValueError("a block lacks its mark")
    doc_ids = np.frombuffer(shard.read(8 * n_documents), "<i8")
    lengths = np.frombuffer(shard.read(4 * n_documents), "<u4")
    n_tokens = int(lengths.sum())
    control = np.frombuffer(shard.read(varbyte.control_size(n_tokens)), np.uint8)
    data = np.frombuffer(shard.read(data_size), np.uint8)
    if zlib.crc32(b"".join([doc_ids, lengths, control, data])) != checksum:
        raise ValueError("a block fails its checksum")
    return doc_ids, Ragged.of_lengths(varbyte.decode(control, data, n_tokens), lengths)
