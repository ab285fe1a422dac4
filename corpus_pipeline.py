"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory, which also
contains ``labels`` and ``benchmark``. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from scholarlake.llm import toxicity
from scholarlake.llm.corpus import Corpus
from scholarlake.llm.decontamination import drop_contaminated
from scholarlake.llm.near_duplicates import drop_near_duplicates
from scholarlake.llm.packing import split_documents, pack
from scholarlake.llm.queries import SEQUENCE_TOKENS, TRAINING_TOKENIZER
from scholarlake.llm.secret_scan import MASK, mask_secrets
from scholarlake.llm.tokenizer import tokenizer_file
from scholarlake.sources.scratch import drop_materialized, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``.

    Null and empty texts are also scored. If there are no labels, no documents are dropped.
    """
    corpus = Corpus(spark, sf_dir)
    return toxicity.drop_toxic(
        docs, toxicity.train(corpus.documents(), corpus.labels())
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster (80% overlap of five-word shingles).

    Rows with no words or a null doc_id are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with no text or doc_id are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update n_chars. All rows are kept; those without secrets are unchanged."""
    masked = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    n_chars = when(col("text").contains(MASK), length("text")).otherwise(col("n_chars"))
    return masked.withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, checksum and packed position of each document chunk.

    A null or empty text yields one EOS-only chunk. `packing.assemble_sequences` joins the chunks.
    """
    chunks = split_documents(docs, tokenizer_file(TRAINING_TOKENIZER), SEQUENCE_TOKENS)
    return pack(chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = Corpus(spark, sf_dir).documents()
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        drop_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs
