"""Queries that run each corpus operator with production settings on a data directory's tables."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    sha1,
    sha2,
    size,
    transform,
)

from scholarlake.llm import secret_scan, toxicity, vector_search, warc
from scholarlake.llm.chat import render_per_participant, with_token_masks
from scholarlake.llm.corpus import Corpus
from scholarlake.llm.decontamination import find_contamination
from scholarlake.llm.minhash import MinHash
from scholarlake.llm.near_duplicates import find_near_duplicates
from scholarlake.llm.packing import split_documents, pack
from scholarlake.llm.token_counts import count_tokens
from scholarlake.llm.token_files import read_token_files, write_token_files
from scholarlake.llm.tokenizer import tokenizer_file
from scholarlake.sources.scratch import create_scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 2048


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than 512 tokens."""
    counts = count_tokens(
        Corpus(spark, data_dir).documents(), tokenizer_file(COUNTING_TOKENIZER)
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document, or piece of a longer one, in 2048-token sequences."""
    documents = Corpus(spark, data_dir).documents()
    pieces = split_documents(
        documents, tokenizer_file(TRAINING_TOKENIZER), SEQUENCE_TOKENS, end_id=0
    )
    return pack(_replace_ids_with_checksum(pieces), SEQUENCE_TOKENS)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and read it back, returning one row per document."""
    output_dir = create_scratch_folder(spark, "tokens")
    documents = Corpus(spark, data_dir).documents()
    write_token_files(
        documents, output_dir, tokenizer_file(TRAINING_TOKENIZER), end_id=1
    )
    return _replace_ids_with_checksum(read_token_files(spark, output_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product for every 50th embedding, excluding itself."""
    vectors = vector_search.quantize(Corpus(spark, data_dir).embeddings())
    queries = vectors.where(col("vec_id") % 50 == 0)
    return vector_search.top_k(vector_search.build_index(vectors), queries, k=5)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations from each participant's perspective, as text and tokens with masks."""
    examples = render_per_participant(Corpus(spark, data_dir).conversations())
    return with_token_masks(examples, tokenizer_file(COUNTING_TOKENIZER))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% similarity, and whether it is kept."""
    return find_near_duplicates(
        Corpus(spark, data_dir).documents(), MinHash(Fraction(85, 100))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex matches."""
    findings = secret_scan.find_secrets(Corpus(spark, data_dir).documents())

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    corpus = Corpus(spark, data_dir)
    return find_contamination(corpus.documents(), corpus.benchmark())


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files and read them back, returning one row per page."""
    output_dir = create_scratch_folder(spark, "archives")
    warc.write_archives(Corpus(spark, data_dir).pages(), output_dir)
    records = warc.read_archives(spark, output_dir, split_bytes=4 * 1024**2)
    records = records.where("record_type <> 'warcinfo'").select(
        col("headers")["page-id"].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    payload_cols = ("payload_bytes", "payload_digest")
    return warc.with_originals(records, "page_id", *payload_cols).select(
        "page_id",
        *(coalesce(f"original.{name}", name).alias(name) for name in payload_cols),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 20% of the labels held out."""
    corpus = Corpus(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(corpus.documents(), corpus.labels().where(~held_out))
    predicted = (col("score") >= 0.5).cast("int")
    return toxicity.score_documents(corpus.documents(), model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
