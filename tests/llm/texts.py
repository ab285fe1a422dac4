"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from functools import cache
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from scholarlake.llm.tokenizer import tokenizer_file

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "It's we'll they'RE  two  spaces\n\nand\u00a0 no-break \u2003 spaces ",
    "Ünïcödé e\u0301 ΣΟΦΟΣ İstanbul ß, 5×3÷2. 漢字かな 😀👩\u200d👩\u200d👧",
    "a<|endoftext|>b <|endoftext|> <|ENDOFTEXT|> <|startoftext|>",
    "\x00\x1f\x7f\x85 control",
]

# Column names that the operators use internally.
_CLASHING_COLUMNS = (
    "ids length offset piece start sequence_id score spans kept component_id n_tokens n_bytes"
    " row_key text_hash cell window content payload original tree block vector part place"
)


def generate_prose(seed: int, num_words: int) -> str:
    rng = Random(seed)
    syllables = [
        "ta",
        "ri",
        "mon",
        "el",
        "ku",
        "sha",
        "vé",
        "op",
        "ing",
        "dra",
        "lu",
        "zen",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in _CLASHING_COLUMNS.split()})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    return with_clashing_columns(table(spark, rows, "doc_id long, text string"))


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)


def get_reference_token_ids(name: str, text: str | None) -> list[int]:
    """Encode the full text with the tokenizers library and return the token IDs."""
    return _library(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@cache
def _library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))
