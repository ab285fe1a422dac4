"""Executor-side tokenization that produces the same ids as the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import json
import os
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from scholarlake.llm.ragged import Ragged
from scholarlake.llm.words import WordMemo
from scholarlake.sources import storage

_LATIN_LETTERS = re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1"))
_PUNCTUATION = '.,;:!?")*%&$#'
_BRACKETED = re.compile(r"<[\w|/]+>|\[\w+\]")

# Tokenizer pipeline steps that never look ahead into the whitespace or punctuation after a word.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

_tokenizer_cache: dict[str, _LoadedTokenizer] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{folder.rstrip('/')}/{name}"


@dataclass(frozen=True)
class Encoder:
    """Encodes full texts in Spark tasks without adding special tokens, truncating or padding.

    If the tokenizer encodes words independently, ids are cached per word and only cache misses
    are tokenized.
    """

    definition: Broadcast
    digest: str
    vocabulary_size: int
    is_wordwise: bool
    longest_added_token: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoder:
        """Load a tokenizer JSON file from a local path or URI and broadcast it to the executors."""
        is_uri = ":/" in path
        content = storage.read_bytes(spark, path) if is_uri else Path(path).read_bytes()
        definition = json.loads(content)
        return cls(
            spark.sparkContext.broadcast(content),
            hashlib.sha256(content).hexdigest(),
            1 + max(Tokenizer.from_buffer(content).get_vocab().values()),
            _is_wordwise(definition),
            max(
                (len(token["content"]) for token in definition["added_tokens"]),
                default=0,
            ),
        )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """Encode each text as uint32 token ids, appending ``end_id`` if provided."""
        if self.is_wordwise:
            ids = self._memo().expand(texts)
        else:
            ids = Ragged.of_lists(map(self._library().ids, texts.to_pylist()), "<u4")
        if end_id is None:
            return ids
        return Ragged.of_lengths(
            np.insert(ids.values, ids.bounds[1:], end_id), ids.lengths + 1
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        return (
            self._memo().count(texts)
            if self.is_wordwise
            else self.encode(texts).lengths
        )

    def encode_with_offsets(self, text: str) -> Encoding:
        return self._library().tokenizer.encode(text, add_special_tokens=False)

    def _memo(self) -> WordMemo:
        return WordMemo.shared(self.digest, self._library().ids_of_words, _PUNCTUATION)

    def _library(self) -> _LoadedTokenizer:
        if self.digest not in _tokenizer_cache:
            _tokenizer_cache[self.digest] = _LoadedTokenizer(self.definition.value)
        return _tokenizer_cache[self.digest]


class _LoadedTokenizer:
    """A tokenizer instance local to one Python worker."""

    def __init__(self, definition: bytes):
        # Each task gets one core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def ids_of_words(self, words: list[str]) -> Ragged:
        """Return the token ids of each word.

        A run of Latin letters is a single pre-token, so it can use a translation table instead
        of the normalizer and pre-tokenizer.
        """
        plain_word_pattern, char_map = self._plain_words
        tokenize = self.tokenizer.model.tokenize
        ids = (
            (
                [token.id for token in tokenize(word.translate(char_map))]
                if plain_word_pattern.fullmatch(word)
                else self.ids(word)
            )
            for word in words
        )
        return Ragged.of_lists(ids, "<u4")

    @cached_property
    def _plain_words(self) -> tuple[re.Pattern, dict[int, str]]:
        """A regex for single-pre-token words and a translation table that preprocesses them."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]

        char_map = {letter: "".join(pre_tokenize(letter)) for letter in _LATIN_LETTERS}
        spaces = [space for space in " \n" if len(pre_tokenize(f"{space}a")) == 1]
        char_map |= {
            space: pre_tokenize(f"{space}a")[0].removesuffix("a") for space in spaces
        }
        pattern = f"[{''.join(spaces)}]?[{''.join(_LATIN_LETTERS)}]+"
        return re.compile(pattern), str.maketrans(char_map)


def _is_wordwise(definition: dict) -> bool:
    """Return whether splitting text at word ends is known to preserve its tokenization."""
    normalizers = _flatten_steps(definition["normalizer"], "normalizers")
    first_step, *other_steps = _flatten_steps(
        definition["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and any(
            supported.items() <= first_step.items()
            for supported in _WORDWISE_PRE_TOKENIZERS
        )
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in other_steps
        )
        and not definition["model"].get("dropout")
        and not any(
            token["rstrip"]
            or token["single_word"]
            or not _BRACKETED.fullmatch(token["content"])
            for token in definition["added_tokens"]
        )
    )


def _flatten_steps(step: dict | None, key: str) -> list[dict]:
    return step.get(key, [step]) if step else []
