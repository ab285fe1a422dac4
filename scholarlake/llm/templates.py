"""Encode texts as sequences of word codes, with numbers, names and units as typed slots.

A code is a 64-bit hash of the case-folded word, with its kind stored in the two lowest bits. Case,
punctuation and whitespace are otherwise ignored.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pyarrow as pa
import xxhash

from scholarlake.llm.ragged import Ragged
from scholarlake.llm.words import WordMemo

WORD, NUMBER, NAME, UNIT = range(4)
KIND_BITS = 3

# These scripts do not separate words with spaces, so each character is treated as a word.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_TOKEN = re.compile(
    rf"\d+(?:[.,:/]\d+)*|[{_CJK_RANGES}]|[^\W\d_{_CJK_RANGES}]+|[$€£¥%°]"
)

# English number words, singular unit names, and common sentence-initial words.
_NUMBER_WORDS = frozenset(
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    " sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety"
    " hundred thousand million billion dozen half twice".split()
)
_UNITS = frozenset(
    "$ € £ ¥ % ° dollar cent euro yen percent degree mm cm m km millimeter millimetre centimeter"
    " centimetre meter metre kilometer kilometre inch inches foot feet ft yard mile mph mg g kg"
    " gram kilogram ton tonne ounce oz pound lb ml liter litre gallon pint quart cup second sec"
    " minute min hour hr day week month year acre hectare watt kw volt joule kb mb gb tb".split()
)
_COMMON_WORDS = frozenset(
    "a after all an and are as at before but by calculate can compute determine did do does during"
    " each every explain find for from given how i if in is it let no not now of on or since so"
    " solve some suppose that the then there these this to today was we were what when where which"
    " while who why will with write yesterday you".split()
)
# Pronouns vary with the name they refer to, so they are all normalised to the same word.
_PRONOUNS = frozenset(
    "he she they him her them his hers their himself herself themselves".split()
)


def word_codes(texts: pa.Array) -> Ragged:
    return WordMemo.shared(__name__, _encode_words, marks=".,;:!?").expand(texts)


def without_slot_kinds(codes: Ragged) -> Ragged:
    """Clear the kind bits of every code, producing a template with no slots."""
    return Ragged(codes.values & ~np.uint64(KIND_BITS), codes.bounds)


def with_merged_slots(codes: Ragged) -> Ragged:
    """Merge consecutive slots of the same kind, such as "New York", into a single slot."""
    kinds = codes.values & np.uint64(KIND_BITS)
    is_run_start = np.ones(len(kinds) + 1, bool)
    is_run_start[1:-1] = (kinds[1:] == WORD) | (kinds[1:] != kinds[:-1])
    is_run_start[codes.bounds] = True
    run_starts = np.flatnonzero(is_run_start)
    merged = (
        np.add.reduceat(codes.values ^ kinds, run_starts[:-1]) | kinds[run_starts[:-1]]
    )
    return Ragged(merged, np.searchsorted(run_starts, codes.bounds))


def with_placeholders(codes: Ragged) -> Ragged:
    """Replace each slot's code with its kind."""
    kinds = codes.values & np.uint64(KIND_BITS)
    return Ragged(np.where(kinds == WORD, codes.values, kinds), codes.bounds)


def _encode_words(words: list[str]) -> Ragged:
    tokens_per_word = (
        _TOKEN.findall(unicodedata.normalize("NFKC", word)) for word in words
    )
    return Ragged.of_lists(
        (map(_encode_token, tokens) for tokens in tokens_per_word), np.uint64
    )


def _encode_token(token: str) -> int:
    word, kind = token.casefold(), WORD
    if word in _PRONOUNS:
        word = "they"
    elif word[0].isdigit() or word in _NUMBER_WORDS:
        kind = NUMBER
    elif word in _UNITS or word.removesuffix("s") in _UNITS:
        word, kind = word.removesuffix("s"), UNIT
    elif token[0].isupper() and not token.isupper() and word not in _COMMON_WORDS:
        kind = NAME
    return xxhash.xxh3_64_intdigest(word.encode()) & ~KIND_BITS | kind
