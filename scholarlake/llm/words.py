"""Memoize expensive computations so they run once per distinct word, not once per occurrence."""

from __future__ import annotations

from collections.abc import Callable, Hashable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scholarlake.llm.ragged import Ragged, concat_ranges

# Enough text per call to amortize the cost of scanning the cached words.
MEMO_SLICE_BYTES = 4 * 1024 * 1024

_SPACES = b" \t\n\v\f\r"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# UTF-8 lead byte of Latin-1 accented letters, and second bytes of the two symbols in that range.
_LATIN_BYTE = 0xC3
_LATIN_SIGN_BYTES = (0x97, 0xB7)
_MEMO_ENTRY_BYTES = 48
_WORDS_PER_CALL = 20_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

ComputeFn = Callable[[list[str]], Ragged]

_active_memos: dict[Hashable, WordMemo] = {}


def split_words(texts: pa.Array, marks: str = "") -> tuple[pa.Array, np.ndarray]:
    """Split texts wherever ASCII whitespace follows a character known not to be whitespace.

    Also splits wherever one of the ASCII ``marks`` follows a Latin-1 letter. Returns the words,
    with leading whitespace preserved, and the offsets that delimit each text in the word array.
    """
    text_bytes = Ragged.of_bytes(texts)
    content = text_bytes.values
    delimiter_table = bytes(byte in _SPACES + marks.encode() for byte in range(256))
    positions = (
        np.flatnonzero(
            np.frombuffer(content[1:].tobytes().translate(delimiter_table), bool)
        )
        + 1
    )
    last = content[positions - 1]
    second_last = content[positions - 2]
    after_word = (last > 0x20) & (
        (last < 0x80) | ~np.isin(second_last, _WIDE_SPACE_BYTES)
    )
    after_letter = ((last | 0x20) - np.uint8(ord("a")) < 26) | (
        (second_last == _LATIN_BYTE) & ~np.isin(last, _LATIN_SIGN_BYTES)
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[positions] = np.where(
        content[positions] <= 0x20, after_word, after_letter
    )
    is_boundary[text_bytes.bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return Ragged(content, offsets).to_binary().view(pa.string()), np.searchsorted(
        offsets, text_bytes.bounds
    )


def window_hashes(word_hashes: Ragged, width: int) -> Ragged:
    """Compute a 64-bit hash for each sliding window of ``width`` word hashes within a row."""
    window_count = max(len(word_hashes.values) - width + 1, 0)
    hashes = np.zeros(window_count, np.uint64)
    for offset in range(width):
        hashes ^= word_hashes.values[offset : offset + window_count]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    lengths = np.maximum(word_hashes.lengths - width + 1, 0)
    return Ragged.of_lengths(
        hashes[concat_ranges(word_hashes.bounds[:-1], lengths)], lengths
    )


class WordMemo:
    """Cache of the values that ``compute`` returns for each word from `split_words`.

    Above ``max_bytes``, the least frequently used words are evicted. Eviction causes
    recomputation but does not affect results.
    """

    def __init__(
        self, compute: ComputeFn, marks: str = "", max_bytes: int = 48 * 1024 * 1024
    ):
        self._compute = compute
        self._marks = marks
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._numbers = compute([])
        self._uses = np.zeros(0, np.int64)

    @classmethod
    def shared(cls, key: Hashable, compute: ComputeFn, marks: str = "") -> WordMemo:
        """Return the cache shared by successive tasks on a Python worker, which keeps only one."""
        if key not in _active_memos:
            _active_memos.clear()
            _active_memos[key] = cls(compute, marks)
        return _active_memos[key]

    def expand(self, texts: pa.Array) -> Ragged:
        """Return one row per text, with the values of its words concatenated in order."""
        indices, bounds = self._look_up(texts)
        return self._numbers.take(indices).joined(bounds)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the length of each row that `expand` would produce."""
        indices, bounds = self._look_up(texts)
        return Ragged(self._numbers.lengths[indices], bounds).sums()

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        self._make_room()
        words, bounds = split_words(texts, self._marks)
        cached_count = len(self._words)
        # Dictionary indices are assigned by first appearance, so cached words keep their indices.
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_values = self._compute([])
        for start in range(cached_count, len(encoded.dictionary), _WORDS_PER_CALL):
            batch_words = encoded.dictionary[start : start + _WORDS_PER_CALL]
            batch_values = self._compute(
                batch_words.to_numpy(zero_copy_only=False).tolist()
            )
            new_values = new_values.followed_by(batch_values)
        indices = encoded.indices.to_numpy()[cached_count:]
        use_counts = np.bincount(indices, minlength=len(encoded.dictionary))
        use_counts[:cached_count] += self._uses
        self._words, self._uses = encoded.dictionary, use_counts
        self._numbers = self._numbers.followed_by(new_values)
        return indices, bounds

    def _make_room(self) -> None:
        data_bytes = self._words.nbytes + self._numbers.values.nbytes
        if data_bytes + _MEMO_ENTRY_BYTES * len(self._words) <= self._max_bytes:
            return
        entry_sizes = pc.binary_length(self._words).to_numpy() + _MEMO_ENTRY_BYTES
        entry_sizes = (
            entry_sizes + self._numbers.lengths * self._numbers.values.itemsize
        )
        by_frequency = np.argsort(-self._uses, kind="stable")
        retained = np.sort(
            by_frequency[np.cumsum(entry_sizes[by_frequency]) <= 0.7 * self._max_bytes]
        )
        self._words, self._uses = self._words.take(retained), self._uses[retained]
        self._numbers = self._numbers.take(retained)
