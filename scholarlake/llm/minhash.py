"""Shingle sets and their b-bit MinHash sketches (Li and König, 2010), for a batch of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from scholarlake.llm.ragged import Ragged
from scholarlake.llm.words import split_words, window_hashes


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and sketching for near-duplicate detection.

    threshold: minimum Jaccard similarity between two texts' sets of ``shingle_words``-word shingles.
    hashes, bits: a signature keeps the lowest ``bits`` bits of each of ``hashes`` MinHash values.
    miss: false negative rate for a pair exactly at the threshold, applied separately to LSH banding
        and to signature comparison. It falls steeply for more similar pairs.
    """

    threshold: Fraction = Fraction(4, 5)
    shingle_words: int = 5
    hashes: int = 256
    bits: int = 2
    miss: float = 1e-7

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold < 1
            or self.hashes % 64
            or self._bands_needed(1) > self.hashes
        ):
            raise ValueError(
                "needs a threshold between 0 and 1, and enough hashes in sets of 64"
            )

    @cached_property
    def band_size(self) -> int:
        """The largest LSH band size for which the required bands fit within ``hashes``."""
        sizes = range(1, 17)
        return max(
            size for size in sizes if size * self._bands_needed(size) <= self.hashes
        )

    @property
    def bands(self) -> int:
        return self._bands_needed(self.band_size)

    @cached_property
    def least_estimate(self) -> float:
        """The `estimate` cutoff with a false negative rate of at most ``miss`` at the threshold."""
        match_prob = float(self.threshold + (1 - self.threshold) / 2**self.bits)
        counts = np.arange(self.hashes + 1)
        log_binom = np.array(
            [math.log(math.comb(self.hashes, count)) for count in counts]
        )
        pmf = np.exp(
            log_binom
            + counts * math.log(match_prob)
            + counts[::-1] * math.log1p(-match_prob)
        )
        return self._corrected(np.searchsorted(np.cumsum(pmf), self.miss))

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted 64-bit hashes of each text's distinct shingles.

        Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
        shingle produces one shingle of all its words, and a text with no words produces none.
        """
        tokens, bounds = split_words(texts)
        encoded = tokens.dictionary_encode()
        vocabulary = encoded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)
        token_hashes = (
            map(xxhash.xxh3_64_intdigest, token.lower().split()) for token in vocabulary
        )
        words = (
            Ragged.of_lists(token_hashes, np.uint64)
            .take(encoded.indices.to_numpy())
            .joined(bounds)
        )

        pad_lengths = np.where(
            words.lengths, np.maximum(self.shingle_words - words.lengths, 0), 0
        )
        padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_lengths), 0)
        words = Ragged.of_lengths(padded, words.lengths + pad_lengths)
        return window_hashes(words, self.shingle_words).distinct()

    def sketch(self, shingle_sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's LSH band keys and its signature, as bit planes in 64-bit words."""
        minima = self._minima(shingle_sets)
        keys = np.tile(
            np.arange(1, self.bands + 1, dtype=np.uint64) << 32, (len(shingle_sets), 1)
        )
        for band_row in range(self.band_size):
            keys = _splitmix64_mix(
                keys ^ minima[:, band_row * self.bands : (band_row + 1) * self.bands]
            )
        planes = [
            np.packbits((minima >> bit & 1).astype(bool), axis=1)
            for bit in range(self.bits)
        ]
        return keys.view(np.int64), np.hstack(planes).view(np.uint64)

    def estimate(
        self, signatures: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate the row-wise Jaccard similarity between two arrays of signatures."""
        planes = (signatures ^ other_signatures).reshape(
            -1, self.bits, self.hashes // 64
        )
        mismatch_counts = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(
            axis=1
        )
        return self._corrected(self.hashes - mismatch_counts)

    def reaches_threshold(
        self, intersection: np.ndarray, union: np.ndarray
    ) -> np.ndarray:
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def _bands_needed(self, band_size: int) -> int:
        return math.ceil(
            math.log(self.miss) / math.log1p(-float(self.threshold) ** band_size)
        )

    def _corrected(self, match_counts: np.ndarray) -> np.ndarray:
        """Convert match counts to similarities, correcting for random low-bit collisions."""
        collision_prob = 2.0**-self.bits
        return (match_counts / self.hashes - collision_prob) / (1 - collision_prob)

    def _minima(self, shingle_sets: Ragged) -> np.ndarray:
        nonempty_rows = np.flatnonzero(shingle_sets.lengths)
        starts = shingle_sets.bounds[nonempty_rows]
        shingles = shingle_sets.values.astype(np.uint32)
        permuted = np.empty_like(shingles)
        minima = np.zeros((len(shingle_sets), self.hashes), np.uint64)
        factors = (
            _splitmix64_mix(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        for column, factor in enumerate(factors):
            np.multiply(shingles, factor, out=permuted)
            minima[nonempty_rows, column] = np.minimum.reduceat(permuted, starts)
        # The low bits of a product depend on few bits of the shingle; mixing makes them uniform.
        return _splitmix64_mix(minima)


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
