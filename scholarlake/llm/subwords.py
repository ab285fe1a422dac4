"""A bag-of-subwords classifier based on fastText (Joulin et al., 2017; Bojanowski et al., 2017).

A word's subwords are its character n-grams, with a boundary marker at each end, so a misspelling
shares most of them with the correct word. A text is represented by the mean of its subword
embeddings, and a linear layer with a softmax maps that mean to class probabilities.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scholarlake.llm.ragged import Ragged
from scholarlake.llm.words import window_hashes

BUCKETS = 2**22
_GRAM_SIZES = (3, 4, 5, 6)
_WORD_BOUNDARY = " "
_BATCH_ROWS = 128
_LEARNING_RATE = 0.3
# Train on frequencies in percent, so one learning rate suits the embeddings and the output layer.
_GAIN = 100
# Per-class augmentation limit: the most a text's frequencies are scaled towards the other class.
_HARDENING = np.array([3.0, 3.0**-0.5])


@dataclass(frozen=True)
class SubwordBags:
    """Subword features for a batch: each text's word ids, and each distinct word's hash buckets."""

    words: Ragged
    buckets: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> SubwordBags:
        """Build bags from lowercased, whitespace-split words, trimming surrounding punctuation."""
        tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
        encoded = pc.utf8_trim(tokens.values, string.punctuation).dictionary_encode()
        words = encoded.dictionary.to_numpy(zero_copy_only=False)
        padded = _WORD_BOUNDARY + (2 * _WORD_BOUNDARY).join(words) + _WORD_BOUNDARY
        code_points = Ragged.of_lengths(
            np.frombuffer(padded.encode("utf-32-le"), "<u4"),
            pc.utf8_length(encoded.dictionary).to_numpy() + 2,
        )
        ngrams = Ragged.of_lists([], np.int32)
        for size in _GRAM_SIZES:
            hashes = window_hashes(code_points, size)
            buckets = (hashes.values & np.uint64(BUCKETS - 1)).astype(np.int32)
            ngrams = ngrams.followed_by(Ragged(buckets, hashes.bounds))
        by_word = ngrams.take(
            np.arange(len(ngrams)).reshape(len(_GRAM_SIZES), -1).T.ravel()
        )
        return cls(
            Ragged(
                encoded.indices.to_numpy(), tokens.offsets.to_numpy().astype(np.int64)
            ),
            Ragged(by_word.values, by_word.bounds[:: len(_GRAM_SIZES)].copy()),
        )

    def distinct_buckets(self, text_index: int) -> np.ndarray:
        """Return the hash buckets of a text's distinct words."""
        return self.buckets.take(np.unique(self.words[text_index])).values

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean subword value for each text, or 0 if it has no subwords."""
        word_sums = Ragged(
            bucket_values[self.buckets.values], self.buckets.bounds
        ).sums()
        return self._per_text(word_sums) / np.maximum(
            self._per_text(self.buckets.lengths), 1
        )

    def shares(self, vocabulary: np.ndarray) -> tuple[Ragged, Ragged]:
        """Return each text's vocabulary indices and their frequencies among all its subwords."""
        bucket_to_feature = np.full(BUCKETS, -1, np.int32)
        bucket_to_feature[vocabulary] = np.arange(len(vocabulary))
        feature_ids = bucket_to_feature[self.buckets.values]
        in_vocab = Ragged(feature_ids, self.buckets.bounds).where(feature_ids >= 0)
        in_vocab = in_vocab.take(self.words.values).joined(self.words.bounds)
        keys, counts = np.unique(
            in_vocab.owners() * BUCKETS + in_vocab.values, return_counts=True
        )
        text_indices = keys // BUCKETS
        bounds = np.searchsorted(text_indices, np.arange(len(self.words) + 1))
        frequencies = (
            counts / self._per_text(self.buckets.lengths)[text_indices]
        ).astype(np.float32)
        return Ragged((keys % BUCKETS).astype(np.int32), bounds), Ragged(
            frequencies, bounds
        )

    def _per_text(self, word_values: np.ndarray) -> np.ndarray:
        return Ragged(word_values[self.words.values], self.words.bounds).sums()


@dataclass(frozen=True)
class SubwordModel:
    """Embeddings for a ``vocabulary`` of hash buckets, plus a two-class output layer.

    Out-of-vocabulary buckets have a zero embedding.
    """

    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        vocabulary: np.ndarray,
        evidence: np.ndarray,
        feature_ids: Ragged,
        frequencies: Ragged,
        labels: np.ndarray,
        dimensions: int = 16,
        steps: int = 1500,
    ) -> SubwordModel:
        """Train the embeddings and output layer jointly with AdaGrad on cross-entropy loss.

        ``feature_ids`` and ``frequencies`` come from `SubwordBags.shares`. Each embedding's learning
        rate scales with the squared ``evidence`` that its subword indicates class 1, which limits
        overfitting when labels are scarce. Batches sample each class in proportion to the square
        root of its size. Random scaling makes examples harder: class 1 frequencies shrink, as if
        benign words were added, and class 0 frequencies grow, as in a short text where an
        incidental subword has a high relative frequency.

        If either class has no examples, the model always predicts the smoothed class 1 prior.
        """
        rng = np.random.default_rng(0)
        class_rows = [np.flatnonzero(labels == label) for label in (0, 1)]
        class_sizes = np.array([len(rows) for rows in class_rows])
        embeddings = np.zeros((len(vocabulary), dimensions), np.float32)
        weights = (rng.normal(size=(dimensions, 2)) / dimensions**0.5).astype(
            np.float32
        )
        bias = np.log(class_sizes + (1, 0.5)).astype(np.float32)
        if not (class_sizes.all() and evidence.any()):
            return cls(vocabulary, embeddings, weights, bias)

        n_samples = np.ceil(
            _BATCH_ROWS * class_sizes**0.5 / (class_sizes**0.5).sum()
        ).astype(int)
        learning_rates = (
            _LEARNING_RATE * (evidence[:, None] / evidence.max()) ** 2,
            _LEARNING_RATE,
            _LEARNING_RATE,
        )
        params = (embeddings, weights, bias)
        grad_sq_sums = [np.full_like(param, 1e-12) for param in params]
        for _ in range(steps):
            rows = np.concatenate(list(map(rng.choice, class_rows, n_samples)))
            features = feature_ids.take(rows)
            bags = np.zeros((len(rows), len(vocabulary)), np.float32)
            bags[features.owners(), features.values] = (
                frequencies.take(rows).values * _GAIN
            )
            bags *= (_HARDENING[labels[rows]] ** rng.random(len(rows)))[:, None]
            means = bags @ embeddings
            error = _softmax(means @ weights + bias)
            error[np.arange(len(rows)), labels[rows]] -= 1
            grads = (bags.T @ (error @ weights.T), means.T @ error, error.sum(axis=0))
            for param, grad, lr, grad_sq_sum in zip(
                params, grads, learning_rates, grad_sq_sums
            ):
                grad_sq_sum += grad**2
                param -= lr * grad / np.sqrt(grad_sq_sum)
        return cls(vocabulary, embeddings * _GAIN, weights, bias)

    def margins(self) -> np.ndarray:
        """Return each bucket's class 1 logit margin; averaging commutes with the linear layer."""
        margins = np.zeros(BUCKETS, np.float32)
        margins[self.vocabulary] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return margins

    def probabilities(self, bags: SubwordBags, margins: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each text, given this model's `margins`."""
        return _softmax(np.outer(bags.means(margins), (0, 1)) + self.bias)[:, 1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
