"""A bag-of-subwords text classifier, based on Joulin et al., "Bag of Tricks for Efficient Text
Classification" (2016).

Each text is represented by the mean embedding of its words' character n-grams, and a linear softmax
layer maps that mean to class probabilities. This generalizes to unseen spellings, which share most
of their n-grams with known ones.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from floorboard.llm.arrays import (
    lengths_to_offsets,
    to_byte_strings,
    mix64,
    segment_sums,
    concat_ranges,
)
from floorboard.llm.words import PUNCTUATION_SPLIT_TABLE, split_words

SUBWORD_LENGTHS = range(3, 7)
NUM_BUCKETS = 1 << 22
# Number of zero vectors added to each bag, so that one spurious n-gram cannot dominate a short text.
PADDING = 500

EPOCHS = 250
LEARNING_RATE = 0.05
WEIGHT_DECAY = 3e-4
# Training scales each bag down by up to this fraction to simulate n-grams lost to misspellings.
MAX_DROPOUT_RATE = 0.6


class SubwordBags:
    """Hashed character n-grams for a batch of texts, computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        self._words = split_words(texts, PUNCTUATION_SPLIT_TABLE)
        delimited = b"><".join([b"", *to_byte_strings(self._words.vocabulary), b""])[
            1:-1
        ]
        chars = np.frombuffer(
            delimited.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
        )
        word_offsets = np.append(np.flatnonzero(chars == ord("<")), len(chars))
        remaining_chars = np.repeat(
            word_offsets[1:], np.diff(word_offsets)
        ) - np.arange(len(chars))

        padded = np.pad(chars, (0, SUBWORD_LENGTHS[-1]))
        hashes = np.zeros(len(chars), np.uint64)
        buckets_by_length = []
        for length in range(1, SUBWORD_LENGTHS.stop):
            hashes = mix64(hashes + padded[length - 1 :][: len(chars)])
            if length in SUBWORD_LENGTHS:
                buckets_by_length.append(
                    (hashes & np.uint64(NUM_BUCKETS - 1)).astype(np.int32)
                )
        within_word = remaining_chars[:, None] >= np.array(SUBWORD_LENGTHS)
        self._buckets = np.column_stack(buckets_by_length)[within_word]
        self._bounds = lengths_to_offsets(within_word.sum(axis=1))[word_offsets]
        self._lengths = np.diff(self._bounds)
        self._sizes = PADDING + segment_sums(
            self._lengths[self._words.ids], self._words.bounds
        )

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's buckets, which may repeat, and the relative frequency of each entry."""
        for size, (start, end) in zip(self._sizes, pairwise(self._words.bounds)):
            word_ids, counts = np.unique(self._words.ids[start:end], return_counts=True)
            lengths = self._lengths[word_ids]
            buckets = self._buckets[concat_ranges(self._bounds[word_ids], lengths)]
            yield buckets, np.repeat(counts / size, lengths)

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``bucket_values`` over each text's padded bag."""
        word_sums = segment_sums(bucket_values[self._buckets], self._bounds)
        return (
            segment_sums(word_sums[self._words.ids], self._words.bounds) / self._sizes
        )


class SubwordModel(NamedTuple):
    """Embeddings for ``buckets`` and a two-class softmax layer. Other buckets have zero vectors."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text.

        The output layer is linear, so it is applied to the embeddings before they are averaged.
        """
        bucket_margins = np.zeros(NUM_BUCKETS, np.float32)
        bucket_margins[self.buckets] = _margin(self.vectors @ self.weights)
        return _sigmoid(SubwordBags(texts).means(bucket_margins) + _margin(self.bias))


class TrainingExamples(NamedTuple):
    """Labelled bags in CSR form: indices ``slots``, values ``shares``, row offsets ``bounds``."""

    labels: np.ndarray
    slots: np.ndarray
    shares: np.ndarray
    bounds: np.ndarray


def train(
    buckets: np.ndarray, examples: TrainingExamples, dimensions: int
) -> SubwordModel:
    """Jointly fit the embeddings and output layer with full-batch Adam on cross-entropy loss."""
    labels, indices, frequencies, offsets = examples
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.01, (len(buckets), dimensions))
    weights = rng.normal(0, 0.1, (dimensions, 2))
    bias = np.log(np.bincount(labels, minlength=2) + [2.0, 1.0])
    if not len(indices):
        return SubwordModel(buckets, 0 * vectors, weights, bias)

    # Relative frequencies are tiny. Rescale to a median of 1 to keep gradient steps well scaled.
    scale = 1 / np.median(frequencies)
    frequencies = frequencies * scale
    lengths = np.diff(offsets)
    optimizer = _Adam([vectors, weights, bias])
    for _ in range(EPOCHS):
        keep_rates = 1 - rng.uniform(0, MAX_DROPOUT_RATE, len(labels))
        margins = keep_rates * segment_sums(
            _margin(vectors @ weights)[indices] * frequencies, offsets
        )
        errors = (_sigmoid(margins + _margin(bias)) - labels) / len(labels)
        margin_grads = np.bincount(
            indices, np.repeat(errors * keep_rates, lengths) * frequencies, len(buckets)
        )
        logit_grads = np.outer(margin_grads, [-1, 1])
        optimizer.step(
            logit_grads @ weights.T + WEIGHT_DECAY * vectors,
            vectors.T @ logit_grads + WEIGHT_DECAY * weights,
            errors.sum() * np.array([-1, 1]),
        )
    return SubwordModel(buckets, vectors * scale, weights, bias)


def _margin(logits: np.ndarray) -> np.ndarray:
    return logits[..., 1] - logits[..., 0]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


class _Adam:
    """In-place Adam optimizer with the default decay rates from Kingma and Ba (2015)."""

    def __init__(self, parameters: list[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, *gradients: np.ndarray) -> None:
        self._steps += 1
        step_size = (
            LEARNING_RATE * np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
