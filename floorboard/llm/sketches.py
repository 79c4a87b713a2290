"""Shingle sets, bottom-k sketches, and pairwise similarity within a tile of documents."""

import math
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from floorboard.llm.arrays import (
    lengths_to_offsets,
    to_byte_strings,
    mix64,
    segment_sums,
    concat_ranges,
    run_start_mask,
)
from floorboard.llm.words import WHITESPACE_SPLIT_TABLE, split_words

# Maximum probability that sketch filtering misses a pair of documents at the similarity threshold.
FALSE_NEGATIVE_RATE = 1e-9


@dataclass(frozen=True)
class Similarity:
    """The near-duplicate threshold and the sketch overlap required of candidate pairs."""

    shingle_words: int
    threshold: Fraction
    sketch_size: int
    min_shared: int

    @classmethod
    def of(cls, shingle_words: int, threshold: float, sketch_size: int) -> "Similarity":
        """Build the settings, deriving the minimum union sketch overlap from the binomial CDF."""
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word or more, and the threshold must be in (0, 1]"
            )
        binomial_cdf = accumulate(
            math.comb(sketch_size, n)
            * threshold**n
            * (1 - threshold) ** (sketch_size - n)
            for n in range(sketch_size + 1)
        )
        min_shared = sum(
            probability <= FALSE_NEGATIVE_RATE for probability in binomial_cdf
        )
        if not min_shared:
            raise ValueError(
                f"Sketches of {sketch_size} values would miss links at {threshold}"
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        return cls(shingle_words, exact_threshold, sketch_size, min_shared)

    def on_full_sets(self) -> "Similarity":
        """Return a copy whose sketches hold the full sets, with no allowance for sampling error."""
        return replace(self, sketch_size=2**31 - 1, min_shared=2**31 - 1)

    def reached(self, shared, total):
        """Check whether ``shared / total`` meets the threshold, for scalars, arrays or columns."""
        return shared * self.threshold.denominator >= total * self.threshold.numerator

    def plausible(
        self, shared: np.ndarray, sample_size: np.ndarray | int
    ) -> np.ndarray:
        """Check whether the sampled overlap is large enough to keep a pair as a candidate."""
        return (shared >= self.min_shared) | self.reached(shared, sample_size)


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> list[np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes, sorted so that its sketch is a prefix."""
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    vocabulary = to_byte_strings(words.vocabulary)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.ids
    ]
    shingles = _hash_shingles(hashes, width)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            shingle_sets.append(sorted_shingles[run_start_mask(sorted_shingles)])
        else:
            shingle_sets.append(_hash_shingles(hashes[start:end], max(end - start, 1)))
    return shingle_sets


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    shingle_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        shingle_hashes = mix64(
            shingle_hashes + word_hashes[offset : offset + len(shingle_hashes)]
        )
    return shingle_hashes.view(np.int64)


class Tile:
    """A bounded batch of non-empty shingle sets, with hashes encoded as dense ranks in the tile."""

    def __init__(self, shingle_sets: list[np.ndarray], similarity: Similarity):
        self._similarity = similarity
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        unique_hashes, self._ranks = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._padding = len(unique_hashes)
        self._marked = np.zeros(len(unique_hashes), bool)

        sketch_mask = np.arange(similarity.sketch_size) < self._sizes[:, None]
        sketch_ranks = self._ranks[concat_ranges(self._starts, sketch_mask.sum(axis=1))]
        self._sketches = np.full(sketch_mask.shape, self._padding)
        self._sketches[sketch_mask] = sketch_ranks
        self._holders = np.nonzero(sketch_mask)[0][np.argsort(sketch_ranks)]
        self._lists = lengths_to_offsets(np.bincount(sketch_ranks))

    def merged(self, labels: np.ndarray) -> np.ndarray:
        """Assign each connected component its minimum label, skipping pairs that share a label."""
        labels = labels.copy()
        for index in range(len(labels) - 1):
            candidates = index + np.flatnonzero(labels[index:] != labels[index])
            for check in (self._overlap, self._estimate, self._jaccard):
                candidates = (
                    candidates[check(index, candidates)]
                    if len(candidates)
                    else candidates
                )
            if len(candidates):
                matched_labels = np.append(labels[candidates], labels[index])
                labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return labels

    def _overlap(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of candidates with enough sketch overlap, using the inverted index."""
        sketch = self._sketches[index, : self._sizes[index]]
        postings = self._holders[
            concat_ranges(
                self._lists[sketch], self._lists[sketch + 1] - self._lists[sketch]
            )
        ]
        overlaps = np.bincount(postings, minlength=len(self._sizes))
        return self._similarity.plausible(overlaps[candidates], len(sketch))

    def _estimate(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of candidates with enough overlap in the bottom-k sample of the union."""
        sketches = self._sketches[candidates]
        combined = np.sort(
            np.hstack(
                [sketches, np.broadcast_to(self._sketches[index], sketches.shape)]
            )
        )
        is_new = np.diff(combined, prepend=-1) > 0
        in_sample = (is_new.cumsum(axis=1) <= self._similarity.sketch_size) & (
            combined < self._padding
        )
        shared = (in_sample & ~is_new).sum(axis=1)
        distinct = (in_sample & is_new).sum(axis=1)
        return self._similarity.plausible(shared, distinct)

    def _jaccard(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of candidates whose exact Jaccard similarity meets the threshold."""
        ranks = self._ranks[self._starts[index] :][: self._sizes[index]]
        sizes = self._sizes[candidates]
        self._marked[ranks] = True
        is_shared = self._marked[
            self._ranks[concat_ranges(self._starts[candidates], sizes)]
        ]
        self._marked[ranks] = False
        shared = segment_sums(is_shared, lengths_to_offsets(sizes))
        return self._similarity.reached(shared, sizes + len(ranks) - shared)
