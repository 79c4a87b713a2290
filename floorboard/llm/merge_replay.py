"""Byte-level BPE vocabulary and a vectorized encoder that applies merges to batches of words."""

import base64
import heapq
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floorboard.llm.arrays import concat_ranges, run_start_mask, unpack_binary

SENTINEL = -1
POSITIONS_PER_BATCH = 1 << 18


class Vocabulary:
    """BPE tokens indexed by rank. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (np.iinfo(np.int64).max, SENTINEL)]
        ).T.copy()

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merge_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merged token id for each token pair, or ``SENTINEL`` if there is none."""
        pair_keys = np.asarray(left, np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], SENTINEL
        )

    def spelled(self, ids: np.ndarray) -> pa.Array:
        """Decode each token id to its bytes."""
        tokens = self.tokens.take(pa.array(ids, mask=ids >= len(self.tokens)))
        if tokens.null_count:
            unknown_ids = pa.array(ids).filter(tokens.is_null())
            raise ValueError(f"The vocabulary has no token {unknown_ids[0]}")
        return tokens


class BpeBatchEncoder:
    """BPE encoder for a batch of distinct words.

    All bytes are stored in one linked list, with a sentinel between words. An inverted index maps
    each merge rank to the positions of the pairs that produce that token. Merges are applied in
    rank order, and each merge reindexes only the pairs it forms with its two neighbours.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        self._vocabulary = vocabulary
        word_bytes, offsets = unpack_binary(words, "u1")
        lengths = np.diff(offsets)
        self._starts = offsets + np.arange(1, len(offsets) + 1)
        size, starts = self._starts[-1], self._starts[:-1]
        self._token = np.full(size, SENTINEL, np.int32)
        self._token[concat_ranges(starts, lengths)] = vocabulary.byte_ids[word_bytes]
        self._word = np.cumsum(self._token == SENTINEL, dtype=np.int32)

        # A word in the vocabulary encodes to that single token, even if no merges would produce it.
        word_token_ids = (
            pc.index_in(words.cast(pa.binary()), vocabulary.tokens)
            .fill_null(SENTINEL)
            .to_numpy()
        )
        is_token = word_token_ids != SENTINEL
        self._token[concat_ranges(starts[is_token], lengths[is_token])] = SENTINEL
        self._token[starts[is_token]] = word_token_ids[is_token]

        self._next = np.arange(1, size + 1, dtype=np.int32)
        self._previous = self._next - 2
        self._pair = np.full(size, SENTINEL, np.int32)
        self._index: dict[int, bytearray] = {}
        self._due: list[int] = []
        token_positions = np.flatnonzero(self._token != SENTINEL).astype(np.int32)
        for batch_start in range(0, len(token_positions), POSITIONS_PER_BATCH):
            self._file(token_positions[batch_start : batch_start + POSITIONS_PER_BATCH])

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Encode all words and return the concatenated token ids and per-word offsets."""
        while self._due:
            rank = heapq.heappop(self._due)
            positions = np.frombuffer(self._index.pop(rank), np.int32)
            positions = np.sort(positions[self._pair[positions] == rank])
            if len(positions):
                self._merge(
                    rank, self._ready(rank, positions[run_start_mask(positions)])
                )
        token_positions = np.flatnonzero(self._token != SENTINEL)
        return self._token[token_positions], np.searchsorted(
            token_positions, self._starts
        )

    def _file(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions``. Stale entries are skipped when popped."""
        ranks = self._vocabulary.merge_of(
            self._token[positions], self._token[self._next[positions]]
        )
        self._pair[positions] = ranks
        order = np.argsort(ranks)[np.count_nonzero(ranks == SENTINEL) :]
        ranks = ranks[order]
        entries = positions[order].astype(np.int32, copy=False).data
        run_starts = np.flatnonzero(run_start_mask(ranks))
        runs = pairwise([*run_starts.tolist(), len(ranks)])
        for rank, (start, end) in zip(ranks[run_starts].tolist(), runs):
            if rank not in self._index:
                self._index[rank] = bytearray()
                heapq.heappush(self._due, rank)
            self._index[rank] += entries[start:end]

    def _ready(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Select the positions to merge now so the result matches sequential left-to-right BPE.

        When pairs overlap, as in "aaa", every other pair is merged. If a merge creates a lower-rank
        pair, that pair takes priority, so the remaining positions in that word are requeued.
        """
        if run_start_mask(self._word[positions]).all():
            return positions
        indices = np.arange(len(positions))
        overlaps = np.append(False, self._next[positions[:-1]] == positions[1:])
        selected = positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

        successors = self._next[self._next[selected]]
        follows_merge = np.append(False, successors[:-1] == selected[1:])
        left_tokens = np.where(
            follows_merge, rank, self._token[self._previous[selected]]
        )
        lookup_merge = self._vocabulary.merge_of
        new_ranks = np.array(
            [
                lookup_merge(left_tokens, rank),
                lookup_merge(rank, self._token[successors]),
            ]
        )
        preempting = selected[
            ((new_ranks != SENTINEL) & (new_ranks < rank)).any(axis=0)
        ]
        if not len(preempting):
            return selected
        last_preempting = np.append(-1, preempting)[
            np.searchsorted(preempting, positions)
        ]
        deferred = positions[self._word[last_preempting] == self._word[positions]]
        self._file(deferred)
        return np.setdiff1d(selected, deferred, assume_unique=True)

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self._next[positions]
        successors = self._next[right_positions]
        self._token[positions] = rank
        self._token[right_positions] = self._pair[right_positions] = SENTINEL
        self._next[positions] = successors
        self._previous[successors] = positions
        self._file(np.concatenate([self._previous[positions], positions]))
