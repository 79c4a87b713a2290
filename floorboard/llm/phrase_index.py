"""A positional inverted index with phrase and proximity search.

The index is partitioned by document. Each segment covers a few megabytes of text and has one row
per term, holding the term's positions in that text. Posting lists are bounded by the segment size,
however frequent a word or passage is, and segments are searched independently.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorboard.llm.arrays import (
    split_batches,
    lengths_to_offsets,
    pack_binary,
    slice_by_weight,
    concat_ranges,
    unpack_binary,
)
from floorboard.llm.frames import select_id_and_text, text_or_empty
from floorboard.llm.words import PUNCTUATION_SPLIT_TABLE, TokenizedTexts, split_words
from floorboard.operators.joins import union_by_name
from floorboard.sources.scratch import materialize

INDEX_SCHEMA = "segment long, term binary, gaps binary, documents array<struct<doc_id:long, n_words:long>>"
# Words are never empty, so the empty term is a safe sentinel for the row listing a segment's documents.
DIRECTORY_TERM = b""
CANDIDATES_PER_BATCH = 500_000

_GAP_DTYPE = "<u4"
_POSITION_BITS = 32


def build_index(docs: DataFrame, segment_bytes: int = 8 << 20) -> DataFrame:
    """Build postings for every word in ``docs``: ``segment``, ``term`` and delta-encoded positions
    (``gaps``). The index can be stored once and reused for any number of benchmarks.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, batch in enumerate(
            split_batches(batches, "text", segment_bytes), first_segment_id
        ):
            yield from _build_segment_index(segment_id, batch)

    return select_id_and_text(docs).mapInArrow(index_partition, INDEX_SCHEMA)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``n_words`` for every indexed row."""
    return index.select(F.inline("documents"))


def find_passages(
    index: DataFrame,
    items: DataFrame,
    window: int,
    slack: int = 0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return passages matching ``items``: ``doc_id``, ``item_id``, and ``start`` and exclusive
    ``end`` word offsets. Overlapping or adjacent matches of an item are merged into one passage.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. It
    matches where its words appear in order with at most ``slack`` intervening words in total, so 0
    matches exact phrases. Items are sent to tasks in blocks of about ``block_bytes``, with one pass
    over the index per block.
    """
    if window < 1 or slack < 0:
        raise ValueError(
            "A window needs a word or more, and the slack cannot be negative"
        )
    items = items.select("item_id", text_or_empty("text").alias("text")).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
    block_results = (
        _search_index(index, items.filter(block_id == i), window, slack)
        for i in range(n_blocks)
    )
    return union_by_name(
        *[materialize(passages, "passages") for passages in block_results]
    )


def _build_segment_index(
    segment_id: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    words = split_words(batch["text"], PUNCTUATION_SPLIT_TABLE)
    postings = np.sort(
        (words.ids.astype(np.int64) << _POSITION_BITS) + np.arange(len(words.ids))
    )
    positions = postings.astype(_GAP_DTYPE)
    term_offsets = lengths_to_offsets(np.bincount(words.ids))
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[term_offsets[:-1]] = positions[term_offsets[:-1]]

    lengths = pa.array(np.diff(words.bounds))
    documents = pa.StructArray.from_arrays(
        [batch["doc_id"], lengths], ["doc_id", "n_words"]
    )
    directory = pa.ListArray.from_arrays([0, len(documents)], documents)
    for terms, encoded_gaps, document_lists in (
        (pa.array([DIRECTORY_TERM]), pa.array([b""]), directory),
        (
            words.vocabulary,
            pack_binary(gaps, term_offsets),
            pa.nulls(len(words.vocabulary), directory.type),
        ),
    ):
        yield pa.record_batch(
            [np.full(len(terms), segment_id), terms, encoded_gaps, document_lists],
            ["segment", "term", "gaps", "documents"],
        )


def _search_index(
    index: DataFrame, item_block: DataFrame, window: int, slack: int
) -> DataFrame:
    items = item_block.toArrow()
    item_ids = items["item_id"]
    words = split_words(items["text"], PUNCTUATION_SPLIT_TABLE)
    terms = pa.concat_arrays([words.vocabulary, pa.array([DIRECTORY_TERM])])
    query_terms = index.sparkSession.createDataFrame(
        pa.table({"term": terms, "term_id": np.arange(len(terms))})
    )

    def search_segment(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("term_id")
        documents = segment["documents"][-1].values
        document_bounds = lengths_to_offsets(documents.field("n_words").to_numpy())
        postings = _Postings(segment[:-1], len(words.vocabulary), document_bounds)
        item_idx, doc_idx, start, end = postings.passages(words, window, slack).T
        return pa.table(
            {
                "doc_id": documents.field("doc_id").take(doc_idx),
                "item_id": item_ids.take(item_idx),
                "start": start - document_bounds[doc_idx],
                "end": end - document_bounds[doc_idx],
            }
        )

    item_id_type = item_block.schema["item_id"].dataType.simpleString()
    return (
        index.join(F.broadcast(query_terms), "term")
        .drop("term")
        .groupBy("segment")
        .applyInArrow(
            search_segment, f"doc_id long, item_id {item_id_type}, start long, end long"
        )
    )


class _Postings:
    """A segment's posting lists for the query terms, as one sorted array of (term, position) keys."""

    def __init__(
        self, posting_lists: pa.Table, n_terms: int, document_bounds: np.ndarray
    ):
        term_ids = posting_lists["term_id"].to_numpy()
        gaps, term_offsets = unpack_binary(posting_lists["gaps"], _GAP_DTYPE)
        cumulative_gaps = lengths_to_offsets(gaps)
        shifts = (term_ids << _POSITION_BITS) - cumulative_gaps[term_offsets[:-1]]
        keys = cumulative_gaps[1:] + np.repeat(shifts, np.diff(term_offsets))
        self._keys = np.append(keys, n_terms << _POSITION_BITS)
        self._counts = np.zeros(n_terms, np.int64)
        self._counts[term_ids] = np.diff(term_offsets)
        self._starts = lengths_to_offsets(self._counts)
        self._document_bounds = document_bounds

    def passages(self, items: TokenizedTexts, window: int, slack: int) -> np.ndarray:
        """Return matches as (item, document, start, end) rows, using segment-local indices."""
        results = [np.empty((0, 4), np.int64)]
        for item_idx, windows in self._possible_windows(items, window):
            candidate_counts = self._counts[windows].min(axis=1) * (slack + 1)
            for batch_slice in slice_by_weight(candidate_counts, CANDIDATES_PER_BATCH):
                window_idx, start, end = self._occurrences(windows[batch_slice], slack)
                doc_idx = np.searchsorted(self._document_bounds, start, "right") - 1
                spans = np.column_stack(
                    [item_idx[batch_slice][window_idx], doc_idx, start, end]
                )
                results.append(
                    _merge_overlapping_spans(
                        spans[end <= self._document_bounds[doc_idx + 1]]
                    )
                )
        return _merge_overlapping_spans(np.concatenate(results))

    def _possible_windows(
        self, items: TokenizedTexts, window: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the items' distinct windows whose words all occur in the segment, grouped by width."""
        lengths = np.diff(items.bounds)
        widths = np.minimum(lengths, window)
        window_counts = np.where(lengths > 0, lengths - widths + 1, 0)
        item_idx = np.repeat(np.arange(len(lengths)), window_counts)
        starts = concat_ranges(items.bounds[:-1], window_counts)
        widths = widths[item_idx]
        cumulative_missing = lengths_to_offsets(self._counts[items.ids] == 0)
        has_all_terms = (
            cumulative_missing[starts + widths] == cumulative_missing[starts]
        )
        for width in np.unique(widths[has_all_terms]):
            mask = has_all_terms & (widths == width)
            term_ids = items.ids[starts[mask, None] + np.arange(width)]
            distinct_windows = np.unique(
                np.column_stack([item_idx[mask], term_ids]), axis=0
            )
            yield distinct_windows[:, 0], distinct_windows[:, 1:]

    def _occurrences(self, windows: np.ndarray, slack: int) -> tuple[np.ndarray, ...]:
        """Find each window's matches by intersecting its terms' posting lists, rarest first."""
        offsets = np.argsort(self._counts[windows], axis=1)
        term_ids = np.take_along_axis(windows, offsets, axis=1)
        rarest = term_ids[:, 0]
        window_idx = np.repeat(np.arange(len(windows)), self._counts[rarest])
        positions = self._keys[
            concat_ranges(self._starts[rarest], self._counts[rarest])
        ].astype(_GAP_DTYPE)
        start = (
            (positions - offsets[window_idx, 0])[:, None] - np.arange(slack + 1)
        ).ravel()
        window_idx = np.repeat(window_idx, slack + 1)
        for step in range(1, windows.shape[1]):
            expected = start + offsets[window_idx, step]
            is_match = (
                self._next_place(term_ids[window_idx, step], expected)
                <= expected + slack
            )
            window_idx = window_idx[is_match]
            start = start[is_match]

        # Every term is now near its expected position. With slack, term order still needs verifying.
        is_match = self._next_place(windows[window_idx, 0], start) == start
        end = start + 1
        max_end = start + windows.shape[1] + slack
        for offset in range(1, windows.shape[1]):
            end = (
                np.minimum(self._next_place(windows[window_idx, offset], end), max_end)
                + 1
            )
        is_match &= end <= max_end
        return window_idx[is_match], start[is_match], end[is_match]

    def _next_place(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one.

        If there is none, the returned position lies beyond the end of the segment.
        """
        base_keys = term_ids << _POSITION_BITS
        return (
            self._keys[np.searchsorted(self._keys, base_keys + positions)] - base_keys
        )


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (item, document, start, end) spans."""
    spans = spans[np.lexsort((spans[:, 2], spans[:, 0]))]
    item_idx, doc_idx, start, end = spans.T
    running_max_end = np.maximum.accumulate((item_idx << _POSITION_BITS) + end)
    is_group_start = np.ones(len(spans), bool)
    is_group_start[1:] = ((item_idx << _POSITION_BITS) + start)[1:] > running_max_end[
        :-1
    ]
    is_group_start[1:] |= doc_idx[1:] != doc_idx[:-1]
    group_starts = np.flatnonzero(is_group_start)
    return np.column_stack(
        [spans[group_starts, :3], np.maximum.reduceat(end, group_starts)]
    )
