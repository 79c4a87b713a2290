"""Helpers for ragged arrays within a task, stored as flat values plus segment offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment's values into one byte string."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(
    strings: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``pack_binary``, returning values and offsets. Nulls become empty segments."""
    values = np.frombuffer(b"".join(to_byte_strings(strings)), dtype)
    return values, lengths_to_offsets(_sizes(strings)) // values.itemsize


def concat_binary(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the byte strings within each segment."""
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, strings), b"")


def to_byte_strings(strings: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert a string or binary array to a list of bytes. Text is UTF-8; nulls become empty."""
    return (
        strings.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def slice_by_weight(weights: ArrayLike, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_weight``. An oversized item gets its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most ``max_bytes`` of ``column``, or one oversized row."""
    for batch in batches:
        for row_slice in slice_by_weight(_sizes(batch[column]), max_bytes):
            yield batch[row_slice]
            # Workers are reused, so Arrow would otherwise hold its peak memory until the app exits.
            pa.default_memory_pool().release_unused()


def _sizes(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(strings).fill_null(0).to_numpy()
