"""Byte-level BPE encoding and decoding.

Each task pre-tokenizes a corpus shard into words, applies the merges once per distinct word, and
assembles each text's token ids from the results. No shuffle is needed. Token ids use the training
shard format: one byte string of little-endian unsigned 32-bit integers per text.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorboard.llm.arrays import (
    split_batches,
    to_byte_strings,
    concat_binary,
    pack_binary,
    unpack_binary,
)
from floorboard.llm.merge_replay import BpeBatchEncoder, Vocabulary

# Pre-tokenization regex used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SHARD_BYTES = 8 << 20
TOKEN_ID_DTYPE = "<u4"
CHUNKS_PER_BATCH = 10_000


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, matching tiktoken's output without special tokens.

    Each match of ``pattern`` is encoded independently, and rank ties merge the leftmost pair first.
    Null and empty texts produce no tokens, and long texts are not truncated. All rows are returned,
    including duplicates. Other columns pass through, but an existing ``token_ids`` is overwritten.

    Like the public patterns, ``pattern`` must start a new match at any space following a visible
    ASCII character. Texts are split into chunks there, so the regex runs once per distinct chunk.
    """
    encode_fn = partial(_encode_texts, vocabulary, pattern)
    return _add_binary_columns(docs, "text", {"token_ids": encode_fn}, shard_bytes)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, overwriting any existing one.

    Null ``token_ids`` decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    return _add_binary_columns(
        encoded_df,
        "token_ids",
        {"decoded": partial(_decode_token_ids, vocabulary)},
        SHARD_BYTES,
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine ``encode`` and ``decode``, using one Python worker per task instead of two."""
    transforms = {
        "token_ids": partial(_encode_texts, vocabulary, pattern),
        "decoded": partial(_decode_token_ids, vocabulary),
    }
    return _add_binary_columns(docs, "text", transforms, SHARD_BYTES)


def token_count(token_ids: Column | str) -> Column:
    """Return the number of token ids in a packed byte string."""
    return (F.octet_length(token_ids) / np.dtype(TOKEN_ID_DTYPE).itemsize).cast("long")


def _encode_texts(vocabulary: Vocabulary, pattern: str, texts: pa.Array) -> pa.Array:
    chunks, text_offsets = _split_into_chunks(texts)
    chunk_words = _pretokenize(pattern, chunks.dictionary)
    words = chunk_words.flatten().dictionary_encode()
    ids, offsets = BpeBatchEncoder(vocabulary, words.dictionary).run()
    ids_by_word = pack_binary(ids.astype(TOKEN_ID_DTYPE), offsets)
    ids_by_chunk = concat_binary(
        ids_by_word.take(words.indices), chunk_words.offsets.to_numpy()
    )
    return concat_binary(ids_by_chunk.take(chunks.indices), text_offsets)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split before each space that follows visible ASCII. Return chunks and per-text offsets."""
    data, offsets = unpack_binary(texts, "u1")
    previous = data[:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (previous >= ord("!")) & (previous <= ord("~"))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_binary(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _pretokenize(pattern: str, chunks: pa.Array) -> pa.LargeListArray:
    """Split each chunk into words, in batches to limit the number of Python objects in memory."""
    splitter = regex.compile(pattern)
    list_type = pa.large_list(pa.string())
    results = []
    for start in range(0, len(chunks), CHUNKS_PER_BATCH):
        batch = to_byte_strings(chunks.slice(start, CHUNKS_PER_BATCH))
        results.append(
            pa.array(
                [splitter.findall(s.decode(errors="replace")) for s in batch], list_type
            )
        )
    return pa.chunked_array(results, list_type).combine_chunks()


def _decode_token_ids(vocabulary: Vocabulary, token_ids: pa.Array) -> pa.Array:
    ids, offsets = unpack_binary(token_ids, TOKEN_ID_DTYPE)
    return concat_binary(vocabulary.spelled(ids), offsets)


def _add_binary_columns(
    df: DataFrame,
    input_col: str,
    transforms: dict[str, Callable[[pa.Array], pa.Array]],
    shard_bytes: int,
) -> DataFrame:
    """Chain the transforms, adding a binary column for each. Drop ``text`` if it is the input."""
    df = df.drop(*transforms)
    passthrough_df = df.drop("text") if input_col == "text" else df
    passthrough_cols = passthrough_df.columns

    def apply_transforms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in split_batches(batches, input_col, shard_bytes):
            column = shard[input_col]
            result = shard.select(passthrough_cols)
            for name, transform in transforms.items():
                column = transform(column)
                result = result.append_column(name, column)
            yield result

    new_cols = dict.fromkeys(transforms, F.lit(None).cast("binary"))
    return df.mapInArrow(apply_transforms, passthrough_df.withColumns(new_cols).schema)
