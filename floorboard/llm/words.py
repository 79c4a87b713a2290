"""Vectorized word tokenization that avoids creating a Python object per token."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from floorboard.llm.arrays import lengths_to_offsets, to_byte_strings, pack_binary

# Bytes of text a task tokenizes per batch. The derived arrays use about 20x as much memory.
BATCH_BYTES = 4 << 20


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII separators to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


WHITESPACE_SPLIT_TABLE = _build_translation_table(string.whitespace)
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` is ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes
) -> TokenizedTexts:
    """Tokenize each text into UTF-8 words with A-Z lowercased. Null texts yield no tokens."""
    encoded = to_byte_strings(texts)
    joined = b" ".join([b"", *encoded, b""]).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    word_bytes = np.frombuffer(joined.translate(None, b" "), np.uint8)
    words = pack_binary(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    text_offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )
