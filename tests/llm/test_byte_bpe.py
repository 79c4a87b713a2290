"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from floorboard.llm.byte_bpe import TOKEN_ID_DTYPE, SPLIT_PATTERN, decode, encode
from floorboard.llm.jobs import load_vocabulary
from floorboard.llm.merge_replay import BpeBatchEncoder, Vocabulary
from tests.comparing import assert_same_rows
from tests.llm.prose import generate_text

BYTES = [bytes([byte]) for byte in range(256)]


def build_tiktoken_encoding(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_round_trip_with_public_vocabulary(documents):
    rng, vocabulary = Random(1), load_vocabulary()
    edge_chars = "ab'stl 1²½٣\n\t\r\x00\x1c\x85\xa0\u2028\u3000\ufeffé\u0301漢字😀.,-"
    texts = [
        None,
        "",
        "same",
        "same",
        "<|endoftext|>",
        "It's  he'LL\n\n we've ",
        "a" * 20_001,
    ]
    texts += [" " * 5000, "=-" * 3000, generate_text(rng, 50_000)]
    texts += ["".join(rng.choices(edge_chars, k=80)) for _ in range(200)]
    encoded = encode(
        documents(texts, "token_ids decoded lang"), vocabulary, shard_bytes=20_000
    )
    reference = build_tiktoken_encoding(vocabulary)
    assert_same_rows(
        [
            (
                row.doc_id,
                row.lang,
                np.frombuffer(row.token_ids, TOKEN_ID_DTYPE).tolist(),
                row.decoded,
            )
            for row in decode(encoded, vocabulary).collect()
        ],
        [
            (n, "extra", reference.encode_ordinary(text or ""), (text or "").encode())
            for n, text in enumerate(texts)
        ],
    )


def test_splits_text_only_at_pretokenizer_boundaries(documents):
    vocabulary = load_vocabulary()
    texts = ["".join(chars) for chars in product("a's1é. \n\xa0", repeat=4)]
    rows = encode(documents(texts), vocabulary).orderBy("doc_id").collect()
    expected = list(map(build_tiktoken_encoding(vocabulary).encode_ordinary, texts))
    assert [
        np.frombuffer(row.token_ids, TOKEN_ID_DTYPE).tolist() for row in rows
    ] == expected


def test_encodes_shard_with_only_null_or_empty_text(documents):
    rows = encode(documents([None, ""]), load_vocabulary()).collect()
    assert [row.token_ids for row in rows] == [b"", b""]


@pytest.mark.parametrize("seed", range(20))
def test_batch_encoder_matches_tiktoken_for_random_merge_ranks(seed):
    rng = Random(seed)
    merged_tokens = [
        bytes(token) for size in range(2, 6) for token in product(b"ab", repeat=size)
    ]
    vocabulary = Vocabulary(
        {t: n for n, t in enumerate(BYTES + rng.sample(merged_tokens, 30))}
    )
    words = ["".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(200)]
    ids, offsets = BpeBatchEncoder(vocabulary, pa.array(words)).run()
    expected = list(map(build_tiktoken_encoding(vocabulary).encode_ordinary, words))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_rejects_unknown_ids_and_incomplete_vocabularies():
    with pytest.raises(ValueError, match="no token 256"):
        Vocabulary({token: n for n, token in enumerate(BYTES)}).spelled(
            np.array([1, 256])
        )
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
