"""Tests for contamination detection, checking the phrase index against a brute-force scan."""

import re
from random import Random

import pytest

from floorboard.llm.contamination import detect_contamination
from floorboard.llm.phrase_index import build_index, find_passages
from tests.comparing import assert_same_rows
from tests.llm.prose import lower_ascii, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_hits(text, item, window, slack):
    text, item = (
        re.findall("[0-9a-z\x80-\U0010ffff]+", lower_ascii(t)) for t in (text, item)
    )
    hit_positions = set()
    for window_start in range(max(len(item) - window + 1, min(len(item), 1))):
        head, *rest = item[window_start : window_start + window]
        for start in (pos for pos, word in enumerate(text) if word == head):
            end = start + 1
            max_end = start + 1 + len(rest) + slack
            for word in rest:
                if word not in text[end:max_end]:
                    break
                end = text.index(word, end) + 1
            else:
                hit_positions.update(range(start, end))
    return hit_positions


@pytest.mark.parametrize("slack", [0, 2])
def test_passages_match_brute_force_scan(spark, documents, slack):
    rng = Random(slack)

    def make_text(max_words):
        return " ".join(
            rng.choices("a B, b c9 é É".split(), k=rng.randint(0, max_words))
        )

    texts = [make_text(40) for _ in range(60)]
    items = [make_text(9) for _ in range(25)]
    index = build_index(documents(texts), segment_bytes=500)
    benchmark = spark.createDataFrame(enumerate(items), ITEMS_SCHEMA)
    passages = find_passages(
        index, benchmark, window=5, slack=slack, block_bytes=200
    ).collect()
    assert_same_rows(
        [
            (doc_id, item_id, pos)
            for doc_id, item_id, start, end in passages
            for pos in range(start, end)
        ],
        [
            (doc_id, item_id, pos)
            for doc_id in range(len(texts))
            for item_id in range(len(items))
            for pos in brute_force_hits(texts[doc_id], items[item_id], 5, slack)
        ],
    )


def test_flags_documents_by_fraction_of_matched_words(spark, documents):
    question = generate_text(Random(1), 20)
    window = " ".join(question.split()[3:16])
    items = [
        (10, question),
        (10, question),
        (9, window),
        (3, None),
        (4, "?!"),
        (None, "no id"),
    ]
    rows = [
        (1, window.replace(" ", "-") + " 0" * 247),
        (2, window + " 0" * 248),
        (3, window.rpartition(" ")[0]),
        (4, "0 " * 300_000 + question),
        (5, "NO ID"),
        (5, "NO ID"),
        (6, None),
        (7, ""),
        (None, "other"),
    ]
    docs = documents(rows, "n_hit term segment start item_id")
    assert_same_rows(
        detect_contamination(
            docs, spark.createDataFrame(items, ITEMS_SCHEMA)
        ).collect(),
        [
            (1, 260, 13, [9, 10], True),
            (2, 261, 13, [9, 10], False),
            (3, 12, 0, [], False),
            (4, 300_020, 20, [9, 10], False),
            (5, 2, 2, [], True),
            (5, 2, 2, [], True),
            (6, 0, 0, [], False),
            (7, 0, 0, [], False),
            (None, 1, 0, [], False),
        ],
    )


@pytest.mark.parametrize("text, n_words", [("some words", 2), (None, 0)])
def test_empty_benchmark_flags_no_documents(spark, documents, text, n_words):
    result = detect_contamination(
        documents([text]), spark.createDataFrame([], ITEMS_SCHEMA)
    )
    assert result.collect() == [(0, n_words, 0, [], False)]
