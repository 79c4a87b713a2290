"""Tests that near-duplicate detection matches a brute-force pairwise Jaccard comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from floorboard.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from floorboard.llm.sketches import Similarity, Tile, build_shingle_sets
from tests.comparing import assert_same_rows
from tests.llm.prose import replace_random_words, lower_ascii, generate_text, words


def brute_force_clusters(texts, shingle_size, threshold_pct=80):
    shingle_sets = []
    for text in texts:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
        starts = range(max(len(tokens) - shingle_size + 1, min(len(tokens), 1)))
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    labels = list(range(len(shingle_sets)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_pct * len(a | b):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


def test_handles_edge_cases_threshold_ties_and_transitive_matches(documents):
    rng = Random(1)
    tie = words(rng, 13)
    chain = words(rng, 200)
    long_text = generate_text(rng, 60_000)
    texts = [None, "", " \t\n", "", "a b", "A\x0bB ", "a b c", "É", "é", "a\0b"]
    texts += ["x " * 50, "x " * 9, " ".join(tie), " ".join(tie[:11]), " ".join(tie[3:])]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 100, 10)]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 500),
        long_text[: len(long_text) // 2] + generate_text(rng, 30_000),
    ]
    docs = documents(texts, "kept sketch component pool n_shingles")
    assert_same_rows(
        find_near_duplicates(docs, shingle_words=4).collect(),
        brute_force_clusters(texts, 4),
    )


def test_splits_large_groups_without_missing_matches(documents):
    rng = Random(2)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 100)
    texts = [base] * 40 + [
        replace_random_words(rng, base, rng.randint(1, 6)) for _ in range(120)
    ]
    overlapping = [
        f"{passage} {generate_text(rng, rng.randint(5, 60))}" for _ in range(120)
    ]
    texts += overlapping + [
        replace_random_words(rng, text, 1) for text in overlapping[:40]
    ]
    rng.shuffle(texts)
    assert_same_rows(
        find_near_duplicates(documents(texts), block_size=8).collect(),
        brute_force_clusters(texts, 5),
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_tile_clusters_match_brute_force_at_threshold(percent):
    rng = Random(percent)
    bases = [generate_text(rng, rng.choice([3, 20, 70, 400])) for _ in range(40)]
    texts = [
        replace_random_words(rng, b, rng.randint(0, 1 + len(b) // 150))
        for b in bases * 4
    ]
    tile = Tile(
        build_shingle_sets(pa.array(texts), 4), Similarity.of(4, percent / 100, 64)
    )
    expected = [row[2] for row in brute_force_clusters(texts, 4, percent)]
    assert tile.merged(np.arange(len(texts))).tolist() == expected


def test_handles_duplicate_rows_and_null_ids(documents):
    docs = documents(
        [(5, "a b"), (5, "a b"), (7, "a b"), (7, "a b"), (None, "a b")], "kept"
    )
    expected = [(5, "a b", "extra"), (5, "a b", "extra"), (None, "a b", "extra")]
    assert_same_rows(drop_near_duplicates(docs).collect(), expected)


def test_rejects_sketch_with_insufficient_recall():
    with pytest.raises(ValueError, match="would miss links"):
        Similarity.of(5, 0.8, 8)
