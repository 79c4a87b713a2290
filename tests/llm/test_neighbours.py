"""Tests that quantised nearest-neighbour search matches brute-force k-NN."""

import math
from itertools import accumulate

import numpy as np
import pytest

from floorboard.llm import neighbours
from tests.comparing import assert_same_rows

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        ranked = sorted(
            (-list(accumulate(a * b for a, b in zip(vectors[query_id], vector)))[-1], n)
            for n, vector in enumerate(vectors)
            if n != query_id
        )
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("block_values", [1200, 1 << 19])
def test_neighbours_match_brute_force(spark, monkeypatch, block_values):
    monkeypatch.setattr(neighbours, "FAN_IN", 3)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16)) * 10 ** rng.uniform(-1, 1, (600, 1))
    vectors[100:200] = vectors[100] * 50
    vectors[200:300] = 50 * vectors[200] + rng.normal(0, 1e-3, (100, 16))
    vectors = vectors.astype(np.float32).tolist()
    df = spark.createDataFrame(enumerate(vectors), SCHEMA)
    result = neighbours.find_nearest_neighbours(
        df.filter("vec_id % 5 = 0"), df, 7, block_values
    )
    assert_same_rows(
        result.collect(), list(brute_force_knn(vectors, range(0, 600, 5), 7))
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (3, [1.0, 1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0, 1.0])], SCHEMA
    )
    df = df.selectExpr("*", "0 AS score", "0 AS part")
    result = neighbours.find_nearest_neighbours(df, df, 20)
    assert_same_rows(result.collect(), [(1, 1, 2, -2.0), (2, 1, 1, -2.0)])
