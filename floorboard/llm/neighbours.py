"""Nearest neighbours by inner product, as a block matrix join over vectors quantised to int8.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks (a tile) is
processed by one task. Multiplying a tile's int8 codes estimates each inner product within a
guaranteed error bound. Only pairs that could still be in a query's top k are rescored from the
original vectors, so the result is exact. The per-tile rankings are then combined by a heap merge.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorboard.llm.arrays import lengths_to_offsets
from floorboard.sources.scratch import materialize

# Limits on the score matrix cells held in memory at once, and on the ranked lists per heap merge.
MAX_CELLS_PER_BATCH = 1 << 20
FAN_IN = 128

_RANKED_SCHEMA = "query_id long, part long, vec_ids array<long>, scores array<double>"


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, values_per_block: int = 1 << 19
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` candidates.

    Both inputs must have ``vec_id`` and ``embedding`` columns. The score is the inner product in
    double precision, ties are broken by lower id, and a query never matches its own id. If there
    are fewer than ``k`` candidates, all are returned. Each block holds about ``values_per_block``
    vector components.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated
    by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    queries, n_query_blocks = _assign_blocks(queries, "query_block", values_per_block)
    candidates, n_parts = _assign_blocks(candidates, "part", values_per_block)

    def rank_tile(
        key: tuple, query_table: pa.Table, candidate_table: pa.Table
    ) -> pa.Table:
        return pa.Table.from_batches(
            [
                _build_ranked_batch(
                    _top_k_in_tile(query_table, candidate_table, k), key[1]
                )
            ]
        )

    tile_keys = ["query_block", "part", "dimensions"]
    ranked = (
        queries.withColumn("part", _explode_block_ids(n_parts))
        .groupBy(*tile_keys)
        .cogroup(
            candidates.withColumn(
                "query_block", _explode_block_ids(n_query_blocks)
            ).groupBy(*tile_keys)
        )
        .applyInArrow(rank_tile, _RANKED_SCHEMA)
    )
    while n_parts > 1:
        ranked = _merged(ranked, k)
        n_parts = math.ceil(n_parts / FAN_IN)
    return ranked.select(
        "query_id", F.posexplode(F.arrays_zip("vec_ids", "scores"))
    ).selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_ids AS vec_id", "col.scores AS score"
    )


def _assign_blocks(
    df: DataFrame, block_col: str, values_per_block: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with a block id column, and the number of blocks."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_vectors = materialize(
        df.select(F.col("vec_id").cast("long"), "embedding")
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", F.size("embedding")),
        "vectors",
    )
    n_blocks = math.ceil(
        (valid_vectors.agg(F.sum("dimensions")).first()[0] or 1) / values_per_block
    )
    return (
        valid_vectors.withColumn(block_col, F.pmod(F.xxhash64("vec_id"), n_blocks)),
        n_blocks,
    )


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))


class _QuantisedBlock(NamedTuple):
    """A block of vectors approximated as ``scales * codes``.

    ``errors`` and ``norms`` are upper bounds on each vector's quantisation error and L2 norm.
    """

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    norms: np.ndarray


def _quantise(table: pa.Table) -> _QuantisedBlock:
    values = pc.list_flatten(table["embedding"]).to_numpy()
    vectors = values.astype(np.float64).reshape(len(table), -1)
    max_abs = np.abs(vectors).max(axis=1)
    scaled = vectors / max_abs[:, None] * 127
    codes = np.rint(scaled).astype(np.int8)
    scales = max_abs / 127
    # The epsilon covers floating-point rounding in the computation of the bound itself.
    errors = scales * (np.linalg.norm(scaled - codes, axis=1) + 1e-6)
    norms = scales * np.linalg.norm(scaled, axis=1) + errors
    return _QuantisedBlock(
        table["vec_id"].to_numpy(), vectors, codes, scales, errors, norms
    )


def _top_k_in_tile(
    query_table: pa.Table, candidate_table: pa.Table, k: int
) -> Iterator[tuple]:
    """Yield each query's id with the ids and scores of its top ``k`` candidates in the tile."""
    if not len(candidate_table):
        return
    candidates = _quantise(candidate_table)
    batch_size = max(MAX_CELLS_PER_BATCH // len(candidate_table), 1)
    for batch_start in range(0, len(query_table), batch_size):
        queries = _quantise(query_table.slice(batch_start, batch_size))
        rows, columns = np.nonzero(_candidate_mask(queries, candidates, k))
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(queries.ids)))
        for query_id, vector, (start, end) in zip(
            queries.ids, queries.vectors, pairwise(offsets)
        ):
            ids = candidates.ids[columns[start:end]]
            # Sum left to right so that identical vectors get identical scores in every tile.
            scores = np.cumsum(candidates.vectors[columns[start:end]] * vector, axis=1)[
                :, -1
            ]
            top_k = np.lexsort((ids, -scores))[:k]
            yield query_id, ids[top_k], scores[top_k]


def _candidate_mask(
    queries: _QuantisedBlock, candidates: _QuantisedBlock, k: int
) -> np.ndarray:
    """Return a mask of pairs whose upper bound is at least the query's k-th highest lower bound."""
    # The chosen float type holds the products exactly and is far faster than NumPy's integer matmul.
    dtype = np.float32 if queries.codes.shape[1] * 127**2 < 2**24 else np.float64
    products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimates = products * np.outer(queries.scales, candidates.scales)
    margins = np.outer(queries.errors, candidates.norms)
    margins += np.outer(queries.norms, candidates.errors)
    is_not_self = queries.ids[:, None] != candidates.ids
    if len(candidates.ids) <= k:
        return is_not_self
    lower_bounds = np.where(is_not_self, estimates - margins, -np.inf)
    lower_bounds.partition(-k, axis=1)
    return is_not_self & (estimates + margins >= lower_bounds[:, [-k]])


def _build_ranked_batch(
    rankings: Iterator[tuple], part_ids: pa.Scalar | pa.Array
) -> pa.RecordBatch:
    query_ids, vec_ids, scores = list(zip(*rankings)) or ([], [], [])
    return pa.record_batch(
        {
            "query_id": pa.array(query_ids, pa.int64()),
            "part": (
                pa.repeat(part_ids, len(query_ids))
                if isinstance(part_ids, pa.Scalar)
                else part_ids
            ),
            "vec_ids": pa.array(vec_ids, pa.list_(pa.int64())),
            "scores": pa.array(scores, pa.list_(pa.float64())),
        }
    )


def _merged(ranked: DataFrame, k: int) -> DataFrame:
    """Run one level of the merge tree, combining each query's rankings ``FAN_IN`` at a time."""

    def merge_top_k(row: dict) -> tuple:
        rankings = (
            zip(ranking["vec_ids"], ranking["scores"]) for ranking in row["lists"]
        )
        top_k = list(
            islice(heapq.merge(*rankings, key=lambda hit: (-hit[1], hit[0])), k)
        )
        return (
            row["query_id"],
            [vec_id for vec_id, _ in top_k],
            [score for _, score in top_k],
        )

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(MAX_CELLS_PER_BATCH // (FAN_IN * k), 1)
        for batch in batches:
            for chunk_start in range(0, len(batch), chunk_size):
                chunk = batch.slice(chunk_start, chunk_size)
                yield _build_ranked_batch(
                    map(merge_top_k, chunk.to_pylist()), chunk["part"]
                )

    return (
        ranked.groupBy("query_id", F.expr(f"part DIV {FAN_IN}").alias("part"))
        .agg(F.collect_list(F.struct("vec_ids", "scores")).alias("lists"))
        .mapInArrow(merge_batches, _RANKED_SCHEMA)
    )
