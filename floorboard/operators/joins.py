"""Joins on nullable or skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the Bloom filter built by ``bloom_semi_join``.
BLOOM_FILTER_WORDS = 1 << 21


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality.

    Adaptive query execution splits a skewed key across tasks only if both sides of the join come
    directly from a shuffle. A side that was just aggregated by the same keys normally skips that
    shuffle. A null-safe join partitions on derived keys, so it can always be split.
    """
    right_aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``null_safe_join``, except that null keys never match."""
    return null_safe_join(df, lookup.dropna(subset=list(keys)), keys, how)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose keys occur in ``right``."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_semi")


def bloom_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Approximate a semi join with a Bloom filter, without shuffling ``left``.

    Each key in ``right`` sets one bit of the filter, which is broadcast as at most
    ``BLOOM_FILTER_WORDS`` rows. False positives become more frequent as the key count approaches
    100 million, but there are no false negatives.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, BLOOM_FILTER_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key_hash, 58)
    )
    bloom_filter = right.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return left.join(F.broadcast(bloom_filter), is_bit_set, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose keys do not occur in ``right``."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_anti")


def get_newer_changes(
    changes: DataFrame, stored: DataFrame, keys: Sequence[str], version: Column
) -> DataFrame:
    """Return each key's change with the highest ``version``, if it is newer than all stored rows.

    Applying only these changes makes a merge independent of batch order, and idempotent when a
    batch is redelivered.
    """
    value_cols = [name for name in changes.columns if name not in keys]
    latest_changes = changes.groupBy(*keys).agg(
        F.max(F.struct(version.alias("rank"), *value_cols)).alias("_best")
    )
    stored_versions = stored.groupBy(*keys).agg(F.max(version).alias("_standing"))
    return (
        null_safe_join(latest_changes, stored_versions, keys, "left")
        .filter("_standing IS NULL OR _best.rank > _standing")
        .select(*keys, *[f"_best.{name}" for name in value_cols])
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Aggregating the result combines several tables by key in one shuffle, without a join.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
