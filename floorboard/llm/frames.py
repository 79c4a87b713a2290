"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorboard.sources.scratch import materialize

BROADCAST_ROWS = 500_000


def materialize_lookup_table(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a lookup table of a few fixed-width columns, with a broadcast hint if small.

    Broadcasting avoids shuffling the other side of the join, which often holds full texts. Above
    ``BROADCAST_ROWS`` rows, the join falls back to a shuffle.
    """
    df = materialize(df, purpose)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, leaving other rows unchanged."""
    excluded_ids = materialize_lookup_table(
        excluded_docs.select("doc_id"), "unwanted-documents"
    )
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return a deterministic sample of up to ``size`` rows with the lowest ``key`` hashes.

    A plain top-k would send ``size`` rows from every partition to a single node. To avoid that,
    prefilter to the hash range expected to contain the sample, plus a generous safety margin.
    """
    normalized_hash = F.xxhash64(key) / 2.0**64 + 0.5
    return (
        df.filter(normalized_hash * df.count() <= 1.2 * size + 100)
        .orderBy(normalized_hash, key)
        .limit(size)
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def digest(text: Column | str) -> Column:
    """Hash text to a 16-byte join key (truncated SHA-256)."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))
