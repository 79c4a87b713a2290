"""Near-duplicate detection using bottom-k MinHash sketches, verified on the full shingle sets.

1. Sketch each document as its k smallest shingle hashes, and deduplicate identical shingle sets.
2. Build an inverted index from sketch value to documents. Near duplicates share many values, so
   it is enough to index each document under its rarest ones (prefix filtering). This prevents
   boilerplate from making unrelated documents candidates.
3. Merge posting lists with the same lowest document id into a bucket (the ``pool`` column), so a
   text is shuffled once per bucket rather than once per list. Split buckets into blocks, and
   compare each tile (a pair of blocks) in one task: by overlap, then by the union sketch, then
   exactly. Each tile returns a spanning forest rather than all matching pairs.
4. In buckets with many blocks, compare only adjacent blocks first, which connects a cluster of
   near duplicates in linear time. Then re-bucket the members by the rarest shingles of their full
   sets, which separates documents that only share a long passage. In each new bucket, compare the
   documents outside the largest component with every block. Only this last step can be superlinear.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorboard.llm.arrays import split_batches
from floorboard.llm.frames import (
    select_id_and_text,
    materialize_lookup_table,
    exclude_documents,
)
from floorboard.llm.sketches import Similarity, Tile, build_shingle_sets
from floorboard.llm.words import BATCH_BYTES
from floorboard.operators.graph import connected_components
from floorboard.operators.joins import null_safe_join, union_by_name
from floorboard.sources.scratch import materialize

# Longer texts occupy multiple slots, which bounds a block's size in bytes as well as in rows.
BYTES_PER_SLOT = 16_384


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 64,
    block_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents are connected if the
    Jaccard similarity of their shingle sets is at least ``threshold``. Each connected component
    is identified by its lowest ``doc_id``, and that document is kept.

    A text shorter than a shingle counts as one shingle, and long texts are not truncated. Rows with
    null text, no words or a null id match nothing and are kept. Duplicate rows get the same result,
    and different texts with the same id share a component. Other columns are ignored.
    """
    similarity = Similarity.of(shingle_words, threshold, sketch_size)
    texts = select_id_and_text(docs)
    sketches = materialize(_sketches(texts, similarity), "sketches")
    distinct_sets = (
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_key", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max("n_bytes").alias("n_bytes"),
            F.first("sketch").alias("sketch"),
        )
    )
    buckets = materialize(
        _build_candidate_buckets(distinct_sets, similarity, block_size), "pools"
    )
    components = _find_duplicate_components(buckets, texts, similarity, block_size)
    set_components = _with_component(distinct_sets, components).select(
        "set_key", "component"
    )
    component = F.expr("if(doc_id IS NULL, NULL, coalesce(component, doc_id))")
    return null_safe_join(sketches, set_components, ["set_key"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, with all their columns."""
    return exclude_documents(
        docs, find_near_duplicates(docs, **options).filter("NOT kept")
    )


def _sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BATCH_BYTES):
            shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": batch["n_bytes"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_key": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "sketch": [
                        shingles[: similarity.sketch_size] for shingles in shingle_sets
                    ],
                }
            )

    return texts.withColumn("n_bytes", F.octet_length("text")).mapInArrow(
        sketch_batches,
        "doc_id long, n_bytes int, n_shingles long, set_key binary, sketch array<long>",
    )


def _build_candidate_buckets(
    sketches: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Group documents into candidate buckets (``pool``) of at least two members.

    Each row includes the bucket's number of ``blocks`` and the member's slot count (``places``).
    """
    threshold = similarity.threshold
    min_set_overlap = F.ceil(
        F.col("n_shingles") * threshold.numerator / threshold.denominator
    )
    doc_requirements = sketches.select(
        "doc_id",
        F.least(min_set_overlap, F.lit(similarity.min_shared)).alias("needed"),
        F.ceil(F.col("n_bytes") / BYTES_PER_SLOT).alias("places"),
    )
    postings = sketches.select("doc_id", F.explode("sketch").alias("value"))
    posting_stats = (
        postings.groupBy("value")
        .agg(F.count("*").alias("length"), F.min("doc_id").alias("pool"))
        .filter("length > 1")
    )
    # Prefix filter: any match shares ``needed`` values, so the needed - 1 most frequent can be skipped.
    members = (
        null_safe_join(postings, posting_stats, ["value"])
        .groupBy("doc_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(length, value, pool))).pool AS pools"
            )
        )
        .join(doc_requirements, "doc_id")
        .selectExpr(
            "doc_id",
            "places",
            "explode(array_distinct(slice(pools, 1, greatest(size(pools) - needed + 1, 0)))) pool",
        )
    )
    members = materialize(members, "pool-members")
    bucket_sizes = (
        members.groupBy("pool")
        .agg(
            F.count("*").alias("members"),
            F.ceil(F.sum("places") / block_size).alias("blocks"),
        )
        .filter("members > 1")
    )
    return null_safe_join(members, bucket_sizes.drop("members"), ["pool"])


def _find_duplicate_components(
    buckets: DataFrame, texts: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Return ``node`` and ``component`` for every document connected to one with a lower id."""
    candidate_ids = materialize_lookup_table(
        buckets.select("doc_id").distinct(), "pooled-documents"
    )
    non_blank_texts = texts.join(candidate_ids, "doc_id", "left_semi").filter(
        F.col("text").rlike(r"\S")
    )
    texts = materialize(non_blank_texts.distinct(), "pooled-texts")
    components = connected_components(
        _links(_build_adjacent_tiles(buckets), texts, similarity)
    )

    large_buckets = buckets.filter("blocks > 2")
    if large_buckets.isEmpty():
        return components
    exact_similarity = similarity.on_full_sets()
    full_sets = materialize(
        _sketches(texts.join(large_buckets, "doc_id", "left_semi"), exact_similarity),
        "full-sets",
    )
    members = _with_component(
        _build_candidate_buckets(full_sets, exact_similarity, block_size), components
    )
    tiles = _build_residual_tiles(materialize(members, "unfinished-pools"), block_size)
    residual_edges = materialize(_links(tiles, texts, similarity), "late-links")
    if residual_edges.isEmpty():
        return components
    return connected_components(
        union_by_name(residual_edges, components.toDF("source", "target"))
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("pool", "doc_id"), F.col(block_count_col))


def _build_adjacent_tiles(buckets: DataFrame) -> DataFrame:
    """Assign blocks i and i + 1 to tile i. A bucket of up to two blocks fits in a single tile."""
    tile_ids_expr = (
        "sequence(greatest(block - 1, 0), greatest(least(block, blocks - 2), 0))"
    )
    return buckets.withColumn("block", _assign_block("blocks")).selectExpr(
        "pool", f"explode({tile_ids_expr}) AS tile", "doc_id", "doc_id AS component"
    )


def _build_residual_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles pairing documents outside a bucket's largest component with the whole bucket."""
    layouts = (
        members.groupBy("pool", "component")
        .agg(F.sum("places").alias("places"))
        .groupBy("pool")
        .agg(
            F.expr("max(struct(places, component)).component AS core"),
            F.ceil(F.max("places") / block_size).alias("core_blocks"),
            F.ceil((F.sum("places") - F.max("places")) / block_size).alias(
                "outer_blocks"
            ),
        )
        .filter("outer_blocks > 0")
    )
    # Blocks of the largest component (``core``) are numbered down from -1, the rest up from 0.
    in_core = F.col("component") == F.col("core")
    core_block = F.when(in_core, -1 - _assign_block("core_blocks"))
    partner_blocks = F.sequence(
        F.expr("if(block < 0, 0, -core_blocks)"), F.col("outer_blocks") - 1
    )
    return (
        null_safe_join(members, layouts, ["pool"])
        .withColumn("block", core_block.otherwise(_assign_block("outer_blocks")))
        .withColumn("partner", F.explode(partner_blocks))
        .selectExpr(
            "pool", "sort_array(array(block, partner)) AS tile", "doc_id", "component"
        )
    )


def _links(tiles: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return, per tile, an edge from each component to the lowest component it merges with."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        labels = tile["component"].to_numpy()
        shingle_sets = build_shingle_sets(tile["text"], similarity.shingle_words)
        merged_labels = Tile(shingle_sets, similarity).merged(labels)
        return pa.table({"source": labels, "target": merged_labels}).filter(
            labels != merged_labels
        )

    tile_texts = tiles.join(texts, "doc_id").drop("doc_id")
    return tile_texts.groupBy("pool", "tile").applyInArrow(
        find_tile_edges, "source long, target long"
    )
