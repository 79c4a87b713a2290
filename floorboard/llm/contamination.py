"""Detect and drop training documents that overlap with a benchmark."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorboard.llm.frames import exclude_documents
from floorboard.llm.phrase_index import (
    build_index,
    find_passages,
    get_indexed_documents,
)
from floorboard.operators.joins import lookup_join
from floorboard.sources.scratch import Scratch


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    slack: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, sorted ``item_ids`` and ``contaminated`` per row.

    A word counts as a hit if it is part of a match with a ``window``-word n-gram from a
    ``benchmark`` item, as defined by ``find_passages``. A document is contaminated if it has hits
    and they make up at least ``min_percent`` percent of its words.

    In both inputs, null and empty texts have no words and long texts are not truncated. Duplicate
    documents get identical results, and duplicate items count once. Different texts with the same
    ``doc_id`` share their hits, and rows with a null ``doc_id`` have none. Items with a null id
    produce hits but are omitted from ``item_ids``. An empty benchmark flags nothing. Other columns
    are ignored.
    """
    scratch = Scratch("phrase-index")
    index_df = scratch.save(build_index(docs))
    passages_df = find_passages(index_df, benchmark, window, slack).dropna(
        subset="doc_id"
    )
    # The passages are already materialized, so the small document table can replace the index.
    indexed_docs_df = scratch.save(get_indexed_documents(index_df))
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = F.greatest(
        F.col("end") - F.greatest("start", prev_max_end), F.lit(0)
    )
    hits_df = (
        passages_df.distinct()
        .withColumn("n_hit", new_hit_count)
        .groupBy("doc_id")
        .agg(F.sum("n_hit").alias("n_hit"), F.collect_set("item_id").alias("item_ids"))
    )
    is_contaminated = 100 * F.col("n_hit") >= min_percent * F.col("n_words")
    return lookup_join(indexed_docs_df, hits_df, ["doc_id"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
        F.coalesce(is_contaminated, F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by ``detect_contamination``, preserving all columns."""
    return exclude_documents(
        docs, detect_contamination(docs, benchmark, **options).filter("contaminated")
    )
