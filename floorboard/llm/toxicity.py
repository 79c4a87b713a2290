"""Score documents for toxicity with a supervised bag-of-subwords classifier."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorboard.llm.arrays import split_batches, lengths_to_offsets
from floorboard.llm.frames import select_id_and_text, sample_by_hash, text_or_empty
from floorboard.llm.subwords import (
    NUM_BUCKETS,
    TrainingExamples,
    SubwordBags,
    SubwordModel,
    train,
)
from floorboard.sources.scratch import cached, materialize

# Subwords use more memory than words, so their batches are smaller.
BATCH_BYTES = 2 << 20


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_subwords: int = 20_000,
    dimensions: int = 16,
) -> SubwordModel:
    """Train a classifier on the text in ``docs`` and the ``toxic`` flag (0 or 1) in ``labels``.

    Samples the ``max_examples`` labelled documents with the lowest id hashes. Executors count
    subwords by class, and up to ``max_subwords`` discriminative ones get an embedding. Only bags of
    those subwords are collected to the driver for training, never the texts.

    Labels that are null, not 0 or 1, or have no matching document are ignored. Examples are
    deduplicated by id, and conflicting labels resolve to toxic. If the sample has only one class or
    is empty, all texts get the same score, which is below 0.5 unless that class is toxic.
    """
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = select_id_and_text(docs)
    matched_labels = materialize(
        valid_labels.join(texts, "doc_id", "left_semi"), "labels"
    )
    sampled_labels = sample_by_hash(matched_labels, "doc_id", max_examples)
    sample = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", F.col("toxic").cast("int").alias("label"))
        .agg(F.max("text").alias("text"))
    )
    with cached(sample):
        buckets = _select_informative_subwords(sample, max_subwords)
        return train(buckets, _build_training_examples(sample, buckets), dimensions)


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full ``text`` is toxic.

    Null text is treated as empty and scored by the model's bias alone. Identical texts get the same
    score, and duplicate rows are preserved. Other columns are ignored.
    """
    return docs.select(
        F.col("doc_id").cast("long"), _predict_toxicity(model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below the threshold, keeping all columns.

    Each row is scored on its own text, regardless of id, in a single pass with no shuffle.
    """
    return docs.filter(_predict_toxicity(model) < threshold)


def _predict_toxicity(model: SubwordModel) -> Column:
    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], "text", BATCH_BYTES)
        scores = [model.probabilities(batch["text"]) for batch in batches]
        return pa.chunked_array(scores, pa.float64()).combine_chunks()

    return score_texts(text_or_empty("text"))


def _select_informative_subwords(sample: DataFrame, limit: int) -> np.ndarray:
    """Use a G-test to select buckets whose presence is significantly associated with the label."""

    def count_docs_per_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros((2, NUM_BUCKETS), np.int32)
        for batch in split_batches(batches, "text", BATCH_BYTES):
            for label, (buckets, _) in zip(
                batch["label"].to_pylist(), SubwordBags(batch["text"])
            ):
                doc_counts[label][buckets] += 1
        seen = np.flatnonzero(doc_counts.any(axis=0))
        yield pa.record_batch(
            [seen, *doc_counts[:, seen]], ["bucket", "clean", "toxic"]
        )

    total, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    if n_toxic in (0, total):
        return np.empty(0, np.int64)
    doc_fraction = (F.col("clean") + F.col("toxic")) / total
    g_statistic = 2 * sum(
        _g_test_term(F.col(name), size * doc_fraction)
        + _g_test_term(size - F.col(name), size * (1 - doc_fraction))
        for name, size in (("clean", total - n_toxic), ("toxic", n_toxic))
    )
    top_buckets = (
        sample.mapInArrow(count_docs_per_bucket, "bucket long, clean int, toxic int")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter(g_statistic >= 2 * math.log(total))
        .orderBy(g_statistic.desc(), "bucket")
        .limit(limit)
    )
    return np.array(sorted(row.bucket for row in top_buckets.collect()), np.int64)


def _g_test_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _build_training_examples(
    sample: DataFrame, buckets: np.ndarray
) -> TrainingExamples:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_to_index = np.full(NUM_BUCKETS, len(buckets), np.int32)
        bucket_to_index[buckets] = np.arange(len(buckets))
        for batch in split_batches(batches, "text", BATCH_BYTES):
            indices, frequencies = [], []
            for bag, weights in SubwordBags(batch["text"]):
                features = np.bincount(bucket_to_index[bag], weights)[: len(buckets)]
                indices.append(np.flatnonzero(features).astype(np.int32))
                frequencies.append(features[indices[-1]].astype(np.float32))
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    batch["label"],
                    pa.array(indices),
                    pa.array(frequencies),
                ],
                ["doc_id", "label", "slots", "shares"],
            )

    schema = "doc_id long, label int, slots array<int>, shares array<float>"
    bags = sample.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")
    return TrainingExamples(
        bags["label"].to_numpy(),
        pc.list_flatten(bags["slots"]).to_numpy(),
        pc.list_flatten(bags["shares"]).to_numpy(),
        lengths_to_offsets(pc.list_value_length(bags["slots"]).to_numpy()),
    )
