"""Shared classifier utilities for collecting a bounded training sample of labelled texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.batches import text_or_empty, unit_hash
from tripledger.sources.folders import temporary_table

# Maximum fraction of the sample's byte limit that a single text may use.
_MAX_TEXT_SHARE = 1 / 8


class TrainingSample(NamedTuple):
    """Full texts with their labels and sample weights (labelled corpus texts per sampled text)."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _sample_stratified_ids(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_text_bytes: float
) -> pa.Table:
    """Sample the ids and sizes of distinct labelled texts, interleaved by label."""
    text = text_or_empty()
    text_metadata = documents.select(
        "doc_id", F.octet_length(text).alias("size"), F.xxhash64(text).alias("text_key")
    )
    deduplicated = (
        text_metadata.filter(F.col("size") <= max_text_bytes)
        .join(labels.select("doc_id", "label").dropna().distinct(), "doc_id")
        .groupBy("label", "text_key", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    with temporary_table(deduplicated) as candidates:
        label_counts = (
            candidates.groupBy("label")
            .count()
            .orderBy(F.desc("count"), "label")
            .limit(max_rows)
        )
        return (
            candidates.join(F.broadcast(label_counts), "label")
            .orderBy(unit_hash("text_key") * F.col("count"), "doc_id", "label")
            .limit(max_rows)
            .toArrow()
        )


def collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> TrainingSample:
    """Collect up to `max_rows` full texts, totalling at most `max_bytes`, with their labels.

    `labels` has `doc_id` and `label`. The sample is roughly balanced by label, so rare classes are
    learned too. Texts are deduplicated; null labels and texts over an eighth of `max_bytes` are
    excluded. Sampling is based on a hash of the text, so it is independent of partitioning.
    The limits also hold with duplicate rows or ids.
    """
    sampled = _sample_stratified_ids(
        documents, labels, max_rows, max_bytes * _MAX_TEXT_SHARE
    )
    sampled = sampled[
        : int(np.count_nonzero(np.cumsum(sampled["size"].to_numpy()) <= max_bytes))
    ]
    if not len(sampled):
        return TrainingSample(pa.array([], pa.string()), np.zeros(0), np.zeros(0))

    sample_keys = sampled.select(["doc_id", "text_key"]).append_column(
        "turn", pa.array(range(len(sampled)))
    )
    fetched = (
        documents.select("doc_id", text_or_empty().alias("text"))
        .withColumn("text_key", F.xxhash64("text"))
        .join(
            F.broadcast(documents.sparkSession.createDataFrame(sample_keys)),
            ["doc_id", "text_key"],
        )
        .select("turn", "text")
        .dropDuplicates(["turn"])
        .toArrow()
    )
    sort_indices = np.argsort(fetched["turn"].to_numpy())
    sampled_labels = sampled["label"].to_numpy()
    _, label_indices, sampled_counts = np.unique(
        sampled_labels, return_inverse=True, return_counts=True
    )
    weights = sampled["count"].to_numpy() / sampled_counts[label_indices]
    return TrainingSample(
        fetched["text"].take(sort_indices).combine_chunks(), sampled_labels, weights
    )
