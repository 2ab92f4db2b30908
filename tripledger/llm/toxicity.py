"""Toxicity classifier: logistic regression on hashed word n-grams and skip-grams.

Training uses FTRL-proximal (McMahan et al., "Ad Click Prediction", KDD 2013). L1 regularisation
keeps the model sparse, so features can use their full 64-bit hashes. This prevents even very long
texts from picking up a toxic weight through a hash collision.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tripledger.llm.batches import apply_text_udf, text_or_empty, slice_by_bytes
from tripledger.llm.training import TrainingSample, collect_labelled_sample, sigmoid
from tripledger.llm.words import TokenizedTexts, mix64

# Distance between the two words of a pair feature: 1 is a bigram, larger values are skip-grams.
SKIP_GRAM_DISTANCES = (1, 2, 3)
# Prefix lengths, in characters, used as stems so that inflections unseen in training still match.
STEM_LENGTHS = (4, 6)
THRESHOLD = 0.7


def _iter_features_by_kind(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hashes) one feature kind at a time to limit memory use on long texts."""
    tokens = TokenizedTexts(texts)
    text_indices = tokens.owners()
    hashes = tokens.keys()
    yield text_indices, hashes
    for length in STEM_LENGTHS:
        yield text_indices, tokens.stem_keys(length)
    for distance in SKIP_GRAM_DISTANCES:
        same_text = text_indices[distance:] == text_indices[:-distance]
        pair_hashes = (
            mix64(hashes[:-distance] + np.uint64(distance)) + hashes[distance:]
        )
        yield text_indices[distance:][same_text], pair_hashes[same_text]


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word, stem, bigram and skip-gram."""
    text_indices, hashes = zip(*_iter_features_by_kind(texts))
    return np.concatenate(text_indices), np.concatenate(hashes)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model: feature hashes, their non-zero weights and an intercept."""

    features: pd.Index
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text. Features count at most once per text."""
        matches, stride = [], len(self.weights) + 1
        for text_indices, hashes in _iter_features_by_kind(texts):
            feature_indices = self.features.get_indexer(hashes)
            known = np.flatnonzero(feature_indices >= 0)
            matches.append(text_indices[known] * stride + feature_indices[known])
        text_indices, feature_indices = np.divmod(
            pd.unique(np.concatenate(matches)), stride
        )
        return sigmoid(
            self.intercept
            + np.bincount(text_indices, self.weights[feature_indices], len(texts))
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return a toxicity probability column. The weights are serialised in the task closure."""
        return apply_text_udf(
            lambda x: pa.array(self.probabilities(x)), "double", text_or_empty(text)
        )


class FtrlOptimiser:
    """Online logistic regression with per-coordinate learning rates and L1 and L2 penalties."""

    def __init__(
        self, size: int, alpha: float, l1: float, l2: float, beta: float = 1.0
    ) -> None:
        self.alpha = alpha
        self.beta = beta
        self.l1 = l1
        self.l2 = l2
        self._z, self._n = np.zeros(size), np.zeros(size)

    def weights(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the current weights. Each is zero unless its accumulated gradient exceeds `l1`."""
        z = self._z[indices]
        inverse_rate = (self.beta + np.sqrt(self._n[indices])) / self.alpha
        return (np.clip(z, -self.l1, self.l1) - z) / (inverse_rate + self.l2)

    def learn(self, indices: np.ndarray, values: np.ndarray, label: float) -> None:
        """Apply one update step for a sparse example. `indices` must be unique."""
        weights = self.weights(indices)
        n = self._n[indices]
        gradient = (sigmoid((weights * values).sum()) - label) * values
        updated_n = n + gradient**2
        self._z[indices] += (
            gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        self._n[indices] = updated_n


def _iter_distinct_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the sorted, deduplicated feature hashes of each text."""
    for chunk in slice_by_bytes(texts):
        text_indices, hashes = extract_hashed_features(texts[chunk])
        ends = np.cumsum(np.bincount(text_indices, minlength=chunk.stop - chunk.start))
        for text_hashes in np.split(
            hashes[np.argsort(text_indices, kind="stable")], ends[:-1]
        ):
            text_hashes.sort()
            yield text_hashes[np.diff(text_hashes, prepend=~text_hashes[:1]) != 0]


def _find_shared_features(texts: pa.Array) -> pd.Index:
    """Return the features found in at least two texts. One buffer avoids copying all the hashes."""
    buffer = bytearray()
    for text_hashes in _iter_distinct_features(texts):
        buffer += text_hashes.tobytes()
    hashes = np.frombuffer(buffer, np.uint64)
    hashes.sort()
    is_duplicate = hashes[1:] == hashes[:-1]
    return pd.Index(hashes[1:][is_duplicate & np.diff(is_duplicate, prepend=False)])


def _compute_log_count_ratios(
    examples: list[np.ndarray], is_toxic: np.ndarray, size: int
) -> np.ndarray:
    """Return each feature's absolute toxic-to-clean log-count ratio, scaled to [0, 1]."""
    counts = np.zeros((2, size))
    for features, label in zip(examples, is_toxic):
        counts[int(label), features] += 1
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    ratios = np.abs(np.subtract(*np.log1p(counts / class_fractions)))
    return ratios / ratios.max(initial=1)


def train_weights(
    sample: TrainingSample,
    alpha: float = 15.0,
    l1: float = 1.0,
    l2: float = 0.01,
    epochs: int = 6,
    dropout: float = 0.1,
) -> ToxicityModel:
    """Train with FTRL on the shuffled sample. If the sample is empty, every score is 0.5.

    Feature values are log-count ratios (Wang and Manning, ACL 2012) instead of 1. Otherwise the
    gradient from two toxic words would be spread over a long text's thousands of benign features.
    Feature dropout lets the model learn a toxic word even when it co-occurs with a known one.
    """
    if not len(sample.texts):
        return ToxicityModel(pd.Index([], np.uint64), np.zeros(0), 0.0)
    features = _find_shared_features(sample.texts)
    indices_by_text = map(features.get_indexer, _iter_distinct_features(sample.texts))
    examples = [indices[indices >= 0].astype(np.int32) for indices in indices_by_text]
    is_toxic = sample.labels == 1
    intercept_index = len(features)
    values = np.append(
        _compute_log_count_ratios(examples, is_toxic, len(features)), 1.0
    )
    optimiser = FtrlOptimiser(len(values), alpha, l1, l2)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for row in rng.permutation(len(examples)):
            keep_mask = rng.random(len(examples[row])) >= dropout
            active_indices = np.append(examples[row][keep_mask], intercept_index)
            optimiser.learn(active_indices, values[active_indices], is_toxic[row])
    weights = optimiser.weights() * values
    nonzero = np.flatnonzero(weights[:intercept_index])
    return ToxicityModel(
        features[nonzero], weights[nonzero], float(weights[intercept_index])
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Train on a sample of at most `max_rows` labelled documents and `max_bytes` of text.

    `labels` has `doc_id` and `label`, which is 1 for toxic. Null labels are ignored.
    """
    return train_weights(
        collect_labelled_sample(documents, labels, max_rows, max_bytes)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` in [0, 1] for every row, including duplicates.

    Requires no shuffle. Texts are never truncated, and identical texts get the same score. A null
    or empty text is scored from the intercept alone.
    """
    return documents.select("doc_id", model.score().alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return documents.where(model.score() < threshold)
