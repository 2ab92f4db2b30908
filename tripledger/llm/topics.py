"""Token counting and topic clustering, for mixing a corpus that lacks this metadata.

Each document's longer words are feature-hashed into a small vector (a sketch), and all sketches
are clustered with spherical k-means. Sketches are mean-centred per language first; otherwise the
clusters would just separate the languages.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.batches import (
    Batches,
    apply_text_udf,
    sum_partitions,
    text_or_empty,
    slice_by_bytes,
)
from tripledger.llm.words import TokenizedTexts

SKETCH_SIZE = 32
# Words shorter than this are mostly stop words, which carry no topic signal.
_CONTENT_BYTES = 5


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)


def _compute_sketches(words: TokenizedTexts) -> np.ndarray:
    is_content_word = words.sizes() >= _CONTENT_BYTES
    keys = words.keys().view(np.int64)[is_content_word]
    text_idx = words.owners()[is_content_word]
    flat_idx = text_idx * SKETCH_SIZE + (keys & (SKETCH_SIZE - 1))
    sums = np.bincount(flat_idx, np.sign(keys), len(words.counts) * SKETCH_SIZE)
    return (
        (127 * _normalise_rows(sums.reshape(-1, SKETCH_SIZE))).round().astype(np.int8)
    )


def compute_text_profile(text: Column | str = "text") -> Column:
    """Return a struct of `tokens` (word count plus an end-of-text token) and the topic `sketch`."""

    def profile_batch(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        fields = [
            pa.array(words.counts + 1),
            pa.array(map(bytes, _compute_sketches(words)), pa.binary()),
        ]
        return pa.StructArray.from_arrays(fields, ["tokens", "sketch"])

    return apply_text_udf(
        profile_batch, "tokens long, sketch binary", text_or_empty(text)
    )


def _sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.int8).reshape(
        -1, SKETCH_SIZE
    )


def _columns(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return ((_sketches_to_matrix(batch[0]), batch[1].to_numpy()) for batch in batches)


class TopicModel(NamedTuple):
    """Per-language mean sketches and topic centroids. Ties resolve to the lowest topic index."""

    means: np.ndarray
    centres: np.ndarray

    def _nearest(self, sketches: np.ndarray, language_ids: pa.Array) -> pa.Array:
        centred = sketches - self.means[language_ids.to_numpy()]
        return pa.array((centred @ self.centres.T).argmax(axis=1))

    def of_sketch(self, sketch: Column | str, language_id: Column) -> Column:
        """Predict the topic from a precomputed sketch."""

        @F.arrow_udf("long")
        def predict_topic(sketches: pa.Array, language_ids: pa.Array) -> pa.Array:
            return self._nearest(_sketches_to_matrix(sketches), language_ids)

        return predict_topic(sketch, language_id)

    def of_text(self, text: Column | str, language_id: Column) -> Column:
        """Predict the topic from raw text.

        Uses a single UDF because chaining two would require two Python workers per task.
        """

        @F.arrow_udf("long")
        def predict_topic(texts: pa.Array, language_ids: pa.Array) -> pa.Array:
            sketches = [
                _compute_sketches(TokenizedTexts(texts[batch]))
                for batch in slice_by_bytes(texts)
            ]
            return self._nearest(np.concatenate(sketches), language_ids)

        return predict_topic(text_or_empty(text), language_id)


def fit_topics(
    profiles: DataFrame,
    language_id: Column,
    num_languages: int,
    num_topics: int,
    num_iter: int = 4,
) -> TopicModel:
    """Cluster all profiles by `sketch`. `language_id` ranges from 0 to `num_languages` - 1."""
    features = profiles.select("sketch", language_id.alias("language_no"))

    def accumulate_language_sums(sums: np.ndarray, batches: Batches) -> None:
        for sketches, language_ids in _columns(batches):
            np.add.at(
                sums, language_ids, np.column_stack([sketches, np.ones(len(sketches))])
            )

    sums = sum_partitions(
        features, accumulate_language_sums, (num_languages, SKETCH_SIZE + 1)
    )
    means = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
    centroids = _normalise_rows(
        np.random.default_rng(0).normal(size=(num_topics, SKETCH_SIZE))
    )

    def accumulate_topic_sums(sums: np.ndarray, batches: Batches) -> None:
        for sketches, language_ids in _columns(batches):
            centred = sketches - means[language_ids]
            np.add.at(sums, (centred @ centroids.T).argmax(axis=1), centred)

    for _ in range(num_iter):
        centroids = _normalise_rows(
            sum_partitions(features, accumulate_topic_sums, centroids.shape)
        )
    return TopicModel(means, centroids)
