"""Text quality classifier: a small convolutional network over the raw bytes of a document.

Each document is split into overlapping chunks that cover the full text. Every chunk goes through a
byte embedding, a 1D convolution and global max pooling, and a dense layer produces its logit. The
length-weighted mean of the chunk logits gives the document's probability.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from tripledger.llm.batches import apply_text_udf, places, slice_by_rows, text_or_empty
from tripledger.llm.training import TrainingSample, collect_labelled_sample, sigmoid

# The overlap exceeds the filter width, so every convolution window fits entirely in some chunk.
CHUNK_BYTES, CHUNK_STRIDE = 256, 240
EMBEDDING_SIZE = 8
FILTER_WIDTH = 3
FILTERS = 32
HIDDEN_UNITS = 16
# The first token id after the 256 byte values, used to pad a text's last chunk.
_PAD_TOKEN_ID = 256
_CHUNK_BATCH_SIZE = 8
_CHUNKS_PER_UPDATE = 4


class Chunks(NamedTuple):
    """A batch of chunks: each chunk's token ids, source text index and weight within that text."""

    symbols: np.ndarray
    owners: np.ndarray
    shares: np.ndarray


def split_into_chunks(texts: pa.Array) -> Chunks:
    """Split each text's UTF-8 bytes into chunks. An empty text yields one chunk of padding."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    buffer = b"".join([*texts.cast(pa.large_binary()).to_pylist(), bytes(CHUNK_BYTES)])
    counts = 1 + np.maximum(0, -((CHUNK_BYTES - sizes) // CHUNK_STRIDE))
    text_idx = np.repeat(np.arange(len(texts)), counts)
    offsets = places(counts) * CHUNK_STRIDE
    starts = (np.cumsum(sizes) - sizes)[text_idx] + offsets
    chunk_lengths = np.minimum(sizes[text_idx] - offsets, CHUNK_BYTES)
    token_ids = sliding_window_view(np.frombuffer(buffer, np.uint8), CHUNK_BYTES)[
        starts
    ]
    token_ids = token_ids.astype(np.int16)
    token_ids[np.arange(CHUNK_BYTES) >= chunk_lengths[:, None]] = _PAD_TOKEN_ID
    weights = np.maximum(chunk_lengths, 1)
    return Chunks(
        token_ids, text_idx, weights / np.bincount(text_idx, weights)[text_idx]
    )


class QualityModel(NamedTuple):
    """The network's weights and biases, a few thousand parameters in total."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def pool(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled activation and its position for each chunk and filter."""
        pooled = np.empty((len(token_ids), FILTERS), self.filters.dtype)
        positions = np.empty((len(token_ids), FILTERS), np.intp)
        flat_filters = self.filters.reshape(FILTERS, -1)
        for batch in slice_by_rows(len(token_ids), _CHUNK_BATCH_SIZE):
            windows = sliding_window_view(token_ids[batch], FILTER_WIDTH, axis=1)
            embedded = self.embedding.take(windows, axis=0).reshape(
                *windows.shape[:2], -1
            )
            activations = flat_filters @ embedded.transpose(0, 2, 1)
            positions[batch] = activations.argmax(axis=2)
            pooled[batch] = np.take_along_axis(
                activations, positions[batch, :, None], 2
            )[:, :, 0]
        return pooled + self.filter_bias, positions

    def _combine(
        self, chunks: Chunks, pooled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's probability and each chunk's hidden activations."""
        hidden = np.maximum(
            np.einsum("cf,fh->ch", pooled, self.hidden) + self.hidden_bias, 0
        )
        logits = np.bincount(
            chunks.owners, chunks.shares * (hidden * self.output).sum(axis=1)
        )
        return sigmoid(logits + self.output_bias), hidden

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is high quality."""
        chunks = split_into_chunks(texts)
        return self._combine(chunks, self.pool(chunks.symbols)[0])[0]

    def score(self, text: Column | str = "text") -> Column:
        """Return a column of quality probabilities. The model is serialised in the task closure."""
        return apply_text_udf(
            lambda x: pa.array(self.probabilities(x)), "double", text_or_empty(text)
        )

    def gradient(self, chunks: Chunks, labels: np.ndarray) -> "QualityModel":
        """Compute the mean log loss gradient. It only flows to bytes selected by max pooling."""
        pooled, positions = self.pool(chunks.symbols)
        probabilities, hidden = self._combine(chunks, pooled)
        d_logits = (probabilities - labels) / len(labels)
        d_chunk_logits = d_logits[chunks.owners] * chunks.shares
        d_hidden = np.outer(d_chunk_logits, self.output) * (hidden > 0)
        d_pooled = np.einsum("ch,fh->cf", d_hidden, self.hidden)

        chunk_idx = np.arange(len(pooled))[:, None, None]
        token_ids = chunks.symbols[
            chunk_idx, positions[:, :, None] + np.arange(FILTER_WIDTH)
        ]
        d_windows = (d_pooled[:, :, None, None] * self.filters).reshape(
            -1, EMBEDDING_SIZE
        )
        d_embedding = [
            np.bincount(token_ids.ravel(), col, _PAD_TOKEN_ID + 1)
            for col in d_windows.T
        ]
        return QualityModel(
            embedding=np.stack(d_embedding, axis=1),
            filters=np.einsum("cf,cfwe->fwe", d_pooled, self.embedding[token_ids]),
            filter_bias=d_pooled.sum(axis=0),
            hidden=np.einsum("cf,ch->fh", pooled, d_hidden),
            hidden_bias=d_hidden.sum(axis=0),
            output=(d_chunk_logits[:, None] * hidden).sum(axis=0),
            output_bias=d_logits.sum(keepdims=True),
        )


def _sample_chunks(
    chunks: Chunks, batch: np.ndarray, rng: np.random.Generator
) -> Chunks:
    """Sample chunks uniformly from each text in the batch to bound the cost of an update."""
    starts, ends = np.searchsorted(chunks.owners, [batch, batch + 1])
    sampled = [
        rng.permutation(range(*bounds))[:_CHUNKS_PER_UPDATE]
        for bounds in zip(starts, ends)
    ]
    text_idx = np.repeat(np.arange(len(batch)), list(map(len, sampled)))
    idx = np.concatenate(sampled)
    weights = chunks.shares[idx]
    return Chunks(
        chunks.symbols[idx],
        text_idx,
        weights / np.bincount(text_idx, weights)[text_idx],
    )


def train_network(
    sample: TrainingSample,
    updates: int = 300,
    batch_size: int = 40,
    lr: float = 0.015,
    seed: int = 0,
) -> QualityModel:
    """Train all layers with mini-batch Adam. If the sample is empty, every score is 0.5."""
    rng = np.random.default_rng(seed)
    model = QualityModel(
        embedding=rng.normal(0, 0.3, (_PAD_TOKEN_ID + 1, EMBEDDING_SIZE)).astype(
            np.float32
        ),
        filters=rng.normal(0, 0.15, (FILTERS, FILTER_WIDTH, EMBEDDING_SIZE)).astype(
            np.float32
        ),
        filter_bias=np.zeros(FILTERS, np.float32),
        hidden=rng.normal(0, 0.2, (FILTERS, HIDDEN_UNITS)).astype(np.float32),
        hidden_bias=np.zeros(HIDDEN_UNITS, np.float32),
        output=np.resize([0.3, -0.3], HIDDEN_UNITS).astype(np.float32),
        output_bias=np.zeros(1, np.float32),
    )
    if not len(sample.texts):
        return model._replace(output=np.zeros_like(model.output))
    chunks = split_into_chunks(sample.texts)
    sampling_probs = sample.weights / sample.weights.sum()
    batches = rng.choice(len(sampling_probs), (updates, batch_size), p=sampling_probs)
    # Max-pooled activations are positive for any text. Centre them so that early updates learn
    # from the differences between texts.
    pooled, _ = model.pool(_sample_chunks(chunks, batches[0], rng).symbols)
    model.filter_bias[:] = -pooled.mean(axis=0)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step, batch in enumerate(batches, start=1):
        grads = model.gradient(
            _sample_chunks(chunks, batch, rng), sample.labels[batch] == 1
        )
        decayed_lr = lr * (1 - (step - 1) / updates)
        step_size = decayed_lr * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for param, grad, m, v in zip(model, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return model


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 16 << 20,
) -> QualityModel:
    """Train on a sample of at most `max_rows` labelled documents and `max_bytes` of text.

    `labels` has columns `doc_id` and `label` (1 for high quality). Null labels are ignored.
    """
    return train_network(
        collect_labelled_sample(documents, labels, max_rows, max_bytes)
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and a `score` in [0, 1] for every row, including duplicates.

    Requires no shuffle and never truncates a text. Null text is scored as an empty string, and
    identical texts get the same score.
    """
    return documents.select("doc_id", model.score().alias("score"))
