"""Tests for the byte-level quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    TextGenerator,
    create_documents_df,
    create_labels_df,
    create_edge_case_documents,
    make_edge_case_rows,
)
from tripledger.llm.quality import (
    CHUNK_STRIDE,
    FILTER_WIDTH,
    QualityModel,
    split_into_chunks,
    fit_quality,
    score_quality,
    train_network,
)
from tripledger.llm.training import TrainingSample


def generate_labelled_texts(seed, count):
    """Yield clean texts (label 1) and texts with one of two synthetic corruptions (label 0)."""
    generator = TextGenerator(seed)
    for n in range(count):
        text = generator.text(20, 60)
        corrupted = [text.upper().replace(" ", "!! "), text.replace(" ", " | ")]
        yield (corrupted[n % 2], 0) if n % 5 < 2 else (text, 1)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_texts(1, 200))
    return fit_quality(
        create_documents_df(spark, texts), create_labels_df(spark, labels)
    )


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 496, 497, 5_000])
def test_chunks_cover_every_filter_window(size):
    text = "".join(chr(33 + n * n % 89) for n in range(size))
    chunks = split_into_chunks(pa.array(["before", text, "after"]))
    decoded = [
        bytes(row[row < 256].tolist()).decode()
        for row in chunks.symbols[chunks.owners == 1]
    ]
    assert "".join(chunk[:CHUNK_STRIDE] for chunk in decoded[:-1]) + decoded[-1] == text
    assert all(len(chunk) >= CHUNK_STRIDE + FILTER_WIDTH for chunk in decoded[:-1])
    assert np.bincount(chunks.owners, chunks.shares) == pytest.approx([1, 1, 1])


def test_gradient_matches_finite_differences():
    texts, labels = zip(*generate_labelled_texts(2, 5))
    texts, labels = pa.array(texts), np.array(labels)
    initial_model = train_network(TrainingSample(texts, labels, np.ones(5)), updates=2)
    model = QualityModel(*(v.astype(float) for v in initial_model))
    rng = np.random.default_rng(0)

    def compute_loss(**overrides):
        probs = model._replace(**overrides).probabilities(texts)
        return -np.mean(np.log(np.where(labels, probs, 1 - probs)))

    for name, gradient in (
        model.gradient(split_into_chunks(texts), labels)._asdict().items()
    ):
        params = getattr(model, name)
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss(**{name: params + step}) - compute_loss(
            **{name: params - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-3), name


def test_classifies_held_out_texts(model):
    texts, labels = zip(*generate_labelled_texts(3, 200))
    assert np.mean((model.probabilities(pa.array(texts)) >= 0.3) == labels) >= 0.98


def test_long_corrupted_text_scores_low_despite_clean_prefix(model):
    prefix = TextGenerator(4).text(2_000, 2_000)
    body = TextGenerator(5).text(20_000, 20_000)
    scores = model.probabilities(
        pa.array([prefix + body, prefix + body.replace(" ", " | ")])
    )
    assert scores[0] > 0.7 and scores[1] < 0.3


def test_scores_edge_case_rows(spark, model):
    rows = score_quality(create_edge_case_documents(spark), model).collect()
    scores = dict(rows)
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] and scores[4] == scores[-(2**62)]
    assert score_quality(create_documents_df(spark, []), model).collect() == []


def test_training_handles_edge_case_rows_and_empty_training_set(spark):
    texts = pa.array(["", "one"])
    untrained = fit_quality(
        create_edge_case_documents(spark), create_labels_df(spark, [None])
    )
    assert untrained.probabilities(texts).tolist() == [0.5, 0.5]
    trained = fit_quality(
        create_edge_case_documents(spark),
        create_labels_df(spark, [0, 0, 0, None, 1, 1, 0, 1]),
    )
    assert (trained.probabilities(texts) >= 0.3).tolist() == [False, True]
