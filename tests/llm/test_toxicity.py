"""Tests for the toxicity classifier. The insults used here are invented words."""

import math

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
from tripledger.llm.toxicity import (
    FtrlOptimiser,
    drop_toxic,
    fit_toxicity,
    extract_hashed_features,
    score_toxicity,
)


def generate_labelled_texts(seed, count):
    """Yield (text, label) pairs. Toxic texts contain an insult or the skip-gram "you _ worm"."""
    generator = TextGenerator(seed)
    for n in range(count):
        (word,) = generator.words(1)
        marker = ["Grobnak", f"you {word} worm", f"worm {word} you", "you", "worm", ""][
            n % 6
        ]
        yield f"{generator.text()} {marker} {generator.text()}", int(n % 6 < 2)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_texts(1, 600))
    return fit_toxicity(
        create_documents_df(spark, texts), create_labels_df(spark, labels)
    )


def test_ftrl_optimiser_matches_published_update_rule():
    alpha = 0.5
    beta = 1.0
    l1 = 0.6
    l2 = 0.1
    z = [0.0] * 3
    n = [0.0] * 3

    def compute_weight(i):
        thresholded = z[i] - math.copysign(l1, z[i]) if abs(z[i]) > l1 else 0
        return -thresholded / ((beta + math.sqrt(n[i])) / alpha + l2)

    optimiser = FtrlOptimiser(3, alpha, l1, l2)
    for indices, label in [([0, 1], 1), ([0], 1), ([0, 2], 0), ([1], 1), ([0, 1], 1)]:
        optimiser.learn(np.array(indices), np.ones(len(indices)), label)
        gradient = 1 / (1 + math.exp(-sum(map(compute_weight, indices)))) - label
        for i in indices:
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / alpha * compute_weight(i)
            n[i] += gradient**2
    assert optimiser.weights() == pytest.approx(
        [compute_weight(0), compute_weight(1), 0]
    )
    assert compute_weight(0) > 0


def test_features_do_not_cross_text_boundaries():
    row_indices, keys = extract_hashed_features(pa.array(["a b c d", "", "A, b"]))
    # Each word yields a whole-word feature and two stems, which are identical for words this short.
    assert np.bincount(row_indices).tolist() == [3 * 4 + 3 + 2 + 1, 0, 3 * 2 + 1]
    assert len(set(keys)) == 2 * 4 + 3 + 2 + 1


def test_model_is_sparse_and_accurate_on_held_out_texts(model):
    texts, labels = zip(*generate_labelled_texts(2, 300))
    assert np.mean((model.probabilities(pa.array(texts)) >= 0.7) == labels) >= 0.98
    assert len(model.weights) < 200


def test_detects_inflections_unseen_in_training(model):
    texts = [
        f"{TextGenerator(4).text()} {word}"
        for word in ("grobnaken", "grobnakä", "gronaken")
    ]
    *toxic_scores, clean_score = model.probabilities(pa.array(texts))
    assert min(toxic_scores) >= 0.7 and clean_score < 0.3


def test_detects_insult_at_end_of_long_text(model):
    clean_text = TextGenerator(3).text(150, 150) + " " + "ka lo mi " * 30_000
    clean_score, toxic_score = model.probabilities(
        pa.array([clean_text, clean_text + "grobnak"])
    )
    assert clean_score < 0.3 and toxic_score >= 0.7


def test_edge_case_rows_are_scored_and_not_dropped(spark, model):
    documents_df = create_edge_case_documents(spark)
    rows = score_toxicity(documents_df, model).collect()
    scores = dict(rows)
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= score < 0.7 for score in scores.values()
    )
    assert scores[0] == scores[1] and scores[4] == scores[-(2**62)]
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns and filtered_df.count() == len(
        rows
    )


@pytest.mark.parametrize("labels", [[], [None], [0] * 8, [1, 0, None, 0, 1, 0, 0, 0]])
def test_training_handles_edge_case_rows_and_few_labels(spark, labels):
    model = fit_toxicity(
        create_edge_case_documents(spark), create_labels_df(spark, labels)
    )
    (score,) = model.probabilities(pa.array(["anything"]))
    assert score == 0.5 if len(labels) < 2 else 0 <= score < 0.7
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []
