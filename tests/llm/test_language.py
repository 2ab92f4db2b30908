"""Tests for language identification, using three synthetic languages."""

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
from tripledger.llm.language import (
    MAX_NGRAM_LENGTH,
    fit_languages,
    identify_languages,
    build_landmark_spectra,
    fit_ridge_coefficients,
    project_spectra,
)

SYLLABLES = {
    "aa": "ka lo mi su te ra",
    "bb": "ak ol im us et ar",
    "cc": "ка ло ми су те ра",
}


def generate_labelled_texts(seed, texts_per_language, word_count_range):
    for language, syllables in SYLLABLES.items():
        generator = TextGenerator(seed, syllables)
        yield from (
            (generator.text(*word_count_range), language)
            for _ in range(texts_per_language)
        )


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(
        *generate_labelled_texts(1, 40, (20, 60)), ("12345", "dd"), ("ka", None)
    )
    return fit_languages(
        create_documents_df(spark, texts), create_labels_df(spark, labels, "string"), 48
    )


def grams(text):
    padded = f" {text.lower()} "
    lengths = range(1, MAX_NGRAM_LENGTH + 1)
    return {padded[i : i + n] for n in lengths for i in range(len(padded) - n + 1)}


def test_kernel_counts_distinct_shared_ngrams_of_all_lengths():
    texts = ["Banana", "ananas ananas", "日本", ""]
    ngram_sets = list(map(grams, texts))
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngram_sets]
        for a in ngram_sets
    ]
    assert project_spectra(texts, build_landmark_spectra(texts)) == pytest.approx(
        np.array(expected)
    )


def test_kernel_has_no_false_matches_for_text_with_many_distinct_ngrams():
    # Synthetic text of random CJK ideographs.
    cjk_text = "".join(
        map(chr, np.random.default_rng(0).integers(0x4E00, 0x9FFF, 60_000))
    )
    texts = [
        cjk_text,
        cjk_text[:500],
        *(text for text, _ in generate_labelled_texts(5, 1, (40, 40))),
    ]
    ngram_sets = list(map(grams, texts))
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngram_sets]
        for a in ngram_sets
    ]
    assert project_spectra(texts, build_landmark_spectra(texts)) == pytest.approx(
        np.array(expected)
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks():
    texts = [text for text, _ in generate_labelled_texts(2, 4, (3, 9))]
    basis = build_landmark_spectra(texts)
    targets = np.repeat(np.eye(3), 4, axis=0)
    kernel = project_spectra(texts, basis)
    exact = np.linalg.solve(kernel + 0.1 * np.eye(12), targets)
    assert fit_ridge_coefficients(kernel, kernel, targets, 0.1) == pytest.approx(
        exact, abs=1e-4
    )
    assert project_spectra(texts, basis @ exact) == pytest.approx(
        kernel @ exact, abs=1e-5
    )


@pytest.mark.parametrize("words", [(2, 4), (30, 60), (3_000, 3_000)])
def test_classifies_held_out_texts_of_any_length(model, words):
    texts, labels = zip(*generate_labelled_texts(3, 20, words))
    assert model.predict(pa.array(texts)).field("lang_pred").to_pylist() == list(labels)


def test_long_text_is_not_truncated(model):
    text = "ka " * 50_000 + TextGenerator(4, SYLLABLES["cc"]).text()
    assert model.predict(pa.array([text]))[0]["lang_pred"].as_py() == "cc"


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == list(SYLLABLES)
    rows = identify_languages(create_edge_case_documents(spark), model).collect()
    predictions = {doc_id: prediction for doc_id, *prediction in rows}
    assert (
        len(rows) == len(make_edge_case_rows())
        and predictions[4] == predictions[-(2**62)]
    )
    assert [predictions.pop(doc_id) for doc_id in range(4)] == [["und", 0]] * 4
    assert all(
        language in SYLLABLES and 0 <= score <= 1
        for language, score in predictions.values()
    )
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


def test_training_handles_edge_case_rows_and_empty_input(spark):
    labels = create_labels_df(
        spark, ["aa", "aa", "aa", "aa", "bb", None, "cc", "cc"], "string"
    )
    assert fit_languages(create_edge_case_documents(spark), labels).languages == [
        "bb",
        "cc",
    ]
    untrained = fit_languages(create_documents_df(spark, []), labels)
    assert untrained.predict(pa.array(["one"])).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]
