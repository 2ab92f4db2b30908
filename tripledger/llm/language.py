"""Language identification by kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, of any length up to
`MAX_NGRAM_LENGTH`, that two texts share, normalised so that self-similarity is 1 (Ionescu, Popescu
and Cahill, EMNLP 2014). The Nystroem method compares a text with a few hundred landmark texts
instead of all training examples, and a one-vs-rest regression is fitted for each language.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.batches import apply_text_udf, places, text_or_empty
from tripledger.llm.training import TrainingSample, collect_labelled_sample
from tripledger.llm.words import mix64

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# An n-gram's key is its bit-packed characters if they fit in 64 bits, and a hash otherwise.
_CHARACTER_BITS = 21
_LETTER_PATTERN = r"\p{L}"
# Minimum and maximum length, in characters, of the excerpts used to train on short texts.
_EXCERPT_LENGTHS = 12, 400


def spectrum(text: str) -> np.ndarray:
    """Return the 64-bit keys of a text's distinct character n-grams."""
    char_codes = np.frombuffer(
        f" {text.lower()} ".encode("utf-32-le"), np.uint32
    ) + np.uint64(1)
    ngrams = [char_codes]
    for prefix_length in range(1, MAX_NGRAM_LENGTH):
        prefixes = ngrams[-1][:-1]
        fits_in_key = (prefix_length + 1) * _CHARACTER_BITS <= 64
        ngrams.append(
            (prefixes << _CHARACTER_BITS if fits_in_key else mix64(prefixes))
            + char_codes[prefix_length:]
        )
    keys = np.concatenate(ngrams)
    keys.sort()
    return np.append(keys[:1], keys[1:][keys[1:] != keys[:-1]])


class NgramWeights(NamedTuple):
    """A weight matrix with a row of `values` per n-gram in `grams`. All other rows are zero."""

    grams: pd.Index
    values: np.ndarray

    @property
    def width(self) -> int:
        """The number of columns."""
        return self.values.shape[1]

    def row_sum(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the element-wise sum of the given rows."""
        return np.einsum("ij->j", self.values.take(row_indices, axis=0))


class Landmarks:
    """A sparse matrix with an L2-normalised column per spectrum and a row per n-gram in `grams`."""

    def __init__(self, spectra: list[np.ndarray]) -> None:
        keys = np.concatenate(spectra)
        sizes = list(map(len, spectra))
        ngrams, self._counts = np.unique(keys, return_counts=True)
        self.grams = pd.Index(ngrams)
        self.width = len(spectra)
        self._lengths = np.sqrt(sizes)
        self._firsts = np.cumsum(self._counts) - self._counts
        self._columns = np.repeat(np.arange(self.width), sizes)[
            np.argsort(keys, kind="stable")
        ]

    def row_sum(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the element-wise sum of the given rows."""
        entry_indices = np.repeat(
            self._firsts[row_indices], self._counts[row_indices]
        ) + places(self._counts[row_indices])
        return (
            np.bincount(self._columns[entry_indices], minlength=self.width)
            / self._lengths
        )

    def __matmul__(self, matrix: np.ndarray) -> NgramWeights:
        entry_weights = (column[self._columns] for column in matrix.T / self._lengths)
        sums = [np.add.reduceat(weights, self._firsts) for weights in entry_weights]
        return NgramWeights(self.grams, np.column_stack(sums))


def project_spectra(texts: list[str], matrix: Landmarks | NgramWeights) -> np.ndarray:
    """Multiply the texts' L2-normalised spectra by `matrix`. The norm includes unknown n-grams."""
    result = np.empty((len(texts), matrix.width))
    for projection, text in zip(result, texts):
        row_indices = matrix.grams.get_indexer(spectrum(text))
        projection[:] = matrix.row_sum(row_indices[row_indices >= 0]) / np.sqrt(
            len(row_indices)
        )
    return result


def build_landmark_spectra(texts: list[str]) -> Landmarks:
    """Build a matrix with a unit column per text, for computing kernels with `project_spectra`."""
    return Landmarks(list(map(spectrum, texts)))


def fit_ridge_coefficients(
    kernel: np.ndarray,
    landmark_kernel: np.ndarray,
    targets: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit ridge regression on Nystroem features, returning a coefficient per landmark and target."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    above_tolerance = eigenvalues > 1e-6 * eigenvalues[-1]
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = kernel @ whitening
    regularised_gram = features.T @ features + l2_penalty * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(regularised_gram, features.T @ targets)


class LanguageModel(NamedTuple):
    """A language classifier made up of one-vs-rest regressions.

    Scores are spectra x landmarks x coefficients. The product of the last two is precomputed as
    `weights` per n-gram and language, so scoring cost is independent of the number of landmarks.
    """

    languages: list[str]
    weights: NgramWeights

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's highest-scoring language and its score, clipped to [0, 1]."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            valid_indices = np.flatnonzero(
                pc.match_substring_regex(texts, _LETTER_PATTERN)
            )
            raw_scores = project_spectra(
                texts.take(valid_indices).to_pylist(), self.weights
            )
            languages[valid_indices] = np.array(self.languages, object)[
                raw_scores.argmax(axis=1)
            ]
            # Round off floating-point noise, which depends on a text's position in its batch.
            scores[valid_indices] = raw_scores.max(axis=1).clip(0, 1).round(9)
        fields = [pa.array(languages, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    length = int(np.exp(rng.uniform(*np.log(_EXCERPT_LENGTHS))))
    start = rng.integers(max(1, len(text) - length))
    return text[start : start + length]


def train_language_model(
    sample: TrainingSample,
    num_landmarks: int = 384,
    l2_penalty: float = 0.05,
    seed: int = 0,
) -> LanguageModel:
    """Train on the sample, augmented with one short random excerpt of each text."""
    if not len(sample.texts):
        return LanguageModel(
            [], NgramWeights(pd.Index([], np.uint64), np.zeros((0, 0)))
        )
    rng = np.random.default_rng(seed)
    texts = [
        variant
        for text in sample.texts.to_pylist()
        for variant in (text, _sample_excerpt(text, rng))
    ]
    languages, label_indices = np.unique(
        np.repeat(sample.labels, 2), return_inverse=True
    )
    # The sample is interleaved by language, so its first texts represent every language.
    landmarks = build_landmark_spectra(texts[:num_landmarks])
    kernel = project_spectra(texts, landmarks)
    one_hot_targets = np.eye(len(languages))[label_indices]
    coefficients = fit_ridge_coefficients(
        kernel, kernel[:num_landmarks], one_hot_targets, l2_penalty
    )
    return LanguageModel(languages.tolist(), landmarks @ coefficients)


def fit_languages(
    documents: DataFrame,
    labels: DataFrame,
    num_landmarks: int = 384,
    max_rows: int = 2_000,
    max_bytes: int = 16 << 20,
) -> LanguageModel:
    """Train on a sample of at most `max_rows` labelled documents and `max_bytes` of text.

    `labels` has `doc_id` and the language as `label`. Null labels and texts without letters are
    ignored. Allow a few dozen landmarks and rows per language.
    """
    valid_documents = documents.select("doc_id", "text").where(
        F.col("text").rlike(_LETTER_PATTERN)
    )
    return train_language_model(
        collect_labelled_sample(valid_documents, labels, max_rows, max_bytes),
        num_landmarks,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, duplicates included, with no shuffle.

    Texts are not truncated, and ties between languages are broken alphabetically. Null texts and
    texts without letters get `und` with score 0, as does every text if the model is empty.
    """
    prediction = apply_text_udf(
        model.predict, "lang_pred string, score double", text_or_empty()
    )
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )
