"""Latent semantic analysis of TF-IDF passages using a distributed randomised SVD.

Texts are first encoded as term IDs. Passages of `PASSAGE_WORDS` words start every `STRIDE_WORDS`
words, so each spans two adjacent strides and multiplying by the passage matrix reads each word
only once.
"""

import copy
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripledger.llm.batches import (
    Batches,
    places,
    runs,
    slice_by_rows,
    sum_partitions,
    slice_by_bytes,
)
from tripledger.llm.words import TokenizedTexts

STRIDE_WORDS = 16
PASSAGE_WORDS = 2 * STRIDE_WORDS
# Term ID for out-of-vocabulary words, also used to pad the end of a text.
OOV_TERM_ID = 0

_SLICE_BYTES = 1 << 20
_STRIDE_BATCH_SIZE = 64


class Vocabulary:
    """Maps each distinct word in the given texts to a term ID, starting at 1."""

    def __init__(self, texts: pa.Array) -> None:
        self._keys = pd.Index(np.unique(TokenizedTexts(texts).keys()))
        self.size = len(self._keys) + 1
        self.dtype = np.promote_types(np.min_scalar_type(self.size), np.uint16)

    def terms(self, texts: pa.Array) -> list[np.ndarray]:
        """Return an array of term IDs for each text."""
        tokens = TokenizedTexts(texts)
        term_ids = (self._keys.get_indexer(tokens.keys()) + 1).astype(self.dtype)
        return [
            term_ids[start:end] for start, end in zip(tokens.bounds, tokens.bounds[1:])
        ]


def encode(texts: list[np.ndarray]) -> pa.Array:
    """Serialise each text's term IDs, padded to whole strides and at least one passage."""
    sizes = (
        max(PASSAGE_WORDS, len(terms) + -len(terms) % STRIDE_WORDS) for terms in texts
    )
    padded = [
        t.tobytes().ljust(size * t.itemsize, b"\0") for t, size in zip(texts, sizes)
    ]
    return pa.array(padded, pa.binary())


class Passages:
    """Implicit passage-term count matrix over encoded texts. It is never materialised."""

    def __init__(self, encoded: pa.Array, dtype: np.dtype) -> None:
        self._strides = np.frombuffer(b"".join(encoded.to_pylist()), dtype).reshape(
            -1, STRIDE_WORDS
        )
        counts = (
            pc.binary_length(encoded).to_numpy() // (STRIDE_WORDS * dtype.itemsize) - 1
        )
        self.owners = np.repeat(np.arange(len(encoded)), counts)
        self.offsets = places(counts) * STRIDE_WORDS
        self._firsts = np.arange(len(self.owners)) + self.owners

    def renumbered(self, term_id_map: np.ndarray) -> "Passages":
        """Return a copy with each term ID t remapped to `term_id_map[t]`."""
        passages = copy.copy(self)
        passages._strides = term_id_map.take(self._strides)
        return passages

    def _cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage index, term ID and count of each non-zero entry."""
        passage_terms = np.hstack(
            [self._strides[self._firsts], self._strides[self._firsts + 1]]
        )
        terms = np.sort(passage_terms.astype(np.int32), axis=1)
        starts = np.flatnonzero(np.diff(terms, axis=1, prepend=np.int32(-1)) != 0)
        return (
            starts // PASSAGE_WORDS,
            terms.ravel()[starts],
            np.diff(starts, append=terms.size),
        )

    def frequencies(self, vocab_size: int) -> np.ndarray:
        """Count the passages containing each term. Index `OOV_TERM_ID` holds the passage total."""
        counts = np.bincount(self._cells()[1], minlength=vocab_size)
        counts[OOV_TERM_ID] = len(self.owners)
        return counts

    def lengths(self, idf: np.ndarray) -> np.ndarray:
        """Return each passage's TF-IDF L2 norm, replacing 0 with 1 to avoid division by zero."""
        passage_ids, terms, counts = self._cells()
        norms = np.sqrt(np.bincount(passage_ids, (counts * idf[terms]) ** 2))
        return np.where(norms > 0, norms, 1).astype(np.float32)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the count matrix by `matrix`, which has one row per term."""
        stride_sums = np.empty((len(self._strides), matrix.shape[1]), matrix.dtype)
        for chunk in slice_by_rows(len(stride_sums), _STRIDE_BATCH_SIZE):
            matrix.take(self._strides[chunk].T, axis=0).sum(
                axis=0, out=stride_sums[chunk]
            )
        return (stride_sums[:-1] + stride_sums[1:])[self._firsts]

    def add_transposed_times(self, acc: np.ndarray, matrix: np.ndarray) -> None:
        """Add the transposed count matrix times `matrix` (one row per passage) to `acc`."""
        by_stride = np.zeros((len(self._strides) + 1, matrix.shape[1]), matrix.dtype)
        by_stride[self._firsts + 1] = matrix
        by_stride = by_stride[:-1] + by_stride[1:]
        words = self._strides.ravel()
        order = np.argsort(words, kind="stable")[
            np.count_nonzero(words == OOV_TERM_ID) :
        ]
        terms = words[order]
        strides = order // STRIDE_WORDS
        for run in runs(terms):
            acc[terms[run.start]] += by_stride.take(strides[run], axis=0).sum(axis=0)


def slice_term_batches(batches: Batches) -> Batches:
    """Slice batches by the byte size of `terms`, keeping slices large enough for terms to recur."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["terms"], _SLICE_BYTES)
    )


class LatentSpace(NamedTuple):
    """IDF weights and the passages' top right singular vectors and values for a subset of terms.

    `numbers` maps each vocabulary term ID to its row in `idf` and `vectors`, or to `OOV_TERM_ID`.
    """

    numbers: np.ndarray
    idf: np.ndarray
    vectors: np.ndarray
    singular_values: np.ndarray

    def project(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return latent coordinates of the normalised TF-IDF vectors, and their original norms."""
        passages = passages.renumbered(self.numbers)
        norms = passages.lengths(self.idf)
        return passages.times(self.idf[:, None] * self.vectors) / norms[:, None], norms


class _Sketch:
    """Randomised SVD sketch: a random orthonormal basis over the terms of one query block."""

    def __init__(self, queries: Passages, corpus_freqs: np.ndarray, width: int) -> None:
        query_freqs = queries.frequencies(len(corpus_freqs))
        terms = np.flatnonzero(query_freqs)
        self._numbers = np.zeros(len(corpus_freqs), np.min_scalar_type(len(terms)))
        self._numbers[terms] = np.arange(len(terms))
        frequencies = (corpus_freqs + query_freqs)[terms]
        self._idf = np.log((frequencies[OOV_TERM_ID] + 1) / frequencies).astype(
            np.float32
        )
        self._idf[OOV_TERM_ID] = 0
        self._span(
            np.random.default_rng(0).normal(size=(len(terms), min(len(terms), width)))
        )

    def _span(self, columns: np.ndarray) -> None:
        self.basis = np.linalg.qr(columns).Q.astype(np.float32)

    def add_product(
        self, product: np.ndarray, passages: Passages, weight: float
    ) -> None:
        """Add `weight * A.T @ A @ basis` to `product`, deferring the final IDF scaling.

        The rows of A are the passages' normalised TF-IDF vectors.
        """
        passages = passages.renumbered(self._numbers)
        projections = passages.times(self._idf[:, None] * self.basis)
        projections *= weight / passages.lengths(self._idf)[:, None] ** 2
        passages.add_transposed_times(product, projections)

    def sharpen(self, product: np.ndarray) -> None:
        """Run one power iteration, orthonormalising the accumulated product into the next basis."""
        self._span(self._idf[:, None] * product)

    def space(self, product: np.ndarray, rank: int) -> LatentSpace:
        """Build the latent space from the accumulated product using the Nystroem approximation."""
        product = self._idf[:, None] * product
        eigenvalues, eigenvectors = np.linalg.eigh(self.basis.T @ product)
        is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
        factor = product @ (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        )
        vectors, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
        top_components = vectors[:, :rank].astype(np.float32), singular_values[:rank]
        return LatentSpace(self._numbers, self._idf, *top_components)


def _compute_corpus_products(
    corpus: DataFrame, dtype: np.dtype, sketches: Sequence[_Sketch], weight: float
) -> list[np.ndarray]:
    """Compute each sketch's product with all corpus passages in a single scan."""
    ends = np.cumsum([sketch.basis.size for sketch in sketches])

    def split_by_sketch(acc: np.ndarray) -> list[np.ndarray]:
        return [
            part.reshape(s.basis.shape)
            for s, part in zip(sketches, np.split(acc, ends))
        ]

    def add_products(acc: np.ndarray, batches: Batches) -> None:
        for batch in slice_term_batches(batches):
            passages = Passages(batch["terms"], dtype)
            for sketch, product in zip(sketches, split_by_sketch(acc)):
                sketch.add_product(product, passages, weight)

    return split_by_sketch(sum_partitions(corpus, add_products, (ends[-1],)))


def fit_spaces(
    corpus: DataFrame,
    query_blocks: Sequence[Passages],
    vocabulary: Vocabulary,
    rank: int,
    oversampling: int = 8,
    power_iterations: int = 0,
    query_weight: float = 10.0,
) -> list[LatentSpace]:
    """Fit one randomised SVD per query block, over its passages and all corpus passages.

    `corpus` must have an encoded `terms` column. Each space is restricted to the terms in its
    block's queries. Together, those queries weigh `query_weight` times as much as the corpus;
    otherwise no component would capture them. Each task multiplies a random basis by its passage
    matrix and then by the transpose, and returns only the sums. One such pass is enough to estimate
    the singular vectors (Tropp et al., NIPS 2017), and each power iteration refines them at the
    cost of another. All blocks share the same passes.
    """
    corpus, vocab_size, dtype = (
        corpus.select("terms"),
        vocabulary.size,
        vocabulary.dtype,
    )

    def add_frequencies(acc: np.ndarray, batches: Batches) -> None:
        for batch in slice_term_batches(batches):
            acc += Passages(batch["terms"], dtype).frequencies(vocab_size)

    corpus_freqs = sum_partitions(corpus, add_frequencies, (vocab_size,))
    sketches = [
        _Sketch(queries, corpus_freqs, rank + oversampling) for queries in query_blocks
    ]

    def compute_products() -> list[np.ndarray]:
        products = _compute_corpus_products(
            corpus, dtype, sketches, 1 / max(int(corpus_freqs[OOV_TERM_ID]), 1)
        )
        for sketch, product, queries in zip(sketches, products, query_blocks):
            sketch.add_product(product, queries, query_weight / len(queries.owners))
        return products

    for _ in range(power_iterations):
        for sketch, product in zip(sketches, compute_products()):
            sketch.sharpen(product)
    return [
        sketch.space(product, rank)
        for sketch, product in zip(sketches, compute_products())
    ]
