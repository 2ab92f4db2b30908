"""Detect documents that leak benchmark items, either verbatim or paraphrased.

Corpus and benchmark passages are projected into a shared latent semantic space. If a passage has a
high enough cosine similarity to an item's passage, the window around it becomes a candidate. A
candidate is a leak if its word-level longest common subsequence (LCS) covers most of the item, if
the LCS covers a substantial part and the answer is also present, or if they share a long n-gram.

A paraphrase that replaces an item's rarest words can pass these checks at any cosine similarity,
so every window with enough word overlap to pass them is also a candidate.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripledger.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    apply_text_udf,
    runs,
    slice_by_rows,
    text_or_empty,
)
from tripledger.llm.latent import (
    STRIDE_WORDS,
    LatentSpace,
    Passages,
    Vocabulary,
    encode,
    fit_spaces,
    slice_term_batches,
)
from tripledger.llm.overlap import RareWordSearch, NgramSearch
from tripledger.sources.folders import materialize, temporary_table
from tripledger.sources.stored import empty_table

COPY = "copy"
PARAPHRASE = "paraphrase"
EXCERPT = "excerpt"
_COSINE_BATCH_SIZE = 1 << 18
_EVIDENCE_FIELDS = "cosine double, kind string, lcs_share double, answer_share double"


class DecontaminationConfig(NamedTuple):
    """Search settings, and thresholds for candidate retrieval and leak verification."""

    # An item without an answer is treated as a completion task: the answer is its last quarter.
    answer_column: str | None = None
    # Approximate block size. The benchmark is processed in blocks, so it can be arbitrarily large.
    block_bytes: int = 1 << 16
    # Latent space dimensionality. Increase it along with `block_bytes` to limit false positives.
    rank: int = 96
    # Number of blocks that share the corpus scans. A task holds all their latent spaces in memory.
    blocks_per_scan: int = 16
    # Minimum cosine, as a fraction of what a passage containing the full item passage would score.
    relative_cosine: float = 0.35
    # Minimum fraction of the item's words in the LCS, without and with an answer match.
    copy: float = 0.6
    paraphrase: float = 0.4
    # Minimum fraction of the answer's words that must appear in order.
    answer: float = 0.5
    # Minimum IDF-weighted fraction of the item's words, so that stop words alone cannot match.
    rare_words: float = 0.35
    # Minimum LCS length in words. Shorter items must match in full.
    common_words: int = 10
    # A shared n-gram of this many words is a leak, regardless of the item's length.
    excerpt_words: int = 13
    # Minimum item length. Shorter items are indistinguishable from ordinary text and are skipped.
    item_words: int = 4


def compute_lcs_length(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the LCS length using the bit-parallel algorithm, one DP row per step (Hyyro, 2004)."""
    term_masks: dict[int, int] = {}
    for position, term in enumerate(pattern):
        term_masks[term] = term_masks.get(term, 0) | 1 << position
    row = full_mask = (1 << len(pattern)) - 1
    for term_mask in filter(None, map(term_masks.get, text)):
        matches = row & term_mask
        row = (row + matches | row - matches) & full_mask
    return len(pattern) - row.bit_count()


class _BenchmarkItem(NamedTuple):
    item_id: object
    terms: list[int]
    answer: list[int]


class _LeakVerifier:
    """Verifies whether a benchmark item appears at a candidate position in a document."""

    def __init__(
        self, item: _BenchmarkItem, space: LatentSpace, config: DecontaminationConfig
    ) -> None:
        self.item_id, self.terms, self.answer = item
        idf = space.idf[space.numbers[item.terms]]
        self.rarity = dict(zip(item.terms, idf.tolist()))
        self._limits = config
        margin = STRIDE_WORDS + len(self.terms) // 4
        self.reach = margin, len(self.terms) + len(self.answer) + margin

    def judge(
        self, document: np.ndarray, start: int
    ) -> tuple[str, float, float] | None:
        """Return (kind, lcs_share, answer_share) if the item leaks near word `start`, else None."""
        config, (before, after) = self._limits, self.reach
        window = document[max(0, start - before) : start + after].tolist()
        lcs_length = compute_lcs_length(self.terms, window)
        if lcs_length < min(config.common_words, len(self.terms)):
            return None
        lcs_share = lcs_length / len(self.terms)
        answer_share = compute_lcs_length(self.answer, window) / len(self.answer)
        threshold = config.paraphrase if answer_share >= config.answer else config.copy
        if lcs_share >= threshold and self._has_rare_words(window):
            return (
                COPY if lcs_share >= config.copy else PARAPHRASE,
                lcs_share,
                answer_share,
            )
        if lcs_length >= config.excerpt_words and self._runs(self.terms) & self._runs(
            window
        ):
            return EXCERPT, lcs_share, answer_share
        return None

    def strides_around(self, document: np.ndarray, start: int) -> np.ndarray:
        """Return the window that `judge` checks, with each side rounded up to whole strides."""
        before, after = (
            num_words + -num_words % STRIDE_WORDS for num_words in self.reach
        )
        return document[max(0, start - before) : start + after]

    def _has_rare_words(self, terms: list[int]) -> bool:
        shared_idf = sum(map(self.rarity.get, self.rarity.keys() & terms))
        return shared_idf >= self._limits.rare_words * sum(self.rarity.values())

    def _runs(self, terms: list[int]) -> set[tuple[int, ...]]:
        return set(
            zip(*(terms[offset:] for offset in range(self._limits.excerpt_words)))
        )


def _build_item_blocks(
    rows: pa.Table, config: DecontaminationConfig
) -> tuple[Vocabulary, list[list[_BenchmarkItem]]]:
    """Return the vocabulary of the benchmark rows and their encoded items, grouped by `block`."""
    texts = rows["text"].combine_chunks()
    answers = rows["answer"].combine_chunks()
    vocabulary = Vocabulary(pa.concat_arrays([texts, answers]))
    blocks = defaultdict(list)
    key_columns = rows["block"].to_pylist(), rows["item_id"].to_pylist()
    for block, item_id, terms, answer in zip(
        *key_columns, *map(vocabulary.terms, [texts, answers])
    ):
        if len(terms) >= max(1, config.item_words):
            default_answer = terms[-len(terms) // 4 :]
            blocks[block].append(
                _BenchmarkItem(
                    item_id, terms.tolist(), answer.tolist() or default_answer.tolist()
                )
            )
    return vocabulary, list(blocks.values())


class _Retriever:
    """Retrieves candidate matches for benchmark items by latent similarity and word overlap."""

    def __init__(
        self,
        space: LatentSpace,
        queries: Passages,
        verifiers: list[_LeakVerifier],
        config: DecontaminationConfig,
    ) -> None:
        embeddings, norms = space.project(queries)
        projected_norms = np.maximum(np.linalg.norm(embeddings, axis=1), 1e-6)
        self._space = space
        self._items = queries.owners
        self._offsets = queries.offsets
        self._directions = (embeddings / projected_norms[:, None]).T
        # A passage of norm n containing a full query has a cosine of norms * projected_norms / n.
        self._floors = config.relative_cosine * norms * projected_norms
        terms, idf_weights, window_extents = zip(
            *(
                (verifier.terms, verifier.rarity, verifier.reach)
                for verifier in verifiers
            )
        )
        self._searches = (
            RareWordSearch(idf_weights, window_extents, config.rare_words),
            NgramSearch(terms, config.excerpt_words),
        )

    def candidates(
        self, passages: Passages, texts: list[np.ndarray]
    ) -> Iterator[tuple]:
        """Yield (text index, item index, estimated word offset of the item) for each candidate."""
        embeddings, norms = self._space.project(passages)
        for row_slice in slice_by_rows(
            len(norms), 1 + _COSINE_BATCH_SIZE // len(self._floors)
        ):
            cosines = embeddings[row_slice] @ self._directions
            hits = np.flatnonzero(cosines * norms[row_slice, None] >= self._floors)
            passage_indices, query_indices = np.divmod(hits, len(self._floors))
            starts = (
                passages.offsets[row_slice][passage_indices]
                - self._offsets[query_indices]
            )
            hit_columns = (
                passages.owners[row_slice][passage_indices],
                self._items[query_indices],
                starts,
            )
            yield from zip(*(values.tolist() for values in hit_columns))
        terms = np.concatenate(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        for search in self._searches:
            for item_indices, starts in search.places(terms, text_offsets):
                text_indices = np.searchsorted(text_offsets, starts, "right") - 1
                yield from zip(
                    text_indices.tolist(),
                    item_indices.tolist(),
                    (starts - text_offsets[text_indices]).tolist(),
                )

    def cosines(
        self, window_passages: Passages, item_indices: Sequence[int]
    ) -> Iterator[float]:
        """Yield the maximum cosine similarity between each window's passages and its item's."""
        embeddings, _ = self._space.project(window_passages)
        for row_slice, item_idx in zip(runs(window_passages.owners), item_indices):
            yield float(
                (
                    embeddings[row_slice] @ self._directions[:, self._items == item_idx]
                ).max()
            )


class _Detector(NamedTuple):
    """The state a task needs to search a group of item blocks: their retrievers and verifiers."""

    vocabulary: Vocabulary
    retrievers: list[_Retriever]
    checkers: list[list[_LeakVerifier]]

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        vocabulary: Vocabulary,
        blocks: list[list[_BenchmarkItem]],
        config: DecontaminationConfig,
    ) -> "_Detector":
        """Fit a latent space for each block on a corpus of encoded `terms`."""
        dtype = vocabulary.dtype
        encoded_blocks = (
            encode([np.array(item.terms, dtype) for item in items]) for items in blocks
        )
        queries = [Passages(terms, dtype) for terms in encoded_blocks]
        spaces = fit_spaces(corpus, queries, vocabulary, config.rank)
        verifiers = [
            [_LeakVerifier(item, space, config) for item in items]
            for space, items in zip(spaces, blocks)
        ]
        retrievers = [
            _Retriever(*block_args, config)
            for block_args in zip(spaces, queries, verifiers)
        ]
        return cls(vocabulary, retrievers, verifiers)

    def leaks(self, encoded_texts: pa.Array) -> Iterator[tuple]:
        """Yield the text index, item id and `_EVIDENCE_FIELDS` values of every verified match."""
        passages = Passages(encoded_texts, self.vocabulary.dtype)
        texts = [
            np.frombuffer(terms, self.vocabulary.dtype)
            for terms in encoded_texts.to_pylist()
        ]
        for retriever, verifiers in zip(self.retrievers, self.checkers):
            leaks = [
                (
                    text_idx,
                    item_idx,
                    verifiers[item_idx].strides_around(texts[text_idx], start),
                    evidence,
                )
                for text_idx, item_idx, start in set(
                    retriever.candidates(passages, texts)
                )
                if (evidence := verifiers[item_idx].judge(texts[text_idx], start))
            ]
            if leaks:
                _, item_indices, windows, _ = zip(*leaks)
                cosines = retriever.cosines(
                    Passages(encode(windows), self.vocabulary.dtype), item_indices
                )
                for (text_idx, item_idx, _, evidence), cosine in zip(leaks, cosines):
                    yield text_idx, verifiers[item_idx].item_id, cosine, *evidence

    def search(self, corpus: DataFrame, schema: str) -> DataFrame:
        """Find the leaks in a DataFrame of `doc_id` and encoded `terms`."""
        column_names = StructType.fromDDL(schema).names

        def search_partition(batches: Batches) -> Iterator[dict]:
            for batch in slice_term_batches(batches):
                if leaks := list(self.leaks(batch["terms"])):
                    text_indices, *leak_columns = zip(*leaks)
                    yield dict(
                        zip(
                            column_names,
                            [batch["doc_id"].take(list(text_indices)), *leak_columns],
                        )
                    )

        return map_batches(corpus, search_partition, schema)

    def are_clean(self, texts: pa.Array) -> pa.Array:
        """Return a boolean mask of the texts that leak none of the items."""
        leaking_indices = [
            text_idx
            for text_idx, *_ in self.leaks(encode(self.vocabulary.terms(texts)))
        ]
        return pa.array(~np.isin(np.arange(len(texts)), leaking_indices))


def _encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def encode_texts(doc_ids: np.ndarray, texts: pa.Array) -> dict:
        return {"doc_id": doc_ids, "terms": encode(vocabulary.terms(texts))}

    return map_texts(documents, encode_texts, "doc_id long, terms binary")


def _iter_detectors(
    documents: DataFrame, benchmark: DataFrame, config: DecontaminationConfig
) -> Iterator[tuple[_Detector, DataFrame]]:
    """Yield (detector, encoded corpus) per block group. A corpus is valid for one iteration."""
    answer_column = config.answer_column
    answer = (
        text_or_empty(F.col(answer_column).cast("string"))
        if answer_column
        else F.lit("")
    )
    items = benchmark.select(
        "item_id", text_or_empty().alias("text"), answer.alias("answer")
    )
    total_bytes = items.agg(
        F.sum(F.octet_length("text") + F.octet_length("answer") + 8)
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 0) / config.block_bytes)
    num_scans = math.ceil(num_blocks / config.blocks_per_scan)
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), num_blocks))
    for scan_idx in range(num_scans):
        scan_items = (
            items.filter(F.col("block") % num_scans == scan_idx).distinct().toArrow()
        )
        vocabulary, blocks = _build_item_blocks(scan_items.sort_by("text"), config)
        if blocks:
            with temporary_table(_encode_documents(documents, vocabulary)) as corpus:
                yield _Detector.fit(corpus, vocabulary, blocks, config), corpus


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per document and leaked benchmark item, with the strongest evidence.

    `benchmark` has `item_id` and `text`. The result has `doc_id`, `item_id`, `cosine`, `kind`,
    `lcs_share` and `answer_share`. Every passage is compared; long texts are not truncated.

    Null and empty texts never match, on either side. A document that matches several items equally
    gets a row for each. Duplicate rows are collapsed, and documents with a null id are skipped.
    """
    schema = (
        f"doc_id long, item_id {dict(benchmark.dtypes)['item_id']}, {_EVIDENCE_FIELDS}"
    )
    matches = empty_table(documents.sparkSession, schema)
    for detector, corpus in _iter_detectors(documents, benchmark, config):
        matches = matches.unionByName(materialize(detector.search(corpus, schema)))
    best_evidence = F.max(
        F.struct("lcs_share", "answer_share", "cosine", "kind")
    ).alias("best")
    leaks = matches.groupBy("doc_id", "item_id").agg(best_evidence)
    return leaks.select("doc_id", "item_id", "best.*").select(matches.columns)


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows that `find_leaks` would flag. This is a filter, so no text is shuffled."""
    clean_documents = documents
    for detector, _ in _iter_detectors(documents, benchmark, config):
        clean_documents = clean_documents.filter(
            apply_text_udf(detector.are_clean, "boolean", text_or_empty())
        )
    return clean_documents
