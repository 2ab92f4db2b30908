"""Approximate nearest neighbour search by cosine similarity, using a calibrated k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Leaves are packed
into blocks of bounded size, with oversized leaves split across several blocks. Each query traverses
the tree in best-bin-first order, is routed to the blocks containing its leaves, and is compared
only with the vectors in those leaves.

Input DataFrames have `vec_id` and `embedding` columns. Rows are dropped if either is null, or if
the vector is empty, is all zeros or has a null or non-finite component. Shorter vectors are
zero-padded. Duplicate rows count once, and ties are broken by the smaller ID.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.batches import (
    Batches,
    sample_by_hash,
    map_batches,
    places,
    runs,
    slice_by_rows,
)
from tripledger.llm.kmeans_tree import KMeansTree
from tripledger.llm.words import mix64
from tripledger.operators.skew import repartition_by_key
from tripledger.sources.folders import materialize

BLOCK_ROWS = 4_096
_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 4_096
# Rounding error in a matrix product can vary between rows, but stays well below this.
_ROUNDING_TOLERANCE = 1e-12
_ROUTED_SCHEMA = (
    "block long, is_query boolean, vec_id long, vector array<double>, leaves array<int>"
)
_PAIRS_SCHEMA = "query_id long, vec_id long, leaf int, score double"


class Calibration(NamedTuple):
    """The number of leaves visited per query and the resulting recall against brute force."""

    leaf_visits: int
    recall: float


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table, dimensions: int) -> "_Vectors":
        sizes = pc.list_value_length(batch["vector"]).to_numpy()
        values = np.zeros((len(batch), sizes.max(initial=dimensions)))
        values[np.arange(values.shape[1]) < sizes[:, None]] = pc.list_flatten(
            batch["vector"]
        )
        # Power-of-two scaling preserves cosines exactly and avoids over/underflow when squaring.
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt((values * values).sum(axis=1))
        return cls(batch["vec_id"].to_numpy(), values[:, :dimensions], norms)

    def units(self) -> np.ndarray:
        return self.values / self.lengths[:, None]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists(vector, lambda value: value != 0)
    valid_df = vectors.where(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def _sample_vectors(vectors: DataFrame, num_rows: int, dimensions: int) -> _Vectors:
    """Sample the rows with the lowest ID hashes. Only IDs pass through the sampling task."""
    ids_df = sample_by_hash(vectors.select("vec_id"), "vec_id", num_rows)
    sample_df = vectors.join(F.broadcast(ids_df), "vec_id", "left_semi").dropDuplicates(
        ["vec_id"]
    )
    return _Vectors.of(sample_df.toArrow().sort_by("vec_id"), dimensions)


def _rerank_top_k(
    queries: _Vectors,
    candidates: _Vectors,
    leaves: np.ndarray,
    approx_scores: np.ndarray,
    k: int,
) -> dict:
    """Return each query's top k with exact scores. Pairs at -inf in `approx_scores` are skipped."""
    approx_scores[
        (queries.ids[:, None] == candidates.ids) | pd.Index(candidates.ids).duplicated()
    ] = -np.inf
    kth = -min(k, approx_scores.shape[1])
    thresholds = np.maximum(
        np.partition(approx_scores, kth, axis=1)[:, kth] - _ROUNDING_TOLERANCE, -2
    )
    query_idx, candidate_idx = np.nonzero(approx_scores >= thresholds[:, None])
    scores = np.empty(len(query_idx))
    for chunk in slice_by_rows(len(query_idx), _PAIR_BATCH_SIZE):
        scores[chunk] = (
            queries.values[query_idx[chunk]] * candidates.values[candidate_idx[chunk]]
        ).sum(axis=1)
    scores /= queries.lengths[query_idx] * candidates.lengths[candidate_idx]
    top_k = np.lexsort([candidates.ids[candidate_idx], -scores, query_idx])[
        places(np.bincount(query_idx)) < k
    ]
    pairs = {
        "query_id": queries.ids[query_idx[top_k]],
        "vec_id": candidates.ids[candidate_idx[top_k]],
    }
    return pairs | {"leaf": leaves[candidate_idx[top_k]], "score": scores[top_k]}


def _rank_pairs(pairs: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = pairs.withColumn("rank", F.dense_rank().over(score_window))
    return ranked_df.where(F.col("rank") <= k).distinct()


def _search_block(batches: Batches, dimensions: int, k: int) -> Iterator[dict]:
    """Load a block's indexed vectors, which must come first, then score its queries in batches."""
    groups = itertools.groupby(batches, lambda batch: batch["is_query"][0].as_py())
    has_only_queries, vector_batches = next(groups)
    if has_only_queries:
        return
    table = pa.Table.from_batches(vector_batches)
    candidates = _Vectors.of(table, dimensions)
    leaves = pc.list_flatten(table["leaves"]).to_numpy()
    unit_vectors = candidates.units()
    for batch in itertools.chain.from_iterable(
        query_batches for _, query_batches in groups
    ):
        for chunk in (
            batch[span] for span in slice_by_rows(len(batch), _QUERY_BATCH_SIZE)
        ):
            queries = _Vectors.of(chunk, dimensions)
            query_leaves = pc.list_flatten(chunk["leaves"]).to_numpy()
            unit_queries = queries.units()
            query_idx = np.repeat(
                np.arange(len(chunk)), pc.list_value_length(chunk["leaves"])
            )
            approx_scores = np.full((len(chunk), len(table)), -np.inf)
            for leaf in np.unique(query_leaves):
                query_rows = query_idx[query_leaves == leaf]
                leaf_rows = np.flatnonzero(leaves == leaf)
                approx_scores[np.ix_(query_rows, leaf_rows)] = (
                    unit_queries[query_rows] @ unit_vectors[leaf_rows].T
                )
            yield _rerank_top_k(queries, candidates, leaves, approx_scores, k)


class TreeIndex:
    """A k-means tree index that stores every valid vector with its leaf assignment.

    The tree is fitted on a sample of about `sample_values` vector components in total, with at most
    `leaf_size` sampled vectors per leaf. A task holds about `block_rows` vectors in memory, or up
    to twice that.
    """

    def __init__(
        self,
        vectors: DataFrame,
        branching: int = 32,
        leaf_size: int = 32,
        sample_values: int = 1 << 22,
        block_rows: int = BLOCK_ROWS,
    ) -> None:
        valid_df = _filter_valid_vectors(vectors)
        self.dimensions = dimensions = (
            valid_df.agg(F.max(F.size("vector"))).first()[0] or 1
        )
        sample = _sample_vectors(
            valid_df, max(1, sample_values // dimensions), dimensions
        )
        self.tree = tree = KMeansTree.fit(sample.units(), branching, leaf_size)

        def assign_leaves(batches: Batches) -> Iterator[dict]:
            for batch in batches:
                leaves = tree.leaves_of(_Vectors.of(batch, dimensions).units())
                yield {
                    "vec_id": batch["vec_id"],
                    "vector": batch["vector"],
                    "leaf": leaves,
                }

        schema = "vec_id long, vector array<double>, leaf int"
        self.rows = materialize(map_batches(valid_df, assign_leaves, schema))
        leaf_counts = self.rows.groupBy("leaf").count().toArrow()
        sizes = np.bincount(
            leaf_counts["leaf"], leaf_counts["count"], len(tree.children)
        ).astype(np.int64)
        # Pack the leaves contiguously, recording each leaf's first block and block count.
        self._first_blocks = (np.cumsum(sizes) - sizes) // block_rows
        self._block_counts = -(-sizes // block_rows)

    def calibrate(
        self, queries: DataFrame, k: int, target_recall: float, sample_rows: int = 512
    ) -> Calibration:
        """Increase the number of leaf visits until a query sample reaches the target recall.

        Ground truth comes from a brute-force search over all rows. Recall must exceed the target
        by two standard errors, so that unsampled queries can be expected to reach it too.
        """
        dimensions = self.dimensions
        sample = _sample_vectors(
            _filter_valid_vectors(queries), sample_rows, dimensions
        )

        def search_brute_force(batches: Batches) -> Iterator[dict]:
            for chunk in (
                b[span] for b in batches for span in slice_by_rows(len(b), BLOCK_ROWS)
            ):
                candidates = _Vectors.of(chunk, dimensions)
                leaves = chunk["leaf"].to_numpy()
                yield _rerank_top_k(
                    sample, candidates, leaves, sample.units() @ candidates.units().T, k
                )

        ground_truth = _rank_pairs(
            map_batches(self.rows, search_brute_force, _PAIRS_SCHEMA), k
        ).toArrow()
        if not len(ground_truth):
            return Calibration(1, 1.0)
        query_ids = ground_truth["query_id"].to_numpy()
        true_leaves = ground_truth["leaf"].to_numpy()
        required_visits = []
        for query_id, unit_vector in zip(sample.ids, sample.units()):
            leaf_ranks = dict(
                zip(self.tree.best_bin_first(unit_vector), itertools.count(1))
            )
            required_visits += [
                leaf_ranks[leaf] for leaf in true_leaves[query_ids == query_id]
            ]
        visits = 1
        while True:
            recall = float(np.mean(np.array(required_visits) <= visits))
            if recall - 2 * math.sqrt(
                recall * (1 - recall) / len(required_visits)
            ) >= min(target_recall, 1):
                return Calibration(visits, recall)
            visits += 1 + visits // 8

    def _blocks(self) -> DataFrame:
        first_blocks = self._first_blocks
        block_counts = self._block_counts

        def assign_blocks(batches: Batches) -> Iterator[dict]:
            for batch in batches:
                leaves = batch["leaf"].to_numpy()
                ids = batch["vec_id"].to_numpy()
                salts = mix64(ids.view(np.uint64)).view(np.int64) % block_counts[leaves]
                yield {
                    "block": first_blocks[leaves] + salts,
                    "is_query": np.zeros(len(batch), bool),
                    "vec_id": ids,
                    "vector": batch["vector"],
                    "leaves": list(leaves[:, None]),
                }

        return map_batches(self.rows, assign_blocks, _ROUTED_SCHEMA)

    def _visits(self, queries: DataFrame, leaf_visits: int) -> DataFrame:
        """Replicate each query to every block that contains a leaf it visits."""
        tree, dimensions = self.tree, self.dimensions
        blocks_by_leaf = [
            range(start, start + n)
            for start, n in zip(self._first_blocks, self._block_counts)
        ]

        def route_queries(batches: Batches) -> Iterator[dict]:
            for batch in batches:
                for row_idx, unit_vector in enumerate(
                    _Vectors.of(batch, dimensions).units()
                ):
                    leaves_by_block = defaultdict(list)
                    nonempty_leaves = (
                        leaf
                        for leaf in tree.best_bin_first(unit_vector)
                        if blocks_by_leaf[leaf]
                    )
                    for leaf in itertools.islice(nonempty_leaves, leaf_visits):
                        for block in blocks_by_leaf[leaf]:
                            leaves_by_block[block].append(leaf)
                    for blocks in itertools.batched(leaves_by_block, BLOCK_ROWS):
                        replicas = batch.take(np.full(len(blocks), row_idx))
                        yield {
                            "block": blocks,
                            "is_query": np.ones(len(blocks), bool),
                            "vec_id": replicas["vec_id"],
                            "vector": replicas["vector"],
                            "leaves": [leaves_by_block[block] for block in blocks],
                        }

        return map_batches(
            repartition_by_key(_filter_valid_vectors(queries), ["vec_id"]),
            route_queries,
            _ROUTED_SCHEMA,
        )

    def search(self, queries: DataFrame, k: int, leaf_visits: int) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and the exact cosine `score` of each query's top k.

        Only the first `leaf_visits` non-empty leaves are searched. The query's own ID is excluded.
        """
        dimensions = self.dimensions

        def search_blocks(batches: Batches) -> Iterator[dict]:
            chunks = (
                batch[run]
                for batch in batches
                for run in runs(
                    np.asarray(batch["block"]), np.asarray(batch["is_query"])
                )
            )
            for _, block_chunks in itertools.groupby(
                chunks, lambda chunk: chunk["block"][0].as_py()
            ):
                yield from _search_block(block_chunks, dimensions, k)

        routed_df = self._blocks().unionByName(self._visits(queries, leaf_visits))
        sorted_df = repartition_by_key(routed_df, ["block"]).sortWithinPartitions(
            "block", "is_query"
        )
        top_k_df = _rank_pairs(map_batches(sorted_df, search_blocks, _PAIRS_SCHEMA), k)
        return top_k_df.select("query_id", "rank", "vec_id", "score")


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, target_recall: float = 0.95
) -> DataFrame:
    """Build and calibrate an index, then find each query's approximate k nearest neighbours.

    Returns the `TreeIndex.search` columns plus `leaf_visits` and `measured_recall`. The result is
    empty if either input has no valid rows.
    """
    index = TreeIndex(vectors)
    visits, recall = index.calibrate(queries, k, target_recall)
    # Empty leaves are skipped, so k + 1 visits cover k rows besides the query, if that many exist.
    visits = max(visits, k + 1)
    neighbours_df = index.search(queries, k, visits)
    return neighbours_df.withColumns(
        {"leaf_visits": F.lit(visits), "measured_recall": F.lit(recall)}
    )
