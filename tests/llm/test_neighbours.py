"""Tests for k-means tree nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.llm.corpus import table, with_conflicting_columns
from tests.support.tables import assert_rows_equal
from tripledger.llm.kmeans_tree import KMeansTree
from tripledger.llm.neighbours import TreeIndex, find_nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def find_exact_neighbours(vectors, query_ids, k=5):
    """Yield (query_id, rank, vec_id, score) by brute force, using row indices as vector ids."""
    for query_id in query_ids:
        scores = (units(vectors) * units(vectors)[query_id]).sum(axis=1)
        ranked_ids = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
        ]
        yield from (
            (query_id, rank, i, scores[i]) for rank, i in enumerate(ranked_ids[:k], 1)
        )


def generate_clustered_vectors(count, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, 12))
    return centres[rng.integers(40, size=count)] + rng.normal(0, 0.4, (count, 12))


def test_best_bin_first_visits_each_leaf_once_starting_with_nearest():
    vectors = units(generate_clustered_vectors(800))
    tree = KMeansTree.fit(vectors, branching=4, leaf_size=10)
    leaves = tree.leaves_of(vectors)
    assert np.bincount(leaves).max() <= 10
    visit_orders = [list(tree.best_bin_first(vector)) for vector in vectors[:100]]
    assert all(sorted(order) == sorted(set(leaves)) for order in visit_orders)
    assert (
        np.median([order.index(leaf) for order, leaf in zip(visit_orders, leaves)]) == 0
    )


def test_calibration_increases_leaf_visits_to_reach_target_recall(spark):
    embeddings = generate_clustered_vectors(3_000)
    vectors = table(spark, VECTORS_SCHEMA, enumerate(embeddings))
    index = TreeIndex(vectors, branching=8, leaf_size=16)
    queries = vectors.filter("vec_id % 10 = 0")
    low, high = (
        index.calibrate(queries, 5, target, sample_rows=100) for target in (0.5, 0.95)
    )
    assert low.leaf_visits < high.leaf_visits < index.tree.children.count(range(0)) / 4

    actual = set(
        index.search(queries, 5, high.leaf_visits)
        .select("query_id", "vec_id")
        .collect()
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in find_exact_neighbours(
            embeddings, range(0, 3_000, 10)
        )
    }
    assert (
        len(actual) == len(expected) and len(actual & expected) / len(expected) >= 0.9
    )
    assert high.recall == pytest.approx(
        len(actual & expected) / len(expected), abs=0.03
    )


def test_exhaustive_search_is_exact_with_many_duplicate_vectors(spark):
    embeddings = generate_clustered_vectors(600, seed=2)
    embeddings[::3] = embeddings[0]
    vectors = table(spark, VECTORS_SCHEMA, enumerate(embeddings))
    index = TreeIndex(vectors, sample_values=12 * 200, block_rows=32)
    neighbours_df = index.search(vectors.filter("vec_id % 7 = 0"), 5, leaf_visits=10**6)
    assert_rows_equal(
        neighbours_df, find_exact_neighbours(embeddings, range(0, 600, 7))
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [1, -math.inf]]
    valid_rows = [
        (10, [1, 0]),
        (11, [3e200, 4e200]),
        (12, [2e-200]),
        (9, [5, 0]),
        (9, [5, 0]),
    ]
    rows = [*enumerate(invalid_vectors), *valid_rows, (None, [1, 0]), (13, [-1, 0])]
    vectors = with_conflicting_columns(table(spark, VECTORS_SCHEMA, rows))
    neighbours_df = find_nearest_neighbours(vectors, vectors.filter("vec_id < 10"))
    expected = [(9, 1, 10, 1.0), (9, 2, 12, 1.0), (9, 3, 11, 0.6), (9, 4, 13, -1.0)]
    assert_rows_equal(neighbours_df.drop("leaf_visits", "measured_recall"), expected)


@pytest.mark.parametrize("rows", [[], [(1, [1, 2])]])
def test_returns_no_neighbours_without_other_vectors(spark, rows):
    queries = table(spark, VECTORS_SCHEMA, [(1, [1, 2])])
    assert (
        find_nearest_neighbours(table(spark, VECTORS_SCHEMA, rows), queries).collect()
        == []
    )
