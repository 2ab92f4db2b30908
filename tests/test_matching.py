"""Tests comparing similarity joins and connected components with brute-force references."""

import itertools
import random

import duckdb
import pytest

from tests.support.tables import assert_rows_equal, create_df
from tripledger.operators.components import label_components
from tripledger.operators.spelling import fuzzy_join, build_single_edit_edges

# All strings of length 1 to 6 over a two-letter alphabet. The many repeats exercise edge cases.
TEXTS = [
    "".join(chars)
    for length in range(1, 7)
    for chars in itertools.product("ab", repeat=length)
]


def find_reference_pairs(texts, max_distance):
    sql = """SELECT a, b, levenshtein(a, b) AS distance
             FROM unnest($texts) AS x(a), unnest($texts) AS y(b) WHERE distance <= $most"""
    return duckdb.execute(sql, {"texts": texts, "most": max_distance}).fetchall()


def compute_reference_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_fuzzy_join_matches_brute_force(spark, max_distance):
    texts_df = create_df(
        spark, "text string", ({"text": text} for text in ["", *TEXTS])
    )
    matches_df = fuzzy_join(texts_df, texts_df.toDF("target"), max_distance).distinct()
    assert_rows_equal(
        matches_df.select("text", "target", "distance"),
        find_reference_pairs(TEXTS, max_distance),
    )


def test_single_edit_edges_yield_same_components_as_brute_force(spark):
    long_text = "abc" * 700
    texts = [
        *random.Random(3).sample(TEXTS, 25),
        "xy",
        "yx",
        long_text,
        long_text[:-2] + "c",
    ]
    records = ({"node": node, "text": text} for node, text in enumerate(texts))
    nodes_df = create_df(spark, "node bigint, text string", records)
    edges = [
        (texts[a], texts[b]) for a, b in build_single_edit_edges(nodes_df).collect()
    ]
    assert compute_reference_components(texts, edges) == compute_reference_components(
        texts, (pair[:2] for pair in find_reference_pairs(texts, 1))
    )


def test_label_components_handles_long_chain_star_and_isolated_nodes(spark):
    nodes = range(-5, 330)
    edges = [
        *itertools.pairwise(range(200)),
        *((200, n) for n in range(200, 320)),
        (1, 0),
    ]
    nodes_df = create_df(
        spark, "node bigint, label bigint", ({"node": n, "label": n} for n in nodes)
    )
    edges_df = create_df(
        spark, "a bigint, b bigint", ({"a": a, "b": b} for a, b in edges)
    )
    labelled_nodes = (
        label_components(nodes_df, "label", edges_df).select("node", "label").collect()
    )

    nodes_by_label = {}
    for node, label in labelled_nodes:
        nodes_by_label.setdefault(label, set()).add(node)
    assert len(labelled_nodes) == len(nodes)
    assert set(map(frozenset, nodes_by_label.values())) == compute_reference_components(
        nodes, edges
    )
