"""Connected components of a graph of integer ids, using partition-wise graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.batches import Batches, map_batches
from tripledger.llm.words import mix64
from tripledger.operators.skew import salted_join
from tripledger.sources.folders import materialize

MAX_EDGES_PER_TASK = 500_000


def find_local_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to num_nodes - 1 with their component's smallest node, given edges (a, b)."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots


def _assign_leaders(partitioned_edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a `leader`: the lowest-hash node reachable within any one partition."""

    def assign_local_leaders(batches: Batches) -> Iterator[dict]:
        if endpoints := [
            np.stack([batch["a"], batch["b"]], axis=1) for batch in batches
        ]:
            ids = np.concatenate(endpoints).ravel()
            hashes = mix64(mix64(ids.view(np.uint64)) + np.uint64(seed)).view(np.int64)
            priorities, first_indices, local_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            roots = find_local_components(
                len(priorities), local_ids[::2], local_ids[1::2]
            )
            nodes = ids[first_indices]
            degrees = np.bincount(local_ids)
            yield {
                "node": nodes,
                "leader": nodes[roots],
                "turn": priorities[roots],
                "degree": degrees,
            }

    local_leaders = map_batches(
        partitioned_edges,
        assign_local_leaders,
        "node long, leader long, turn long, degree long",
    )
    return materialize(
        local_leaders.groupBy("node").agg(
            F.min_by("leader", "turn").alias("leader"), F.sum("degree").alias("degree")
        )
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        endpoint_leaders = leaders.withColumnRenamed("node", endpoint)
        edges = salted_join(edges, endpoint_leaders, [endpoint], "degree", ["a", "b"])
        edges = edges.withColumn(endpoint, F.col("leader")).select("a", "b")
    ordered_endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialize(edges.filter("a != b").select(*ordered_endpoints).distinct())


def _propagate_leader_targets(
    members: DataFrame, leader_targets: DataFrame
) -> DataFrame:
    """Reassign members to their leader's `target`, if any. The `followers` count drives salting."""
    joined = salted_join(
        members, materialize(leader_targets), ["leader"], "followers", ["node"]
    )
    return joined.select("node", F.coalesce("target", "leader").alias("leader"))


def find_connected_components(
    edges: DataFrame, links_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the edges (a, b) with its component's smallest node, as `component_id`.

    Each pass splits the edges into fixed-size partitions, so even a node with a third of all edges
    causes no skew. Nodes connected within a partition are merged, shrinking the graph by at least
    a constant factor. Every pass is materialized, so losing an executor only reruns its own tasks.
    """
    edges, leaders_by_pass = materialize(edges), []
    while (num_partitions := math.ceil(edges.count() / links_per_task)) > 1:
        leaders_by_pass.append(
            _assign_leaders(
                edges.repartitionByRange(num_partitions, "a", "b"),
                seed=len(leaders_by_pass),
            )
        )
        edges = _contract_edges(edges, leaders_by_pass[-1])
    resolved = _assign_leaders(edges.coalesce(1), seed=len(leaders_by_pass))
    member_count = F.count("*").alias("followers")
    for leaders in reversed(leaders_by_pass):
        targets = resolved.select(
            F.col("node").alias("leader"), F.col("leader").alias("target")
        )
        leader_targets = (
            leaders.groupBy("leader").agg(member_count).join(targets, "leader", "left")
        )
        resolved = materialize(_propagate_leader_targets(leaders, leader_targets))
    min_nodes = resolved.groupBy("leader").agg(
        member_count, F.min("node").alias("target")
    )
    return _propagate_leader_targets(resolved, min_nodes).withColumnRenamed(
        "leader", "component_id"
    )
