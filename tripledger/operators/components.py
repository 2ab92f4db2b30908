"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.operators.skew import salted_join
from tripledger.sources.folders import materialize


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialize(edges.filter("a != b").select(*endpoints).distinct())


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's `leader` from itself and its neighbours, by lowest seeded hash."""
    return materialize(
        edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        .select("node", F.explode(F.array("a", "b")).alias("candidate"))
        .groupBy("node")
        .agg(
            F.min_by("candidate", F.xxhash64(F.lit(seed), "candidate")).alias("leader"),
            F.count_if(F.col("candidate") != F.col("node")).alias("degree"),
        )
    )


def _relabel(rows: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node id in `column` with its leader, if it has one."""
    lookup = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_leader")
    )
    key_counts = (
        rows.groupBy(column)
        .agg(F.count("*").alias("_uses"))
        .join(lookup, column, "left")
    )
    joined = salted_join(rows, materialize(key_counts), [column], "_uses", rows.columns)
    return joined.withColumn(column, F.coalesce("_leader", column)).drop(
        "_leader", "_uses"
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    for endpoint in ("a", "b"):
        endpoint_leaders = leaders.withColumnRenamed("node", endpoint)
        edges = salted_join(edges, endpoint_leaders, [endpoint], "degree", ["a", "b"])
        edges = edges.withColumnRenamed("leader", f"leader_of_{endpoint}").drop(
            "degree"
        )
    return edges.selectExpr("leader_of_a AS a", "leader_of_b AS b")


def label_components(rows: DataFrame, column: str, edges: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with their connected component ids, given edges (a, b).

    Each iteration merges every node into its leader. This is expected to shrink any graph by a
    constant fraction, so even a long chain takes only O(log n) iterations.
    """
    leader_mappings: list[DataFrame] = []
    while not (edges := _normalize_edges(edges)).isEmpty():
        leaders = _select_leaders(edges, seed=len(leader_mappings))
        leader_mappings.append(leaders)
        edges = _contract_edges(edges, leaders)
    if not leader_mappings:
        return rows
    # Later mappings are smaller, so resolve in reverse order, joining each table only once.
    resolved = leader_mappings.pop()
    while leader_mappings:
        resolved = _relabel(leader_mappings.pop(), "leader", resolved)
    return _relabel(rows, column, resolved)
