"""Size-balanced sharding using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of rows that must be co-located are assigned, largest first, to the least loaded shard using
a min-heap. A single heap does not scale to billions of groups, so only the largest are assigned on
the driver. The rest are hash-partitioned into buckets ("lanes") that run LPT in parallel, each
initialised with its share of the shard loads from the large groups.
"""

import heapq
import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.batches import Batches, map_batches, runs
from tripledger.operators.skew import salted_join, number_sorted, repartition_by_key
from tripledger.sources.folders import materialize

SHARDS = 16
# Minimum groups per shard in each lane, so there are enough small groups to balance the loads.
GROUPS_PER_SHARD_AND_LANE = 64
# This many of the largest groups per shard and lane are assigned on the driver. Any other group is
# then at most a quarter of a shard's load within a lane, so `MAX_LARGE_GROUPS` caps the lane count.
_LARGE_GROUPS_PER_SHARD_AND_LANE = 4
MAX_LARGE_GROUPS = 1 << 18
# Resolution of the log-scale size histogram used to identify the large groups.
_CLASSES_PER_DOUBLING = 16


class ShardHeap:
    """A min-heap of shards keyed by load. Ties are broken in cyclic order from shard `first`."""

    def __init__(self, loads: Sequence[float], first: int = 0) -> None:
        tiebreakers = ((shard - first) % len(loads) for shard in itertools.count())
        self._heap = sorted(zip(loads, tiebreakers, itertools.count()))

    def place(self, sizes: Iterable[int]) -> list[int]:
        """Assign each size in order to the least loaded shard and return the shard ids."""
        shards = []
        for size in sizes:
            load, tiebreaker, shard = self._heap[0]
            heapq.heapreplace(self._heap, (load + size, tiebreaker, shard))
            shards.append(shard)
        return shards


def _find_cutoff_size_class(histogram: list[tuple[int, int]], capacity: int) -> int:
    """Return the first size class where the cumulative count exceeds `capacity`, or -1 if none."""
    for size_class, count in histogram:
        if (capacity := capacity - count) < 0:
            return size_class
    return -1


def _assign_groups_to_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Assign a `shard` to each group. Expects columns `group`, `load` and `members` (row count)."""
    size_class = F.floor(_CLASSES_PER_DOUBLING * F.log2(F.col("load") + 1))
    histogram = sorted(groups.groupBy(size_class).count().collect(), reverse=True)
    max_lanes = MAX_LARGE_GROUPS // (shards * _LARGE_GROUPS_PER_SHARD_AND_LANE)
    full_lanes = sum(count for _, count in histogram) // (
        shards * GROUPS_PER_SHARD_AND_LANE
    )
    num_lanes = max(1, min(full_lanes, max_lanes))
    max_large_groups = min(
        MAX_LARGE_GROUPS, num_lanes * shards * _LARGE_GROUPS_PER_SHARD_AND_LANE
    )
    is_large = size_class > _find_cutoff_size_class(histogram, max_large_groups)

    sort_keys = [("load", "descending"), ("group", "ascending")]
    large = groups.filter(is_large).toArrow().sort_by(sort_keys)
    large_shards = pa.array(
        ShardHeap([0] * shards).place(large["load"].to_pylist()), pa.int32()
    )
    lane_loads = (np.bincount(large_shards, large["load"], shards) / num_lanes).tolist()

    def assign_partition(batches: Batches) -> Iterator[dict]:
        lane = heap = None
        for batch in batches:
            for rows in (batch[run] for run in runs(batch["lane"].to_numpy())):
                if lane != (lane := rows["lane"][0].as_py()):
                    heap = ShardHeap(lane_loads, first=lane)
                shard_ids = heap.place(rows["load"].to_pylist())
                yield {
                    "group": rows["group"],
                    "members": rows["members"],
                    "shard": shard_ids,
                }

    small = groups.filter(~is_large).withColumn("lane", F.pmod("group", num_lanes))
    ordered = repartition_by_key(small, ["lane"]).sortWithinPartitions(
        "lane", F.desc("load"), "group"
    )
    assigned_small = map_batches(
        ordered, assign_partition, "group long, members long, shard int"
    )
    assigned_large = large.select(["group", "members"]).append_column(
        "shard", large_shards
    )
    return assigned_small.unionByName(
        groups.sparkSession.createDataFrame(assigned_large)
    )


def assign_shards(df: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add `shard` and `slot` to rows that have a `doc_id`, a `size` and a `group` of any type.

    Rows in the same group, including the null group, go to the same shard. `slot` is the zero-based
    row number within a shard, ordered by `doc_id`; duplicate rows get distinct slots. Null or
    negative sizes count as 0. Ties in size are broken by the group's hash, so the result does not
    depend on partitioning. That hash replaces `group` in the output; other columns are preserved.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    payload_cols = df.drop("doc_id", "group", "shard", "slot").columns
    payload = F.struct(*(f"`{column}`" for column in payload_cols)).alias("carried")
    rows = materialize(df.select("doc_id", F.xxhash64("group").alias("group"), payload))
    load = F.sum(F.greatest(F.col("carried.size").cast("long"), F.lit(0))).alias("load")
    groups = materialize(rows.groupBy("group").agg(load, F.count("*").alias("members")))
    assignments = materialize(_assign_groups_to_shards(groups, shards))
    sharded = salted_join(rows, assignments, ["group"], "members", ["doc_id"]).drop(
        "members"
    )
    numbered = number_sorted(sharded, ["shard"], "doc_id", "slot")
    return numbered.select(
        "doc_id", "group", "carried.*", "shard", (F.col("slot") - 1).alias("slot")
    )


def _text_as_binary() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def _items(documents: DataFrame, payload: Column) -> DataFrame:
    size = F.octet_length(_text_as_binary()).cast("long") + 1
    return documents.select(
        "doc_id", _text_as_binary().alias("group"), size.alias("size"), payload
    )


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32`, `shard` and `slot` for every row.

    Identical texts go to the same shard. `size` is the UTF-8 byte length plus one separator byte;
    null text is treated as empty. A text or group larger than the average shard gets a dedicated
    shard. The text itself is never shuffled, and empty input produces an empty result.
    """
    items = _items(documents, F.crc32(_text_as_binary()).alias("text_crc32"))
    return assign_shards(items, shards).drop("group")


def with_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add `shard` and `slot`, assigned as in `shard_documents`, keeping all other columns.

    Existing `shard` and `slot` columns are overwritten. All rows are preserved, including duplicate
    rows and rows with a duplicate or null id.
    """
    documents = documents.drop("shard", "slot")
    metadata = F.struct(*(f"`{column}`" for column in documents.drop("text").columns))
    join_key = F.struct(
        "doc_id", F.xxhash64("text", F.to_json(metadata)).alias("hash")
    ).alias("key")
    assignments = assign_shards(_items(documents, join_key), shards).select(
        "key", "shard", "slot"
    )
    # Each copy of a duplicate row has its own assignment, so the join restores all the copies.
    deduplicated = documents.select(
        join_key, F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return deduplicated.join(assignments.hint("merge"), "key").select(
        "row.*", "shard", "slot"
    )
