"""Tests for shard assignment using longest-processing-time (LPT) scheduling."""

import random
import zlib

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    create_edge_case_documents,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows_equal
from tripledger.llm.sharding import (
    ShardHeap,
    assign_shards,
    shard_documents,
    with_shards,
)

ITEMS_SCHEMA = "doc_id long, size long, group string"


def collect_and_check_slots(sharded_df):
    """Return the result as a pandas DataFrame, asserting that each shard's slots are 0..n-1."""
    rows = sharded_df.toPandas()
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    return rows


def test_assigns_each_item_to_least_loaded_shard():
    assert ShardHeap([0, 0, 0]).place([7, 5, 4, 3, 3, 2]) == [0, 1, 2, 2, 1, 0]
    assert ShardHeap([0, 9, 0], first=2).place([1, 1, 1]) == [2, 0, 2]


def test_assigns_largest_groups_first(spark):
    sizes_by_group = {
        "a": [3],
        "b": [2, 2, 3],
        "c": [4, None],
        None: [4, 1],
        "e": [3],
        "f": [2, -9],
    }
    items = [
        (n, size, group)
        for group, sizes in sizes_by_group.items()
        for n, size in enumerate(sizes)
    ]
    rows = collect_and_check_slots(
        assign_shards(table(spark, ITEMS_SCHEMA, items), shards=3)
    )
    assert sorted(rows["size"].clip(lower=0).groupby(rows.shard).sum()) == [7, 8, 9]
    assert rows.groupby("group").shard.nunique().tolist() == [1] * 6


@pytest.mark.parametrize("hot_size", [30, 5_000])
def test_parallel_assignment_balances_shards_with_skewed_group(spark, hot_size):
    rng = random.Random(1)
    items = [(n, hot_size, "hot") for n in range(3_000)]
    items += [
        (n * 10**12, int(rng.lognormvariate(5, 1.5)) + 1, str(n))
        for n in range(1, 6_000)
    ]
    rows = collect_and_check_slots(
        assign_shards(table(spark, ITEMS_SCHEMA, items), shards=8)
    )

    (hot_shard,) = set(rows.shard[rows.doc_id < 3_000])
    loads = rows.groupby("shard")["size"].sum()
    if 3_000 * hot_size > loads.mean():
        assert loads.pop(hot_shard) == 3_000 * hot_size
    assert len(rows) == len(items) and loads.max() - loads.min() < 0.001 * loads.mean()


def test_edge_case_rows_get_size_checksum_and_shard(spark):
    sharded_df = shard_documents(create_edge_case_documents(spark))
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    ]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded]
    assert_rows_equal(sharded_df.select("doc_id", "size", "text_crc32"), expected)
    shards = dict(
        collect_and_check_slots(sharded_df)[["doc_id", "shard"]].itertuples(index=False)
    )
    assert shards[0] == shards[1] and shards[4] == shards[-(2**62)]
    assert len(set(shards.values())) == 7


def test_preserves_rows_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "a", "en"),
        (1, "a", "en"),
        (1, "a", "de"),
        (1, "b", "en"),
        (1, None, None),
    ]
    rows += [(1, "", None), (None, "a", "en"), (None, "c", "en"), (None, None, None)]
    documents_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    sharded_df = with_shards(
        documents_df.selectExpr("*", "map(1, 2) AS key", "0 AS row"), shards=2
    )
    assert_rows_equal(sharded_df.select("doc_id", "text", "lang"), rows)
    assert (
        collect_and_check_slots(sharded_df).groupby("text").shard.nunique().max() == 1
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert shard_documents(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        shard_documents(create_documents_df(spark, []), shards=0)
