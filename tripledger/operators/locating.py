"""Join catalog columns to a snapshot history without shuffling the history.

Daily snapshots are highly repetitive, so their shuffle size is many times their size on disk. The
catalog is broadcast instead, in chunks of bounded size, with one scan of the history per chunk.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.operators.skew import skew_join
from tripledger.schemas import MONTH_KEY
from tripledger.sources.folders import materialize

# Approximate number of narrow rows per broadcast chunk.
BROADCAST_ROWS = 1_000_000
# Fall back to a single shuffle if chunking would need more scans than this.
MAX_SCANS = 16


def plan_broadcast_chunks(
    spark: SparkSession, row_count: int, dealt_by: Column
) -> list[Column]:
    """Return filters that split `row_count` rows into broadcast chunks by the integer `dealt_by`.

    Return an empty list if more than `MAX_SCANS` chunks are needed or broadcast joins are disabled.
    """
    num_chunks = max(1, math.ceil(row_count / BROADCAST_ROWS))
    if num_chunks > MAX_SCANS or spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-"):
        return []
    return (
        [F.pmod(dealt_by, num_chunks) == n for n in range(num_chunks)]
        if num_chunks > 1
        else [F.lit(True)]
    )


def join_catalog_in_chunks(
    rows: DataFrame, catalog: DataFrame
) -> list[tuple[Column, DataFrame]]:
    """Join rows to the catalog in chunks partitioned by branch and month.

    Return (branch and month filter, joined rows) pairs, which should be computed sequentially.
    """
    chunk_filters = plan_broadcast_chunks(
        rows.sparkSession, catalog.count(), F.hash(*_month_key_as_strings())
    )
    if not chunk_filters:
        return [(F.lit(True), skew_join(rows, catalog, ["snapshot_id"]))]
    return [
        (in_chunk, rows.join(F.broadcast(catalog.filter(in_chunk)), "snapshot_id"))
        for in_chunk in chunk_filters
    ]


def _month_key_as_strings() -> list[Column]:
    """Cast the month key to strings so it hashes to the same chunk regardless of integer type."""
    return [F.col(column).cast("string") for column in MONTH_KEY]


def union_sequentially(chunks: Sequence[DataFrame], keep: bool = False) -> DataFrame:
    """Union the chunks, materializing them one at a time to limit broadcast memory use.

    A single chunk stays lazy unless `keep` is set to materialize it for reuse.
    """
    if len(chunks) == 1 and not keep:
        return chunks[0]
    return reduce(DataFrame.union, map(materialize, chunks))
