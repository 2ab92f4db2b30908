"""Joins, row numbering and repartitioning for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.sources.folders import materialize

# Rows are numbered in blocks of 2 ** BLOCK_BITS positions.
BLOCK_BITS = 16
# Number of most frequent keys to salt. Any other key has less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000


def skew_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large table to a lookup with few rows per key, letting hot keys split across tasks.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only if the join shares no shuffle with an upstream or downstream
    aggregate or window. Adding the key hash to the join keys forces dedicated shuffles.
    """
    key_hash = F.hash(*join_keys)
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(lookup.withColumn("_key_hash", key_hash), ["_key_hash", *join_keys], how)
        .drop("_key_hash")
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    count_col: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Left-join rows to a lookup with one row per key, whose `count_col` holds the key's frequency.

    The `MAX_HOT_KEYS` most frequent keys are resolved by a broadcast join. Their rows, and rows
    with a null key, are salted by `salt_cols` for the shuffle, so tasks stay balanced regardless
    of size in bytes. The lookup is read twice.
    """
    value_cols = [column for column in lookup.columns if column not in join_keys]
    hot_keys = lookup.orderBy(F.desc(count_col), *join_keys).limit(MAX_HOT_KEYS)
    hot_lookup = F.broadcast(
        hot_keys.select(*join_keys, F.struct(*value_cols).alias("_hot"))
    )
    shuffle_lookup = lookup.select(
        *join_keys,
        F.hash(*join_keys).alias("_salt"),
        F.struct(*value_cols).alias("_other"),
    )
    needs_lookup = F.least(
        F.lit(True), F.isnull("_hot"), *(F.isnotnull(column) for column in join_keys)
    )
    salt = F.when(needs_lookup, F.hash(*join_keys)).otherwise(F.hash(*salt_cols))
    return (
        rows.join(hot_lookup, list(join_keys), "left")
        .withColumn("_salt", salt)
        .join(shuffle_lookup, [*join_keys, "_salt"], "left")
        .withColumns(
            {column: F.coalesce("_hot", "_other")[column] for column in value_cols}
        )
        .drop("_salt", "_hot", "_other")
    )


def _block_offsets(blocks: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Convert the `count` of each `_block` to its starting `_offset` within the group."""
    running_total = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_block")
    )
    return blocks.withColumn("_offset", running_total - F.col("count")).drop("count")


def number_rows(
    rows: DataFrame, group_cols: Sequence[str], position_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, ordered by the file position in `position_col`.

    A window over the group would sort it in a single task. Instead, each task numbers one block of
    positions, and only block sizes are summed across the group. This requires dense positions; use
    `number_sorted` for sparse IDs. The input is read twice.
    """
    block_key = [*group_cols, "_block"]
    blocked = rows.withColumn("_block", F.shiftright(position_col, BLOCK_BITS))
    block_row_number = F.row_number().over(
        Window.partitionBy(*block_key).orderBy(position_col)
    )
    return (
        blocked.join(
            _block_offsets(blocked.groupBy(*block_key).count(), group_cols), block_key
        )
        .withColumn(output_col, F.col("_offset") + block_row_number)
        .drop("_block", "_offset")
    )


def number_sorted(
    rows: DataFrame, group_cols: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Number rows like `number_rows`, by a column that is unique per group but may be sparse.

    The blocks are range partitions, which Spark balances by sampling the data. Materializing the
    sorted rows keeps them stable across later stages and retries. Materializing the offsets lets
    Spark see whether they are small enough to broadcast before it reshuffles the rows for the join.
    """
    sorted_rows = rows.repartitionByRange(*group_cols, order_col).sortWithinPartitions(
        *group_cols, order_col
    )
    position_cols = {
        "_block": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    blocked = materialize(sorted_rows.withColumns(position_cols))
    blocks = blocked.groupBy(*group_cols, "_block").agg(
        F.count("*").alias("count"), F.min("_place").alias("_first")
    )
    return (
        blocked.join(
            materialize(_block_offsets(blocks, group_cols)), [*group_cols, "_block"]
        )
        .withColumn(
            output_col, F.col("_offset") + F.col("_place") - F.col("_first") + 1
        )
        .drop("_block", "_place", "_first", "_offset")
    )


def repartition_by_key(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition by key across all cores, for work that is expensive relative to its input size.

    The explicit partition count prevents AQE from coalescing the partitions.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *key_cols
    )
