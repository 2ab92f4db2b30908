"""Snapshot catalog operations: order and tag each month's downloads and check their completeness.

Windows are partitioned by branch and month, so each holds about one catalog row per day.
"""

import itertools
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tripledger.schemas import MONTH_KEY


def collect_months(rows: DataFrame, month_col: str = "file_month") -> list[date]:
    """Collect the small set of distinct months in `rows`, for partition pruning."""
    return [value for (value,) in rows.select(month_col).distinct().collect()]


def id_range_filter(catalog: DataFrame, key: str = "snapshot_id") -> Column:
    """Build a predicate on the catalog's id range so a scan can skip the rest of the history."""
    if not isinstance(catalog.schema[key].dataType, IntegralType):
        return F.lit(True)
    return F.col(key).between(*catalog.agg(F.min(key), F.max(key)).collect()[0])


def split_catalog(
    catalog: DataFrame,
    num_chunks: int,
    key: str = "snapshot_id",
    volume_df: DataFrame | None = None,
) -> list[DataFrame]:
    """Split the catalog into at most `num_chunks` contiguous id ranges, in order.

    Ranges are roughly balanced by row count in `volume_df`, which defaults to the catalog itself.
    """
    if num_chunks == 1:
        return [catalog]
    quantiles = F.percentile_approx(
        key, [i / num_chunks for i in range(1, num_chunks + 1)]
    )
    # Cast to string so timestamps round-trip through Python without time zone conversion.
    upper_bounds = F.array_distinct(quantiles).cast("array<string>")
    bound_strings = (catalog if volume_df is None else volume_df).agg(
        upper_bounds
    ).first()[0] or []
    split_points = [
        F.lit(bound).cast(catalog.schema[key].dataType) for bound in bound_strings[:-1]
    ]
    is_above = [
        F.lit(True),
        *(F.col(key) > point for point in split_points),
        F.lit(False),
    ]
    return [
        catalog.filter(above_lower & ~above_upper)
        for above_lower, above_upper in itertools.pairwise(is_above)
    ]


def get_latest_snapshots(catalog: DataFrame) -> DataFrame:
    """Return the latest snapshot for each branch and month."""
    rank = F.row_number().over(
        Window.partitionBy(*MONTH_KEY).orderBy(F.desc("snapshot_id"))
    )
    return catalog.withColumn("_age", rank).filter("_age = 1").drop("_age")


def with_adjacent_snapshot_ids(catalog: DataFrame) -> DataFrame:
    """Add `previous_snapshot_id` and `next_snapshot_id` within each branch and month."""
    month_window = Window.partitionBy(*MONTH_KEY).orderBy("snapshot_id")
    return catalog.withColumns(
        {
            "previous_snapshot_id": F.lag("snapshot_id").over(month_window),
            "next_snapshot_id": F.lead("snapshot_id").over(month_window),
        }
    )


def with_row_counts(
    catalog: DataFrame, rows: DataFrame, count_col: str = "row_count"
) -> DataFrame:
    """Add each snapshot's row count, using zero for snapshots absent from `rows`."""
    counts = rows.groupBy("snapshot_id").agg(F.count("*").alias(count_col))
    return catalog.join(counts, "snapshot_id", "left").fillna(0, [count_col])


def with_rotation_tags(catalog: DataFrame) -> DataFrame:
    """Add a `tag` of current, archived or superseded within each branch and month.

    The latest download is current. Among the rest, the latest for each file name is archived.
    """
    is_current = F.col("snapshot_id") == F.max("snapshot_id").over(
        Window.partitionBy(*MONTH_KEY)
    )
    replaced_id = F.when(~F.col("_is_current"), F.col("snapshot_id"))
    archived_id = F.max(replaced_id).over(Window.partitionBy(*MONTH_KEY, "file_name"))
    tag = (
        F.when(F.col("_is_current"), "current")
        .when(F.col("snapshot_id") == archived_id, "archived")
        .otherwise("superseded")
    )
    return (
        catalog.withColumn("_is_current", is_current)
        .withColumn("tag", tag)
        .drop("_is_current")
    )


def find_volume_drops(
    catalog: DataFrame, rows: DataFrame, min_percent: int = 80
) -> DataFrame:
    """Find snapshots whose row count is below `min_percent` of their month's previous peak."""
    month_window = Window.partitionBy(*MONTH_KEY).orderBy("snapshot_id")
    preceding_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_peak = F.col("peak_rows").isNull() | (
        F.col("row_count") > F.col("peak_rows")
    )
    peak_snapshot_id = F.max(F.when(is_new_peak, F.col("snapshot_id"))).over(
        preceding_window
    )
    return (
        with_row_counts(catalog, rows)
        .withColumn("peak_rows", F.max("row_count").over(preceding_window))
        .withColumn("peak_snapshot_id", peak_snapshot_id)
        .filter(F.col("row_count") * 100 < F.col("peak_rows") * min_percent)
        .select("snapshot_id", *MONTH_KEY, "row_count", "peak_rows", "peak_snapshot_id")
    )
