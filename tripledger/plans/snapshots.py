"""Snapshot archiving and booking change tracking."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripledger.jobs.archive import SnapshotArchive
from tripledger.jobs.booking_state import BookingState
from tripledger.operators import catalog, history
from tripledger.plans.inputs import Inputs, resolve_output_folder
from tripledger.schemas import MONTH_KEY
from tripledger.sources.stored import save_version


def snapshot_archive(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    rewrite_month: date | None = None,
) -> DataFrame:
    """Clean and archive new snapshots, partitioned by data month, and return the archive."""
    inputs = Inputs(spark, tables)
    archive = SnapshotArchive(spark, resolve_output_folder(spark, output))
    archive.store_new(inputs.catalog, inputs.rows, rewrite_month)
    return archive.read()


def snapshot_rotation(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Tag each snapshot as current, archived or superseded within its branch and month."""
    inputs = Inputs(spark, tables)
    tagged_df = catalog.with_row_counts(
        catalog.with_rotation_tags(inputs.catalog), inputs.rows
    )
    result_df = tagged_df.select(
        "snapshot_id", *MONTH_KEY, "file_name", "tag", "row_count"
    )
    return save_version(
        result_df, f"{resolve_output_folder(spark, output)}/snapshot_tags"
    )


def snapshot_volume_drops(
    spark: SparkSession, tables: str, min_percent: int = 80
) -> DataFrame:
    """Find likely truncated snapshots: row count below `min_percent` of the month's prior peak."""
    inputs = Inputs(spark, tables)
    return catalog.find_volume_drops(inputs.catalog, inputs.rows, min_percent)


def booking_state_upsert(
    spark: SparkSession, tables: str, output: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert the snapshots in batches into a table holding the latest record for each booking."""
    inputs = Inputs(spark, tables)
    state = BookingState(spark, resolve_output_folder(spark, output))
    for batch_df in catalog.split_catalog(inputs.catalog, loads):
        state.load(batch_df, inputs.rows)
    return state.current()


def snapshot_changes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Diff full daily snapshots and write a change feed of added, removed and edited bookings."""
    inputs = Inputs(spark, tables)
    changes_df = history.change_feed(inputs.rows, inputs.catalog)
    return save_version(
        changes_df, f"{resolve_output_folder(spark, output)}/change_feed"
    )


def booking_versions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write SCD Type 2 history of each booking's billing fields, with snapshot validity ranges."""
    inputs = Inputs(spark, tables)
    versions_df = history.versions(inputs.rows, inputs.catalog)
    return save_version(
        versions_df, f"{resolve_output_folder(spark, output)}/booking_versions"
    )


def status_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Count booking status transitions, including cancellations and reinstatements."""
    inputs = Inputs(spark, tables)
    return history.count_status_transitions(inputs.rows, inputs.catalog)


def correction_turnaround(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-client counts and turnaround times for the corrections that reports request."""
    inputs = Inputs(spark, tables)
    return history.compute_correction_delays(inputs.rows, inputs.catalog)
