"""Queries that plan and validate download runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripledger.operators import extracts
from tripledger.plans.inputs import Inputs, resolve_output_folder
from tripledger.schemas import RUN_KEY
from tripledger.sources.manifests import read_manifests, write_manifests
from tripledger.sources.stored import write_version


def extract_plan(
    spark: SparkSession,
    tables: str,
    first_day: date = date(2023, 12, 1),
    last_day: date = date(2024, 4, 30),
) -> DataFrame:
    """List the backfill download tasks for each branch and day, with their completion status."""
    return extracts.plan_backfill(
        Inputs(spark, tables).table("extract_log"), first_day, last_day
    )


def period_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Use portal data to reconstruct the bookings each logged run should have downloaded."""
    inputs = Inputs(spark, tables)
    portal = inputs.table("portal_bookings")
    extract_log = inputs.table("extract_log")
    return extracts.get_bookings_as_of_run(portal, extract_log).select(
        *RUN_KEY, "booking_id", "from_date", "to_date", "booking_no", "cab_required_on"
    )


def extract_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Check which download runs are complete and ready for reporting, and list any failed tasks."""
    return extracts.check_run_completeness(Inputs(spark, tables).table("extract_log"))


def manifest_build(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a JSON manifest for each complete download run and return the file entries.

    Each build writes to a new folder because a late-arriving failure can invalidate a manifest.
    """
    manifests = extracts.build_manifests(Inputs(spark, tables).table("extract_log"))
    builds_root = f"{resolve_output_folder(spark, output)}/manifest_builds"
    build_path = write_version(
        spark, builds_root, lambda path: write_manifests(manifests, path)
    )
    return extracts.explode_manifest_files(read_manifests(spark, build_path))


def missed_run_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find date ranges with no complete download and count the month-end closes missed in each."""
    return extracts.find_run_gaps(Inputs(spark, tables).table("extract_log"))
