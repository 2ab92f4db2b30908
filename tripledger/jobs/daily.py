"""Scheduled daily jobs. The run date is always passed in, never read from the system clock."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.periods import is_current_month
from tripledger.jobs.extract import ExtractRun
from tripledger.jobs.ledger import StoredLedger
from tripledger.jobs.manifest_reports import ENTRY_ID, ManifestReportJob
from tripledger.jobs.mirror import Mirror
from tripledger.jobs.steps import together
from tripledger.operators.catalog import collect_months
from tripledger.operators.rules import Rules
from tripledger.schemas import BOOKING_KEY
from tripledger.sources.folders import make_folder
from tripledger.sources.ledger_csv import (
    export_ledgers,
    parse_ledgers,
    read_ledger_files,
)


def run_download(run: ExtractRun, portal_bookings: DataFrame) -> DataFrame:
    """Run only the extract step: land workbooks and manifests, then refresh the mirror.

    Returns the run's tasks; `mirrored` flags those whose rows are now in their branch's mirror.
    """
    run.land(portal_bookings)
    mirror = Mirror(run.spark, run.folder)
    if not mirror.try_refresh(lambda: run.handover(mirror_only=True)):
        return run.tasks().withColumn("mirrored", F.lit(False))
    is_mirror_source = F.col("source_id").eqNullSafe(run.run_id)
    tasks = run.tasks().join(mirror.groups(), "branch_id", "left")
    return tasks.withColumn(
        "mirrored", is_mirror_source & is_current_month("from_date", "run_at")
    )


def _filter_to_run_months(ledger: DataFrame, run: ExtractRun) -> DataFrame:
    return ledger.filter(F.col("file_month").isin(run.months))


def run_reporting(
    run: ExtractRun, ledger: DataFrame, rules: Rules, route_settings: DataFrame
) -> DataFrame:
    """Run only the reporting step on the run's landed files, and return the report rows.

    A branch with a failed task has no manifest, so it is skipped until the next run.
    """
    job = ManifestReportJob(run.spark, run.folder, rules, route_settings)
    job.import_numbers(_filter_to_run_months(ledger, run))
    return job.reported(job.process_handover(run.handover()))


def run_daily(
    run: ExtractRun,
    portal_bookings: DataFrame,
    ledger: DataFrame,
    rules: Rules,
    route_settings: DataFrame,
) -> DataFrame:
    """Run extract and reporting, reading the landed files only once. Returns the report rows."""
    job = ManifestReportJob(run.spark, run.folder, rules, route_settings)
    ledger_keys = _filter_to_run_months(ledger, run)
    together(
        run.spark,
        lambda: run.land(portal_bookings),
        lambda: job.import_numbers(ledger_keys),
    )
    handover = run.handover()
    mirror = Mirror(run.spark, run.folder)
    catalog = job.process_handover(
        handover, lambda: mirror.try_refresh(lambda: handover)
    )
    return job.reported(catalog)


def export_stored_ledger(
    spark: SparkSession, output_dir: str, months: list[date] | None = None
) -> None:
    """Export the daily job's ledger to `ledger_csv` for the given months (all by default)."""
    ledger = StoredLedger(spark, output_dir, ENTRY_ID)
    ledger_keys = ledger.read() if months is None else ledger.read_months(months)
    make_folder(spark, f"{output_dir}/ledger_csv")
    export_ledgers(ledger_keys, f"{output_dir}/ledger_csv")


def read_exported_numbers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the booking numbers in `ledger_csv` with their `added_on` date (null if imported)."""
    exported = parse_ledgers(read_ledger_files(spark, f"{output_dir}/ledger_csv"))
    # A daily manifest's ID is its run timestamp, formatted as yyyyMMddHHmmss.
    run_date = F.to_date(
        F.left(F.col("added_by.manifest_id").cast("string"), F.lit(8)), "yyyyMMdd"
    )
    stored = (
        StoredLedger(spark, output_dir, ENTRY_ID)
        .read()
        .withColumn("added_on", run_date)
    )
    return exported.join(stored.drop("added_by"), BOOKING_KEY, "left")


def run_backfill(
    output_dir: str,
    run_dates: Iterable[date],
    portal_bookings: DataFrame,
    ledger: DataFrame,
    rules: Rules,
    route_settings: DataFrame,
) -> None:
    """Backfill the given dates sequentially, exporting the ledger as CSV after each run.

    Each run includes only the bookings entered by its run time, plus those with no entry time.
    """
    spark = portal_bookings.sparkSession
    booked_at = F.col("booking_on")
    ManifestReportJob(spark, output_dir, rules, route_settings).import_numbers(ledger)
    export_stored_ledger(spark, output_dir, collect_months(ledger))
    for run in (ExtractRun(spark, output_dir, run_date) for run_date in run_dates):
        run_at = F.lit(run.run_at.isoformat()).cast("timestamp_ntz")
        bookings_as_of_run = portal_bookings.filter(
            booked_at.isNull() | (booked_at <= run_at)
        )
        run_daily(run, bookings_as_of_run, ledger.limit(0), rules, route_settings)
        export_stored_ledger(spark, output_dir, run.months)
