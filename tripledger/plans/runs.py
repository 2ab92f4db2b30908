"""End-to-end pipelines from the portal, raw files or landed snapshots to reports and the ledger."""

from datetime import date, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.jobs.daily import (
    read_exported_numbers,
    run_daily,
    run_backfill,
    run_download,
)
from tripledger.jobs.extract import DEFAULT_RUN_TIME, ExtractRun
from tripledger.jobs.manifest_reports import run_manifest_reports
from tripledger.jobs.replay import replay_close_outs, replay_history
from tripledger.jobs.reporting import ReportJob, run_reports
from tripledger.operators.catalog import (
    split_catalog,
    get_latest_snapshots,
    with_row_counts,
)
from tripledger.operators.routing import REPORT_KEY
from tripledger.plans.inputs import Inputs, resolve_output_folder
from tripledger.schemas import CELLS, RULE_CELLS, MONTH_KEY

# Default date for the daily queries. The 1st of a month also triggers the month-end close.
DEFAULT_RUN_DATE = date(2024, 4, 1)

_REPORT_ROW = [*REPORT_KEY, "row_no", *MONTH_KEY, "report_label"]
_BOOKING_TERMS = ["payment_mode", "booking_by", "status"]


def daily_booking_run(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    run_time: time = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the full daily job: download, mirror, report, queue emails and commit the ledger."""
    inputs = Inputs(spark, tables)
    portal_df = inputs.table("portal_bookings")
    settings_df = inputs.table("route_settings")
    run = ExtractRun(spark, resolve_output_folder(spark, output), run_date, run_time)
    report_df = run_daily(run, portal_df, inputs.ledger, inputs.rules, settings_df)
    booking_cols = [
        "booking_no",
        "corporate",
        "traveller",
        *_BOOKING_TERMS,
        "cost_code",
    ]
    return report_df.select(
        *MONTH_KEY, "route", "row_no", "report_label", *booking_cols
    )


def daily_extract_run(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    run_time: time = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run only the extract: land each branch's workbooks and manifest, and refresh its mirror."""
    output_dir = resolve_output_folder(spark, output)
    portal_df = Inputs(spark, tables).table("portal_bookings")
    return run_download(
        ExtractRun(spark, output_dir, run_date, run_time), portal_df
    ).select(
        "branch_id",
        "task_no",
        "from_date",
        "to_date",
        "fiscal_year",
        "file_name",
        "row_count",
        "mirrored",
        F.when(
            F.col("success"), F.concat_ws("/", F.lit(output_dir), "file_path")
        ).alias("file_path"),
    )


def daily_ledger_export(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    first_date: date = DEFAULT_RUN_DATE - timedelta(days=1),
    last_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Run the daily job for each date in the range, exporting the ledger as monthly CSV files."""
    inputs = Inputs(spark, tables)
    output_dir = resolve_output_folder(spark, output)
    portal_df = inputs.table("portal_bookings")
    settings_df = inputs.table("route_settings")
    run_dates = map(
        date.fromordinal, range(first_date.toordinal(), last_date.toordinal() + 1)
    )
    run_backfill(
        output_dir, run_dates, portal_df, inputs.ledger, inputs.rules, settings_df
    )
    return read_exported_numbers(spark, output_dir)


def manifest_report_run(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build all reporting outputs from raw manifests, workbooks and CSV ledgers."""
    inputs = Inputs(spark, tables)
    report_df = run_manifest_reports(
        inputs.table("manifest_files"),
        inputs.table("workbook_files"),
        inputs.table("ledger_files"),
        inputs.rules,
        inputs.table("route_settings"),
        resolve_output_folder(spark, output),
    )
    entry_cols = ["snapshot_id.manifest_id", "snapshot_id.entry_no"]
    trip_cols = ["booking_no", "corporate", "traveller", "cab_required_on", "mobile"]
    return report_df.select(
        *entry_cols,
        "route",
        "row_no",
        *MONTH_KEY,
        *trip_cols,
        *_BOOKING_TERMS,
        "cost_code"
    )


def incremental_run(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Report the latest snapshot per branch and month, deduplicated against the stored ledger."""
    inputs = Inputs(spark, tables)
    report_df = run_reports(
        get_latest_snapshots(inputs.catalog),
        inputs.rows,
        inputs.ledger,
        inputs.rules,
        inputs.table("route_settings"),
        resolve_output_folder(spark, output),
    )
    return report_df.select(*_REPORT_ROW, *CELLS)


def snapshot_replay(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Backfill the report rows and ledger as if the snapshots had been processed day by day."""
    inputs = Inputs(spark, tables)
    output_dir = resolve_output_folder(spark, output)
    report_df = replay_history(
        inputs.rows, inputs.catalog, inputs.ledger, inputs.rules, output_dir
    )
    return report_df.select(*_REPORT_ROW, *RULE_CELLS)


def late_catchup(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Report late-arriving bookings at month-end close, stored and labelled under that month."""
    inputs = Inputs(spark, tables)
    output_dir = resolve_output_folder(spark, output)
    report_df = replay_close_outs(
        inputs.rows, inputs.catalog, inputs.ledger, inputs.rules, output_dir
    )
    booking_cols = [
        "booking_no",
        "corporate",
        "cab_required_on",
        "booking_on",
        "payment_mode",
    ]
    return report_df.select(*_REPORT_ROW, *booking_cols)


def report_run_restart(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Simulate a failure between publishing and ledger commit, restart, and count stored rows."""
    inputs = Inputs(spark, tables)
    output_dir = resolve_output_folder(spark, output)
    settings_df = inputs.table("route_settings")

    def create_job() -> ReportJob:
        return ReportJob(
            spark, output_dir, inputs.rules, settings_df, all_workbooks=False
        )

    interrupted_job = create_job()
    interrupted_job.import_numbers(inputs.ledger)
    # Preparing a batch commits the previous one, leaving the second published but uncommitted.
    for batch_df in split_catalog(inputs.catalog, 3)[:2]:
        interrupted_job.prepare(batch_df, inputs.rows)
    # The first restart commits that batch and processes the rest. The second is a no-op.
    for _restart in range(2):
        job = create_job()
        job.process(inputs.catalog, inputs.rows)

    counts_df = job.snapshots.read().select("snapshot_id")
    counts_df = with_row_counts(counts_df, job.report_rows.read(), "report_rows")
    counts_df = with_row_counts(counts_df, job.outbox.read(), "outbox_rows")
    ledger_df = job.ledger.read().withColumnRenamed("added_by", "snapshot_id")
    return with_row_counts(counts_df, ledger_df, "numbers_added")
