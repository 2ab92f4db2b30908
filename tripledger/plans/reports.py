"""Booking reports and email notifications built from the snapshot history."""

from pyspark.sql import DataFrame, SparkSession

from tripledger.functions.reports import BTC, KEY_ACCOUNT, NON_BTC
from tripledger.jobs.report_files import export_reports, written_parts
from tripledger.jobs.steps import together
from tripledger.operators import delivery, outbox, routing
from tripledger.operators.routing import REPORT_KEY
from tripledger.plans.inputs import Inputs, resolve_output_folder
from tripledger.schemas import BOOKING_KEY, CELLS, MONTH_KEY
from tripledger.sources.folders import materialize
from tripledger.sources.stored import save_version


def unseen_bookings(spark: SparkSession, tables: str) -> DataFrame:
    """Return each snapshot's rows that pass all three filters, regardless of route."""
    return (
        Inputs(spark, tables)
        .new_rows()
        .select("snapshot_id", "row_no", *MONTH_KEY, *CELLS)
    )


def key_account_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return new key account bookings per snapshot, with a column for corrected cost codes."""
    inputs = Inputs(spark, tables)
    return routing.build_report(inputs.new_rows(), inputs.rules, KEY_ACCOUNT)


def btc_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return new BTC bookings by allowed agents per snapshot, for payment mode review."""
    inputs = Inputs(spark, tables)
    return routing.build_report(inputs.new_rows(), inputs.rules, BTC)


def non_btc_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return new non-BTC bookings by allowed agents per snapshot, including blank payment modes."""
    inputs = Inputs(spark, tables)
    return routing.build_report(inputs.new_rows(), inputs.rules, NON_BTC)


def unrouted_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return new bookings with no route: they match neither an allowed agent nor a key account."""
    inputs = Inputs(spark, tables)
    unrouted_df = inputs.new_rows().filter(~inputs.rules.is_routed)
    return unrouted_df.select(
        "snapshot_id", "row_no", *BOOKING_KEY, "corporate", "booking_by", "payment_mode"
    )


def route_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows per snapshot and route, including unrouted rows and zero counts."""
    inputs = Inputs(spark, tables)
    totals_df = routing.compute_route_totals(
        inputs.new_rows(), inputs.catalog, inputs.rules
    )
    return totals_df.select(*REPORT_KEY, "row_count")


def empty_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Return reports with no data rows. Many consecutive ones may indicate a stale rule list."""
    inputs = Inputs(spark, tables)
    counts_df = routing.count_report_rows(
        routing.explode_routes(inputs.new_rows(), inputs.rules), inputs.catalog
    )
    empty_reports_df = routing.with_report_label(counts_df.filter("row_count = 0"))
    return empty_reports_df.select(*REPORT_KEY, *MONTH_KEY, "report_label")


def report_workbook_export(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export all three workbooks per snapshot, including empty ones, and return their metadata.

    `file_path` is a report's first part file. `exported_parts` lists every part with its rows.
    """
    inputs = Inputs(spark, tables)
    output_dir = resolve_output_folder(spark, output)
    routed_df = inputs.new_rows().filter(inputs.rules.is_routed)
    new_rows_df = materialize(routed_df.select("snapshot_id", "row_no", *CELLS))
    counts_df = routing.count_report_rows(
        routing.explode_routes(new_rows_df, inputs.rules), inputs.catalog
    )
    workbooks_df = export_reports(
        routing.build_report_lines(new_rows_df, inputs.rules),
        counts_df,
        f"{output_dir}/reports",
    )
    save_version(written_parts(workbooks_df), f"{output_dir}/exported_parts")
    return workbooks_df.select(
        *REPORT_KEY, "file_name", "sheet_name", "row_count", "file_path"
    )


def notification_outbox(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Decide whether to send an email for each snapshot and report, and write the outbox."""
    inputs = Inputs(spark, tables)
    counts_df = routing.count_report_rows(
        routing.explode_routes(inputs.new_rows(), inputs.rules), inputs.catalog
    )
    outbox_df = outbox.outbox(counts_df, inputs.table("route_settings"))
    saved_df = save_version(
        outbox_df, f"{resolve_output_folder(spark, output)}/replayed_outbox"
    )
    return saved_df.select(*REPORT_KEY, "row_count", "decision", "subject")


def mail_delivery_status(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    max_attempts: int = 3,
    delay_seconds: int = 10,
) -> DataFrame:
    """Reconcile outgoing emails with the attempt log, and queue pending and retryable ones.

    Every run rewrites the queue and the table of attempts that match no outgoing email.
    """
    inputs = Inputs(spark, tables)
    output_dir = resolve_output_folder(spark, output)
    counts_df = routing.count_report_rows(
        routing.explode_routes(inputs.new_rows(), inputs.rules), inputs.catalog
    )
    outbox_df = outbox.outbox(counts_df, inputs.table("route_settings"))
    attempts_df = inputs.table("mail_attempts")
    states_df = materialize(
        delivery.compute_delivery_states(
            outbox_df, attempts_df, max_attempts, delay_seconds
        )
    )
    together(
        spark,
        lambda: save_version(
            delivery.mail_queue(states_df), f"{output_dir}/mail_queue"
        ),
        lambda: save_version(
            delivery.stray_attempts(attempts_df, states_df),
            f"{output_dir}/stray_attempts",
        ),
    )
    return states_df.select(
        *REPORT_KEY, "branch_id", "state", "attempts", "next_attempt_at"
    )


def report_mail_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Build the headers, envelope, subject and HTML body of each report email with a recipient."""
    inputs = Inputs(spark, tables)
    header_cols = ["from_header", "to_header", "cc_header", "envelope", "subject"]
    messages_df = outbox.messages(inputs.catalog, inputs.table("route_settings"))
    return messages_df.select(
        *REPORT_KEY, *header_cols, "title", "review_topic", "html_body"
    )


def recipient_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Return the valid addresses from every branch's To, Cc and Bcc settings."""
    return outbox.recipients(Inputs(spark, tables).table("route_settings"))


def mail_settings_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find reports with no recipient and undeliverable entries in the address lists."""
    inputs = Inputs(spark, tables)
    settings_df = inputs.table("route_settings")
    branches_df = settings_df.select("branch_id").union(
        inputs.catalog.select("branch_id")
    )
    return outbox.settings_problems(settings_df, branches_df)


def unsent_bookings(spark: SparkSession, tables: str) -> DataFrame:
    """Return report rows treated as processed even though their email had no recipient."""
    inputs = Inputs(spark, tables)
    routed_df = routing.explode_routes(inputs.new_rows(), inputs.rules)
    unsent_df = outbox.unaddressed_rows(routed_df, inputs.table("route_settings"))
    return unsent_df.select(*REPORT_KEY, "row_no", *BOOKING_KEY, "corporate")
