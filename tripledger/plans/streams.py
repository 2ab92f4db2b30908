"""Streaming jobs. Each processes new input data, then stops and returns its full stored output.

If `every` is set to a trigger interval such as "1 minute", the job keeps running instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.jobs.reporting import ReportJob
from tripledger.operators.routing import REPORT_KEY
from tripledger.plans.inputs import Inputs, resolve_output_folder
from tripledger.schemas import BOOKING_KEY, MIRROR_CELLS
from tripledger.streaming.arrivals import ArrivalStream
from tripledger.streaming.billing_changes import BillingChangeStream
from tripledger.streaming.gate import RunOutcomeStream
from tripledger.streaming.intake import IntakeStream
from tripledger.streaming.mirror import MirrorStream
from tripledger.streaming.reports import ReportStream


def incremental_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    every: str | None = None,
    all_workbooks: bool = False,
) -> DataFrame:
    """Report each booking the first time it is eligible in its month, as snapshots arrive."""
    inputs = Inputs(spark, tables)
    output_dir = resolve_output_folder(spark, output)
    rules = inputs.rules
    settings_df = inputs.table("route_settings")
    job = ReportJob(
        spark,
        output_dir,
        rules,
        settings_df,
        all_workbooks=all_workbooks,
        reject_late=True,
    )
    job.import_numbers(inputs.ledger)
    ReportStream(job, tables).start(every).awaitTermination()
    booking_cols = ["corporate", "payment_mode", "booking_by", "status"]
    return job.report_rows.read().select(
        *REPORT_KEY, "row_no", *BOOKING_KEY, *booking_cols
    )


def billing_change_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert when a known booking is cancelled, reinstated or its billing fields change."""
    job = BillingChangeStream(spark, tables, resolve_output_folder(spark, output))
    job.start(every).awaitTermination()
    return job.alerts.read()


def mirror_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each branch's mirror, never overwriting a newer snapshot with an older one."""
    job = MirrorStream(spark, tables, resolve_output_folder(spark, output))
    job.start(every).awaitTermination()
    snapshot_id_col = F.col("source_id").alias("snapshot_id")
    return job.mirror.read().select(
        "branch_id", "row_no", snapshot_id_col, *MIRROR_CELLS
    )


def booking_intake_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily counts of deduplicated booking submissions per hub."""
    job = IntakeStream(spark, tables, resolve_output_folder(spark, output))
    job.start(every).awaitTermination()
    return job.daily_counts.current()


def extract_gate_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the extract log and mark each run released once all its expected tasks succeed."""
    job = RunOutcomeStream(spark, tables, resolve_output_folder(spark, output))
    job.start(every).awaitTermination()
    return job.outcomes.current()


def manifest_arrival_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match incoming manifests and workbooks, releasing each manifest once all its files arrive."""
    job = ArrivalStream(spark, tables, resolve_output_folder(spark, output))
    job.start(every).awaitTermination()
    return job.status.current().drop("awaited")
