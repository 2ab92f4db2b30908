"""Backfill reports for the full history in one run. They are historical, so no email is queued.

Parameter names follow `tripledger.operators.ledger`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.periods import is_close_out
from tripledger.jobs.report_files import export_reports, written_parts
from tripledger.operators.ledger import merge_ledger, new_rows_from_merged_ledger
from tripledger.operators.routing import (
    explode_routes,
    build_report_lines,
    count_report_rows,
    with_report_label,
)
from tripledger.operators.rules import Rules
from tripledger.operators.skew import skew_join
from tripledger.sources.stored import save_version, unsorted_writes


def replay_history(
    rows: DataFrame, catalog: DataFrame, ledger: DataFrame, rules: Rules, base_path: str
) -> DataFrame:
    """Write the final ledger and all report rows, partitioned by month, and return the rows."""
    merged_ledger = merge_ledger(rows, catalog, ledger, rules)
    final_ledger = save_version(
        merged_ledger, f"{base_path}/replayed_ledger", ["file_month"]
    )
    report_rows = with_report_label(
        explode_routes(
            new_rows_from_merged_ledger(rows, catalog, final_ledger, rules), rules
        )
    )
    with unsorted_writes(rows.sparkSession):
        return save_version(report_rows, f"{base_path}/replayed_rows", ["file_month"])


def replay_close_outs(
    rows: DataFrame, catalog: DataFrame, ledger: DataFrame, rules: Rules, base_path: str
) -> DataFrame:
    """Replay only the close-outs, as in `replay_history`, and also export their workbooks.

    All output is stored under the closed month. Reports from the 1st of that month have the same
    label and file names, but are in another snapshot's directory and are not overwritten.
    """
    close_outs = catalog.filter(is_close_out("file_month", "run_date"))
    close_out_ids = close_outs.select(F.col("snapshot_id").alias("added_by"))
    close_out_ledger = skew_join(
        merge_ledger(rows, catalog, ledger, rules),
        close_out_ids,
        ["added_by"],
        "left_semi",
    )
    close_out_ledger = save_version(
        close_out_ledger, f"{base_path}/close_out_ledger", ["file_month"]
    )
    report_lines = with_report_label(
        build_report_lines(
            new_rows_from_merged_ledger(rows, close_outs, close_out_ledger, rules),
            rules,
        )
    )
    report_rows = save_version(
        report_lines, f"{base_path}/close_out_rows", ["file_month"]
    )
    workbooks = export_reports(
        report_rows, count_report_rows(report_rows, close_outs), f"{base_path}/reports"
    )
    save_version(written_parts(workbooks), f"{base_path}/close_out_parts")
    return report_rows
