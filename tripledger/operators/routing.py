"""Route new rows to their reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.periods import report_label
from tripledger.functions.reports import ROUTES, Report
from tripledger.operators.rules import Rules
from tripledger.operators.skew import number_rows
from tripledger.sources.folders import materialize

REPORT_KEY = ["snapshot_id", "route"]
UNROUTED = "unrouted"


def with_report_label(rows: DataFrame) -> DataFrame:
    """Add a `report_label` column derived from `file_month` and `run_date`."""
    return rows.withColumn("report_label", report_label("file_month", "run_date"))


def explode_routes(new_bookings: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per input row and `route`. Key account rows may also be on a payment report."""
    return new_bookings.withColumn("route", rules.routes).withColumn(
        "route", F.explode("route")
    )


def build_report_lines(new_bookings: DataFrame, rules: Rules) -> DataFrame:
    """Apply `explode_routes` and add `line_no`, numbering each report's rows in snapshot order."""
    return number_rows(
        explode_routes(new_bookings, rules), REPORT_KEY, "row_no", "line_no"
    )


def build_report(new_bookings: DataFrame, rules: Rules, report: Report) -> DataFrame:
    """Build the given report for every snapshot, with its output columns and line numbers."""
    report_rows = new_bookings.filter(rules.belongs_on(report)).select(
        "snapshot_id", "row_no", *report.values()
    )
    lines = number_rows(materialize(report_rows), ["snapshot_id"], "row_no", "line_no")
    return lines.select("snapshot_id", "line_no", *report.columns)


def count_report_rows(
    routed: DataFrame, catalog: DataFrame, routes: Sequence[str] = ROUTES
) -> DataFrame:
    """Return each catalog row once per route with its `row_count`, including empty reports."""
    counts = routed.groupBy("snapshot_id").agg(
        F.array(*(F.count_if(F.col("route") == route) for route in routes)).alias(
            "_counts"
        )
    )
    return (
        catalog.join(counts, "snapshot_id", "left")
        .select("*", F.posexplode(F.lit(list(routes))).alias("_position", "route"))
        .withColumn("row_count", F.coalesce(F.get("_counts", "_position"), F.lit(0)))
        .drop("_counts", "_position")
    )


def compute_route_totals(
    new_bookings: DataFrame, catalog: DataFrame, rules: Rules
) -> DataFrame:
    """Count rows per route like `count_report_rows`, with an extra route for unrouted rows."""
    routed = new_bookings.withColumn("route", rules.routes).withColumn(
        "route", F.explode_outer("route")
    )
    return count_report_rows(
        routed.fillna(UNROUTED, ["route"]), catalog, (*ROUTES, UNROUTED)
    )
