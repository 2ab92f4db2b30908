"""Definitions of the three reports: their columns and their file, sheet and email naming."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.functions.periods import month_label
from tripledger.schemas import CELL_HEADERS, CELLS

LABEL_PLACEHOLDER = "{date}"

# Blank column in the key account report for entering cost code corrections.
CORRECTION_COLUMN = "correct_cost_code"
REPORT_HEADERS = CELL_HEADERS | {CORRECTION_COLUMN: "Correct Cost Code"}


@dataclass(frozen=True)
class Report:
    """Definition of a report generated for every snapshot."""

    route: str
    title: str
    file_prefix: str
    sheet_template: str
    review_topic: str
    columns: tuple[str, ...]

    def values(self) -> list[Column]:
        """Return the expressions that select the report's columns from a booking row."""
        return [
            F.lit("").alias(name) if name == CORRECTION_COLUMN else F.col(name)
            for name in self.columns
        ]


KEY_ACCOUNT = Report(
    route="key_account",
    title="Key Account",
    file_prefix="Key_Account",
    sheet_template="Key Account Client",
    review_topic="Cost Code",
    columns=(
        "booking_no",
        "corporate",
        "traveller",
        "cab_required_on",
        "mobile",
        "email",
        "payment_mode",
        "status",
        "hub",
        "cost_code",
        CORRECTION_COLUMN,
    ),
)
BTC = Report("btc", "BTC", "BTC", "All Corp BTC {date}", "Payment Mode", CELLS)
NON_BTC = Report(
    "non_btc", "Non-BTC", "Non_BTC", "All Corp Non BTC {date}", "Payment Mode", CELLS
)

# Listed in the order their emails are sent.
REPORTS = (KEY_ACCOUNT, BTC, NON_BTC)
ROUTES = tuple(report.route for report in REPORTS)


def map_by_route(getter: Callable[[Report], object]) -> Column:
    """Map the `route` column to `getter(report)`. Unknown routes default to the non-BTC report."""
    route = F.col("route")
    return (
        F.when(route == KEY_ACCOUNT.route, F.lit(getter(KEY_ACCOUNT)))
        .when(route == BTC.route, F.lit(getter(BTC)))
        .otherwise(F.lit(getter(NON_BTC)))
    )


def render_label_template(template: Column, label: Column) -> Column:
    """Replace every {date} in the template with the label. Returns '' for a null template."""
    return F.replace(F.coalesce(template, F.lit("")), F.lit(LABEL_PLACEHOLDER), label)


def report_file_name(label: Column) -> Column:
    """Build the file name of the route's workbook, e.g. BTC_Report_04-Mar-2024.xlsx."""
    prefix = map_by_route(lambda report: report.file_prefix)
    return F.concat(prefix, F.lit("_Report_"), label, F.lit(".xlsx"))


def report_sheet_name(label: Column) -> Column:
    """Build the name of the only sheet in the route's workbook."""
    return render_label_template(
        map_by_route(lambda report: report.sheet_template), label
    )


def snapshot_folder() -> Column:
    """Build a snapshot's output path: <file month>/<branch>/<snapshot>.

    Each snapshot gets its own folder because file names would otherwise collide, both within a
    day and between a month's first run and its close-out.
    """
    id_parts = F.regexp_extract_all(
        F.col("snapshot_id").cast("string"), F.lit("-?[0-9]+"), 0
    )
    branch = F.col("branch_id").cast("string")
    return F.concat_ws(
        "/", month_label("file_month"), branch, F.array_join(id_parts, "_")
    )
