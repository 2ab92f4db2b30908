"""Audit filter results and detect errors caused by a ledger that tracks only booking numbers.

Arguments are named as in `tripledger.operators.ledger`; `new_df` is the result of `new_rows`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.bookings import has_booking_number, is_cancelled
from tripledger.functions.periods import parse_cell_date, month_start
from tripledger.operators.cleaning import clean_rule_cells, clean_detail_cells
from tripledger.operators.ledger import (
    filter_eligible_rows,
    join_ledger_entries,
    mark_unseen,
    merge_ledger,
    new_rows,
)
from tripledger.operators.routing import REPORT_KEY, UNROUTED, explode_routes
from tripledger.operators.rules import RULE_DAY, DatedRules, Rules
from tripledger.operators.skew import skew_join
from tripledger.schemas import BOOKING_KEY, CELLS, MONTH_KEY


def _with_eligibility(rows: DataFrame, rules: Rules) -> DataFrame:
    return clean_rule_cells(rows).withColumn("is_eligible", rules.is_eligible)


def build_filter_funnel(
    rows: DataFrame, catalog: DataFrame, ledger: DataFrame, rules: Rules
) -> DataFrame:
    """Count rows kept and removed per snapshot and filter. Only a row's first failure counts."""
    stage_conditions = {
        "loaded": F.lit(True),
        "after_status": F.col("is_live"),
        "after_corporate": F.col("is_eligible"),
        "after_ledger": F.col("is_eligible") & F.col("is_unseen"),
    }
    flagged = _with_eligibility(rows, rules).withColumn("is_live", ~is_cancelled())
    counts = (
        mark_unseen(
            flagged, merge_ledger(rows, catalog, ledger, rules), F.col("is_eligible")
        )
        .groupBy("snapshot_id")
        .agg(
            *(
                F.count_if(condition).alias(stage)
                for stage, condition in stage_conditions.items()
            )
        )
    )
    return (
        catalog.select("snapshot_id", *MONTH_KEY)
        .join(counts, "snapshot_id", "left")
        .fillna(0, list(stage_conditions))
        .withColumns(
            {
                "removed_status": F.col("loaded") - F.col("after_status"),
                "removed_corporate": F.col("after_status") - F.col("after_corporate"),
                "removed_seen": F.col("after_corporate") - F.col("after_ledger"),
            }
        )
    )


def outcomes(
    rows: DataFrame, catalog: DataFrame, ledger: DataFrame, rules: Rules
) -> DataFrame:
    """Label each row with the filter that dropped it or the reports it was routed to."""
    routes = F.array_join(rules.routes, "+")
    rule_outcome = (
        F.when(is_cancelled(), "drop_status")
        .when(rules.is_denied, "drop_corporate")
        .when(rules.is_routed, routes)
        .otherwise(UNROUTED)
    )
    flagged = _with_eligibility(rows, rules).withColumn("outcome", rule_outcome)
    enriched = skew_join(flagged, catalog, ["snapshot_id"])
    added_in_snapshot = F.col("added_by").eqNullSafe(F.col("snapshot_id"))
    is_seen = F.col("is_eligible") & has_booking_number() & ~added_in_snapshot
    merged = merge_ledger(rows, catalog, ledger, rules)
    return join_ledger_entries(
        enriched, merged, BOOKING_KEY, F.col("is_eligible")
    ).select(
        "snapshot_id",
        "row_no",
        "booking_no",
        F.when(is_seen, "drop_seen").otherwise(F.col("outcome")).alias("outcome"),
        F.when(is_seen, F.col("added_by")).alias("seen_in"),
    )


def find_duplicate_numbers(new_df: DataFrame) -> DataFrame:
    """Find booking numbers duplicated among a snapshot's new rows.

    A `version_count` of 1 indicates a double submission.
    """
    return (
        new_df.filter(has_booking_number())
        .groupBy("snapshot_id", "booking_no")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*CELLS).alias("version_count"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        )
        .filter("row_count > 1")
    )


def find_repeated_unnumbered_trips(
    rows: DataFrame, catalog: DataFrame, rules: Rules
) -> DataFrame:
    """Find trips without a booking number that passed the filters in more than one snapshot."""
    unnumbered = clean_detail_cells(
        filter_eligible_rows(rows, rules).filter(~has_booking_number())
    )
    return (
        skew_join(unnumbered, catalog, ["snapshot_id"])
        .groupBy(*MONTH_KEY, "corporate", "traveller", "cab_required_on")
        .agg(
            F.count_distinct("snapshot_id").alias("snapshot_count"),
            F.count("*").alias("row_count"),
            F.min("snapshot_id").alias("first_snapshot_id"),
            F.max("snapshot_id").alias("last_snapshot_id"),
        )
        .filter("snapshot_count > 1")
    )


def _anti_join_ledger(bookings: DataFrame, ledger: DataFrame) -> DataFrame:
    return bookings.join(
        ledger.select(*BOOKING_KEY).distinct(), BOOKING_KEY, "left_anti"
    )


def find_late_cancellations(
    rows: DataFrame, catalog: DataFrame, ledger: DataFrame, rules: Rules
) -> DataFrame:
    """Find reported bookings that a later snapshot lists only as cancelled."""
    observations = (
        skew_join(
            _with_eligibility(rows, rules).filter(has_booking_number()),
            catalog,
            ["snapshot_id"],
        )
        .groupBy(*BOOKING_KEY, "snapshot_id", "run_date")
        .agg(
            F.bool_and(is_cancelled()).alias("is_cancelled"),
            F.bool_or("is_eligible").alias("is_eligible"),
            F.bool_or(F.col("is_eligible") & rules.is_routed).alias("is_routed"),
        )
    )
    snapshot_id = F.col("snapshot_id")
    cancelled = F.col("is_cancelled")
    observation = F.struct("snapshot_id", "run_date", "is_routed")
    first_processed = F.min(F.when(F.col("is_eligible"), observation)).over(
        Window.partitionBy(*BOOKING_KEY)
    )
    cancellations = (
        observations.withColumn("processed", first_processed)
        .filter("processed.is_routed AND snapshot_id > processed.snapshot_id")
        .groupBy(*BOOKING_KEY, "processed")
        .agg(
            F.min(F.when(cancelled, observation)).alias("cancelled"),
            F.max(F.when(~cancelled, snapshot_id)).alias("last_live"),
        )
        .filter("cancelled IS NOT NULL")
    )
    return _anti_join_ledger(cancellations, ledger).select(
        *BOOKING_KEY,
        F.col("processed.snapshot_id").alias("reported_snapshot_id"),
        F.col("cancelled.snapshot_id").alias("cancelled_snapshot_id"),
        F.datediff("cancelled.run_date", "processed.run_date").alias("days_later"),
        (F.col("last_live") > F.col("cancelled.snapshot_id"))
        .eqNullSafe(True)
        .alias("reinstated"),
    )


def find_suppressed_bookings(
    rows: DataFrame, catalog: DataFrame, ledger: DataFrame, rules: Rules
) -> DataFrame:
    """Find bookings that entered the ledger unrouted and got a route too late to be reported."""
    row = F.struct("snapshot_id", "row_no", "corporate", "booking_by")
    routed_row = F.when(rules.is_routed, row)
    suppressed = (
        skew_join(
            filter_eligible_rows(rows, rules).filter(has_booking_number()),
            catalog,
            ["snapshot_id"],
        )
        .groupBy(*BOOKING_KEY)
        .agg(
            F.min("snapshot_id").alias("stored_snapshot_id"),
            F.min(routed_row).alias("routed"),
        )
        .filter("routed.snapshot_id > stored_snapshot_id")
    )
    return _anti_join_ledger(suppressed, ledger).select(
        *BOOKING_KEY,
        "stored_snapshot_id",
        F.col("routed.snapshot_id").alias("corrected_snapshot_id"),
        "routed.corporate",
        "routed.booking_by",
    )


def find_multi_month_numbers(merged_ledger: DataFrame) -> DataFrame:
    """Find booking numbers that a branch has processed in more than one month."""
    return (
        merged_ledger.groupBy("branch_id", "booking_no")
        .agg(
            F.count("*").alias("month_count"),
            F.min("file_month").alias("first_month"),
            F.max("file_month").alias("last_month"),
        )
        .filter("month_count > 1")
    )


def get_closed_months(catalog: DataFrame) -> DataFrame:
    """Return the months with snapshots whose branch has since run in a later month."""
    last_run = F.max("last_run").over(Window.partitionBy("branch_id"))
    return (
        catalog.groupBy(*MONTH_KEY)
        .agg(F.max("run_date").alias("last_run"))
        .withColumn("last_run", last_run)
        .filter(month_start("last_run") > F.col("file_month"))
        .select(*MONTH_KEY)
    )


def find_unprocessed_bookings(
    portal: DataFrame,
    rows: DataFrame,
    catalog: DataFrame,
    ledger: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Find eligible portal bookings in closed months that no run processed, with the `reason`."""
    fetched = skew_join(_with_eligibility(rows, rules), catalog, ["snapshot_id"])
    processing_status = (
        fetched.select(*BOOKING_KEY, F.col("is_eligible").alias("is_processed"))
        .unionByName(ledger.select(*BOOKING_KEY, F.lit(True).alias("is_processed")))
        .groupBy(*BOOKING_KEY)
        .agg(F.bool_or("is_processed").alias("is_processed"))
    )
    eligible = portal.filter(rules.is_eligible & has_booking_number())
    with_month = eligible.withColumn("file_month", month_start("cab_required_on"))
    expected = skew_join(with_month, get_closed_months(catalog), MONTH_KEY, "left_semi")
    reason = F.when(F.col("is_processed").isNull(), "never_fetched").otherwise(
        "filtered_out"
    )
    return (
        skew_join(expected, processing_status, BOOKING_KEY, "left")
        .filter(~F.col("is_processed").eqNullSafe(True))
        .select("booking_id", *BOOKING_KEY, "corporate", reason.alias("reason"))
    )


def find_orphaned_numbers(merged_ledger: DataFrame, portal: DataFrame) -> DataFrame:
    """Find and classify processed booking numbers that the portal no longer has in that month."""
    pickups = portal.select(
        "branch_id", "booking_no", month_start("cab_required_on").alias("file_month")
    ).distinct()
    portal_status = pickups.groupBy("branch_id", "booking_no").agg(
        F.when(F.count("file_month") > 0, "moved").otherwise("undated").alias("fate"),
        F.max("file_month").alias("portal_month"),
    )
    return (
        merged_ledger.join(pickups, BOOKING_KEY, "left_anti")
        .join(portal_status, ["branch_id", "booking_no"], "left")
        .fillna("vanished", ["fate"])
        .select(*BOOKING_KEY, "added_by", "fate", "portal_month")
    )


def compute_rule_change_impact(
    rows: DataFrame,
    catalog: DataFrame,
    ledger: DataFrame,
    rules: Rules,
    proposed_rules: Rules,
) -> DataFrame:
    """Count the rows gained and lost under the proposed rules, per branch, month and report.

    Effective-dated rules are evaluated as of each snapshot's `run_date`.
    """
    rule_dates = catalog.select("snapshot_id", F.col("run_date").alias(RULE_DAY))
    dated_rows = skew_join(rows, rule_dates, ["snapshot_id"])

    def get_reported_rows(rule_set: Rules, sign: int) -> DataFrame:
        input_rows = dated_rows if isinstance(rule_set, DatedRules) else rows
        routed = explode_routes(
            new_rows(input_rows, catalog, ledger, rule_set), rule_set
        )
        return routed.select(
            *MONTH_KEY, *REPORT_KEY, "row_no", F.lit(sign).alias("sign")
        )

    change = F.col("change")
    return (
        get_reported_rows(proposed_rules, +1)
        .union(get_reported_rows(rules, -1))
        .groupBy(*MONTH_KEY, *REPORT_KEY, "row_no")
        .agg(F.sum("sign").alias("change"))
        .filter(change != 0)
        .groupBy(*MONTH_KEY, "route")
        .agg(
            F.count_if(change > 0).alias("rows_gained"),
            F.count_if(change < 0).alias("rows_lost"),
        )
    )


def compute_processing_lag(new_df: DataFrame) -> DataFrame:
    """Summarise the days from booking entry to first processing, per month and hub."""
    lag = F.datediff("run_date", parse_cell_date(F.col("booking_on")))
    # Lags are whole days, so their histogram is small and gives the exact median.
    histogram = (
        new_df.filter(has_booking_number())
        .groupBy("file_month", "hub", lag.alias("days"))
        .count()
    )
    days, frequency = F.col("days"), F.col("count")
    return histogram.groupBy("file_month", "hub").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(days.isNull(), frequency).otherwise(0)).alias("unparsed_rows"),
        (F.sum(days * frequency) / F.sum(F.when(days.isNotNull(), frequency))).alias(
            "mean_days"
        ),
        F.percentile(days, 0.5, frequency).alias("median_days"),
        F.max(days).alias("max_days"),
    )
