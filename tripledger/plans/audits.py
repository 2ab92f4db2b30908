"""Audit queries that explain row filtering and detect gaps in the rules and the ledger."""

from pyspark.sql import DataFrame, SparkSession

from tripledger.operators import audit, quality
from tripledger.operators.rules import DatedRules
from tripledger.plans.inputs import Inputs
from tripledger.schemas import TABLE_SCHEMAS
from tripledger.sources.folders import materialize


def filter_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows loaded, kept and removed per snapshot by the status, client and ledger filters."""
    inputs = Inputs(spark, tables)
    return audit.build_filter_funnel(
        inputs.rows, inputs.catalog, inputs.ledger, inputs.rules
    )


def row_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Label each loaded row with the filter that dropped it or the reports it was routed to."""
    inputs = Inputs(spark, tables)
    return audit.outcomes(inputs.rows, inputs.catalog, inputs.ledger, inputs.rules)


def duplicate_booking_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate booking numbers in each filtered snapshot, whether or not the rows match."""
    return audit.find_duplicate_numbers(Inputs(spark, tables).new_rows())


def blank_number_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Find trips reported repeatedly because they have no booking number to deduplicate on."""
    inputs = Inputs(spark, tables)
    return audit.find_repeated_unnumbered_trips(
        inputs.rows, inputs.catalog, inputs.rules
    )


def cancelled_after_report(spark: SparkSession, tables: str) -> DataFrame:
    """Find bookings cancelled after they were reported. Reports never retract these."""
    inputs = Inputs(spark, tables)
    return audit.find_late_cancellations(
        inputs.rows, inputs.catalog, inputs.ledger, inputs.rules
    )


def suppressed_bookings(spark: SparkSession, tables: str) -> DataFrame:
    """Find bookings that were never reported because their agent or client was corrected late."""
    inputs = Inputs(spark, tables)
    return audit.find_suppressed_bookings(
        inputs.rows, inputs.catalog, inputs.ledger, inputs.rules
    )


def cross_month_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Find booking numbers processed in more than one month, which risk being billed twice."""
    return audit.find_multi_month_numbers(Inputs(spark, tables).merged_ledger())


def missed_bookings(spark: SparkSession, tables: str) -> DataFrame:
    """Find active portal bookings in closed months that were never processed."""
    inputs = Inputs(spark, tables)
    return audit.find_unprocessed_bookings(
        inputs.portal, inputs.rows, inputs.catalog, inputs.ledger, inputs.rules
    )


def ledger_orphans(spark: SparkSession, tables: str) -> DataFrame:
    """Find processed bookings that have moved to another month or are no longer in the portal."""
    inputs = Inputs(spark, tables)
    return audit.find_orphaned_numbers(inputs.merged_ledger(), inputs.portal)


def report_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the lag in days from booking entry to first processing, per month and hub."""
    return audit.compute_processing_lag(Inputs(spark, tables).new_rows())


def cell_quality_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile null, blank, whitespace-padded and distinct values per month and column."""
    inputs = Inputs(spark, tables)
    return quality.profile_cells(inputs.rows, inputs.catalog)


def rule_list_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count matches per rule-list entry and identify duplicate, unused or conflicting entries."""
    inputs = Inputs(spark, tables)
    return quality.compute_rule_usage(inputs.rows, inputs.rules)


def rule_near_misses(
    spark: SparkSession, tables: str, max_distance: int = 2
) -> DataFrame:
    """Find client and agent names that differ from a rule entry by case, punctuation or a typo."""
    inputs = Inputs(spark, tables)
    return quality.find_near_misses(inputs.rows, inputs.rules, max_distance)


def rule_change_impact(
    spark: SparkSession, tables: str, max_distance: int = 2, proposed: str | None = None
) -> DataFrame:
    """Compute how each branch's reports would have differed under proposed rule lists.

    `proposed` is the path to a table of complete rule lists with the `proposed_rules` schema. If
    omitted, the current lists are extended with all their near misses.
    """
    inputs = Inputs(spark, tables)
    if proposed:
        new_rules = DatedRules.of(
            spark.read.schema(TABLE_SCHEMAS["proposed_rules"]).parquet(proposed)
        )
    else:
        near_misses = materialize(
            quality.find_near_misses(inputs.rows, inputs.rules, max_distance)
        )
        new_rules = quality.extend_rules(inputs.rules, near_misses)
    history = inputs.rows, inputs.catalog, inputs.ledger
    return audit.compute_rule_change_impact(*history, inputs.rules, new_rules)


def proposed_rule_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the impact of `proposed_rules`, applying each entry within its validity period."""
    return rule_change_impact(
        spark, tables, proposed=f"{tables}/proposed_rules.parquet"
    )
