"""Client, agent, hub and traveller analytics over portal bookings."""

from pyspark.sql import DataFrame, SparkSession

from tripledger.operators import billing, identities
from tripledger.plans.inputs import Inputs


def payment_mode_outliers(
    spark: SparkSession, tables: str, min_bookings: int = 20, max_share: float = 0.2
) -> DataFrame:
    """Find bookings whose payment class (BTC or non-BTC) is rare for their client."""
    inputs = Inputs(spark, tables)
    return billing.find_payment_mode_outliers(
        inputs.portal, inputs.rules, min_bookings, max_share
    )


def fiscal_payment_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up BTC and non-BTC booking counts by client, month and April-to-March fiscal year."""
    inputs = Inputs(spark, tables)
    return billing.compute_fiscal_totals(inputs.portal, inputs.rules)


def agent_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise booking counts, incomplete bookings and allowlist status per agent and month."""
    inputs = Inputs(spark, tables)
    return billing.compute_monthly_agent_stats(inputs.portal, inputs.rules)


def top_corporates_per_hub(
    spark: SparkSession, tables: str, places: int = 5
) -> DataFrame:
    """Return the clients with the most active bookings in each hub and month."""
    return billing.get_top_clients(Inputs(spark, tables).portal, places)


def double_bookings(
    spark: SparkSession, tables: str, max_gap_minutes: int = 60
) -> DataFrame:
    """Find pairs of active bookings that appear to be the same trip under two booking numbers."""
    return identities.find_close_pickup_pairs(
        Inputs(spark, tables).portal, max_gap_minutes
    )


def traveller_identity_groups(
    spark: SparkSession, tables: str, max_names: int = 5
) -> DataFrame:
    """Group bookings by traveller, linking them transitively by phone number and email address."""
    return identities.resolve_traveller_identities(
        Inputs(spark, tables).portal, max_names
    )


def corporate_name_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster spelling variants of client names and propose a canonical name for each cluster."""
    return identities.cluster_client_names(Inputs(spark, tables).portal)
