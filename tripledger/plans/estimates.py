"""Approximate aggregations and model predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.periods import month_label
from tripledger.models.classifiers import score_cancellations, score_payment_modes
from tripledger.models.cost_codes import suggest_cost_codes
from tripledger.models.demand import forecast_demand
from tripledger.operators import summaries
from tripledger.plans.inputs import Inputs, resolve_output_folder
from tripledger.sources.stored import save_version

# By default, models train on bookings entered before this date and score the rest.
DEFAULT_CUTOFF = date(2024, 3, 1)


def approx_distinct_bookings(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Estimate each client's monthly and overall distinct booking counts from stored sketches."""
    inputs = Inputs(spark, tables)
    folder = resolve_output_folder(spark, output)
    sketches = summaries.booking_sketches(inputs.rows, inputs.catalog)
    stored_sketches = save_version(sketches, f"{folder}/booking_sketches")
    periods = F.explode(F.array(month_label("file_month"), F.lit("all")))
    period_sketches = stored_sketches.withColumn("month_label", periods)
    return summaries.estimate_bookings(period_sketches, "corporate", "month_label")


def approx_lead_time_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate booking lead time quantiles per hub and trip type."""
    return summaries.estimate_lead_time_quantiles(Inputs(spark, tables).portal)


def approx_heavy_corporates(
    spark: SparkSession, tables: str, one_in: int = 200
) -> DataFrame:
    """Find heavy-hitter clients in the snapshot rows and the rule list each is on, if any."""
    inputs = Inputs(spark, tables)
    return summaries.find_heavy_hitter_clients(inputs.rows, inputs.rules, one_in)


def payment_mode_model(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the probability that each new booking is BTC, to prioritise anomalies for review."""
    return score_payment_modes(
        Inputs(spark, tables).portal, cutoff, resolve_output_folder(spark, output)
    )


def cancellation_model(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict each new booking's cancellation probability, as reports never retract a booking."""
    return score_cancellations(
        Inputs(spark, tables).portal, cutoff, resolve_output_folder(spark, output)
    )


def cost_code_suggestions(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Suggest a cost code for each new key account booking, for the report's correction column."""
    inputs = Inputs(spark, tables)
    bookings = inputs.portal.filter(inputs.rules.is_key_account)
    return suggest_cost_codes(bookings, cutoff, resolve_output_folder(spark, output))


def hub_demand_forecast(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutoff: date = date(2024, 3, 18),
    days: int = 14,
) -> DataFrame:
    """Forecast each hub's daily pickups from the cutoff using earlier data, alongside actuals."""
    return forecast_demand(
        Inputs(spark, tables).portal, cutoff, days, resolve_output_folder(spark, output)
    )
