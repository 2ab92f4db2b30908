"""Forecast daily pickups per hub from recent demand and weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.bookings import is_cancelled
from tripledger.sources.folders import materialize
from tripledger.sources.stored import save_version

# Half-life of the exponential decay applied to historical pickup counts.
HALF_LIFE_DAYS = 90

# Booking count at which a hub's own weekly seasonality has the same weight as the all-hub prior.
PRIOR_BOOKINGS = 1_000

_WEEKDAYS = range(7)


def count_daily_pickups(portal: DataFrame) -> DataFrame:
    """Count non-cancelled bookings per hub and `pickup_day` as `actual_count`."""
    return (
        portal.filter(
            ~is_cancelled()
            & (F.col("hub") != "")
            & F.col("cab_required_on").isNotNull()
        )
        .groupBy("hub", F.to_date("cab_required_on").alias("pickup_day"))
        .agg(F.count("*").alias("actual_count"))
    )


def _weighted_weekday_counts(cutoff: date, history_days: int) -> list[float]:
    """Sum the decay weights of all days in the history window, by weekday."""
    totals = [0.0 for _ in _WEEKDAYS]
    for age in range(1, history_days + 1):
        totals[(cutoff.weekday() - age) % 7] += 0.5 ** (age / HALF_LIFE_DAYS)
    return totals


def fit_rates(pickups: DataFrame, cutoff: date) -> DataFrame:
    """Estimate each hub's pickup `rates` by weekday and its unweighted daily mean, `flat_count`."""
    age = F.datediff(F.lit(cutoff), "pickup_day")
    count = F.col("actual_count")
    weighted_count = count * F.pow(0.5, age / HALF_LIFE_DAYS)
    by_weekday = [
        F.sum(F.when(F.weekday("pickup_day") == weekday, weighted_count).otherwise(0.0))
        for weekday in _WEEKDAYS
    ]
    training = pickups.filter(age > 0)
    history_days, *pooled = training.agg(F.max(age), *by_weekday).first()
    if not any(pooled):
        history_days = history_days or 1
        pooled = [1.0 for _ in _WEEKDAYS]
    total = F.sum(weighted_count)
    flat_count = F.sum(count) / history_days
    rates = []
    for hub_count, pooled_count, days in zip(
        by_weekday, pooled, _weighted_weekday_counts(cutoff, history_days)
    ):
        share = (hub_count + PRIOR_BOOKINGS * pooled_count / sum(pooled)) / (
            total + PRIOR_BOOKINGS
        )
        rates.append(total * share / days if days else flat_count)
    return training.groupBy("hub").agg(
        F.array(*rates).alias("rates"), flat_count.alias("flat_count")
    )


def forecast_demand(
    portal: DataFrame, cutoff: date, days: int, folder: str
) -> DataFrame:
    """Return forecast and actual pickups per hub for `days` days starting at the cutoff.

    The model, its squared error and that of the daily mean baseline are saved under `folder`.
    """
    pickups = materialize(count_daily_pickups(portal))
    horizon = F.sequence(F.lit(cutoff), F.lit(cutoff + timedelta(days=days - 1)))
    forecast = (
        save_version(fit_rates(pickups, cutoff), f"{folder}/model")
        .withColumn("pickup_day", F.explode(horizon))
        .withColumn("forecast_count", F.get("rates", F.weekday("pickup_day")))
        .join(pickups, ["hub", "pickup_day"], "left")
        .fillna(0, ["actual_count"])
    )
    errors = forecast.agg(
        F.sum((F.col("forecast_count") - F.col("actual_count")) ** 2).alias(
            "model_squared_error"
        ),
        F.sum((F.col("flat_count") - F.col("actual_count")) ** 2).alias(
            "flat_squared_error"
        ),
    )
    save_version(errors, f"{folder}/quality")
    return forecast.select("hub", "pickup_day", "actual_count", "forecast_count")
