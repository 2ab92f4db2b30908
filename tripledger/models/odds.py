"""A binary classifier in which each categorical factor, such as the client, shifts the log-odds.

Factors are fitted sequentially, each to the residuals of the previous ones. Each factor needs one
aggregation and is stored as a table, so there is no limit on its cardinality.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.operators.skew import skew_join
from tripledger.sources.folders import materialize
from tripledger.sources.stored import read_latest_version, save_version

# Log-odds are clipped to this magnitude, which corresponds to odds of about 20,000 to 1.
MAX_LOG_ODDS = 10.0


@dataclass(frozen=True, eq=False)
class Factor:
    """A categorical booking feature. Null or unseen levels leave the log-odds unchanged.

    `prior_bookings` is a pseudo-count that smooths rare levels towards their expected rate.
    """

    name: str
    level: Column
    prior_bookings: float


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _probability() -> Column:
    log_odds = F.greatest(
        F.least("_log_odds", F.lit(MAX_LOG_ODDS)), F.lit(-MAX_LOG_ODDS)
    )
    return 1 / (1 + F.exp(-log_odds))


def _apply_factor_shifts(df: DataFrame, factor: Factor, shifts: DataFrame) -> DataFrame:
    log_odds = F.col("_log_odds") + F.coalesce("shift", F.lit(0.0))
    joined = skew_join(df, shifts, [factor.name], "left")
    return joined.withColumn("_log_odds", log_odds).drop("shift")


class OddsModel:
    """An additive log-odds model over the given factors, saved under `folder`."""

    def __init__(self, factors: Sequence[Factor], folder: str):
        self.factors = factors
        self.folder = folder
        self._levels = {factor.name: factor.level for factor in factors}

    def fit(self, training: DataFrame, label: Column) -> None:
        """Fit the model with the boolean `label` column as the target, and save it."""
        group_counts = materialize(
            training.withColumns(self._levels)
            .groupBy(*self._levels)
            .agg(F.count("*").alias("bookings"), F.count_if(label).alias("positives"))
        )
        bookings = F.sum("bookings")
        positives = F.sum("positives")
        base_rate = F.coalesce((positives + 0.5) / (bookings + 1), F.lit(0.5))
        base_rate_df = save_version(
            group_counts.agg(base_rate.alias("share")), f"{self.folder}/base"
        )
        group_counts = self._started(group_counts, base_rate_df)
        for factor in self.factors:
            expected = F.sum(F.col("bookings") * _probability()) / bookings
            prior = factor.prior_bookings
            shift = _logit(
                (positives + prior * expected) / (bookings + prior)
            ) - _logit(expected)
            non_null_groups = group_counts.filter(F.col(factor.name).isNotNull())
            shifts = non_null_groups.groupBy(factor.name).agg(shift.alias("shift"))
            group_counts = _apply_factor_shifts(
                group_counts,
                factor,
                save_version(shifts, f"{self.folder}/{factor.name}"),
            )

    def score(self, bookings: DataFrame, output_col: str) -> DataFrame:
        """Add the saved model's positive-class probability, which is strictly between 0 and 1."""
        spark = bookings.sparkSession
        base_rate_df = read_latest_version(spark, f"{self.folder}/base")
        scored = self._started(bookings.withColumns(self._levels), base_rate_df)
        for factor in self.factors:
            scored = _apply_factor_shifts(
                scored,
                factor,
                read_latest_version(spark, f"{self.folder}/{factor.name}"),
            )
        return scored.withColumn(output_col, _probability()).drop(
            "_log_odds", *self._levels
        )

    @staticmethod
    def _started(df: DataFrame, base_rate_df: DataFrame) -> DataFrame:
        base_rate = base_rate_df.first().share
        return df.withColumn("_log_odds", F.lit(math.log(base_rate / (1 - base_rate))))
