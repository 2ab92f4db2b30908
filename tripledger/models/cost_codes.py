"""Suggest cost codes by weighted voting: each feature value votes for its most frequent code."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.models.evaluation import split_by_entry_time
from tripledger.operators.skew import skew_join
from tripledger.sources.stored import read_latest_version, save_version

# Values that agents enter when they do not know the code.
PLACEHOLDER_CODES = ("", "TBD")

# Feature columns and their voting weights.
FEATURE_WEIGHTS = {
    "traveller": 1.0,
    "employee_id": 1.0,
    "email": 1.0,
    "mobile": 1.0,
    "booker_name": 0.5,
    "corporate": 0.05,
}

# A constant feature votes for the most frequent code overall, so every booking gets a vote.
_FALLBACK_WEIGHT = 0.01


def has_usable_code() -> Column:
    """Return a condition that is true when the entered cost code is not a placeholder."""
    return ~F.upper("cost_code").isin(*PLACEHOLDER_CODES)


def _extract_features(bookings: DataFrame) -> DataFrame:
    def build_feature(name: str, value: Column, weight: float) -> Column:
        fields = (
            F.lit(name).alias("clue"),
            value.alias("value"),
            F.lit(weight).alias("weight"),
        )
        return F.struct(*fields)

    features = [
        build_feature(column, F.lower(column), weight)
        for column, weight in FEATURE_WEIGHTS.items()
    ]
    features.append(build_feature("fallback", F.lit("any"), _FALLBACK_WEIGHT))
    exploded = bookings.select("booking_id", "cost_code", F.inline(F.array(*features)))
    return exploded.filter("value != ''")


def _top_scoring_code(code_col: str, score_col: str) -> Column:
    """Return the code with the highest score, breaking ties in ascending code point order."""
    return F.min_by(
        code_col,
        F.when(F.col(code_col).isNotNull(), F.struct(-F.col(score_col), code_col)),
    )


def fit_voting_model(training: DataFrame) -> DataFrame:
    """Return each feature value's most frequent `code` and its smoothed frequency, `support`."""
    support = F.max("count") / (F.sum("count") + 1)
    return (
        _extract_features(training.filter(has_usable_code()))
        .groupBy("clue", "value", "cost_code")
        .count()
        .groupBy("clue", "value")
        .agg(
            _top_scoring_code("cost_code", "count").alias("code"),
            support.alias("support"),
        )
    )


def predict_cost_codes(bookings: DataFrame, model: DataFrame) -> DataFrame:
    """Return each booking's top-voted code, with its share of the total weight as `confidence`."""
    total_weight = sum(FEATURE_WEIGHTS.values()) + _FALLBACK_WEIGHT
    return (
        skew_join(_extract_features(bookings), model, ["clue", "value"], "left")
        .groupBy("booking_id", "cost_code", "code")
        .agg(F.sum(F.col("weight") * F.col("support") / total_weight).alias("share"))
        .groupBy("booking_id", "cost_code")
        .agg(
            _top_scoring_code("code", "share").alias("suggested_code"),
            F.coalesce(F.max("share"), F.lit(0.0)).alias("confidence"),
        )
    )


def suggest_cost_codes(bookings: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Suggest cost codes for bookings entered on or after the cutoff, training on earlier ones.

    The model, suggestions and accuracy are saved under `folder`.
    """
    training, holdout = split_by_entry_time(bookings, cutoff)
    save_version(fit_voting_model(training), f"{folder}/model")
    model = read_latest_version(bookings.sparkSession, f"{folder}/model")
    suggestions = save_version(predict_cost_codes(holdout, model), f"{folder}/scores")
    is_correct = F.col("suggested_code").eqNullSafe(F.col("cost_code"))
    metrics = suggestions.filter(has_usable_code()).agg(
        F.count("*").alias("bookings"), F.avg(is_correct.cast("int")).alias("accuracy")
    )
    save_version(metrics, f"{folder}/quality")
    return suggestions
