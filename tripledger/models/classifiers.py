"""Binary classifiers that predict BTC payment mode and cancellation for bookings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.bookings import is_btc, is_cancelled
from tripledger.functions.periods import seconds_between
from tripledger.functions.text import fold
from tripledger.models.evaluation import evaluate_probabilities, split_by_entry_time
from tripledger.models.odds import Factor, OddsModel
from tripledger.sources.stored import save_version


def _normalize_category(column: str) -> Column:
    return F.nullif(fold(column), F.lit(""))


def _train_and_score(
    bookings: DataFrame,
    factors: Sequence[Factor],
    label_col: str,
    probability_col: str,
    cutoff: date,
    folder: str,
) -> DataFrame:
    training, holdout = split_by_entry_time(bookings, cutoff)
    model = OddsModel(factors, f"{folder}/model")
    model.fit(training, F.col(label_col))
    scores = model.score(holdout, probability_col).select(
        "booking_id", label_col, probability_col
    )
    saved_scores = save_version(scores, f"{folder}/scores")
    save_version(
        evaluate_probabilities(saved_scores, label_col, probability_col),
        f"{folder}/quality",
    )
    return saved_scores


def score_payment_modes(portal: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Predict BTC probability for bookings entered on or after the cutoff, training on earlier ones.

    The payment mode depends on the client's terms; the booker is a proxy when the client is blank
    or mistyped. The model, scores and evaluation metrics are saved under `folder`.
    """
    factors = [
        Factor("client", _normalize_category("corporate"), prior_bookings=2),
        Factor("booker", _normalize_category("booker_name"), prior_bookings=10),
    ]
    labelled = portal.filter("payment_mode != ''").withColumn("is_btc", is_btc())
    return _train_and_score(
        labelled, factors, "is_btc", "btc_probability", cutoff, folder
    )


def score_cancellations(portal: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Predict cancellation probability for bookings entered on or after the cutoff.

    Cancellation rates rise with lead time and vary by trip type and client. The model, scores and
    evaluation metrics are saved under `folder`.
    """
    lead_hours = seconds_between(F.col("booking_on"), F.col("cab_required_on")) / 3600
    lead_time_bucket = F.when(lead_hours < 1, 0).otherwise(F.floor(F.log2(lead_hours)))
    factors = [
        Factor("lead_time", lead_time_bucket, prior_bookings=20),
        Factor("kind_of_trip", _normalize_category("run"), prior_bookings=20),
        Factor("client", _normalize_category("corporate"), prior_bookings=50),
    ]
    labelled = portal.withColumn("is_cancelled", is_cancelled())
    return _train_and_score(
        labelled, factors, "is_cancelled", "cancel_probability", cutoff, folder
    )
