"""Split bookings into training and holdout sets by entry date, and compute evaluation metrics."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_entry_time(
    bookings: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split bookings into (before, on or after) the cutoff, dropping those with no entry time."""
    is_before_cutoff = F.col("booking_on") < F.lit(cutoff)
    return bookings.filter(is_before_cutoff), bookings.filter(~is_before_cutoff)


def evaluate_probabilities(
    scored: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row of metrics: count, positive rate, mean probability, log loss and ROC AUC."""
    predictions = scored.select(
        F.col(label_col).cast("double").alias("label"), F.col(probability_col)
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol=probability_col, numBins=0
    ).evaluate(predictions)
    likelihood = F.when(F.col("label") == 1, F.col(probability_col)).otherwise(
        1 - F.col(probability_col)
    )
    return predictions.agg(
        F.count("*").alias("bookings"),
        F.avg("label").alias("actual_share"),
        F.avg(probability_col).alias("mean_probability"),
        F.avg(-F.log(likelihood)).alias("log_loss"),
        F.when(F.min("label") < F.max("label"), auc).alias("roc_area"),
    )
