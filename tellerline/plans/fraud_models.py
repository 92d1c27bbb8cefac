"""Predict the fraud probability of card payments with a trained model."""

import math
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.functions import fraud
from tellerline.functions.times import DAY, HOUR, epoch_micros, instant
from tellerline.operators.lookups import union_by_name
from tellerline.operators.movements import with_fraud_label
from tellerline.operators.timelines import RangeSum, with_sliding_sums
from tellerline.sources.scratch import kept
from tellerline.sources.tables import Bank, Source

DEFAULT_TRAINING_END = datetime(2025, 3, 1, tzinfo=UTC)
NIGHT_END_HOUR = 6

# Point-in-time features: sliding-window sums over the card's strictly earlier payments.
_CARD_HISTORY_FEATURES = {
    "tries_in_hour": RangeSum("one", -HOUR, -1),
    "tries_in_day": RangeSum("one", -DAY, -1),
    "tries_in_month": RangeSum("one", -30 * DAY, -1),
    "abroad_in_month": RangeSum("abroad", -30 * DAY, -1),
    "size_in_month": RangeSum("size", -30 * DAY, -1),
}
# Log amounts (the "size" column) are summed as integer thousandths, so the result does not depend on row order.
_SIZE_UNIT = 1000


def fraud_classifier(
    spark: SparkSession, source: Source, training_end: datetime = DEFAULT_TRAINING_END
) -> DataFrame:
    """Train a logistic regression on labelled payments before ``training_end`` and score all payments from then on.

    Features come from the payment's own fields and its card's earlier payments, never from a status or label.
    """
    bank, features = Bank(spark, source), _features()
    featurized = kept(
        _with_card_history(
            bank.card_transactions.where("time_stamp IS NOT NULL")
        ).select(
            "id",
            "time_stamp",
            *(expr.cast("double").alias(name) for name, expr in features.items())
        )
    )
    in_training = F.col("time_stamp") < instant(epoch_micros(training_end))
    training_data = with_fraud_label(featurized.where(in_training), bank).where(
        "is_fraud IS NOT NULL"
    )
    log_odds = _fit_log_odds(
        kept(training_data.selectExpr("double(is_fraud) AS label", *features)),
        list(features),
    )
    return featurized.where(~in_training).select(
        F.col("id").alias("payment_id"),
        (1 / (1 + F.exp(-log_odds))).alias("fraud_probability"),
    )


def _with_card_history(payments: DataFrame) -> DataFrame:
    log_amount = F.log1p(F.abs(F.coalesce("transfer_value", F.lit(0)).cast("double")))
    payments = payments.withColumns(
        {
            "one": F.lit(1),
            "abroad": fraud.abroad().cast("int"),
            "size": (log_amount * _SIZE_UNIT).cast("int"),
        }
    )
    with_history = with_sliding_sums(
        payments.where("card_num IS NOT NULL"),
        "card_num",
        "time_stamp",
        "id",
        **_CARD_HISTORY_FEATURES
    )
    return union_by_name([with_history, payments.where("card_num IS NULL")]).fillna(
        0, list(_CARD_HISTORY_FEATURES)
    )


def _features() -> dict[str, Column]:
    log_amount = F.col("size") / _SIZE_UNIT
    monthly_attempts = F.col("tries_in_month")
    log_amount_deviation = F.coalesce(
        log_amount - F.try_divide("size_in_month", monthly_attempts) / _SIZE_UNIT,
        F.lit(0),
    )
    return {
        "abroad": F.col("abroad"),
        "newly_abroad": F.col("abroad")
        * (1 - F.col("abroad_in_month") / (monthly_attempts + 1)),
        "without_code": fraud.without_code(),
        "in_person": fraud.in_person(),
        "at_night": F.hour("time_stamp") < NIGHT_END_HOUR,
        "size": log_amount,
        "oversize": log_amount_deviation,
        "odd_size": F.abs(log_amount_deviation),
        "refund": (F.col("transfer_value") < 0).eqNullSafe(True),
        "hourly_burst": F.log1p(F.col("tries_in_hour") / (1 + monthly_attempts / 30)),
        "daily_burst": F.log1p(F.col("tries_in_day") / (1 + monthly_attempts / 30)),
        "card_use": F.log1p(monthly_attempts),
    }


def _fit_log_odds(training_data: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the model and return its log-odds as a column expression. Use the smoothed fraud rate if a class is missing."""
    fraud_count, non_fraud_count = training_data.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not (fraud_count and non_fraud_count):
        return F.lit(math.log((fraud_count + 1) / (non_fraud_count + 1)))
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        training_data
    )
    model = LogisticRegression(regParam=2 / (fraud_count + non_fraud_count)).fit(
        assembled
    )
    weights = model.coefficients.toArray().tolist()
    return model.intercept + sum(
        weight * F.col(name) for weight, name in zip(weights, feature_cols)
    )
