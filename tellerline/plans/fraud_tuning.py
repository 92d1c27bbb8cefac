"""Tune the fraud score's thresholds and weights on card payments labelled by manual review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.functions import fraud
from tellerline.functions.columns import all_not_null
from tellerline.functions.money import available_funds, safe_divide, total
from tellerline.operators.lookups import join_lookup, union_by_name
from tellerline.operators.movements import with_fraud_label, with_card_payer
from tellerline.operators.regression import fit_logistic
from tellerline.operators.velocity import spending_before
from tellerline.settings import FraudSettings
from tellerline.sources.scratch import ScratchFolder
from tellerline.sources.tables import Bank, Source

_SETTING_TYPE = "decimal(3,2)"


def fraud_threshold_backtest(
    spark: SparkSession,
    source: Source,
    velocity_gates: Sequence[float] = (0.0, 0.3, 0.6),
    fraud_thresholds: Sequence[float] = (0.5, 0.75, 1.0, 1.5, 2.0),
    settings: FraudSettings = FraudSettings(),
) -> DataFrame:
    """Compute the confusion matrix for each combination of velocity gate and fraud threshold.

    Weights come from ``settings``; spot checks are not applied.
    """
    scored = _get_scorable_labelled_payments(Bank(spark, source)).select(
        "is_fraud",
        "amount",
        fraud.base_score(settings).alias("base_score"),
        (settings.velocity_weight * fraud.velocity()).alias("velocity"),
    )
    is_flagged = F.expr(
        "IF(base_score > gate, base_score + velocity, base_score) > threshold"
    )
    is_fraud = F.col("is_fraud")
    # An unlabelled placeholder row keeps every combination of settings in the output without affecting the counts.
    return (
        union_by_name([scored, spark.range(1)])
        .withColumn("gate", F.explode(F.lit(list(map(float, velocity_gates)))))
        .withColumn("threshold", F.explode(F.lit(list(map(float, fraud_thresholds)))))
        .groupBy("gate", "threshold")
        .agg(
            F.col("gate").cast(_SETTING_TYPE).alias("velocity_gate"),
            F.col("threshold").cast(_SETTING_TYPE).alias("fraud_threshold"),
            F.count_if(is_flagged & is_fraud).alias("caught"),
            F.count_if(is_flagged & ~is_fraud).alias("false_alarms"),
            F.count_if(~is_flagged & is_fraud).alias("missed"),
            F.count_if(~is_flagged & ~is_fraud).alias("cleared"),
            total("amount", is_flagged & is_fraud).alias("caught_value"),
        )
        .drop("gate", "threshold")
    )


def fit_fraud_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the score's four weights and an intercept using ridge logistic regression.

    Return an empty DataFrame unless both classes are present.
    """
    terms = {
        "cvc": fraud.without_code(),
        "location": fraud.abroad(),
        "amount": _clip(safe_divide("amount", "funds"), 0, 1),
        "velocity": _clip(fraud.velocity(), -1, 5),
        "intercept": F.lit(1),
    }
    with ScratchFolder(spark, "training") as scratch:
        features = (expr.cast("double").alias(term) for term, expr in terms.items())
        training_data = scratch.keep(
            _get_scorable_labelled_payments(Bank(spark, source)).select(
                "is_fraud", *features
            )
        )
        row_count, fraud_count = training_data.agg(
            F.count("*"), F.count_if("is_fraud")
        ).first()
        penalties = [float(term != "intercept") for term in terms]
        weights = (
            fit_logistic(training_data, "is_fraud", list(terms), penalties)
            if 0 < fraud_count < row_count
            else []
        )
    weights_by_term = F.map_from_arrays(
        F.lit(list(terms)[: len(weights)]), F.lit(weights)
    ).cast("map<string, double>")
    training_rows = F.lit(row_count).cast("bigint").alias("training_rows")
    return spark.range(1).select(
        F.explode(weights_by_term).alias("term", "weight"), training_rows
    )


def _get_scorable_labelled_payments(bank: Bank) -> DataFrame:
    """Return labelled payments with a non-null ``amount`` and positive stored ``funds``, plus their card's prior spending."""
    payments = with_fraud_label(spending_before(bank.card_transactions), bank)
    payments = with_card_payer(
        payments.where(all_not_null("is_fraud", "transfer_value")), bank
    )
    funded_payments = join_lookup(
        payments, "payer_account", bank.accounts, funds=available_funds()
    ).where("funds > 0")
    return funded_payments.withColumnRenamed("transfer_value", "amount")


def _clip(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
