"""Approximate distinct counts and quantiles of recorded payments, using mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.functions.columns import all_not_null
from tellerline.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from tellerline.functions.times import truncate_to_month
from tellerline.operators.movements import get_movements
from tellerline.sources.tables import Bank, Source
from tellerline.statuses import accepted

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
ACTIVE_CARD_WINDOW_DAYS = (1, 7, 30)
AMOUNT_PERCENTILES = (50, 90, 99)


def approx_merchant_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct paying cards per merchant and month. Rows with a null ``month_start`` cover all months."""
    payments = _get_accepted_card_payments(Bank(spark, source)).where(
        all_not_null("merchant_account_id")
    )
    return (
        _build_card_sketches(
            payments,
            F.col("merchant_account_id"),
            truncate_to_month("time_stamp").alias("month"),
        )
        .withColumn("month_start", F.explode(F.array("month", F.lit(None))))
        .groupBy("merchant_account_id", "month_start")
        .agg(
            F.sum("payments").alias("payments"),
            F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("approx_cards"),
        )
    )


def approx_rolling_active_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct paying cards for each day and for the 7-day and 30-day windows ending on that day."""

    def estimate_active_cards(window_days: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < window_days, F.col("cards")))
        )

    return (
        _build_card_sketches(
            _get_accepted_card_payments(Bank(spark, source)),
            F.to_date("time_stamp").alias("day"),
        )
        .withColumn(
            "age",
            F.explode(F.sequence(F.lit(0), F.lit(max(ACTIVE_CARD_WINDOW_DAYS) - 1))),
        )
        .groupBy(F.date_add("day", "age").alias("payment_day"))
        .agg(
            F.sum(F.expr("IF(age = 0, payments, NULL)")).alias("payments"),
            *(
                estimate_active_cards(days).alias(f"cards_{days}d")
                for days in ACTIVE_CARD_WINDOW_DAYS
            ),
        )
        .where(all_not_null("payments"))
    )


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of amounts per movement kind and status, for setting limits and weights."""
    probabilities = [percentile / 100 for percentile in AMOUNT_PERCENTILES]
    amount_stats = (
        get_movements(Bank(spark, source), find_card_payers=False)
        .where(all_not_null("amount"))
        .groupBy("kind", "status")
        .agg(
            F.count("*").alias("row_count"),
            F.min("amount").alias("min_amount"),
            F.percentile_approx(
                F.col("amount").cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias("quantiles"),
            F.max("amount").alias("max_amount"),
        )
    )

    def get_quantile(index: int) -> Column:
        """Return a quantile clamped to the observed range, since the sketch's doubles can round huge amounts out of range."""
        return F.greatest(
            "min_amount",
            F.least(F.col("quantiles")[index].cast(TOTAL_TYPE), "max_amount"),
        ).cast(AMOUNT_TYPE)

    quantiles = (
        get_quantile(index).alias(f"p{percentile}")
        for index, percentile in enumerate(AMOUNT_PERCENTILES)
    )
    return amount_stats.select(
        "kind", "status", "row_count", "min_amount", *quantiles, "max_amount"
    )


def _get_accepted_card_payments(bank: Bank) -> DataFrame:
    return bank.card_transactions.where(
        accepted() & all_not_null("card_num", "time_stamp")
    )


def _build_card_sketches(payments: DataFrame, *group_keys: Column) -> DataFrame:
    card_sketch = F.hll_sketch_agg("card_num", SKETCH_BITS)
    return payments.groupBy(*group_keys).agg(
        F.count("*").alias("payments"), card_sketch.alias("cards")
    )
