"""Merchant settlement and fraud risk reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerline.functions.columns import all_not_null
from tellerline.functions.money import TOTAL_TYPE, total
from tellerline.functions.times import DAY, truncate_to_month, span
from tellerline.operators.lookups import join_lookup
from tellerline.operators.movements import with_fraud_label
from tellerline.operators.ordered import with_rank
from tellerline.sources.scratch import kept
from tellerline.sources.tables import Bank, Source
from tellerline.statuses import Status, accepted, declined, flagged, has_status

MIN_RANKED_ATTEMPTS = 20
EXPOSURE_WINDOW = 14 * DAY
MIN_EXPOSED_VICTIMS = 3

_MERCHANT_KEY = "merchant_account_id"


def merchant_daily_settlement(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales, refunds, declines and the net amount due per merchant and day, with a month-to-date net."""
    bank = Bank(spark, source)
    value = F.col("transfer_value")
    is_sale = accepted() & (value > 0)
    is_refund = accepted() & (value < 0)
    daily_totals = (
        bank.card_transactions.where(all_not_null(_MERCHANT_KEY, "time_stamp"))
        .groupBy(_MERCHANT_KEY, F.to_date("time_stamp").alias("sale_day"))
        .agg(
            F.count_if(is_sale).alias("sale_count"),
            total(value, is_sale).alias("gross"),
            F.count_if(is_refund).alias("refund_count"),
            total(-value, is_refund).alias("refunded"),
            total(value, accepted()).alias("net"),
            F.count_if(declined()).alias("declines"),
        )
    )
    month_to_date_window = Window.partitionBy(
        _MERCHANT_KEY, truncate_to_month("sale_day")
    ).orderBy("sale_day")
    return join_lookup(
        daily_totals, _MERCHANT_KEY, bank.accounts, active="active"
    ).select(
        *daily_totals.columns,
        F.sum("net").over(month_to_date_window).cast(TOTAL_TYPE).alias("month_to_date"),
        F.expr("active IS TRUE AS payable"),
    )


def merchant_risk_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank merchants with at least 20 attempts by their rate of fraud flags, wrong codes and unknown cards."""
    merchant_stats = kept(
        Bank(spark, source)
        .card_transactions.where(all_not_null(_MERCHANT_KEY))
        .groupBy(_MERCHANT_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(flagged()).alias("flagged"),
            F.count_if(has_status(Status.WRONG_CODE)).alias("bad_codes"),
            F.count_if(has_status(Status.UNKNOWN_CARD)).alias("unknown_cards"),
            total("transfer_value", flagged()).alias("flagged_value"),
        )
        .where(F.col("attempts") >= MIN_RANKED_ATTEMPTS)
        .withColumn(
            "risk_rate", F.expr("(flagged + bad_codes + unknown_cards) / attempts")
        )
    )
    return with_rank(merchant_stats, "risk_rank", "risk_rate", _MERCHANT_KEY).select(
        _MERCHANT_KEY,
        "attempts",
        "flagged",
        "bad_codes",
        "unknown_cards",
        "risk_rate",
        "risk_rank",
        "flagged_value",
    )


def common_point_of_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Find likely breached merchants: those paid by many cards in the two weeks before their first confirmed fraud.

    ``lift`` is the share of such victims among a merchant's cards divided by the share of victims among all cards.
    """
    bank = Bank(spark, source)
    transactions = bank.card_transactions.where(all_not_null("card_num", "time_stamp"))
    fraud_transactions = with_fraud_label(transactions, bank).where("is_fraud")
    victim_cards = kept(
        fraud_transactions.groupBy("card_num").agg(F.min("time_stamp").alias("onset"))
    )
    suspect_merchants = kept(
        transactions.where(accepted() & F.isnotnull(_MERCHANT_KEY))
        .join(victim_cards, "card_num", "left")
        .groupBy(_MERCHANT_KEY, "card_num")
        .agg(
            F.bool_or(span("time_stamp", "onset").between(1, EXPOSURE_WINDOW)).alias(
                "exposed"
            )
        )
        .groupBy(_MERCHANT_KEY)
        .agg(
            F.count_if("exposed").alias("exposed_victims"),
            F.count("*").alias("cards_seen"),
        )
        .where(F.col("exposed_victims") >= MIN_EXPOSED_VICTIMS)
        .withColumn("exposure", F.expr("exposed_victims / cards_seen"))
    )
    card_count = bank.card_transactions.agg(F.count_distinct("card_num")).scalar()
    lift = F.col("exposure") / (victim_cards.agg(F.count("*")).scalar() / card_count)
    return with_rank(
        suspect_merchants, "suspect_rank", "exposure", _MERCHANT_KEY
    ).select(
        _MERCHANT_KEY,
        "exposed_victims",
        "cards_seen",
        lift.alias("lift"),
        "suspect_rank",
    )
