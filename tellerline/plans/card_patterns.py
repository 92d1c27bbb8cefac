"""Per-card patterns in recorded payments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.functions.columns import all_not_null
from tellerline.functions.fraud import in_person, velocity
from tellerline.functions.times import DAY, HOUR, MINUTE, SECOND, epoch_micros, span
from tellerline.operators.lookups import semi_join
from tellerline.operators.ordered import SlicedOrdering, last_before
from tellerline.operators.timelines import asof_join, with_session_start
from tellerline.operators.velocity import (
    SPEND_COLUMNS,
    spends_from_transactions,
    spending_at,
    spending_before,
)
from tellerline.settings import DEFAULT_AS_OF
from tellerline.sources.scratch import kept
from tellerline.sources.tables import Bank, Source
from tellerline.statuses import Status, accepted, has_status

MAX_GUESS_GAP = 10 * MINUTE
MIN_GUESSES = 3
BREAK_IN_WINDOW = HOUR
COUNTRY_HOP_WINDOW = 2 * HOUR
RETRY_WINDOW = DAY


def card_velocity(spark: SparkSession, source: Source) -> DataFrame:
    """For each timestamped payment, compare the card's spending in the previous 3 days with the 30 days before that."""
    return spending_before(Bank(spark, source).card_transactions).select(
        F.col("id").alias("payment_id"),
        "card_num",
        *SPEND_COLUMNS,
        velocity().alias("velocity")
    )


def velocity_as_of(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each card's spending velocity as the fraud check would compute it at ``as_of``."""
    bank = Bank(spark, source)
    spending = spending_at(
        spends_from_transactions(bank.card_transactions), epoch_micros(as_of)
    )
    return (
        bank.cards.select("card_num")
        .join(spending, "card_num", "left")
        .fillna(0)
        .withColumn("velocity", velocity())
    )


def credential_guessing_bursts(spark: SparkSession, source: Source) -> DataFrame:
    """Find bursts of wrong PINs or security codes per card, and whether a payment was accepted during or soon after."""
    payments = Bank(spark, source).card_transactions.where(
        all_not_null("card_num", "time_stamp")
    )
    bursts = kept(
        with_session_start(
            payments.where(has_status(Status.WRONG_CODE)),
            "card_num",
            "time_stamp",
            "id",
            MAX_GUESS_GAP,
        )
        .groupBy("card_num", "started_at")
        .agg(
            F.max("time_stamp").alias("ended_at"),
            F.count("*").alias("attempts"),
            F.count_distinct("merchant_account_id").alias("merchants"),
            F.count_distinct(F.struct("pin", "cvc1", "cvc2")).alias("codes_tried"),
        )
        .where(F.col("attempts") >= MIN_GUESSES)
    )
    accepted_payments = semi_join(
        payments.where(accepted()), bursts, ["card_num"]
    ).selectExpr(
        "card_num", "id", "unix_micros(time_stamp) AS at", "time_stamp AS match"
    )
    bursts_with_cutoff = bursts.withColumn(
        "at", F.unix_micros("ended_at") + BREAK_IN_WINDOW + 1
    )
    return asof_join(
        bursts_with_cutoff, accepted_payments, ["card_num"], ["at", "id"]
    ).selectExpr(*bursts.columns, "(match > started_at) IS TRUE AS broke_in")


def country_hops(spark: SparkSession, source: Source) -> DataFrame:
    """Find consecutive card-present payments in different countries within two hours, a sign of a cloned card."""
    card_present = (
        Bank(spark, source)
        .card_transactions.where(all_not_null("card_num", "time_stamp"))
        .where(in_person() & F.col("location_code").rlike(r"\A *[A-Za-z]{2} *\z"))
        .withColumns(
            {"country": F.upper(F.trim("location_code")), "accepted": accepted()}
        )
    )
    gap = span("before.time_stamp", "time_stamp")
    return (
        SlicedOrdering(card_present, ["card_num"], ["time_stamp", "id"])
        .annotate(
            card_present,
            before=last_before(F.struct("id", "time_stamp", "country", "accepted")),
        )
        .where(F.expr("country <> before.country") & (gap <= COUNTRY_HOP_WINDOW))
        .withColumn("gap_seconds", gap / SECOND)
        .selectExpr(
            "id AS payment_id",
            "before.id AS previous_id",
            "card_num",
            "before.country AS from_country",
            "country AS to_country",
            "gap_seconds",
            "before.accepted AND accepted AS both_accepted",
        )
    )


def declined_then_retried(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payment declined for insufficient funds or a wrong code, with its first accepted retry, if any.

    A retry has the same card, merchant and amount, and occurs within a day of the decline.
    """
    join_keys = ["card_num", "merchant_account_id", "transfer_value"]
    payments = Bank(spark, source).card_transactions.where(
        all_not_null(*join_keys, "time_stamp")
    )
    # Reverse the timestamp and id order so that the backward as-of join finds the next accepted payment.
    payments = payments.withColumn("countdown", -F.unix_micros("time_stamp"))
    declined_payments = payments.where(
        has_status(Status.INSUFFICIENT_FUNDS, Status.WRONG_CODE)
    )
    accepted_payments = payments.where(accepted()).select(
        *join_keys,
        "countdown",
        F.bitwise_not("id").alias("falling_id"),
        F.struct("id", "time_stamp").alias("match")
    )
    retry_delay = span("time_stamp", "match.time_stamp")
    return asof_join(
        declined_payments,
        accepted_payments,
        join_keys,
        ["countdown", "falling_id", "id"],
    ).select(
        F.col("id").alias("payment_id"),
        "status",
        "transfer_value",
        F.when(retry_delay <= RETRY_WINDOW, F.col("match.id")).alias("retry_id"),
        F.when(retry_delay <= RETRY_WINDOW, retry_delay / SECOND).alias("wait_seconds"),
    )
