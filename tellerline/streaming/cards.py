"""Streaming jobs for card payments.

State is stored in tables rather than as a single value per card, so that a hot key (a card with a large
share of all payments) is still distributed across many tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.formats import CARD_PAYMENT
from tellerline.functions.columns import all_not_null
from tellerline.functions.fraud import abroad, given, in_person, velocity
from tellerline.functions.money import available_funds, total
from tellerline.functions.times import DAY, MINUTE, SECOND, instant, period, span
from tellerline.operators.decoding import decode_pending_messages
from tellerline.operators.incremental import Batch, MessageJob
from tellerline.operators.lookups import join_lookup, semi_join
from tellerline.operators.narrowing import narrowed_to
from tellerline.operators.timelines import asof_join
from tellerline.operators.velocity import (
    SPEND_COLUMNS,
    spends_from_messages,
    spends_from_transactions,
    with_spending_on_arrival,
    is_within_lookback,
)
from tellerline.sources.table_store import TableChange, Transaction
from tellerline.sources.tables import Bank, Source
from tellerline.streaming.runner import replay

SESSION_GAP = 30 * MINUTE
# A payment is sessionized only if its event time is within this tolerance of its arrival time.
CLOCK_TOLERANCE = DAY
REFUND_WINDOW = 7 * DAY


class CardJob(MessageJob):
    """Base class for jobs over pending card payments, projected to the columns in ``fields``."""

    fields: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, source: Source, output: str | None = None
    ) -> None:
        super().__init__(spark, output)
        self.bank = Bank(spark, source)

    def select(self, deliveries: DataFrame) -> DataFrame:
        return decode_pending_messages(deliveries, CARD_PAYMENT).select(
            "message_id", "arrived_at", *self.fields
        )


class CardVelocity(CardJob):
    """Computes card velocity at each payment's arrival time. Spending state is seeded from historical payments."""

    handled_table = "velocities"
    fields = ("card_num", "amount", "time_stamp")

    def apply(self, batch: Batch, transaction: Transaction) -> None:
        payments = batch.messages.where(all_not_null("card_num"))
        spend_history = self.store.read(
            "card_spending", spends_from_transactions(self.bank.card_transactions)
        )
        velocities = with_spending_on_arrival(
            payments, payments, spend_history, batch
        ).select("message_id", "card_num", *SPEND_COLUMNS, velocity().alias("velocity"))
        retention_filter = is_within_lookback(batch.arrivals[0])
        transaction.write(
            TableChange(self.handled_table, velocities),
            self.store.merge(
                "card_spending",
                spends_from_messages(payments),
                opening=spend_history,
                keep=retention_filter,
            ),
        )


class ReviewFeed(CardJob):
    """Enriches payments with account, owner and merchant attributes, dropping CVCs and masking the card number."""

    handled_table = "enriched_payments"
    fields = ("card_num", "payee_account", "amount", "cvc1", "cvc2")

    def select(self, deliveries: DataFrame) -> DataFrame:
        channel = (
            F.when(in_person(), "in_person")
            .when(given("cvc2"), "online")
            .otherwise("no_code")
        )
        return (
            super()
            .select(deliveries)
            .withColumn("channel", channel)
            .drop("cvc1", "cvc2")
        )

    def apply(self, batch: Batch, transaction: Transaction) -> None:
        tables = {
            name: getattr(self.bank, name)
            for name in ("cards", "accounts", "bank_users")
        }
        bank = Bank(self.spark, narrowed_to(batch, tables, self.bank.account_count))
        account_columns = {
            "account_type": "account_type",
            "available": available_funds(),
            "owner": "users_id",
        }
        cards = join_lookup(bank.cards, "accounts_id", bank.accounts, **account_columns)
        cards = join_lookup(cards, "owner", bank.bank_users, owner_email="email")
        payments = join_lookup(
            batch.messages, "payee_account", bank.accounts, merchant_active="active"
        )
        enriched = payments.join(cards, "card_num", "left").selectExpr(
            "message_id",
            "right(string(card_num), 4) AS card_last4",
            "amount AS transfer_value",
            "channel",
            "accounts_id AS account_id",
            *("account_type", "available", "owner_email", "merchant_active"),
        )
        transaction.write(TableChange(self.handled_table, enriched))


class CardSessions(CardJob):
    """Sessionizes payments by card. The output includes open sessions, which late payments may still update.

    Payments are pre-aggregated into 30-minute buckets, within which the session gap cannot be exceeded. These
    partial sessions and the stored open sessions are then merged wherever they are within the gap of each other.
    """

    fields = ("card_num", "amount", "location_code", "time_stamp")

    def apply(self, batch: Batch, transaction: Transaction) -> None:
        partial_sessions = (
            batch.messages.where(
                all_not_null("card_num")
                & (F.abs(span("time_stamp", "arrived_at")) <= CLOCK_TOLERANCE)
            )
            .groupBy("card_num", period("time_stamp", SESSION_GAP).alias("period"))
            .agg(
                F.min("time_stamp").alias("started_at"),
                F.max("time_stamp").alias("ended_at"),
                F.count("*").alias("payments"),
                total("amount").alias("total_value"),
                F.count_if(abroad()).alias("abroad"),
            )
            .drop("period")
        )
        sessions = batch.scratch.keep(
            _merged(
                partial_sessions.union(
                    self.store.read("open_sessions", partial_sessions.limit(0))
                )
            )
        )
        is_closed = F.col("ended_at") < instant(
            batch.arrivals[1] - CLOCK_TOLERANCE - SESSION_GAP
        )
        transaction.write(
            TableChange("closed_sessions", sessions.where(is_closed)),
            TableChange("open_sessions", sessions.where(~is_closed), replaces=True),
            self.receipts(batch),
        )

    def read(self) -> DataFrame:
        return self.store.read("closed_sessions").union(
            self.store.read("open_sessions")
        )


class RefundMatcher(CardJob):
    """Matches each refund (negative payment) to the latest purchase in the prior 7 days by card, merchant and amount."""

    fields = ("card_num", "payee_account", "amount")

    def apply(self, batch: Batch, transaction: Transaction) -> None:
        payments = batch.messages.where(all_not_null(*self.fields))
        purchases = payments.where("amount > 0")
        refunds = payments.where("amount < 0").withColumn("amount", -F.col("amount"))
        earlier_purchases = self.store.read("purchases", purchases.limit(0))
        candidates = semi_join(purchases.union(earlier_purchases), refunds, self.fields)
        candidates = candidates.withColumn(
            "match", F.struct("message_id", "arrived_at")
        )
        refund_delay = span("match.arrived_at", "arrived_at")
        matched = asof_join(
            refunds, candidates, self.fields, ["arrived_at", "message_id"]
        ).select(
            "message_id",
            "card_num",
            F.col("amount").alias("refund_value"),
            F.when(refund_delay <= REFUND_WINDOW, F.col("match.message_id")).alias(
                "purchase_message_id"
            ),
            F.when(refund_delay <= REFUND_WINDOW, refund_delay / SECOND).alias(
                "wait_seconds"
            ),
        )
        is_refundable = F.col("arrived_at") >= instant(
            batch.arrivals[1] - REFUND_WINDOW
        )
        transaction.write(
            TableChange("refunds", matched),
            self.store.merge("purchases", purchases, keep=is_refundable),
            self.receipts(batch),
        )

    def read(self) -> DataFrame:
        return self.store.read("refunds")


def stream_card_velocity(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the stream and return each pending card payment with its card's spending and velocity at arrival time."""
    return replay(CardVelocity(spark, source, output), Bank(spark, source))


def stream_enrich_card_payments(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the stream and return pending card payments, enriched and masked for manual review."""
    return replay(ReviewFeed(spark, source, output), Bank(spark, source))


def stream_card_sessions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the stream and return each card's spending sessions, split on inactivity gaps of over 30 minutes."""
    return replay(CardSessions(spark, source, output), Bank(spark, source))


def stream_refund_matching(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the stream and return each refund with its matching purchase, or null if unmatched."""
    return replay(RefundMatcher(spark, source, output), Bank(spark, source))


def _merged(partial_sessions: DataFrame) -> DataFrame:
    gap_duration = F.concat(
        span("started_at", "ended_at") + SESSION_GAP, F.lit(" microseconds")
    )
    return (
        partial_sessions.groupBy(
            "card_num", F.session_window("started_at", gap_duration)
        )
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("payments").alias("payments"),
            total("total_value").alias("total_value"),
            F.sum("abroad").alias("abroad"),
        )
        .drop("session_window")
    )
