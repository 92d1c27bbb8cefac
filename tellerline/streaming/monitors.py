"""Streaming aggregations that incrementally maintain a table of totals."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tellerline.formats import CARD_PAYMENT, LOAN_PAYMENT, MONEY_TYPES, QUOTE, TRANSFER
from tellerline.functions.money import total
from tellerline.functions.times import DAY, HOUR, MINUTE, instant, span
from tellerline.operators.decoding import (
    decode,
    has_message_type,
    decode_pending_messages,
)
from tellerline.operators.incremental import Batch, MessageJob
from tellerline.session import get_shuffle_partitions
from tellerline.sources.table_store import TableStore, Transaction
from tellerline.sources.tables import Bank, Source
from tellerline.streaming.runner import BATCH_LENGTH, replay

LATENESS_THRESHOLD = HOUR
MAX_CLOCK_SKEW = MINUTE
OUTFLOW_LIMIT = 5000

_TOTALS_TABLE = "totals"
_TYPE_COUNTS = {
    "n_transfer": TRANSFER,
    "n_card": CARD_PAYMENT,
    "n_loan": LOAN_PAYMENT,
    "n_stock": QUOTE,
}


class ThroughputMonitor:
    """Measures throughput per batch interval. No watermark is set because every delivery counts, however late.

    Each batch upserts its updated windows into the ``totals`` table, so retries are idempotent.
    """

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        self.store = TableStore(spark, output)
        self.output = self.store.root

    def writer(self, deliveries: DataFrame) -> DataStreamWriter:
        def upsert(updated_windows: DataFrame, _: int) -> None:
            self.store.commit(
                self.store.merge(_TOTALS_TABLE, updated_windows, key=["window_start"])
            )

        counts = (
            F.count_if(has_message_type(message_type)).alias(name)
            for name, message_type in _TYPE_COUNTS.items()
        )
        return (
            decode(
                deliveries.repartition(get_shuffle_partitions(deliveries.sparkSession)),
                types=(),
            )
            .groupBy(
                F.window("arrived_at", BATCH_LENGTH)["start"].alias("window_start")
            )
            .agg(
                F.count("*").alias("deliveries"),
                F.sum(F.octet_length("payload")).alias("payload_bytes"),
                *counts,
                F.count_if(F.isnull("message_type")).alias("n_other"),
            )
            .writeStream.outputMode("update")
            .foreachBatch(upsert)
        )

    def read(self) -> DataFrame:
        return self.store.read(_TOTALS_TABLE)


class MessageTotals(MessageJob):
    """Aggregates each batch of deduplicated messages by ``key`` and merges the result into the ``totals`` table."""

    key: tuple[str, ...]

    @abstractmethod
    def contributions(self, messages: DataFrame) -> DataFrame:
        """Map messages to single-message partial aggregates with the schema of the totals table."""

    @abstractmethod
    def measures(self) -> list[Column]:
        """Return the aggregate expressions that merge partial aggregates."""

    def within_reach(self, batch: Batch) -> Column:
        """Return a scan filter, which must match every stored group that ``batch`` could update."""
        return F.lit(True)

    def apply(self, batch: Batch, transaction: Transaction) -> None:
        totals = (
            self.contributions(batch.messages).groupBy(*self.key).agg(*self.measures())
        )
        if self.store.holds(_TOTALS_TABLE):
            deltas = batch.scratch.keep(totals)
            stored = self.store.read(_TOTALS_TABLE).where(self.within_reach(batch))
            affected = stored.join(
                deltas,
                [stored[name].eqNullSafe(deltas[name]) for name in self.key],
                "left_semi",
            )
            totals = (
                deltas.unionByName(affected).groupBy(*self.key).agg(*self.measures())
            )
        transaction.write(
            self.store.merge(_TOTALS_TABLE, totals, key=self.key), self.receipts(batch)
        )

    def read(self) -> DataFrame:
        return self.store.read(_TOTALS_TABLE)


class HourlyTotals(MessageTotals):
    """Sums requested amounts by event-time hour. Late messages are reported separately, and windows never close."""

    key = ("hour_start", "message_type", "timing")

    def select(self, deliveries: DataFrame) -> DataFrame:
        requests = decode_pending_messages(deliveries, *MONEY_TYPES)
        return requests.select(
            "message_id", "arrived_at", "message_type", "time_stamp", "amount"
        )

    def contributions(self, messages: DataFrame) -> DataFrame:
        lag = span("time_stamp", "arrived_at")
        timing = (
            F.when(lag.isNull(), "undated")
            .when(lag > LATENESS_THRESHOLD, "late")
            .when(lag < -MAX_CLOCK_SKEW, "ahead")
        )
        return messages.select(
            F.date_trunc("hour", "time_stamp").alias("hour_start"),
            "message_type",
            timing.otherwise("on_time").alias("timing"),
            F.lit(1).alias("messages"),
            F.col("amount").alias("total_amount"),
        )

    def measures(self) -> list[Column]:
        return [
            F.sum("messages").alias("messages"),
            total("total_amount").alias("total_amount"),
        ]


class SlidingOutflow(MessageTotals):
    """Finds accounts whose requested transfers exceed ``OUTFLOW_LIMIT`` in a 24-hour window sliding every 6 hours."""

    key = ("origin_account", "window_start")

    def select(self, deliveries: DataFrame) -> DataFrame:
        requests = decode_pending_messages(deliveries, TRANSFER).where(
            "payer_account IS NOT NULL AND amount > 0"
        )
        return requests.select("message_id", "arrived_at", "payer_account", "amount")

    def contributions(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn(
            "day", F.window("arrived_at", "24 hours", "6 hours")
        ).selectExpr(
            "payer_account AS origin_account",
            "day.start AS window_start",
            *("1 AS requests", "amount AS total_value", "amount AS largest_value"),
        )

    def measures(self) -> list[Column]:
        agg_funcs = {"requests": F.sum, "total_value": total, "largest_value": F.max}
        return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    def within_reach(self, batch: Batch) -> Column:
        return F.col("window_start") > instant(batch.arrivals[0] - DAY)

    def read(self) -> DataFrame:
        return super().read().where(F.col("total_value") > OUTFLOW_LIMIT)


def stream_throughput_windows(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the stream and return the delivery count, payload bytes and counts by type per 10-second window."""
    return replay(ThroughputMonitor(spark, output), Bank(spark, source))


def stream_hourly_totals_late_split(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return requested amounts by hour and message type, split into on-time, late, future-dated and undated."""
    return replay(HourlyTotals(spark, output), Bank(spark, source))


def stream_sliding_outflow(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the 24-hour sliding windows in which an account's requested transfers total more than 5,000."""
    return replay(SlidingOutflow(spark, output), Bank(spark, source))
