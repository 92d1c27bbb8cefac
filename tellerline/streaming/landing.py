"""Ingest and route the raw stream exactly once, including late and out-of-order messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.formats import get_columns_for_types
from tellerline.operators.decoding import decode_all_messages
from tellerline.operators.incremental import Batch, MessageJob
from tellerline.sources.table_store import TableChange, Transaction
from tellerline.sources.tables import Bank, Source
from tellerline.streaming.runner import replay

REJECTED, PROCESSED = "rejected", "processed"


class LandingJob(MessageJob):
    """Deduplicates messages and appends them, unparsed, to the ``messages`` table in ``output``."""

    handled_table = "messages"
    partition_by: tuple[str, ...] = ()

    def select(self, deliveries: DataFrame) -> DataFrame:
        return deliveries.distinct()

    def apply(self, batch: Batch, transaction: Transaction) -> None:
        transaction.write(
            TableChange(
                self.handled_table, batch.messages, partition_by=self.partition_by
            )
        )


class MessageRouter(LandingJob):
    """Routes each message to one partition: its message type if pending, otherwise ``processed`` or ``rejected``."""

    partition_by = ("destination",)

    def select(self, deliveries: DataFrame) -> DataFrame:
        is_complete = F.col("complete")
        destination = (
            F.when(F.col("pending"), F.col("message_type"))
            .when(is_complete, PROCESSED)
            .otherwise(REJECTED)
        )
        routing_columns = {
            "payload": F.when(~is_complete, F.col("payload")),
            "destination": destination,
        }
        return decode_all_messages(deliveries, keep_payload=True).withColumns(
            routing_columns
        )

    def pending(self, message_type: str) -> DataFrame:
        """Return the pending messages of the given type, with that type's columns."""
        return self._sent_to(message_type).select(
            "message_id", "arrived_at", *get_columns_for_types(message_type)
        )

    def rejected(self) -> DataFrame:
        """Return malformed, unknown-type and incomplete messages with their raw payloads."""
        return self._sent_to(REJECTED).select(
            "message_id", "arrived_at", "route", "missing_keys", "payload"
        )

    def _sent_to(self, destination: str) -> DataFrame:
        return self.read().where(F.col("destination") == destination)


def stream_drop_redeliveries(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the stream into the landing table and return the deduplicated messages."""
    return replay(LandingJob(spark, output), Bank(spark, source))


def route_message_stream(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the stream through the router and return each message's route, missing keys and pending flag."""
    return replay(MessageRouter(spark, output), Bank(spark, source)).select(
        "message_id", "route", "missing_keys", "pending"
    )
