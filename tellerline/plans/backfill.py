"""Load archived message files into typed tables, partitioned by arrival day."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.formats import MESSAGE_TYPES, get_columns_for_types
from tellerline.functions.columns import any_of
from tellerline.functions.money import TOTAL_TYPE
from tellerline.operators.decoding import decode_all_messages, has_message_type
from tellerline.operators.lookups import union_by_name
from tellerline.sources.message_files import read_message_files
from tellerline.sources.scratch import ScratchFolder
from tellerline.sources.table_store import TableChange, TableStore
from tellerline.statuses import Status

QUARANTINE = "quarantine"


class MessageWarehouse:
    """Stores complete messages in one table per type, and the raw payload of all others in ``quarantine``.

    A load atomically overwrites the daily partitions it covers across all tables and leaves the rest unchanged.
    Malformed lines have no arrival day; they accumulate in the quarantine and are deduplicated on read.
    """

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        self.spark = spark
        self.store = TableStore(spark, output)

    def load(self, path: str) -> None:
        """Load the JSON Lines files at ``path``, which must contain complete days."""
        snapshot = self.store.snapshot()
        messages = (
            decode_all_messages(read_message_files(self.spark, path), keep_payload=True)
            .withColumns(
                {
                    "arrival_day": F.to_date("arrived_at"),
                    "load_number": F.lit(snapshot.commits),
                }
            )
            .withColumn("complete", F.expr("complete AND arrived_at IS NOT NULL"))
            .withColumn("payload", F.expr("IF(complete, NULL, payload)"))
        )
        with ScratchFolder(self.spark, "backfill") as scratch:
            messages = scratch.keep(messages)
            days = messages.agg(
                F.collect_set(F.col("arrival_day").cast("string"))
            ).first()[0]
            tables = {
                name: messages.where(F.col("complete") & has_message_type(name))
                for name in MESSAGE_TYPES
            }
            changes = [
                _build_partitioned_change(name, df, *get_columns_for_types(name))
                for name, df in tables.items()
            ]
            changes.append(
                _build_partitioned_change(
                    QUARANTINE,
                    messages.where("NOT complete"),
                    "route",
                    "missing_keys",
                    "payload",
                )
            )
            self.store.commit(
                *changes,
                loads=snapshot.notes.get("loads", {})
                | dict.fromkeys(days, snapshot.commits)
            )

    def read(self, table: str) -> DataFrame:
        """Read a message type's table or the quarantine, pruning partitions to each day's latest load."""
        days_by_load = defaultdict(list)
        for day, load_number in self.store.snapshot().notes.get("loads", {}).items():
            days_by_load[load_number].append(day)
        day = F.col("arrival_day").cast("string")
        is_latest_load = any_of(
            (F.col("load_number") == load_number) & day.isin(days)
            for load_number, days in days_by_load.items()
        )
        df = self.store.read(table)
        dated_df, undated_df = (
            df.where(condition).drop("load_number")
            for condition in (is_latest_load, day.isNull())
        )
        return (
            dated_df.union(undated_df.distinct()) if table == QUARANTINE else dated_df
        )

    def summary(self) -> DataFrame:
        """Return the message count, pending count and total amount per day and table."""
        tables = (
            self.read(name).withColumn("destination", F.lit(name))
            for name in (*MESSAGE_TYPES, QUARANTINE)
        )
        return (
            union_by_name(tables)
            .groupBy("arrival_day", "destination")
            .agg(
                F.count("*").alias("messages"),
                F.count_if(F.col("message_status") == int(Status.PENDING)).alias(
                    "pending"
                ),
                F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"),
            )
        )


def _build_partitioned_change(
    table: str, messages: DataFrame, *columns: str
) -> TableChange:
    df = messages.select(
        "message_id", "arrived_at", *columns, "arrival_day", "load_number"
    )
    return TableChange(table, df, partition_by=["arrival_day", "load_number"])
