"""Card payment history, partitioned by day so that velocity checks read only the partitions they need."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.functions.money import total
from tellerline.sources.table_store import TableChange, TableStore
from tellerline.statuses import accepted

_TABLE = "card_history"


class CardHistory:
    """An incrementally loaded table of ``card_transactions``.

    Late-arriving rows go to their payment day's partition, and rows without a timestamp go to the null partition.
    """

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        self.store = TableStore(spark, output)

    def add(self, batch: DataFrame) -> None:
        """Append rows with new ids. Ids increase, so only a replayed batch needs deduplicating against stored rows."""
        min_id, max_id = batch.agg(F.min("id"), F.max("id")).fillna(0).first()
        if overlapping_parts := self.store.parts(
            _TABLE, overlapping=[(min_id, max_id)]
        ):
            existing = self.store.read_parts(_TABLE, overlapping_parts).where(
                F.col("id").between(min_id, max_id)
            )
            batch = batch.join(existing, "id", "left_anti")
        new_payments = batch.withColumn("payment_day", F.to_date("time_stamp"))
        self.store.commit(
            TableChange(_TABLE, new_payments, partition_by=["payment_day"]),
            span=(min_id, max_id),
        )

    def read(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read payments, optionally pruning partitions to an inclusive date range."""
        payments = self.store.read(_TABLE)
        if first_day:
            payments = payments.where(F.col("payment_day") >= first_day)
        if last_day:
            payments = payments.where(F.col("payment_day") <= last_day)
        return payments

    def summary(self) -> DataFrame:
        """Return control totals per day."""
        return (
            self.read()
            .groupBy("payment_day")
            .agg(
                F.count("*").alias("payments"),
                F.count_if(accepted()).alias("accepted"),
                F.count_distinct("card_num").alias("cards_seen"),
                total("transfer_value").alias("total_value"),
                F.max("id").alias("last_id"),
            )
        )
