"""Maintain a table of the latest quote for each ticker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tellerline.formats import QUOTE
from tellerline.functions.columns import is_finite, all_not_null
from tellerline.functions.quotes import blank_ticker, market_cap_or_zero
from tellerline.ledger.rules import with_verdict
from tellerline.operators.decoding import decode_pending_messages
from tellerline.sources.table_store import TableChange, TableStore
from tellerline.sources.tables import Bank, Source
from tellerline.statuses import accepted
from tellerline.streaming.runner import replay

_TABLE = "current_quotes"


class CurrentQuotes:
    """Keeps each ticker's latest accepted quote by event time, seeded from historical quotes.

    Taking the latest is idempotent and order-independent, so late quotes, redeliveries and
    retried batches need no special handling.
    """

    def __init__(
        self, spark: SparkSession, source: Source, output: str | None = None
    ) -> None:
        self.bank = Bank(spark, source)
        self.store = TableStore(spark, output)
        self.output = self.store.root

    def handle(self, deliveries: DataFrame) -> None:
        """Upsert the quotes in ``deliveries``."""
        validated = with_verdict(
            decode_pending_messages(deliveries, QUOTE), QUOTE
        ).withColumnRenamed("message_id", "id")
        current = self.store.read(
            _TABLE, _select_valid_quotes(self.bank.stocks, from_stream=False)
        )
        latest = F.max(
            F.struct("quoted_at", "from_stream", "id", "price", "market_cap")
        ).alias("latest")
        merged = (
            current.unionByName(_select_valid_quotes(validated, from_stream=True))
            .groupBy("ticker")
            .agg(latest)
        )
        self.store.commit(
            TableChange(_TABLE, merged.select("ticker", "latest.*"), replaces=True)
        )

    def writer(self, deliveries: DataFrame) -> DataStreamWriter:
        return deliveries.writeStream.foreachBatch(lambda batch, _: self.handle(batch))

    def read(self) -> DataFrame:
        return self.store.read(_TABLE).select(
            "ticker", "price", "market_cap", "quoted_at", "from_stream"
        )


def latest_quote_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the stream and return each ticker's latest quote, flagged as streamed or historical."""
    return replay(CurrentQuotes(spark, source, output), Bank(spark, source))


def _select_valid_quotes(quotes: DataFrame, from_stream: bool) -> DataFrame:
    return quotes.where(
        accepted() & all_not_null("time_stamp") & is_finite("price") & ~blank_ticker()
    ).select(
        "ticker",
        "id",
        "price",
        market_cap_or_zero().alias("market_cap"),
        F.col("time_stamp").alias("quoted_at"),
        F.lit(from_stream).alias("from_stream"),
    )
