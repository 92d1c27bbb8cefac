"""Price analytics and feed quality reports for stock quotes.

Quotes are aggregated to one row per ticker and day before any window function, so high-volume tickers cause no skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerline.formats import QUOTE
from tellerline.functions.columns import any_of, is_finite
from tellerline.functions.quotes import (
    VALIDATED_COLUMNS,
    blank_ticker,
    is_below,
    is_null_or_nan,
)
from tellerline.functions.times import HOUR, span
from tellerline.operators.decoding import decode_pending_messages
from tellerline.operators.lookups import union_by_name
from tellerline.operators.timelines import asof_join
from tellerline.sources.scratch import kept
from tellerline.sources.tables import Bank, Source
from tellerline.statuses import accepted

VOLATILITY_DAYS = 20
MAX_QUOTE_GAP = 96 * HOUR


def daily_quote_bars(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily OHLCV bars and volume-weighted price per ticker from accepted quotes with positive prices."""
    price = F.col("price")
    sort_key = F.struct("time_stamp", "id")
    volume = F.when(is_finite("volume") & (F.col("volume") > 0), F.col("volume"))
    return (
        _get_dated_quotes(Bank(spark, source))
        .where(accepted() & is_finite("price") & (price > 0))
        .groupBy("ticker", F.to_date("time_stamp").alias("quote_day"))
        .agg(
            F.min_by(price, sort_key).alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            F.max_by(price, sort_key).alias("close_price"),
            F.count("*").alias("quotes"),
            F.coalesce(F.sum(volume), F.lit(0.0)).alias("total_volume"),
            (F.sum(price * volume) / F.sum(volume)).alias("weighted_price"),
        )
    )


def quote_returns_volatility(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each ticker's close-to-close percent return, its rolling 20-day standard deviation, and drawdown."""
    close = F.col("close_price")
    window = Window.partitionBy("ticker").orderBy("quote_day")
    return (
        daily_quote_bars(spark, source)
        .select("ticker", "quote_day", "close_price")
        .withColumn("percent_change", 100 * (close / F.lag(close).over(window) - 1))
        .withColumn(
            "volatility",
            F.stddev_samp("percent_change").over(
                window.rowsBetween(1 - VOLATILITY_DAYS, 0)
            ),
        )
        .withColumn("drawdown", 1 - close / F.max(close).over(window))
    )


def daily_top_movers(spark: SparkSession, source: Source, top_n: int = 5) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers by open-to-close return."""
    rank_window = Window.partitionBy("quote_day", "direction").orderBy(
        F.expr("IF(price_ratio > 1, -price_ratio, price_ratio)"), "ticker"
    )
    return (
        daily_quote_bars(spark, source)
        .selectExpr("quote_day", "ticker", "close_price / open_price AS price_ratio")
        .where("price_ratio <> 1")
        .withColumn("direction", F.expr("IF(price_ratio > 1, 'up', 'down')"))
        .select(
            "quote_day",
            "direction",
            F.row_number().over(rank_window).alias("place"),
            "ticker",
            "price_ratio",
        )
        .where(F.col("place") <= top_n)
    )


def quote_feed_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps of more than 96 hours in each ticker's accepted quotes; ``gap_end`` is null for an ongoing gap."""
    quotes = _get_dated_quotes(Bank(spark, source))
    feed_end = quotes.where(accepted()).agg(F.max("time_stamp")).scalar()
    gaps = kept(
        quotes.where(accepted())
        .groupBy("ticker", F.to_date("time_stamp").alias("day"))
        .agg(
            F.min("time_stamp").alias("first_at"),
            F.max("time_stamp").alias("gap_start"),
        )
        .withColumn(
            "gap_end",
            F.lead("first_at").over(Window.partitionBy("ticker").orderBy("day")),
        )
        .withColumn("length", span("gap_start", F.coalesce("gap_end", feed_end)))
        .where(F.col("length") > MAX_QUOTE_GAP)
        .select(
            "ticker",
            "gap_start",
            "gap_end",
            (F.col("length") / HOUR).alias("gap_hours"),
        )
    )
    gap_starts = gaps.select(
        "ticker",
        F.col("gap_start").alias("time_stamp"),
        F.struct(*gaps.columns).alias("match"),
    )
    rejections = (
        quotes.where(~accepted())
        .groupBy("ticker", "time_stamp")
        .agg(F.count("*").alias("rejected"))
    )
    rejections_in_gaps = asof_join(
        rejections, gap_starts, ["ticker"], ["time_stamp"]
    ).where(
        "match IS NOT NULL AND (match.gap_end IS NULL OR time_stamp < match.gap_end)"
    )
    return (
        union_by_name(
            [
                gaps.withColumn("rejected", F.lit(0)),
                rejections_in_gaps.select("match.*", "rejected"),
            ]
        )
        .groupBy(*gaps.columns)
        .agg(F.sum("rejected").alias("rejected_inside"))
    )


def quote_feed_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Count pending quotes that fail each data quality check, per ticker; blank tickers are grouped under null."""
    checks = {
        "no_market_cap": is_null_or_nan("market_cap"),
        "no_figure": any_of(
            is_null_or_nan(column)
            for column in VALIDATED_COLUMNS
            if column != "market_cap"
        ),
        "negative_figure": any_of(
            F.col(column) < 0 for column in VALIDATED_COLUMNS
        ).eqNullSafe(True),
        "high_too_low": is_below("high", "price"),
        "low_too_high": is_below("price", "low"),
        "undated": F.isnull("time_stamp"),
    }
    return (
        decode_pending_messages(Bank(spark, source).stream_messages, QUOTE)
        .withColumns(checks)
        .groupBy(F.when(~blank_ticker(), F.col("ticker")).alias("ticker"))
        .agg(
            F.count("*").alias("messages"),
            *(F.count_if(check).alias(check) for check in checks),
            F.count_if(~any_of(map(F.col, checks))).alias("clean"),
        )
    )


def _get_dated_quotes(bank: Bank) -> DataFrame:
    return bank.stocks.where("ticker IS NOT NULL AND time_stamp IS NOT NULL")
