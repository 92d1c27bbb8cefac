"""Stream volume, arrival lag and hot partition keys, for sizing the cluster that consumes the stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.formats import MESSAGE_TYPES
from tellerline.functions.times import HOUR, SECOND, span
from tellerline.operators.decoding import decode_pending_messages
from tellerline.operators.lookups import union_by_name
from tellerline.plans.estimates import QUANTILE_ACCURACY
from tellerline.sources.scratch import kept
from tellerline.sources.tables import Bank, Source

LAG_PERCENTILES = (50, 95, 99)
HOURS_PER_WEEK = 168
TRAINING_WEEKS = 4

_HOUR_SECONDS = HOUR // SECOND


def approx_arrival_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the arrival lag of pending messages in seconds, per day and type, to help choose a watermark delay."""
    quantiles = F.percentile_approx(
        "lag", [percentile / 100 for percentile in LAG_PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        decode_pending_messages(Bank(spark, source).stream_messages, *MESSAGE_TYPES)
        .withColumn("lag", span("time_stamp", "arrived_at") / SECOND)
        .groupBy(F.to_date("arrived_at").alias("arrival_day"), "message_type")
        .agg(
            F.count("lag").alias("messages"),
            F.count_if(F.col("lag") < 0).alias("ahead"),
            F.max("lag").alias("max_lag"),
            *(
                quantiles[index].alias(f"lag_p{percentile}")
                for index, percentile in enumerate(LAG_PERCENTILES)
            ),
        )
        .where("messages > 0")
    )


def approx_hot_partition_keys(
    spark: SparkSession, source: Source, min_share: float = 0.01
) -> DataFrame:
    """Find partition keys that overload their shard by receiving at least ``min_share`` of all deliveries.

    A frequent-items sketch returns at most ``2 / min_share`` candidates, with no false negatives. Only those
    candidates are counted, so the long tail of keys is never shuffled.
    """
    keys = Bank(spark, source).stream_messages.select("partition_key")
    candidates = keys.freqItems(["partition_key"], min_share / 2).first()[0]
    return (
        keys.where(F.col("partition_key").isin(candidates))
        .groupBy("partition_key")
        .agg(F.count("*").alias("approx_deliveries"))
        .withColumn(
            "approx_share", F.col("approx_deliveries") / keys.agg(F.count("*")).scalar()
        )
        .where(F.col("approx_share") >= min_share)
    )


def message_volume_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast message counts for the stream's last 168 hours from prior weeks, and return them with the actuals.

    Each hour's share of weekly volume is the median over the previous four weeks, which is robust to a single
    spike or outage. Shares are scaled by the latest training week's total, so the forecast tracks growth.
    """
    hourly_counts = kept(
        Bank(spark, source)
        .stream_messages.groupBy(
            F.floor(F.unix_seconds("arrived_at") / _HOUR_SECONDS).alias("hour")
        )
        .agg(F.count_distinct("message_id").alias("messages"))
    )
    last_hour = hourly_counts.agg(F.max("hour").alias("last_hour"))
    test_hours = F.sequence(F.col("last_hour") - HOURS_PER_WEEK + 1, "last_hour")
    weeks_back = F.floor((last_hour.scalar() - F.col("hour")) / HOURS_PER_WEEK)
    hours = union_by_name(
        [hourly_counts, last_hour.select(F.explode(test_hours).alias("hour"))]
    ).withColumn("week", weeks_back)

    def count_messages_in_week(week: int) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("week") == week, F.col("messages"))), F.lit(0)
        )

    weekly_counts = F.array(
        *(count_messages_in_week(week + 1) for week in range(TRAINING_WEEKS))
    )
    hour_start = F.timestamp_seconds(
        (F.col("hour") + F.col("week") * HOURS_PER_WEEK) * _HOUR_SECONDS
    )
    return (
        hours.groupBy(hour_start.alias("hour_start"))
        .agg(count_messages_in_week(0).alias("actual"), weekly_counts.alias("earlier"))
        .withColumn("week_sizes", hours.agg(weekly_counts).scalar())
        .withColumn("share", _median(F.zip_with("earlier", "week_sizes", F.try_divide)))
        .selectExpr(
            "hour_start", "actual", "coalesce(share * week_sizes[0], 0) AS forecast"
        )
    )


def _median(values: Column) -> Column:
    """Return the median of an array's non-null values."""
    sorted_values = F.sort_array(F.array_compact(values))
    midpoint = (F.size(sorted_values) - 1) / 2
    return (
        F.get(sorted_values, F.floor(midpoint)) + F.get(sorted_values, F.ceil(midpoint))
    ) / 2
