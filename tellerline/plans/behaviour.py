"""Unsupervised card segmentation and account anomaly detection."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerline.functions.columns import all_not_null
from tellerline.functions.fraud import abroad, in_person
from tellerline.functions.money import safe_divide, total
from tellerline.operators.movements import get_movements
from tellerline.operators.ordered import SlicedOrdering, sum_so_far
from tellerline.sources.scratch import kept
from tellerline.sources.tables import Bank, Source
from tellerline.statuses import accepted

DAY_PARTS = ("night", "morning", "afternoon", "evening")
# Weight, in days, of the bank-wide prior in each baseline. The prior dominates for accounts with little history.
PRIOR_DAYS = 2
# Standard deviation floor for log-scaled features, so that small changes do not flag a very regular account.
MIN_LOG_STDDEV = 0.5

_MIN_FEATURE_STDDEV = 1e-12


def card_spending_segments(
    spark: SparkSession, source: Source, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster cards by k-means on payment count, amount, channel and location, to tune fraud settings per segment."""
    cards = kept(
        Bank(spark, source)
        .card_transactions.where(
            accepted() & all_not_null("card_num") & (F.col("transfer_value") > 0)
        )
        .groupBy("card_num")
        .agg(
            F.count("*").alias("payments"),
            safe_divide(F.sum("transfer_value"), F.count("*")).alias("mean_value"),
            F.avg(in_person().cast("int")).alias("in_person_share"),
            F.avg(abroad().cast("int")).alias("abroad_share"),
        )
    )
    features = [
        F.log("payments"),
        F.log("mean_value"),
        F.col("in_person_share"),
        F.col("abroad_share"),
    ]
    scaled_features = _standardise_features(cards, features)
    segments = len(cards.select(scaled_features).distinct().take(segments))
    if segments < 2:
        return cards.withColumn("segment", F.lit(0))
    training_df = cards.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(
        k=segments, seed=seed, tol=0.01, maxIter=100, predictionCol="segment"
    ).fit(training_df)
    assignments = model.transform(training_df).select(
        *cards.columns, scaled_features.alias("habits"), "segment"
    )
    cluster_sizes = dict(enumerate(model.summary.clusterSizes))
    for segment in range(segments):
        if not cluster_sizes.get(segment):
            assignments = kept(_fill_empty_segment(assignments, segment))
    return assignments.drop("habits")


def unusual_account_behaviour(spark: SparkSession, source: Source) -> DataFrame:
    """Rank account-days with payment attempts by how far they deviate from the account's other days.

    ``score`` sums four anomaly components: the positive z-scores of the largest amount, the number of attempts
    and the number of counterparties paid only on that day, plus the rarity of the times of day for the account.
    Every account-day is ranked: an account with little history is compared mostly against the bank-wide daily
    average.
    """
    bank = Bank(spark, source)
    account_days = kept(
        _aggregate_account_days(bank).join(
            bank.accounts.selectExpr("id AS account_id"), "account_id", "left_semi"
        )
    )
    features = [
        F.log1p(F.col("largest_amount").cast("double")),
        F.log("attempts"),
        F.log1p("one_off_counterparties"),
    ]
    shares = [F.col(part) / F.col("attempts") for part in DAY_PARTS]
    moments = (F.struct(F.avg(feature), F.var_pop(feature)) for feature in features)
    bank_moments, bank_shares = account_days.agg(
        F.struct(*moments), F.struct(*map(F.avg, shares))
    ).first()
    amount_score, volume_score, counterparty_score = (
        _positive_z_score(feature, *prior)
        for feature, prior in zip(features, bank_moments)
    )
    rarities = map(_day_part_rarity, DAY_PARTS, bank_shares)
    score_components = {
        "amount_surprise": amount_score,
        "volume_surprise": volume_score,
        "hour_surprise": sum(share * rarity for share, rarity in zip(shares, rarities)),
        "counterparty_surprise": counterparty_score,
    }
    score = F.round(sum(map(F.col, score_components)), 6)
    scored_df = kept(
        account_days.withColumns(score_components)
        .withColumn("score", score)
        .drop(*DAY_PARTS)
    )
    ranking = SlicedOrdering(
        scored_df, [], [-F.col("score"), "account_id", F.unix_date("day")]
    )
    return ranking.annotate(scored_df, unusual_rank=sum_so_far(F.lit(1))).select(
        *scored_df.columns, "unusual_rank"
    )


def _fill_empty_segment(cards: DataFrame, empty_segment: int) -> DataFrame:
    """Reassign the cards with the largest-norm feature vector to ``empty_segment``.

    Only segments with more than one distinct feature vector are considered.
    """
    splittable_segments = (
        cards.groupBy("segment")
        .agg((F.min("habits") != F.max("habits")).alias("mixed"))
        .where("mixed")
    )
    squared_norm = F.aggregate("habits", F.lit(0.0), lambda acc, x: acc + x * x)
    outlier = (
        cards.join(splittable_segments, "segment")
        .agg(F.max(F.struct(squared_norm, "habits"))["habits"])
        .scalar()
    )
    return cards.withColumn(
        "segment",
        F.when(F.col("habits") == outlier, empty_segment).otherwise(F.col("segment")),
    )


def _standardise_features(rows: DataFrame, features: list[Column]) -> Column:
    moments = rows.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    return F.array(
        *(
            (
                (feature - mean) / stddev
                if (stddev or 0) > _MIN_FEATURE_STDDEV
                else F.lit(0.0)
            )
            for feature, (mean, stddev) in zip(features, moments)
        )
    )


def _aggregate_account_days(bank: Bank) -> DataFrame:
    """Aggregate payment attempts by account and day. Each window partition has at most one row per calendar day."""
    day_part_index = F.floor(F.hour("moved_at") * len(DAY_PARTS) / 24)
    counterparty_keys = ("account_id", "payee_account", "loan_id")
    return (
        get_movements(bank)
        .where(all_not_null("payer_account", "moved_at", "amount"))
        .withColumnRenamed("payer_account", "account_id")
        .groupBy(*counterparty_keys, F.to_date("moved_at").alias("day"))
        .agg(
            F.count("*").alias("attempts"),
            F.sum("amount").alias("amount"),
            F.max(F.abs("amount")).alias("largest_amount"),
            *(
                F.count_if(day_part_index == index).alias(part)
                for index, part in enumerate(DAY_PARTS)
            ),
        )
        .withColumn(
            "one_off", F.count("*").over(Window.partitionBy(*counterparty_keys)) == 1
        )
        .groupBy("account_id", "day")
        .agg(
            *(F.sum(name).alias(name) for name in ("attempts", *DAY_PARTS)),
            total("amount").alias("total_amount"),
            F.max("largest_amount").alias("largest_amount"),
            F.count_if("one_off").alias("one_off_counterparties"),
        )
    )


def _leave_one_out_sum(value: Column) -> Column:
    """Sum ``value`` over the account's other days, so that an outlier cannot inflate its own baseline."""
    return F.sum(value).over(Window.partitionBy("account_id")) - value


def _positive_z_score(
    value: Column, bank_mean: float | None, bank_variance: float | None
) -> Column:
    day_count = _leave_one_out_sum(F.lit(1))
    value_sum = _leave_one_out_sum(value)
    sum_squared_deviations = F.coalesce(
        _leave_one_out_sum(value * value)
        - F.try_divide(value_sum * value_sum, day_count),
        F.lit(0.0),
    )
    mean = (value_sum + PRIOR_DAYS * (bank_mean or 0)) / (day_count + PRIOR_DAYS)
    variance = (sum_squared_deviations + PRIOR_DAYS * (bank_variance or 0)) / (
        day_count + PRIOR_DAYS
    )
    return F.greatest(
        (value - mean) / F.sqrt(F.greatest(variance, F.lit(MIN_LOG_STDDEV**2))),
        F.lit(0.0),
    )


def _day_part_rarity(part: str, bank_share: float | None) -> Column:
    """Score how rare a part of the day is for the account; 0 if it has at least a uniform share of the attempts."""
    smoothed_attempts = (
        _leave_one_out_sum(F.col(part)) + PRIOR_DAYS * (bank_share or 0) + 1
    )
    smoothed_share = smoothed_attempts / (
        _leave_one_out_sum(F.col("attempts")) + PRIOR_DAYS + len(DAY_PARTS)
    )
    return F.greatest(-F.log(smoothed_share * len(DAY_PARTS)), F.lit(0.0))
