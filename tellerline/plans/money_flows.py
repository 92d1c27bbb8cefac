"""Graph analysis of transfers between accounts, for fraud and money laundering investigations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.functions.money import total
from tellerline.functions.times import DAY, period, span
from tellerline.operators.graphs import (
    connected_components,
    find_directed_triangles,
    find_earliest_arrivals,
    page_rank,
)
from tellerline.operators.lookups import prepare_for_skew_join, union_by_name
from tellerline.operators.movements import aggregate_fraud_flags
from tellerline.operators.timelines import RangeSum, with_sliding_sums
from tellerline.sources.scratch import kept
from tellerline.sources.tables import Bank, Source
from tellerline.statuses import accepted

LARGE_TRANSFER_THRESHOLD = 1000
ROUND_TRIP_WINDOW = 7 * DAY
PASS_THROUGH_WINDOW = DAY
MIN_PASS_THROUGH_PERCENT = 80

_EDGE_KEYS = ["source", "target"]


def mutual_transfer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of accounts linked by two-way transfers, each identified by its lowest account id."""
    mutual_edges = kept(
        _get_transfer_edges(Bank(spark, source))
        .groupBy(
            F.least(*_EDGE_KEYS).alias("low"), F.greatest(*_EDGE_KEYS).alias("high")
        )
        .agg((F.min("source") != F.max("source")).alias("mutual"))
        .where("mutual")
        .selectExpr("low AS source", "high AS target")
    )
    components = connected_components(mutual_edges)
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    degrees = (
        mutual_edges.select(F.explode(F.array(*_EDGE_KEYS)).alias("node"))
        .groupBy("node")
        .count()
    )
    return (
        components.join(degrees, "node")
        .join(prepare_for_skew_join(groups), "component")
        .selectExpr("node AS account_id", "group_id", "group_size", "count AS partners")
    )


def money_flow_rank(
    spark: SparkSession,
    source: Source,
    damping: float = 0.85,
    tolerance: float = 0.0009,
) -> DataFrame:
    """Rank accounts by the money that flows through them, to find hubs and collection accounts.

    ``flow_rank`` is the PageRank weighted by transfer value, accurate to within the relative ``tolerance``.
    """
    transfers = _get_transfer_edges(Bank(spark, source)).where("source <> target")
    edges = kept(transfers.groupBy(*_EDGE_KEYS).agg(total("value").alias("value")))
    turnover = (
        edges.selectExpr(
            "stack(2, source, NULL, value, target, value, NULL) AS (node, received, sent)"
        )
        .groupBy("node")
        .agg(total("received").alias("inflow"), total("sent").alias("outflow"))
    )
    ranks = page_rank(
        edges.selectExpr(*_EDGE_KEYS, "double(value) AS weight"), damping, tolerance
    )
    return turnover.join(ranks, "node").selectExpr(
        "node AS account_id", "inflow", "outflow", "rank AS flow_rank"
    )


def trace_flagged_funds(spark: SparkSession, source: Source) -> DataFrame:
    """Trace large transfers downstream from accounts flagged for fraud.

    Return each reachable account with the earliest time the funds could have arrived and the corresponding transfer.
    """
    bank = Bank(spark, source)
    seeds = kept(
        aggregate_fraud_flags(bank)
        .selectExpr("account_id AS node", "first_flag_at AS reached_at")
        .dropna()
    )
    edges = kept(_get_large_transfer_edges(bank).drop("value"))
    arrivals = find_earliest_arrivals(seeds, edges)
    inbound = edges.join(
        arrivals, F.expr("source = node AND at > reached_at")
    ).selectExpr("target AS node", "at", "id")
    return (
        union_by_name([arrivals, seeds.selectExpr("node", "true AS is_seed"), inbound])
        .groupBy(F.col("node").alias("account_id"))
        .agg(
            (F.count("is_seed") > 0).alias("is_seed"),
            F.min("reached_at").alias("reached_at"),
            F.min(F.when(F.isnotnull("at"), F.struct("at", "id"))).alias("first"),
        )
        .withColumn(
            "via_transfer_id", F.expr("IF(first.at = reached_at, first.id, NULL)")
        )
        .drop("first")
    )


def round_trip_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Find large transfers that return to their sender through one or two intermediate accounts within a week.

    Cycles that close within two adjacent weekly buckets are first found at the account level. Transfers are then
    joined only along those cycles, which avoids a cross product of a hub's inbound and outbound transfers.
    """
    large_transfers = kept(
        _get_large_transfer_edges(Bank(spark, source)).where("source <> target")
    )
    first_week = period("first.at", ROUND_TRIP_WINDOW)
    candidate_week = F.explode(F.array(first_week, first_week + ROUND_TRIP_WINDOW))

    def select_leg(name: str, src_col: str, dst_col: str) -> DataFrame:
        week = period("at", ROUND_TRIP_WINDOW)
        return large_transfers.select(
            *_EDGE_KEYS, week, F.struct("id", "at", "value")
        ).toDF(src_col, dst_col, "week", name)

    outbound = select_leg("first", "a", "b")
    two_hop_cycles = outbound.withColumn("week", candidate_week).join(
        select_leg("last", "b", "a"), ["a", "b", "week"]
    )
    three_hop_cycles = (
        outbound.join(_find_candidate_cycles(large_transfers), ["a", "b", "week"])
        .withColumn("week", candidate_week)
        .join(select_leg("middle", "b", "c"), ["b", "c", "week"])
        .withColumn("week", candidate_week)
        .join(select_leg("last", "c", "a"), ["c", "a", "week"])
        .where("first.at < middle.at AND middle.at < last.at")
    )
    return (
        union_by_name([two_hop_cycles, three_hop_cycles])
        .where(span("first.at", "last.at").between(1, ROUND_TRIP_WINDOW))
        .selectExpr(
            *(
                "first.id AS first_id",
                "middle.id AS middle_id",
                "last.id AS last_id",
                "a AS account_id",
            ),
            *("first.value AS sent_value", "last.value AS returned_value"),
        )
    )


def pass_through_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find possible money mules: accounts that forward 80 to 100% of a large inbound transfer within a day."""
    bank = Bank(spark, source)
    inbound = (
        _get_large_transfer_edges(bank)
        .where("source <> target")
        .selectExpr("id", "target AS account_id", "at", "value")
    )
    outbound = _get_transfer_edges(bank).where("source <> target AND at IS NOT NULL")
    timeline = union_by_name(
        [
            inbound,
            outbound.selectExpr("id", "source AS account_id", "at", "value AS sent"),
        ]
    )
    value = F.col("value")
    is_forwarded = (F.col("sent_next") * 100).between(
        value * MIN_PASS_THROUGH_PERCENT, value * 100
    )
    return (
        with_sliding_sums(
            timeline,
            "account_id",
            "at",
            "id",
            sent_next=RangeSum("sent", 1, PASS_THROUGH_WINDOW),
        )
        .where(value.isNotNull())
        .groupBy("account_id")
        .agg(
            F.count("*").alias("large_receipts"),
            F.count_if(is_forwarded).alias("passed_on"),
            total(value, is_forwarded).alias("passed_value"),
            F.min(F.when(is_forwarded, F.col("at"))).alias("first_passed_at"),
        )
        .where("passed_on > 0")
    )


def _find_candidate_cycles(transfers: DataFrame) -> DataFrame:
    """Find account cycles ``a``, ``b``, ``c`` whose edge time ranges allow a round trip starting in ``week``."""
    week = period("at", ROUND_TRIP_WINDOW)
    windowed = transfers.withColumn(
        "week", F.explode(F.array(week - ROUND_TRIP_WINDOW, week))
    )
    endpoints = (
        F.struct(F.col(key).alias("account"), "week").alias(key) for key in _EDGE_KEYS
    )
    edges = kept(
        windowed.groupBy(*endpoints).agg(
            F.min("at").alias("earliest"), F.max("at").alias("latest")
        )
    )
    cycles = find_directed_triangles(edges.select(*_EDGE_KEYS))
    for src, dst in ("ab", "bc", "ca"):
        cycles = cycles.join(
            edges.toDF(src, dst, f"{src}_earliest", f"{src}_latest"), [src, dst]
        )
    chronological = cycles.where(
        "a_earliest < b_latest AND greatest(a_earliest, b_earliest) < c_latest"
    )
    within_window = chronological.where(
        span("a_latest", F.greatest("b_earliest", "c_earliest")) <= ROUND_TRIP_WINDOW
    )
    return within_window.selectExpr(
        "a.account AS a", "b.account AS b", "c.account AS c", "a.week AS week"
    )


def _get_transfer_edges(bank: Bank) -> DataFrame:
    return bank.transfers.where(accepted() & (F.col("transfer_value") > 0)).selectExpr(
        "id",
        "origin_account AS source",
        "destination_account AS target",
        "transfer_value AS value",
        "time_stamp AS at",
    )


def _get_large_transfer_edges(bank: Bank) -> DataFrame:
    return _get_transfer_edges(bank).where(
        (F.col("value") >= LARGE_TRANSFER_THRESHOLD) & F.isnotnull("at")
    )
