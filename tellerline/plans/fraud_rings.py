"""Detect fraud rings: groups of accounts, cards and merchants linked through confirmed fraud."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.functions.columns import all_not_null
from tellerline.functions.money import total
from tellerline.functions.times import DAY, span
from tellerline.operators.graphs import connected_components
from tellerline.operators.lookups import (
    join_lookup,
    semi_join,
    prepare_for_skew_join,
    union_by_name,
)
from tellerline.operators.movements import with_fraud_label, with_card_payer
from tellerline.operators.timelines import asof_join, with_session_start
from tellerline.sources.scratch import kept
from tellerline.sources.tables import Bank, Source
from tellerline.statuses import accepted

# Session gap: consecutive frauds at a merchant belong to the same session if they are at most this far apart.
MAX_SPREE_GAP = 3 * DAY
# Include transfers from this long before an account's first confirmed fraud to this long after its last.
CASH_OUT_WINDOW = 7 * DAY
# A merchant, collector or owner links accounts only if at least this share of its cards or accounts is involved
# in fraud. This avoids spurious links through large merchants that almost everyone pays.
MIN_INVOLVED_SHARE = 0.25


def fraud_ring_discovery(spark: SparkSession, source: Source) -> DataFrame:
    """Return candidate rings for investigation: one row per ring and member, with the ring's size and fraud totals.

    Accounts with confirmed card fraud are linked by a merchant where their frauds cluster in time, by a collector
    account they all transfer money to around that time, or by a common owner. A ring is a connected component of
    this graph, identified by its lowest account id. ``role`` is account, card, merchant or collector.
    """
    bank = Bank(spark, source)
    frauds = kept(_get_confirmed_frauds(bank))
    edge_sets = [
        _build_merchant_edges(bank, frauds),
        _build_collector_edges(bank, frauds),
        _build_owner_edges(bank, frauds),
    ]
    edges = kept(union_by_name(edge_sets))
    components = connected_components(
        edges.selectExpr("account AS source", "anchor AS target")
    )

    ring_frauds = join_lookup(
        frauds, "account", components, "node", ring="component"
    ).where(all_not_null("ring"))
    payer_members = ring_frauds.selectExpr(
        "ring", "stack(2, 'account', account, 'card', card_num) AS (role, member_id)"
    )
    payee_members = join_lookup(
        edges.where("role <> 'owner'"), "anchor", components, "node", ring="component"
    )
    members = payer_members.union(
        payee_members.select("ring", "role", "place")
    ).distinct()
    metrics = {
        "ring_accounts": F.count_distinct("account"),
        "ring_frauds": F.count("*"),
        "ring_fraud_value": total("transfer_value"),
        "first_fraud_at": F.min("time_stamp"),
        "last_fraud_at": F.max("time_stamp"),
    }
    summaries = ring_frauds.groupBy("ring").agg(
        F.min("account").alias("ring_id"),
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return members.join(prepare_for_skew_join(summaries), "ring").select(
        "ring_id", "role", "member_id", *metrics
    )


def _get_confirmed_frauds(bank: Bank) -> DataFrame:
    frauds = with_fraud_label(bank.card_transactions, bank).where("is_fraud")
    return (
        with_card_payer(frauds, bank)
        .where(all_not_null("payer_account", "time_stamp"))
        .withColumnsRenamed(
            {"payer_account": "account", "merchant_account_id": "place"}
        )
        .select("id", "account", "card_num", "place", "transfer_value", "time_stamp")
    )


def _build_merchant_edges(bank: Bank, frauds: DataFrame) -> DataFrame:
    """Link accounts whose frauds fall in the same session at a merchant.

    ``visitors`` counts the distinct cards used at the merchant during the session, padded by half the session gap
    on each side. A merchant's padded sessions never overlap.
    """
    sessionized = kept(
        with_session_start(
            frauds.where(all_not_null("place")),
            "place",
            "time_stamp",
            "id",
            MAX_SPREE_GAP,
        )
    )
    session_keys = ["place", "started_at"]
    padding = MAX_SPREE_GAP // 2
    sessions = sessionized.groupBy(*session_keys).agg(
        (F.unix_micros(F.max("time_stamp")) + padding).alias("closes")
    )
    sessions = sessions.select(
        "place",
        (F.unix_micros("started_at") - padding).alias("at"),
        F.struct("started_at", "closes").alias("match"),
    )
    payments = bank.card_transactions.where(all_not_null("time_stamp")).selectExpr(
        "id",
        "card_num",
        "merchant_account_id AS place",
        "unix_micros(time_stamp) AS at",
    )
    payments = asof_join(
        semi_join(payments, sessions, ["place"]), sessions, ["place"], ["at", "id"]
    )
    session_payments = payments.where("at <= match.closes").select(
        "place", "match.started_at", "card_num"
    )
    card_counts = session_payments.groupBy(*session_keys).agg(
        F.count_distinct("card_num").alias("visitors")
    )
    return _build_star_edges(
        "merchant", sessionized.select(*session_keys, "account"), card_counts
    )


def _build_collector_edges(bank: Bank, frauds: DataFrame) -> DataFrame:
    transfers = (
        bank.transfers.where(accepted())
        .where("transfer_value > 0 AND origin_account <> destination_account")
        .selectExpr(
            "destination_account AS place", "origin_account AS account", "time_stamp"
        )
    )
    fraud_periods = frauds.groupBy("account").agg(
        F.min("time_stamp").alias("first"), F.max("time_stamp").alias("last")
    )
    in_window = (span("time_stamp", "first") <= CASH_OUT_WINDOW) & (
        span("last", "time_stamp") <= CASH_OUT_WINDOW
    )
    cash_outs = (
        transfers.join(prepare_for_skew_join(fraud_periods), "account")
        .where(in_window)
        .select("place", "account")
    )
    return _build_star_edges(
        "collector",
        cash_outs,
        transfers.groupBy("place").agg(F.count_distinct("account").alias("visitors")),
    )


def _build_owner_edges(bank: Bank, frauds: DataFrame) -> DataFrame:
    accounts = bank.accounts.selectExpr("users_id AS place", "id AS account")
    account_counts = accounts.groupBy("place").agg(F.count("*").alias("visitors"))
    return _build_star_edges(
        "owner", semi_join(accounts, frauds, ["account"]), account_counts
    )


def _build_star_edges(
    role: str, fraud_accounts: DataFrame, group_sizes: DataFrame
) -> DataFrame:
    """Link each fraud account to the lowest one in its group (the ``anchor``), forming a star instead of all pairs."""
    group_keys = [name for name in fraud_accounts.columns if name != "account"]
    fraud_accounts = fraud_accounts.distinct()
    anchors = (
        fraud_accounts.groupBy(*group_keys)
        .agg(F.min("account").alias("anchor"), F.count("*").alias("involved"))
        .join(group_sizes, group_keys)
        .where(
            (F.col("involved") > 1)
            & (F.col("involved") >= MIN_INVOLVED_SHARE * F.col("visitors"))
        )
    )
    return fraud_accounts.join(prepare_for_skew_join(anchors), group_keys).select(
        F.lit(role).alias("role"), "place", "account", "anchor"
    )
