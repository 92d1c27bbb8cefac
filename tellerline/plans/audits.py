"""Data quality and reconciliation checks that detect processing errors in the recorded tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.formats import CARD_PAYMENT, LOAN_PAYMENT, MONEY_TYPES, TRANSFER
from tellerline.functions.columns import fingerprint, map_values
from tellerline.functions.money import TOTAL_TYPE, available_funds
from tellerline.operators.decoding import decode_messages
from tellerline.operators.lookups import (
    join_lookup,
    semi_join,
    prepare_for_skew_join,
    union_by_name,
)
from tellerline.operators.movements import get_account_postings, get_movements
from tellerline.operators.ordered import (
    SlicedOrdering,
    first_so_far,
    last_before,
    sum_so_far,
)
from tellerline.sources.scratch import kept
from tellerline.sources.tables import Bank, Source, get_primary_key
from tellerline.statuses import accepted


class ForeignKey(NamedTuple):
    """A column that references the primary key of the ``target`` table."""

    table: str
    column: str
    target: str


FOREIGN_KEYS = (
    ForeignKey("accounts", "users_id", "bank_users"),
    ForeignKey("loans", "users_id", "bank_users"),
    ForeignKey("cards", "accounts_id", "accounts"),
    ForeignKey("transfers", "origin_account", "accounts"),
    ForeignKey("transfers", "destination_account", "accounts"),
    ForeignKey("card_transactions", "merchant_account_id", "accounts"),
    ForeignKey("card_transactions", "card_num", "cards"),
    ForeignKey("loan_payments", "account_id", "accounts"),
    ForeignKey("loan_payments", "loan_id", "loans"),
)
_MESSAGE_TYPES = {"transfer": TRANSFER, "card": CARD_PAYMENT, "loan": LOAN_PAYMENT}
_PARTY_COLUMNS = ("payer_account", "payee_account", "card_num", "loan_id")


def overdraft_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find periods in which accepted movements left an account below its limit, which the funds check should prevent.

    Postings with the same timestamp count as one step. The stored balance is the final one, so steps are processed
    in reverse chronological order.
    """
    bank = Bank(spark, source)
    dated_postings = get_account_postings(bank).where("posted_at IS NOT NULL")
    funds = bank.accounts.select(
        F.col("id").alias("account_id"), available_funds().alias("funds")
    ).dropna()
    desc_ordering = SlicedOrdering(
        dated_postings, ["account_id"], [-F.unix_micros("posted_at"), "movement_id"]
    )
    balance_steps = (
        dated_postings.join(funds, "account_id")
        .transform(
            desc_ordering.annotate,
            undone=sum_so_far("amount"),
            next_at=last_before("posted_at"),
        )
        .where("posted_at IS DISTINCT FROM next_at")
        .withColumn("shortfall", F.expr("undone - amount - funds").cast(TOTAL_TYPE))
    )
    return (
        desc_ordering.annotate(
            balance_steps,
            ended_at=last_before(F.expr("IF(shortfall <= 0, posted_at, NULL)")),
        )
        .where("shortfall > 0")
        .groupBy("account_id", "ended_at")
        .agg(
            F.min("posted_at").alias("started_at"),
            F.count("*").alias("step_count"),
            F.max("shortfall").alias("deepest_shortfall"),
        )
        .select(
            "account_id", "started_at", "ended_at", "step_count", "deepest_shortfall"
        )
    )


def double_recorded_movements(spark: SparkSession, source: Source) -> DataFrame:
    """Find accepted movements that duplicate an earlier row except for the id, along with the account to refund."""
    bank = Bank(spark, source)
    dedup_cols = [
        "kind",
        *_PARTY_COLUMNS,
        "amount",
        "memo",
        "pin",
        "cvc1",
        "cvc2",
        "location_code",
    ]
    movements = (
        get_movements(bank, find_card_payers=False)
        .where(accepted() & F.isnotnull("moved_at"))
        .withColumns({name: fingerprint(name) for name in ("memo", "location_code")})
    )
    duplicates = (
        SlicedOrdering(movements, ["moved_at", *dedup_cols], ["movement_id"])
        .annotate(movements, original_id=first_so_far("movement_id"))
        .where("movement_id <> original_id")
    )
    return join_lookup(
        duplicates, "card_num", bank.cards, "card_num", card_account="accounts_id"
    ).selectExpr(
        "kind",
        "movement_id",
        "original_id",
        "coalesce(payer_account, card_account) AS payer_account",
        "amount",
    )


def skipped_message_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each money message marked as processed has a recorded row, and whether their statuses agree.

    Rows are matched on both parties, the amount and the timestamp, using null-safe equality.
    """
    bank = Bank(spark, source)
    join_key = F.struct("message_type", *_PARTY_COLUMNS, "amount", "time_stamp").alias(
        "identity"
    )
    skipped_messages = decode_messages(
        bank.stream_messages, *MONEY_TYPES, where="complete AND NOT pending"
    )
    claimed_status = F.col("message_status").alias("claimed_status")
    keyed_messages = kept(
        skipped_messages.select("message_id", "message_type", claimed_status, join_key)
    )
    movements = get_movements(bank, find_card_payers=False).withColumns(
        {
            "message_type": map_values("kind", _MESSAGE_TYPES),
            "time_stamp": F.col("moved_at"),
        }
    )
    matches_by_status = kept(
        semi_join(
            movements.select(join_key, "status", "movement_id"),
            keyed_messages,
            ["identity"],
        )
        .groupBy("identity", F.col("status").cast("bigint").alias("claimed_status"))
        .agg(F.count("*").alias("matches"), F.min("movement_id").alias("confirming_id"))
    )
    matches_by_key = matches_by_status.groupBy("identity").agg(
        F.sum("matches").alias("match_count"),
        F.min("confirming_id").alias("matching_id"),
    )
    match_status = F.when(F.isnotnull("confirming_id"), "confirmed").when(
        F.isnotnull("matching_id"), "status_differs"
    )
    return (
        keyed_messages.join(matches_by_status, ["identity", "claimed_status"], "left")
        .join(prepare_for_skew_join(matches_by_key), "identity", "left")
        .fillna({"match_count": 0})
        .select(
            *("message_id", "message_type", "claimed_status", "match_count"),
            match_status.otherwise("never_recorded").alias("verdict"),
            F.coalesce("confirming_id", "matching_id").alias("recorded_id"),
        )
    )


def table_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null and dangling references, which cause failed lookups, for each of ``FOREIGN_KEYS``."""
    bank = Bank(spark, source)
    primary_keys = union_by_name(
        getattr(bank, table)
        .select(F.lit(table), get_primary_key(table), F.lit(True))
        .toDF("target", "key", "found")
        for table in sorted({fk.target for fk in FOREIGN_KEYS})
    )
    # Placeholder rows keep the foreign keys of empty tables in the report without affecting the counts.
    placeholders = spark.range(1).select(
        F.inline(
            F.array(
                *(F.struct(*_foreign_key_metadata(bank, fk)) for fk in FOREIGN_KEYS)
            )
        )
    )
    reference_counts = (
        union_by_name(
            [
                *(_select_foreign_key_values(bank, fk) for fk in FOREIGN_KEYS),
                placeholders,
            ]
        )
        .groupBy("link_name", "target", "has_status", "key")
        .agg(
            F.count("is_row").alias("uses"),
            F.count_if("is_accepted").alias("accepted_uses"),
        )
    )
    return (
        reference_counts.join(primary_keys, ["target", "key"], "left")
        .groupBy("link_name")
        .agg(
            F.sum("uses").alias("row_count"),
            F.sum(F.expr("IF(key IS NULL, uses, 0)")).alias("null_rows"),
            F.sum(F.expr("IF(key IS NOT NULL AND found IS NULL, uses, 0)")).alias(
                "dangling_rows"
            ),
            F.count_if(F.expr("key IS NOT NULL AND found IS NULL")).alias(
                "dangling_ids"
            ),
            F.sum(
                F.when(
                    F.col("has_status"), F.expr("IF(found IS NULL, accepted_uses, 0)")
                )
            ).alias("accepted_broken"),
        )
    )


def _foreign_key_metadata(bank: Bank, fk: ForeignKey) -> list[Column]:
    return [
        F.lit(f"{fk.table}.{fk.column}").alias("link_name"),
        F.lit(fk.target).alias("target"),
        F.lit("status" in getattr(bank, fk.table).columns).alias("has_status"),
    ]


def _select_foreign_key_values(bank: Bank, fk: ForeignKey) -> DataFrame:
    table = getattr(bank, fk.table)
    is_accepted = accepted() if "status" in table.columns else F.lit(False)
    return table.select(
        *_foreign_key_metadata(bank, fk),
        F.col(fk.column).alias("key"),
        F.lit(True).alias("is_row"),
        is_accepted.alias("is_accepted"),
    )
