"""Status reports for accounts, cards and customers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.functions import money
from tellerline.functions.money import safe_divide, total
from tellerline.functions.times import DAY, epoch_micros, instant
from tellerline.operators.lookups import (
    join_lookup,
    prepare_for_skew_join,
    union_by_name,
)
from tellerline.operators.movements import get_movements
from tellerline.settings import DEFAULT_AS_OF
from tellerline.sources.tables import Bank, Source
from tellerline.statuses import Status, accepted, has_status

DORMANT_AFTER = 30 * DAY
CARD_USAGE_WINDOW = 33 * DAY
RENEWAL_NOTICE = 60 * DAY


def available_funds(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's available funds and credit utilisation, using the same rules as the funds check."""
    credit_utilisation = F.when(
        F.expr("balance < 0"), safe_divide("balance", "credit_limit")
    ).when(F.expr("balance >= 0"), 0.0)
    return Bank(spark, source).accounts.select(
        F.col("id").alias("account_id"),
        money.available_funds().alias("available"),
        F.when(F.expr("credit_limit < 0"), credit_utilisation).alias("credit_used"),
        (F.col("active") & (money.available_funds() > 0))
        .eqNullSafe(True)
        .alias("can_pay"),
    )


def customer_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise deposits, credit debt, loans and cards in one row per customer, including those with no holdings."""
    bank = Bank(spark, source)
    accounts = join_lookup(
        bank.accounts,
        "id",
        bank.cards.groupBy("accounts_id").count(),
        "accounts_id",
        cards="count",
    )
    holdings = union_by_name(
        [
            bank.bank_users.selectExpr("id AS users_id", "true AS is_customer"),
            accounts.selectExpr(
                "users_id", "true AS is_account", "balance", "active", "cards"
            ),
            bank.loans.selectExpr("users_id", "true AS is_loan", "balance"),
        ]
    )
    debt = -F.col("balance")
    return (
        holdings.groupBy("users_id")
        .agg(
            F.bool_or("is_customer").alias("is_customer"),
            F.count("is_account").alias("accounts_held"),
            F.count_if(F.expr("is_account AND active IS NOT TRUE")).alias(
                "inactive_accounts"
            ),
            total("balance", F.expr("is_account AND balance > 0")).alias("deposits"),
            total(debt, F.expr("is_account AND balance < 0")).alias("account_debt"),
            F.coalesce(F.sum("cards"), F.lit(0)).alias("cards_held"),
            F.count("is_loan").alias("loans_held"),
            total(debt, F.expr("is_loan AND balance < 0")).alias("loan_debt"),
            total("balance").alias("net_position"),
        )
        .where("is_customer")
        .drop("is_customer")
    )


def dormant_accounts(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find active accounts with no accepted movement in the 30 days before ``as_of``.

    Each row also flags whether the owner used another account in that period.
    """
    bank = Bank(spark, source)
    as_of_micros = epoch_micros(as_of)
    last_activity = (
        get_movements(bank)
        .where(accepted() & (F.col("moved_at") < instant(as_of_micros)))
        .select(
            F.explode(F.array("payer_account", "payee_account")).alias("id"), "moved_at"
        )
        .groupBy("id")
        .agg(F.max("moved_at").alias("last_activity_at"))
    )
    accounts = bank.accounts.join(last_activity, "id", "left")
    has_recent_activity = (
        F.col("last_activity_at") >= instant(as_of_micros - DORMANT_AFTER)
    ).eqNullSafe(True)
    owner_activity = prepare_for_skew_join(
        accounts.groupBy("users_id").agg(F.bool_or(has_recent_activity).alias("busy"))
    )
    dormant_df = accounts.where(F.col("active") & ~has_recent_activity)
    return join_lookup(
        dormant_df, "users_id", owner_activity, "users_id", busy="busy"
    ).selectExpr(
        "id AS account_id",
        "users_id",
        "balance",
        "last_activity_at",
        "busy IS TRUE AS owner_busy_elsewhere",
    )


def expiring_cards_in_use(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find cards with a payment attempt in the last 33 days that have expired or will within 60 days.

    Each row includes the owner's email address.
    """
    bank = Bank(spark, source)
    as_of_micros = epoch_micros(as_of)
    in_usage_window = (
        F.col("time_stamp") >= instant(as_of_micros - CARD_USAGE_WINDOW)
    ) & (F.col("time_stamp") < instant(as_of_micros))
    usage = (
        bank.card_transactions.where(in_usage_window)
        .groupBy("card_num")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(has_status(Status.CARD_EXPIRED)).alias("expired_declines"),
            total("transfer_value", accepted()).alias("spend"),
        )
    )
    cards = bank.cards.where(
        F.col("exp_date") <= instant(as_of_micros + RENEWAL_NOTICE)
    ).join(usage, "card_num")
    cards = join_lookup(
        cards, "accounts_id", bank.accounts, active="active", owner="users_id"
    ).where("active")
    is_expired = (F.col("exp_date") < instant(as_of_micros)).alias("expired")
    return join_lookup(cards, "owner", bank.bank_users, email="email").select(
        "card_num",
        "exp_date",
        is_expired,
        "attempts",
        "expired_declines",
        "spend",
        "email",
    )
