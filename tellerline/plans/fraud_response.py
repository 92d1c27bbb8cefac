"""Respond to fraud flags with alerts, account freezes, freeze audits, manual review and reactivation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.functions.columns import is_sampled, first_match
from tellerline.functions.money import total
from tellerline.functions.times import DAY, span
from tellerline.ledger.alerts import (
    ALERTS,
    REOPENING_NOTICES,
    fraud_alerts,
    reopening_notices,
)
from tellerline.operators.lookups import join_lookup, union_by_name
from tellerline.operators.movements import (
    aggregate_fraud_flags,
    with_fraud_label,
    get_movements,
    with_card_payer,
)
from tellerline.sources.scratch import kept
from tellerline.sources.table_store import TableChange, TableStore
from tellerline.sources.tables import Bank, Source
from tellerline.statuses import Status, accepted, flagged, has_status


def fraud_alert_outbox(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append an alert to the ``alerts`` outbox table in ``output`` for each flagged payment that has none yet."""
    bank = Bank(spark, source)
    store = TableStore(spark, output)
    flagged_payments = bank.card_transactions.where(flagged()).selectExpr(
        "id AS payment_id", "card_num", "transfer_value AS amount", "time_stamp", "memo"
    )
    if store.holds(ALERTS):
        flagged_payments = flagged_payments.join(
            store.read(ALERTS), "payment_id", "left_anti"
        )
    flagged_payments = join_lookup(
        with_card_payer(flagged_payments, bank),
        "payer_account",
        bank.accounts,
        payer_user="users_id",
    )
    store.commit(TableChange(ALERTS, fraud_alerts(flagged_payments, bank.bank_users)))
    return store.read(ALERTS)


def freeze_flagged_accounts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deactivate accounts with a flagged card, overwrite ``accounts`` in ``output`` and return every account's status."""
    bank = Bank(spark, source)
    store = TableStore(spark, output)
    is_flagged = F.col("flags") > 0
    updated_accounts = kept(
        join_lookup(
            bank.accounts,
            "id",
            aggregate_fraud_flags(bank),
            "account_id",
            flags="flags",
            first_flag_at="first_flag_at",
        )
        .fillna({"flags": 0})
        .withColumn("newly_frozen", is_flagged & F.col("active").eqNullSafe(True))
        .withColumn("active", F.col("active") & ~is_flagged)
    )
    store.commit(
        TableChange(
            "accounts", updated_accounts.select(*bank.accounts.columns), replaces=True
        )
    )
    return updated_accounts.selectExpr(
        "id AS account_id",
        "balance",
        "active",
        "flags",
        "first_flag_at",
        "newly_frozen",
    )


def reactivate_cleared_accounts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Reactivate frozen accounts whose fraud flags were all cleared in review, and return a decision per flagged account.

    Any confirmed fraud, flagged or not, keeps an account frozen. The full ``accounts`` table and the owner notices
    in ``reopening_notices`` are written to ``output`` in one commit; no notices are sent. Accounts already in
    ``output`` take precedence over those in ``source``, so a rerun reactivates nothing.
    """
    bank = Bank(spark, source)
    store = TableStore(spark, output)
    accounts = store.read("accounts", bank.accounts)
    flagged_or_fraud = with_fraud_label(bank.card_transactions, bank).where(
        flagged() | F.col("is_fraud")
    )
    review_counts = (
        with_card_payer(flagged_or_fraud, bank)
        .groupBy(F.col("payer_account").alias("id"))
        .agg(
            F.count_if(flagged()).alias("flags"),
            F.count_if(F.isnull("is_fraud")).alias("unreviewed"),
            F.count_if("is_fraud").alias("confirmed_frauds"),
        )
        .where("flags > 0")
    )
    decision = first_match(
        [
            (~F.col("active").eqNullSafe(False), "not_frozen"),
            (F.col("confirmed_frauds") > 0, "keep_frozen"),
            (F.col("unreviewed") > 0, "await_review"),
        ]
    )
    should_reopen = F.col("decision") == "reopen"
    decisions = accounts.join(review_counts, "id").withColumn(
        "decision", decision.otherwise("reopen")
    )
    decisions = kept(
        decisions.withColumns(
            {"active": should_reopen | F.col("active"), "account_id": F.col("id")}
        )
    )
    notices = kept(reopening_notices(decisions.where(should_reopen), bank.bank_users))
    reopened = decisions.where(should_reopen).select(*accounts.columns)
    store.commit(
        store.merge("accounts", reopened, key=["id"], opening=accounts),
        TableChange(REOPENING_NOTICES, notices),
    )
    return join_lookup(
        decisions, "account_id", notices, "account_id", email="email"
    ).select(
        "account_id",
        "flags",
        "unreviewed",
        "confirmed_frauds",
        "decision",
        "active",
        "email",
    )


def activity_after_fraud_flag(spark: SparkSession, source: Source) -> DataFrame:
    """Audit freezes by summarizing each flagged account's blocked and accepted payments in the day after its first flag."""
    bank = Bank(spark, source)
    first_flags = kept(
        aggregate_fraud_flags(bank)
        .selectExpr("account_id", "first_flag_at AS flagged_at")
        .dropna()
    )
    attempts = (
        get_movements(bank)
        .where(has_status(Status.ACCEPTED, Status.INACTIVE))
        .join(
            first_flags,
            F.expr("payer_account = account_id")
            & span("flagged_at", "moved_at").between(1, DAY),
        )
    )
    return (
        union_by_name([attempts, first_flags])
        .groupBy("account_id", "flagged_at")
        .agg(
            F.count_if(has_status(Status.INACTIVE)).alias("blocked"),
            F.count_if(accepted()).alias("leaked"),
            total("amount", accepted()).alias("leaked_amount"),
            F.min(F.when(accepted(), F.col("moved_at"))).alias("first_leak_at"),
        )
    )


def fraud_review_sample(
    spark: SparkSession, source: Source, chance: float = 0.1, seed: int = 0
) -> DataFrame:
    """Select all flagged card payments for manual review, and sample the rest with probability ``chance``.

    Rows carry inverse-probability weights. Sampling depends only on the id and ``seed``, so it is deterministic
    and a larger sample is a superset of a smaller one.
    """
    if not 0 < chance <= 1:
        raise ValueError(f"chance must be above 0 and at most 1, not {chance}")
    weight = F.when(flagged(), 1).otherwise(round(1 / chance)).alias("weight")
    return (
        Bank(spark, source)
        .card_transactions.where(flagged() | is_sampled(chance, F.lit(seed), "id"))
        .select(
            F.col("id").alias("payment_id"),
            "card_num",
            "transfer_value",
            "status",
            weight,
        )
    )
