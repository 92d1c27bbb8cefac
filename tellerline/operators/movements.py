"""Normalize transfers, card payments and loan payments to a common movement schema and derive their postings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.operators.lookups import join_lookup, union_by_name
from tellerline.sources.tables import Bank
from tellerline.statuses import accepted, flagged


def get_movements(bank: Bank, find_card_payers: bool = True) -> DataFrame:
    """Return all recorded movements, regardless of status.

    Resolving a card payment's payer requires a join to the cards table; it is null if ``find_card_payers`` is False.
    """
    transfers = bank.transfers.selectExpr(
        "'transfer' AS kind",
        "id AS movement_id",
        "origin_account AS payer_account",
        "destination_account AS payee_account",
        "transfer_value AS amount",
        "time_stamp AS moved_at",
        "memo",
        "status",
    )
    card_payments = bank.card_transactions.selectExpr(
        "'card' AS kind",
        "id AS movement_id",
        "card_num",
        "merchant_account_id AS payee_account",
        "transfer_value AS amount",
        "time_stamp AS moved_at",
        *("memo", "pin", "cvc1", "cvc2", "location_code", "status"),
    )
    loan_payments = bank.loan_payments.selectExpr(
        "'loan' AS kind",
        "id AS movement_id",
        "account_id AS payer_account",
        "loan_id",
        "amount",
        "date_time AS moved_at",
        "status",
    )
    if find_card_payers:
        card_payments = with_card_payer(card_payments, bank)
    return union_by_name([transfers, card_payments, loan_payments])


def is_accepted_with_amount() -> Column:
    return accepted() & F.isnotnull("amount")


def postings(bank: Bank) -> DataFrame:
    """Return the debit and credit postings for every accepted movement with a non-null amount."""
    debits = get_movements(bank).where(is_accepted_with_amount())
    credits = get_movements(bank, find_card_payers=False).where(
        is_accepted_with_amount()
    )
    return debits.selectExpr(
        "kind",
        "movement_id",
        "'debit' AS leg",
        "'account' AS entity",
        "payer_account AS entity_id",
        "-amount AS amount",
        "moved_at AS posted_at",
    ).union(
        credits.selectExpr(
            "kind",
            "movement_id",
            "'credit' AS leg",
            "IF(kind = 'loan', 'loan', 'account') AS entity",
            "coalesce(payee_account, loan_id) AS entity_id",
            "amount",
            "moved_at AS posted_at",
        )
    )


def get_account_postings(bank: Bank) -> DataFrame:
    """Return the account postings with a non-null ``entity_id``, renamed to ``account_id``."""
    account_postings = postings(bank).where(
        "entity = 'account' AND entity_id IS NOT NULL"
    )
    return account_postings.drop("entity").withColumnRenamed("entity_id", "account_id")


def with_card_payer(payments: DataFrame, bank: Bank) -> DataFrame:
    """Add ``payer_account``, the account linked to the card."""
    return join_lookup(
        payments, "card_num", bank.cards, "card_num", payer_account="accounts_id"
    )


def aggregate_fraud_flags(bank: Bank) -> DataFrame:
    """Aggregate card payments flagged as fraud by ``account_id`` into a ``flags`` count and ``first_flag_at``."""
    return (
        with_card_payer(bank.card_transactions.where(flagged()), bank)
        .where("payer_account IS NOT NULL")
        .groupBy(F.col("payer_account").alias("account_id"))
        .agg(F.count("*").alias("flags"), F.min("time_stamp").alias("first_flag_at"))
    )


def with_fraud_label(payments: DataFrame, bank: Bank) -> DataFrame:
    """Add the manual review label ``is_fraud`` to recorded card payments; null if a payment was not reviewed."""
    return join_lookup(
        payments, "id", bank.fraud_labels, "card_transaction_id", is_fraud="is_fraud"
    )
