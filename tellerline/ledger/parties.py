"""Lookup joins that enrich messages with the card, accounts and loan they reference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.formats import CARD_PAYMENT, LOAN_PAYMENT, TRANSFER
from tellerline.functions.money import TOTAL_TYPE, available_funds
from tellerline.operators.decoding import has_message_type
from tellerline.operators.lookups import join_lookup, union_by_name
from tellerline.sources.tables import Bank


def get_party_tables(types: tuple[str, ...]) -> list[str]:
    """Return the names of the tables that ``with_parties`` reads for ``types``."""
    tables = {
        TRANSFER: ["accounts"],
        CARD_PAYMENT: ["accounts", "cards"],
        LOAN_PAYMENT: ["accounts", "loans"],
    }
    return sorted({table for name in types for table in tables.get(name, [])})


def with_parties(messages: DataFrame, bank: Bank, *types: str) -> DataFrame:
    """Select payments of ``types`` and add the columns their rules need. Scans ``messages`` once per type.

    ``payer_active`` and ``payee_active`` are null only if that party is unknown. For a loan payment, the payee
    is the loan and ``owed`` is its outstanding debt. ``funds`` is the amount available to the payer for this message.
    """
    return union_by_name(
        _LOOKUPS[name](messages.where(has_message_type(name)), bank) for name in types
    )


def _join_transfer_parties(transfers: DataFrame, bank: Bank) -> DataFrame:
    return join_lookup(
        _with_payee(transfers, bank), "payer_account", bank.accounts, **_payer_columns()
    )


def _join_card_parties(payments: DataFrame, bank: Bank) -> DataFrame:
    """Add card and account details. Joining cards to accounts first saves a shuffle of the much larger ``payments``."""
    payer_cols = _payer_columns()
    return join_lookup(
        _with_payee(payments.drop("payer_account"), bank),
        "card_num",
        join_lookup(bank.cards, "accounts_id", bank.accounts, **payer_cols),
        "card_num",
        card_known=F.lit(True),
        payer_account="accounts_id",
        card_pin="pin",
        card_cvc1="cvc1",
        card_cvc2="cvc2",
        card_expiry="exp_date",
        **{name: name for name in payer_cols},
    )


def _join_loan_parties(payments: DataFrame, bank: Bank) -> DataFrame:
    """Add payer and loan details. Loans cannot be paid on credit, so ``funds`` is just the account balance."""
    balance = F.col("balance").cast(TOTAL_TYPE)
    payer_cols = {
        "payer_active": _is_active(),
        "payer_type": "account_type",
        "funds": balance,
    }
    enriched_df = join_lookup(payments, "payer_account", bank.accounts, **payer_cols)
    return join_lookup(
        enriched_df, "loan_id", bank.loans, payee_active=_is_active(), owed=-balance
    )


def _with_payee(payments: DataFrame, bank: Bank) -> DataFrame:
    return join_lookup(
        payments,
        "payee_account",
        bank.accounts,
        payee_active=_is_active(),
        owed=F.lit(None).cast(TOTAL_TYPE),
    )


def _payer_columns() -> dict[str, Column]:
    return {
        "payer_active": _is_active(),
        "payer_user": F.col("users_id"),
        "funds": available_funds(),
    }


def _is_active() -> Column:
    return F.col("active").eqNullSafe(True)


_LOOKUPS = {
    TRANSFER: _join_transfer_parties,
    CARD_PAYMENT: _join_card_parties,
    LOAN_PAYMENT: _join_loan_parties,
}
