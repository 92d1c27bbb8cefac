"""Ordered validation rules for each message type. The first matching rule sets the message's reason code.

The same rules validate a message against stored balances (a dry run) and against live balances (settlement);
only the values in ``funds``, ``owed``, the ``*_active`` columns and ``suspect`` differ.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.formats import CARD_PAYMENT, LOAN_PAYMENT, QUOTE, TRANSFER
from tellerline.functions.columns import first_match
from tellerline.functions.fraud import given, in_person
from tellerline.functions.quotes import (
    VALIDATED_COLUMNS,
    blank_ticker,
    is_below,
    market_cap_or_zero,
)
from tellerline.operators.decoding import has_message_type
from tellerline.statuses import QuoteStatus, Status, accepted

# The account types that loans may be paid from.
DEPOSIT_ACCOUNT_TYPES = ("Savings", "Checking")

RECORDED = "recorded"
SKIPPED = "skipped"
DROPPED = "dropped"
FAILED = "failed"
# Outcomes and reason codes used when the database rejects a write or is unreachable.
REFUSED, PARKED = "refused", "parked"
UNWRITABLE = "unwritable"
UNREACHABLE = "database_unreachable"

# Maps reason code to (outcome, status). Any other reason means the message could not be evaluated and maps to FAILED.
VERDICTS = {
    "accepted": (RECORDED, Status.ACCEPTED),
    "insufficient_funds": (RECORDED, Status.INSUFFICIENT_FUNDS),
    "inactive": (RECORDED, Status.INACTIVE),
    "card_expired": (RECORDED, Status.CARD_EXPIRED),
    "wrong_code": (RECORDED, Status.WRONG_CODE),
    "wrong_account_type": (RECORDED, Status.WRONG_ACCOUNT_TYPE),
    "payment_too_large": (RECORDED, Status.PAYMENT_TOO_LARGE),
    "unknown_card": (RECORDED, Status.UNKNOWN_CARD),
    "suspected_fraud": (RECORDED, Status.SUSPECTED_FRAUD),
    "negative_figure": (RECORDED, QuoteStatus.NEGATIVE_FIGURE),
    "blank_ticker": (DROPPED, QuoteStatus.BLANK_TICKER),
    "already_processed": (SKIPPED, None),
    UNWRITABLE: (REFUSED, None),
    UNREACHABLE: (PARKED, None),
}

# Reason codes that might not apply with a different balance.
_BALANCE_REASONS = (
    "insufficient_funds",
    "payment_too_large",
    "unscorable",
    "suspected_fraud",
)

Rules = list[tuple[Column, str]]


def with_verdict(messages: DataFrame, *types: str) -> DataFrame:
    """Add ``reason``, ``outcome`` and ``status``, and clean stock quotes. Pending messages must be of ``types``."""
    if QUOTE in types:
        messages = messages.withColumn(
            "market_cap", F.when(has_message_type(QUOTE), market_cap_or_zero())
        )
    validated_df = with_reason(messages, _reason_column(types))
    return _with_price_in_range(validated_df) if QUOTE in types else validated_df


def with_reason(messages: DataFrame, reason: Column) -> DataFrame:
    """Set ``reason`` and derive ``outcome`` and ``status`` from it."""
    return messages.withColumn("reason", reason).withColumns(_verdict_columns())


def with_eligibility(payments: DataFrame, *types: str) -> DataFrame:
    """Add the ``eligible`` (would be accepted) and ``recordable`` flags, ignoring balance-dependent rules."""
    flag_cols = {
        "eligible": F.col("reason") == "accepted",
        "recordable": _verdict_columns()["outcome"] == RECORDED,
    }
    return (
        payments.withColumn("reason", _reason_column(types, _BALANCE_REASONS))
        .withColumns(flag_cols)
        .drop("reason")
    )


def has_outcome(outcome: str) -> Column:
    return F.col("outcome") == outcome


def unreadable() -> Column:
    return F.col("route").isin("bad_json", "not_object")


def _envelope_rules() -> Rules:
    return [
        (unreadable(), "unreadable"),
        (F.expr("message_type IS NULL"), "unroutable"),
        (F.expr("NOT complete"), "missing_key"),
        (F.expr("NOT pending"), "already_processed"),
    ]


def _transfer_rules() -> Rules:
    return [
        (F.expr("payer_active IS NULL OR payee_active IS NULL"), "unknown_account"),
        (F.expr("NOT (payer_active AND payee_active)"), "inactive"),
        *_funds_rules(),
    ]


def _card_rules() -> Rules:
    return [
        (F.expr("card_known IS NULL"), "unknown_card"),
        *_transfer_rules(),
        (F.expr("card_expiry IS NULL"), "no_expiry_date"),
        (F.expr("arrived_at > card_expiry"), "card_expired"),
        (_has_wrong_security_code(), "wrong_code"),
        (F.expr("funds = 0"), "unscorable"),
        (F.expr("suspect"), "suspected_fraud"),
    ]


def _loan_rules() -> Rules:
    return [
        (F.expr("payer_active IS NULL"), "unknown_account"),
        (
            ~F.col("payer_type").isin(*DEPOSIT_ACCOUNT_TYPES).eqNullSafe(True),
            "wrong_account_type",
        ),
        *_funds_rules(),
        (F.expr("NOT payer_active"), "inactive"),
        (F.expr("payee_active IS NULL"), "unknown_loan"),
        (F.expr("NOT payee_active"), "inactive"),
        (F.expr("owed IS NULL"), "no_balance"),
        (F.expr("amount > owed"), "payment_too_large"),
    ]


def _quote_rules() -> Rules:
    rules = []
    for col_name in VALIDATED_COLUMNS:
        rules += [
            (F.isnull(col_name), "no_figure"),
            (F.col(col_name) < 0, "negative_figure"),
        ]
    return [*rules, (F.isnull("ticker"), "no_ticker"), (blank_ticker(), "blank_ticker")]


def _funds_rules() -> Rules:
    return [
        (F.expr("funds IS NULL"), "no_balance"),
        (F.expr("amount IS NULL"), "no_amount"),
        (F.expr("funds < amount"), "insufficient_funds"),
    ]


def _has_wrong_security_code() -> Column:
    """Detect a wrong CVC1 or PIN (if the card has one) when card-present, or a wrong CVC2 (if provided) online."""

    def is_mismatch(code_col: str) -> Column:
        return ~F.col(code_col).eqNullSafe(F.col(f"card_{code_col}"))

    card_present_mismatch = is_mismatch("cvc1") | (
        given("card_pin") & is_mismatch("pin")
    )
    return F.when(in_person(), card_present_mismatch).otherwise(
        given("cvc2") & is_mismatch("cvc2")
    )


_RULES = {
    TRANSFER: _transfer_rules,
    CARD_PAYMENT: _card_rules,
    LOAN_PAYMENT: _loan_rules,
    QUOTE: _quote_rules,
}


@cache
def _reason_column(types: tuple[str, ...], ignoring: tuple[str, ...] = ()) -> Column:
    def build_reason(message_type: str) -> Column:
        rules = (
            (condition, reason)
            for condition, reason in _RULES[message_type]()
            if reason not in ignoring
        )
        return first_match(rules).otherwise("accepted")

    return first_match(
        [
            *_envelope_rules(),
            *((has_message_type(name), build_reason(name)) for name in types),
        ]
    )


@cache
def _verdict_columns() -> dict[str, Column]:
    def map_reason(mapping: dict) -> Column:
        return F.create_map(
            *(F.lit(item) for entry in mapping.items() for item in entry)
        )[F.col("reason")]

    outcome = map_reason({reason: outcome for reason, (outcome, _) in VERDICTS.items()})
    status = map_reason(
        {reason: int(status) for reason, (_, status) in VERDICTS.items() if status}
    )
    return {"outcome": F.coalesce(outcome, F.lit(FAILED)), "status": status}


def _with_price_in_range(quotes: DataFrame) -> DataFrame:
    """Widen an accepted quote's daily high/low range to include its price."""
    price = F.col("price")
    return quotes.withColumns(
        {
            "high": F.when(accepted() & is_below("high", "price"), price).otherwise(
                F.col("high")
            ),
            "low": F.when(accepted() & is_below("price", "low"), price).otherwise(
                F.col("low")
            ),
        }
    )
