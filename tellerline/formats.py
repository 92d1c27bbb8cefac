"""Schemas for the four message types: required payload keys and the columns they map to."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column

from tellerline.functions.payloads import code, figure, integer, money, text, time

TRANSFER = "transaction"
CARD_PAYMENT = "card_transaction"
LOAN_PAYMENT = "loan_payment"
QUOTE = "stock"
MONEY_TYPES = (TRANSFER, CARD_PAYMENT, LOAN_PAYMENT)
MESSAGE_TYPES = (*MONEY_TYPES, QUOTE)


class Field(NamedTuple):
    """Target column and value parser for a payload key."""

    column: str
    read: Callable[..., Column]


FORMATS = {
    TRANSFER: {
        "origin_accounts_id": Field("payer_account", integer),
        "destination_accounts_id": Field("payee_account", integer),
        "memo": Field("memo", text),
        "transfer_value": Field("amount", money),
        "time_stamp": Field("time_stamp", time),
        "status": Field("message_status", integer),
    },
    CARD_PAYMENT: {
        "card_num": Field("card_num", integer),
        "merchant_account_id": Field("payee_account", integer),
        "memo": Field("memo", text),
        "transfer_value": Field("amount", money),
        "pin": Field("pin", code),
        "cvc1": Field("cvc1", code),
        "cvc2": Field("cvc2", code),
        "location": Field("location_code", text),
        "time_stamp": Field("time_stamp", time),
        "status": Field("message_status", integer),
    },
    LOAN_PAYMENT: {
        "loan_id": Field("loan_id", integer),
        "account_id": Field("payer_account", integer),
        "amount": Field("amount", money),
        "time_stamp": Field("time_stamp", time),
        "status": Field("message_status", integer),
    },
    QUOTE: {
        "ticker": Field("ticker", text),
        "name": Field("company_name", text),
        "price": Field("price", figure),
        "market_cap": Field("market_cap", figure),
        "volume": Field("volume", figure),
        "high": Field("high", figure),
        "low": Field("low", figure),
        "volatility": Field("volatility", figure),
        "percent_change": Field("percent_change", figure),
        "timestamp": Field("time_stamp", time),
        "status": Field("message_status", integer),
    },
}


def get_columns_for_types(*types: str) -> list[str]:
    """Return the distinct columns populated by the given message types."""
    return list(
        dict.fromkeys(
            field.column for name in types for field in FORMATS[name].values()
        )
    )
