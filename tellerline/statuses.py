"""Status codes for stored records, and predicates on the ``status`` column."""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F


class Status(IntEnum):
    ACCEPTED = 1
    PENDING = 0
    INSUFFICIENT_FUNDS = -1
    INACTIVE = -2
    CARD_EXPIRED = -3
    WRONG_CODE = -4
    WRONG_ACCOUNT_TYPE = -5
    PAYMENT_TOO_LARGE = -6
    UNKNOWN_CARD = -7
    SUSPECTED_FRAUD = -8


class QuoteStatus(IntEnum):
    """Rejection reasons for quotes; accepted quotes use ``Status.ACCEPTED``."""

    BLANK_TICKER = -1
    NEGATIVE_FIGURE = -2


def has_status(*statuses: Status) -> Column:
    return F.col("status").isin([int(status) for status in statuses])


def accepted() -> Column:
    return has_status(Status.ACCEPTED)


def declined() -> Column:
    return F.col("status") < int(Status.PENDING)


def flagged() -> Column:
    return has_status(Status.SUSPECTED_FRAUD)
