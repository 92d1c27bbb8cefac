"""Helpers for monetary values, which stay decimal end to end. Totals have ten more digits of precision than amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerline.functions.columns import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def coalesce_to_zero(col: ColumnOrName) -> Column:
    """Replace null with 0 and cast to ``TOTAL_TYPE``."""
    return F.coalesce(col, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows in a group that match ``where``, returning 0 if there are no values."""
    return coalesce_to_zero(
        F.sum(amount if where is None else F.when(where, as_column(amount)))
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two monetary values as doubles, returning null if ``denominator`` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def available_funds() -> Column:
    """Return an account's spendable funds. The credit limit is the minimum balance, so a negative limit adds funds."""
    return (F.col("balance") - coalesce_to_zero("credit_limit")).cast(TOTAL_TYPE)
