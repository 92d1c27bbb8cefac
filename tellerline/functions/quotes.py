"""Validation and cleaning expressions for stock quote fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listed in validation order.
VALIDATED_COLUMNS = ("price", "market_cap", "volume", "high", "low")


def market_cap_or_zero() -> Column:
    """Return the market capitalisation, replacing null and NaN with 0."""
    return F.when(is_null_or_nan("market_cap"), 0.0).otherwise(F.col("market_cap"))


def blank_ticker() -> Column:
    return F.col("ticker").rlike(r"\A\p{IsWhite_Space}*\z")


def is_null_or_nan(col_name: str) -> Column:
    return F.isnull(col_name) | F.isnan(col_name)


def is_below(left: str, right: str) -> Column:
    """Return ``left < right``, or false if either is null or NaN. Spark would order NaN above every number."""
    return ((F.col(left) < F.col(right)) & ~F.isnan(right)).eqNullSafe(True)
