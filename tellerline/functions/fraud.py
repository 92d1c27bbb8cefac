"""Components of the card payment fraud score.

The ``compute_*`` functions implement the scoring formula. They accept either Columns or arrays of doubles, so
Spark dry runs and sequential settlement against live balances share the same logic.
"""

from collections.abc import Callable
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerline.functions.money import safe_divide
from tellerline.functions.times import DAY
from tellerline.settings import FraudSettings

HOME_COUNTRY = "US"

# Velocity compares spend in the last 3 days with spend in the preceding 30 days.
RECENT_WINDOW = 3 * DAY
LOOKBACK_WINDOW = 33 * DAY
RECENT_WINDOWS_IN_HISTORY = (LOOKBACK_WINDOW - RECENT_WINDOW) // RECENT_WINDOW
# Below these thresholds, recent spend is not a meaningful signal and historical spend is not a reliable baseline.
MIN_RECENT_SPEND = 10
MIN_HISTORY_SPEND = 100
VELOCITY_WITHOUT_HISTORY = 0.5

Values = TypeVar("Values", Column, np.ndarray)


def _if_else(
    condition: Column, then: Column | float, otherwise: Column | float
) -> Column:
    return F.when(condition, then).otherwise(otherwise)


def compute_velocity(
    recent: Values, history: Values, if_else: Callable = _if_else
) -> Values:
    growth = RECENT_WINDOWS_IN_HISTORY * recent / history - 1
    return if_else(
        recent < MIN_RECENT_SPEND,
        0.0,
        if_else(history < MIN_HISTORY_SPEND, VELOCITY_WITHOUT_HISTORY, growth),
    )


def compute_base_score(
    code_score: Values, funds_ratio: Values, geo_score: Values, settings: FraudSettings
) -> Values:
    return code_score + settings.amount_weight * funds_ratio + geo_score


def compute_velocity_risk(
    base: Values,
    spot_checked: Values,
    spend_velocity: Values,
    settings: FraudSettings,
    if_else: Callable = _if_else,
) -> Values:
    return if_else(
        (base > settings.velocity_gate) | spot_checked,
        settings.velocity_weight * spend_velocity,
        0.0,
    )


def given(code_col: str) -> Column:
    """Check whether a code was provided. Terminals send null or 0 when none was entered."""
    return F.coalesce(code_col, F.lit(0)) != 0


def in_person() -> Column:
    return given("cvc1")


def without_code() -> Column:
    return ~(given("cvc1") | given("cvc2"))


def abroad() -> Column:
    return ~F.col("location_code").eqNullSafe(HOME_COUNTRY)


def velocity() -> Column:
    """Return the relative change in spend rate from ``history_spend`` to ``recent_spend``: 0 if equal, 1 if doubled."""
    return compute_velocity(
        F.col("recent_spend").cast("double"), F.col("history_spend").cast("double")
    )


def code_risk(settings: FraudSettings) -> Column:
    return F.when(without_code(), settings.no_code_weight).otherwise(0.0)


def amount_risk(settings: FraudSettings) -> Column:
    return settings.amount_weight * safe_divide("amount", "funds")


def location_risk(settings: FraudSettings) -> Column:
    return F.when(abroad(), settings.abroad_weight).otherwise(0.0)


def base_score(settings: FraudSettings) -> Column:
    """Compute the score before velocity from the security codes, the ``amount`` to ``funds`` ratio and the location."""
    return compute_base_score(
        code_risk(settings),
        safe_divide("amount", "funds"),
        location_risk(settings),
        settings,
    )


def is_spot_checked(settings: FraudSettings) -> Column:
    """Sample messages by a multiplicative hash of their id, so a replay selects the same ones."""
    hash_bucket = F.pmod("message_id", F.lit(2**20)) * 2_654_435_761 % 1_000_000
    return hash_bucket < round(settings.spot_check_rate * 1_000_000)


def velocity_risk(settings: FraudSettings) -> Column:
    """Return the velocity component that is added to the base score."""
    return compute_velocity_risk(
        base_score(settings), is_spot_checked(settings), velocity(), settings
    )


def fraud_score(settings: FraudSettings) -> Column:
    return base_score(settings) + velocity_risk(settings)
