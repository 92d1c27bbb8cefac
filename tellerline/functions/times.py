"""Exact timestamp arithmetic. Durations are integer microseconds."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerline.functions.columns import ColumnOrName

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_micros(dt: datetime) -> int:
    """Convert ``dt`` to microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def instant(micros: int) -> Column:
    """Build a timestamp literal from microseconds since the Unix epoch."""
    return F.timestamp_micros(F.lit(micros))


def span(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the duration from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def period(timestamp: ColumnOrName, duration: int) -> Column:
    """Return the start, in epoch microseconds, of the epoch-aligned tumbling window containing ``timestamp``."""
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(duration))


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return F.trunc(F.to_date(timestamp), "month")
