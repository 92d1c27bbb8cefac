"""General-purpose column helpers."""

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_DIGEST_LENGTH = 64


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return reduce(and_, map(F.isnotnull, col_names))


def is_finite(col_name: str) -> Column:
    """Check that the value is neither NaN nor infinite."""
    return F.abs(col_name) < math.inf


def first_match(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Build a CASE WHEN expression that returns the first matching case's value, or null if none match."""
    (condition, value), *remaining_cases = cases
    result = F.when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result


def map_values(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up each row's ``key`` in ``mapping``, returning null if it is missing."""
    key = as_column(key)
    return first_match((key == map_key, value) for map_key, value in mapping.items())


def fingerprint(text: ColumnOrName) -> Column:
    """Return a bounded-length comparison key: the string itself if short, otherwise its SHA-256 digest."""
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, as_column(text)).otherwise(
        F.sha2(text, 256)
    )


def is_sampled(fraction: float, *cols: ColumnOrName) -> Column:
    """Return true for about ``fraction`` of rows. Sampling hashes only ``cols``, so it is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) < round(fraction * 2**53)
