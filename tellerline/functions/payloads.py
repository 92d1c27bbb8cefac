"""Strict parsers for JSON payloads and their values.

Spark's typed JSON reader is too permissive for financial data: it accepts quoted numbers, ignores trailing
text and cannot distinguish a missing key from a null. Fields are therefore parsed as variants, which
preserve the JSON type, and are cast only if that type is the expected one. Anything else becomes null.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerline.functions.money import AMOUNT_TYPE

SENTINEL_KEY = "payload_seal"

# Generated randomly per process and never persisted, so a sender cannot forge it in a payload.
_SENTINEL = secrets.token_hex(8)
_CODE_PATTERN = r"\A\d{1,9}\z"
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:[0-5]\d(\.\d{1,6})?\z"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'
# Outside these bounds a double rounds to zero cents or overflows, so precision loss does not matter.
_LOSSY_DOUBLE_BOUNDS = (1e-3, 1e17)


def parse_payload(payload: Column, value_type: str) -> Column:
    """Parse ``payload`` as the middle element of an array, between two sentinels with a secret under ``SENTINEL_KEY``.

    The sentinels are first and third only if the payload is exactly one JSON value. Closing the array loses the
    trailing sentinel, and opening another loses the leading one. ``value_type`` is ``variant``, or a struct with a
    ``SENTINEL_KEY`` string field. Unwrap the result with ``extract_variant`` or ``extract_struct``.
    """
    sentinel_json = f'{{"{SENTINEL_KEY}":"{_SENTINEL}"}}'
    wrapped = F.concat(
        F.lit(f'{{"items":[{sentinel_json},'), payload, F.lit(f",{sentinel_json}]}}")
    )
    return F.from_json(
        F.when(~_has_nonstandard_number(payload), wrapped),
        f"items array<{value_type}>, unparsed string",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "unparsed"},
    )


def extract_struct(parsed: Column) -> Column:
    """Return the payload as a struct, or null if it is not exactly one JSON object."""
    return _extract_between_sentinels(parsed, lambda item: item[SENTINEL_KEY])


def extract_variant(parsed: Column) -> Column:
    """Return the payload as a variant, or null if it is not exactly one JSON value."""
    return _extract_between_sentinels(
        parsed, lambda item: F.try_variant_get(item, f"$.{SENTINEL_KEY}", "string")
    )


def extract_number_literal(payload: Column, key: str) -> Column:
    """Extract the exact numeric literal under ``key`` from a valid payload by quoting all numbers before parsing."""
    return F.from_json(
        F.regexp_replace(payload, _STRING_OR_NUMBER, '"$1$2"'), f"{key} string"
    )[key]


def is_number(value: Column) -> Column:
    return F.substring(F.schema_of_variant(value), 1, len("DECIMAL")).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def integer(value: Column) -> Column:
    """Parse a number that has no fractional part or exponent."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", _number_to_string(value).cast("bigint")
    )


def code(value: Column) -> Column:
    """Parse a PIN or security code from an integer or a digit string. Null markers such as '' become null."""
    value_str = value.cast("string")
    parsed_code = F.when(
        is_string(value) & value_str.rlike(_CODE_PATTERN), value_str.cast("int")
    )
    return F.coalesce(integer(value).try_cast("int"), parsed_code)


def money(value: Column, written: Column) -> Column:
    """Parse a finite number as a decimal rounded to cents.

    Variants store numbers with an exponent or too many digits as doubles. Only those use the raw literal ``written``.
    """
    exact = F.when(
        F.abs(figure(value)).between(*_LOSSY_DOUBLE_BOUNDS), written
    ).otherwise(_number_to_string(value))
    literal = F.when(F.schema_of_variant(value) == "DOUBLE", exact).when(
        is_number(value), _number_to_string(value)
    )
    return literal.try_cast(AMOUNT_TYPE)


def figure(value: Column) -> Column:
    """Parse any number as a double, including NaN and infinities, which Spark serialises in quotes."""
    return F.when(
        is_number(value), F.btrim(_number_to_string(value), F.lit('"')).cast("double")
    )


def text(value: Column) -> Column:
    return F.when(is_string(value), value.cast("string"))


def time(value: Column) -> Column:
    """Parse a UTC timestamp with at most microsecond precision."""
    return F.regexp_extract(value.cast("string"), _TIME_PATTERN, 0).try_cast(
        "timestamp"
    )


def _number_to_string(number: Column) -> Column:
    """Serialise a numeric variant. Casting the string is several times faster than casting the variant."""
    return F.to_json(number)


def _extract_between_sentinels(
    parsed: Column, get_sentinel: Callable[[Column], Column]
) -> Column:
    leading, item, trailing = (F.get(parsed["items"], index) for index in range(3))
    sentinels_match = (get_sentinel(leading) == _SENTINEL) & (
        get_sentinel(trailing) == _SENTINEL
    )
    return F.when(parsed["unparsed"].isNull() & sentinels_match, item)


def _has_nonstandard_number(payload: Column) -> Column:
    """Detect unquoted +INF, -INF and +Infinity, which make a payload invalid but which Spark would parse as numbers."""
    is_candidate = payload.contains("INF") | payload.contains("+I")
    return is_candidate & F.regexp_replace(payload, _STRING_PATTERN, "").rlike(
        r"INF|\+I"
    )
