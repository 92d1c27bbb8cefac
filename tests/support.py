"""Test data builders and assertion helpers. All names, card numbers and security codes are synthetic."""

import json
import math
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tellerline.sources.tables import SCHEMAS

APRIL = datetime(2025, 4, 1, tzinfo=UTC)
MICROSECOND, MINUTE, HOUR, DAY = (
    timedelta(**{unit: 1}) for unit in ("microseconds", "minutes", "hours", "days")
)
BASE_CARD_NUM = 9_900_000_000_000_001

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "DECIMAL": pa.decimal128(18, 2),
}
_DEFAULT_FIELDS = {
    "transaction": {
        "origin_accounts_id": 1,
        "destination_accounts_id": 2,
        "memo": "rent",
        "transfer_value": 20,
    },
    "card_transaction": {
        **{
            "card_num": BASE_CARD_NUM,
            "merchant_account_id": 2,
            "memo": "groceries",
            "transfer_value": 20,
        },
        **{"pin": None, "cvc1": None, "cvc2": 222, "location": "US"},
    },
    "loan_payment": {"loan_id": 1, "account_id": 1, "amount": 20},
    "stock": {
        **{
            "ticker": "ABC",
            "name": "Abc Works",
            "price": 10,
            "market_cap": 5000,
            "volume": 30,
        },
        **{"high": 11, "low": 9, "volatility": 0.1, "percent_change": 0.2},
    },
}


def write_table(path, table, rows):
    """Write dicts to Parquet with the table's schema. Missing columns are null; decimal columns accept any number."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[dtype]
            for name, dtype in re.findall(r"(\w+) ([A-Z]+)", SCHEMAS[table])
        }
    )
    decimal_cols = {field.name for field in schema if pa.types.is_decimal(field.type)}
    converted_rows = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_cols and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(converted_rows, schema), path)


def write_bank(directory, **tables):
    """Write every bank table to ``directory`` and return its path. Tables not provided are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        write_table(directory / f"{table}.parquet", table, tables.get(table, []))
    return str(directory)


def account(account_id, balance=100, **columns):
    return {
        "id": account_id,
        "users_id": 1,
        "account_type": "Checking",
        "balance": balance,
        "active": True,
        **columns,
    }


def card(account_id, card_num=BASE_CARD_NUM, **columns):
    codes = {"pin": 1234, "cvc1": 111, "cvc2": 222}
    return {
        "card_num": card_num,
        "accounts_id": account_id,
        "exp_date": APRIL + 400 * DAY,
        **codes,
        **columns,
    }


def loan(loan_id, balance=-900, **columns):
    return {"id": loan_id, "users_id": 1, "balance": balance, "active": True, **columns}


def recorded_transfer(origin, destination, value, time=APRIL):
    return {
        "origin_account": origin,
        "destination_account": destination,
        "transfer_value": value,
        "time_stamp": time,
    }


def numbered(rows):
    """Add sequential ids starting at 1 and an accepted status, unless a row sets its own."""
    return [{"id": row_id, "status": 1, **row} for row_id, row in enumerate(rows, 1)]


def payload(message_type, without=(), **fields):
    """Build a pending message's JSON payload, overriding defaults with ``fields`` and omitting keys in ``without``."""
    time_key = "timestamp" if message_type == "stock" else "time_stamp"
    envelope = {time_key: "2025-04-01 00:00:00", "status": 0, "type": message_type}
    body = _DEFAULT_FIELDS[message_type] | envelope | fields
    return json.dumps({key: value for key, value in body.items() if key not in without})


def deliveries(payloads, first_id=1):
    """Wrap payloads in stream messages that arrive one second apart."""
    return [
        {
            "message_id": msg_id,
            "arrived_at": APRIL + timedelta(seconds=msg_id),
            "partition_key": "key",
            "payload": text,
        }
        for msg_id, text in enumerate(payloads, first_id)
    ]


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, key, *columns):
    """Collect a dict mapping ``key`` to a column value, or a tuple for multiple columns. Keys must be unique."""
    rows = collect_rows(df)
    values = {
        row[key]: row[columns[0]] if len(columns) == 1 else tuple(map(row.get, columns))
        for row in rows
    }
    assert len(values) == len(rows)
    return values


def assert_same_rows(df, expected):
    """Assert that ``df`` equals the ``expected`` tuples, ignoring row order and with a 1e-9 tolerance for doubles."""
    actual = sorted(
        (tuple(row.values()) for row in collect_rows(df)), key=_row_sort_key
    )
    expected = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _row_sort_key(row):
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
