"""Tests for strict payload parsing. All malformed payloads are synthetic."""

import math
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tellerline import Bank
from tellerline.formats import FORMATS
from tellerline.functions.payloads import SENTINEL_KEY
from tellerline.operators.decoding import decode_all_messages, decode, decode_messages
from tellerline.plans.processing import process_transfers
from tests.one_by_one import parse_payload
from tests.support import (
    APRIL,
    account,
    collect_by_key,
    deliveries,
    payload,
    collect_rows,
    write_bank,
)

TRANSFER_PAYLOAD = payload("transaction")

# Synthetic JSON injection attempts that close or reopen the array the parser wraps around each payload.
FAKE_SENTINELS = ('{"end_of_payload":true}', f'{{"{SENTINEL_KEY}":"0123456789abcdef"}}')
INJECTION_SUFFIXES = [
    suffix
    for sentinel in FAKE_SENTINELS
    for suffix in (f",{sentinel}]}}", f',{sentinel}],"x":[0', f",{sentinel}")
] + ['],"x":[0']
INJECTION_PREFIXES = [
    '0],"items":[',
    '0],"items":[0,',
    *(f'0],"items":[{sentinel},' for sentinel in FAKE_SENTINELS),
]
INJECTION_PAYLOADS = [
    prefix + TRANSFER_PAYLOAD + suffix
    for prefix in ["", *INJECTION_PREFIXES]
    for suffix in ["", *INJECTION_SUFFIXES]
    if prefix or suffix
]

EXPECTED_ROUTES = {
    TRANSFER_PAYLOAD: "transaction",
    f" \n{TRANSFER_PAYLOAD}\t": "transaction",
    '{"type": "st\\u006fck"}': "stock",
    '{"type": "refund", "type": "stock"}': "stock",
    '{"type": "stock", "a": [NaN, -Infinity], "b": "+INF"}': "stock",
    "": "bad_json",
    " ": "bad_json",
    TRANSFER_PAYLOAD[:-1]: "bad_json",
    TRANSFER_PAYLOAD + "x": "bad_json",
    TRANSFER_PAYLOAD + TRANSFER_PAYLOAD: "bad_json",
    f"{TRANSFER_PAYLOAD},{TRANSFER_PAYLOAD}": "bad_json",
    TRANSFER_PAYLOAD + "]}": "bad_json",
    **dict.fromkeys(INJECTION_PAYLOADS, "bad_json"),
    "{'type': 'stock'}": "bad_json",
    '{"type": "stock",}': "bad_json",
    '{"type": "stock", "a": 01}': "bad_json",
    '{"type": "stock", "a": +INF}': "bad_json",
    '{"type": "stock", "a": "\\q"}': "bad_json",
    '{"type": "stock", "name": "line\nbreak"}': "bad_json",
    f"[{TRANSFER_PAYLOAD}]": "not_object",
    "null": "not_object",
    "NaN": "not_object",
    '""': "not_object",
    "12": "not_object",
    "{}": "no_type",
    '{"Type": "stock"}': "no_type",
    '{"body": {"type": "stock"}}': "no_type",
    '{"type": null}': "unknown_type",
    '{"type": ["stock"]}': "unknown_type",
    '{"type": "stock "}': "unknown_type",
    '{"type": "stock", "type": null}': "unknown_type",
}

FIELD_DECODING_CASES = {
    ("card_transaction", "card_num"): {
        "9900000000000001": 9_900_000_000_000_001,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ("9223372036854775808", "1.0", "1e2", '"1"', "true", "null", "[1]")
        ),
    },
    ("card_transaction", "pin"): {
        **{"0": 0, "-7": -7, '"0042"': 42, '"999999999"': 999_999_999},
        **dict.fromkeys(
            (
                '""',
                '"\\\\N"',
                '" 1"',
                '"1\\n"',
                '"-1"',
                '"1234567890"',
                '"١"',
                "2147483648",
                "1.0",
            )
        ),
    },
    ("loan_payment", "amount"): {
        **{
            "1": Decimal(1),
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "1.25e1": Decimal("12.5"),
        },
        "9999999999999999.99": Decimal("9999999999999999.99"),
        "1234567890123456.78e0": Decimal("1234567890123456.78"),
        "-99999999999999999949E-4": Decimal("-9999999999999999.99"),
        '5e-3, "nested": {"amount": 7e0}, "text": "\\"amount\\": 8e0"': Decimal("0.01"),
        **dict.fromkeys(
            ("0.00499999999999999999e0", "0.004" + "9" * 50, "1e-99999999", "0e5"),
            Decimal(0),
        ),
        **dict.fromkeys(
            (
                "9999999999999999.995",
                "1e400",
                "1e99999999",
                "NaN",
                "Infinity",
                '"1.00"',
                "false",
            )
        ),
    },
    ("stock", "price"): {
        **{"1": 1.0, "0.1": 0.1, "-Infinity": -math.inf, "1e400": math.inf},
        **dict.fromkeys(('"NaN"', '"1"', "true")),
    },
    ("transaction", "memo"): {
        '" É\\n\\"\\ud83d\\ude00"': ' É\n"😀',
        '""': "",
        **dict.fromkeys(("1", "{}", "true")),
    },
    ("stock", "timestamp"): {
        '"2024-02-29 23:59:59"': datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
        '"2025-04-01T00:00:00.00001"': APRIL.replace(microsecond=10),
        **dict.fromkeys(
            (
                '"2025-02-29 00:00:00"',
                '"2025-04-01 24:00:00"',
                '"2025-04-01 00:00:60"',
                '"2025-04-01"',
            )
        ),
        **dict.fromkeys(
            ('"2025-04-01 00:00:00Z"', '"2025-04-01 00:00:00.1234567"', "1743465600")
        ),
    },
}


def make_stream(spark, directory, payloads):
    return Bank(
        spark, write_bank(directory, stream_messages=deliveries(payloads))
    ).stream_messages


def test_routing_by_type_requires_single_valid_json_object(spark, tmp_path):
    assert (
        collect_by_key(
            decode(make_stream(spark, tmp_path, EXPECTED_ROUTES)), "payload", "route"
        )
        == EXPECTED_ROUTES
    )


def test_injection_payloads_produce_no_transfers(spark, tmp_path):
    bank = write_bank(
        tmp_path,
        accounts=[account(1), account(2)],
        stream_messages=deliveries(INJECTION_PAYLOADS),
    )
    assert process_transfers(spark, bank).count() == 0


@pytest.mark.parametrize(("message_type", "key"), FIELD_DECODING_CASES)
def test_invalid_field_values_decode_as_null(spark, tmp_path, message_type, key):
    expected = {
        f'{{"type": "{message_type}", "{key}": 5, "{key}": {raw_value}}}': value
        for raw_value, value in FIELD_DECODING_CASES[message_type, key].items()
    }
    decoded_df = decode_messages(
        make_stream(spark, tmp_path, expected), message_type, keep_payload=True
    )
    assert (
        collect_by_key(decoded_df, "payload", FORMATS[message_type][key].column)
        == expected
    )


def test_null_values_count_as_present_and_nested_keys_as_missing(spark, tmp_path):
    expected = {
        payload("transaction", memo=None): ("", True),
        payload("transaction", status=None): ("", False),
        payload("transaction", status=0.0): ("", False),
        payload("transaction", without=["time_stamp", "memo"], extra={"memo": "x"}): (
            "memo,time_stamp",
            False,
        ),
        "[]": (None, False),
    }
    assert (
        collect_by_key(
            decode(make_stream(spark, tmp_path, expected)),
            "payload",
            "missing_keys",
            "pending",
        )
        == expected
    )


def test_ignores_keys_outside_message_schema(spark, tmp_path):
    [msg] = collect_rows(
        decode(
            make_stream(
                spark, tmp_path, [payload("loan_payment", memo="x", transfer_value=1)]
            )
        )
    )
    assert (msg["memo"], msg["amount"]) == (None, 20)


@pytest.mark.parametrize(
    ("splits", "keep_payload"), [(1, False), (12, False), (12, True)]
)
def test_deduplicates_redeliveries_before_or_after_parsing(
    spark, tmp_path, splits, keep_payload
):
    stream_df = make_stream(spark, tmp_path, [TRANSFER_PAYLOAD, TRANSFER_PAYLOAD, "{"])
    decoded_df = decode_all_messages(
        stream_df.union(stream_df).repartition(splits), keep_payload=keep_payload
    )
    assert collect_by_key(decoded_df, "message_id", "route") == {
        1: "transaction",
        2: "transaction",
        3: "bad_json",
    }


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False)
    | st.text()
    | st.from_regex(r"[0-9]{1,10}"),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from(["type", "status"]), children),
    max_leaves=3,
)
PAYLOADS = st.sampled_from(list(FORMATS)).flatmap(
    lambda message_type: st.dictionaries(
        st.sampled_from(list(FORMATS[message_type])), JSON_VALUES, max_size=3
    ).map(lambda fields: payload(message_type, **fields))
)
CORRUPTION_TOKENS = [
    '"',
    "\\",
    "}",
    "]",
    ",",
    ":",
    "-",
    " ",
    "",
    *INJECTION_PREFIXES,
    *INJECTION_SUFFIXES,
]
CORRUPTIONS = st.tuples(st.integers(0, 600), st.sampled_from(CORRUPTION_TOKENS))


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(PAYLOADS, CORRUPTIONS), min_size=60, max_size=60))
def test_decoding_fuzzed_payloads_matches_reference_parser(
    spark, tmp_path_factory, cases
):
    payloads = [
        text[:pos] + token + text[pos + 1 :] if pos < len(text) else text
        for text, (pos, token) in cases
    ]
    payloads += [
        text + token if pos % 2 else token + text for text, (pos, token) in cases
    ]
    for msg in collect_rows(
        decode(make_stream(spark, tmp_path_factory.mktemp("random"), payloads))
    ):
        route, missing, fields = parse_payload(msg["payload"])
        assert (msg["route"], msg["missing_keys"]) == (
            route,
            None if missing is None else ",".join(missing),
        )
        assert {key: msg[FORMATS[route][key].column] for key in fields} == fields
