"""Compare the message profiling, quarantine and reconciliation jobs with pure-Python reference results."""

import json
import math
from collections import Counter

from tellerline.plans import intake, parking
from tellerline.plans.audits import skipped_message_reconciliation
from tellerline.plans.quotes import quote_feed_quality
from tellerline.sources.table_store import TableStore
from tests import one_by_one as model
from tests.one_by_one import (
    MONEY_MESSAGE_TYPES,
    REQUIRED_KEYS,
    get_amount,
    group_by,
    sum_non_null,
)
from tests.support import (
    APRIL,
    assert_same_rows,
    collect_by_key,
    deliveries,
    numbered,
    payload,
    recorded_transfer,
    write_bank,
)

REFERENCED_TABLES = {
    "transaction": {
        "origin_accounts_id": "accounts",
        "destination_accounts_id": "accounts",
    },
    "card_transaction": {"card_num": "cards", "merchant_account_id": "accounts"},
    "loan_payment": {"loan_id": "loans", "account_id": "accounts"},
}


def lookup_tables(bank):
    return {
        table: model.read_rows_by_key(bank, table)
        for table in ("accounts", "cards", "loans")
    }


def tables_with_missing_references(route, fields, tables):
    unmatched_tables = {
        table
        for key, table in REFERENCED_TABLES[route].items()
        if fields[key] not in tables[table]
    }
    card = tables["cards"].get(fields.get("card_num"))
    return unmatched_tables | (
        {"accounts"}
        if card and card["accounts_id"] not in tables["accounts"]
        else set()
    )


def test_decode_money_messages(spark, bank):
    expected = [
        (
            *map(msg.get, ("message_id", "route", "arrived_at")),
            msg.get("origin_accounts_id", msg.get("account_id")),
            msg.get("destination_accounts_id", msg.get("merchant_account_id")),
            *(msg.get("card_num"), msg.get("loan_id"), get_amount(msg)),
            *map(
                msg.get,
                ("memo", "pin", "cvc1", "cvc2", "location", "time_stamp", "status"),
            ),
        )
        for msg in model.messages(bank)
        if msg["route"] in MONEY_MESSAGE_TYPES and not msg["missing"]
    ]
    assert_same_rows(intake.decode_money_messages(spark, bank), expected)


def test_daily_route_counts(spark, bank):
    expected = []
    for key, messages in group_by(
        model.messages(bank), lambda msg: (msg["arrived_at"].date(), msg["route"])
    ).items():
        pending = sum(msg["pending"] for msg in messages)
        complete = sum(msg["missing"] == [] for msg in messages)
        expected.append(
            (
                *key,
                len(messages),
                sum(bool(msg["missing"]) for msg in messages),
                complete - pending,
                pending,
            )
        )
    assert_same_rows(intake.daily_route_counts(spark, bank), expected)


def test_missing_references(spark, bank):
    tables = lookup_tables(bank)
    missing_refs = [
        ((key, msg[key]), get_amount(msg), msg["arrived_at"])
        for msg in model.pending(bank, *MONEY_MESSAGE_TYPES)
        for key, table in REFERENCED_TABLES[msg["route"]].items()
        if msg[key] not in tables[table]
    ]
    expected = [
        (
            *key,
            len(group),
            sum_non_null(ref[1] for ref in group),
            group[0][2],
            group[-1][2],
        )
        for key, group in group_by(missing_refs, lambda ref: ref[0]).items()
    ]
    assert_same_rows(intake.missing_references(spark, bank), expected)


def test_schema_drift(spark, bank):
    def get_type_code(body, key):
        return (
            {type(None): 1, int: 2, float: 2, str: 3}.get(type(body[key]), 4)
            if key in body
            else 0
        )

    routable = (msg for msg in model.messages(bank) if msg["route"] in REQUIRED_KEYS)
    expected = []
    for (day, route), messages in group_by(
        routable, lambda msg: (msg["arrived_at"].date(), msg["route"])
    ).items():
        bodies = [json.loads(msg["payload"]) for msg in messages]
        for key in set(REQUIRED_KEYS[route]).union(*bodies) - {"type"}:
            type_codes = [get_type_code(body, key) for body in bodies]
            expected.append(
                (
                    day,
                    route,
                    key,
                    key in REQUIRED_KEYS[route],
                    *map(type_codes.count, range(5)),
                )
            )
    assert_same_rows(intake.message_schema_drift(spark, bank), expected)


def test_producer_retries(spark, bank):
    expected = []
    for first, *retries in group_by(
        model.pending(bank, *MONEY_MESSAGE_TYPES), lambda msg: msg["payload"]
    ).values():
        for attempt, msg in enumerate(retries, 2):
            delay = (msg["arrived_at"] - first["arrived_at"]).total_seconds()
            expected.append(
                (
                    msg["message_id"],
                    msg["route"],
                    first["message_id"],
                    attempt,
                    delay,
                    get_amount(msg),
                )
            )
    assert_same_rows(intake.producer_retry_duplicates(spark, bank), expected)


def test_quote_feed_quality(spark, bank):
    def get_quality_flags(msg):
        values = map(msg.get, ("price", "market_cap", "volume", "high", "low"))
        price, market_cap, volume, high, low = (
            math.nan if value is None else value for value in values
        )
        has_missing = any(map(math.isnan, (price, volume, high, low)))
        has_negative = any(
            value < 0 for value in (price, market_cap, volume, high, low)
        )
        issues = (
            math.isnan(market_cap),
            has_missing,
            has_negative,
            high < price,
            low > price,
            msg["timestamp"] is None,
        )
        return True, *issues, not any(issues)

    groups = group_by(
        model.pending(bank, "stock"),
        lambda msg: msg["ticker"] if (msg["ticker"] or "").strip() else None,
    )
    expected = [
        (ticker, *map(sum, zip(*map(get_quality_flags, messages))))
        for ticker, messages in groups.items()
    ]
    assert_same_rows(quote_feed_quality(spark, bank), expected)


def test_quarantine_is_idempotent(spark, bank, tmp_path):
    tables = lookup_tables(bank)

    def get_reason(msg):
        if msg["route"] not in MONEY_MESSAGE_TYPES:
            reasons = {
                "bad_json": "unreadable",
                "not_object": "unreadable",
                "stock": "archive",
            }
            return reasons.get(msg["route"], "unroutable")
        if msg["missing"]:
            return "missing_key"
        unmatched_tables = tables_with_missing_references(msg["route"], msg, tables)
        return (
            "unknown_account"
            if msg["pending"]
            and "accounts" in unmatched_tables
            and "cards" not in unmatched_tables
            else None
        )

    first_df, rerun_df = (
        parking.quarantine_and_archive_messages(spark, bank, str(tmp_path))
        for _ in range(2)
    )

    expected = {
        msg["message_id"]: (get_reason(msg), msg["payload"])
        for msg in model.messages(bank)
        if get_reason(msg)
    }
    assert collect_by_key(rerun_df, "message_id", "reason", "payload") == expected
    assert collect_by_key(rerun_df, "dead_letter_key", "message_id") == collect_by_key(
        first_df, "dead_letter_key", "message_id"
    )


def test_triage_failover_items(spark, bank, tmp_path):
    tables = lookup_tables(bank)

    def classify_payload(text):
        route, missing, fields = model.parse_payload(text)
        if route not in MONEY_MESSAGE_TYPES:
            return ("stock", "archive") if route == "stock" else (None, "unroutable")
        conditions = {
            "incomplete": missing,
            "processed": fields["status"] != 0,
            "bad_amount": get_amount(fields) is None,
            "unresolved": tables_with_missing_references(route, fields, tables),
        }
        return route, next(
            (verdict for verdict, matched in conditions.items() if matched), "replay"
        )

    payload_counts = Counter(
        row["payload"] for row in model.rows(bank, "failover_items")
    )
    result_df = parking.triage_failover_items(spark, bank, str(tmp_path))

    assert_same_rows(
        result_df,
        [
            (text, *classify_payload(text), count)
            for text, count in payload_counts.items()
        ],
    )
    resubmitted = collect_by_key(
        TableStore(spark, str(tmp_path)).read("resubmit"), "payload", "verdict"
    )
    assert resubmitted == {
        text: "replay"
        for text in payload_counts
        if classify_payload(text)[1] == "replay"
    }


def test_reconciles_skipped_messages_with_recorded_rows(spark, tmp_path):
    def make_transfer(amount, status):
        return recorded_transfer(1, 2, amount) | {"status": status}

    cases = {
        payload("transaction", status=1): (1, 3, "confirmed", 2),
        payload("transaction", status=-1, memo="other"): (-1, 3, "confirmed", 1),
        payload("transaction", status=None): (None, 3, "status_differs", 1),
        payload("transaction", status=2**40): (2**40, 3, "status_differs", 1),
        payload("transaction", status=1, transfer_value=None): (1, 1, "confirmed", 4),
        payload("transaction", status=1, transfer_value=21): (
            1,
            0,
            "never_recorded",
            None,
        ),
        payload("card_transaction", status=-7, card_num=None, time_stamp=None): (
            -7,
            1,
            "confirmed",
            1,
        ),
        payload("loan_payment", status=1, account_id=2): (1, 0, "never_recorded", None),
        payload("loan_payment", status=1): (1, 1, "confirmed", 1),
    }
    bank = write_bank(
        tmp_path,
        stream_messages=deliveries(
            [*cases, payload("transaction"), payload("transaction", ["memo"], status=1)]
        )
        * 2,
        transfers=numbered(
            [
                make_transfer(20, -1),
                make_transfer(20, 1),
                make_transfer(20, 1),
                make_transfer(None, 1),
            ]
        ),
        card_transactions=numbered(
            [{"merchant_account_id": 2, "transfer_value": 20, "status": -7}]
        ),
        loan_payments=numbered(
            [{"loan_id": 1, "account_id": 1, "amount": 20, "date_time": APRIL}]
        ),
    )
    result_df = skipped_message_reconciliation(spark, bank)
    actual = collect_by_key(
        result_df,
        "message_id",
        "claimed_status",
        "match_count",
        "verdict",
        "recorded_id",
    )
    assert actual == dict(enumerate(cases.values(), 1))
