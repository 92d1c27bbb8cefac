"""Single-threaded reference implementation used to verify the Spark jobs.

It shares no code with the library: payloads are parsed with ``json``, amounts are ``Decimal``, and
messages are processed sequentially against in-memory dictionaries.
"""

import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

REQUIRED_KEYS = {
    "transaction": "origin_accounts_id destination_accounts_id memo transfer_value time_stamp status".split(),
    "card_transaction": (
        "card_num merchant_account_id memo transfer_value pin cvc1 cvc2 location time_stamp status".split()
    ),
    "loan_payment": "loan_id account_id amount time_stamp status".split(),
    "stock": "ticker name price market_cap volume high low volatility percent_change timestamp status".split(),
}
MONEY_MESSAGE_TYPES = ("transaction", "card_transaction", "loan_payment")
FAILED = ("failed", None)
SKIPPED = ("skipped", None)
DAY = timedelta(days=1)


def rows(directory, table):
    return pq.read_table(f"{directory}/{table}.parquet").to_pylist()


def integer(value, bits=64):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def code(value):
    return (
        int(value)
        if isinstance(value, str) and re.fullmatch("[0-9]{1,9}", value)
        else integer(value, 32)
    )


def money(value):
    if type(value) not in (int, Decimal) or abs(value) >= Decimal(
        "9999999999999999.995"
    ):
        return None
    return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


def figure(value):
    return float(Decimal(value)) if type(value) in (int, float, Decimal) else None


def text(value):
    return value if isinstance(value, str) else None


def instant(value):
    if isinstance(value, str) and re.fullmatch(
        r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?", value, re.ASCII
    ):
        try:
            return datetime.fromisoformat(value).replace(tzinfo=UTC)
        except ValueError:
            return None
    return None


FIELD_PARSERS = {
    **dict.fromkeys(
        ("origin_accounts_id", "destination_accounts_id", "merchant_account_id"),
        integer,
    ),
    **dict.fromkeys(("card_num", "loan_id", "account_id", "status"), integer),
    **dict.fromkeys(("pin", "cvc1", "cvc2"), code),
    **dict.fromkeys(("transfer_value", "amount"), money),
    **dict.fromkeys(
        (
            "price",
            "market_cap",
            "volume",
            "high",
            "low",
            "volatility",
            "percent_change",
        ),
        figure,
    ),
    **dict.fromkeys(("memo", "location", "ticker", "name"), text),
    **dict.fromkeys(("time_stamp", "timestamp"), instant),
}


def parse_payload(payload):
    """Parse a JSON payload into (route, missing keys, fields)."""
    try:
        body = json.loads(payload, parse_float=Decimal)
    except ValueError:
        return "bad_json", None, {}
    if not isinstance(body, dict):
        return "not_object", None, {}
    if "type" not in body:
        return "no_type", None, {}
    if text(body["type"]) not in REQUIRED_KEYS:
        return "unknown_type", None, {}
    keys = REQUIRED_KEYS[body["type"]]
    return (
        body["type"],
        sorted(set(keys) - set(body)),
        {key: FIELD_PARSERS[key](body.get(key)) for key in keys},
    )


def messages(directory, stream=None):
    """Yield deduplicated messages in arrival order, each with its route, missing keys and parsed fields."""
    rows_by_id = {
        row["message_id"]: row
        for row in (rows(directory, "stream_messages") if stream is None else stream)
    }
    for row in sorted(
        rows_by_id.values(), key=lambda row: (row["arrived_at"], row["message_id"])
    ):
        route, missing, fields = parse_payload(row["payload"])
        yield {
            **row,
            **fields,
            "route": route,
            "missing": missing,
            "pending": missing == [] and fields["status"] == 0,
        }


def pending(directory, *types):
    return [
        msg for msg in messages(directory) if msg["pending"] and msg["route"] in types
    ]


def get_amount(msg):
    return msg.get("transfer_value", msg.get("amount"))


def sum_non_null(values):
    return sum(value for value in values if value is not None)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def read_rows_by_key(directory, table):
    return {next(iter(row.values())): row for row in rows(directory, table)}


def read_recorded_spends(directory):
    spends = defaultdict(list)
    for row in rows(directory, "card_transactions"):
        spends[row["card_num"]].append((row["time_stamp"], row["transfer_value"]))
    return spends


def compute_spending(spends, as_of):
    """Return (recent spend, historical spend, spending velocity) at ``as_of``."""
    valid_spends = [
        (ts, amount) for ts, amount in spends if ts is not None and amount is not None
    ]
    recent = sum(amount for ts, amount in valid_spends if ts > as_of - 3 * DAY)
    history = sum(
        amount
        for ts, amount in valid_spends
        if as_of - 33 * DAY <= ts <= as_of - 3 * DAY
    )
    return (
        recent,
        history,
        (
            0.0
            if recent < 10
            else 0.5 if history < 100 else 10 * float(recent) / float(history) - 1
        ),
    )


def available_funds(account):
    return (
        None
        if account.get("balance") is None
        else account["balance"] - (account["credit_limit"] or 0)
    )


def score_parts(msg, funds, spends):
    """Return the fraud score components as (base score, velocity contribution)."""
    funds_ratio = float(msg["transfer_value"]) / float(funds)
    base_score = (
        0.2 * (not (msg["cvc1"] or msg["cvc2"]))
        + funds_ratio
        + 0.6 * (msg["location"] != "US")
    )
    needs_velocity_check = (
        base_score > 0.3 or msg["message_id"] % 1048576 * 2654435761 % 1000000 < 100000
    )
    return base_score, (
        compute_spending(spends, msg["arrived_at"])[2] if needs_velocity_check else 0.0
    )


class ReferenceProcessor:
    """Process ``stream`` (default: stored messages) sequentially. Accounts and loans are updated only if ``live``."""

    def __init__(self, directory, types=tuple(REQUIRED_KEYS), live=True, stream=None):
        self.live = live
        self.accounts, self.loans, self.cards = (
            read_rows_by_key(directory, table)
            for table in ("accounts", "loans", "cards")
        )
        self.spends = read_recorded_spends(directory)
        self.results = [
            self.handle(msg)
            for msg in messages(directory, stream)
            if types is None or msg["route"] in types
        ]

    def handle(self, msg):
        msg["fraud_score"] = None
        if msg["route"] == "stock" and (
            msg["market_cap"] is None or math.isnan(msg["market_cap"])
        ):
            msg["market_cap"] = 0.0
        if msg["route"] not in REQUIRED_KEYS or msg["missing"]:
            result = FAILED
        elif msg["status"] != 0:
            result = SKIPPED
        else:
            result = getattr(self, msg["route"])(msg)
        msg["outcome"], msg["status"] = (
            ("recorded", result) if isinstance(result, int) else result
        )
        if msg["route"] == "card_transaction" and msg["outcome"] == "recorded":
            self.spends[msg["card_num"]].append(
                (msg["time_stamp"], msg["transfer_value"])
            )
        return msg

    def move(self, payer, payee, value):
        if self.live:
            payer["balance"] -= value
            if payee["balance"] is not None:
                payee["balance"] += value
        return 1

    def transaction(self, msg):
        payer, payee = (
            self.accounts.get(msg[key])
            for key in ("origin_accounts_id", "destination_accounts_id")
        )
        if payer is None or payee is None:
            return FAILED
        if not (payer["active"] and payee["active"]):
            return -2
        if payer["balance"] is None or msg["transfer_value"] is None:
            return FAILED
        return (
            -1
            if available_funds(payer) < msg["transfer_value"]
            else self.move(payer, payee, msg["transfer_value"])
        )

    def card_transaction(self, msg):
        card = self.cards.get(msg["card_num"])
        amount = msg["transfer_value"]
        if card is None:
            return -7
        payer = self.accounts.get(card["accounts_id"])
        payee = self.accounts.get(msg["merchant_account_id"])
        if payer is None or payee is None:
            return FAILED
        if not (payer["active"] and payee["active"]):
            return -2
        if payer["balance"] is None or amount is None:
            return FAILED
        if available_funds(payer) < amount:
            return -1
        if card["exp_date"] is None:
            return FAILED
        if msg["arrived_at"] > card["exp_date"]:
            return -3
        auth_fields = (
            ["cvc1", *(["pin"] if card["pin"] else [])]
            if msg["cvc1"]
            else ["cvc2"] if msg["cvc2"] else []
        )
        if any(msg[field] != card[field] for field in auth_fields):
            return -4
        if available_funds(payer) == 0:
            return FAILED
        base_score, velocity = score_parts(
            msg, available_funds(payer), self.spends[msg["card_num"]]
        )
        msg["fraud_score"] = base_score + velocity
        if msg["fraud_score"] > 1:
            payer["active"] = not self.live
            return -8
        return self.move(payer, payee, amount)

    def loan_payment(self, msg):
        payer = self.accounts.get(msg["account_id"])
        loan = self.loans.get(msg["loan_id"])
        amount = msg["amount"]
        if payer is None:
            return FAILED
        if payer["account_type"] not in ("Savings", "Checking"):
            return -5
        if payer["balance"] is None or amount is None:
            return FAILED
        if payer["balance"] < amount:
            return -1
        if not payer["active"]:
            return -2
        if loan is None:
            return FAILED
        if not loan["active"]:
            return -2
        if loan["balance"] is None:
            return FAILED
        return -6 if amount > -loan["balance"] else self.move(payer, loan, amount)

    def stock(self, msg):
        for field in ("price", "market_cap", "volume", "high", "low"):
            if msg[field] is None:
                return FAILED
            if msg[field] < 0:
                return -2
        if msg["ticker"] is None:
            return FAILED
        if not msg["ticker"].strip():
            return "dropped", -1
        msg["high"] = msg["price"] if msg["high"] < msg["price"] else msg["high"]
        msg["low"] = msg["price"] if msg["low"] > msg["price"] else msg["low"]
        return 1


class RollbackProcessor(ReferenceProcessor):
    """Roll back any message whose recorded row would match the ``is_rejected`` predicate."""

    def __init__(self, directory, is_rejected):
        self.is_refused = is_rejected
        super().__init__(directory, None)

    def payer_of(self, msg):
        card = self.cards.get(msg.get("card_num"), {})
        return self.accounts.get(
            card.get(
                "accounts_id", msg.get("origin_accounts_id", msg.get("account_id"))
            ),
            {},
        )

    def handle(self, msg):
        payee = self.accounts.get(
            msg.get("destination_accounts_id", msg.get("merchant_account_id")), {}
        )
        snapshots = [
            (row, dict(row))
            for row in (
                self.payer_of(msg),
                payee,
                self.loans.get(msg.get("loan_id"), {}),
            )
        ]
        if super().handle(msg)["outcome"] == "recorded" and self.is_refused(msg):
            for row, snapshot in snapshots:
                row.update(snapshot)
            if msg["route"] == "card_transaction":
                self.spends[msg["card_num"]].pop()
            msg["outcome"], msg["status"] = "refused", None
        return msg
