"""Generate a small, randomized bank dataset full of edge cases. All data is synthetic.

Keys are skewed: a third of all rows belong to one account, card, loan or ticker. Timestamps fall on, or within a
microsecond of, the boundaries the jobs check. Amounts are round enough to bring a balance to exactly zero. The data
also includes nulls in every nullable column, orphaned foreign keys, duplicate rows and malformed payloads.
"""

import math
import random

from tests.support import (
    APRIL,
    BASE_CARD_NUM,
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    account,
    card,
    loan,
    payload,
    write_bank,
)

ACCOUNTS, CARDS, LOANS, USERS = 40, 16, 12, 20
DORMANCY_TEST_ACCOUNTS = range(100, 110)
MEMOS = (
    "rent",
    "Rent",
    "",
    " ",
    None,
    "家賃",
    'a "quoted"\nline',
    "x" * 300,
    "x" * 299 + "y",
    "+INF",
)
LOCATIONS = ("US",) * 12 + ("us", "US ", " fr", "FR", "", None, "USA", "ß1")
TICKERS = (
    "AB",
    "ab",
    "AB ",
    "CD",
    "EF",
    "GH",
    "IJ",
    "KL",
    "Ω",
    "😀",
    "￮",
    "",
    "  ",
    None,
)
QUOTE_VALUES = (
    (10.0,) * 8 + (9.5, 11.0, 12.25, 20.0) * 6 + (0.0, -1.0, math.nan, math.inf, None)
)
SMALL_AMOUNTS = (5, 10, 10, 20, 20, 50, 100, 0, -10, -20, None)
LARGE_AMOUNTS = (800, 999.99, 1000, 1000, 1250, 5000, 5000.01)
INVALID_PAYLOADS = (
    "",
    "{",
    "[1]",
    "null",
    '"stock"',
    "{}",
    '{"type": null}',
    '{"type": "Stock"}',
    "{'type': 'stock'}",
)


class RandomDataGenerator(random.Random):
    def key(self, count, first=1):
        """Return a skewed random key: ``first`` about a third of the time, and occasionally a nonexistent key."""
        return first if self.random() < 1 / 3 else first + self.randrange(count + 1)

    def or_null(self, value):
        return None if self.random() < 0.04 else value

    def time(self, start, day_offsets):
        time_of_day = (
            self.choice((0, 0, 2, 12)) * HOUR
            + self.choice((0, 0, 10, 20, 30, 60)) * MINUTE
        )
        return (
            start
            + self.choice(day_offsets) * DAY
            + time_of_day
            + self.choice((0, 0, 0, 1, -1)) * MICROSECOND
        )

    def recorded_time(self):
        return self.or_null(
            self.time(
                APRIL, (-150, -47, -36, -33, -30, -14, -10, -7, -4, -3, -3, -1, 0, 1)
            )
        )


def write_edge_case_bank(output_dir, seed=0):
    dice = RandomDataGenerator(seed)
    card_transactions = _random_records(
        dice,
        1200,
        _random_card_payment,
        (1, 1, 1, 1, 1, -1, -2, -3, -4, -4, -4, -7, -8),
    )
    return write_bank(
        output_dir,
        bank_users=[_random_user(dice, user_id) for user_id in range(1, USERS + 1)],
        accounts=[
            _account(dice, account_id)
            for account_id in (*range(1, ACCOUNTS + 1), *DORMANCY_TEST_ACCOUNTS)
        ],
        cards=[_random_card(dice, card_index) for card_index in range(CARDS)],
        loans=[_random_loan(dice, loan_id) for loan_id in range(1, LOANS + 1)],
        transfers=_random_records(dice, 700, _random_transfer, (1, 1, 1, 1, -1, -2))
        + _dormancy_boundary_transfers(),
        card_transactions=card_transactions,
        loan_payments=_random_records(
            dice, 150, _random_loan_payment, (1, 1, 1, -1, -2, -5, -6)
        ),
        stocks=_random_records(dice, 900, _random_quote, (1, 1, 1, -2)),
        fraud_labels=[
            {"card_transaction_id": txn_id, "is_fraud": dice.random() < 0.1}
            for txn_id in dice.sample(range(1400), 400)
        ],
        stream_messages=_random_stream(dice, 1900),
        failover_items=[
            {"item_key": 7, "payload": _random_payload(dice, APRIL)} for _ in range(200)
        ]
        * 2,
    )


def _random_user(dice, user_id):
    fields = {
        "first_name": " Zoë",
        "last_name": f"Test{user_id}",
        "email": f"User{user_id}@example.com",
    }
    return {
        "id": user_id,
        **{column: dice.or_null(value) for column, value in fields.items()},
    }


def _account(dice, account_id):
    if account_id == 1:
        return account(account_id, 3000)
    return account(
        account_id,
        dice.or_null(dice.choice((0, 20, 100, 500, 2000, 20000, -100))),
        users_id=dice.or_null(dice.key(USERS)),
        account_type=dice.choice(
            ("Checking", "Checking", "Savings", "Savings", "savings", "Credit", None)
        ),
        credit_limit=dice.choice((None, None, 0, -100, -500, 20)),
        debt_interest=dice.choice(QUOTE_VALUES),
        active=dice.or_null(dice.random() < 0.93),
    )


def _random_card(dice, card_index):
    if card_index == 0:
        return card(1)
    return card(
        dice.or_null(dice.randint(1, ACCOUNTS + 1)),
        BASE_CARD_NUM + card_index,
        pin=dice.choice((1234, 1234, 0, None)),
        cvc1=dice.or_null(111),
        exp_date=dice.or_null(
            APRIL + dice.choice((-1, 0, 3, 60, 61, 400, 400, 400)) * DAY
        ),
    )


def _random_loan(dice, loan_id):
    return loan(
        loan_id,
        dice.or_null(dice.choice((-100, -500, -1200, -90000, 0, 10))),
        users_id=dice.or_null(dice.key(USERS)),
        interest_rate=dice.choice((0.0, 0.05, 0.12, 0.12, 0.3, -0.1, math.nan, None)),
        monthly_payment=dice.or_null(dice.choice((12, 20, 100, 0))),
        loan_type=dice.or_null(dice.choice(("Auto", "Checking"))),
        active=dice.or_null(dice.random() < 0.9),
    )


def _random_records(dice, count, make_row, statuses):
    rows = [{**make_row(dice), "status": dice.choice(statuses)} for _ in range(count)]
    rows += dice.choices(rows, k=count // 20) + [{**rows[0], "status": 1}] * 50
    dice.shuffle(rows)
    return [{"id": row_id, **row} for row_id, row in enumerate(rows, 1)]


def _random_transfer(dice):
    return {
        "origin_account": dice.key(ACCOUNTS),
        "destination_account": dice.key(ACCOUNTS),
        "memo": dice.choice(MEMOS),
        "transfer_value": dice.choice(SMALL_AMOUNTS + LARGE_AMOUNTS),
        "time_stamp": dice.recorded_time(),
    }


def _dormancy_boundary_transfers():
    timestamps = (APRIL - 30 * DAY - MICROSECOND, APRIL - 30 * DAY, APRIL, None)
    return [
        {
            "id": -account_id,
            "origin_account": 1,
            "destination_account": account_id,
            "time_stamp": timestamp,
            "status": 1,
        }
        for account_id, timestamp in zip(DORMANCY_TEST_ACCOUNTS, timestamps)
    ]


def _random_card_payment(dice):
    return {
        "card_num": dice.or_null(dice.key(CARDS, BASE_CARD_NUM)),
        "merchant_account_id": dice.or_null(dice.key(ACCOUNTS)),
        "memo": dice.choice(MEMOS),
        "transfer_value": dice.choice(SMALL_AMOUNTS),
        "pin": dice.choice((1234, 1234, 1234, 9, None)),
        "cvc1": dice.choice((111, 111, 111, 9, 0, None, None, None)),
        "cvc2": dice.choice((222, 222, 222, 9, 0, None)),
        "location_code": dice.choice(LOCATIONS),
        "time_stamp": dice.recorded_time(),
    }


def _random_loan_payment(dice):
    return {
        "loan_id": dice.or_null(dice.key(LOANS)),
        "account_id": dice.key(ACCOUNTS),
        "amount": dice.choice(SMALL_AMOUNTS),
        "date_time": dice.recorded_time(),
    }


def _random_quote(dice):
    metrics = {
        name: dice.choice(QUOTE_VALUES)
        for name in ("price", "market_cap", "volume", "high", "low")
    }
    return {
        "ticker": TICKERS[dice.key(len(TICKERS) - 1, 0)],
        "time_stamp": dice.recorded_time(),
        **metrics,
    }


def _random_stream(dice, count):
    messages = []
    for message_id in dice.sample(range(-100, 10**7), count):
        arrived_at = dice.time(APRIL, (0, 0, 1, 3, 4, 7, 8, 33, 36))
        is_resend = messages and dice.random() < 0.08
        raw_payload = (
            messages[dice.key(len(messages) - 1, 0)]["payload"]
            if is_resend
            else _random_payload(dice, arrived_at)
        )
        key = f"key-{dice.key(80)}"
        messages.append(
            {
                "message_id": message_id,
                "arrived_at": arrived_at,
                "partition_key": key,
                "payload": raw_payload,
            }
        )
    return messages + dice.choices(messages, k=count // 20)


def _random_payload(dice, arrived_at):
    delay = dice.choice((0 * DAY,) * 8 + (HOUR, -MINUTE, DAY, -DAY, 3 * DAY, 33 * DAY))
    delay += dice.choice((0, 0, 1, -1)) * MICROSECOND
    event_time = dice.or_null(
        (arrived_at - delay).replace(tzinfo=None).isoformat(dice.choice(" T"))
    )
    message_type = dice.choice(
        ("transaction",) * 3
        + ("card_transaction",) * 4
        + ("loan_payment", "stock", "stock")
    )
    if message_type == "transaction":
        fields = _random_transfer(dice)
        fields |= {
            f"{side}_accounts_id": fields[f"{side}_account"]
            for side in ("origin", "destination")
        }
    elif message_type == "card_transaction":
        fields = _random_card_payment(dice)
        fields |= {
            "location": fields["location_code"],
            "pin": dice.choice((1234, 1234, "1234", "\\N", "", 0)),
        }
    else:
        fields = (
            {**_random_loan_payment(dice), "date_time": None}
            if message_type == "loan_payment"
            else _random_quote(dice)
        )
    fields |= {
        "time_stamp": event_time,
        "timestamp": event_time,
        "status": dice.choice((0,) * 20 + (1, -1, None, "0")),
    }
    if dice.random() < 0.05:
        fields[dice.choice(sorted(fields))] = dice.choice(
            ("12", 1.5, True, [1], {"status": 0})
        )
    raw_payload = payload(
        message_type,
        without=dice.sample(sorted(fields), 2) if dice.random() < 0.04 else (),
        **fields,
    )
    return (
        dice.choice((*INVALID_PAYLOADS, raw_payload[:-1], raw_payload + "}"))
        if dice.random() < 0.04
        else raw_payload
    )
