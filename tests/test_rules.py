"""Handwritten test cases for each validation rule and each pair of rules whose order matters."""

import math

import pytest

from tellerline import FraudSettings
from tellerline.plans.processing import explain_fraud_scores, process_card_payments
from tests.support import (
    APRIL,
    BASE_CARD_NUM,
    DAY,
    account,
    card,
    deliveries,
    loan,
    numbered,
    payload,
    collect_rows,
    write_bank,
)

FAILED = ("failed", None)
SKIPPED = ("skipped", None)
ABSENT = object()


def make_case(message_type, expected, payer=(), payee=(), card=(), loan=(), **fields):
    """Build a test case for one message with its own payer (balance 100), payee, card and loan (balance 900).

    Each of the four accepts column overrides, or ``ABSENT`` to omit the row.
    """
    verdict = ("recorded", expected) if isinstance(expected, int) else expected
    return {
        "type": message_type,
        "verdict": verdict,
        "fields": fields,
        "rows": (payer, payee, card, loan),
    }


CASES = {
    "transfer": make_case("transaction", 1),
    "transfer of all funds": make_case("transaction", 1, transfer_value=100),
    "transfer on credit": make_case(
        "transaction",
        1,
        {"balance": -3295.42, "credit_limit": -4204},
        transfer_value=100,
    ),
    "transfer to a null balance": make_case("transaction", 1, payee={"balance": None}),
    "negative transfer": make_case("transaction", 1, transfer_value=-500),
    "transfer of a cent too much": make_case("transaction", -1, transfer_value=100.01),
    "transfer to an inactive account": make_case(
        "transaction", -2, payee={"active": False}, transfer_value=500
    ),
    "transfer with a null active flag": make_case(
        "transaction", -2, {"active": None, "balance": None}
    ),
    "transfer from a null balance": make_case("transaction", FAILED, {"balance": None}),
    "transfer of a quoted amount": make_case(
        "transaction", FAILED, transfer_value="20"
    ),
    "transfer to an unknown account": make_case(
        "transaction", FAILED, {"active": False}, ABSENT
    ),
    "processed transfer": make_case("transaction", SKIPPED, ABSENT, status=1),
    "incomplete transfer": make_case("transaction", FAILED, without=["memo"], status=1),
    "card payment": make_case("card_transaction", 1),
    "card on credit": make_case(
        "card_transaction",
        1,
        {"balance": -2600, "credit_limit": -4204},
        transfer_value=400,
    ),
    "card payment in person": make_case(
        "card_transaction", 1, cvc1=111, pin="1234", cvc2=9
    ),
    "card without a PIN": make_case(
        "card_transaction", 1, card={"pin": 0}, cvc1=111, pin=9
    ),
    "card payment without codes": make_case("card_transaction", 1, cvc1="\\N", cvc2=""),
    "card payment scoring exactly the threshold": make_case(
        "card_transaction", 1, transfer_value=100
    ),
    "card payment abroad for most of the funds": make_case(
        "card_transaction", -8, transfer_value=99, location="RU"
    ),
    "unknown card and merchant": make_case(
        "card_transaction", -7, payee=ABSENT, card=ABSENT
    ),
    "card of an unknown account": make_case("card_transaction", FAILED, ABSENT),
    "inactive merchant and wrong code": make_case(
        "card_transaction", -2, payee={"active": False}, cvc2=9
    ),
    "expired card short of funds": make_case(
        "card_transaction", -1, card={"exp_date": APRIL}, transfer_value=121.1
    ),
    "card on its day of expiry": make_case(
        "card_transaction", -3, card={"exp_date": APRIL}, cvc2=9
    ),
    "card without an expiry date": make_case(
        "card_transaction", FAILED, card={"exp_date": None}
    ),
    "wrong code online": make_case("card_transaction", -4, cvc2=223),
    "wrong code in person": make_case("card_transaction", -4, cvc1=112, pin=1234),
    "missing PIN": make_case("card_transaction", -4, cvc1=111),
    "code that the card lacks": make_case("card_transaction", -4, card={"cvc2": None}),
    "refund to zero funds": make_case(
        "card_transaction", FAILED, {"balance": 0}, transfer_value=-5
    ),
    "processed card payment": make_case("card_transaction", SKIPPED, status=None),
    "incomplete card payment": make_case("card_transaction", FAILED, without=["pin"]),
    "loan paid off": make_case(
        "loan_payment", 1, {"balance": 900, "account_type": "Savings"}, amount=900
    ),
    "loan overpaid": make_case("loan_payment", -6, {"balance": 9900}, amount=900.01),
    "loan paid from a credit account": make_case(
        "loan_payment", -5, {"account_type": "Credit", "active": False}
    ),
    "loan paid by overdraft": make_case(
        "loan_payment", -1, {"credit_limit": -500, "active": False}, amount=101
    ),
    "unknown loan and inactive account": make_case(
        "loan_payment", -2, {"active": False}, loan=ABSENT
    ),
    "inactive loan": make_case(
        "loan_payment", -2, loan={"active": None, "balance": None}
    ),
    "unknown loan": make_case("loan_payment", FAILED, loan=ABSENT),
    "loan with a null balance": make_case(
        "loan_payment", FAILED, loan={"balance": None}
    ),
    "loan paid from an unknown account": make_case("loan_payment", FAILED, ABSENT),
    "processed loan payment": make_case("loan_payment", SKIPPED, status=1),
    "quote": make_case("stock", 1),
    "quote above its high": make_case("stock", 1, price=12),
    "quote below its low": make_case("stock", 1, price=8),
    "quote with NaN figures": make_case("stock", 1, market_cap=math.nan, low=math.nan),
    "quote with a negative before a null": make_case(
        "stock", -2, price=-900, volume=None
    ),
    "quote with a null before a negative": make_case(
        "stock", FAILED, price=None, volume=-1
    ),
    "quote with a blank ticker": make_case("stock", ("dropped", -1), ticker=" 　"),
    "quote without a ticker": make_case("stock", FAILED, ticker=None),
    "processed quote": make_case("stock", SKIPPED, status=1),
}
CASE_IDS = {name: case_id for case_id, name in enumerate(CASES, 1)}


@pytest.fixture
def spree(tmp_path):
    """Write a bank with a pending foreign card payment of 20 against a balance of 100.

    The card spent 500 in the last three days and 1,500 in the preceding thirty.
    """
    history = [
        {
            "card_num": BASE_CARD_NUM,
            "transfer_value": value,
            "time_stamp": APRIL - days_ago * DAY,
        }
        for value, days_ago in ((500, 1), (1000, 5), (500, 10), (7000, 34))
    ]
    return write_bank(
        tmp_path,
        accounts=[account(1), account(2)],
        cards=[card(1)],
        card_transactions=numbered(history),
        stream_messages=deliveries(
            [payload("card_transaction", cvc2=None, location="UK")]
        ),
    )


def test_fraud_score_is_sum_of_four_components(spark, spree):
    [score] = collect_rows(explain_fraud_scores(spark, spree))
    components = [
        score[f"{name}_risk"] for name in ("code", "amount", "location", "velocity")
    ]

    assert components == pytest.approx([0.2, 0.2, 0.6, 10 * 500 / 1500 - 1])
    assert (score["fraud_score"], score["main_risk"]) == (
        pytest.approx(sum(components)),
        "velocity_risk",
    )


@pytest.mark.parametrize(
    ("spot_check_rate", "score", "status"), [(0, 4.6, 1), (1, 4.6 + 7, -8)]
)
def test_card_processing_applies_fraud_settings(
    spark, spree, spot_check_rate, score, status
):
    weights = {
        "no_code_weight": 1,
        "amount_weight": 8,
        "abroad_weight": 2,
        "velocity_weight": 3,
    }
    settings = FraudSettings(
        fraud_threshold=6, velocity_gate=5, spot_check_rate=spot_check_rate, **weights
    )
    [payment] = collect_rows(process_card_payments(spark, spree, settings=settings))
    assert (payment["fraud_score"], payment["status"]) == (pytest.approx(score), status)


def test_rejects_out_of_range_spot_check_rate():
    with pytest.raises(ValueError, match="spot_check_rate"):
        FraudSettings(spot_check_rate=10)
