"""Tests that parallel message processing matches the sequential reference implementation."""

import logging
import random

import pytest
from tellerline.plans import processing
from tests import one_by_one as model
from tests.one_by_one import ReferenceProcessor
from tests.support import (
    account,
    assert_same_rows,
    collect_by_key,
    card,
    deliveries,
    payload,
    write_bank,
)

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
MESSAGE_FIELDS = {
    "transaction": (
        "origin_accounts_id",
        "destination_accounts_id",
        "memo",
        "transfer_value",
        "time_stamp",
    ),
    "card_transaction": (
        "fraud_score",
        "card_num",
        "merchant_account_id",
        "transfer_value",
        "time_stamp",
    ),
    "loan_payment": ("loan_id", "account_id", "amount", "time_stamp"),
    "stock": (
        "ticker",
        "name",
        "price",
        "market_cap",
        "volume",
        "high",
        "low",
        "timestamp",
    ),
}
PROCESSORS = {
    "transaction": processing.process_transfers,
    "card_transaction": processing.process_card_payments,
    "loan_payment": processing.process_loan_payments,
    "stock": processing.process_stock_quotes,
}


def transfer(origin, destination, value=20):
    return payload(
        "transaction",
        origin_accounts_id=origin,
        destination_accounts_id=destination,
        transfer_value=value,
    )


def assert_matches_sequential_processing(spark, bank, message_type):
    columns = ("message_id", "outcome", "status", *MESSAGE_FIELDS[message_type])
    results = ReferenceProcessor(bank, [message_type]).results
    assert_same_rows(
        PROCESSORS[message_type](spark, bank),
        [tuple(map(m.get, columns)) for m in results],
    )
    return results


@pytest.mark.parametrize("message_type", PROCESSORS)
def test_each_message_type_matches_sequential_processing(spark, bank, message_type):
    assert_matches_sequential_processing(spark, bank, message_type)


def test_decline_cascades_through_dependent_transfers(
    spark, tmp_path, finely_divided, caplog
):
    """Each transfer is funded by the previous one, and every second chain starts with an unfunded account."""
    chains = [range(start, start + 6) for start in range(0, 200, 10)]
    bank = write_bank(
        tmp_path,
        accounts=[
            account(account_id, 20 if account_id % 20 == 0 else 0)
            for chain in chains
            for account_id in chain
        ],
        stream_messages=deliveries(
            transfer(origin, origin + 1) for chain in chains for origin in chain[:-1]
        ),
    )
    with caplog.at_level(logging.INFO, "tellerline"):
        results = assert_matches_sequential_processing(spark, bank, "transaction")

    assert [m["status"] for m in results[:10]] == [1] * 5 + [-1] * 5
    assert len(caplog.records) > 1


@pytest.mark.parametrize("count", [78, 160], ids=["in one lane", "in slices"])
def test_hot_account_with_repeated_insufficient_funds(
    spark, tmp_path, finely_divided, count
):
    payloads = [
        transfer(1, 2, i % 19) if i % 25 else transfer(2, 1, 170) for i in range(count)
    ]
    bank = write_bank(
        tmp_path,
        accounts=[account(1), account(2, 10**6)],
        stream_messages=deliveries(payloads),
    )
    assert {
        m["status"]
        for m in assert_matches_sequential_processing(spark, bank, "transaction")
    } == {1, -1}


def test_unscorable_refund_is_excluded_from_spending_in_later_slices(
    spark, tmp_path, finely_divided
):
    refund = payload("card_transaction", transfer_value=-90)
    incoming_payment = payload(
        "card_transaction", card_num=7, merchant_account_id=1, transfer_value=5000
    )
    purchases = [
        payload("card_transaction", transfer_value=1, location=country)
        for country in ["US"] * 99 + ["FR"]
    ]
    bank = write_bank(
        tmp_path,
        accounts=[account(1, 0), account(2), account(3, 10**6)],
        cards=[card(1), card(3, 7)],
        stream_messages=deliveries([refund] * 3 + [incoming_payment, *purchases]),
    )
    results = assert_matches_sequential_processing(spark, bank, "card_transaction")
    assert (results[0]["outcome"], results[-1]["status"]) == ("failed", -8)


def test_balances_exceeding_int64_cents_stay_exact(spark, tmp_path):
    max_amount = 9_999_999_999_999_999
    incoming = [transfer(origin, 0, max_amount) for origin in range(1, 12)]
    outgoing = transfer(0, 2, max_amount)
    accounts = [
        account(account_id, max_amount if account_id else 0) for account_id in range(12)
    ]
    bank = write_bank(
        tmp_path,
        accounts=accounts,
        stream_messages=deliveries(incoming + [outgoing] * 12),
    )
    assert [
        m["status"]
        for m in assert_matches_sequential_processing(spark, bank, "transaction")
    ] == [1] * 22 + [-1]


def test_second_run_processes_only_new_messages(spark, tmp_path):
    output = str(tmp_path / "books")
    accounts = [account(1), account(2)]
    for count in (2, 3):
        stream = deliveries([transfer(1, 2, 40)] * count)
        bank = write_bank(
            tmp_path / str(count), accounts=accounts, stream_messages=stream
        )
        journal_df = processing.process_transfers(spark, bank, output)
    assert collect_by_key(journal_df, "message_id", "status") == {1: 1, 2: 1, 3: -1}


def test_backlog_outcomes_are_aggregated_by_reason(spark, tmp_path):
    stream = deliveries(
        [transfer(1, 2, 40)] * 3
        + [transfer(1, 9), payload("stock", price=None), "{", "{}"]
    )
    bank = write_bank(
        tmp_path, accounts=[account(1), account(2)], stream_messages=stream
    )
    assert collect_by_key(
        processing.backlog_outcome_reasons(spark, bank),
        "reason",
        "outcome",
        "messages",
        "total_amount",
    ) == {
        "accepted": ("recorded", 2, 80),
        "insufficient_funds": ("recorded", 1, 40),
        "unknown_account": ("failed", 1, 20),
        "no_figure": ("failed", 1, 0),
        "unreadable": ("failed", 1, 0),
        "unroutable": ("failed", 1, 0),
    }


def test_dry_run_does_not_update_balances_or_freeze_accounts(spark, bank):
    expected = [
        (
            m["message_id"],
            m["route"] if m["route"] in model.REQUIRED_KEYS else None,
            m["outcome"],
            m["status"],
        )
        for m in ReferenceProcessor(bank, None, live=False).results
    ]
    assert_same_rows(processing.snapshot_dry_run(spark, bank), expected)


def test_card_checks_skip_fraud_scoring(spark, bank):
    def get_verdict(m):
        if m["status"] in (1, -8):
            return "passed", None
        return "declined" if m["status"] else m["outcome"], m["status"]

    results = ReferenceProcessor(bank, ["card_transaction"], live=False).results
    assert_same_rows(
        processing.check_card_payments(spark, bank),
        [(m["message_id"], *get_verdict(m)) for m in results],
    )


def test_fraud_scores_include_all_earlier_pending_payments(spark, bank):
    accounts = model.read_rows_by_key(bank, "accounts")
    cards = model.read_rows_by_key(bank, "cards")
    spends = model.read_recorded_spends(bank)
    expected = []
    for m in model.pending(bank, "card_transaction"):
        funds = model.available_funds(
            accounts.get(cards.get(m["card_num"], {}).get("accounts_id"), {})
        )
        if funds and m["transfer_value"] is not None:
            base, velocity = model.score_parts(m, funds, spends[m["card_num"]])
            expected.append(
                (m["message_id"], base, velocity, base + velocity, base + velocity > 1)
            )
        spends[m["card_num"]].append((m["time_stamp"], m["transfer_value"]))
    assert_same_rows(processing.score_card_fraud(spark, bank), expected)
