"""Tests that the final output of each streaming job matches a sequential pass over all messages."""

import math
import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tellerline import Bank
from tellerline.functions.times import epoch_micros
from tellerline.operators.velocity import spends_from_transactions, get_spending_deltas
from tellerline.session import configured
from tellerline.settings import REPLAY_ROWS_PER_PARTITION
from tellerline.sources import table_store
from tellerline.sources.scratch import kept
from tellerline.sources.table_store import TableStore
from tellerline.streaming import cards, landing, monitors
from tellerline.streaming.current_quotes import latest_quote_upsert
from tests import one_by_one as model
from tests.one_by_one import group_by, sum_non_null
from tests.support import (
    APRIL,
    DAY,
    HOUR,
    MINUTE,
    assert_same_rows,
    collect_by_key,
    deliveries,
    payload,
    collect_rows,
    write_bank,
    write_table,
)


def floor_to_window_start(time, duration):
    return time - (time - APRIL) % duration


def values(messages):
    return [model.get_amount(m) for m in messages]


def test_landing_deduplicates_messages(spark, bank):
    expected = {tuple(row.values()) for row in model.rows(bank, "stream_messages")}
    assert_same_rows(landing.stream_drop_redeliveries(spark, bank), expected)


def test_routing(spark, bank, tmp_path):
    messages = list(model.messages(bank))
    router = landing.MessageRouter(spark, str(tmp_path))
    routes_df = landing.route_message_stream(spark, bank, router.output)

    assert collect_by_key(
        routes_df, "message_id", "route", "missing_keys", "pending"
    ) == {
        m["message_id"]: (
            m["route"],
            None if m["missing"] is None else ",".join(m["missing"]),
            m["pending"],
        )
        for m in messages
    }
    assert collect_by_key(router.rejected(), "message_id", "payload") == {
        m["message_id"]: m["payload"] for m in messages if m["missing"] != []
    }
    assert collect_by_key(router.pending("loan_payment"), "message_id", "amount") == {
        m["message_id"]: m["amount"] for m in model.pending(bank, "loan_payment")
    }


def test_throughput_counts_every_delivery(spark, bank):
    windows = group_by(
        model.rows(bank, "stream_messages"),
        lambda row: floor_to_window_start(row["arrived_at"], timedelta(seconds=10)),
    )
    expected = []
    for window_start, rows in windows.items():
        routes = [model.parse_payload(row["payload"])[0] for row in rows]
        counts = list(map(routes.count, model.REQUIRED_KEYS))
        num_bytes = sum(len(row["payload"].encode()) for row in rows)
        expected.append(
            (window_start, len(rows), num_bytes, *counts, len(rows) - sum(counts))
        )
    assert_same_rows(monitors.stream_throughput_windows(spark, bank), expected)


def test_hourly_totals_include_late_data(spark, bank):
    def group_key(m):
        if m["time_stamp"] is None:
            return None, m["route"], "undated"
        lag = m["arrived_at"] - m["time_stamp"]
        timing = "late" if lag > HOUR else "ahead" if -lag > MINUTE else "on_time"
        return floor_to_window_start(m["time_stamp"], HOUR), m["route"], timing

    groups = group_by(model.pending(bank, *model.MONEY_MESSAGE_TYPES), group_key)
    expected = [
        (*key, len(messages), sum_non_null(values(messages)))
        for key, messages in groups.items()
    ]
    assert_same_rows(monitors.stream_hourly_totals_late_split(spark, bank), expected)


def test_sliding_outflow(spark, bank):
    requests = [
        {
            **m,
            "window": (
                m["origin_accounts_id"],
                floor_to_window_start(m["arrived_at"], 6 * HOUR) - offset * 6 * HOUR,
            ),
        }
        for m in model.pending(bank, "transaction")
        if m["origin_accounts_id"] is not None and (m["transfer_value"] or 0) > 0
        for offset in range(4)
    ]
    windows = {
        window: values(messages)
        for window, messages in group_by(requests, lambda m: m["window"]).items()
    }
    expected = [
        (*window, len(amounts), sum(amounts), max(amounts))
        for window, amounts in windows.items()
        if sum(amounts) > 5000
    ]
    assert_same_rows(monitors.stream_sliding_outflow(spark, bank), expected)


def test_velocity_is_computed_at_arrival_time(spark, bank):
    spends = model.read_recorded_spends(bank)
    expected = []
    for m in model.pending(bank, "card_transaction"):
        if m["card_num"] is not None:
            expected.append(
                (
                    m["message_id"],
                    m["card_num"],
                    *model.compute_spending(spends[m["card_num"]], m["arrived_at"]),
                )
            )
            spends[m["card_num"]].append((m["time_stamp"], m["transfer_value"]))
    assert_same_rows(cards.stream_card_velocity(spark, bank), expected)


def test_enriched_payments(spark, bank):
    accounts, cards_by_num, users = (
        model.read_rows_by_key(bank, table)
        for table in ("accounts", "cards", "bank_users")
    )
    expected = []
    for m in model.pending(bank, "card_transaction"):
        account_id = cards_by_num.get(m["card_num"], {}).get("accounts_id")
        account = accounts.get(account_id, {})
        merchant = accounts.get(m["merchant_account_id"], {})
        last4 = None if m["card_num"] is None else str(m["card_num"])[-4:]
        channel = "in_person" if m["cvc1"] else "online" if m["cvc2"] else "no_code"
        email = users.get(account.get("users_id"), {}).get("email")
        attributes = (
            account.get("account_type"),
            model.available_funds(account),
            email,
            merchant.get("active"),
        )
        expected.append(
            (
                m["message_id"],
                last4,
                m["transfer_value"],
                channel,
                account_id,
                *attributes,
            )
        )
    assert_same_rows(cards.stream_enrich_card_payments(spark, bank), expected)


def test_sessions(spark, bank):
    valid_payments = [
        m
        for m in model.pending(bank, "card_transaction")
        if m["card_num"] is not None
        and m["time_stamp"]
        and abs(m["time_stamp"] - m["arrived_at"]) <= DAY
    ]
    sessions, prev = [], None
    for m in sorted(valid_payments, key=lambda m: (m["card_num"], m["time_stamp"])):
        if (
            not prev
            or prev["card_num"] != m["card_num"]
            or m["time_stamp"] - prev["time_stamp"] > 30 * MINUTE
        ):
            sessions.append([])
        sessions[-1].append(prev := m)
    expected = []
    for session in sessions:
        times = [m["time_stamp"] for m in session]
        foreign_count = sum(m["location"] != "US" for m in session)
        expected.append(
            (
                session[0]["card_num"],
                times[0],
                times[-1],
                len(session),
                sum_non_null(values(session)),
                foreign_count,
            )
        )
    assert_same_rows(cards.stream_card_sessions(spark, bank), expected)


def test_refund_matching(spark, bank):
    purchases, expected = {}, []
    for m in model.pending(bank, "card_transaction"):
        card_num = m["card_num"]
        merchant = m["merchant_account_id"]
        value = m["transfer_value"]
        purchases[card_num, merchant, value] = m
        if None not in (card_num, merchant, value) and value < 0:
            purchase = purchases.get((card_num, merchant, -value))
            delay = purchase and m["arrived_at"] - purchase["arrived_at"]
            match = (
                (purchase["message_id"], delay.total_seconds())
                if purchase and delay <= 7 * DAY
                else (None, None)
            )
            expected.append((m["message_id"], card_num, -value, *match))
    assert_same_rows(cards.stream_refund_matching(spark, bank), expected)


def test_upsert_keeps_latest_quote_per_ticker(spark, bank):
    recorded = model.rows(bank, "stocks")
    processed = model.ReferenceProcessor(bank, ["stock"]).results
    candidates = [
        (row["time_stamp"], False, row["id"], row)
        for row in recorded
        if row["status"] == 1
    ]
    candidates += [
        (m["timestamp"], True, m["message_id"], m)
        for m in processed
        if m["status"] == 1
    ]
    latest = {}
    for time, from_stream, _, quote in sorted(
        candidate for candidate in candidates if candidate[0]
    ):
        if (
            (quote["ticker"] or "").strip()
            and quote["price"] is not None
            and math.isfinite(quote["price"])
        ):
            market_cap = (
                0.0
                if quote["market_cap"] is None or math.isnan(quote["market_cap"])
                else quote["market_cap"]
            )
            latest[quote["ticker"]] = (quote["price"], market_cap, time, from_stream)
    assert_same_rows(
        latest_quote_upsert(spark, bank),
        [(ticker, *quote) for ticker, quote in latest.items()],
    )


@pytest.mark.parametrize("rows_per_partition", [1, 1000])
def test_replay_counts_rows_exactly_once_after_crash_rerun_or_new_data(
    spark, tmp_path, monkeypatch, rows_per_partition
):
    messages = deliveries([payload("stock")] * 10)
    commit = TableStore.commit

    def replay_and_count(rows):
        bank = write_bank(tmp_path / "bank", stream_messages=rows)
        with configured(spark, {REPLAY_ROWS_PER_PARTITION.name: rows_per_partition}):
            windows_df = monitors.stream_throughput_windows(
                spark, bank, str(tmp_path / "output")
            )
        return sum(row["deliveries"] for row in collect_rows(windows_df))

    def commit_and_crash(*args):
        commit(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(TableStore, "commit", commit_and_crash)
        replay_and_count(messages[:6] + messages[:2])
    assert (
        replay_and_count(messages[:6] + messages[:2])
        == replay_and_count(messages[:6] + messages[:2])
        == 8
    )
    assert replay_and_count(messages[:8] + messages[:3]) == 11


def test_landing_ingests_rows_added_to_initially_empty_table(spark, tmp_path):
    for count in (0, 2, 5):
        bank = write_bank(tmp_path / "bank", stream_messages=deliveries(["{}"] * count))
        assert (
            landing.stream_drop_redeliveries(
                spark, bank, str(tmp_path / "output")
            ).count()
            == count
        )


def test_velocity_evicts_expired_spending_from_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_store, "MAX_PARTS", 2)
    job = cards.CardVelocity(spark, write_bank(tmp_path / "bank"))
    for i, days in enumerate((0, 20, 40)):
        time = APRIL + days * DAY
        [message] = deliveries(
            [payload("card_transaction", time_stamp=f"{time:%Y-%m-%d %H:%M:%S}")], i
        )
        batch_path = write_bank(
            tmp_path / str(i), stream_messages=[message | {"arrived_at": time}]
        )
        job.handle(Bank(spark, batch_path).stream_messages)
    assert collect_by_key(job.store.read("card_spending"), "id", "amount") == {
        1: 20,
        2: 20,
    }


def test_history_scan_pushes_down_time_filters_and_semi_joins_batch_cards(
    spark, sample_bank
):
    bank = Bank(spark, sample_bank)
    now = epoch_micros(APRIL)
    batch_cards_df = kept(bank.cards.limit(3))
    deltas_df = get_spending_deltas(
        spends_from_transactions(bank.card_transactions),
        batch_cards_df,
        (now, now + 10**7),
    )

    with configured(spark, {"spark.sql.maxMetadataStringLength": 5000}):
        plan = deltas_df._jdf.queryExecution().executedPlan().toString()

    scans = [
        line.partition("PushedFilters")[2]
        for line in plan.splitlines()
        if "card_transactions" in line
    ]
    assert (
        all("GreaterThanOrEqual(time_stamp" in scan for scan in scans)
        and "LessThanOrEqual(time_stamp" in scans[1]
    )
    assert plan.count("LeftSemi") == len(scans) == 2
