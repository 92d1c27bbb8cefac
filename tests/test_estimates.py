"""Check that sketches, samples and forecasts stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

from tellerline.plans import capacity, estimates
from tellerline.plans.fraud_response import fraud_review_sample
from tests import one_by_one as model
from tests.one_by_one import group_by
from tests.support import DAY, HOUR, collect_by_key, collect_rows, write_bank


def card_payments(bank):
    payments = model.rows(bank, "card_transactions")
    return [
        row
        for row in payments
        if row["status"] == 1 and row["card_num"] and row["time_stamp"]
    ]


def assert_card_count_close(estimate, payments):
    exact_count = len({row["card_num"] for row in payments})
    assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def assert_quantile(estimate, percentile, sorted_values):
    assert estimate in sorted_values
    assert (
        bisect_left(sorted_values, estimate)
        <= (percentile / 100 + 0.005) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= (percentile / 100 - 0.005) * len(sorted_values) - 1
    )


def test_merchant_reach(spark, bank):
    payments = [
        row for row in card_payments(bank) if row["merchant_account_id"] is not None
    ]
    groups = group_by(
        payments,
        lambda row: (
            row["merchant_account_id"],
            row["time_stamp"].date().replace(day=1),
        ),
    )
    groups |= group_by(payments, lambda row: (row["merchant_account_id"], None))
    for row in collect_rows(estimates.approx_merchant_reach(spark, bank)):
        group = groups.pop((row["merchant_account_id"], row["month_start"]))
        assert row["payments"] == len(group)
        assert_card_count_close(row["approx_cards"], group)
    assert not groups


def test_rolling_active_cards(spark, bank):
    payments_by_day = group_by(
        card_payments(bank), lambda row: row["time_stamp"].date()
    )
    result_df = estimates.approx_rolling_active_cards(spark, bank)
    actual = collect_by_key(
        result_df, "payment_day", "payments", "cards_1d", "cards_7d", "cards_30d"
    )
    assert actual.keys() == payments_by_day.keys()
    for day, (payment_count, *card_counts) in actual.items():
        assert payment_count == len(payments_by_day[day])
        for estimate, window_days in zip(card_counts, (1, 7, 30)):
            assert_card_count_close(
                estimate,
                [
                    row
                    for offset in range(window_days)
                    for row in payments_by_day.get(day - offset * DAY, [])
                ],
            )


def test_amount_quantiles(spark, bank):
    tables = {
        "transfer": "transfers",
        "card": "card_transactions",
        "loan": "loan_payments",
    }
    transactions = [
        (kind, row["status"], model.get_amount(row))
        for kind, table in tables.items()
        for row in model.rows(bank, table)
    ]
    groups = group_by(
        (txn for txn in transactions if txn[2] is not None), lambda txn: txn[:2]
    )
    for row in collect_rows(estimates.approx_amount_quantiles(spark, bank)):
        amounts = sorted(
            amount for *_, amount in groups.pop((row["kind"], row["status"]))
        )
        assert (row["row_count"], row["min_amount"], row["max_amount"]) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for percentile in (50, 90, 99):
            assert_quantile(row[f"p{percentile}"], percentile, amounts)
    assert not groups


def test_arrival_lag(spark, bank):
    messages = [
        msg | {"sent_at": msg.get("time_stamp", msg.get("timestamp"))}
        for msg in model.pending(bank, *model.REQUIRED_KEYS)
    ]
    groups = group_by(
        (msg for msg in messages if msg["sent_at"]),
        lambda msg: (msg["arrived_at"].date(), msg["route"]),
    )
    for row in collect_rows(capacity.approx_arrival_lag(spark, bank)):
        group = groups.pop((row["arrival_day"], row["message_type"]))
        lags = sorted(
            (msg["arrived_at"] - msg["sent_at"]).total_seconds() for msg in group
        )
        assert (row["messages"], row["ahead"], row["max_lag"]) == (
            len(lags),
            bisect_left(lags, 0),
            lags[-1],
        )
        for percentile in (50, 95, 99):
            assert_quantile(row[f"lag_p{percentile}"], percentile, lags)
    assert not groups


def test_review_sample_is_deterministic_and_nested(spark, sample_bank):
    def collect_sample(**options):
        return collect_by_key(
            fraud_review_sample(spark, sample_bank, **options), "payment_id", "weight"
        )

    payments = model.rows(sample_bank, "card_transactions")
    sample = collect_sample()
    flagged_ids = {row["id"] for row in payments if row["status"] == -8}
    unflagged_count = len(payments) - len(flagged_ids)

    assert {
        payment_id for payment_id, weight in sample.items() if weight == 1
    } == flagged_ids
    assert (
        abs(Counter(sample.values())[10] - 0.1 * unflagged_count)
        <= 1.5 * math.sqrt(unflagged_count) + 1
    )
    assert sample == collect_sample() != collect_sample(seed=1)
    assert sample.keys() < collect_sample(chance=0.2).keys()
    assert len(collect_sample(chance=1)) == len(payments)


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, sample_bank, tmp_path
):
    messages = list(model.read_rows_by_key(sample_bank, "stream_messages").values())
    counts = Counter(
        msg["arrived_at"].replace(minute=0, second=0, microsecond=0) for msg in messages
    )
    holdout_hours = [max(counts) - offset * HOUR for offset in range(168)]
    masked_messages = [
        msg
        for msg in messages
        if not holdout_hours[-1] <= msg["arrived_at"] < holdout_hours[0]
    ]

    results = collect_by_key(
        capacity.message_volume_forecast(spark, sample_bank),
        "hour_start",
        "actual",
        "forecast",
    )
    masked_bank = write_bank(tmp_path, stream_messages=masked_messages)
    masked_forecasts = collect_by_key(
        capacity.message_volume_forecast(spark, masked_bank), "hour_start", "forecast"
    )

    assert {hour: actual for hour, (actual, _) in results.items()} == {
        hour: counts[hour] for hour in holdout_hours
    }
    baseline_error = sum(
        abs(counts[hour] - counts[hour - 7 * DAY]) for hour in holdout_hours
    )
    assert (
        sum(abs(actual - forecast) for actual, forecast in results.values())
        < baseline_error
    )
    assert all(
        math.isclose(masked_forecasts[hour], forecast)
        for hour, (_, forecast) in results.items()
    )
