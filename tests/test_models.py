"""Tests that the models converge, generalise to later data and detect injected patterns."""

import math
import random
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from tellerline.plans import behaviour
from tellerline.plans.behaviour import card_spending_segments, unusual_account_behaviour
from tellerline.plans.fraud_models import fraud_classifier
from tellerline.plans.fraud_rings import fraud_ring_discovery
from tellerline.plans.fraud_tuning import fit_fraud_weights
from tests import one_by_one as model
from tests.support import (
    APRIL,
    BASE_CARD_NUM,
    DAY,
    HOUR,
    MINUTE,
    account,
    collect_by_key,
    card,
    numbered,
    recorded_transfer,
    collect_rows,
    write_bank,
)

MARCH = datetime(2025, 3, 1, tzinfo=UTC)


def read_fraud_labels(bank):
    return {
        row["card_transaction_id"]: row["is_fraud"]
        for row in model.rows(bank, "fraud_labels")
    }


def without_code(row):
    return not (row["cvc1"] or row["cvc2"])


def compute_roc_auc(scores, labels):
    positives, negatives = (
        np.array([scores[key] for key in scores if labels.get(key) is label])
        for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def spend(card_offset, merchant_id=1, value=10, time=APRIL):
    return {
        "card_num": BASE_CARD_NUM + card_offset,
        "merchant_account_id": merchant_id,
        "transfer_value": value,
        "time_stamp": time,
    }


def test_gradient_is_zero_at_fitted_weights(spark, bank):
    accounts = model.read_rows_by_key(bank, "accounts")
    cards = model.read_rows_by_key(bank, "cards")
    labels = read_fraud_labels(bank)
    spends = model.read_recorded_spends(bank)
    examples = []
    for row in model.rows(bank, "card_transactions"):
        now, account_id = row["time_stamp"], cards.get(row["card_num"], {}).get(
            "accounts_id"
        )
        funds = model.available_funds(accounts.get(account_id, {}))
        if (
            row["id"] in labels
            and now
            and row["transfer_value"] is not None
            and (funds or 0) > 0
        ):
            prior_spends = [
                (ts, value) for ts, value in spends[row["card_num"]] if ts and ts < now
            ]
            velocity = np.clip(model.compute_spending(prior_spends, now)[2], -1, 5)
            amount_ratio = np.clip(float(row["transfer_value"] / funds), 0, 1)
            examples.append(
                (
                    without_code(row),
                    row["location_code"] != "US",
                    amount_ratio,
                    velocity,
                    1,
                    labels[row["id"]],
                )
            )
    features = np.array(examples)[:, :5]
    targets = np.array(examples)[:, 5]

    fitted = collect_by_key(
        fit_fraud_weights(spark, bank), "term", "weight", "training_rows"
    )

    weights = np.array(
        [
            fitted[term][0]
            for term in ("cvc", "location", "amount", "velocity", "intercept")
        ]
    )
    gradient = features.T @ (
        1 / (1 + np.exp(-features @ weights)) - targets
    ) + weights * [1, 1, 1, 1, 0]
    assert np.abs(gradient).max() < 1e-7
    assert {row_count for _, row_count in fitted.values()} == {len(examples)}


def test_single_label_is_insufficient_for_training(spark, tmp_path):
    payments = numbered(
        [spend(0, time=MARCH - DAY), spend(0), {"time_stamp": MARCH}, {}]
    )
    labels = [{"card_transaction_id": 1, "is_fraud": True}]
    bank = write_bank(
        tmp_path,
        accounts=[account(1)],
        cards=[card(1)],
        card_transactions=payments,
        fraud_labels=labels,
    )

    assert fit_fraud_weights(spark, bank).isEmpty()
    scores = collect_by_key(
        fraud_classifier(spark, bank), "payment_id", "fraud_probability"
    )
    assert scores == pytest.approx({2: 2 / 3, 3: 2 / 3})


def test_classifier_outperforms_rules_without_label_leakage(
    spark, sample_bank, tmp_path
):
    payments = model.rows(sample_bank, "card_transactions")
    labels = read_fraud_labels(sample_bank)
    holdout = {
        row["id"]: row
        for row in payments
        if row["time_stamp"] and row["time_stamp"] >= MARCH
    }
    rule_scores = {
        key: 0.2 * without_code(row) + 0.6 * (row["location_code"] != "US")
        for key, row in holdout.items()
    }
    flipped_labels = [
        {"card_transaction_id": key, "is_fraud": label != (key in holdout)}
        for key, label in labels.items()
    ]

    bank = write_bank(tmp_path, card_transactions=payments, fraud_labels=flipped_labels)
    scores = collect_by_key(
        fraud_classifier(spark, bank), "payment_id", "fraud_probability"
    )

    assert scores.keys() == holdout.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        compute_roc_auc(scores, labels) >= compute_roc_auc(rule_scores, labels) + 0.05
    )


def test_classifier_scores_edge_case_rows(spark, awkward_bank, finely_divided):
    scores = collect_by_key(
        fraud_classifier(spark, awkward_bank), "payment_id", "fraud_probability"
    )
    assert scores and all(0 <= score <= 1 for score in scores.values())


def test_segments_have_lower_inertia_than_mean_value_quintiles(spark, bank):
    cards = sorted(
        collect_rows(card_spending_segments(spark, bank)),
        key=lambda row: (row["mean_value"], row["card_num"]),
    )
    accepted = (
        row
        for row in model.rows(bank, "card_transactions")
        if row["status"] == 1 and row["card_num"]
    )
    payments = model.group_by(
        (row for row in accepted if (row["transfer_value"] or 0) > 0),
        lambda row: row["card_num"],
    )
    features = []
    for row in cards:
        card_payments = payments.pop(row["card_num"])
        payment_features = [
            (float(p["transfer_value"]), bool(p["cvc1"]), p["location_code"] != "US")
            for p in card_payments
        ]
        means = np.mean(payment_features, axis=0)
        assert list(row.values())[1:5] == pytest.approx([len(card_payments), *means])
        features.append([math.log(len(card_payments)), math.log(means[0]), *means[1:]])
    points = (features - np.mean(features, axis=0)) / np.std(features, axis=0)
    segments = np.array([row["segment"] for row in cards])
    quintiles = np.arange(len(cards)) * 5 // len(cards)

    def sq_distances(clusters):
        return (
            (points[:, None] - [points[clusters == i].mean(axis=0) for i in range(5)])
            ** 2
        ).sum(axis=2)

    assert not payments and set(segments) == set(range(5))
    assert (sq_distances(segments).argmin(axis=1) == segments).mean() >= 0.95
    assert (
        np.choose(segments, sq_distances(segments).T).sum()
        <= np.choose(quintiles, sq_distances(quintiles).T).sum()
    )


@pytest.mark.parametrize("habits", [1, 3])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, tmp_path, habits):
    payments = numbered(spend(i, value=1 + i % habits) for i in range(12))
    bank = write_bank(tmp_path, card_transactions=payments)
    assert set(
        collect_by_key(
            card_spending_segments(spark, bank), "card_num", "segment"
        ).values()
    ) == set(range(habits))


def test_empty_clusters_are_filled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(behaviour, "KMeans", lambda k, **kwargs: KMeans(k=2, **kwargs))
    bank = write_bank(
        tmp_path,
        card_transactions=numbered(spend(i, value=1 + i % 6) for i in range(12)),
    )
    assert set(
        collect_by_key(
            card_spending_segments(spark, bank), "card_num", "segment"
        ).values()
    ) == set(range(5))


def test_large_night_transfers_to_new_counterparties_rank_most_unusual(spark, tmp_path):
    rng = random.Random(3)
    transfer = recorded_transfer
    daytime_baseline = [
        transfer(1, 10, rng.randint(20, 60), APRIL - day * DAY + 13 * HOUR)
        for day in range(1, 30)
    ]
    large_night_baseline = [
        transfer(2, 10, rng.randint(4000, 6000), APRIL - day * DAY) for day in range(30)
    ] * 4
    anomalies = [
        transfer(origin, 20 + i, 5000, APRIL + HOUR)
        for i in range(4)
        for origin in (1, 3)
    ]
    invalid = [
        transfer(1, 10, None, APRIL),
        transfer(1, 10, 5, None),
        transfer(99, 10, 5, APRIL),
    ]
    transfers = numbered(daytime_baseline + large_night_baseline + anomalies + invalid)
    bank = write_bank(
        tmp_path, accounts=list(map(account, (1, 2, 3))), transfers=transfers
    )

    first, new_account, third, *others = collect_rows(
        unusual_account_behaviour(spark, bank).orderBy("unusual_rank")
    )

    assert (
        first["account_id"],
        first["day"],
        first["attempts"],
        first["total_amount"],
    ) == (1, APRIL.date(), 4, 20000)
    assert all(
        first[f"{name}_surprise"] > 1
        for name in ("amount", "volume", "hour", "counterparty")
    )
    assert first["score"] > 10 * third["score"] and len(others) == 58
    assert new_account["account_id"] == 3 and new_account["score"] > 3 * third["score"]


def test_rings_link_through_small_merchants_collectors_and_owners_but_not_hubs(
    spark, tmp_path
):
    hub, small_merchant, collector = 100, 101, 102
    frauds = [
        spend(1, small_merchant),
        spend(2, small_merchant),
        spend(1, None),
        spend(77),
    ]
    frauds += [spend(i, hub) for i in (3, 4, 5, 6, 7)]
    delay_days = {2: 1, 3: 2, 4: 60}
    transfers = [
        recorded_transfer(origin, collector, 500, APRIL + days * DAY)
        for origin, days in delay_days.items()
    ]
    bank = write_bank(
        tmp_path,
        accounts=[account(i, users_id=6 if i == 7 else i) for i in range(40)],
        cards=[card(i, BASE_CARD_NUM + i) for i in range(40)],
        card_transactions=numbered(frauds + [spend(i, hub) for i in range(40)]),
        fraud_labels=[
            {"card_transaction_id": i + 1, "is_fraud": True} for i in range(len(frauds))
        ],
        transfers=numbered(transfers),
    )

    members = collect_rows(fraud_ring_discovery(spark, bank))
    rings = model.group_by(
        members, lambda row: (row["ring_id"], row["ring_accounts"], row["ring_frauds"])
    )

    def make_members(*account_ids):
        return {
            member
            for i in account_ids
            for member in (("account", i), ("card", BASE_CARD_NUM + i))
        }

    assert {
        ring: {(row["role"], row["member_id"]) for row in rows}
        for ring, rows in rings.items()
    } == {
        (1, 3, 4): make_members(1, 2, 3)
        | {("merchant", small_merchant), ("collector", collector)},
        (6, 2, 2): make_members(6, 7),
    }


def test_links_frauds_a_minute_apart_across_midnight_but_not_a_week_apart(
    spark, tmp_path
):
    times = [
        APRIL + day * DAY + sign * MINUTE / 2 for day in range(3) for sign in (-1, 1)
    ] + [APRIL, APRIL + 7 * DAY]
    frauds = [
        spend(i, 100 + i // 2) | {"time_stamp": time} for i, time in enumerate(times)
    ]
    bank = write_bank(
        tmp_path,
        accounts=[account(i, users_id=i) for i in range(8)],
        cards=[card(i, BASE_CARD_NUM + i) for i in range(8)],
        card_transactions=numbered(frauds),
        fraud_labels=[
            {"card_transaction_id": i + 1, "is_fraud": True} for i in range(8)
        ],
    )
    members_df = fraud_ring_discovery(spark, bank).where("role = 'account'")
    assert collect_by_key(members_df, "member_id", "ring_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 2,
        4: 4,
        5: 4,
    }
