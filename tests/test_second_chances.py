"""Tests that failover payloads are resubmitted once and cleared accounts are reactivated once."""

from collections import Counter
from tellerline.plans.fraud_response import reactivate_cleared_accounts
from tellerline.plans.parking import resubmit_failover_items, triage_failover_items
from tellerline.sources.table_store import TableStore
from tests import one_by_one as model
from tests.support import (
    APRIL,
    BASE_CARD_NUM,
    account,
    assert_same_rows,
    collect_by_key,
    card,
    numbered,
    payload,
    write_bank,
)


def test_replayable_payloads_are_processed_in_event_time_order(spark, bank, tmp_path):
    def sort_key(text):
        event_time = model.parse_payload(text)[2]["time_stamp"]
        return event_time is None, event_time or APRIL, text.encode()

    counts = Counter(row["payload"] for row in model.rows(bank, "failover_items"))
    verdicts = collect_by_key(triage_failover_items(spark, bank), "payload", "verdict")
    replayable = sorted(
        (text for text in counts if verdicts[text] == "replay"), key=sort_key
    )
    stream = [
        {"message_id": i, "arrived_at": APRIL, "payload": text}
        for i, text in enumerate(replayable, 1)
    ]
    results = model.ReferenceProcessor(bank, stream=stream).results

    report_df = resubmit_failover_items(spark, bank, str(tmp_path))

    assert_same_rows(
        report_df,
        [
            (
                m["message_id"],
                m["payload"],
                counts[m["payload"]],
                m["route"],
                m["outcome"],
                m["status"],
            )
            for m in results
        ],
    )
    unresolved = collect_by_key(
        TableStore(spark, str(tmp_path)).read("still_parked"), "payload", "reason"
    )
    assert unresolved.keys() == counts.keys() - {
        m["payload"] for m in results if m["outcome"] == "recorded"
    }


def test_reactivates_only_frozen_accounts_with_all_flags_cleared(spark, tmp_path):
    active = {1: False, 2: False, 3: False, 4: None, 5: True, 6: False, 7: False}
    reviews = [
        (1, -8, False),
        (1, -8, False),
        (2, -8, False),
        (2, 1, True),
        (3, -8, False),
        (3, -8, None),
    ]
    reviews += [
        (4, -8, False),
        (5, -8, True),
        (6, 1, False),
        (7, -8, False),
        (99, -8, False),
    ]
    bank = write_bank(
        tmp_path / "bank",
        bank_users=[
            {
                "id": 1,
                "first_name": "Ada",
                "last_name": "Example",
                "email": " ADA@example.com",
            }
        ],
        accounts=[
            account(id_, active=is_active, users_id=1 + id_ // 7)
            for id_, is_active in active.items()
        ],
        cards=[card(id_, BASE_CARD_NUM + id_) for id_ in [*active, 99]],
        card_transactions=numbered(
            {"card_num": BASE_CARD_NUM + id_, "status": status}
            for id_, status, _ in reviews
        ),
        fraud_labels=[
            {"card_transaction_id": transaction_id, "is_fraud": is_fraud}
            for transaction_id, (*_, is_fraud) in enumerate(reviews, 1)
            if is_fraud is not None
        ],
    )
    store = TableStore(spark, str(tmp_path / "output"))

    first_run_df, second_run_df = (
        reactivate_cleared_accounts(spark, bank, store.root) for _ in range(2)
    )

    assert_same_rows(
        first_run_df,
        [
            (1, 2, 0, 0, "reopen", True, " ADA@example.com"),
            (2, 1, 0, 1, "keep_frozen", False, None),
            (3, 2, 1, 0, "await_review", False, None),
            (4, 1, 0, 0, "not_frozen", None, None),
            (5, 1, 0, 1, "not_frozen", True, None),
            (7, 1, 0, 0, "reopen", True, None),
        ],
    )
    assert second_run_df.where("decision = 'reopen'").isEmpty()
    assert collect_by_key(store.read("accounts"), "id", "active") == active | {
        1: True,
        7: True,
    }
    notices = collect_by_key(store.read("reopening_notices"), "account_id", "body")
    assert notices.keys() == {1, 7} and notices[1].startswith("Hello Ada Example,")
