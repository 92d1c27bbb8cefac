"""Check that writes to the message archives, card history and outbox are idempotent."""

from datetime import date
from pathlib import Path

from pyspark.sql import functions as F

from tellerline import Bank
from tellerline.plans.backfill import MessageWarehouse
from tellerline.plans.card_history import CardHistory
from tellerline.plans.fraud_response import fraud_alert_outbox, freeze_flagged_accounts
from tellerline.sources.message_files import read_message_files, write_message_files
from tellerline.sources.table_store import TableStore
from tests import one_by_one as model
from tests.support import (
    APRIL,
    DAY,
    assert_same_rows,
    collect_by_key,
    deliveries,
    payload,
    collect_rows,
    write_bank,
)


def as_tuples(rows):
    return [tuple(row.values()) for row in rows]


def daily_totals(payments):
    for day, rows in model.group_by(
        payments, lambda row: row["time_stamp"] and row["time_stamp"].date()
    ).items():
        accepted_count = sum(row["status"] == 1 for row in rows)
        card_nums = {row["card_num"] for row in rows} - {None}
        total_amount = model.sum_non_null(row["transfer_value"] for row in rows)
        max_id = max(row["id"] for row in rows)
        yield day, len(rows), accepted_count, len(card_nums), total_amount, max_id


def archive(spark, directory, messages):
    path = str(directory / "files")
    write_message_files(
        Bank(spark, write_bank(directory, stream_messages=messages)).stream_messages,
        path,
    )
    return path


def test_message_files_round_trip_losslessly(spark, awkward_bank, tmp_path):
    messages = model.rows(awkward_bank, "stream_messages") + deliveries(
        ["line\r\nbreak   \0 😀"]
    )
    assert_same_rows(
        read_message_files(spark, archive(spark, tmp_path, messages)),
        as_tuples(messages),
    )


def test_reload_overwrites_day_partition_in_all_tables(spark, tmp_path):
    def make_second_day_messages(payloads):
        return [
            {**msg, "arrived_at": APRIL + DAY}
            for msg in deliveries(payloads, first_id=10)
        ]

    first_day_messages = deliveries(
        [payload("transaction"), payload("transaction", status=1), payload("stock")]
    )
    original_path = archive(
        spark,
        tmp_path / "original",
        first_day_messages * 2 + make_second_day_messages(["{", payload("stock")]),
    )
    corrected_path = archive(
        spark,
        tmp_path / "corrected",
        make_second_day_messages([payload("loan_payment", amount=None)]),
    )
    # Deliberately corrupt input: a truncated record and a payload without its message envelope.
    for directory in (original_path, corrected_path):
        Path(directory, "damaged.json").write_text(
            '{"message_id": 77, "arr\n\n' + payload("stock")
        )
    warehouse = MessageWarehouse(spark, str(tmp_path / "warehouse"))

    warehouse.load(original_path)
    warehouse.load(corrected_path)

    assert_same_rows(
        warehouse.summary(),
        [
            (date(2025, 4, 1), "transaction", 2, 1, 40),
            (date(2025, 4, 1), "stock", 1, 1, None),
            (date(2025, 4, 2), "loan_payment", 1, 1, None),
            (None, "quarantine", 2, 0, None),
        ],
    )


def test_card_history_deduplicates_overlapping_loads_and_prunes_partitions(
    spark, awkward_bank, tmp_path
):
    payments_df = Bank(spark, awkward_bank).card_transactions
    history = CardHistory(spark, str(tmp_path))
    for predicate in ("id <= 500", "id > 400", "id <= 500"):
        history.add(payments_df.where(predicate))
    day = (APRIL - 3 * DAY).date()

    assert_same_rows(
        history.read().drop("payment_day"),
        as_tuples(model.rows(awkward_bank, "card_transactions")),
    )
    assert_same_rows(
        history.summary(), daily_totals(model.rows(awkward_bank, "card_transactions"))
    )
    for file in tmp_path.rglob("*.parquet"):
        if file.parent.name != f"payment_day={day}":
            file.write_text("deliberately corrupted")
    assert (
        history.read(day, day).count()
        == payments_df.where(F.to_date("time_stamp") == day).count()
        > 0
    )


def test_outbox_contains_one_alert_per_flagged_payment(spark, awkward_bank, tmp_path):
    accounts, cards, users = (
        model.read_rows_by_key(awkward_bank, table)
        for table in ("accounts", "cards", "bank_users")
    )
    flagged_payments = {
        row["id"]: row
        for row in model.rows(awkward_bank, "card_transactions")
        if row["status"] == -8
    }

    fraud_alert_outbox(spark, awkward_bank, str(tmp_path))
    alerts = collect_rows(fraud_alert_outbox(spark, awkward_bank, str(tmp_path)))

    assert sorted(alert["payment_id"] for alert in alerts) == sorted(flagged_payments)
    for alert in alerts:
        payment = flagged_payments[alert["payment_id"]]
        account_id = cards.get(payment["card_num"], {}).get("accounts_id")
        owner = users.get(accounts.get(account_id, {}).get("users_id"), {})
        name_parts = owner.get("first_name"), owner.get("last_name")
        expected_fields = {
            "account_id": account_id,
            "full_name": None if None in name_parts else " ".join(name_parts),
            "amount_text": (
                None
                if payment["transfer_value"] is None
                else f"${payment['transfer_value']:.2f}"
            ),
            "date_text": payment["time_stamp"]
            and f"{payment['time_stamp']:%A, %d %B %Y at %I:%M %p}",
        }
        assert alert == alert | expected_fields | {
            "email": owner.get("email"),
            "subject": "Notification of Potential Fraud",
        }
        for text in ("frozen", payment["memo"], *expected_fields.values()):
            assert text is None or str(text) in alert["body"]


def test_freezing_accounts_updates_only_active_flag(spark, awkward_bank, tmp_path):
    active_by_id = collect_by_key(
        freeze_flagged_accounts(spark, awkward_bank, str(tmp_path)),
        "account_id",
        "active",
    )
    expected = [
        row | {"active": active_by_id[row["id"]]}
        for row in model.rows(awkward_bank, "accounts")
    ]
    assert_same_rows(
        TableStore(spark, str(tmp_path)).read("accounts"), as_tuples(expected)
    )
