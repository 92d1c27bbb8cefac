"""Verify that each step shuffles only the rows it needs. All messages are synthetic test data."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tellerline.ledger.parties import with_parties
from tellerline.operators import sieves
from tellerline.session import configured
from tellerline.settings import REPLAY_ROWS_PER_PARTITION
from tellerline.sources.tables import Bank
from tellerline.streaming.landing import stream_drop_redeliveries
from tests.support import (
    BASE_CARD_NUM,
    account,
    collect_by_key,
    card,
    deliveries,
    payload,
    write_bank,
    write_table,
)


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Count shuffled rows by column name across all Parquet writes, with automatic broadcast joins disabled."""
    shuffle_counts = Counter()
    original_write = DataFrameWriter.parquet

    def accumulate_shuffle_counts(node):
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            shuffle_counts.update(
                dict.fromkeys(node.schema().fieldNames(), records_written)
            )
        elif node.nodeName() == "AdaptiveSparkPlan":
            accumulate_shuffle_counts(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            accumulate_shuffle_counts(node.plan())
        for child_index in range(node.children().size()):
            accumulate_shuffle_counts(node.children().apply(child_index))

    def write_with_shuffle_metrics(writer, path):
        profiled_df = writer._df.select("*")
        profiled_df.collect()
        accumulate_shuffle_counts(profiled_df._jdf.queryExecution().executedPlan())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_shuffle_metrics)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield shuffle_counts


@pytest.mark.parametrize(("words", "most_caught"), [(1, 1001), (sieves.MAX_WORDS, 105)])
def test_bloom_filter_splits_rows_without_false_negatives_or_data_loss(
    spark, monkeypatch, words, most_caught
):
    monkeypatch.setattr(sieves, "MAX_WORDS", words)
    input_df = spark.range(-500, 501).selectExpr("nullif(id, 0) AS id")
    bloom_filter = sieves.BloomFilter(
        input_df.where("id IS NULL OR id % 10 = 0").selectExpr("int(id) AS id"), "id"
    )

    matched_keys, unmatched_keys = (
        [key for (key,) in df.collect()]
        for df in (bloom_filter.caught(input_df), bloom_filter.passed(input_df))
    )

    assert Counter(matched_keys + unmatched_keys) == Counter(
        key or None for key in range(-500, 501)
    )
    assert {key or None for key in range(-500, 501, 10)} <= set(matched_keys)
    assert len(matched_keys) <= most_caught


@pytest.mark.parametrize("rows_per_partition", [2000, 5000])
def test_replay_inbox_size_is_close_to_compressed_parquet_size(
    spark, tmp_path, rows_per_partition
):
    messages = deliveries(
        payload("transaction", transfer_value=n * n % 99_991) for n in range(10_000)
    )
    bank_dir = write_bank(tmp_path / "bank", stream_messages=messages)
    compressed_path = tmp_path / "packed.parquet"
    pq.write_table(
        pq.read_table(f"{bank_dir}/stream_messages.parquet"),
        compressed_path,
        compression="zstd",
        use_dictionary=False,
    )

    with configured(spark, {REPLAY_ROWS_PER_PARTITION.name: rows_per_partition}):
        assert stream_drop_redeliveries(
            spark, bank_dir, str(tmp_path / "out")
        ).count() == len(messages)

    inbox_bytes = sum(
        file.stat().st_size for file in (tmp_path / "out" / "_inbox").rglob("*.parquet")
    )
    assert 0 < inbox_bytes < 1.3 * compressed_path.stat().st_size


def test_card_transactions_join_card_payer_and_payee_in_two_shuffles(
    spark, tmp_path, shuffled
):
    bank = Bank(
        spark,
        write_bank(
            tmp_path,
            accounts=[account(1), account(2)],
            cards=[card(1), card(9, BASE_CARD_NUM + 1)],
        ),
    )
    column_exprs = (
        f"{BASE_CARD_NUM} + id AS card_num",
        "id + 2 AS payee_account",
        "'card_transaction' AS message_type",
    )

    enriched_df = with_parties(
        spark.range(3).selectExpr("id AS message_id", *column_exprs),
        bank,
        "card_transaction",
    )
    enriched_df.write.parquet(str(tmp_path / "found"))

    assert collect_by_key(
        enriched_df,
        "message_id",
        "card_known",
        "payer_account",
        "payer_active",
        "funds",
        "payee_active",
    ) == {
        0: (True, 1, True, 100, True),
        1: (True, 9, None, None, None),
        2: (None, None, None, None, None),
    }
    assert shuffled["message_id"] == 2 * 3
