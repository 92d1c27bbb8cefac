"""Tests for the table store, scratch folders and session settings."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tellerline.session import configured, prepare
from tellerline.sources import scratch, table_store
from tellerline.sources.files import HadoopFolder
from tellerline.sources.table_store import TableChange, TableStore
from tests.support import collect_by_key


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def create_key_value_df(spark, values):
    return spark.sql(
        f"SELECT int(key) AS key, value FROM VALUES {values} AS pairs(key, value)"
    )


def test_failed_commit_leaves_all_tables_unchanged(spark, store):
    store.commit(
        TableChange("left", spark.range(1)), TableChange("right", spark.range(1))
    )
    failing_df = spark.range(1).select(
        F.raise_error("made-up failure").cast("bigint").alias("id")
    )

    with pytest.raises(PySparkException, match="made-up failure"):
        store.commit(
            TableChange("left", spark.range(5)), TableChange("right", failing_df)
        )
    store.commit(TableChange("right", spark.range(2)))

    reopened = TableStore(spark, store.root)
    assert (reopened.read("left").count(), reopened.read("right").count()) == (1, 3)
    assert any("/left/" in folder for folder in reopened.unused_folders())


def test_only_first_concurrent_commit_succeeds(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as transaction:
        transaction.write(TableChange("numbers", spark.range(5)))
        TableStore(spark, store.root).commit(TableChange("numbers", spark.range(2)))
    assert store.read("numbers").count() == 2


def test_merge_upserts_rows_and_compaction_drops_expired_rows(
    spark, store, monkeypatch
):
    monkeypatch.setattr(table_store, "MAX_PARTS", 3)
    initial_df = create_key_value_df(
        spark, "(1, 'expired'), (2, 'a'), (NULL, 'a')"
    ).coalesce(1)

    def upsert_and_read(values):
        unexpired = F.col("value") != "expired"
        store.commit(
            store.merge(
                "state",
                create_key_value_df(spark, values),
                key=["key"],
                opening=initial_df,
                keep=unexpired,
            )
        )
        return collect_by_key(store.read("state"), "key", "value")

    assert upsert_and_read("(3, 'b')") == {2: "a", 3: "b", None: "a"}
    assert upsert_and_read("(2, 'c'), (NULL, 'c')") == {2: "c", 3: "b", None: "c"}
    assert upsert_and_read("(2, 'expired')") == {2: "expired", 3: "b", None: "c"}
    assert not store.unused_folders()
    assert upsert_and_read("(4, 'd')") == {3: "b", 4: "d", None: "c"}
    assert len(store.unused_folders()) == 3


def test_repeated_merges_keep_storage_bounded_without_rewriting_large_part(
    spark, store, monkeypatch
):
    monkeypatch.setattr(table_store, "MAX_PARTS", 4)
    monkeypatch.setattr(table_store, "RETENTION_SECONDS", 0)
    root = Path(store.root)
    reader = TableStore(spark, store.root)
    store.commit(
        store.merge(
            "state", spark.range(50_000).withColumn("value", F.lit(0)), key=["id"]
        )
    )
    [large_part] = reader.parts("state")
    (root / "state" / "made by someone else").mkdir()

    for value in range(1, 11):
        updates_df = spark.range(value, value + 2, numPartitions=1).withColumn(
            "value", F.lit(value)
        )
        store.commit(store.merge("state", updates_df, key=["id"]), span=(value, value))

    assert collect_by_key(reader.read("state").where("value > 0"), "id", "value") == {
        id_: min(id_, 10) for id_ in range(1, 12)
    }
    parts = reader.parts("state")
    assert (
        parts[0] == large_part
        and len(parts) <= 4
        and reader.parts("state", overlapping=[(10, 12)]) == parts[-1:]
    )
    assert len(list((root / "state").iterdir())) == len(parts) + 1
    assert len(list((root / "_commits").glob("*.json"))) == 1


def test_restart_reads_single_commit_log_entry(spark, store, monkeypatch):
    for _ in range(3):
        store.commit(TableChange("numbers", spark.range(1)))
    read_text, opened = HadoopFolder.read_text, []
    monkeypatch.setattr(
        HadoopFolder,
        "read_text",
        lambda folder, name: opened.append(name) or read_text(folder, name),
    )
    assert TableStore(spark, store.root).read("numbers").count() == 3
    assert len(opened) == 1


def test_reading_missing_table_raises(store):
    with pytest.raises(LookupError, match="no table 'missing'"):
        store.read("missing")


def test_scratch_folder_uses_checkpoint_dir_and_deletes_only_its_own_data(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unrelated_df = scratch.kept(spark.range(2))

    with scratch.ScratchFolder(spark, "test") as folder:
        assert folder.keep(spark.range(3)).count() == 3
        assert Path(folder.path).parent == checkpoint_dir

    assert not Path(folder.path).exists()
    assert unrelated_df.count() == 2


def test_prepare_preserves_user_tuning_and_forces_utc(spark):
    user_conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    with configured(spark, user_conf):
        prepare(spark)
        assert [spark.conf.get(key) for key in user_conf] == ["7", "UTC"]
