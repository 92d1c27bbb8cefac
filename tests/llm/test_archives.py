"""Tests for WARC round trips and corruption detection in the fixity audit. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tellerline.llm import fixity
from tellerline.llm.fixity import audit_replicas, compare_trees, build_merkle_tree
from tellerline.llm.warc import (
    batched,
    read_warc,
    build_resource_record,
    scan_records,
    write_warc,
)
from tests.llm.support import random_text, with_clashing_columns
from tests.support import APRIL, collect_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def record(page_id, html=None):
    return build_resource_record(
        str(page_id),
        f"http://example.com/{page_id}",
        html or random_text(page_id, 400).encode(),
        "2025",
    )


def replica(directory, **files):
    directory.mkdir()
    for name, records in files.items():
        (directory / f"{name}.warc").write_bytes(b"".join(records))
    return str(directory)


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def test_warc_round_trip_preserves_pages(spark, tmp_path):
    nested_record = record(1).decode()
    pages = [
        (None, None, None),
        (1, "http://é/\r\nX: y", ""),
        (2, "", nested_record),
        (2, "", nested_record),
    ]
    pages += [
        (3, "long", random_text(0, 200_000)),
        *((page_id, "url", random_text(page_id, 300)) for page_id in range(4, 40)),
    ]
    warc_dir = tmp_path / "two words"

    files_df = write_warc(
        with_clashing_columns(spark.createDataFrame(pages, PAGES_SCHEMA)),
        str(warc_dir),
        APRIL,
        file_bytes=5000,
    )

    rows = collect_rows(read_warc(spark, str(warc_dir)))
    assert all(row["intact"] for row in rows) and "http://é/%0D%0AX: y" in {
        row["target_uri"] for row in rows
    }
    assert Counter(
        (dict(row["headers"]).get("page-id"), row["content"].decode()) for row in rows
    ) == Counter((page_id and str(page_id), html or "") for page_id, _, html in pages)
    assert {row["file"]: row["records"] for row in collect_rows(files_df)} == Counter(
        row["file"] for row in rows
    )
    assert gzip.decompress((warc_dir / rows[0]["file"]).read_bytes()).startswith(
        b"WARC/1.1\r\n"
    )
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame(pages, PAGES_SCHEMA), str(warc_dir), APRIL)


@pytest.mark.parametrize("compressed", [False, True])
def test_bit_flip_affects_only_the_corrupted_record(compressed):
    records = [record(page_id, b"<p>page</p>") for page_id in range(3)]
    records = list(map(gzip.compress, records)) if compressed else records
    data = b"".join(records)
    first, second, third = scan_records(io.BytesIO(data), compressed)
    for offset in range(second.offset, third.offset):
        before, corrupted, after = scan_records(
            io.BytesIO(flip_bit(data, offset)), compressed
        )
        assert (before, after) == (first, third) and corrupted.digest != second.digest


@pytest.mark.parametrize("opening", [b"", record(0)], ids=["no header", "false length"])
def test_oversized_gzip_member_is_skipped_with_bounded_memory(opening):
    oversized = gzip.compress(opening + bytes(200 << 20), 1)
    large_valid = gzip.compress(record(1, bytes(20 << 20)), 1)
    tracemalloc.start()
    (skipped,) = scan_records(io.BytesIO(oversized), True)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert (skipped.intact, skipped.length) == (
        False,
        len(oversized),
    ) and peak_bytes < 40 << 20
    assert [
        scanned.intact
        for scanned in scan_records(io.BytesIO(oversized + large_valid), True)
    ] == [False, True]


def test_large_records_use_smaller_batches():
    rows = [(i, bytes(3 << 20)) for i in range(4)] + [(i, None) for i in range(300)]
    batches = list(batched(rows))
    assert list(map(len, batches)) == [2, 2, 256, 44] and sum(batches, []) == rows


def test_third_party_record_is_verified_against_its_block_digest():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    data = (
        b"WARC/1.0\r\nwarc-block-digest: sha1:%b\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
        % digest
    )
    assert [
        scanned.intact
        for scanned in scan_records(
            io.BytesIO(data + data.replace(b"body", b"bodY")), False
        )
    ] == [True, False]


def test_audit_reports_each_corrupted_record_and_faulty_replica(spark, tmp_path):
    valid = [record(page_id) for page_id in range(90)]
    offsets = list(accumulate(map(len, valid), initial=0))
    tampered = record(50, random_text(50, 400).encode().upper())
    corrupted = [
        *valid[:7],
        flip_bit(valid[7], 900),
        *valid[8:50],
        tampered,
        *valid[51:88],
        valid[88][:-100],
    ]
    replica_dirs = {
        "east": replica(tmp_path / "east", large=valid, small=valid[:1], same=valid),
        "west": replica(tmp_path / "west", large=valid, small=valid[1:2], same=valid),
        "tape": replica(tmp_path / "tape", large=corrupted, same=valid),
    }

    rows = collect_rows(audit_replicas(spark, replica_dirs))

    faults = {7: "corrupt", 50: "outvoted", 88: "corrupt", 89: "missing"}
    expected = {
        ("small.warc", 0, name): "missing" if name == "tape" else "disputed"
        for name in replica_dirs
    }
    for page_id, fault in faults.items():
        expected |= {
            ("large.warc", offsets[page_id], name): fault if name == "tape" else "sound"
            for name in replica_dirs
        }
    assert {
        (row["file"], row["offset"], row["replica"]): row["verdict"] for row in rows
    } == expected
    assert {row["target_uri"] for row in rows if row["offset"]} == {
        f"http://example.com/{n}" for n in faults
    }


def test_tree_comparison_skips_subtrees_with_matching_digests(spark, tmp_path):
    records = [record(page_id) for page_id in range(5)]
    left_df = build_merkle_tree(
        spark, replica(tmp_path / "left", one=records, two=records)
    )
    right_df = build_merkle_tree(
        spark, replica(tmp_path / "right", one=records, two=records[:4])
    )
    is_pruned_leaf = (F.col("level") == fixity.RECORD) & (F.col("file") == "one.warc")
    right_df = right_df.withColumn(
        "digest",
        F.when(is_pruned_leaf, F.lit(b"never compared")).otherwise(F.col("digest")),
    )

    assert {
        row["file"]
        for row in collect_rows(compare_trees({"left": left_df, "right": right_df}))
    } == {"two.warc"}
    assert collect_rows(compare_trees({"left": left_df, "again": left_df})) == []


def test_audit_of_empty_archives_reports_no_differences(spark, tmp_path):
    replica_dirs = {name: str(tmp_path / name) for name in ("left", "right")}
    for directory in replica_dirs.values():
        assert (
            write_warc(
                spark.createDataFrame([], PAGES_SCHEMA), directory, APRIL
            ).count()
            == 0
        )
    assert audit_replicas(spark, replica_dirs).count() == 0
