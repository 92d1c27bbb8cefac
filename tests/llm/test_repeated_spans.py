"""Tests for suffix arrays against naive sorting, and substring deduplication against brute-force window counting."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tellerline.llm.queries import documents_without_repeats
from tellerline.llm.repeated_spans import remove_repeats
from tellerline.llm.suffix_array import build_suffix_array
from tests.llm.support import (
    documents,
    apply_random_edits,
    preserves_clashing_columns,
    random_text,
    repeated_spans,
    with_clashing_columns,
    remove_spans,
)
from tests.support import collect_by_key, collect_rows

FRAGMENTS = st.sampled_from([b"a", b"ab", b"\0", b"\xff" * 9])


def assert_suffix_array_correct(text):
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def assert_spans_match_reference(spark, texts, window):
    actual = collect_by_key(
        remove_repeats(documents(spark, texts), window),
        "doc_id",
        "removed_spans",
        "kept_bytes",
    )
    assert len(actual) == len(texts)
    for doc_id, spans in enumerate(repeated_spans(texts, window)):
        assert [(span["start"], span["end"]) for span in actual[doc_id][0]] == spans
        assert actual[doc_id][1] == remove_spans(texts[doc_id], spans)


@given(st.binary(max_size=60) | st.lists(FRAGMENTS, max_size=400).map(b"".join))
@settings(deadline=None)
def test_suffix_array_matches_naive_sort(text):
    assert_suffix_array_correct(text)


def test_suffix_array_handles_repetitive_and_long_texts():
    fibonacci = [b"b", b"a"]
    while len(fibonacci[-1]) < 2000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for text in (
        b"a" * 900 + b"b",
        b"ba" * 500,
        bytes(range(256)) * 3,
        fibonacci[-1],
        random_text(1, 1500).encode() * 2,
    ):
        assert_suffix_array_correct(text)


@pytest.mark.parametrize("window", [1, 13])
def test_spans_match_reference_on_two_letter_alphabet(spark, finely_divided, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(120)]
    assert_spans_match_reference(spark, [*texts, "c", None], window)


def test_spans_match_reference_on_duplicates_near_duplicates_and_common_passage(
    spark, finely_divided
):
    original = random_text(0, 150)
    common_passage = random_text(1, 28)
    texts = [
        *(apply_random_edits(original, seed, seed % 4) for seed in range(30)),
        *(
            f"{random_text(seed, 30)} {common_passage} {random_text(seed % 7, 12)}"
            for seed in range(100, 130)
        ),
        *(random_text(seed, 60) for seed in range(200, 230)),
    ]
    assert_spans_match_reference(spark, texts, 200)


def test_report_handles_edge_cases_and_window_size_boundary(spark, tmp_path):
    unique_text = "".join(random.Random(0).choices("abcdefgh", k=2000))
    texts = [
        *(
            None,
            "",
            "x" * 200,
            "y" * 201,
            "z" * 70_000,
            "la " * 4000,
            random_text(3, 40_000) + random_text(3, 100),
        ),
        *(f"{delimiter}{unique_text[:199]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{unique_text[200:400]}{delimiter}" for delimiter in "34"),
        *(unique_text[400:700], unique_text[400:550], unique_text[550:700]),
        *(unique_text[800:1200], unique_text[800:1000], unique_text[1000:1200]),
    ]
    documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    report_df = documents_without_repeats(spark, str(tmp_path))

    expected = {}
    for doc_id, (text, spans) in enumerate(zip(texts, repeated_spans(texts, 200))):
        num_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(remove_spans(text, spans))
        expected[doc_id] = (
            len((text or "").encode()),
            num_removed,
            len(spans),
            digest.hexdigest(),
        )
    assert (
        collect_by_key(
            report_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )
    assert [dtype for _, dtype in report_df.dtypes] == ["bigint"] * 4 + ["string"]


def test_spans_can_expand_to_utf8_character_boundaries(spark):
    result_df = remove_repeats(
        documents(spark, ["1éabcdefä2", "3ũabcdefö4"]), 6, whole_characters=True
    )
    assert collect_by_key(result_df, "doc_id", "kept_bytes") == {0: b"12", 1: b"34"}


def test_removes_text_of_duplicate_rows_and_preserves_other_columns(spark):
    input_df = with_clashing_columns(
        documents(spark, ["same text", "same text", "other"], [1, 1, None])
    )
    rows = collect_rows(remove_repeats(input_df, 5))
    assert sorted((row["kept_bytes"], row["doc_id"]) for row in rows) == [
        (b"", 1),
        (b"", 1),
        (b"other", None),
    ]
    assert preserves_clashing_columns(rows[0], "kept_bytes", "removed_spans")


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
