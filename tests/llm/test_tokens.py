"""Tests for BPE against the tokenizers library, and sequence packing against its specification."""

import hashlib
import json
import math
import random
import zlib
from collections import Counter
from itertools import accumulate, combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tellerline.llm.bpe import Decoder, Encoder, decode, encode
from tellerline.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    iter_best_fit_combinations,
    pack_pieces,
)
from tellerline.llm.queries import packed_pieces, token_round_trips
from tellerline.llm.vocabulary import Vocabulary, read_vocabulary
from tests.llm.support import (
    documents,
    preserves_clashing_columns,
    random_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.one_by_one import group_by
from tests.support import assert_same_rows, collect_by_key, collect_rows

FRAGMENTS = [
    *"'stmdS a1.\n\t\xa0\x85\x1c　é²中😀́\0",
    "re",
    "ve",
    "ll",
    "  ",
    "aaaa",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def codec():
    return SimpleNamespace(
        encode=Encoder(read_vocabulary()).encode,
        decode=Decoder(read_vocabulary()).decode,
    )


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def assert_matches_reference_tokenizer(codec, tokenizer, texts):
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(
        map(as_bytes, reference_token_ids(tokenizer, texts))
    )
    assert codec.decode(encoded).to_pylist() == [text or "" for text in texts]


def assert_gapless(rows, capacity):
    sequences = group_by(
        sorted(rows, key=lambda row: row["offset"]), lambda row: row["sequence_id"]
    )
    for pieces in sequences.values():
        *offsets, end = accumulate((piece["length"] for piece in pieces), initial=0)
        assert [piece["offset"] for piece in pieces] == offsets and end <= capacity
    return len(sequences)


@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=8,
    )
)
@settings(deadline=None, max_examples=300)
def test_encoding_matches_reference_tokenizer(codec, tokenizer, texts):
    assert_matches_reference_tokenizer(codec, tokenizer, texts)


def test_encoding_handles_long_inputs_full_vocabulary_and_unicode(codec, tokenizer):
    rng = random.Random(0)
    characters = [
        chr(code_point)
        for code_point in range(0, 0x32000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *(
            "a" * 100_001,
            " " * 5000,
            "=" * 777,
            "".join(rng.choices("etaoinsh", k=20_000)),
            "中" * 3000,
        ),
        *(tokenizer.decode([id_]) for id_ in range(tokenizer.get_vocab_size())),
        *("".join(rng.choices(FRAGMENTS, k=12)) for _ in range(20_000)),
        "".join(f"a{character}1{character} {character}'s" for character in characters),
    ]
    assert_matches_reference_tokenizer(codec, tokenizer, texts)


@given(
    st.lists(
        st.integers(0, 300) | st.integers(50_250, 50_260) | st.integers(0, 2**32 - 1),
        max_size=20,
    )
)
@settings(deadline=None)
def test_decoding_matches_reference_tokenizer(codec, tokenizer, ids):
    assert codec.decode(pa.array([as_bytes(ids)])).to_pylist() == [
        tokenizer.decode(ids, skip_special_tokens=False)
    ]


def test_rejects_unsupported_tokenizer_config(tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(
            json.loads(tokenizer.to_str()) | {"normalizer": {"type": "Lowercase"}}
        )


def test_tokenization_round_trips_sample_corpus(spark, sample_corpus, tokenizer):
    rows = read_table_rows(sample_corpus, "documents")
    expected = [
        (
            row["doc_id"],
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (as_bytes(ids), row["text"].encode())
            ),
        )
        for row, ids in zip(
            rows, reference_token_ids(tokenizer, [row["text"] for row in rows])
        )
    ]
    assert_same_rows(token_round_trips(spark, sample_corpus), expected)


def test_round_trip_handles_nulls_duplicates_and_extra_columns(spark):
    rows = collect_rows(
        decode(
            encode(
                with_clashing_columns(
                    documents(spark, [None, "twice", "twice"], [None, 1, 1])
                )
            )
        )
    )
    assert sorted(row["text"] for row in rows) == ["", "twice", "twice"]
    assert preserves_clashing_columns(rows[0], "token_ids")


@given(st.lists(st.integers(1, 20), max_size=11))
@settings(deadline=None)
def test_each_combination_is_best_fit_of_remaining_pieces(lengths):
    remaining = Counter(lengths)
    for combination, count in iter_best_fit_combinations(Counter(lengths), 20):
        for _ in range(count):
            pieces = list(remaining.elements())
            subset_sums = {
                sum(subset)
                for size in range(len(pieces) + 1)
                for subset in combinations(pieces, size)
            }
            assert combination <= remaining and sum(combination.elements()) == max(
                subset_sums & set(range(21))
            )
            remaining -= combination
    assert not remaining


def test_sample_corpus_packing_is_gapless_and_near_optimal(
    spark, sample_corpus, tokenizer
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(sample_corpus, "documents")
    }
    expected = []
    for doc_id, ids in zip(texts, reference_token_ids(tokenizer, texts.values())):
        ids = [*ids, 0]
        for piece_index, stop in enumerate(range(len(ids), 0, -2048)[::-1]):
            start = max(stop - 2048, 0)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    stop - start,
                    zlib.crc32(as_bytes(ids[start:stop])),
                )
            )

    packed_df = packed_pieces(spark, sample_corpus)

    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert [dtype for _, dtype in packed_df.dtypes] == ["bigint", "int"] + [
        "bigint"
    ] * 5
    assert (
        assert_gapless(collect_rows(packed_df), 2048)
        <= math.ceil(sum(row[3] for row in expected) / 2048) + 1
    )


def test_packing_preserves_all_tokens_with_many_duplicate_texts(spark, tokenizer):
    texts = [
        None,
        "",
        " a" * 15,
        " a" * 16,
        random_text(0, 900),
        *["the same"] * 30,
        *(random_text(n, n % 9) for n in range(55)),
    ]
    packed_df = pack_pieces(
        split_into_pieces(
            encode(with_clashing_columns(documents(spark, texts))), 16, 50_256
        ),
        16,
    )

    pieces = collect_rows(packed_df)
    assert_gapless(pieces, 16)
    pieces_by_doc = group_by(
        sorted(pieces, key=lambda row: row["piece"]), lambda row: row["doc_id"]
    )
    for doc_id, ids in enumerate(reference_token_ids(tokenizer, texts)):
        assert b"".join(
            piece["token_ids"] for piece in pieces_by_doc[doc_id]
        ) == as_bytes([*ids, 50_256])
    sequences = collect_by_key(
        assemble_sequences(packed_df), "sequence_id", "token_ids"
    )
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["token_ids"])
        for row in pieces
    )


def test_pieces_with_invalid_lengths_are_left_unassigned(spark):
    pieces_df = with_clashing_columns(
        spark.createDataFrame([(None,), (0,), (9,), (4,), (4,)], "length INT")
    )
    rows = collect_rows(pack_pieces(pieces_df, 8))
    assert Counter((row["sequence_id"], row["offset"]) for row in rows) == {
        (None, None): 3,
        (0, 0): 1,
        (0, 4): 1,
    }
    assert preserves_clashing_columns(rows[0], "sequence_id", "offset")


def test_handles_empty_input(spark):
    assert (
        collect_rows(
            assemble_sequences(
                pack_pieces(split_into_pieces(encode(documents(spark, []))))
            )
        )
        == []
    )
