"""Tests that each pipeline stage takes effect and leaves clean documents unchanged. The email address is fictitious."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tellerline.llm.bpe import decode
from tellerline.llm.pseudonyms import replace_values
from tellerline.llm.queries import PSEUDONYM_KEY_CONF
from tellerline.session import configured
from tellerline.sources.scratch import kept
from tests.llm.support import (
    documents,
    apply_random_edits,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_by_key, collect_rows

EMAIL_ADDRESS = "ada.7@example.com"


@pytest.fixture(autouse=True)
def own_key(spark):
    with configured(spark, {PSEUDONYM_KEY_CONF: "key"}):
        yield


def corpus(spark, texts, ids=None, lang="fi"):
    docs_df = documents(
        spark, texts, ids, lang=[lang] * len(texts), source=[None] * len(texts)
    )
    return docs_df.withColumn("n_chars", F.length("text").cast("long"))


def test_each_stage_transforms_previous_stage_output(spark):
    passage = f"[{random_text(1, 60)}]"
    original = random_text(2, 300)
    expected = {
        **{
            0: None,
            1: "",
            2: "12 34",
            3: original,
            4: original,
            5: apply_random_edits(original, 1, 2),
        },
        **{
            6: f"{random_text(3, 90)}<{passage}>",
            7: f"({passage}){random_text(4, 90)}",
            8: passage,
        },
        **{9: f"{random_text(5, 40)} {EMAIL_ADDRESS}", 10: random_text(6, 20_000)},
    }
    changes_per_stage = [
        {0: None, 1: None, 2: None},
        {4: None, 5: None},
        {6: f"{random_text(3, 90)}<>", 7: f"(){random_text(4, 90)}", 8: None},
        {9: f"{random_text(5, 40)} {replace_values(EMAIL_ADDRESS, b'key')[0]}"},
    ]
    docs_df = input_df = with_clashing_columns(
        corpus(spark, [*expected.values(), expected[10]], [*expected, 10])
    )

    for (_, stage), changes in zip(corpus_pipeline.STAGES, changes_per_stage):
        docs_df = kept(stage(spark, docs_df, "unused"))
        expected = {
            doc_id: text
            for doc_id, text in (expected | changes).items()
            if text is not None
        }
        rows = collect_rows(docs_df)
        assert {
            row["doc_id"]: row["text"] for row in rows
        } == expected and docs_df.dtypes == input_df.dtypes
        assert all(
            preserves_clashing_columns(row) and row["n_chars"] == len(row["text"])
            for row in rows
        )
    assert len(rows) == len(expected)


@pytest.mark.parametrize(
    "texts", [[], [None, "Some words", "some  words"]], ids=["empty", "unlabelled"]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, texts):
    corpus(spark, texts, lang=None).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = decode(corpus_pipeline.run(spark, str(tmp_path)))
    assert collect_by_key(packed_df, "doc_id", "text", "sequence_id", "offset") == (
        {1: ("Some words!", 0, 0)} if texts else {}
    )
