"""Tests for language identification and quality scoring, evaluated by accuracy on held-out rows."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tellerline.llm.language import fit_language_model, identify_languages
from tellerline.llm.passages import PASSAGE_BYTES
from tellerline.llm.quality import (
    BagForwardPass,
    Weights,
    fit_quality_model,
    score_quality,
)
from tellerline.llm.queries import document_languages, quality_scores, read_table
from tests.llm.support import (
    documents,
    preserves_clashing_columns,
    random_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_by_key, collect_rows

# Synthetic languages with real language codes. The three Slavic ones differ in a single syllable.
SYLLABLES = {
    "bs": ("pri", "sto", "vla", "dje", "ko", "hva"),
    "hr": ("pri", "sto", "vla", "dje", "ko", "tje"),
    "sr": ("pri", "sto", "vla", "dje", "ko", "lep"),
    "fi": ("kää", "lla", "ssa", "nen", "yö"),
    "el": ("κα", "λη", "μέ", "ρα"),
}


def in_fold(doc_id, num_folds, fold):
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def test_sample_corpus_language_predictions_ignore_held_out_labels(
    spark, sample_corpus, tmp_path
):
    masked_lang = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, "xx"
    ).otherwise(F.col("lang"))
    masked_df = read_table(spark, sample_corpus, "documents").withColumn(
        "lang", masked_lang
    )
    masked_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")

    predictions, masked_predictions = (
        collect_by_key(
            document_languages(spark, corpus_dir),
            "doc_id",
            "held_out",
            "lang_pred",
            "score",
        )
        for corpus_dir in (sample_corpus, tmp_path)
    )

    assert predictions == masked_predictions and all(
        0 <= score <= 1 for _, _, score in predictions.values()
    )
    held_out = [
        row
        for row in read_table_rows(sample_corpus, "documents")
        if in_fold(row["doc_id"], 4, 2)
    ]
    assert {doc_id for doc_id, row in predictions.items() if row[0]} == {
        row["doc_id"] for row in held_out
    }
    assert (
        np.mean([predictions[row["doc_id"]][1] == row["lang"] for row in held_out])
        >= 0.98
    )


def test_distinguishes_similar_languages_within_a_family(spark):
    languages = list(SYLLABLES) * 40
    texts = [
        random_text(seed, 25, SYLLABLES[language])
        for seed, language in enumerate(languages)
    ]
    train_df = documents(
        spark,
        [*texts[:150], None, "123", "unlabelled"],
        lang=[*languages[:150], "xx", "yy", None],
    )
    model = fit_language_model(with_clashing_columns(train_df), max_examples=100)
    edge_cases = [None, "", " 12 ?! ", random_text(1, 60_000, SYLLABLES["fi"]).upper()]

    rows = collect_rows(
        identify_languages(
            with_clashing_columns(documents(spark, [*texts[150:], *edge_cases])), model
        )
    )

    assert sorted(classifier.classes for classifier in model.members) == [
        ("bs", "hr", "sr"),
        ("el",),
        ("fi",),
    ]
    predicted = [
        row["lang_pred"] for row in sorted(rows, key=lambda row: row["doc_id"])
    ]
    assert predicted == [*languages[150:], "und", "und", "und", "fi"]
    assert preserves_clashing_columns(rows[0], "lang_pred", "score")


def test_sampling_keeps_every_language_despite_duplicate_and_blank_texts(spark):
    filler_texts = {
        "el": random_text(0, 25, SYLLABLES["el"]),
        "fi": None,
        "hr": "1 2 3",
    }
    rows = [
        (language, random_text(seed, 25, SYLLABLES[language]))
        for language in filler_texts
        for seed in range(3)
    ]
    languages, texts = zip(*rows, *list(filler_texts.items()) * 20_000)

    model = fit_language_model(documents(spark, texts, lang=languages), max_examples=30)

    test_df = documents(
        spark, [random_text(9, 25, SYLLABLES[language]) for language in filler_texts]
    )
    assert collect_by_key(
        identify_languages(test_df, model), "doc_id", "lang_pred"
    ) == dict(enumerate(filler_texts))


@pytest.mark.parametrize(
    ("languages", "expected"), [([], ("und", 0)), (["fi", "fi"], ("fi", 1))]
)
def test_training_handles_zero_or_one_language(spark, languages, expected):
    model = fit_language_model(
        documents(
            spark, ["sama"] * len(languages), [1] * len(languages), lang=languages
        )
    )
    assert collect_by_key(
        identify_languages(documents(spark, ["any"]), model),
        "doc_id",
        "lang_pred",
        "score",
    ) == {0: expected}
    assert collect_rows(identify_languages(documents(spark, []), model)) == []


def test_sample_corpus_quality_scores_ignore_held_out_labels(
    spark, sample_corpus, tmp_path
):
    flipped_quality = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df = read_table(spark, sample_corpus, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_corpus, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    predictions, flipped_predictions = (
        collect_by_key(
            quality_scores(spark, corpus_dir),
            "doc_id",
            "held_out",
            "score",
            "predicted",
        )
        for corpus_dir in (sample_corpus, tmp_path)
    )

    assert predictions == flipped_predictions
    assert all(
        row == (in_fold(doc_id, 5, 0), row[1], row[1] >= 0.3)
        for doc_id, row in predictions.items()
    )
    held_out = [
        row
        for row in read_table_rows(sample_corpus, "labels")
        if in_fold(row["doc_id"], 5, 0)
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]][2] == quality
                    for row in held_out
                    if row["quality"] == quality
                ]
            )
            >= 0.9
        )


def test_attention_peaks_at_spam_passage_in_long_text(spark):
    def make_spam_text(seed, words_per_side):
        return f"{random_text(seed, words_per_side)} {'BUY!! ' * 70}{random_text(-seed, words_per_side)}"

    texts = [
        random_text(seed, 500 + seed) if seed % 2 else make_spam_text(seed, 200 + seed)
        for seed in range(80)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (999, 0),
        (3, 7),
    ]
    labels = spark.createDataFrame(labels, "doc_id BIGINT, quality INT")
    model = fit_quality_model(
        with_clashing_columns(documents(spark, texts)),
        with_clashing_columns(labels),
        60,
    )
    test_df = documents(
        spark,
        [
            make_spam_text(100, 900),
            random_text(101, 1800),
            None,
            "",
            random_text(102, 50_000),
        ],
    )

    rows = collect_rows(score_quality(with_clashing_columns(test_df), model))

    spam, clean, *edge_cases = sorted(rows, key=lambda row: row["doc_id"])
    assert (
        spam["score"] < 0.3
        and clean["score"] > 0.9
        and all(0 <= row["score"] <= 1 for row in edge_cases)
    )
    assert (
        abs(
            np.argmax(spam["attention"])
            - spam["text"].encode().index(b"BUY") / PASSAGE_BYTES
        )
        < 3
    )
    assert preserves_clashing_columns(clean, "score", "attention")


def test_quality_score_is_one_half_without_training_data(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], "doc_id BIGINT, quality INT")
    )
    assert collect_by_key(
        score_quality(documents(spark, ["any", None]), model), "doc_id", "score"
    ) == {0: 0.5, 1: 0.5}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(rng.normal(size=shape) for shape in [(5, 4), 4, (4, 3), (4, 3), 3, 4, 1])
    )
    features = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(perturbed_weights):
        scores = BagForwardPass(perturbed_weights, features, offsets).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in (
        BagForwardPass(weights, features, offsets).gradients(labels)._asdict().items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                weights._replace(**{name: getattr(weights, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )
