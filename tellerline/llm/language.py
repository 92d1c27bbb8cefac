"""Two-stage language identification: predict the language family, then the language within it.

Both stages use voting among one-vs-one linear SVMs on hashed byte n-grams. Each within-family classifier is trained on
only its two languages, so its weights focus on the features that distinguish closely related languages.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerline.llm.arrays import to_binary_array, flatten_bytes
from tellerline.llm.tasks import (
    hash_to_unit_interval,
    map_groups,
    map_texts,
    configure_session,
    with_struct_fields,
)
from tellerline.sources.scratch import ScratchFolder

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_FEATURE_BITS = 13
_FEATURES = 1 << _FEATURE_BITS
_GRAM_BYTES = (2, 3, 4)
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_CHUNK_LIMITS = {"max_bytes": 1 << 17, "max_rows": 32}
_SPARSE_DTYPE = np.dtype([("feature", "<u2"), ("value", "<f2")])
# Training data is augmented with excerpts of these word counts so the classifiers learn to handle short texts.
_EXCERPT_WORDS = (1, 2, 3, 6)
_EPOCHS = 8
_ERROR_COST = 2.0
# Sigmoid slope: a text on a classifier's margin gets a pairwise probability of 0.98.
_MARGIN_SLOPE = 4.0


@dataclass(frozen=True)
class _PairwiseClassifiers:
    """One classifier per pair of ``classes``, stored as a column of ``weights``. Positive scores mean the first class."""

    classes: tuple[str, ...]
    weights: np.ndarray

    def decide(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the class with the most votes and its lowest pairwise probability, which breaks ties."""
        num_classes = len(self.classes)
        margins = np.full((len(profiles), num_classes, num_classes), np.inf)
        first, second = np.triu_indices(num_classes, 1)
        margins[:, first, second] = profiles @ self.weights
        margins[:, second, first] = -margins[:, first, second]
        min_probs = 1 / (1 + np.exp(-_MARGIN_SLOPE * margins.min(axis=2)))
        predictions = ((margins > 0).sum(axis=2) + min_probs).argmax(axis=1)
        return predictions, min_probs[np.arange(len(profiles)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """Family-level classifiers, plus the within-family classifiers in the same family order."""

    families: _PairwiseClassifiers
    members: tuple[_PairwiseClassifiers, ...]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rows = _has_letter(texts).nonzero()[0]
        if self.members and len(rows):
            profiles = _compute_profiles(texts.take(rows))
            family_ids, family_probs = self.families.decide(profiles)
            for family_id in np.unique(family_ids):
                classifiers = self.members[family_id]
                in_family = family_ids == family_id
                language_ids, language_probs = classifiers.decide(profiles[in_family])
                languages[rows[in_family]] = np.array(classifiers.classes, object)[
                    language_ids
                ]
                scores[rows[in_family]] = family_probs[in_family] * language_probs
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores.round(9)], ["lang_pred", "score"]
        )


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = 4000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of at most ``max_examples`` rows, with an equal quota per language.

    Rows are sampled by text hash, so row order and other columns have no effect, and duplicates count once. Rows with
    a null in either column or no letters are skipped. If no rows remain, the model always predicts ``und``.
    """
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    with ScratchFolder(
        configure_session(labelled.sparkSession), "languages"
    ) as scratch:
        examples = scratch.keep(
            _build_training_examples(_sample_balanced(labelled, max_examples))
        )
        languages_by_family: dict[str, list[str]] = {}
        for (language,) in sorted(examples.select("lang").distinct().collect()):
            languages_by_family.setdefault(
                family_by_language.get(language, language), []
            ).append(language)
        language_class_maps = (
            {language: [language] for language in members}
            for members in languages_by_family.values()
        )
        family_classifiers, *language_classifiers = _fit_pairwise_classifiers(
            examples, [languages_by_family, *language_class_maps]
        )
    return LanguageModel(family_classifiers, tuple(language_classifiers))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the predicted language of the full ``text``, and a confidence ``score`` from 0 to 1.

    Texts that are null or have no letters get ``und`` with score 0. Exact ties are broken alphabetically. Rows are
    classified independently. Other columns pass through unless they share a name with an added column.
    """
    broadcast_model = configure_session(documents.sparkSession).sparkContext.broadcast(
        model
    )
    result_type = "STRUCT<lang_pred: STRING, score: DOUBLE>"
    prediction = map_texts(
        lambda texts: broadcast_model.value.predict(texts),
        F.col("text"),
        result_type,
        **_CHUNK_LIMITS,
    )
    return with_struct_fields(documents, prediction)


def _sample_balanced(labelled: DataFrame, max_examples: int) -> DataFrame:
    rows = labelled.selectExpr("string(lang) AS lang", "string(text) AS text").where(
        "lang IS NOT NULL"
    )
    rows = rows.where(F.col("text").rlike(r"\p{L}"))
    # Count distinct texts: duplicates share a hash, so counting each would undersample the rest of their language.
    counts = dict(
        rows.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .limit(max_examples + 1)
        .collect()
    )
    if len(counts) > max_examples:
        raise ValueError(f"there are more languages than max_examples, {max_examples}")
    quota = max_examples // max(len(counts), 1)
    # Pre-filter so that only a small multiple of the quota is shuffled per language, regardless of its row count.
    text_count = F.create_map(
        *(F.lit(item) for entry in (counts or {"": 0}).items() for item in entry)
    )[F.col("lang")]
    candidates = rows.withColumn("draw", hash_to_unit_interval(F.col("text"))).where(
        F.col("draw") * text_count <= 2 * quota + 100
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample = (
        candidates.distinct()
        .withColumn("place", row_number)
        .where(F.col("place") <= quota)
    )
    return sample.repartition(
        labelled.sparkSession.sparkContext.defaultParallelism, "draw"
    )


def _build_training_examples(sample: DataFrame) -> DataFrame:
    """Compute a sparse feature vector (``profile``) for each sampled text and each of its excerpts."""
    excerpts = (
        F.array_join(
            F.slice(
                "words",
                F.pmod(F.hash("draw", F.lit(length)), F.size("words")) + 1,
                length,
            ),
            " ",
        )
        for length in _EXCERPT_WORDS
    )
    tokenised = sample.withColumn("words", F.split("text", r"\s+"))
    texts = tokenised.select(
        "lang",
        "draw",
        F.posexplode(F.array("text", *excerpts)).alias("excerpt", "text"),
    )
    profile = map_texts(
        _compute_sparse_profiles, F.col("text"), "BINARY", **_CHUNK_LIMITS
    )
    return texts.select("lang", "draw", "excerpt", profile.alias("profile")).where(
        "length(profile) > 0"
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.array(
        [any(map(str.isalpha, text or "")) for text in texts.to_pylist()], bool
    )


def _compute_profiles(texts: pa.Array) -> np.ndarray:
    """Return one unit-length vector per text, holding the square roots of its relative hashed n-gram frequencies."""
    padding = " " * (max(_GRAM_BYTES) - 1)
    data, offsets = flatten_bytes(
        pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, padding)
    )
    letters = data.tobytes().translate(_LETTERS_ONLY_TABLE) + padding.encode()
    four_grams = np.ndarray(len(data), "<u4", letters, strides=1).copy()
    buckets = np.empty((len(_GRAM_BYTES), len(data)), np.int64)
    for row, size in zip(buckets, _GRAM_BYTES):
        row[:] = (
            four_grams & np.uint32((1 << 8 * size) - 1)
        ) * _GRAM_MULTIPLIER >> np.uint32(32 - _FEATURE_BITS)
    buckets += (np.arange(len(texts)) * _FEATURES).repeat(np.diff(offsets))
    counts = np.bincount(buckets.ravel(), minlength=len(texts) * _FEATURES).reshape(
        len(texts), _FEATURES
    )
    return (
        np.sqrt(counts, dtype=np.float32)
        * (len(_GRAM_BYTES) * np.diff(offsets)[:, None]) ** -0.5
    )


def _compute_sparse_profiles(texts: pa.Array) -> pa.Array:
    profiles = _compute_profiles(texts) * _has_letter(texts)[:, None]
    rows, features = profiles.nonzero()
    entries = np.empty(len(rows), _SPARSE_DTYPE)
    entries["feature"], entries["value"] = features, profiles[rows, features]
    return to_binary_array(
        entries.view(np.uint32), rows.searchsorted(np.arange(len(texts) + 1))
    )


def _fit_pairwise_classifiers(
    examples: DataFrame, class_maps: list[dict[str, list[str]]]
) -> list[_PairwiseClassifiers]:
    """Fit one-vs-one classifiers for each mapping of class names to languages. Each SVM is fitted in a single task."""
    class_pairs = [
        pair for class_map in class_maps for pair in combinations(class_map.values(), 2)
    ]
    entries = [
        (classifier_id, language, sign)
        for classifier_id, pair in enumerate(class_pairs)
        for languages, sign in zip(pair, (1, -1))
        for language in languages
    ]
    schema = pa.schema({"machine": pa.int64(), "lang": pa.string(), "sign": pa.int64()})
    label_lookup = pa.Table.from_pylist(
        [dict(zip(schema.names, entry)) for entry in entries], schema
    )
    training_data = examples.join(
        examples.sparkSession.createDataFrame(label_lookup), "lang"
    )
    fitted = map_groups(
        _fit_linear_svm, training_data, ["machine"], "machine BIGINT, weights BINARY"
    ).collect()
    weight_vectors = (np.frombuffer(weights) for _, weights in sorted(fitted))
    return [
        _PairwiseClassifiers(
            tuple(class_map),
            np.array([next(weight_vectors) for _ in combinations(class_map, 2)])
            .reshape(-1, _FEATURES)
            .T,
        )
        for class_map in class_maps
    ]


def _fit_linear_svm(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Fit a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., ICML 2008)."""
    order = pc.sort_indices(
        rows, [(name, "ascending") for name in ("lang", "draw", "excerpt")]
    ).to_pylist()
    (data, offsets), signs = flatten_bytes(rows["profile"]), rows["sign"].to_pylist()
    examples = [
        (data[offsets[row] : offsets[row + 1]].view(_SPARSE_DTYPE), signs[row])
        for row in order
    ]
    weights = np.zeros(_FEATURES)
    dual_coefs = [0.0] * len(examples)
    ridge = 1 / (2 * _ERROR_COST)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(examples)).tolist():
            profile, sign = examples[i]
            features = profile["feature"]
            values = profile["value"].astype(np.float64)
            gradient = (
                sign * float(weights.take(features) @ values)
                - 1
                + ridge * dual_coefs[i]
            )
            delta = max(-gradient / (1 + ridge), -dual_coefs[i])
            if delta:
                dual_coefs[i] += delta
                weights[features] += sign * delta * values
    yield pa.record_batch(
        {"machine": rows["machine"][:1], "weights": [weights.tobytes()]}
    )
