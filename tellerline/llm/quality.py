"""A quality classifier that learns from document labels which passages matter.

A document is a bag of passages. Each is encoded by a small layer, gated attention weighs the encodings within the
bag, and their weighted sum is scored, as in Ilse, Tomczak and Welling, "Attention-based deep multiple instance
learning" (ICML 2018). So a short run of junk can decide on a long document, which an average would wash out.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tellerline.llm.passages import NUM_FEATURES, extract_passage_features
from tellerline.llm.tasks import (
    bounded_sample,
    map_texts,
    configure_session,
    with_struct_fields,
)

_ENCODING_SIZE = 24
_ATTENTION_SIZE = 12
_CHUNK_BYTES = 1 << 18
_STEPS = 600
_BAGS_PER_STEP = 96
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.001
# Added to the spread of each feature, so that one which hardly varies in training is not blown up.
_MIN_FEATURE_SCALE = 0.05


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class BagForwardPass:
    """The network applied to bags, which are the rows of ``features`` between neighbouring ``offsets``."""

    def __init__(
        self, weights: Weights, features: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._weights = weights
        self._features = features
        self._sizes = np.diff(offsets)
        starts = offsets[:-1]
        self._encodings = np.tanh(features @ weights.encoder + weights.encoder_bias)
        self._content, self._gate = np.tanh(
            self._encodings @ weights.content
        ), _sigmoid(self._encodings @ weights.gate)
        logits = (self._content * self._gate) @ weights.attention
        odds = np.exp(logits - np.maximum.reduceat(logits, starts).repeat(self._sizes))
        self.attention = odds / np.add.reduceat(odds, starts).repeat(self._sizes)
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._encodings, starts
        )
        self.scores = _sigmoid(self._pooled @ weights.output + weights.output_bias)

    def gradients(self, labels: np.ndarray) -> Weights:
        """The slope of the mean cross-entropy with respect to each weight."""
        weights = self._weights
        encodings = self._encodings
        content = self._content
        gate = self._gate
        errors = (self.scores - labels) / len(labels)
        shares = self.attention * errors.repeat(self._sizes)
        by_logit = shares * (
            encodings @ weights.output
            - (self._pooled @ weights.output).repeat(self._sizes)
        )
        by_gated = np.outer(by_logit, weights.attention)
        by_content = by_gated * gate * (1 - content**2)
        by_gate = by_gated * content * gate * (1 - gate)
        by_encoding = (
            np.outer(shares, weights.output)
            + by_content @ weights.content.T
            + by_gate @ weights.gate.T
        )
        by_input = by_encoding * (1 - encodings**2)
        return Weights(
            encoder=self._features.T @ by_input,
            encoder_bias=by_input.sum(axis=0),
            content=encodings.T @ by_content,
            gate=encodings.T @ by_gate,
            attention=(content * gate).T @ by_logit,
            output=self._pooled.T @ errors,
            output_bias=errors.sum(keepdims=True),
        )


@dataclass(frozen=True)
class QualityModel:
    """The network's weights, and the centre and spread by which it standardises passage features."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        features, offsets = extract_passage_features(texts)
        result = BagForwardPass(
            self.weights, (features - self.centre) / self.spread, offsets
        )
        attention = to_list_array(result.attention.astype(np.float32), offsets)
        return pa.StructArray.from_arrays(
            [result.scores.round(9), attention], ["score", "attention"]
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_passages: int = 48,
) -> QualityModel:
    """Learn from the ``text`` of ``documents`` and the ``quality`` (0 or 1) that ``labels`` give their ``doc_id``.

    Training uses at most ``max_examples`` documents, drawn by a hash of their id, and of each at most ``max_passages``
    passages, spread evenly over its whole length. Labels that are null, another number or without a document are
    ignored; several for one id are averaged, and of several texts the first in sort order counts. A null text counts
    as empty. Without any example, every score is 0.5. Other columns are ignored.
    """
    configure_session(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    labels = labels.selectExpr("doc_id", "double(quality) AS quality").where(
        "quality IN (0, 1)"
    )
    labels = labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    sample = texts.join(
        F.broadcast(bounded_sample(labels, F.col("doc_id"), max_examples)), "doc_id"
    )
    sample = sample.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    bag = map_texts(
        lambda batch: _build_training_bags(batch, max_passages),
        F.col("text"),
        "BINARY",
        _CHUNK_BYTES,
    )
    examples = (
        sample.select("doc_id", "label", bag.alias("bag")).toArrow().sort_by("doc_id")
    )
    data, offsets = flatten_bytes(examples["bag"].combine_chunks())
    features = data.view(np.float16).reshape(-1, NUM_FEATURES)
    return _train_model(
        features,
        offsets // (NUM_FEATURES * features.itemsize),
        examples["label"].to_numpy(),
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with a ``score`` from 0 to 1 for each whole ``text``, and the ``attention`` paid to its passages.

    A null or empty text is scored as one empty passage. Rows are scored independently, so equal texts score alike.
    Other columns pass through, unless they bear the name of an added one.
    """
    configure_session(documents.sparkSession)
    result_type = "STRUCT<score: DOUBLE, attention: ARRAY<FLOAT>>"
    return with_struct_fields(
        documents, map_texts(model.predict, F.col("text"), result_type, _CHUNK_BYTES)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _build_training_bags(texts: pa.Array, max_passages: int) -> pa.Array:
    features, offsets = extract_passage_features(texts)
    sizes = np.diff(offsets)
    taken = np.minimum(sizes, max_passages)
    places = (
        concat_ranges(np.zeros_like(taken), taken)
        * sizes.repeat(taken)
        // taken.repeat(taken)
    )
    chosen = features[offsets[:-1].repeat(taken) + places]
    return to_binary_array(
        chosen.astype(np.float16).ravel(), lengths_to_offsets(taken) * NUM_FEATURES
    )


def _train_model(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> QualityModel:
    """Adam on random batches of bags, with a learning rate that falls to zero."""
    random = np.random.default_rng(0)

    def drawn(*shape: int) -> np.ndarray:
        return random.normal(0, shape[0] ** -0.5, shape)

    weights = Weights(
        encoder=drawn(NUM_FEATURES, _ENCODING_SIZE),
        encoder_bias=np.zeros(_ENCODING_SIZE),
        content=drawn(_ENCODING_SIZE, _ATTENTION_SIZE),
        gate=drawn(_ENCODING_SIZE, _ATTENTION_SIZE),
        attention=drawn(_ATTENTION_SIZE),
        output=np.zeros(_ENCODING_SIZE),
        output_bias=np.zeros(1),
    )
    if not len(labels):
        return QualityModel(weights, np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES))
    centre = features.mean(axis=0, dtype=np.float64)
    spread = (
        np.array([column.std(dtype=np.float64) for column in features.T])
        + _MIN_FEATURE_SCALE
    )
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, _STEPS + 1):
        bags = random.integers(len(labels), size=_BAGS_PER_STEP)
        sizes = offsets[bags + 1] - offsets[bags]
        batch = BagForwardPass(
            weights,
            (features[concat_ranges(offsets[bags], sizes)] - centre) / spread,
            lengths_to_offsets(sizes),
        )
        rate = (
            _LEARNING_RATE
            * (1 - (step - 1) / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, slope, (mean, square) in zip(
            weights, batch.gradients(labels[bags]), moments
        ):
            slope += _WEIGHT_DECAY * weight
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            weight -= rate * mean / (np.sqrt(square) + 1e-8)
    return QualityModel(weights, centre, spread)
