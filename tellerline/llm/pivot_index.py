"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is its nearest *pivots*, ordered by distance, and the vector is added to the posting lists of the
first few. Similar vectors rank the pivots in almost the same order, so they tend to share a list. Within a list, pairs
with enough pivots in common are candidates, and their cosine similarity is verified in double precision. The index may
produce false negatives but never false positives.

Each pair is evaluated only in the lowest-numbered list containing both vectors, so links are counted once without
being materialised. Long lists are hash-partitioned, and each pair of partitions is processed as a separate *tile*.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.llm.arrays import to_list_array, to_padded_matrix, pad_or_truncate
from tellerline.llm.classes import (
    LINK_RESULTS_SCHEMA,
    build_distinct_nodes,
    summarise_tile_links,
    with_connected_components,
)
from tellerline.llm.tasks import (
    bounded_sample,
    materialise_wide_rows,
    map_groups,
    configure_session,
)
from tellerline.llm.vectors import is_finite
from tellerline.settings import SizeSetting
from tellerline.sources.scratch import ScratchFolder

# Longer posting lists are split into partitions of about this many vectors.
LIST_PART_ROWS = SizeSetting("spark.tellerline.llm.listPartRows", 1024)

_PIVOTS_PER_ROOT_OF_ROWS = 4
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class PivotSettings:
    """Indexing and candidate-selection settings for the pivot index.

    A vector's signature holds its ``described_by`` nearest pivots, and it is indexed under the first ``posted_to``.
    Candidate pairs must share at least ``min_shared`` pivots. Pivots are selected from a sample of 4 * sqrt(n) of the
    n distinct vectors, capped at ``max_pivots``. Only the pivots are broadcast.
    """

    described_by: int = 12
    posted_to: int = 4
    min_shared: int = 4
    max_pivots: int = 16_384

    def __post_init__(self) -> None:
        if not (
            1 <= self.posted_to <= self.described_by
            and 1 <= self.min_shared <= self.described_by
        ):
            raise ValueError(
                "posted_to and min_shared must lie between 1 and described_by"
            )


def cluster_by_cosine(
    vectors: DataFrame, threshold: float = 0.98, index: PivotSettings = PivotSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Two rows are linked if they have the same ``label`` and their ``embedding`` cosine similarity is at least
    ``threshold``. ``component_id`` is the smallest ``vec_id`` in the connected component, and ``kept`` flags the row
    with that ID. A row has no links if its label is null, or its vector is null, empty, zero or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Duplicate rows are linked like any other
    identical vectors. A null ``vec_id`` is never chosen as a component ID. Other columns are ignored.
    """
    spark = configure_session(vectors.sparkSession)
    vector, label = F.col("embedding"), F.col("label")
    is_valid = (
        label.isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0)
    )
    fingerprint = F.struct(
        *(
            F.xxhash64(F.lit(seed), label, vector).alias(f"half_{seed}")
            for seed in range(2)
        )
    )
    members = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(is_valid, fingerprint).alias("fingerprint"),
        F.xxhash64(label, F.size(vector)).alias("space"),
        vector.alias("vector"),
    )
    with ScratchFolder(spark, "pivot-index") as scratch:
        nodes = materialise_wide_rows(
            scratch, build_distinct_nodes(members, "space", "vector")
        )
        signature = _find_nearest_pivots(
            _select_pivots(nodes, threshold, index), nodes, index.described_by
        )
        indexed_nodes = materialise_wide_rows(
            scratch,
            nodes.select(
                "node", "copies", "space", "vector", signature.alias("pivots")
            ),
        )
        tiles = _build_tiles(indexed_nodes, index.posted_to, scratch)
        tile_keys = ["space", "pivot", "low_part", "high_part"]
        link_results = map_groups(
            partial(_search_tile, threshold, index),
            tiles,
            tile_keys,
            LINK_RESULTS_SCHEMA,
        )
        clusters = with_connected_components(
            scratch.keep(members.select("id", "fingerprint")),
            nodes,
            link_results,
            scratch,
        )
    return clusters.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def _normalise_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = to_padded_matrix(vectors, np.float64)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _select_pivots(
    nodes: DataFrame, threshold: float, index: PivotSettings
) -> np.ndarray:
    """Select well-separated unit vectors from a sample of ``nodes``.

    Separation matters because near-duplicates would rank several pivots from their own cluster in arbitrary order.
    """
    sample_size = min(
        _PIVOTS_PER_ROOT_OF_ROWS * math.isqrt(nodes.count()), index.max_pivots
    )
    sample = (
        bounded_sample(nodes, F.col("fingerprint"), sample_size)
        .select("vector")
        .toArrow()
    )
    unit_vectors = _normalise_vectors(sample["vector"].combine_chunks()).astype(
        np.float32
    )
    max_similarity = math.cos(min(3 * math.acos(threshold), math.pi / 3))
    num_selected = 0
    for candidate in unit_vectors:
        if (unit_vectors[:num_selected] @ candidate < max_similarity).all():
            unit_vectors[num_selected] = candidate
            num_selected += 1
    return unit_vectors[:num_selected]


def _find_nearest_pivots(pivots: np.ndarray, nodes: DataFrame, k: int) -> Column:
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(pivots)
    k, batch_size = min(k, len(pivots)), _MAX_MATRIX_CELLS // max(len(pivots), 1)

    def compute_signatures(vectors: pa.Array) -> pa.Array:
        signatures = []
        for start in range(0, len(vectors), batch_size):
            unit_vectors = pad_or_truncate(
                _normalise_vectors(vectors[start : start + batch_size]),
                broadcast_pivots.value.shape[1],
            )
            distances = -(unit_vectors @ broadcast_pivots.value.T)
            nearest = distances.argpartition(k - 1, axis=1)[:, :k]
            order = np.take_along_axis(distances, nearest, axis=1).argsort(
                axis=1, kind="stable"
            )
            signatures.append(
                np.take_along_axis(nearest, order, axis=1).astype(np.int32).ravel()
            )
        return to_list_array(
            np.concatenate(signatures), np.arange(len(vectors) + 1) * k
        )

    return F.arrow_udf(compute_signatures, "ARRAY<INT>")(nodes["vector"])


def _build_tiles(
    indexed_nodes: DataFrame, postings_per_vector: int, scratch: ScratchFolder
) -> DataFrame:
    """Replicate each posting once per partition of its posting list, including its own, for pairwise comparison."""
    postings = indexed_nodes.withColumn(
        "pivot", F.explode(F.slice("pivots", 1, postings_per_vector))
    )
    num_parts = F.ceil(
        F.count("*") / LIST_PART_ROWS.value(indexed_nodes.sparkSession)
    ).alias("parts")
    long_lists = scratch.keep(
        postings.groupBy("space", "pivot").agg(num_parts).where("parts > 1")
    )
    num_parts = F.coalesce("parts", F.lit(1))
    partitioned = postings.join(long_lists, ["space", "pivot"], "left").withColumn(
        "part", F.pmod(F.xxhash64("node"), num_parts)
    )
    replicated = partitioned.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_parts - 1))
    )
    return replicated.withColumns(
        {"low_part": F.least("part", "other"), "high_part": F.greatest("part", "other")}
    )


def _search_tile(
    threshold: float, index: PivotSettings, tile: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    left = right = tile
    if tile["low_part"][0] != tile["high_part"][0]:
        left, right = (
            tile.filter(pc.equal(tile["part"], tile[side]))
            for side in ("low_part", "high_part")
        )
    if len(tile) == 1 or not len(left) or not len(right):
        return
    candidates = _find_candidate_pairs(left, right, tile["pivot"][0].as_py(), index)
    rows = candidates.any(axis=1).nonzero()[0]
    columns = candidates.any(axis=0).nonzero()[0]
    if len(rows):
        similarities = (
            _normalise_vectors(left["vector"].take(rows))
            @ _normalise_vectors(right["vector"].take(columns)).T
        )
        matches = candidates[np.ix_(rows, columns)] & (similarities >= threshold)
        if matches.any():
            yield summarise_tile_links(
                left, right, ((row, columns[mask]) for row, mask in zip(rows, matches))
            )


def _find_candidate_pairs(
    left: pa.RecordBatch, right: pa.RecordBatch, pivot: int, index: PivotSettings
) -> np.ndarray:
    """Return a mask of the pairs that share enough pivots and have no common posting list numbered below ``pivot``."""
    pivots = np.concatenate(
        [to_padded_matrix(side["pivots"], np.int64) for side in (left, right)]
    )
    unique_pivots, columns = np.unique(pivots, return_inverse=True)
    rows = np.arange(len(pivots))[:, None]

    def count_shared_pivots(mask: np.ndarray | bool) -> np.ndarray:
        incidence = np.zeros((len(pivots), len(unique_pivots)), bool)
        incidence[rows, columns] = mask
        incidence = incidence[
            :, incidence[: len(left)].any(axis=0) & incidence[len(left) :].any(axis=0)
        ].astype(np.float32)
        return incidence[: len(left)] @ incidence[len(left) :].T

    in_earlier_list = (pivots < pivot) & (np.arange(pivots.shape[1]) < index.posted_to)
    candidates = (
        count_shared_pivots(True) >= min(index.min_shared, pivots.shape[1])
    ) & (count_shared_pivots(in_earlier_list) == 0)
    return np.triu(candidates, 1) if left is right else candidates
