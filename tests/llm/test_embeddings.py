"""Tests for embedding deduplication and top-k search against brute-force pairwise comparison."""

import math
from operator import mul

import duckdb
import numpy as np
import pytest

from tellerline.llm.bit_sliced import build_bit_sliced_index, find_top_inner_products
from tellerline.llm.pivot_index import cluster_by_cosine
from tellerline.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tests.llm.support import degrees_and_components, embeddings, with_clashing_columns
from tests.support import assert_same_rows, collect_by_key


def expected_components(vectors, labels):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels), 1
    )
    return degrees_and_components(len(vectors), np.argwhere(adjacency).tolist())


def test_recall_near_threshold_and_within_large_cluster(spark, finely_divided):
    rng = np.random.default_rng(0)
    pairs = rng.normal(size=(500, 64)).repeat(2, axis=0) + rng.normal(
        0, 0.135, (1000, 64)
    )
    large_cluster = rng.normal(size=64) + rng.normal(0, 0.12, (400, 64))
    vectors = np.concatenate([pairs, large_cluster, large_cluster[:100]]).astype(
        np.float32
    )
    labels = (np.arange(len(vectors)) % 50 == 0).astype(int)
    expected = expected_components(vectors, labels)

    actual = cluster_by_cosine(embeddings(spark, vectors.tolist(), labels=labels))

    actual = collect_by_key(actual, "vec_id", "n_links", "component_id")
    for vec_ids in (range(1000), range(1000, 1500)):
        assert (
            sum(actual[vec_id][0] for vec_id in vec_ids)
            >= 0.98 * sum(expected[vec_id][0] for vec_id in vec_ids)
            > 400
        )
    for vec_id, (degree, component_id) in actual.items():
        assert (
            degree <= expected[vec_id][0]
            and expected[component_id][1] == expected[vec_id][1]
        )


def test_clustering_isolates_invalid_vectors_and_links_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    parallel_vectors = [[1.0, 2.0], [1.0, 2.0], [1e-200, 2e-200], [1e200, 2e200]]
    vectors = [
        *invalid_vectors,
        *invalid_vectors,
        *parallel_vectors,
        [1.0, 2.0, 0.0],
        [-1.0, -2.0],
        *[[1.0, 2.0]] * 3,
    ]
    ids = [*range(12), 13, 13, *range(14, 21)]
    labels = [0] * 18 + [1, None, None]

    result_df = cluster_by_cosine(
        with_clashing_columns(embeddings(spark, vectors, ids, labels, "double"))
    )

    linked_rows = [
        (13, 3, 13, True),
        (13, 3, 13, True),
        (14, 3, 13, False),
        (15, 3, 13, False),
    ]
    assert_same_rows(
        result_df,
        linked_rows + [(id_, 0, id_, True) for id_ in ids if not 13 <= id_ <= 15],
    )


def exact_top_k_rows(vectors, query_ids, k):
    quantized = {
        id_: [math.floor(256 * x) for x in vector]
        for id_, vector in enumerate(vectors)
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    rows = []
    for query_id in quantized.keys() & query_ids:
        scores = [
            (-sum(map(mul, quantized[query_id], other)), id_)
            for id_, other in quantized.items()
            if id_ != query_id
        ]
        rows += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(
    "spread", [0.002, 0.3, 2000.0], ids=["mostly ties", "ordinary", "large"]
)
def test_top_k_is_exact(spark, finely_divided, spread):
    vectors = (
        np.random.default_rng(1)
        .normal(0, spread, (400, 11))
        .astype(np.float32)
        .tolist()
    )
    vectors += [vectors[0]] * 150 + [
        None,
        [],
        [0.0] * 11,
        [0.5],
        [0.25] * 20,
        [None],
        [math.nan],
        [-math.inf],
    ] * 3
    embeddings_df = with_clashing_columns(embeddings(spark, vectors))
    result_df = find_top_inner_products(
        build_bit_sliced_index(embeddings_df), embeddings_df.where("vec_id % 3 = 0"), 5
    )
    assert_same_rows(result_df, exact_top_k_rows(vectors, range(0, len(vectors), 3), 5))


def test_top_k_handles_few_candidates_duplicates_and_overflow(spark):
    embeddings_df = embeddings(
        spark,
        [[1.0], [1.0], [0.5], [0.5], [1e30], [-1e30], [2.0]],
        [0, 0, 1, 1, 2, 3, None],
    )
    result_df = find_top_inner_products(
        build_bit_sliced_index(embeddings_df), embeddings_df.where("vec_id = 0"), 5
    )
    assert_same_rows(
        result_df,
        [(0, 1, 2, 2**63 - 1), (0, 2, 1, 32768), (0, 3, 1, 32768), (0, 4, 3, -(2**63))],
    )


def test_nearest_embeddings_match_reference_sql(spark, sample_corpus):
    result_df = nearest_embeddings(spark, sample_corpus)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_corpus}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_same_rows(result_df, conn.sql(NEAREST_EMBEDDINGS_SQL).fetchall())


@pytest.mark.parametrize("vectors", [[], [[]]], ids=["no row", "one empty vector"])
def test_handles_empty_input(spark, vectors):
    embeddings_df = embeddings(spark, vectors)
    assert cluster_by_cosine(embeddings_df).count() == len(vectors)
    assert (
        find_top_inner_products(
            build_bit_sliced_index(embeddings_df), embeddings_df, 5
        ).count()
        == 0
    )
