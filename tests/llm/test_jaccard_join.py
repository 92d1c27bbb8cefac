"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import random
from fractions import Fraction

import duckdb
import numpy as np
import pytest

from tellerline.llm import jaccard_join, set_skipping
from tellerline.llm.arrays import lengths_to_offsets
from tellerline.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from tellerline.llm.queries import SIMILAR_DOCUMENTS_SQL, similar_documents
from tellerline.llm.set_skipping import TokenSets, find_similar_sets
from tests.llm.support import (
    degrees_and_components,
    documents,
    apply_random_edits,
    jaccard_edges,
    preserves_clashing_columns,
    random_text,
    get_shingles,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_by_key, collect_rows


def bundle(sets):
    sizes = np.array([len(tokens) for tokens in sets])
    return TokenSets(
        np.concatenate([sorted(tokens) for tokens in sets]),
        lengths_to_offsets(sizes),
        sizes,
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 4), Fraction(3, 5), Fraction(17, 20), Fraction(1)]
)
def test_set_skipping_matches_brute_force(threshold):
    rng = random.Random(0)
    base_sets = [set(rng.sample(range(60), rng.randint(3, 40))) for _ in range(12)]
    variants = [
        base ^ set(rng.sample(range(60), rng.randint(0, 2)))
        for base in base_sets
        for _ in range(16)
    ]
    left, right = variants[::2], variants[1::2]
    actual = {
        i: matches.tolist()
        for i, matches in find_similar_sets(bundle(left), bundle(right), threshold)
    }
    assert actual == {
        i: [
            j
            for j, candidate in enumerate(right)
            if len(query & candidate) >= threshold * len(query | candidate)
        ]
        for i, query in enumerate(left)
    }


def test_near_duplicates_share_one_index_probe(monkeypatch):
    probe = set_skipping._InvertedIndex.candidates
    calls = []
    monkeypatch.setattr(
        set_skipping._InvertedIndex,
        "candidates",
        lambda *args: calls.append(args) or probe(*args),
    )
    near_duplicates = bundle([set(range(100)) - {token} for token in range(50)])
    assert all(
        len(matches) == 50
        for _, matches in find_similar_sets(
            near_duplicates, near_duplicates, Fraction(4, 5)
        )
    )
    assert len(calls) == 1


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 50)])
def test_clustering_handles_near_duplicates_chains_ties_and_edge_cases(
    spark, finely_divided, width, percent
):
    base_text = random_text(0, 120)
    words = [f"w{i}" for i in range(400)]
    texts = [
        *(
            None,
            "",
            " \t\n",
            "One",
            "one",
            "one two",
            "ONE\vtwo\r\n",
            "É",
            "é",
            "one\xa0two",
        ),
        *("again " * count for count in (9, 50)),
        *(apply_random_edits(base_text, seed, seed % 6) for seed in range(70)),
        *(
            apply_random_edits(random_text(seed % 9, 60 + 20 * (seed % 9)), seed, 2)
            for seed in range(40)
        ),
        *(f"{base_text} {random_text(seed, seed)}" for seed in range(1, 30)),
        *(" ".join(words[start : start + 100]) for start in range(200, 0, -6)),
        *(" ".join(words[350:end]) for end in (373, 370, 367)),
        *(apply_random_edits(random_text(77, 30_000), seed, 40) for seed in range(2)),
    ]
    sets = [get_shingles(text, width) for text in texts]

    result_df = cluster_by_jaccard(
        with_clashing_columns(documents(spark, texts)), width, percent / 100
    )

    assert collect_by_key(result_df, "doc_id", "n_shingles") == dict(
        enumerate(map(len, sets))
    )
    assert collect_by_key(
        result_df, "doc_id", "n_links", "component_id"
    ) == degrees_and_components(len(sets), jaccard_edges(sets, percent))


def test_large_cluster_searches_few_tiles_when_link_counting_is_disabled(
    spark, finely_divided, monkeypatch
):
    base_text = random_text(0, 150)
    original_search = jaccard_join._GroupedSimilarityJoin._searched
    tile_counts = []
    texts = [
        apply_random_edits(base_text, seed, 1 + seed % 2 if seed % 40 else 7)
        for seed in range(240)
    ] + [random_text(1, 40)] * 2

    def search_spy(join, tiles_df, *args):
        tile_counts.append(tiles_df.count())
        return original_search(join, tiles_df, *args)

    monkeypatch.setattr(jaccard_join._GroupedSimilarityJoin, "_searched", search_spy)
    result_df = cluster_by_jaccard(documents(spark, texts), count_links=False)

    expected = degrees_and_components(
        len(texts), jaccard_edges([get_shingles(text, 5) for text in texts], 80)
    )
    assert collect_by_key(result_df, "doc_id", "component_id") == {
        doc_id: component_id for doc_id, (_, component_id) in expected.items()
    }
    assert len(tile_counts) == 2 and sum(tile_counts) < 2 * len(texts)


def test_similar_documents_match_reference_sql(spark, sample_corpus):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_corpus}/documents.parquet").create_view("documents")
        assert_same_rows(
            similar_documents(spark, sample_corpus),
            conn.sql(SIMILAR_DOCUMENTS_SQL).fetchall(),
        )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    texts = [
        text,
        text,
        apply_random_edits(text, 1, 1),
        other_text,
        other_text,
        None,
        "alone",
    ]
    ids = [3, 3, 4, 9, 8, 5, None]
    rows = collect_rows(
        drop_near_duplicates(with_clashing_columns(documents(spark, texts, ids)))
    )
    assert sorted(row["doc_id"] or 0 for row in rows) == [0, 3, 5, 8]
    assert preserves_clashing_columns(rows[0])


def test_handles_empty_input(spark):
    assert cluster_by_jaccard(documents(spark, [])).count() == 0
