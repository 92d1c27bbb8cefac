"""Test data builders and single-threaded reference implementations of the operators. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Column names that could collide with the operators' output or intermediate columns.
CLASHING_NAMES = (
    *(
        "attention",
        "base",
        "block",
        "bucket",
        "component_id",
        "content",
        "copies",
        "count",
        "draw",
        "fields",
    ),
    *(
        "fingerprint",
        "given",
        "id",
        "ids",
        "kept_bytes",
        "lang_pred",
        "n_links",
        "node",
        "number",
        "offset",
        "others",
    ),
    *(
        "pseudonyms",
        "rank",
        "removed_spans",
        "salt",
        "score",
        "sequence_id",
        "size",
        "stop",
        "token_ids",
        "with.dot",
    ),
)


def documents(spark, texts, ids=None, **columns):
    ids = range(len(texts)) if ids is None else ids
    arrays = {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    arrays |= {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def embeddings(spark, vectors, ids=None, labels=None, element_type="float"):
    arrays = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.type_for_alias(element_type))),
        "label": pa.array([0] * len(vectors) if labels is None else labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def with_clashing_columns(df):
    return df.withColumns(
        {name: F.lit("unrelated") for name in CLASHING_NAMES if name not in df.columns}
    )


def preserves_clashing_columns(row, *output_columns):
    """Return whether all clashing columns in ``row`` are unchanged, ignoring ``output_columns``."""
    return all(
        row[name] == "unrelated"
        for name in CLASHING_NAMES
        if name not in output_columns
    )


def read_table_rows(directory, name):
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()


def random_text(
    seed, num_words, syllables=("ka", "lo", "mi", "ne", "su", "tra", "vé", "zu")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"new{rng.randrange(30)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def degrees_and_components(num_nodes, edges):
    """Map each node to its degree and the smallest node ID in its connected component."""
    degrees = Counter(node for edge in edges for node in edge)
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: (degrees[node], find_root(node)) for node in range(num_nodes)}


def get_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_edges(sets, threshold_percent):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a & b and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def repeated_spans(texts, window):
    """Return each text's maximal byte spans covered by windows that occur more than once in the corpus."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in encoded_texts
        for start in range(len(data) - window + 1)
    )
    spans_per_text = []
    for data in encoded_texts:
        spans = []
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and start <= spans[-1][1] else start,
                        start + window,
                    )
                )
        spans_per_text.append(spans)
    return spans_per_text


def remove_spans(text, spans):
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)
