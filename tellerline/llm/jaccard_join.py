"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Count shingles across the corpus and sort them by ascending frequency. Shingles that occur once cannot match and are
   dropped, and documents with too many of them are pruned from the join. Identical sets are deduplicated into one node.
2. Apply prefix filtering: similar sets share at least one prefix shingle. Each set is assigned to a group (*family*)
   keyed by the most frequent prefix shingle of the set or of its posting-list neighbours, which co-locates
   near-duplicates and loosely related sets.
3. Build an inverted index over families rather than sets, storing the range of set sizes that the positional filter
   allows. Only families that share a posting list and have compatible ranges are compared.
4. Hash-partition each family into *bundles* of bounded size. Each pair of bundles to compare is a *tile*, which one
   task joins using set-relation skipping; see ``set_skipping``.

Counting links within a family requires a tile for every pair of its bundles. When only clusters are needed, a probe
pass first compares each bundle of a large family with one of them. Each resulting connected component becomes a family
that needs no further internal comparisons, so the work stays linear in the number of near-duplicates.

Nothing is sampled or capped. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    packed,
    deserialize_batch,
)
from tellerline.llm.blocks import Block, Blocks
from tellerline.llm.classes import (
    LINK_RESULTS_SCHEMA,
    build_distinct_nodes,
    summarise_tile_links,
    with_connected_components,
)
from tellerline.llm.set_skipping import TokenSets, min_overlap, find_similar_sets
from tellerline.llm.shingles import build_shingle_sets
from tellerline.llm.tasks import materialise_wide_rows, map_groups
from tellerline.operators.graphs import connected_components
from tellerline.operators.lookups import (
    join_lookup,
    semi_join,
    prepare_for_skew_join,
    union_by_name,
)
from tellerline.session import get_shuffle_partitions
from tellerline.settings import SizeSetting
from tellerline.sources.scratch import ScratchFolder

# Target number of shingles per bundle when partitioning a family.
BUNDLE_SHINGLES = SizeSetting("spark.tellerline.llm.bundleShingles", 1 << 18)

_SMALL_GROUP_MAX_BUNDLES = 3
_BUNDLE_COLUMNS = ["node", "copies", "size", "shingles"]
_SETS_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "shingles": pa.binary(),
        "prefix": pa.list_(pa.int64()),
    }
)


def cluster_by_jaccard(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links`` is set, ``n_links`` for each row.

    Two rows are linked if their shingle sets (see ``build_shingle_sets``) have a Jaccard similarity of at least
    ``threshold``. The comparison uses integer arithmetic, so pairs exactly at the threshold match. ``n_links`` counts a
    row's direct links, and ``component_id`` is the smallest ``doc_id`` in its connected component. Rows whose ``text``
    is null or has no words have no links. Duplicate rows are linked like any other identical texts. A null ``doc_id``
    is never chosen as a component ID. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    with ScratchFolder(documents.sparkSession, "jaccard") as scratch:
        sets = _build_ordered_sets(documents, shingle_words, ratio, scratch)
        nodes = materialise_wide_rows(
            scratch, build_distinct_nodes(sets, "size", "prefix")
        )
        link_results = _GroupedSimilarityJoin(nodes, sets, ratio, scratch).findings(
            count_links
        )
        clusters = with_connected_components(
            sets.select("id", "size", "fingerprint"), nodes, link_results, scratch
        )
    clusters = clusters.selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", "n_links"
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``cluster_by_jaccard`` cluster, preserving all columns.

    Duplicate rows are kept once. Rows with a null ``doc_id`` cannot be identified, so they are deduplicated by text.
    """
    clusters = cluster_by_jaccard(
        documents, shingle_words, threshold, count_links=False
    )
    duplicate_ids = clusters.where("doc_id <> component_id").select("doc_id")
    remaining = documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    return remaining.dropDuplicates(["doc_id", "text"])


def _build_ordered_sets(
    documents: DataFrame, width: int, threshold: Fraction, scratch: ScratchFolder
) -> DataFrame:
    with ScratchFolder(documents.sparkSession, "shingles") as counts_scratch:
        blocks = Blocks(
            documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text"),
            counts_scratch,
        )
        counts = blocks.count(
            lambda block: build_shingle_sets(block.rows["text"], width)[0]
        )
        schema = "id BIGINT, size BIGINT, fingerprint BINARY, shingles BINARY, prefix ARRAY<BIGINT>"
        return materialise_wide_rows(
            scratch,
            blocks.map(
                partial(_order_block, width, threshold), schema, shingles=counts
            ),
        )


def _order_block(
    width: int, threshold: Fraction, block: Block
) -> Iterator[pa.RecordBatch]:
    """Yield the block's shingle sets and prefixes, with shingles sorted by ascending corpus frequency.

    Only sets that could have a match get a fingerprint. Shingles are stored only for a set's first copy in the block.
    """
    hashes, offsets = build_shingle_sets(block.rows["text"], width)
    counts = block.corpus_counts("shingles", hashes)
    sizes = np.diff(offsets)
    shared_counts = np.diff(lengths_to_offsets(counts > 1)[offsets])
    prefix_lengths = shared_counts - min_overlap(sizes, threshold) + 1
    fingerprints, shingles, prefixes = ([None] * len(sizes) for _ in range(3))
    seen = set()
    for row in ((prefix_lengths > 0) & (sizes > 0)).nonzero()[0]:
        span = slice(offsets[row], offsets[row + 1])
        fingerprints[row] = xxhash.xxh3_128_digest(hashes[span])
        if fingerprints[row] not in seen:
            seen.add(fingerprints[row])
            sorted_hashes = hashes[span][
                counts[span].argsort(kind="stable")[-shared_counts[row] :]
            ].view(np.int64)
            shingles[row], prefixes[row] = (
                sorted_hashes.tobytes(),
                sorted_hashes[: prefix_lengths[row]],
            )
    yield pa.record_batch(
        [block.rows["doc_id"], sizes, fingerprints, shingles, prefixes],
        schema=_SETS_SCHEMA,
    )


class _GroupedSimilarityJoin:
    """Finds links between ``nodes``. ``members`` has the columns ``node``, ``size``, ``family`` and ``connected``."""

    def __init__(
        self,
        nodes: DataFrame,
        sets: DataFrame,
        threshold: Fraction,
        scratch: ScratchFolder,
    ) -> None:
        self._nodes = nodes
        self._sets = sets
        self._threshold = threshold
        self._scratch = scratch

    def findings(self, count_links: bool) -> DataFrame:
        members = materialise_wide_rows(self._scratch, self._members())
        probe_results = []
        families = self._families(members)
        if (
            not count_links
            and not families.where(F.col("parts") > _SMALL_GROUP_MAX_BUNDLES).isEmpty()
        ):
            probe_tiles = _build_probe_tiles(self._meetings(members, families))
            probe_results.append(
                materialise_wide_rows(
                    self._scratch, self._searched(probe_tiles, members, families)
                )
            )
            members = self._scratch.keep(self._regrouped(members, probe_results[0]))
            families = self._families(members)
        tiles = _build_all_tiles(self._meetings(members, families))
        return union_by_name([*probe_results, self._searched(tiles, members, families)])

    def _entries(self) -> DataFrame:
        """Return one posting per prefix shingle.

        ``largest`` is the maximum size of a matching set for which this is the first shared shingle.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        postings = self._nodes.selectExpr(
            "node", "size", "posexplode(reverse(prefix)) AS (slack, shingle)"
        )
        max_overlap = (
            f"((size * {numerator} + {denominator - 1}) DIV {denominator} + slack)"
        )
        return postings.withColumn(
            "largest",
            F.expr(f"{max_overlap} * {numerator + denominator} DIV {numerator} - size"),
        )

    def _members(self) -> DataFrame:
        """Assign a family to each node that shares a posting list with another node."""
        postings = self._entries().select("node", "size", "shingle")
        # The high bits of the ID grow with the posting list's length, so max() favours the most frequent shingle.
        family_id = F.shiftleft(F.floor(F.log2("count")), 56) + F.shiftrightunsigned(
            "shingle", 8
        )
        shingle_families = (
            postings.groupBy("shingle")
            .count()
            .where("count > 1")
            .select("shingle", family_id.alias("family"))
        )
        postings = materialise_wide_rows(
            self._scratch,
            postings.join(prepare_for_skew_join(shingle_families), "shingle"),
        )
        max_family = F.max("family").alias("family")
        node_shingles = postings.drop("family")
        shingle_families = (
            node_shingles.join(postings.groupBy("node").agg(max_family), "node")
            .groupBy("shingle")
            .agg(max_family)
        )
        members = (
            node_shingles.join(prepare_for_skew_join(shingle_families), "shingle")
            .groupBy("node", "size")
            .agg(max_family)
        )
        return members.withColumn("connected", F.lit(False))

    def _regrouped(self, members: DataFrame, link_results: DataFrame) -> DataFrame:
        """Reassign ``members`` so that each connected component in ``link_results`` is its own family."""
        components = connected_components(
            link_results.selectExpr("node AS source", "root AS target"),
            self._scratch.keep,
        )
        return join_lookup(
            members, "node", components, "node", group=F.xxhash64("component")
        ).selectExpr(
            "node",
            "size",
            "coalesce(group, family) AS family",
            "group IS NOT NULL AS connected",
        )

    def _families(self, members: DataFrame) -> DataFrame:
        num_parts = F.ceil(F.sum("size") / BUNDLE_SHINGLES.value(members.sparkSession))
        aggregates = F.least(num_parts, F.count("*")).alias("parts"), F.bool_and(
            "connected"
        ).alias("connected")
        return self._scratch.keep(members.groupBy("family").agg(*aggregates))

    def _meetings(self, members: DataFrame, families: DataFrame) -> DataFrame:
        """Return candidate family pairs (``one``, ``other``), including self-pairs, with their bundle counts."""
        postings = self._entries().join(members.select("node", "family"), "node")
        size_bounds = postings.groupBy("shingle", "family").agg(
            F.min("size").alias("least"), F.max("largest").alias("most")
        )
        condition = "a.shingle = b.shingle AND a.family <= b.family AND a.least <= b.most AND b.least <= a.most"
        pairs = (
            size_bounds.alias("a")
            .join(size_bounds.alias("b"), F.expr(condition))
            .selectExpr("a.family AS one", "b.family AS other")
        )
        pairs = join_lookup(
            pairs.distinct(),
            "one",
            families,
            "family",
            one_parts="parts",
            connected="connected",
        )
        return join_lookup(
            pairs.where("one <> other OR NOT connected"),
            "other",
            families,
            "family",
            other_parts="parts",
        )

    def _searched(
        self, tiles: DataFrame, members: DataFrame, families: DataFrame
    ) -> DataFrame:
        """Run the similarity join on each tile's ``low`` and ``high`` bundles and return the link results."""
        tiles = materialise_wide_rows(self._scratch, tiles)
        bundle = _bundle_key(
            "family", F.pmod(F.xxhash64("node"), F.col("parts"))
        ).alias("bundle")
        bundle_nodes = members.join(
            families.select("family", "parts"), "family"
        ).select("node", bundle)
        required_bundles = tiles.select(
            F.explode(F.array("low", "high")).alias("bundle")
        )
        bundle_nodes = self._nodes.join(
            semi_join(bundle_nodes, required_bundles, ["bundle"]), "node"
        )
        shingles = self._sets.where("shingles IS NOT NULL").select(
            "fingerprint", "shingles"
        )
        bundle_nodes = bundle_nodes.join(
            shingles.dropDuplicates(["fingerprint"]), "fingerprint"
        ).select("bundle", *_BUNDLE_COLUMNS)
        bundles = materialise_wide_rows(
            self._scratch,
            map_groups(
                _pack_bundle, bundle_nodes, ["bundle"], "bundle BIGINT, sets BINARY"
            ),
        )

        tiles = tiles.join(bundles.toDF("low", "low_sets"), "low").join(
            bundles.toDF("high", "high_sets"), "high"
        )
        tiles = tiles.withColumn(
            "high_sets", F.when(F.expr("low <> high"), F.col("high_sets"))
        )
        tiles = tiles.repartition(
            get_shuffle_partitions(tiles.sparkSession), "low", "high"
        )
        return tiles.mapInArrow(
            partial(_join_tiles, self._threshold), LINK_RESULTS_SCHEMA
        )


def _build_all_tiles(family_pairs: DataFrame) -> DataFrame:
    return (
        family_pairs.withColumn("one_part", _explode_parts("one_parts"))
        .repartition("one", "other", "one_part")
        .withColumn("other_part", _explode_parts("other_parts"))
        .where("one <> other OR one_part <= other_part")
        .select(
            _bundle_key("one", F.col("one_part")).alias("low"),
            _bundle_key("other", F.col("other_part")).alias("high"),
        )
    )


def _build_probe_tiles(family_pairs: DataFrame) -> DataFrame:
    """Pair each large family's first bundle with all of its own bundles and the first of each candidate family."""
    return (
        family_pairs.where(
            F.greatest("one_parts", "other_parts") > _SMALL_GROUP_MAX_BUNDLES
        )
        .withColumn("scouted", F.expr("IF(one = other, other_parts, 1)"))
        .withColumn("part", _explode_parts("scouted"))
        .select(
            _bundle_key("one", F.lit(0)).alias("low"),
            _bundle_key("other", F.col("part")).alias("high"),
        )
    )


def _explode_parts(num_parts_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_parts_col) - 1))


def _bundle_key(family_col: str, part: Column) -> Column:
    return F.xxhash64(family_col, part.cast("long"))


def _pack_bundle(members: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    # Sorting makes sets with a common prefix adjacent, so one set's results can be reused for the next.
    sorted_members = members.select(_BUNDLE_COLUMNS).sort_by("shingles")
    yield pa.record_batch(
        {"bundle": members["bundle"][:1], "sets": [packed(sorted_members)]}
    )


def _join_tiles(
    threshold: Fraction, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_token_sets(bundle: pa.RecordBatch) -> TokenSets:
        data, offsets = flatten_bytes(bundle["shingles"])
        return TokenSets(data.view(np.int64), offsets // 8, bundle["size"].to_numpy())

    for batch in tiles:
        results = []
        for low_sets, high_sets in zip(
            batch["low_sets"].to_pylist(), batch["high_sets"].to_pylist()
        ):
            left = deserialize_batch(low_sets)
            right = left if high_sets is None else deserialize_batch(high_sets)
            results.append(
                summarise_tile_links(
                    left,
                    right,
                    find_similar_sets(
                        to_token_sets(left), to_token_sets(right), threshold
                    ),
                )
            )
        yield pa.concat_batches(results)
