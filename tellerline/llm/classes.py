"""Cluster near duplicates without materialising the pairwise links within a cluster.

Identical rows share a ``fingerprint`` and are deduplicated into a single *node*. Nodes are compared in *tiles*: two
batches of bounded size, or one batch with itself. A tile emits one row per linked node, with its link count and the
root of its component within the tile. Output therefore scales with the tiles' side lengths, for any cluster size.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline.operators.graphs import connected_components
from tellerline.operators.lookups import join_lookup, prepare_for_skew_join
from tellerline.sources.scratch import ScratchFolder, kept

LINK_RESULTS_SCHEMA = "node BIGINT, root BIGINT, links BIGINT"


def build_distinct_nodes(members: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per ``fingerprint``, with its number of ``copies``, their ``smallest_id`` and ``extra_columns``.

    The result must be materialised before its ``node`` ids are used, as they are non-deterministic.
    """
    first_values = (
        F.first(name, ignorenulls=True).alias(name) for name in extra_columns
    )
    grouped = members.where("fingerprint IS NOT NULL").groupBy("fingerprint")
    nodes = grouped.agg(
        F.count("*").alias("copies"), F.min("id").alias("smallest_id"), *first_values
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def summarise_tile_links(
    left: pa.RecordBatch,
    right: pa.RecordBatch,
    matches: Iterable[tuple[int, np.ndarray]],
) -> pa.RecordBatch:
    """Aggregate ``matches``, each a ``left`` row index and its ``right`` row indices, into ``LINK_RESULTS_SCHEMA`` rows.

    Both sides have ``node`` and ``copies``. If they are the same object, each link is read from its earlier row only.
    """
    sides = [left] if left is right else [left, right]
    nodes, copies = (
        np.concatenate([side[name].to_numpy() for side in sides])
        for name in ("node", "copies")
    )
    link_counts = np.zeros(len(nodes), np.int64)
    labels = np.arange(len(nodes))
    for row_idx, neighbours in matches:
        neighbours = (
            neighbours[neighbours > row_idx]
            if left is right
            else neighbours + len(left)
        )
        link_counts[row_idx] += copies[neighbours].sum()
        link_counts[neighbours] += copies[row_idx]
        neighbour_labels = labels[neighbours]
        if (neighbour_labels != labels[row_idx]).any():
            labels[np.isin(labels, neighbour_labels)] = labels[row_idx]
    roots = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(roots, labels, nodes)
    is_linked = link_counts > 0
    return pa.record_batch(
        {
            "node": nodes[is_linked],
            "root": roots[labels[is_linked]],
            "links": link_counts[is_linked],
        }
    )


def with_connected_components(
    members: DataFrame,
    nodes: DataFrame,
    link_results: DataFrame,
    scratch: ScratchFolder,
) -> DataFrame:
    """Add each member's link count (``n_links``) and the smallest ``id`` in its connected component (``component_id``).

    A member with a null fingerprint has no links. The result no longer depends on ``scratch``.
    """
    link_results = scratch.keep(
        link_results.groupBy("node", "root").agg(F.sum("links").alias("links"))
    )
    linked = link_results.groupBy("node").agg(
        F.sum("links").alias("links"), F.min("root").alias("class")
    )
    # Only nodes with different roots in different tiles can merge components further.
    edges = (
        link_results.join(linked, "node")
        .where("root <> class")
        .selectExpr("root AS source", "class AS target")
    )
    edges = scratch.keep(edges.distinct())
    if not edges.isEmpty():
        linked = join_lookup(
            linked,
            "class",
            connected_components(edges, scratch.keep),
            "node",
            component="component",
        )
        linked = linked.withColumn("class", F.coalesce("component", "class"))
    nodes = nodes.join(linked, "node", "left").selectExpr(
        "fingerprint",
        "smallest_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(class, node) AS class",
    )
    nodes = scratch.keep(nodes.where("n_links > 0"))
    component_ids = prepare_for_skew_join(
        nodes.groupBy("class").agg(F.min("smallest_id").alias("name"))
    )
    nodes = join_lookup(nodes, "class", component_ids, "class", name="name")
    fingerprinted = join_lookup(
        members.where("fingerprint IS NOT NULL"),
        "fingerprint",
        nodes,
        "fingerprint",
        n_links="n_links",
        name="name",
    )
    all_members = fingerprinted.unionByName(
        members.where("fingerprint IS NULL"), allowMissingColumns=True
    )
    new_columns = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": F.coalesce("name", "id"),
    }
    return kept(all_members.withColumns(new_columns).drop("fingerprint", "name"))
