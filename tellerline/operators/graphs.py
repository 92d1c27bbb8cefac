"""Iterative graph algorithms over a table of edges from ``source`` to ``target``.

Each runs until convergence, with no iteration limit. Every iteration is a join and an aggregation,
so the edges of a high-degree node are spread across tasks like any other skewed join key.
"""

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.operators.lookups import (
    join_lookup,
    prepare_for_skew_join,
    union_by_name,
)
from tellerline.settings import MIN_SLICE_ROWS
from tellerline.sources.scratch import ScratchFolder, kept

_HOPS_PER_MERGE = 4
_RANK_STEPS_PER_PASS = 6
# Earlier frontiers are merged beyond this number, so that long chains do not keep growing the query plan.
_MAX_SEPARATE_FRONTIERS = 6


def connected_components(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame] = kept
) -> DataFrame:
    """Return every ``node`` with its ``component``, identified by one of its nodes. Edge direction is ignored.

    Each iteration merges every node into a nearby node that comes earlier in a pseudo-random order, then contracts
    the graph. The graph shrinks by a constant fraction each time, regardless of its diameter, and a component drops
    out as soon as it is a single node. The result is persisted by ``materialize``.
    """
    with ScratchFolder(edges.sparkSession, "components") as scratch:
        merges = []
        for iteration in count():
            parents = scratch.keep(_pick_min_priority_neighbours(edges, iteration))
            merges.append(
                scratch.keep(reduce(_compose_merges, [parents] * _HOPS_PER_MERGE))
            )
            edges = scratch.keep(_contract_edges(edges, merges[-1]))
            if edges.isEmpty():
                return materialize(
                    reduce(
                        lambda later, earlier: _compose_merges(earlier, later),
                        reversed(merges),
                    )
                )


def page_rank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Return every ``node`` with its ``rank``, within the relative ``tolerance``. Edges need a positive ``weight``.

    Every node starts with one unit of rank mass, and its rank is the sum of contributions over paths of any length.
    Each iteration extends the paths by several steps. Once no node gains more than ``tolerance`` times its gain in
    the first iteration, the same relative bound holds for all later gains combined. Redistributing the mass of
    dangling nodes would only scale the result, so it is skipped and the ranks are normalized to sum to 1 instead.
    """
    with ScratchFolder(edges.sparkSession, "page-rank") as scratch:
        endpoints = edges.selectExpr(
            "stack(2, source, weight, target, NULL) AS (node, weight)"
        )
        nodes = scratch.keep(
            endpoints.groupBy("node").agg(
                F.sum("weight").alias("sent"), F.count("weight").alias("edges")
            )
        )
        has_hubs = not nodes.where(
            F.col("edges") > MIN_SLICE_ROWS.value(edges.sparkSession)
        ).isEmpty()
        share = (damping * F.col("weight") / F.col("sent")).alias("share")
        transitions = scratch.keep(
            join_lookup(edges, "source", nodes, "node", sent="sent").select(
                "source", "target", share
            )
        )

        def propagate(gains: DataFrame) -> DataFrame:
            contributions = transitions.join(
                prepare_for_skew_join(gains) if has_hubs else gains,
                F.expr("source = node"),
            )
            return contributions.selectExpr("target AS node", "gain * share AS gain")

        initial_gains = unit_gains = nodes.selectExpr("node", "1D AS gain")
        for _ in range(_RANK_STEPS_PER_PASS - 1):
            initial_gains = _sum_gains_by_node(
                propagate(initial_gains).union(unit_gains)
            )
        gains_by_iteration = [scratch.keep(_sum_gains_by_node(initial_gains))]
        thresholds = gains_by_iteration[0].select(
            "node", (tolerance * F.col("gain")).alias("negligible")
        )
        while (
            not gains_by_iteration[-1]
            .join(thresholds, "node")
            .where("gain > negligible")
            .isEmpty()
        ):
            gains = gains_by_iteration[-1]
            for _ in range(_RANK_STEPS_PER_PASS):
                gains = _sum_gains_by_node(propagate(gains))
            gains_by_iteration.append(scratch.keep(gains))
        ranks = _sum_gains_by_node(union_by_name(gains_by_iteration))
        return kept(
            ranks.select(
                "node",
                (F.col("gain") / ranks.agg(F.sum("gain")).scalar()).alias("rank"),
            )
        )


def find_earliest_arrivals(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``seeds``, with its earliest ``reached_at``.

    Seeds have the same two columns. An edge has a timestamp ``at`` and can be traversed only if its source was reached
    strictly earlier. Each iteration expands only the nodes whose arrival time improved in the previous one.
    """
    with ScratchFolder(edges.sparkSession, "reach") as scratch:
        frontiers = [scratch.keep(seeds)]
        while not frontiers[-1].isEmpty():
            traversed = edges.join(
                frontiers[-1], F.expr("source = node AND at > reached_at")
            )
            candidates = traversed.selectExpr("target AS node", "at AS offered_at")
            improved = (
                union_by_name([candidates, *frontiers])
                .groupBy("node")
                .agg(
                    F.min("offered_at").alias("offered_at"),
                    F.min("reached_at").alias("reached_at"),
                )
                .where("reached_at IS NULL OR offered_at < reached_at")
            )
            frontiers.append(
                scratch.keep(improved.selectExpr("node", "offered_at AS reached_at"))
            )
            if len(frontiers) > _MAX_SEPARATE_FRONTIERS:
                frontiers[:-1] = [scratch.keep(_earliest(frontiers[:-1]))]
        return kept(_earliest(frontiers))


def find_directed_triangles(edges: DataFrame) -> DataFrame:
    """Return every cycle ``a`` -> ``b`` -> ``c`` -> ``a``, once per starting node.

    Edges must be distinct and have no self-loops. Each cycle is found at its lowest-degree node, so the many
    neighbours of a hub are never paired.
    """
    endpoints = edges.select(F.explode(F.array("source", "target")).alias("node"))
    degrees = prepare_for_skew_join(endpoints.groupBy("node").count())
    for endpoint in ("source", "target"):
        edges = join_lookup(
            edges,
            endpoint,
            degrees,
            "node",
            **{f"{endpoint}_standing": F.struct("count", "node")},
        )
    high_to_low = edges.where("source_standing > target_standing").selectExpr(
        "source AS a", "target AS b"
    )
    low_to_high = edges.where("source_standing < target_standing").selectExpr(
        "source AS b", "target AS c"
    )
    triangles = high_to_low.join(low_to_high, "b").join(
        edges.selectExpr("source AS c", "target AS a"), ["c", "a"], "left_semi"
    )
    return triangles.selectExpr("stack(3, a, b, c, b, c, a, c, a, b) AS (a, b, c)")


def _pick_min_priority_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node: str) -> Column:
        return F.xxhash64(node, F.lit(str(seed)))

    min_endpoint = F.when(
        priority("source") < priority("target"), F.col("source")
    ).otherwise(F.col("target"))
    candidates = edges.select(
        min_endpoint.alias("offer"),
        F.explode(F.array("source", "target")).alias("node"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", priority("offer")).alias("component")
    )


def _compose_merges(merge: DataFrame, next_merge: DataFrame) -> DataFrame:
    """Compose two node-to-component mappings, applying ``merge`` and then ``next_merge``."""
    joined = join_lookup(merge, "component", next_merge, "node", later="component")
    return joined.selectExpr("node", "coalesce(later, component) AS component")


def _contract_edges(edges: DataFrame, merge: DataFrame) -> DataFrame:
    edges = join_lookup(edges, "source", merge, "node", one_end="component")
    edges = join_lookup(edges, "target", merge, "node", other_end="component").where(
        "one_end <> other_end"
    )
    return edges.selectExpr(
        "least(one_end, other_end) AS source", "greatest(one_end, other_end) AS target"
    ).distinct()


def _earliest(frontiers: list[DataFrame]) -> DataFrame:
    return (
        union_by_name(frontiers)
        .groupBy("node")
        .agg(F.min("reached_at").alias("reached_at"))
    )


def _sum_gains_by_node(gains: DataFrame) -> DataFrame:
    return gains.groupBy("node").agg(F.sum("gain").alias("gain"))
