"""Tests for the ordered and graph operators on skewed inputs that would overload a single task."""

import random
from itertools import accumulate, permutations

import numpy as np
import pytest

from tellerline.operators.graphs import (
    connected_components,
    find_directed_triangles,
    find_earliest_arrivals,
)
from tellerline.operators.ordered import (
    SlicedOrdering,
    first_so_far,
    last_before,
    sum_overall,
    sum_so_far,
    with_rank,
)
from tellerline.plans.money_flows import money_flow_rank, round_trip_transfers
from tests import one_by_one as model
from tests.support import (
    APRIL,
    DAY,
    MICROSECOND,
    assert_same_rows,
    collect_by_key,
    numbered,
    recorded_transfer,
    write_bank,
)


def create_edges_df(spark, edges):
    return spark.createDataFrame(edges, "source bigint, target bigint")


def test_hot_key_is_sliced_even_when_all_timestamps_tie(spark):
    df = spark.range(3_000_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 50000) AS key", "0 AS time", "id"
    )
    ordering = SlicedOrdering(df, ["key"], ["time", "id"])

    sliced_df = ordering.with_slice(df).where(ordering.is_busy())
    slice_counts_df = sliced_df.groupBy(ordering.slice, "key").count()
    sizes = collect_by_key(slice_counts_df, ordering.slice, "key", "count").values()

    assert {key for key, _ in sizes} == {-1}
    assert max(size for _, size in sizes) < 3_000_000 / 8


def test_window_aggregates_span_slices_with_null_keys_and_values(spark, finely_divided):
    rng = random.Random(1)
    data = [
        (rng.choice([None, 1, 1, i]), i, i if rng.random() < 0.03 else None)
        for i in range(2, 600)
    ]
    df = spark.createDataFrame(data, "key int, place int, value int")
    expected = []
    for group in model.group_by(data, lambda row: row[0]).values():
        sums = list(accumulate(row[2] or 0 for row in group))
        non_nulls = []
        for row, running_sum in zip(group, sums):
            previous = non_nulls[-1] if non_nulls else None
            non_nulls += [row[2]] if row[2] else []
            expected.append(
                (
                    *row,
                    running_sum,
                    sums[-1],
                    previous,
                    non_nulls[0] if non_nulls else None,
                )
            )

    ordering = SlicedOrdering(df, ["key"], ["place"])
    aggregates = {
        func.__name__: func("value")
        for func in (sum_so_far, sum_overall, last_before, first_so_far)
    }

    assert ordering.has_busy_keys
    assert_same_rows(
        ordering.annotate(df, **aggregates).select(*df.columns, *aggregates), expected
    )


def test_ties_share_a_rank_across_slices(spark, finely_divided):
    scores = [0.0 if i % 3 else i % 7 / 7 for i in range(300)]
    ranked_df = with_rank(
        spark.createDataFrame(list(enumerate(scores)), "id int, score double"),
        "rank",
        "score",
        "id",
    )
    expected = [1 + sum(other > score for other in scores) for score in scores]
    assert collect_by_key(ranked_df, "id", "rank") == dict(enumerate(expected))


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = (
        [(node, node + 1) for node in range(200)]
        + [(999, node) for node in range(500, 600)]
        + [(-1, -1)]
    )
    components = collect_by_key(
        connected_components(create_edges_df(spark, edges)), "node", "component"
    )
    actual = sorted(model.group_by(sorted(components), components.get).values())
    assert actual == [[-1], list(range(201)), [*range(500, 600), 999]]


def test_earliest_arrival_via_longer_path_reaches_more_nodes(spark):
    edges = [
        (1, 2, 50),
        (1, 3, 11),
        (3, 4, 12),
        (4, 2, 13),
        (2, 5, 14),
        (5, 6, 14),
        (1, 7, 10),
    ]
    edges += [
        (5, 20, 20),
        *((node - 1, node, node) for node in range(21, 26)),
        (25, 2, 30),
    ]
    seeds_df = spark.createDataFrame([(1, 10)], "node bigint, reached_at bigint")
    reached_df = find_earliest_arrivals(
        seeds_df,
        spark.createDataFrame(edges, "source bigint, target bigint, at bigint"),
    )
    expected = {1: 10, 2: 13, 3: 11, 4: 12, 5: 14} | {
        node: node for node in range(20, 26)
    }
    assert collect_by_key(reached_df, "node", "reached_at") == expected


def test_finds_directed_triangles_around_a_hub(spark):
    rng = random.Random(2)
    edges = {
        edge for edge in permutations(range(20), 2) if 0 in edge or rng.random() < 0.1
    }
    expected = [
        (a, b, c)
        for a, b, c in permutations(range(20), 3)
        if {(a, b), (b, c), (c, a)} <= edges
    ]
    assert_same_rows(
        find_directed_triangles(create_edges_df(spark, sorted(edges))), expected
    )


def test_finds_round_trip_of_exactly_one_week_for_any_start_day(spark, tmp_path):
    def make_trip(first_account, start, duration):
        times = (start, start + 2 * DAY, start + duration)
        return [
            recorded_transfer(
                first_account + n, first_account + (n + 1) % 3, 1000, times[n]
            )
            for n in range(3)
        ]

    within_window = [
        transfer
        for day in range(7)
        for transfer in make_trip(10 * day, APRIL + day * DAY, 7 * DAY)
    ]
    bank = write_bank(
        tmp_path,
        transfers=numbered(
            within_window + make_trip(100, APRIL, 7 * DAY + MICROSECOND)
        ),
    )

    actual = collect_by_key(
        round_trip_transfers(spark, bank), "first_id", "middle_id", "last_id"
    )

    assert actual == {
        first_id: (first_id + 1, first_id + 2) for first_id in range(1, 22, 3)
    }


def test_flow_ranks_match_exact_pagerank_solution(spark, bank):
    flows = [
        (row["origin_account"], row["destination_account"], row["transfer_value"])
        for row in model.rows(bank, "transfers")
        if row["status"] == 1 and (row["transfer_value"] or 0) > 0
        if row["origin_account"] != row["destination_account"]
    ]
    account_index = {
        account: i
        for i, account in enumerate({account for flow in flows for account in flow[:2]})
    }
    size = len(account_index)
    flow_matrix = np.zeros((size, size))
    for origin, destination, value in flows:
        flow_matrix[account_index[origin], account_index[destination]] += float(value)
    weights = np.where(flow_matrix.any(axis=1, keepdims=True), flow_matrix, 1)
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix.T, np.full(size, 0.15 / size)
    )

    actual = collect_by_key(
        money_flow_rank(spark, bank), "account_id", "inflow", "outflow", "flow_rank"
    )

    assert actual.keys() == account_index.keys()
    inflow, outflow, ranks = np.array(
        [actual[account] for account in account_index], dtype=float
    ).T
    assert (inflow, outflow) == (
        pytest.approx(flow_matrix.sum(axis=0)),
        pytest.approx(flow_matrix.sum(axis=1)),
    )
    assert ranks == pytest.approx(expected, rel=0.001)
