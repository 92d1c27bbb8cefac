"""As-of joins, sliding window sums and sessionisation, in time linear in the number of rows.

In plain SQL each would be a range join, which is quadratic in the rows of a hot key. Instead, both sides
are unioned into one ordered timeline per key and processed in a single pass.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerline.functions.times import span
from tellerline.operators.lookups import union_by_name
from tellerline.operators.ordered import (
    RunningAggregate,
    SlicedOrdering,
    last_before,
    sum_so_far,
)


class RangeSum(NamedTuple):
    """A sum of the column ``value`` from ``start`` to ``end`` (inclusive), in microseconds from a row's timestamp."""

    value: str
    start: int
    end: int


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``match`` to each row of ``left_df`` from the latest strictly earlier ``right_df`` row with the same keys.

    An ``order_by`` column missing from one side is null there, so that side sorts first.
    """
    return _aggregate_over_timeline(
        left_df, right_df, keys, order_by, {"match": last_before("match")}
    )


def with_running_totals(
    df: DataFrame,
    deltas: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add to each row of ``df`` the totals of ``value_cols`` over the strictly earlier ``deltas`` with the same key."""
    return _aggregate_over_timeline(
        df, deltas, [key], order_by, {name: sum_so_far(name) for name in value_cols}
    )


def with_sliding_sums(
    rows: DataFrame, key: str, time: str, row_id: str, **sums: RangeSum
) -> DataFrame:
    """Add sliding window ``sums`` partitioned by ``key``, with 0 for an empty window. ``time`` must not be null.

    Regular keys use the difference of two running totals. A hot key's windows would cross slice boundaries, so
    each of its rows instead emits deltas that add its value on entering the window and subtract it on leaving.
    """
    rows = rows.withColumn("micros", F.unix_micros(time))
    ordering = SlicedOrdering(rows, [key], ["micros", row_id])
    if not ordering.has_busy_keys:
        return _sliding_sums_from_running_totals(rows, key, sums).drop("micros")
    hot_key_rows = rows.where(ordering.is_busy())
    deltas = hot_key_rows.select(
        key, F.col(row_id).alias("source_id"), F.inline(_window_boundary_deltas(sums))
    )
    return (
        _sliding_sums_from_running_totals(rows.where(~ordering.is_busy()), key, sums)
        .unionByName(
            with_running_totals(
                hot_key_rows, deltas, key, ["micros", row_id, "source_id"], list(sums)
            )
        )
        .drop("micros")
    )


def with_session_start(
    events: DataFrame, key: str, time: str, row_id: str, max_gap: int
) -> DataFrame:
    """Add ``started_at``, the start time of each event's session. A gap longer than ``max_gap`` starts a new session."""
    ordering = SlicedOrdering(events, [key], [time, row_id])
    lagged_events = ordering.annotate(events, time_before=last_before(time))
    session_start = F.when(
        F.isnull("time_before") | (span("time_before", time) > max_gap), F.col(time)
    )
    session_events = ordering.annotate(
        lagged_events, earlier_opening=last_before(session_start)
    )
    return session_events.select(
        *events.columns,
        F.coalesce(session_start, "earlier_opening").alias("started_at"),
    )


def _aggregate_over_timeline(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    timeline = union_by_name(
        [left_df.withColumn("side", F.lit(0)), right_df.withColumn("side", F.lit(1))]
    )
    aggregated_df = SlicedOrdering(timeline, keys, [*order_by, "side"]).annotate(
        timeline, **{f"{name}_here": agg for name, agg in aggregates.items()}
    )
    return aggregated_df.where("side = 0").select(
        *left_df.columns, *(F.col(f"{name}_here").alias(name) for name in aggregates)
    )


def _sliding_sums_from_running_totals(
    rows: DataFrame, key: str, sums: Mapping[str, RangeSum]
) -> DataFrame:
    """Compute each sliding sum as the difference of two running totals.

    Spark recomputes a frame bounded on both sides for every row, but updates an expanding frame incrementally.
    """
    window = Window.partitionBy(key).orderBy("micros")

    def running_total(value_col: str, offset: int) -> Column:
        return F.coalesce(
            F.sum(value_col).over(
                window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            F.lit(0),
        )

    def sliding_sum(spec: RangeSum) -> Column:
        return running_total(spec.value, spec.end) - running_total(
            spec.value, spec.start - 1
        )

    return rows.withColumns({name: sliding_sum(spec) for name, spec in sums.items()})


def _window_boundary_deltas(sums: Mapping[str, RangeSum]) -> Column:
    """Build an array with one struct per time at which a row enters or leaves a window, holding each sum's delta."""

    def get_delta(spec: RangeSum, offset: int) -> Column:
        value = F.col(spec.value)
        return {-spec.end: value, 1 - spec.start: -value}.get(offset, F.lit(None))

    def build_delta_struct(offset: int) -> Column:
        deltas = (get_delta(spec, offset).alias(name) for name, spec in sums.items())
        return F.struct((F.col("micros") + offset).alias("micros"), *deltas)

    offsets = {
        offset for spec in sums.values() for offset in (-spec.end, 1 - spec.start)
    }
    return F.array(*map(build_delta_struct, sorted(offsets)))
