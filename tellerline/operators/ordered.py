"""Skew-resistant running totals and look-backs per key.

A plain window sends all rows of a key to one task. Here a small sample identifies the hot keys and splits
each into consecutive slices of similar size, even if its rows are clustered in time. Windows run per slice,
and one summary row per slice carries the totals over to subsequent slices. Without hot keys the plan
is a single ordinary window.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tellerline.functions.columns import ColumnOrName, as_column, is_sampled
from tellerline.session import get_shuffle_partitions
from tellerline.settings import MIN_SLICE_ROWS

MAX_SPLIT_POINTS = 4096
_SAMPLES_PER_SLICE = 20
_SLICES_PER_PARTITION = 4
_SAMPLING_TASKS = 4

_serial_numbers = count()


class RunningAggregate(NamedTuple):
    """A window aggregate over a key's rows, defined by how it is computed within a slice and merged across slices."""

    in_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    over_summaries: Callable[[Column, WindowSpec], Column]
    combined: Callable[[Column, Column], Column]


def sum_so_far(value: ColumnOrName) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row; 0 if all values are null."""
    return RunningAggregate(
        lambda rows: F.sum(value).over(_cumulative_window(rows, 0)),
        lambda _: F.sum(value),
        lambda summary, window: F.sum(summary).over(_cumulative_window(window, -1)),
        _null_safe_add,
    )


def sum_overall(value: ColumnOrName) -> RunningAggregate:
    """Return the sum over all rows of the key; 0 if all values are null."""
    return RunningAggregate(
        lambda rows: F.sum(value).over(
            _cumulative_window(rows, Window.unboundedFollowing)
        ),
        lambda _: F.sum(value),
        lambda summary, window: F.sum(summary).over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        lambda carryover, local: F.coalesce(carryover, local, F.lit(0)),
    )


def last_before(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(
        lambda rows: F.last(value, ignorenulls=True).over(_cumulative_window(rows, -1)),
        lambda position: F.max_by(value, F.when(F.isnotnull(value), position)),
        lambda summary, window: F.last(summary, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
        lambda carryover, local: F.coalesce(local, carryover),
    )


def first_so_far(value: ColumnOrName) -> RunningAggregate:
    """Return the first non-null value up to and including the current row."""
    return RunningAggregate(
        lambda rows: F.first(value, ignorenulls=True).over(_cumulative_window(rows, 0)),
        lambda position: F.min_by(value, F.when(F.isnotnull(value), position)),
        lambda summary, window: F.first(summary, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
        F.coalesce,
    )


class SlicedOrdering:
    """A per-key sort order with at most ``MAX_SPLIT_POINTS`` split points that divide hot keys into slices.

    ``order_by`` lists integer, finite double, short string or timestamp columns, sorted ascending with nulls first.
    Rows that tie on all of them stay in one slice. A slice gets about ``min_rows`` rows, or a fraction of a shuffle
    partition if that is larger. Sampling ``rows`` affects only the split points, never the results.
    Without ``keys`` the ordering is global, and the first ``order_by`` column must not be null.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[ColumnOrName],
        order_by: Sequence[ColumnOrName],
        min_rows: int | None = None,
    ) -> None:
        dtypes = [dtype for _, dtype in rows.select(*order_by).dtypes]
        self.keys = [as_column(key) for key in keys] or [F.isnull(order_by[0])]
        self.order = [as_column(value) for value in order_by]
        self.slice = f"slice_{next(_serial_numbers)}"
        self._ranks = [
            F.unix_micros(value) if dtype == "timestamp" else value
            for value, dtype in zip(self.order, dtypes)
        ]
        self._cuts = self._find_cuts(
            rows, min_rows or MIN_SLICE_ROWS.value(rows.sparkSession)
        )
        self._cut_type = rows.select(self._position(self.keys)).schema[0].dataType

    @property
    def has_busy_keys(self) -> bool:
        return bool(self._cuts)

    def is_busy(self, *keys: ColumnOrName) -> Column:
        """Return whether a row has a hot key that is split into slices. ``keys`` overrides the key columns."""
        return F.xxhash64(*(keys or self.keys)).isin(
            sorted({split[0] for split in self._cuts})
        )

    def with_slice(self, rows: DataFrame, *keys: ColumnOrName) -> DataFrame:
        """Add the slice id column ``self.slice``, which increases across a hot key's slices and is null for other keys.

        The id is the number of split points at or before the row, found by binary search with one projection per step.
        """
        is_hot_key = self.is_busy(*keys)
        position = F.when(is_hot_key, self._position(keys or self.keys))
        rows = rows.withColumns(
            {"position": position, self.slice: F.when(is_hot_key, 0)}
        )
        for stride in (
            1 << bit for bit in reversed(range(len(self._cuts).bit_length()))
        ):
            midpoints = [
                dict(zip(self._cut_type.names, split))
                for split in self._cuts[stride - 1 :: 2 * stride]
            ]
            midpoint = F.get(
                F.from_json(F.lit(json.dumps(midpoints)), ArrayType(self._cut_type)),
                self.slice,
            )
            in_upper_half = F.when(midpoint <= F.col("position"), 1).otherwise(0)
            rows = rows.withColumn(self.slice, 2 * F.col(self.slice) + in_upper_half)
        return rows.drop("position")

    def annotate(self, rows: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add ``aggs`` as columns to ``rows``, which need not be the sampled DataFrame.

        Rows of hot keys are computed twice. With hot keys the result keeps the slice column, so that a subsequent
        call needs no extra shuffle.
        """
        if not self._cuts:
            key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            windowed = rows.withColumns(
                {name: agg.in_slice(key_window) for name, agg in aggs.items()}
            )
            return windowed.withColumns(
                {
                    name: agg.combined(F.lit(None), F.col(name))
                    for name, agg in aggs.items()
                }
            )

        sliced = rows if self.slice in rows.columns else self.with_slice(rows)
        slice_window = Window.partitionBy(*self.keys, self.slice).orderBy(*self.order)
        carryover = self._carried(sliced.where(self.is_busy()), aggs)
        join_condition = (F.col(self.slice) == F.col("slice_number")) & (
            _to_struct(self.keys) == F.col("slice_key")
        )
        # There is one carryover row per slice, so at most 2 * MAX_SPLIT_POINTS rows are broadcast.
        return (
            sliced.withColumns(
                {name: agg.in_slice(slice_window) for name, agg in aggs.items()}
            )
            .join(F.broadcast(carryover), join_condition, "left")
            .withColumns(
                {
                    name: agg.combined(F.col(f"carried_{name}"), F.col(name))
                    for name, agg in aggs.items()
                }
            )
            .drop(*carryover.columns)
        )

    def _carried(
        self, sliced: DataFrame, aggs: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute each slice's carryover: the partial results of ``aggs`` from the other slices of its key."""
        window = Window.partitionBy("slice_key").orderBy("slice_number")
        return (
            sliced.groupBy(
                _to_struct(self.keys).alias("slice_key"),
                F.col(self.slice).alias("slice_number"),
            )
            .agg(
                *(
                    agg.slice_summary(_to_struct(self._ranks)).alias(name)
                    for name, agg in aggs.items()
                )
            )
            .withColumns(
                {
                    f"carried_{name}": agg.over_summaries(F.col(name), window)
                    for name, agg in aggs.items()
                }
            )
            .drop(*aggs)
        )

    def _position(self, keys: Sequence[ColumnOrName]) -> Column:
        return _to_struct([F.xxhash64(*keys), *self._ranks])

    def _find_cuts(self, rows: DataFrame, min_rows: int) -> list[tuple]:
        """Sample ``rows`` to choose the split points for hot keys.

        The initial sampling filter ignores the keys, so that Spark can push it below the joins that supply them.
        """
        sample_size = _SAMPLES_PER_SLICE * min(
            MAX_SPLIT_POINTS,
            _SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession),
        )
        sample = (
            rows.where(
                is_sampled(min(1.0, _SAMPLES_PER_SLICE / min_rows), *self._ranks)
            )
            .select(self._position(self.keys).alias("position"))
            .repartition(_SAMPLING_TASKS)
            .orderBy(F.hash("position"))
            .take(sample_size)
        )
        positions_by_key = defaultdict(list)
        for position in sorted(
            (tuple(row.position) for row in sample), key=_nulls_first_sort_key
        ):
            positions_by_key[position[0]].append(position)
        return [
            split
            for positions in positions_by_key.values()
            for split in positions[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
        ]


def with_rank(
    rows: DataFrame, rank_col: str, score_col: str, *id_cols: ColumnOrName
) -> DataFrame:
    """Add a global rank by descending ``score_col``. Ties share a rank and leave a gap.

    ``id_cols`` uniquely identify rows, so that even a large group of ties is sliced. ``rows`` is read several times.
    """
    ordering = SlicedOrdering(rows, [], [-F.col(score_col), *id_cols])
    numbered = ordering.annotate(
        rows, place=sum_so_far(F.lit(1)), score_above=last_before(score_col)
    )
    tie_start = F.when(
        ~F.col(score_col).eqNullSafe(F.col("score_above")), F.col("place")
    )
    ranked = ordering.annotate(numbered, earlier_start=last_before(tie_start))
    return ranked.select(
        *rows.columns, F.coalesce(tie_start, "earlier_start").alias(rank_col)
    )


def _cumulative_window(rows: WindowSpec, end: int) -> WindowSpec:
    return rows.rowsBetween(Window.unboundedPreceding, end)


def _null_safe_add(first: Column, second: Column) -> Column:
    return F.coalesce(first + second, first, second, F.lit(0))


def _to_struct(values: Sequence[Column]) -> Column:
    return F.struct(
        *(value.alias(f"part{index}") for index, value in enumerate(values))
    )


def _nulls_first_sort_key(position: tuple) -> list[tuple]:
    return [(value is not None, value) for value in position]
