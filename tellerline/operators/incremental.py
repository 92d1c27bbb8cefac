"""Framework for incremental jobs that consume the message stream in micro-batches with exactly-once processing."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tellerline.functions.columns import any_of
from tellerline.functions.times import instant
from tellerline.operators.ordered import SlicedOrdering, sum_so_far
from tellerline.sources.scratch import COMPRESSION_OPTIONS, ScratchFolder
from tellerline.sources.table_store import (
    TableChange,
    Span,
    TableStore,
    Transaction,
    covering_span,
)

_MAX_PUSHED_RANGES = 64


@dataclass(frozen=True)
class Batch:
    """Deduplicated messages, materialized in a scratch folder that later steps may also use.

    ``arrivals`` holds the earliest and latest arrival times in epoch microseconds.
    """

    messages: DataFrame
    size: int
    arrivals: Span
    scratch: ScratchFolder

    @classmethod
    def of(cls, messages: DataFrame, scratch: ScratchFolder) -> Self:
        messages = scratch.keep(messages)
        size, min_arrival, max_arrival = messages.agg(
            F.count("*"), *_arrival_bounds()
        ).first()
        return cls(messages, size, (min_arrival or 0, max_arrival or 0), scratch)

    def halves(self) -> Iterator[Self]:
        """Split the batch in two by arrival order, yielding the earlier half first."""
        ordering = SlicedOrdering(self.messages, [], ["arrived_at", "message_id"])
        numbered = self.scratch.keep(
            ordering.annotate(self.messages, place=sum_so_far(F.lit(1)))
        )
        in_first_half = F.col("place") <= self.size // 2
        for condition in (in_first_half, ~in_first_half):
            yield self.of(
                numbered.where(condition).select(*self.messages.columns), self.scratch
            )


class MessageJob(ABC):
    """Base class for jobs that keep their results, state and processed message ids in one table store.

    The ids are used to deduplicate redelivered messages and batches replayed after a crash, however late they
    arrive. A first delivery is always processed, even if late. Only deliveries no newer than the latest processed
    message are checked for duplicates, and only against the files that cover their arrival times and ids.
    """

    # The table to which ``apply`` appends the message_id of every message it processes.
    handled_table = "handled"

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        self.spark = spark
        self.store = TableStore(spark, output)
        self.output = self.store.root

    @abstractmethod
    def select(self, deliveries: DataFrame) -> DataFrame:
        """Return the deduplicated messages this job processes, with at least ``message_id`` and ``arrived_at``."""

    @abstractmethod
    def apply(self, batch: Batch, transaction: Transaction) -> None:
        """Write the changes produced by ``batch`` to the job's tables."""

    def handle(self, deliveries: DataFrame) -> None:
        """Apply the new messages in ``deliveries`` atomically."""
        with ScratchFolder(self.spark, "batch", COMPRESSION_OPTIONS) as scratch:
            batch = Batch.of(self.select(self._unhandled(deliveries, scratch)), scratch)
            if batch.size or not self.store.holds(self.handled_table):
                with self.store.transaction(batch.arrivals) as transaction:
                    self.apply(batch, transaction)

    def writer(self, deliveries: DataFrame) -> DataStreamWriter:
        return deliveries.writeStream.foreachBatch(lambda batch, _: self.handle(batch))

    def read(self) -> DataFrame:
        """Return the job's result as of the latest committed batch."""
        return self.store.read(self.handled_table)

    def receipts(self, batch: Batch) -> TableChange:
        """Return a change recording the batch's ids as processed, for jobs whose results omit some message ids."""
        return TableChange(self.handled_table, batch.messages.select("message_id"))

    def _unhandled(self, deliveries: DataFrame, scratch: ScratchFolder) -> DataFrame:
        """Filter out already processed messages. Rows outside the id ranges of late deliveries are not shuffled."""
        parts = self.store.parts(self.handled_table)
        if not parts:
            return deliveries
        late = deliveries.where(
            F.col("arrived_at") <= instant(covering_span(parts)[1])
        ).select("message_id", "arrived_at")
        late = scratch.keep(late.distinct())
        bounds = F.struct(*_arrival_bounds()), F.struct(
            F.min("message_id"), F.max("message_id")
        )
        hourly_bounds = (
            late.groupBy(F.date_trunc("hour", "arrived_at")).agg(*bounds).collect()
        )
        candidate_parts = self.store.parts(
            self.handled_table,
            overlapping=[arrivals for _, arrivals, _ in hourly_bounds],
        )
        if not candidate_parts:
            return deliveries
        in_late_id_range = _id_range_filter(
            [id_range for *_, id_range in hourly_bounds]
        )
        processed_ids = self.store.read_parts(
            self.handled_table, candidate_parts
        ).select("message_id")
        processed_ids = processed_ids.where(in_late_id_range).join(
            late, "message_id", "left_semi"
        )
        new_in_range = scratch.keep(
            deliveries.where(in_late_id_range).join(
                processed_ids, "message_id", "left_anti"
            )
        )
        out_of_range = deliveries.where(~in_late_id_range.eqNullSafe(True))
        return (
            out_of_range
            if new_in_range.isEmpty()
            else out_of_range.unionByName(new_in_range)
        )


def _arrival_bounds() -> tuple[Column, Column]:
    return F.unix_micros(F.min("arrived_at")), F.unix_micros(F.max("arrived_at"))


def _id_range_filter(spans: list[Span]) -> Column:
    """Build a ``message_id`` predicate for Parquet pushdown, merging adjacent spans to limit its size."""
    spans, step = sorted(spans), math.ceil(len(spans) / _MAX_PUSHED_RANGES)
    groups = (spans[start : start + step] for start in range(0, len(spans), step))
    return any_of(
        F.col("message_id").between(group[0][0], max(high for _, high in group))
        for group in groups
    )
