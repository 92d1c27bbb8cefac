"""Split a corpus into compressed blocks of rows and count key frequencies across blocks.

Operators on shingles or byte windows produce about one key per word of the corpus. One Spark row per key would take
many times the size of the text. Instead, each block pre-aggregates its keys and sends each distinct key once, in
about four bytes, to the bucket that counts it. The totals are then shuffled back to the block. This limits skew: even
a hot key that occurs in a third of all documents adds only one entry per block to its bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerline.llm.arrays import (
    byte_lengths,
    packed,
    iter_chunk_slices,
    find_runs,
    deserialize_batch,
)
from tellerline.llm.tasks import materialise_wide_rows, map_groups, configure_session
from tellerline.operators.lookups import union_by_name
from tellerline.settings import SizeSetting
from tellerline.sources.scratch import ScratchFolder

# Maximum text size per block. A larger document gets a block of its own.
BLOCK_BYTES = SizeSetting("spark.tellerline.llm.blockBytes", 5 << 20)

_BLOCKS_PER_BUCKET = 2
_BLOCKS_PER_TASK = 16


@dataclass(frozen=True)
class Block:
    """A block's rows and its side inputs (``notes``), grouped by topic and sorted by bucket."""

    number: int
    rows: pa.RecordBatch
    notes: dict[str, list[bytes]]

    def corpus_counts(self, topic: str, keys: np.ndarray) -> np.ndarray:
        """Return each key's corpus-wide count. ``keys`` must be those this block produced for ``Blocks.count``."""
        counts = b"".join(map(zstandard.decompress, self.notes.get(topic, [])))
        return np.frombuffer(counts, np.uint32)[np.unique(keys, return_inverse=True)[1]]


class Blocks:
    """Blocks of ``documents`` with a ``text`` column, materialised once in ``scratch`` for reuse across passes."""

    def __init__(self, documents: DataFrame, scratch: ScratchFolder) -> None:
        block_bytes = BLOCK_BYTES.value(configure_session(documents.sparkSession))
        blocks = documents.mapInArrow(
            partial(_split_into_blocks, block_bytes),
            "content BINARY, text_bytes BIGINT",
        )
        self._scratch = scratch
        self._stored = materialise_wide_rows(
            scratch, blocks.withColumn("block", F.monotonically_increasing_id())
        )
        full_blocks = (
            self._stored.agg(F.sum("text_bytes")).first()[0] or 0
        ) // block_bytes
        self.buckets = max(
            full_blocks // _BLOCKS_PER_BUCKET,
            documents.sparkSession.sparkContext.defaultParallelism,
        )
        self.tasks = full_blocks // _BLOCKS_PER_TASK

    def map(
        self,
        function: Callable[[Block], Iterable[pa.RecordBatch]],
        schema: str | StructType,
        **side_inputs: DataFrame
    ) -> DataFrame:
        """Apply ``function`` to each block. Side inputs have ``block``, ``bucket`` and binary ``content`` columns."""
        blocks = self._stored.selectExpr(
            "block", "content", "'' AS topic", "-1 AS bucket"
        )
        if not side_inputs:
            return blocks.mapInArrow(partial(_map_blocks, function), schema)
        tagged = [
            df.select("block", "bucket", "content", F.lit(topic).alias("topic"))
            for topic, df in side_inputs.items()
        ]
        return map_groups(
            partial(_apply_to_block, function),
            union_by_name([blocks, *tagged]),
            ["block"],
            schema,
            self.tasks,
        )

    def count(
        self, keys_of: Callable[[Block], np.ndarray], **side_inputs: DataFrame
    ) -> DataFrame:
        """Count hashed 64-bit keys, returning side input rows for ``Block.corpus_counts`` with their ``highest`` count.

        Keys are identified by their bucket and 32 more bits. About one in two thousand collides with another and gets
        the sum of both counts, consistently in all blocks. Counts are never too low, so 1 guarantees a key is unique.
        """
        partial_counts = self.map(
            partial(_count_block_keys, keys_of, self.buckets),
            "block BIGINT, bucket INT, keys BINARY, counts BINARY",
            **side_inputs
        )
        schema = "block BIGINT, bucket INT, content BINARY, highest BIGINT"
        return materialise_wide_rows(
            self._scratch,
            map_groups(
                _merge_key_counts, partial_counts, ["bucket"], schema, self.tasks
            ),
        )


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition hashed 64-bit keys into buckets, preserving key order."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(
        np.int32
    )


def _split_into_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = byte_lengths(batch["text"])
        for chunk in iter_chunk_slices(sizes, block_bytes):
            yield pa.record_batch(
                {
                    "content": [packed(batch[chunk])],
                    "text_bytes": [int(sizes[chunk].sum())],
                }
            )


def _map_blocks(
    function: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(len(batch)):
            yield from _apply_to_block(function, batch.slice(row_idx, 1))


def _apply_to_block(
    function: Callable, received: pa.RecordBatch
) -> Iterable[pa.RecordBatch]:
    block_row, *side_rows = sorted(received.to_pylist(), key=lambda row: row["bucket"])
    side_inputs: dict[str, list[bytes]] = {}
    for side_row in side_rows:
        side_inputs.setdefault(side_row["topic"], []).append(side_row["content"])
    return function(
        Block(block_row["block"], deserialize_batch(block_row["content"]), side_inputs)
    )


def _count_block_keys(
    keys_of: Callable[[Block], np.ndarray], buckets: int, block: Block
) -> Iterator[pa.RecordBatch]:
    keys = np.sort(keys_of(block))
    run_starts, counts = find_runs(keys)
    keys, counts = keys[run_starts], counts.astype(np.uint32)
    bucket_ids = assign_buckets(keys, buckets)
    bucket_starts, _ = find_runs(bucket_ids)
    if len(keys):
        yield pa.record_batch(
            {
                "block": np.full(len(bucket_starts), block.number),
                "bucket": bucket_ids[bucket_starts],
                "keys": [
                    part.tobytes()
                    for part in np.split(keys.astype(np.uint32), bucket_starts[1:])
                ],
                "counts": [
                    zstandard.compress(part, 1)
                    for part in np.split(counts, bucket_starts[1:])
                ],
            }
        )


def _merge_key_counts(tallies: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    keys_by_block = [
        np.frombuffer(part, np.uint32) for part in tallies["keys"].to_pylist()
    ]
    keys = np.concatenate(keys_by_block)
    counts = np.frombuffer(
        b"".join(map(zstandard.decompress, tallies["counts"].to_pylist())), np.uint32
    )
    order = keys.argsort()
    run_starts, run_lengths = find_runs(keys[order])
    sums = np.add.reduceat(counts[order], run_starts, dtype=np.int64)
    totals = np.empty(len(keys), np.uint32)
    totals[order] = np.minimum(sums, np.iinfo(np.uint32).max).repeat(run_lengths)
    totals_by_block = np.split(
        totals, np.cumsum([len(part) for part in keys_by_block])[:-1]
    )
    yield pa.record_batch(
        {
            "block": tallies["block"],
            "bucket": tallies["bucket"],
            "content": [
                zstandard.compress(block_totals, 1) for block_totals in totals_by_block
            ],
            "highest": [int(block_totals.max()) for block_totals in totals_by_block],
        }
    )
