"""Exact top-k search by integer inner product, using a bit-sliced index.

The index stores rows in blocks. For each dimension and each bit of the quantised values, a block has a *slice*: a
bitmap with one bit per row. Query scores are computed from those slices with AND, OR and XOR, 64 rows per machine
word, and are themselves bit-sliced. The top rows are then selected by scanning from the most significant slice
downward, as in Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic" (SIGMOD 2001).

Queries are also partitioned into blocks, and a shuffle join pairs every query block with every index block. Neither
side is broadcast, and a task emits at most k rows per query and block.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerline.llm.arrays import (
    packed,
    to_padded_matrix,
    iter_chunk_slices,
    deserialize_batch,
    pad_or_truncate,
)
from tellerline.llm.tasks import map_groups, configure_session
from tellerline.llm.vectors import is_finite
from tellerline.session import get_shuffle_partitions
from tellerline.settings import SizeSetting

# Approximate number of vector components per index block or query block.
BLOCK_COMPONENTS = SizeSetting("spark.tellerline.llm.blockComponents", 1 << 18)

_MAX_QUANTISED_VALUE = 1 << 61
_DIMENSIONS_PER_TABLE = 8
# Queries are scored in chunks, sized so that each slice of their sums has about this many words.
_WORDS_PER_STEP = 1 << 11


def build_bit_sliced_index(vectors: DataFrame, scale: float = 256) -> DataFrame:
    """Index ``vec_id`` and ``embedding`` without a shuffle. The result has one row per block and can be saved as a table.

    Each component x is quantised to floor(``scale`` * x) and clipped to [-2**61, 2**61]. Rows are dropped if their id
    or vector is null, or the vector contains a null or non-finite component. Other columns are ignored.
    """
    components = BLOCK_COMPONENTS.value(configure_session(vectors.sparkSession))
    schema = "scale DOUBLE, ids BINARY, lowest BINARY, depth BIGINT, slices BINARY"
    return _filter_valid_vectors(vectors).mapInArrow(
        partial(_index_blocks, float(scale), components), schema
    )


def find_top_inner_products(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` indexed rows for each query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries have the same columns as the indexed vectors and are quantised and filtered the same way. A query never
    matches its own ``vec_id``. Ties go to the smaller ``vec_id``, and if there are fewer than ``k`` candidates, all are
    returned. The shorter of two vectors is zero-padded, and scores are clipped to the int64 range. Duplicate index rows
    are ranked separately; queries are deduplicated by id, keeping the smallest vector.
    """
    spark = configure_session(index.sparkSession)
    queries = _filter_valid_vectors(queries)
    components = queries.agg(F.sum(F.size("embedding") + 1)).first()[0] or 1
    num_query_blocks = math.ceil(components / BLOCK_COMPONENTS.value(spark))
    num_partitions = get_shuffle_partitions(spark)
    num_salts = math.ceil(4 * num_partitions / num_query_blocks)

    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    queries = queries.withColumn(
        "asked", F.pmod(F.xxhash64("vec_id"), F.lit(num_query_blocks)).cast("int")
    )
    queries = map_groups(_pack_queries, queries, ["asked"], "asked INT, queries BINARY")
    queries = queries.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    index = index.withColumn(
        "lane", F.pmod(F.xxhash64("ids"), F.lit(num_salts)).cast("int")
    )
    index = index.withColumn(
        "asked", F.explode(F.sequence(F.lit(0), F.lit(num_query_blocks - 1)))
    )
    keys = ["asked", "lane"]
    pairs = index.repartition(num_partitions, *keys).join(
        queries.repartition(num_partitions, *keys).hint("merge"), keys
    )

    candidates = pairs.mapInArrow(
        partial(_search_blocks, k), "query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.where(
        F.col("vec_id").isNotNull() & is_finite(F.col("embedding"))
    )
    return valid_vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")


def _quantise(vectors: pa.Array, scale: float) -> np.ndarray:
    with np.errstate(over="ignore"):
        quantised = np.floor(scale * to_padded_matrix(vectors, np.float64))
    return quantised.clip(-_MAX_QUANTISED_VALUE, _MAX_QUANTISED_VALUE).astype(np.int64)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis, which has one boolean per row, into 64-bit words."""
    packed_bits = np.packbits(bits, axis=-1, bitorder="little")
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -packed_bits.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed_bits, padding)).view("<u8")


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def _index_blocks(
    scale: float, components: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(
            pc.list_value_length(batch["embedding"]).to_numpy(), components
        ):
            block = batch[chunk].sort_by("vec_id")
            values = _quantise(block["embedding"], scale)
            minima = values.min(axis=0)
            deltas = np.ascontiguousarray((values - minima).T)
            depth = max(int(deltas.max(initial=0)).bit_length(), 1)
            slices = np.stack(
                [_pack_bits(deltas >> bit & 1 == 1) for bit in range(depth)]
            )
            ids = block["vec_id"].to_numpy().tobytes()
            row = {
                "scale": scale,
                "ids": ids,
                "lowest": minima.tobytes(),
                "depth": depth,
                "slices": slices.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row])


def _pack_queries(queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch({"asked": queries["asked"][:1], "queries": [packed(queries)]})


def _search_blocks(
    k: int, meetings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pair in (row for batch in meetings for row in batch.to_pylist()):
        block = _Block(pair["ids"], pair["lowest"], pair["depth"], pair["slices"])
        queries = deserialize_batch(pair["queries"])
        ids, weights = queries["vec_id"].to_numpy(), _quantise(
            queries["embedding"], pair["scale"]
        )
        chunk_size = max(_WORDS_PER_STEP // block.words, 1)
        chunks = (
            slice(start, start + chunk_size) for start in range(0, len(ids), chunk_size)
        )
        yield pa.concat_batches(
            [block.best(ids[chunk], weights[chunk], k) for chunk in chunks]
        )


def _add_bit_sliced(total: np.ndarray, addend: np.ndarray) -> None:
    """Add a bit-sliced number to a wider one in place. The first axis starts at the least significant slice."""
    carry = np.zeros_like(total[0])
    for total_slice, addend_slice in zip(total, addend):
        carry_out = total_slice & addend_slice
        total_slice ^= addend_slice
        carry_out |= total_slice & carry
        total_slice ^= carry
        carry = carry_out
    for total_slice in total[len(addend) :]:
        total_slice ^= carry
        carry &= ~total_slice


class _Block:
    """An index block with rows sorted by id. Slices store each value as a delta from its dimension's minimum."""

    def __init__(self, ids: bytes, lowest: bytes, depth: int, slices: bytes) -> None:
        self.ids = np.frombuffer(ids, np.int64)
        self.lowest = np.frombuffer(lowest, np.int64)
        self.words = math.ceil(len(self.ids) / 64)
        self.sum_depth = depth + (len(self.lowest) - 1).bit_length()
        by_dimension = np.frombuffer(slices, "<u8").reshape(
            depth, len(self.lowest), self.words
        )
        starts = range(0, len(self.lowest), _DIMENSIONS_PER_TABLE)
        self.tables = [
            self._subset_sums(by_dimension[:, start : start + _DIMENSIONS_PER_TABLE])
            for start in starts
        ]

    def best(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> pa.RecordBatch:
        weights = pad_or_truncate(weights, len(self.lowest))
        sign_bit = int(np.abs(weights).max(initial=0)).bit_length()
        sums = self._weighted_sums(weights, sign_bit)
        query_idx, row_idx = self._top_rows(
            sums, _pack_bits(self.ids != query_ids[:, None]), k
        )

        minima_depth = int(np.abs(self.lowest).max(initial=0)).bit_length()
        dtype = np.int64 if len(sums) + minima_depth < 62 else object
        bits = (
            sums[:, query_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64)
            & np.uint64(1)
        ).astype(dtype)
        base = weights.astype(dtype) @ self.lowest.astype(dtype) - (
            ((1 << self.sum_depth) - 1) << sign_bit
        )
        scores = (
            np.array([1 << bit for bit in range(len(sums))], dtype) @ bits
            + base[query_idx]
        )
        scores = scores.clip(-(1 << 63), (1 << 63) - 1).astype(np.int64)
        return pa.record_batch(
            {
                "query_id": query_ids[query_idx],
                "vec_id": self.ids[row_idx],
                "score": scores,
            }
        )

    def _subset_sums(self, slices: np.ndarray) -> np.ndarray:
        """Build a lookup table of all subset sums for a small group of dimensions, shared by all queries."""
        depth, num_dimensions, _ = slices.shape
        table = np.zeros(
            (
                depth + (num_dimensions - 1).bit_length(),
                1 << num_dimensions,
                self.words,
            ),
            np.uint64,
        )
        for dimension in range(num_dimensions):
            sums_with_dimension = table[:, 1 << dimension : 2 << dimension]
            sums_with_dimension[:] = table[:, : 1 << dimension]
            _add_bit_sliced(sums_with_dimension, slices[:, dimension, None])
        return table

    def _weighted_sums(self, weights: np.ndarray, sign_bit: int) -> np.ndarray:
        """Return each query's bit-sliced scores, offset by a per-query constant that keeps them non-negative."""
        weight_bits = weights >> np.arange(sign_bit + 1)[:, None, None] & 1
        subset_masks = np.packbits(weight_bits, axis=-1, bitorder="little")
        sums_by_bit = np.zeros(
            (self.sum_depth, sign_bit + 1, len(weights), self.words), np.uint64
        )
        for table_idx, table in enumerate(self.tables):
            _add_bit_sliced(
                sums_by_bit, table.take(subset_masks[..., table_idx], axis=1)
            )
        # The sign bit has a negative weight. Adding the complement is equivalent to subtracting, up to a constant.
        sums_by_bit[:, sign_bit] = ~sums_by_bit[:, sign_bit]
        sums = np.zeros(
            (self.sum_depth + sign_bit + 1, len(weights), self.words), np.uint64
        )
        for bit in range(sign_bit + 1):
            _add_bit_sliced(sums[bit : bit + self.sum_depth + 1], sums_by_bit[:, bit])
        return sums

    @staticmethod
    def _top_rows(
        sums: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of each query's top ``k`` rows, breaking ties by row order."""
        selected = np.zeros_like(candidates)
        tied = candidates
        for bitmap in sums[::-1]:
            tentative = selected | tied & bitmap
            within_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) <= k
            selected = np.where(within_k, tentative, selected)
            tied = tied & np.where(within_k, ~bitmap, bitmap)
        remaining_slots = k - np.bitwise_count(selected).sum(axis=1, dtype=np.int64)
        query_idx, row_idx = _unpack_bits(tied).nonzero()
        in_top_k = (
            np.arange(len(query_idx)) - query_idx.searchsorted(query_idx)
            < remaining_slots[query_idx]
        )
        return tuple(
            map(
                np.concatenate,
                zip(
                    _unpack_bits(selected).nonzero(),
                    (query_idx[in_top_k], row_idx[in_top_k]),
                ),
            )
        )
