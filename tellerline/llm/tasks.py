"""Helpers that operators use to pass rows to Python tasks and materialise the results."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerline.llm.arrays import byte_lengths, iter_groups, iter_chunk_slices
from tellerline.session import configured, prepare, get_shuffle_partitions
from tellerline.sources.scratch import ScratchFolder
from tellerline.sources.shipping import ship_package

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_WIDE_ROW_WRITE_CONF = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Readers load a whole row group into memory, so with wide rows the writer must check its size after every row.
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure the session for Python tasks, keeping Arrow batches small regardless of row width."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(4 << 20))
    return prepare(spark)


def materialise_wide_rows(scratch: ScratchFolder, df: DataFrame) -> DataFrame:
    """Materialise ``df`` via ``scratch.keep``, tuned for megabyte-sized rows or large upstream shuffles."""
    with configured(df.sparkSession, _WIDE_ROW_WRITE_CONF):
        return scratch.keep(df)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text_col: Column,
    result_type: str,
    max_bytes: int,
    max_rows: int = 1 << 16,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of whole texts, each limited by ``max_bytes`` and ``max_rows``.

    Invalid UTF-8 bytes are replaced with U+FFFD before ``func`` is called.
    """

    def apply_in_chunks(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch[chunk])
                for chunk in iter_chunk_slices(byte_lengths(batch), max_bytes, max_rows)
            ]
        )

    # Mark the UDF nondeterministic so the optimiser does not duplicate it into every filter on its result.
    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()(
        F.make_valid_utf8(text_col.cast("string"))
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, replacing any existing column of the same name."""
    temp_name = "_" * max(map(len, df.columns)) + "fields"
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {name: F.col(temp_name)[name] for name in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def map_groups(
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    df: DataFrame,
    keys: Sequence[str],
    schema: str | StructType,
    min_tasks: int = 1,
) -> DataFrame:
    """Group ``df`` by the integer columns ``keys`` and apply ``func`` to each group.

    The caller must bound the group size. Unlike ``applyInArrow``, small groups share Arrow batches, and small
    partitions are not coalesced, since their size in bytes is a poor estimate of their compute cost.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group in iter_groups(batches, keys):
            yield from func(group)

    num_partitions = max(min_tasks, get_shuffle_partitions(df.sparkSession))
    return (
        df.repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def bounded_sample(df: DataFrame, key_col: Column, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``key_col``, pre-filtering to about twice that many before sorting."""
    sample_score = hash_to_unit_interval(key_col)
    return (
        df.where(sample_score * df.count() <= 2 * limit + 100)
        .orderBy(sample_score)
        .limit(limit)
    )


def hash_to_unit_interval(key_col: Column) -> Column:
    """Hash ``key_col`` to a deterministic pseudo-random value in [0, 1)."""
    return F.pmod(F.xxhash64(key_col), F.lit(1 << 53)) / float(1 << 53)
