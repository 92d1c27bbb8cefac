"""Spark session settings that the jobs depend on."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Required for correct results: dates are computed in UTC, and duplicate JSON keys are allowed.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_TUNING = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # The JVM does not JIT-compile methods above this size, which the decoder's generated code would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Unlike the default encoding, this one lets timestamp predicates skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_CLUSTER_TUNING = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs; ``settings`` holds additional Spark properties."""
    builder = SparkSession.builder.appName("tellerline").config(
        map={
            "spark.ui.enabled": "false",
            # Spark regenerates the plan description after every AQE update, even with the UI disabled.
            "spark.sql.ui.explainMode": "simple",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # One micro-batch of the consumer generates more classes than the default cache holds.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    return prepare((builder.master(master) if master else builder).getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session, plus tuning defaults for any unset properties."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in _get_tuning_defaults(spark).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override Spark properties within a ``with`` block and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run ``actions`` concurrently and return their results. Wait for all of them before raising the first error."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
    return [future.result() for future in futures]


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def _get_tuning_defaults(spark: SparkSession) -> dict[str, str]:
    cores = spark.sparkContext.defaultParallelism
    if is_single_machine(spark):
        return _TUNING | {_SHUFFLE_PARTITIONS: str(cores)}
    return (
        _TUNING
        | _CLUSTER_TUNING
        | {_SHUFFLE_PARTITIONS: str(max(get_shuffle_partitions(spark), 4 * cores))}
    )
