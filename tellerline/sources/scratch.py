"""Materialise intermediate results in the cluster's shared checkpoint directory, so they survive executor loss.

They are written as Parquet rather than with ``checkpoint()``: downstream steps benefit from column
pruning, and the optimiser gets accurate size statistics instead of compounding estimates across iterations.
"""

import tempfile
from collections.abc import Mapping
from itertools import count
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tellerline.session import is_single_machine
from tellerline.sources.files import HadoopFolder

_MINIMAL_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# Parquet options for payloads and other wide rows; files are about half the size of those with Spark's default codec.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class ScratchFolder(HadoopFolder):
    """A temporary directory that is deleted when its ``with`` block exits, or otherwise on application exit."""

    def __init__(
        self, spark: SparkSession, prefix: str, options: Mapping[str, str] | None = None
    ) -> None:
        super().__init__(spark, f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._entry(""))
        self._numbers = count()
        self._options = {**_MINIMAL_WRITE_OPTIONS, **(options or {})}

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and return a DataFrame backed by those files."""
        path = f"{self.path}/{next(self._numbers)}"
        rows.write.options(**self._options).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._files.delete(self._entry(""), True)
        self._files.cancelDeleteOnExit(self._entry(""))


def kept(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` once for reuse throughout the application's lifetime."""
    return ScratchFolder(rows.sparkSession, "kept").keep(rows)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a single machine may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tellerline-"))
    return sc.getCheckpointDir()
