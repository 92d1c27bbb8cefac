"""Read and write message deliveries as JSON Lines files, the stream's archive format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.functions.columns import all_not_null
from tellerline.session import prepare
from tellerline.sources.tables import SCHEMAS

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_message_files(deliveries: DataFrame, path: str) -> None:
    """Write one JSON line per delivery to a new directory at ``path``."""
    deliveries.write.json(path, timestampFormat=_TIMESTAMP_FORMAT)


def read_message_files(spark: SparkSession, path: str) -> DataFrame:
    """Read message deliveries from the files at ``path``.

    A malformed line is preserved as the ``payload`` of a row with a null ``arrived_at`` and the line's hash as its id.
    Blank lines are ignored.
    """
    lines = prepare(spark).read.text(path).where(F.col("value").rlike(r"\S"))
    is_valid = all_not_null("record.message_id", "record.arrived_at", "record.payload")
    return lines.select(
        "value", F.from_json("value", SCHEMAS["stream_messages"]).alias("record")
    ).select(
        F.when(is_valid, F.col("record.message_id"))
        .otherwise(F.xxhash64("value"))
        .alias("message_id"),
        F.when(is_valid, F.col("record.arrived_at")).alias("arrived_at"),
        "record.partition_key",
        F.when(is_valid, F.col("record.payload"))
        .otherwise(F.col("value"))
        .alias("payload"),
    )
