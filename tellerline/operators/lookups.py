"""Many-to-one joins against lookup tables with one row per key.

Nothing here forces a broadcast. Spark broadcasts a table if its measured size allows, and otherwise
shuffles and splits skewed partitions across several tasks.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline.functions.columns import ColumnOrName, as_column


def join_lookup(
    rows: DataFrame,
    key: str,
    lookup: DataFrame,
    lookup_key: str = "id",
    /,
    **columns: ColumnOrName,
) -> DataFrame:
    """Left join ``lookup`` on ``key`` = ``lookup_key`` and add ``columns``, which are null for unmatched rows."""
    values = (as_column(value).alias(name) for name, value in columns.items())
    projected = lookup.select(F.col(lookup_key).alias("found_key"), *values)
    return rows.join(projected, F.col(key) == F.col("found_key"), "left").drop(
        "found_key"
    )


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join back to rows that may be skewed on its key.

    Spark splits a skewed join only if both sides come straight from a shuffle. An aggregate is already
    partitioned by its key and would not be shuffled again, so the rebalance hint forces a shuffle.
    """
    return aggregated.hint("rebalance")


def semi_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose ``keys`` occur in ``lookup``. Either side may be skewed."""
    return rows.join(
        prepare_for_skew_join(lookup.select(*keys).distinct()), list(keys), "left_semi"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
