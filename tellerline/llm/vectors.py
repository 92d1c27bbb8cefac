"""Column functions for embedding vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Return whether the vector and all its components are non-null and finite. Spark orders NaN above infinity."""
    all_finite = F.forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return F.coalesce(all_finite, F.lit(False))
