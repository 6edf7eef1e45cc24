"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, row_number


def latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `precedence` values per key. Null keys are equal, and null values rank lowest.

    Ties are broken by the remaining columns, descending and from left to right, so the result does not depend on
    row order or task retries. Spark plans the rank filter as a window group limit on both sides of the shuffle,
    so each input task shuffles one row per key regardless of the number of duplicates.
    """
    tie_breakers = [name for name in df.columns if name not in (*keys, *precedence)]
    latest_first = Window.partitionBy(*keys).orderBy(
        *map(desc_nulls_last, (*precedence, *tie_breakers))
    )
    return (
        df.withColumn("_rank", row_number().over(latest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )
