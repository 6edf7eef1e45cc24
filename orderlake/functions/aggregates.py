"""Deterministic aggregates that do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when


def max_by_weight(value_col: str, weight_col: str) -> Column:
    """Return the non-null value with the highest non-null weight, breaking ties by the smallest value."""
    is_candidate = col(value_col).isNotNull() & col(weight_col).isNotNull()
    return F.min(when(is_candidate, struct(-col(weight_col), value_col)))[value_col]


def total(value_col: Column | str) -> Column:
    """Sum an integer column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value_col), lit(0))
