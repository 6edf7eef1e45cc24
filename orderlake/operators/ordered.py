"""Running totals, row numbers, lags and exact quantiles over data that is too large to sort in one task.

A window with no partition key, or a skewed one, sorts its rows in a single task. These operators range-partition
the data, compute within each range, and exchange only one summary row per range. Unless the number of `ranges`
is given, adaptive query execution (AQE) chooses it, up to the session's number of shuffle partitions.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
)

from orderlake.operators.joins import join_nulls_equal
from orderlake.sources.scratch import materialize

_RANGE_COLUMN = "_range"


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    group_by: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Add `running_<col>`, the inclusive cumulative sum, and `total_<col>`, the group total, for each value column.

    Values must not be null, and `order_by` must be unique within a group. Only groups that span a range boundary
    need subtotals from other ranges, so the broadcast has at most two rows per range.
    """
    partitioned = _assign_ranges(df, [*group_by, *order_by], ranges)
    all_ranges = Window.partitionBy(*group_by)
    preceding_ranges = all_ranges.orderBy(_RANGE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy(*group_by, _RANGE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = subtotals.select(
        *group_by,
        _RANGE_COLUMN,
        struct(
            *(F.sum(name).over(preceding_ranges).alias(name) for name in value_cols)
        ).alias("_before"),
        struct(
            *(F.sum(name).over(all_ranges).alias(name) for name in value_cols)
        ).alias("_total"),
        count("*").over(all_ranges).alias("_ranges"),
    ).filter("_ranges > 1")

    current_range = Window.partitionBy(*group_by, _RANGE_COLUMN)
    running_window = current_range.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {}
    for name in value_cols:
        totals[f"running_{name}"] = F.sum(name).over(running_window) + coalesce(
            col("_before")[name], lit(0)
        )
        totals[f"total_{name}"] = coalesce(
            col("_total")[name], F.sum(name).over(current_range)
        )
    joined = join_nulls_equal(
        partitioned, broadcast(offsets), [*group_by, _RANGE_COLUMN], "left"
    )
    return joined.withColumns(totals).select(*df.columns, *totals)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the column `name`, which numbers each group's rows from 1 in the given order."""
    counted = running_totals(
        df.withColumn("_rows", lit(1)), order_by, ["_rows"], group_by
    )
    return counted.select(*df.columns, col("running__rows").alias(name))


def with_previous(
    df: DataFrame, column: str, name: str, ranges: int | None = None
) -> DataFrame:
    """Add `name`, the lag of `column` in ascending order (null for the minimum). Values must be unique and non-null."""
    partitioned = _assign_ranges(df, [column], ranges)
    ends = partitioned.groupBy(_RANGE_COLUMN).agg(F.max(column).alias("_end"))
    boundaries = ends.select(
        _RANGE_COLUMN,
        lag("_end").over(Window.orderBy(_RANGE_COLUMN)).alias("_previous_end"),
    )
    previous = coalesce(
        lag(column).over(Window.partitionBy(_RANGE_COLUMN).orderBy(column)),
        "_previous_end",
    )
    return partitioned.join(broadcast(boundaries), _RANGE_COLUMN).select(
        *df.columns, previous.alias(name)
    )


def lower_quantile(
    column: str, running_col: str, total_col: str, q: Fraction
) -> Column:
    """Aggregate a cumulative histogram to the smallest value whose cumulative fraction of rows is at least `q`."""
    return F.min(
        when(
            col(running_col) * q.denominator >= col(total_col) * q.numerator,
            col(column),
        )
    )


def exact_quantiles(
    df: DataFrame, group_by: Sequence[str], column: str, probs: Mapping[str, Fraction]
) -> DataFrame:
    """Return each group's non-null count as `value_count`, and one `lower_quantile` per named probability."""
    histogram = df.filter(col(column).isNotNull()).groupBy(*group_by, column).count()
    cumulative = running_totals(histogram, [column], ["count"], group_by)
    quantiles = [
        lower_quantile(column, "running_count", "total_count", q).alias(name)
        for name, q in probs.items()
    ]
    return cumulative.groupBy(*group_by).agg(
        F.sum("count").alias("value_count"), *quantiles
    )


def _assign_ranges(
    df: DataFrame, order_by: Sequence[Column | str], ranges: int | None
) -> DataFrame:
    """Add each row's range partition ID. Boundaries are sampled, so the result is materialized to keep IDs stable."""
    partitioned = (
        df.repartitionByRange(ranges, *order_by)
        if ranges
        else df.repartitionByRange(*order_by)
    )
    return materialize(partitioned.withColumn(_RANGE_COLUMN, spark_partition_id()))
