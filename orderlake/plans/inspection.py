"""Read-only inspection of stored layers: column profiles, previews, partition summaries and date range filters."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from orderlake.config import resolve_layer_path
from orderlake.functions.reshape import stack_named_rows
from orderlake.schema import DAY_PARTITION_COLUMNS
from orderlake.sources.datasets import read_dataset


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's position, type and null count, plus the total row and column counts, in a single pass."""
    non_null_counts = array(*(count(_quoted_column(name)) for name in df.columns))
    counts_df = df.agg(count("*").alias("rows"), non_null_counts.alias("filled"))
    column_stats = {
        field.name: {
            "column_position": lit(index + 1),
            "data_type": lit(field.dataType.simpleString()),
            "row_count": col("rows"),
            "column_count": lit(len(df.columns)),
            "null_count": col("rows") - col("filled")[index],
        }
        for index, field in enumerate(df.schema)
    }
    return counts_df.select(stack_named_rows("column_name", column_stats))


def inspect_layer(
    spark: SparkSession, paths: Mapping[str, str], layer: str, path: str | None = None
) -> DataFrame:
    """Run `profile_columns` on a configured layer, or the dataset at an explicit `path`, and label the result with `layer`."""
    return profile_columns(
        read_dataset(spark, resolve_layer_path(paths, layer, path))
    ).select(lit(layer).alias("layer"), "*")


def preview(
    spark: SparkSession,
    paths: Mapping[str, str],
    layer: str = "silver",
    path: str | None = None,
    num_rows: int = 50,
) -> DataFrame:
    """Return up to `num_rows` rows, with all columns, from a configured layer or the dataset at an explicit `path`."""
    return read_dataset(spark, resolve_layer_path(paths, layer, path)).limit(num_rows)


def filter_day_partitions(
    scan_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Filter a day-partitioned table to the range from `first_day` to `last_day`, inclusive.

    The predicate references only partition columns, so partitions outside the range are pruned.
    """
    year, month, day = (col(name).cast("bigint") for name in DAY_PARTITION_COLUMNS)
    start_key, end_key = (
        bound.year * 10_000 + bound.month * 100 + bound.day
        for bound in (first_day, last_day)
    )
    return scan_df.filter(
        (year * 10_000 + month * 100 + day).between(start_key, end_key)
    )


def partition_summary(scan_df: DataFrame) -> DataFrame:
    """Return the row count, distinct order count, latest execution timestamp and file count per day partition."""
    file_stats_df = scan_df.groupBy(
        *DAY_PARTITION_COLUMNS, col("_metadata.file_name")
    ).agg(count("*").alias("rows"), F.max("execution_datetime").alias("stored"))
    orders_df = scan_df.select(*DAY_PARTITION_COLUMNS, "order_id").distinct()
    return (
        file_stats_df.unionByName(orders_df, allowMissingColumns=True)
        .groupBy(*DAY_PARTITION_COLUMNS)
        .agg(
            F.sum("rows").alias("row_count"),
            count("order_id").alias("order_count"),
            F.max("stored").alias("last_stored"),
            count("file_name").alias("file_count"),
        )
    )


def _quoted_column(name: str) -> Column:
    """Return an escaped column reference, since names from source file headers may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
