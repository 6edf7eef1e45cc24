"""Monitoring streams for live daily revenue and sliding-window data quality metrics."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnull, year
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from orderlake.functions.dates import day_parts, parse_date
from orderlake.functions.numbers import finite_or_null, parse_amount, sum_revenue
from orderlake.operators.upsert import (
    INCOMING_COLUMN,
    TableUpserter,
    MergeRule,
    PreparedUpsert,
)
from orderlake.quality.checks import has_non_positive_sales, ships_before_order
from orderlake.schema import ARRIVAL_ORDER, ID_FIELDS, LINE_KEY
from orderlake.sources.scratch import stored
from orderlake.sources.table import PartitionLayout, Partition, PartitionedTable
from orderlake.streaming.runner import StreamSettings, start_stream

BY_WINDOW_YEAR: PartitionLayout = {"window_year": IntegerType()}

# Spark aligns windows to the Unix epoch, 1970-01-01, which is a Thursday.
_OFFSET_TO_MONDAY = "4 days"


def start_daily_sales(
    records_df: DataFrame,
    line_table: PartitionedTable,
    totals_table: PartitionedTable,
    progress: StreamSettings,
) -> StreamingQuery:
    """Maintain line counts and revenue per order date as corrections replace earlier versions of a line.

    `line_table` stores each line's latest date and amount and is best partitioned `BY_DAY`; `totals_table` has one row
    per day and is best partitioned `BY_MONTH`. The line partitions affected by a micro-batch are merged once and
    re-aggregated, so no retractions are needed. The totals are written before the lines, so that a replayed batch can
    still find the previous dates of lines whose date changed.
    """
    order_date = col("order_date")
    line_versions_df = (
        records_df.select(
            LINE_KEY,
            *ARRIVAL_ORDER,
            parse_date(order_date).alias("order_date"),
            "sales",
        )
        .withColumn("sales", parse_amount(col("sales")))
        .withColumns({"sales": finite_or_null("sales"), **day_parts()})
    )
    aggs = (
        count("*").alias("line_count"),
        count("sales").alias("priced_lines"),
        sum_revenue().alias("revenue"),
    )
    upserter = TableUpserter(
        line_table, MergeRule((LINE_KEY,), ARRIVAL_ORDER, stored_keys_unique=True)
    )

    def write_totals(df: DataFrame, partitions: Collection[Partition] | None) -> None:
        totals_table.recover()
        if partitions is None:
            totals_table.replace(df)
        elif months := {
            partition[: len(totals_table.layout)] for partition in partitions
        }:
            old_df = (
                totals_table.read(df.schema)
                .filter(totals_table.within(months))
                .withColumns(day_parts())
            )
            totals_table.rewrite(
                old_df.filter(~line_table.within(partitions))
                .select(*df.columns)
                .union(df),
                months,
            )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with stored(totals_table.spark, batch_df) as updates_df:
            prepared = upserter.prepare(updates_df)
            with stored(totals_table.spark, prepared.rows) as merged_df:
                write_totals(
                    merged_df.groupBy(*totals_table.layout, order_date).agg(*aggs),
                    prepared.partitions,
                )
                upserter.write(PreparedUpsert(merged_df, prepared.partitions))

    return start_stream(line_versions_df, upsert_batch, progress)


def start_quality_windows(
    silver_lines: DataFrame,
    metrics_table: PartitionedTable,
    progress: StreamSettings,
    weeks: int = 4,
) -> StreamingQuery:
    """Count silver check failures in sliding `execution_datetime` windows of `weeks` weeks, starting every Monday.

    `metrics_table` is partitioned `BY_WINDOW_YEAR`. State is kept as one row per week, so late data is always counted.
    """
    window = F.window(
        "execution_datetime", f"{weeks * 7} days", "7 days", _OFFSET_TO_MONDAY
    )
    counts_df = silver_lines.groupBy(window).agg(
        count("*").alias("total_rows"),
        count_if(ships_before_order()).alias("ship_before_order"),
        count_if(has_non_positive_sales()).alias("non_positive_sales"),
        count_if(greatest(*map(isnull, ID_FIELDS))).alias("null_keys"),
    )
    start = col("window.start")
    end = col("window.end")
    metrics_df = counts_df.select(
        start.alias("window_start"), end.alias("window_end"), *counts_df.columns[1:]
    )
    metrics_df = metrics_df.withColumn("window_year", year("window_start"))
    upserter = TableUpserter(
        metrics_table,
        MergeRule(
            ("window_year", "window_start"), (INCOMING_COLUMN,), stored_keys_unique=True
        ),
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with stored(metrics_table.spark, batch_df) as updates_df:
            upserter.upsert(updates_df)

    return start_stream(metrics_df, upsert_batch, progress, mode="update")
