"""Streaming jobs for bronze, silver and gold. Results are independent of arrival order and micro-batch boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from orderlake.functions.dates import DAY_FIRST_FORMAT, day_parts
from orderlake.operators.joins import join_nulls_equal
from orderlake.operators.recency import RecencyWindows
from orderlake.operators.upsert import TableUpserter, MergeRule
from orderlake.plans.bronze import arrival_order_columns, to_bronze_rows
from orderlake.plans.gold import (
    CUSTOMER_KEY,
    ORDER_FIELDS,
    SALES_COLUMNS,
    with_customer_key,
)
from orderlake.plans.silver import clean_lines, tie_breakers
from orderlake.quality.checks import bronze_report, log_report, silver_report
from orderlake.schema import LINE_KEY, POSITION_COLUMN
from orderlake.sources.deliveries import with_position_in_block, with_typed_key
from orderlake.sources.scratch import stored
from orderlake.sources.table import BY_SEGMENT, PartitionLayout, PartitionedTable
from orderlake.streaming.runner import StreamSettings, start_stream

BY_SEGMENT_AND_BUCKET: PartitionLayout = {
    **BY_SEGMENT,
    "customer_bucket": IntegerType(),
}


def start_bronze(
    records: DataFrame,
    bronze: PartitionedTable,
    progress: StreamSettings,
    date_format: str = DAY_FIRST_FORMAT,
    key_type: str | None = None,
) -> StreamingQuery:
    """Upsert incoming records into bronze by row_id, logging a data quality report for each micro-batch.

    Any `record_id` is persisted, so an earlier record of the same load that arrives late cannot overwrite a later one.
    """
    precedence = ("execution_datetime", *arrival_order_columns(records))
    upserter = TableUpserter(
        bronze,
        MergeRule(
            (LINE_KEY,),
            precedence,
            transient=(POSITION_COLUMN,),
            stored_keys_unique=True,
        ),
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with stored(
            bronze.spark,
            to_bronze_rows(with_position_in_block(batch_df), date_format=date_format),
        ) as raw_df:
            typed_df = with_typed_key(raw_df, key_type)
            log_report(bronze_report(typed_df.drop(POSITION_COLUMN)))
            upserter.upsert(typed_df)

    return start_stream(records, upsert_batch, progress)


def start_silver(
    bronze_lines: DataFrame, silver: PartitionedTable, progress: StreamSettings
) -> StreamingQuery:
    """Clean incoming bronze lines and upsert them into silver by row_id, logging a data quality report per micro-batch.

    Lines keep their bronze `execution_datetime`, so a late-arriving older version cannot overwrite a newer one.
    """
    cleaned_df = clean_lines(bronze_lines)
    precedence = ("execution_datetime", *tie_breakers(cleaned_df))
    upserter = TableUpserter(
        silver, MergeRule((LINE_KEY,), precedence, stored_keys_unique=True)
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with stored(silver.spark, batch_df) as updates_df:
            log_report(silver_report(updates_df))
            upserter.upsert(updates_df)

    return start_stream(cleaned_df, upsert_batch, progress)


def start_gold_sales(
    silver_lines: DataFrame, gold: PartitionedTable, progress: StreamSettings
) -> StreamingQuery:
    """Upsert one row per order from its latest line, storing that line's `execution_datetime` as `last_updated`."""
    last_updated = col("execution_datetime").alias("last_updated")
    orders_df = silver_lines.withColumns(day_parts()).select(
        *SALES_COLUMNS, last_updated
    )
    upserter = TableUpserter(
        gold,
        MergeRule(
            ("order_id",), ("last_updated", *ORDER_FIELDS), stored_keys_unique=True
        ),
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with stored(gold.spark, batch_df) as updates_df:
            upserter.upsert(updates_df)

    return start_stream(orders_df, upsert_batch, progress)


def start_gold_customers(
    silver_lines: DataFrame,
    gold: PartitionedTable,
    progress: StreamSettings,
    windows: RecencyWindows = RecencyWindows(),
    buckets: int = 16,
) -> StreamingQuery:
    """Incrementally update each customer's distinct order counts as lines arrive.

    The deduplication state is keyed by customer, order and window, so large customers cause no skew and each
    micro-batch counts only new keys. Each row stores the `batch_id` that last updated it, so a replayed batch is not
    double-counted. With the `BY_SEGMENT_AND_BUCKET` layout, a batch reads and rewrites only the hash buckets of its
    own customers. The table is tied to the checkpoint in `progress` and to the number of `buckets`.
    """
    count_columns = windows.columns("orders")
    conditions = windows.membership(col("order_date"), "orders").values()
    window = explode(
        array_compact(
            array(*(when(condition, i) for i, condition in enumerate(conditions)))
        )
    )
    keys_df = (
        with_customer_key(silver_lines)
        .select(*CUSTOMER_KEY, "order_id", window.alias("window"))
        .dropDuplicates()
    )
    aggs = [
        count(when(col("window") == i, col("order_id"))).alias(name)
        for i, name in enumerate(count_columns)
    ]
    bucket = pmod(F.hash("customer_id"), lit(buckets))
    upserter = TableUpserter(
        gold,
        MergeRule(
            (*CUSTOMER_KEY, "customer_bucket"), ("batch_id",), stored_keys_unique=True
        ),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata_columns = {
            "batch_id": lit(batch_id).cast("bigint"),
            "customer_bucket": bucket,
        }
        with stored(
            gold.spark,
            batch_df.groupBy(*CUSTOMER_KEY).agg(*aggs).withColumns(metadata_columns),
        ) as deltas_df:
            gold.recover()
            if gold.exists():
                existing_df = gold.read(deltas_df.schema).filter(
                    gold.within(gold.partitions_of(deltas_df))
                )
                upserter.upsert(
                    _increment_customer_totals(existing_df, deltas_df, count_columns)
                )
            else:
                upserter.upsert(deltas_df)

    return start_stream(keys_df, upsert_batch, progress)


def _increment_customer_totals(
    existing_df: DataFrame, deltas_df: DataFrame, count_columns: list[str]
) -> DataFrame:
    """Return updated totals for the customers in `deltas_df`, skipping those that already have this batch applied."""
    previous_df = existing_df.select(
        *CUSTOMER_KEY, struct(*count_columns, "batch_id").alias("before")
    )
    return (
        join_nulls_equal(deltas_df, previous_df, CUSTOMER_KEY, "left")
        .filter(~col("before.batch_id").eqNullSafe(col("batch_id")))
        .withColumns(
            {
                name: col(name) + coalesce(f"before.{name}", lit(0))
                for name in count_columns
            }
        )
        .drop("before")
    )
