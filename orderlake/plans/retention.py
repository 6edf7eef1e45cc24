"""Data retention: erase the PII of customers with no orders in the retention period."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StringType

from orderlake.config import LakeConfig
from orderlake.functions.dates import DAY_FIRST_FORMAT, parse_date
from orderlake.functions.text import is_non_blank
from orderlake.operators.joins import lookup
from orderlake.plans.gold import publish_customers
from orderlake.sources.scratch import materialize
from orderlake.sources.table import PartitionLayout, PartitionedTable

log = logging.getLogger(__name__)

IDENTIFYING_FIELDS = ("customer_id", "customer_name", "postal_code")
LOAD_DAY_LAYOUT: PartitionLayout = {"load_day": StringType()}


def archive_records(archive: PartitionedTable, records_df: DataFrame) -> None:
    """Append raw source records to an archive table partitioned by `LOAD_DAY_LAYOUT`."""
    archive.append(
        records_df.withColumn("load_day", col("loaded_at").cast("date").cast("string"))
    )


def find_dormant_customers(
    layer_dfs: Sequence[DataFrame],
    cutoff_date: date,
    date_format: str = DAY_FIRST_FORMAT,
) -> DataFrame:
    """Return each `customer_id` whose latest order date across the layers is before `cutoff_date`, with its row count in `rows`."""

    def select_order_dates(df: DataFrame) -> DataFrame:
        order_date = col("order_date")
        is_string = dict(df.dtypes)["order_date"] == "string"
        return df.select(
            "customer_id",
            (parse_date(order_date, date_format) if is_string else order_date).alias(
                "day"
            ),
        )

    by_customer = (
        reduce(DataFrame.union, map(select_order_dates, layer_dfs))
        .filter(is_non_blank("customer_id"))
        .groupBy("customer_id")
    )
    last_order_df = by_customer.agg(F.max("day").alias("day"), count("*").alias("rows"))
    return last_order_df.filter(col("day") < cutoff_date).drop("day")


def erase_dormant_customers(
    spark: SparkSession,
    config: LakeConfig,
    archive: PartitionedTable | None = None,
    retention_days: int = 365,
    run_time: datetime | None = None,
) -> None:
    """Set the `IDENTIFYING_FIELDS` of dormant customers to null in all tables, and republish gold customers.

    The retention period ends at the configured reference date. No rows are dropped, and only affected partitions are
    rewritten. Lines with a null order date are erased first, so a partially erased customer can still be detected as
    dormant from their dated lines and an interrupted erasure can be completed by rerunning it. Source CSV files are
    not modified, so also rerun this after a rollback has restored lines from them.
    """
    bronze, silver, gold = (
        config.table(spark, layer) for layer in ("bronze", "silver", "gold_customers")
    )
    tables = [table for table in (archive, bronze, silver) if table]
    for table in tables:
        table.recover()
    cutoff_date = config.windows.reference_date - timedelta(days=retention_days)
    dormant_df = materialize(
        find_dormant_customers(
            [table.read() for table in tables], cutoff_date, config.csv.date_format
        )
    )

    for table in (bronze, silver):
        _erase_identifying_fields(table, dormant_df, col("order_date").isNull())
    for table in tables:
        _erase_identifying_fields(table, dormant_df, lit(True))
    publish_customers(gold, silver.read(), silver.path, config.windows, run_time)
    for path in (path for table in (*tables, gold) for path in table.leftovers()):
        log.warning(
            "%s was left by an interrupted run and may hold erased values; delete it",
            path,
        )


def _erase_identifying_fields(
    table: PartitionedTable, dormant_df: DataFrame, condition: Column
) -> None:
    existing_df = table.read()
    lookup_df = dormant_df.withColumnRenamed("rows", "_dormant_rows")
    matched_df = lookup(
        existing_df.filter(condition),
        lookup_df,
        ["customer_id"],
        "left_semi",
        weight="_dormant_rows",
    )
    if partitions := table.partitions_of(matched_df):
        joined_df = lookup(
            existing_df.filter(table.within(partitions)),
            lookup_df,
            ["customer_id"],
            "left",
            weight="_dormant_rows",
        )
        should_retain = col("_dormant_rows").isNull() | ~condition
        masked_columns = {
            name: when(should_retain, col(name))
            for name in IDENTIFYING_FIELDS
            if name in existing_df.columns
        }
        table.rewrite(
            joined_df.withColumns(masked_columns).select(*existing_df.columns),
            partitions,
        )
