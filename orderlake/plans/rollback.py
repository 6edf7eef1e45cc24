"""Roll back a bad load in all layers, even after later loads have been merged."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderlake.config import LakeConfig
from orderlake.operators.joins import join_nulls_equal, lookup
from orderlake.operators.latest import latest_per_key
from orderlake.operators.upsert import has_unique_keys, record_unique_keys, replace_keys
from orderlake.plans.bronze import to_bronze_rows, read_loaded_records
from orderlake.plans.medallion import run_medallion
from orderlake.schema import LINE_KEY
from orderlake.sources.folders import Folder
from orderlake.sources.scratch import materialize
from orderlake.sources.table import PartitionedTable


def roll_back_load(
    spark: SparkSession, config: LakeConfig, day: date, run_time: datetime | None = None
) -> DataFrame:
    """Roll back the records loaded on `day` in all layers, as if they had never been loaded.

    Only lines whose current version came from that load change. Each is restored to its latest record in the other
    source files, excluding previously rolled-back loads, or deleted if there is none. Returns those row_ids with
    `action` set to 'restored' or 'removed'. Changes that cannot be derived from bronze are applied before bronze is
    updated, so an interrupted rollback can be completed by rerunning it. Rerunning a completed one changes no lines.
    """
    bronze, silver = (config.table(spark, layer) for layer in ("bronze", "silver"))
    bronze.recover()
    bronze_df, metadata = bronze.state()
    load_day = col("execution_datetime").cast("date")
    keys_df = materialize(bronze_df.filter(load_day == day).select(LINE_KEY).distinct())

    records_df = to_bronze_rows(
        read_loaded_records(bronze, config.csv), date_format=config.csv.date_format
    )
    candidates_df = lookup(
        records_df.filter(~load_day.isin(_record_rolled_back_day(bronze, day))),
        keys_df,
        [LINE_KEY],
        "left_semi",
    )
    restored_df = materialize(
        latest_per_key(
            candidates_df, [LINE_KEY], ["execution_datetime", "record_id"]
        ).drop("record_id")
    )
    removed_keys_df = materialize(
        join_nulls_equal(keys_df, restored_df, [LINE_KEY], "left_anti")
    )

    silver.recover()
    replace_keys(silver, removed_keys_df, silver.read().limit(0))
    replace_keys(bronze, keys_df, restored_df)
    if has_unique_keys(metadata, [LINE_KEY]):
        record_unique_keys(bronze, bronze_df.schema, [LINE_KEY])
    run_medallion(spark, config, run_time, first_layer="silver")
    actions_df = restored_df.select(LINE_KEY, lit("restored").alias("action"))
    return actions_df.union(removed_keys_df.select(LINE_KEY, lit("removed")))


def _record_rolled_back_day(bronze: PartitionedTable, day: date) -> list[date]:
    """Write a rollback marker file for `day` and return all of the table's rolled-back load dates."""
    folder = Folder(
        bronze.spark, Folder(bronze.spark, bronze.path).child("_withdrawn_loads")
    )
    folder.overwrite(day.isoformat(), b"")
    return [
        date.fromisoformat(name) for name in folder.names() if not name.startswith(".")
    ]
