"""Run the lake's jobs against a directory of table snapshots.

Each function restores the layers it needs in a new scratch directory, runs the job there and returns the job's
output. The snapshots are never modified.
"""

from dataclasses import replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from orderlake.config import LakeConfig
from orderlake.functions.dates import day_parts, parse_date, run_timestamp
from orderlake.intake.screening import filter_loadable_records
from orderlake.operators.joins import join_nulls_equal
from orderlake.operators.recency import RecencyWindows
from orderlake.plans.bronze import (
    to_bronze_rows,
    ingest_delivery,
    merge_into_bronze,
    overwrite_day_partitions,
)
from orderlake.plans.export import (
    export_csv,
    export_layers,
    measure_exports,
    sample_orders,
)
from orderlake.plans.gold import publish_customers, publish_sales, refresh_customers
from orderlake.plans.inspection import inspect_layer, filter_day_partitions, preview
from orderlake.plans.medallion import run_medallion
from orderlake.plans.result import LayerResult
from orderlake.plans.retention import (
    LOAD_DAY_LAYOUT,
    IDENTIFYING_FIELDS,
    archive_records,
    erase_dormant_customers,
)
from orderlake.plans.rollback import roll_back_load
from orderlake.plans.silver import merge_into_silver, rebuild_silver
from orderlake.schema import (
    DAY_PARTITION_COLUMNS,
    LAYER_COLUMNS,
    LINE_FIELDS,
    LINE_KEY,
    PROVENANCE_COLUMNS,
    REFERENCE_DATE,
)
from orderlake.sources.csv_files import CsvDialect, write_csv
from orderlake.sources.datasets import read_snapshot, get_snapshot_path
from orderlake.sources.deliveries import DeliveryFormat
from orderlake.sources.scratch import create_scratch_folder
from orderlake.sources.table import PartitionedTable


def scratch_lake(spark: SparkSession) -> LakeConfig:
    """Configure an empty lake in a scratch directory, with multiline CSV parsing for quoted line breaks."""
    return LakeConfig.under(
        create_scratch_folder(spark, "lake").path, csv=DeliveryFormat(multi_line=True)
    )


def restore_layer(
    spark: SparkSession, data_dir: str, lake: LakeConfig, layer: str
) -> LayerResult:
    """Restore the bronze or silver partitioned table from its snapshot, leaving the rows unchanged."""
    snapshot_df = read_snapshot(spark, data_dir, f"{layer}_lines")
    table = lake.table(spark, layer)
    table.replace(snapshot_df)
    return LayerResult(table, snapshot_df.schema, quality=[])


def publish_gold(
    spark: SparkSession, data_dir: str, lake: LakeConfig
) -> tuple[LayerResult, LayerResult]:
    """Publish gold sales and gold customers from the silver snapshot."""
    silver_source = _silver(spark, data_dir)
    sales = lake.table(spark, "gold_sales")
    customers = lake.table(spark, "gold_customers")
    return publish_sales(sales, *silver_source), publish_customers(
        customers, *silver_source
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest `raw_lines` as CSV files into an empty lake and return bronze."""
    lake = scratch_lake(spark)
    write_csv(read_snapshot(spark, data_dir, "raw_lines"), lake.paths["raw"])
    return ingest_delivery(
        lake.table(spark, "bronze"), lake.paths["raw"], lake.csv
    ).read()


def bronze_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the `raw_increment` batch into `bronze_lines` and return bronze."""
    bronze = restore_layer(spark, data_dir, scratch_lake(spark), "bronze")
    return merge_into_bronze(
        bronze.table, read_snapshot(spark, data_dir, "raw_increment")
    ).read()


def schema_evolution_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge `raw_evolved`, a batch with added, dropped and retyped columns, and return bronze."""
    bronze = restore_layer(spark, data_dir, scratch_lake(spark), "bronze")
    return merge_into_bronze(
        bronze.table, read_snapshot(spark, data_dir, "raw_evolved")
    ).read()


def inferred_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest `raw_evolved` as CSV files, inferring the types of undeclared columns, and return bronze."""
    lake = scratch_lake(spark)
    write_csv(read_snapshot(spark, data_dir, "raw_evolved"), lake.paths["raw"])
    return ingest_delivery(
        lake.table(spark, "bronze"),
        lake.paths["raw"],
        replace(lake.csv, infer_types=True),
    ).read()


def screened_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid `csv_records` from the `csv_files` that pass file validation and return bronze."""
    files_df, records_df = (
        read_snapshot(spark, data_dir, name) for name in ("csv_files", "csv_records")
    )
    bronze = merge_into_bronze(
        scratch_lake(spark).table(spark, "bronze"),
        filter_loadable_records(files_df, records_df),
    )
    return bronze.read().select(*LAYER_COLUMNS)


def partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the bronze day partitions present in `raw_increment` and return row and key counts for every partition."""
    bronze = restore_layer(spark, data_dir, scratch_lake(spark), "bronze")
    records_df = read_snapshot(spark, data_dir, "raw_increment")
    overwrite_day_partitions(bronze.table, records_df)
    is_replaced = bronze.table.within(
        bronze.table.partitions_of(to_bronze_rows(records_df))
    ).alias("replaced")
    counts = count("*").alias("row_count"), count_distinct(LINE_KEY).alias("key_count")
    return bronze.read().groupBy(*DAY_PARTITION_COLUMNS).agg(is_replaced, *counts)


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from `bronze_lines` alone and return it without provenance columns."""
    lake = scratch_lake(spark)
    bronze = restore_layer(spark, data_dir, lake, "bronze")
    return (
        rebuild_silver(lake.table(spark, "silver"), bronze.read())
        .read()
        .drop(*PROVENANCE_COLUMNS)
    )


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge cleaned `bronze_lines` into `silver_lines` and return silver without provenance columns."""
    lake = scratch_lake(spark)
    bronze, silver = (
        restore_layer(spark, data_dir, lake, layer) for layer in ("bronze", "silver")
    )
    return (
        merge_into_silver(silver.table, bronze.read()).read().drop(*PROVENANCE_COLUMNS)
    )


def partition_range_read(
    spark: SparkSession,
    data_dir: str,
    first_day: date = REFERENCE_DATE - timedelta(days=30),
    last_day: date = REFERENCE_DATE,
) -> DataFrame:
    """Read the silver lines in an order date range, using partition pruning."""
    lines_df = read_snapshot(spark, data_dir, "silver_lines").withColumns(day_parts())
    silver = scratch_lake(spark).table(spark, "silver")
    silver.replace(lines_df)
    return filter_day_partitions(silver.read(lines_df.schema), first_day, last_day)


def gold_sales_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold sales from `silver_lines` and return it without provenance columns."""
    gold = scratch_lake(spark).table(spark, "gold_sales")
    return (
        publish_sales(gold, *_silver(spark, data_dir)).read().drop(*PROVENANCE_COLUMNS)
    )


def gold_customers_build(
    spark: SparkSession, data_dir: str, reference_date: date = REFERENCE_DATE
) -> DataFrame:
    """Publish gold customers from `silver_lines` and return it without provenance columns."""
    gold = scratch_lake(spark).table(spark, "gold_customers")
    return (
        publish_customers(
            gold, *_silver(spark, data_dir), RecencyWindows(reference_date)
        )
        .read()
        .drop(*PROVENANCE_COLUMNS)
    )


def gold_customers_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest silver run to gold customers and return the inserted and updated rows."""
    lines_df, silver_path = _silver(spark, data_dir)
    in_latest_run = col("execution_datetime") >= run_timestamp(
        lines_df.agg(F.max("execution_datetime")).first()[0]
    )
    gold = scratch_lake(spark).table(spark, "gold_customers")
    publish_customers(gold, lines_df.filter(~in_latest_run), silver_path)
    return refresh_customers(
        gold, lines_df, lines_df.filter(in_latest_run), silver_path
    )


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `raw_lines` as CSV files through all layers of an empty lake and return gold customers."""
    lake = scratch_lake(spark)
    write_csv(read_snapshot(spark, data_dir, "raw_lines"), lake.paths["raw"])
    return run_medallion(spark, lake)["gold_customers"].read().drop(*PROVENANCE_COLUMNS)


def medallion_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `raw_increment` through all layers of a fully populated lake and return gold customers."""
    lake = scratch_lake(spark)
    for layer in ("bronze", "silver"):
        restore_layer(spark, data_dir, lake, layer)
    publish_gold(spark, data_dir, lake)
    write_csv(read_snapshot(spark, data_dir, "raw_increment"), lake.paths["raw"])
    return run_medallion(spark, lake)["gold_customers"].read().drop(*PROVENANCE_COLUMNS)


def delivery_rollback(
    spark: SparkSession, data_dir: str, load_day: date = date(2018, 12, 1)
) -> DataFrame:
    """Roll back one load of `raw_lines` in all layers and return each row_id's action and resulting silver line."""
    lake = scratch_lake(spark)
    records_df = read_snapshot(spark, data_dir, "raw_lines")
    write_csv(records_df, lake.paths["raw"])
    silver = run_medallion(spark, lake)["silver"]
    actions_df = roll_back_load(spark, lake, load_day)
    keys_df = join_nulls_equal(
        records_df.select(LINE_KEY).distinct(), actions_df, [LINE_KEY], "left"
    ).fillna({"action": "kept"})
    return join_nulls_equal(
        keys_df, silver.read().select(*LINE_FIELDS), [LINE_KEY], "left"
    )


def dormant_customer_erasure(
    spark: SparkSession,
    data_dir: str,
    reference_date: date = REFERENCE_DATE,
    retention_days: int = 365,
) -> DataFrame:
    """Erase dormant customers' PII from the `raw_lines` archive, bronze and silver, and return the union of all three."""
    lake = replace(scratch_lake(spark), windows=RecencyWindows(reference_date))
    archive = PartitionedTable(
        spark, create_scratch_folder(spark, "archive").path, LOAD_DAY_LAYOUT
    )
    archive_records(archive, read_snapshot(spark, data_dir, "raw_lines"))
    bronze, silver = (
        restore_layer(spark, data_dir, lake, layer) for layer in ("bronze", "silver")
    )
    publish_customers(
        lake.table(spark, "gold_customers"),
        silver.read(),
        silver.table.path,
        lake.windows,
    )

    erase_dormant_customers(spark, lake, archive, retention_days)
    raw_df = archive.read().withColumn("order_date", parse_date(col("order_date")))
    layer_dfs = {"raw": raw_df, "bronze": bronze.read(), "silver": silver.read()}
    columns = LINE_KEY, "order_id", "order_date", *IDENTIFYING_FIELDS
    return reduce(
        DataFrame.union,
        (
            df.select(lit(name).alias("layer"), *columns)
            for name, df in layer_dfs.items()
        ),
    )


def export_layer_csv(
    spark: SparkSession,
    data_dir: str,
    dialect: CsvDialect = CsvDialect(),
    single_file: bool = False,
) -> DataFrame:
    """Export `silver_lines` to CSV and read it back."""
    path = create_scratch_folder(spark, "export").child("silver.csv")
    return export_csv(
        read_snapshot(spark, data_dir, "silver_lines"), path, dialect, single_file
    ).read(spark)


def export_all_layers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bronze, silver and both gold datasets to CSV and return each export's row and column counts."""
    lake = scratch_lake(spark)
    publish_gold(spark, data_dir, lake)
    paths = {
        **_snapshot_layers(data_dir),
        **{layer: lake.paths[layer] for layer in ("gold_sales", "gold_customers")},
    }
    return measure_exports(
        spark, export_layers(spark, paths, create_scratch_folder(spark, "export").path)
    )


def order_sample_extract(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 0
) -> DataFrame:
    """Export a deterministic sample of complete orders to CSV and return the line count per order.

    The sample excludes null order_ids, so any null read back from the CSV was originally an empty string.
    """
    sample_df = sample_orders(
        read_snapshot(spark, data_dir, "silver_lines"), fraction, seed
    )
    export = export_csv(
        sample_df, create_scratch_folder(spark, "export").child("orders.csv")
    )
    return (
        export.read(spark)
        .fillna({"order_id": ""})
        .groupBy("order_id")
        .agg(count("*").alias("line_count"))
    )


def inspect_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema, shape and null counts of bronze and silver."""
    paths = _snapshot_layers(data_dir)
    return inspect_layer(spark, paths, "bronze").unionByName(
        inspect_layer(spark, paths, "silver")
    )


def preview_layer(
    spark: SparkSession,
    data_dir: str,
    layer: str = "silver",
    path: str | None = None,
    num_rows: int = 50,
) -> DataFrame:
    """Return up to `num_rows` rows of a layer, with all columns."""
    return preview(spark, _snapshot_layers(data_dir), layer, path, num_rows)


def _snapshot_layers(data_dir: str) -> dict[str, str]:
    return {
        layer: get_snapshot_path(data_dir, f"{layer}_lines")
        for layer in ("bronze", "silver")
    }


def _silver(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    return read_snapshot(spark, data_dir, "silver_lines"), get_snapshot_path(
        data_dir, "silver_lines"
    )
