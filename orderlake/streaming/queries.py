"""Queries that backfill the streaming jobs from a folder of table snapshots into scratch tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.recency import RecencyWindows
from orderlake.plans.gold import CUSTOMER_KEY, SALES_COLUMNS
from orderlake.schema import DAY_PARTITION_COLUMNS, LAYER_COLUMNS, LINE_FIELDS
from orderlake.sources.csv_files import append_csv
from orderlake.sources.datasets import read_snapshot
from orderlake.sources.deliveries import DeliveryFormat, stream_deliveries
from orderlake.sources.scratch import create_scratch_folder
from orderlake.sources.table import BY_DAY, BY_MONTH, PartitionLayout, PartitionedTable
from orderlake.streaming import layers, monitors
from orderlake.streaming.replay import replay
from orderlake.streaming.resends import start_distinct_records
from orderlake.streaming.runner import StreamSettings, stream_parquet

Job = Callable[[DataFrame, PartitionedTable, StreamSettings], StreamingQuery]
Consumer = Callable[[DataFrame, StreamSettings], StreamingQuery]

_ARRIVAL_COLUMNS = {
    "raw_lines": "record_id",
    "bronze_lines": "execution_datetime",
    "silver_lines": "execution_datetime",
}


def stream_bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `raw_lines` as CSV files and return the bronze table."""
    return _backfill(
        spark, data_dir, "raw_lines", layers.start_bronze, BY_DAY, as_csv=True
    ).select(*LAYER_COLUMNS)


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `bronze_lines` and return the silver table without its provenance columns."""
    return _backfill(
        spark, data_dir, "bronze_lines", layers.start_silver, BY_DAY
    ).select(*LINE_FIELDS, *DAY_PARTITION_COLUMNS)


def stream_gold_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `silver_lines` and return the latest state of each order."""
    orders_df = _backfill(
        spark, data_dir, "silver_lines", layers.start_gold_sales, BY_DAY
    )
    return orders_df.select(*SALES_COLUMNS, "last_updated")


def stream_gold_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `silver_lines` and return the order counts per customer."""
    customers_df = _backfill(
        spark,
        data_dir,
        "silver_lines",
        layers.start_gold_customers,
        layers.BY_SEGMENT_AND_BUCKET,
    )
    return customers_df.select(*CUSTOMER_KEY, *RecencyWindows().columns("orders"))


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `raw_lines` and return the deduplicated records."""
    sink_path = create_scratch_folder(spark, "stream").child("records")
    _replay(
        spark,
        data_dir,
        "raw_lines",
        lambda df, settings: start_distinct_records(df, sink_path, settings),
    )
    return spark.read.schema(
        read_snapshot(spark, data_dir, "raw_lines").select(*LINE_FIELDS).schema
    ).parquet(sink_path)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `raw_lines`, including all corrections, and return line counts and revenue per order date."""
    line_table = PartitionedTable(
        spark, create_scratch_folder(spark, "stream").child("current_lines"), BY_DAY
    )

    def start_job(
        records_df: DataFrame, totals_table: PartitionedTable, settings: StreamSettings
    ) -> StreamingQuery:
        return monitors.start_daily_sales(
            records_df, line_table, totals_table, settings
        )

    return _backfill(spark, data_dir, "raw_lines", start_job, BY_MONTH).drop(*BY_MONTH)


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `silver_lines` and return the silver check failure counts per four-week window."""
    layout = monitors.BY_WINDOW_YEAR
    return _backfill(
        spark, data_dir, "silver_lines", monitors.start_quality_windows, layout
    ).drop(*layout)


def _backfill(
    spark: SparkSession,
    data_dir: str,
    snapshot_name: str,
    job: Job,
    layout: PartitionLayout,
    as_csv: bool = False,
) -> DataFrame:
    """Replay an entire snapshot through `job` and return the contents of its target table."""
    table = PartitionedTable(
        spark, create_scratch_folder(spark, "stream").child("table"), layout
    )
    _replay(
        spark,
        data_dir,
        snapshot_name,
        lambda df, settings: job(df, table, settings),
        as_csv,
    )
    return table.read()


def _replay(
    spark: SparkSession,
    data_dir: str,
    snapshot_name: str,
    consumer: Consumer,
    as_csv: bool = False,
) -> None:
    snapshot_df = read_snapshot(spark, data_dir, snapshot_name)
    folder = create_scratch_folder(spark, "stream")
    landing_path = folder.child("inbox")

    def write_batch(batch_df: DataFrame) -> None:
        if as_csv:
            append_csv(batch_df, landing_path)
        else:
            batch_df.write.parquet(landing_path, mode="append")

    def start_query() -> StreamingQuery:
        if as_csv:
            stream_df = stream_deliveries(
                spark, landing_path, snapshot_df.schema, DeliveryFormat(multi_line=True)
            )
        else:
            stream_df = stream_parquet(spark, landing_path, snapshot_df.schema)
        return consumer(stream_df, StreamSettings(folder.child("progress")))

    replay(snapshot_df, _ARRIVAL_COLUMNS[snapshot_name], write_batch, start_query)
