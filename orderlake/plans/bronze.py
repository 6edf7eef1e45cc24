"""Bronze layer: the latest delivered version of every order line, with dates parsed and other strings left raw."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orderlake.functions.dates import (
    DAY_FIRST_FORMAT,
    day_parts,
    parse_date,
    run_timestamp,
    utc_now,
)
from orderlake.functions.names import with_snake_case_columns
from orderlake.functions.text import empty_to_null
from orderlake.intake.landing import read_landed_files
from orderlake.intake.screening import filter_loadable_records
from orderlake.operators.evolution import cast_to_stored_schema
from orderlake.operators.ordered import with_row_number
from orderlake.operators.upsert import (
    INCOMING_COLUMN,
    MergeRule,
    require_columns,
    upsert,
)
from orderlake.plans.result import LayerResult
from orderlake.quality.checks import bronze_report, log_report
from orderlake.schema import (
    DATE_FIELDS,
    LAYER_COLUMNS,
    LINE_KEY,
    POSITION_COLUMN,
    REQUIRED_FIELDS,
)
from orderlake.sources.deliveries import DeliveryFormat, read_delivery
from orderlake.sources.ledger import IngestionLedger
from orderlake.sources.table import PartitionedTable

log = logging.getLogger(__name__)


def to_bronze_rows(
    records: DataFrame,
    run_time: datetime | None = None,
    date_format: str = DAY_FIRST_FORMAT,
) -> DataFrame:
    """Convert raw records to the bronze schema, with any extra columns last. No record is dropped.

    Empty strings and unparseable dates become null. `execution_datetime` comes from `loaded_at` if that column exists,
    so that replaying an old load cannot overwrite newer corrections, and from the run time otherwise.
    """
    records = with_snake_case_columns(records)
    require_columns(records, REQUIRED_FIELDS)
    dtypes = dict(records.dtypes)
    exprs = {
        name: empty_to_null(col(name))
        for name, dtype in dtypes.items()
        if dtype == "string"
    }
    exprs.pop("file_path", None)
    for name in DATE_FIELDS:
        exprs[name] = (
            parse_date(col(name), date_format)
            if dtypes[name] == "string"
            else col(name).cast("date")
        )
    exprs["execution_datetime"] = (
        col("loaded_at") if "loaded_at" in dtypes else run_timestamp(run_time)
    )
    df = records.withColumns(exprs).withColumns(day_parts()).drop("loaded_at")
    known_cols = [name for name in LAYER_COLUMNS if name in df.columns]
    return df.select(
        *known_cols, *(name for name in df.columns if name not in known_cols)
    )


def arrival_order_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the columns that define the arrival order of records within a load."""
    return tuple(name for name in ("record_id", POSITION_COLUMN) if name in df.columns)


def merge_into_bronze(
    bronze: PartitionedTable,
    records: DataFrame,
    run_time: datetime | None = None,
    date_format: str = DAY_FIRST_FORMAT,
    stored_keys_unique: bool = False,
) -> LayerResult:
    """Log a data quality report for the records and upsert them by row_id. Null row_ids are treated as one key.

    The row with the latest `execution_datetime` is kept in full. Ties prefer incoming rows over stored ones, then
    later records within the delivery. A missing required column raises an error before anything is written.
    """
    df = to_bronze_rows(records, run_time, date_format)
    order_cols = arrival_order_columns(df)
    quality_report = log_report(bronze_report(df.drop(*order_cols)))
    rule = MergeRule(
        (LINE_KEY,),
        ("execution_datetime", INCOMING_COLUMN, *order_cols),
        order_cols,
        stored_keys_unique,
    )
    return LayerResult(bronze, upsert(bronze, df, rule), quality_report)


def ingest_delivery(
    bronze: PartitionedTable,
    raw_path: str,
    csv: DeliveryFormat = DeliveryFormat(),
    run_time: datetime | None = None,
    stored_keys_unique: bool = False,
) -> LayerResult:
    """Merge new CSV files at `raw_path` into bronze, creating the table on the initial load.

    Files are recorded in the table's `IngestionLedger` after the merge, so ingested files can stay in place. If a run
    fails between the merge and the ledger update, its files are ingested again.
    """
    run_time = run_time or utc_now()
    ledger = IngestionLedger(bronze)
    bronze.recover()
    new_files = ledger.unseen(raw_path, recursive=csv.screen_files)
    if not new_files.paths:
        if not bronze.exists():
            raise FileNotFoundError(f"{raw_path} holds no file with content")
        log.info("%s holds no new file", raw_path)
        stored = bronze.read()
        return LayerResult(
            bronze, stored.schema, log_report(bronze_report(stored.limit(0)))
        )
    stored_schema = (
        bronze.read().schema if csv.infer_types and bronze.exists() else StructType()
    )
    records = _read_files(bronze.spark, new_files.paths, csv, stored_schema)
    result = merge_into_bronze(
        bronze, records, run_time, csv.date_format, stored_keys_unique
    )
    ledger.record(new_files, run_time)
    return result


def read_loaded_records(
    bronze: PartitionedTable, csv: DeliveryFormat = DeliveryFormat()
) -> DataFrame:
    """Re-read every record ingested into bronze, load by load, with `loaded_at` and `record_id` columns.

    The source files serve as the archive, so they must not have been moved or modified.
    """
    stored_schema, loads = bronze.read().schema, []
    for run_time, paths in IngestionLedger(bronze).loads().items():
        records = _read_files(bronze.spark, paths, csv, stored_schema)
        records = records.withColumn(
            LINE_KEY, col(LINE_KEY).cast(stored_schema[LINE_KEY].dataType)
        )
        if "loaded_at" not in records.columns:
            records = records.withColumn("loaded_at", run_timestamp(run_time))
        loads.append(records)
    records = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), loads
    )
    if POSITION_COLUMN not in records.columns:
        return records
    numbered = with_row_number(
        records, ["loaded_at", *arrival_order_columns(records)], "_number"
    )
    return numbered.withColumn("record_id", col("_number")).drop(
        "_number", POSITION_COLUMN
    )


def overwrite_day_partitions(
    bronze: PartitionedTable, records: DataFrame, run_time: datetime | None = None
) -> None:
    """Overwrite the day partitions present in `records`, for sources that resend whole days.

    Rows are not merged by key, and all other partitions are left unchanged.
    """
    df = to_bronze_rows(records, run_time).drop(*arrival_order_columns(records))
    bronze.recover()
    if bronze.exists():
        df = cast_to_stored_schema(df, bronze.read().schema)
    bronze.overwrite_partitions(df)


def _read_files(
    spark: SparkSession,
    paths: list[str],
    csv: DeliveryFormat,
    stored_schema: StructType,
) -> DataFrame:
    if csv.screen_files:
        return filter_loadable_records(*read_landed_files(spark, paths), text_keys=True)
    return read_delivery(spark, paths, csv, stored_schema)
