"""Silver layer: parse amounts and standardise text in bronze lines. Lines that fail quality checks are counted, not dropped."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orderlake.functions.dates import run_timestamp
from orderlake.functions.numbers import parse_amount
from orderlake.functions.text import standardise_text
from orderlake.operators.latest import latest_per_key
from orderlake.operators.upsert import (
    INCOMING_COLUMN,
    TableUpserter,
    MergeRule,
    record_unique_keys,
)
from orderlake.plans.result import LayerResult
from orderlake.quality.checks import log_report, silver_report
from orderlake.schema import (
    DATE_FIELDS,
    DAY_PARTITION_COLUMNS,
    EXTRA_FIELDS_COLUMN,
    LINE_KEY,
    LINE_VALUES,
)
from orderlake.sources.scratch import materialize
from orderlake.sources.table import PartitionedTable

log = logging.getLogger(__name__)

SILVER_TYPES = {
    "sales": "double",
    **dict.fromkeys(DATE_FIELDS, "date"),
    "execution_datetime": "timestamp_ntz",
    **dict.fromkeys(DAY_PARTITION_COLUMNS, "int"),
}

_BRONZE_TIMESTAMP_COLUMN = "_bronze_stamp"


def clean_lines(lines_df: DataFrame) -> DataFrame:
    """Cast columns to their silver types, setting invalid values to null, and standardise the remaining string columns.

    The key, `file_path` and the extra fields JSON are left unchanged, because standardising could alter their meaning.
    """
    cleaned_columns = {}
    for name, dtype in lines_df.dtypes:
        if (name, dtype) == ("sales", "string"):
            cleaned_columns[name] = parse_amount(col(name))
        elif name in SILVER_TYPES:
            cleaned_columns[name] = col(name).try_cast(SILVER_TYPES[name])
        elif dtype == "string" and name not in (
            LINE_KEY,
            "file_path",
            EXTRA_FIELDS_COLUMN,
        ):
            cleaned_columns[name] = standardise_text(col(name), name)
    return lines_df.withColumns(cleaned_columns)


def tie_breakers(lines_df: DataFrame) -> tuple[str, ...]:
    """Return the columns that break timestamp ties. Provenance columns are excluded because they vary between runs."""
    return tuple(
        name
        for name in (*LINE_VALUES, *DAY_PARTITION_COLUMNS)
        if name in lines_df.columns
    )


def with_source_file(scan_df: DataFrame) -> DataFrame:
    """Set `file_path` to each row's source file, taken from the file scan metadata."""
    return scan_df.withColumn("file_path", col("_metadata.file_path"))


def rebuild_silver(
    silver: PartitionedTable,
    bronze_scan_df: DataFrame,
    run_time: datetime | None = None,
) -> LayerResult:
    """Overwrite silver with the latest cleaned bronze line for each (row_id, order_id).

    IDs are cleaned before deduplication. The quality checks read a few columns of the written table, which is
    cheaper than cleaning and deduplicating a second time.
    """
    cleaned_df = _clean_with_provenance(bronze_scan_df, run_time)
    latest_df = latest_per_key(
        cleaned_df,
        (LINE_KEY, "order_id"),
        (_BRONZE_TIMESTAMP_COLUMN, *tie_breakers(cleaned_df)),
    ).drop(_BRONZE_TIMESTAMP_COLUMN)
    silver.replace(latest_df)
    return LayerResult(
        silver,
        latest_df.schema,
        log_report(silver_report(silver.read(latest_df.schema))),
    )


def seed_silver(
    silver: PartitionedTable,
    bronze_scan_df: DataFrame,
    run_time: datetime | None = None,
) -> LayerResult:
    """Create silver from a bronze table with unique row_ids. Keeps the input partitioning to avoid a shuffle."""
    cleaned_df = _clean_with_provenance(bronze_scan_df, run_time).drop(
        _BRONZE_TIMESTAMP_COLUMN
    )
    quality_results = log_report(silver_report(cleaned_df))
    silver.replace(cleaned_df, rebalance=False)
    record_unique_keys(silver, cleaned_df.schema, (LINE_KEY,))
    return LayerResult(silver, cleaned_df.schema, quality_results)


def merge_into_silver(
    silver: PartitionedTable,
    bronze_scan_df: DataFrame,
    run_time: datetime | None = None,
    stored_keys_unique: bool = False,
    track_affected_ids: bool = False,
) -> LayerResult:
    """Clean bronze lines, run quality checks and upsert them into silver by row_id.

    Bronze is the source of truth: its lines overwrite existing ones regardless of timestamp. Lines no longer in bronze
    are retained. `track_affected_ids` returns the existing and incoming order and customer IDs of the affected partitions.
    """
    cleaned_df = _clean_with_provenance(bronze_scan_df, run_time)
    quality_results = log_report(silver_report(cleaned_df))
    precedence = (
        INCOMING_COLUMN,
        _BRONZE_TIMESTAMP_COLUMN,
        "execution_datetime",
        *tie_breakers(cleaned_df),
    )
    rule = MergeRule(
        (LINE_KEY,), precedence, (_BRONZE_TIMESTAMP_COLUMN,), stored_keys_unique
    )
    upserter = TableUpserter(silver, rule)
    prepared = upserter.prepare(cleaned_df)
    affected_ids_df = None
    if track_affected_ids and prepared.stored is not None:
        id_schema = StructType(
            [f for f in prepared.rows.schema if f.name in ("order_id", "customer_id")]
        ).toNullable()
        affected_ids_df = (
            materialize(
                prepared.stored.to(id_schema).union(cleaned_df.to(id_schema)).distinct()
            )
            if id_schema.fields
            else None
        )
    schema = upserter.write(prepared)
    record_unique_keys(silver, schema, rule.keys)
    return LayerResult(silver, schema, quality_results, affected_ids_df)


def unmerged_bronze(
    bronze: PartitionedTable, bronze_scan_df: DataFrame, silver_df: DataFrame
) -> DataFrame:
    """Filter `bronze_scan_df` to the partitions with files not yet merged into silver.

    Bronze files are immutable and rewrites use new file names. Every silver line records its source file, so any
    file that silver does not reference is still unmerged. This needs no checkpoint, so it also picks up files
    missed by a failed run. Bronze keys must be unique, as they are after any merge.
    """
    files_df = with_source_file(
        bronze_scan_df.filter("_metadata.row_index = 0")
    ).select("file_path", *bronze.layout)
    unmerged_files_df = files_df.join(
        silver_df.select("file_path").distinct(), "file_path", "left_anti"
    )
    partitions = bronze.partitions_of(unmerged_files_df)
    log.info(
        "%d bronze partitions changed since silver was last merged", len(partitions)
    )
    return bronze_scan_df.filter(bronze.within(partitions))


def _clean_with_provenance(
    bronze_scan_df: DataFrame, run_time: datetime | None
) -> DataFrame:
    cleaned_df = clean_lines(with_source_file(bronze_scan_df))
    return cleaned_df.withColumns(
        {
            _BRONZE_TIMESTAMP_COLUMN: col("execution_datetime"),
            "execution_datetime": run_timestamp(run_time),
        }
    )
