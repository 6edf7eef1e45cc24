"""Intake jobs that run on the `csv_files` and `csv_records` snapshots."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.intake import headers, records, repair
from orderlake.sources.datasets import read_snapshot
from orderlake.sources.scratch import create_scratch_folder


def inspect_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns and record count of each source file."""
    return headers.get_file_shapes(*_read_csv_snapshots(spark, data_dir))


def csv_header_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised column name of each header field, flagging duplicate or empty names."""
    return headers.check_header_names(read_snapshot(spark, data_dir, "csv_files"))


def csv_file_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source file can be loaded into the bronze layer."""
    return headers.validate_files(*_read_csv_snapshots(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns added or dropped between consecutive files of each feed."""
    return headers.detect_schema_drift(read_snapshot(spark, data_dir, "csv_files"))


def csv_ingest_mixed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files with different schemas into one table and return its expected columns."""
    scratch_dir = create_scratch_folder(spark, "intake")
    table = records.ingest_files(
        *_read_csv_snapshots(spark, data_dir),
        scratch_dir.child("lines"),
        scratch_dir.child("skipped")
    )
    return table.select("record_id", "file_path", *records.EXPECTED_COLUMNS)


def csv_malformed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed records and return them."""
    scratch_dir = create_scratch_folder(spark, "intake")
    output_paths = scratch_dir.child("accepted"), scratch_dir.child("quarantine")
    return records.quarantine_records(
        *_read_csv_snapshots(spark, data_dir), *output_paths
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each file from all of its values."""
    return records.column_types(*_read_csv_snapshots(spark, data_dir))


def csv_record_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover order lines from records with malformed quoting or unquoted commas."""
    return repair.repair_records(*_read_csv_snapshots(spark, data_dir))


def _read_csv_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_snapshot(spark, data_dir, "csv_files"), read_snapshot(
        spark, data_dir, "csv_records"
    )
