"""Quality reports and audits that run on a folder of table snapshots."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.gold import customer_orders, order_sales
from orderlake.plans.queries import publish_gold, scratch_lake
from orderlake.quality import (
    audits,
    checks,
    corrections,
    keys,
    loads,
    merge_preview,
    published,
)
from orderlake.quality.quarantine import quarantine_lines
from orderlake.schema import DATE_FIELDS, ID_FIELDS, LINE_KEY
from orderlake.sources.datasets import read_snapshot, write_dataset
from orderlake.sources.scratch import materialize, create_scratch_folder


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate row_ids and missing critical fields in `raw_lines`."""
    return _materialize_and_log(
        checks.bronze_report(read_snapshot(spark, data_dir, "raw_lines"))
    )


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ship dates before order dates, non-positive amounts and null ids in `silver_lines`."""
    return _materialize_and_log(
        checks.silver_report(read_snapshot(spark, data_dir, "silver_lines"))
    )


def gold_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and null keys in both gold datasets as built from `silver_lines`."""
    lines = read_snapshot(spark, data_dir, "silver_lines")
    sales_report = checks.gold_report(order_sales(lines), "gold_sales", "order_id")
    return _materialize_and_log(
        sales_report.unionByName(
            checks.gold_report(customer_orders(lines), "gold_customers", "customer_id")
        )
    )


def invalid_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid lines of `silver_lines` and return them with all their failure reasons."""
    folder = create_scratch_folder(spark, "lines")
    lines = read_snapshot(spark, data_dir, "silver_lines")
    quarantined = quarantine_lines(
        lines, folder.child("valid"), folder.child("quarantine")
    )
    return quarantined.select(
        LINE_KEY, *ID_FIELDS, *DATE_FIELDS, "sales", "file_path", "reasons"
    )


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each file in `raw_lines`, which dates parse and why the others fail."""
    return audits.audit_date_parsing(read_snapshot(spark, data_dir, "raw_lines"))


def amount_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each source file in `bronze_lines`, how the sales strings are cast in silver."""
    return audits.audit_amount_parsing(read_snapshot(spark, data_dir, "bronze_lines"))


def text_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what silver standardization changes in each text column of `bronze_lines`."""
    return audits.audit_text_cleaning(read_snapshot(spark, data_dir, "bronze_lines"))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lines of `silver_lines` whose amount is far above the typical amount for their product."""
    return audits.find_amount_outliers(read_snapshot(spark, data_dir, "silver_lines"))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate row_ids in `bronze_lines` and how their rows differ."""
    return keys.find_duplicate_keys(read_snapshot(spark, data_dir, "bronze_lines"))


def row_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the row_id ranges missing from both `bronze_lines` and `silver_lines`."""
    bronze, silver = (
        read_snapshot(spark, data_dir, name)
        for name in ("bronze_lines", "silver_lines")
    )
    return keys.find_key_gaps(bronze.select(LINE_KEY).union(silver.select(LINE_KEY)))


def order_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders in `silver_lines` whose lines have conflicting values for an order-level field."""
    return keys.find_order_conflicts(read_snapshot(spark, data_dir, "silver_lines"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile `bronze_lines` with `silver_lines` by order date."""
    bronze, silver = (
        read_snapshot(spark, data_dir, name)
        for name in ("bronze_lines", "silver_lines")
    )
    return keys.reconcile_layers(bronze, silver)


def quality_trend_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the delivery check results of each load in `raw_lines` with those of the previous load."""
    return loads.compute_quality_trend(read_snapshot(spark, data_dir, "raw_lines"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late arrivals per load of `raw_lines`: new lines for days that should already have been complete."""
    return loads.count_late_arrivals(read_snapshot(spark, data_dir, "raw_lines"))


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current and superseded records of each file in `raw_lines`."""
    return loads.build_file_lineage(read_snapshot(spark, data_dir, "raw_lines"))


def line_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full version history of each line in `raw_lines`."""
    history = loads.build_version_history(read_snapshot(spark, data_dir, "raw_lines"))
    return write_dataset(
        history, create_scratch_folder(spark, "history").child("line_versions")
    )


def sales_restatement_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly line counts and revenue as of each load in `raw_lines`."""
    return loads.compute_monthly_sales_as_of_loads(
        read_snapshot(spark, data_dir, "raw_lines")
    )


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the row-level changes from merging `raw_increment` into `bronze_lines`."""
    bronze, increment = (
        read_snapshot(spark, data_dir, name)
        for name in ("bronze_lines", "raw_increment")
    )
    return merge_preview.build_change_feed(bronze, increment)


def merge_partition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging `raw_increment` affects each day partition of `bronze_lines`."""
    bronze, increment = (
        read_snapshot(spark, data_dir, name)
        for name in ("bronze_lines", "raw_increment")
    )
    return merge_preview.compute_partition_impact(bronze, increment)


def gold_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both stored gold datasets against the business rules and their source, `silver_lines`."""
    sales, customers = (
        dataset.read() for dataset in publish_gold(spark, data_dir, scratch_lake(spark))
    )
    return _materialize_and_log(
        published.build_consistency_report(
            read_snapshot(spark, data_dir, "silver_lines"), sales, customers
        )
    )


def future_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gold customer rows whose trailing counts include `silver_lines` orders after the reference date."""
    return published.count_future_orders(read_snapshot(spark, data_dir, "silver_lines"))


def order_date_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an order date for each record of `raw_lines` that bronze stores without one."""
    return corrections.recover_order_dates(read_snapshot(spark, data_dir, "raw_lines"))


def spelling_variant_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spellings in `silver_lines` that differ from a more frequent one only in case and whitespace."""
    return corrections.find_spelling_variants(
        read_snapshot(spark, data_dir, "silver_lines")
    )


def postal_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the postal codes in `silver_lines` that lost leading zeros and suggest zero-padded values."""
    return corrections.suggest_postal_code_repairs(
        read_snapshot(spark, data_dir, "silver_lines")
    )


def _materialize_and_log(report: DataFrame) -> DataFrame:
    """Materialize and log the report, so that logging and returning it take a single pass over the data."""
    materialized = materialize(report)
    checks.log_report(materialized)
    return materialized
