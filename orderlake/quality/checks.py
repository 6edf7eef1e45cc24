"""Data quality checks for the bronze, silver and gold layers.

A report has one row per check: layer, check_name, column_name, failed_rows, total_rows and passed. All checks in a
report run in a single pass over the data. Checks on missing columns are skipped, and failures only log a warning.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnan,
    lit,
    struct,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from orderlake.functions.aggregates import total
from orderlake.functions.text import matches
from orderlake.schema import CRITICAL_FIELDS, DATE_FIELDS, ID_FIELDS, LINE_KEY

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Check:
    """A named check on one column. `failures` is the aggregate expression that counts failing rows."""

    name: str
    column: str
    failures: Column


def is_missing(column_name: str, data_type: DataType = StringType()) -> Column:
    """Return whether the value is null, empty or NaN (numeric or string). Whitespace-only strings are not missing."""
    value = col(column_name)
    if data_type == StringType():
        return value.isNull() | matches(value, "| *(?i:nan) *")
    if data_type in (FloatType(), DoubleType()):
        return value.isNull() | isnan(value)
    return value.isNull()


def ships_before_order() -> Column:
    """Return whether the ship date precedes the order date, or null if either date is null."""
    return col("ship_date") < col("order_date")


def has_non_positive_sales() -> Column:
    """Return whether the sales amount is zero or negative. NaN evaluates to false."""
    return col("sales") <= 0


def count_excess_rows(key: str) -> Column:
    """Return an aggregate of the row count minus the distinct key count. Every null key counts as excess."""
    return count("*") - count_distinct(key)


def bronze_report(records: DataFrame) -> DataFrame:
    """Check raw records for duplicate or null row_ids and missing critical fields, and log their columns."""
    log.info(
        "bronze columns (%d): %s", len(records.columns), ", ".join(records.columns)
    )
    dtypes = {field.name: field.dataType for field in records.schema}
    checks = []
    if LINE_KEY in dtypes:
        checks += [
            Check("duplicate_key", LINE_KEY, count_excess_rows(LINE_KEY)),
            _null_key_check(LINE_KEY),
        ]
    checks += [
        Check("missing_value", c, count_if(is_missing(c, dtypes[c])))
        for c in CRITICAL_FIELDS
        if c in dtypes
    ]
    return run_checks(records, "bronze", checks)


def silver_report(lines: DataFrame) -> DataFrame:
    """Check cleaned lines for ship dates before order dates, non-positive sales and null IDs."""
    available_columns = set(lines.columns)
    checks = []
    if available_columns.issuperset(DATE_FIELDS):
        checks.append(
            Check("ship_before_order", "ship_date", count_if(ships_before_order()))
        )
    if "sales" in available_columns:
        checks.append(
            Check("non_positive_sales", "sales", count_if(has_non_positive_sales()))
        )
    checks += [_null_key_check(name) for name in ID_FIELDS if name in available_columns]
    return run_checks(lines, "silver", checks)


def gold_report(df: DataFrame, layer: str, key: str) -> DataFrame:
    """Count duplicated key values and rows with a null key, order ID or customer ID in a gold dataset."""
    has_null_id = col(key).isNull()
    for name in ("order_id", "customer_id"):
        if name in df.columns:
            has_null_id |= col(name).isNull()
    key_counts = df.groupBy(key).agg(
        count("*").alias("rows"), count_if(has_null_id).alias("null_rows")
    )
    checks = [
        Check("duplicate_key", key, count_if(col("rows") > 1)),
        Check("null_key", key, total("null_rows")),
    ]
    return run_checks(key_counts, layer, checks, total_rows=total("rows"))


def run_checks(
    df: DataFrame, layer: str, checks: Sequence[Check], total_rows: Column | None = None
) -> DataFrame:
    """Evaluate the checks in a single aggregation. `total_rows` overrides the row count for pre-aggregated input."""
    results = array(
        *(
            struct(lit(check.name), lit(check.column), check.failures)
            for check in checks
        )
    )
    metrics = df.agg(
        results.cast(
            "array<struct<check_name: string, column_name: string, failed_rows: bigint>>"
        ).alias("results"),
        (count("*") if total_rows is None else total_rows).alias("total_rows"),
    )
    report = metrics.select(lit(layer).alias("layer"), inline("results"), "total_rows")
    return report.withColumn("passed", col("failed_rows") == 0)


def log_report(report: DataFrame) -> list[Row]:
    """Log each check result, with failures as warnings, and return the rows. Reports are small enough to collect."""
    results = report.collect()
    for row in results:
        level = logging.INFO if row.passed else logging.WARNING
        check_label = f"{row.layer} check {row.check_name} on {row.column_name}"
        log.log(
            level,
            "%s: %d of %d rows fail",
            check_label,
            row.failed_rows,
            row.total_rows,
        )
    return results


def _null_key_check(column_name: str) -> Check:
    return Check("null_key", column_name, count_if(col(column_name).isNull()))
