"""Quarantine the silver lines that fail a quality check."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlake.functions.text import concat_matching_names
from orderlake.quality.checks import has_non_positive_sales, ships_before_order
from orderlake.schema import ID_FIELDS
from orderlake.sources.datasets import write_dataset


def with_failure_reasons(lines: DataFrame) -> DataFrame:
    """Add `reasons`, the comma-separated names of all checks that the line fails, empty for a valid line."""
    checks = {
        "ship_before_order": ships_before_order(),
        "non_positive_sales": has_non_positive_sales(),
        **{f"null_{name}": col(name).isNull() for name in ID_FIELDS},
    }
    return lines.withColumn("reasons", concat_matching_names(checks))


def quarantine_lines(
    lines: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Write each line to either the valid or the quarantine table, and return the quarantined lines with reasons."""
    checked_lines = with_failure_reasons(lines)
    write_dataset(checked_lines.filter("reasons = ''").drop("reasons"), valid_path)
    return write_dataset(checked_lines.filter("reasons != ''"), quarantine_path)
