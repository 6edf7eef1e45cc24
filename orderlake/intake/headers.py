"""Header checks for incoming files: column names, validation for the bronze load and schema drift."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    explode,
    get,
    lag,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from orderlake.functions.csv_text import fields, strip_bom
from orderlake.functions.names import snake_case_values
from orderlake.functions.reshape import stack_named_rows
from orderlake.schema import CRITICAL_FIELDS, REQUIRED_FIELDS


def with_parsed_header(files_df: DataFrame) -> DataFrame:
    """Add the BOM-stripped `header`, its `raw_names` and their normalised `names`.

    Both arrays are null if the header is empty or has invalid quoting.
    """
    return (
        files_df.withColumn("header", strip_bom("header_text"))
        .withColumn("raw_names", fields(col("header")))
        .withColumn("names", transform("raw_names", snake_case_values))
    )


def has_valid_column_names() -> Column:
    """Check that a file's normalised column names are non-empty and unique. The result is null if `names` is null."""
    return ~array_contains("names", "") & (
        size(array_distinct("names")) == size("names")
    )


def check_header_names(files_df: DataFrame) -> DataFrame:
    """Return each header field with its normalised name, flagging empty and duplicate names."""
    column_name = col("column_name")
    name_count = size(F.filter("names", lambda name: name == column_name))
    return (
        with_parsed_header(files_df)
        .select("file_id", "names", posexplode("raw_names").alias("index", "raw_name"))
        .withColumn("column_name", get("names", "index"))
        .withColumn(
            "problem",
            when(column_name == "", "empty").when(name_count > 1, "collision"),
        )
        .select(
            "file_id",
            (col("index") + 1).alias("column_position"),
            "raw_name",
            "column_name",
            "problem",
        )
    )


def get_file_shapes(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return each file's column count, raw column names and non-empty record count. No types are inferred."""
    return _with_record_count(files_df, records_df).select(
        "file_id",
        "file_path",
        coalesce(array_size("raw_names"), lit(0)).alias("column_count"),
        array_join("raw_names", "|").alias("column_names"),
        col("record_count").alias("row_count"),
    )


def validate_files(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Report whether each file can be loaded into bronze and which checks are skipped because of missing columns."""
    validation_status = (
        when(col("names").isNull(), "no_header")
        .when(~has_valid_column_names(), "bad_names")
        .when(col("missing_columns") != "", "missing_columns")
        .when(col("record_count") == 0, "no_records")
        .otherwise("accepted")
    )
    return (
        _with_record_count(files_df, records_df)
        .withColumns(
            {
                "missing_columns": _missing_columns(REQUIRED_FIELDS),
                "skipped_checks": _missing_columns(CRITICAL_FIELDS),
            }
        )
        .select(
            "file_id",
            validation_status.alias("verdict"),
            "missing_columns",
            "skipped_checks",
            "record_count",
        )
    )


def detect_schema_drift(files_df: DataFrame) -> DataFrame:
    """Return the columns each file adds or removes relative to its feed's previous file with a parseable header."""
    arrival_window = Window.partitionBy("feed").orderBy("loaded_at", "file_id")
    lag_columns = {
        "previous_file_id": lag("file_id").over(arrival_window),
        "previous": lag("names").over(arrival_window),
    }
    changes_by_type = {
        "added": {"changed": array_except("names", "previous")},
        "removed": {"changed": array_except("previous", "names")},
    }
    return (
        with_parsed_header(files_df)
        .filter(col("names").isNotNull())
        .withColumns(lag_columns)
        .select(
            "file_id",
            "feed",
            "previous_file_id",
            stack_named_rows("change_type", changes_by_type),
        )
        .select(
            "file_id",
            explode("changed").alias("column_name"),
            "feed",
            "previous_file_id",
            "change_type",
        )
        .filter("column_name != ''")
    )


def _missing_columns(expected_columns: Iterable[str]) -> Column:
    expected_array = lit(sorted(expected_columns))
    return array_join(
        coalesce(array_except(expected_array, "names"), expected_array), ","
    )


def _with_record_count(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    counts_df = (
        records_df.filter("record_text != ''")
        .groupBy("file_id")
        .agg(count("*").alias("record_count"))
    )
    return (
        with_parsed_header(files_df)
        .join(counts_df, "file_id", "left")
        .fillna({"record_count": 0})
    )
