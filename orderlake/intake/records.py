"""Validate CSV record structure, infer column types, and combine files with different schemas into one table."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    map_from_entries,
    nullif,
    posexplode,
    signum,
    to_json,
    transform,
    when,
)

from orderlake.functions.csv_text import (
    count_fields,
    fields,
    is_well_formed,
    split_fields,
)
from orderlake.functions.dates import ISO_DATE_FORMAT, parse_date
from orderlake.functions.numbers import DECIMAL_PATTERN, parse_integer
from orderlake.functions.text import empty_to_null, matches
from orderlake.intake.headers import (
    has_valid_column_names,
    check_header_names,
    with_parsed_header,
)
from orderlake.operators.joins import lookup
from orderlake.schema import DATE_FIELDS, EXTRA_FIELDS_COLUMN, LINE_FIELDS, LINE_KEY
from orderlake.sources.datasets import write_dataset

log = logging.getLogger(__name__)

# Always present in the combined table, even if no source file contains them.
EXPECTED_COLUMNS = (*LINE_FIELDS, "quantity", "discount")


def with_error_reason(files: DataFrame, records: DataFrame) -> DataFrame:
    """Add the file's column `names`, field counts and an error `reason` (null if structurally valid) to each record."""
    text = col("record_text")
    expected_count = col("expected_fields")
    actual_count = col("found_fields")
    # Reference `actual_count` only once: a filter on `reason` re-parses the record for every reference.
    error_index = coalesce(
        signum(actual_count - expected_count).cast("int") + 1, lit(3)
    )
    reason = (
        when(expected_count.isNull(), "no_header")
        .when(text == "", "empty")
        .when(text == col("header"), "repeated_header")
        .otherwise(
            get(
                lit(["too_few_fields", None, "too_many_fields", "bad_quoting"]),
                error_index,
            )
        )
    )
    return (
        lookup(
            records,
            with_parsed_header(files).select("file_id", "header", "names"),
            ["file_id"],
            "left",
        )
        .withColumns(
            {"expected_fields": array_size("names"), "found_fields": count_fields(text)}
        )
        .select(
            "record_id",
            "file_id",
            reason.alias("reason"),
            expected_count,
            actual_count,
            text,
            "names",
        )
    )


def quarantine_records(
    files: DataFrame, records: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write each record to either the accepted or quarantine path; return the quarantined ones with reason and text."""
    validated = with_error_reason(files, records).drop("names")
    write_dataset(
        validated.filter("reason IS NULL").select(
            "record_id", "file_id", "record_text"
        ),
        accepted_path,
    )
    return write_dataset(validated.filter("reason IS NOT NULL"), quarantine_path)


def column_types(files: DataFrame, records: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column in each file, using all records with the expected field count."""
    value = col("value")
    int_value = col("integer")
    type_checks = {
        "int": int_value.isNotNull() & int_value.between(-(2**31), 2**31 - 1),
        "bigint": int_value.isNotNull(),
        "double": matches(value, f"{DECIMAL_PATTERN}|NaN"),
        "date": parse_date(value, ISO_DATE_FORMAT).isNotNull(),
        "boolean": matches(value, "(?i:true|false)"),
    }
    narrowest_type = coalesce(
        *(when(bool_and(check), type_name) for type_name, check in type_checks.items())
    )
    column_counts = with_parsed_header(files).select(
        "file_id", array_size("raw_names").alias("width")
    )
    complete_fields = when(array_size("fields") == col("width"), col("fields"))
    inferred_types = (
        lookup(records, column_counts, ["file_id"])
        .withColumn("fields", fields(col("record_text")))
        .select("file_id", posexplode(complete_fields).alias("index", "value"))
        .filter(value != "")
        .withColumn("integer", parse_integer(value))
        .groupBy("file_id", (col("index") + 1).alias("column_position"))
        .agg(narrowest_type.alias("inferred_type"), count("*").alias("value_count"))
    )
    header_columns = check_header_names(files).select(
        "file_id", "column_position", "raw_name"
    )
    typed_columns = header_columns.join(
        inferred_types, ["file_id", "column_position"], "left"
    )
    return typed_columns.fillna({"inferred_type": "string", "value_count": 0})


def column_positions(columns: Sequence[str]) -> Column:
    """Return the zero-based index of each column in a file's `names`, or -1 if it is missing."""
    return transform(
        lit(list(columns)), lambda name: (array_position("names", name) - 1).cast("int")
    )


def extract_typed_fields(
    columns: Sequence[str], text_keys: bool = False
) -> list[Column]:
    """Extract `columns` from a record's `fields` using its file's `positions`, parsing the key and date fields."""
    parsers = {
        LINE_KEY: empty_to_null if text_keys else parse_integer,
        **dict.fromkeys(DATE_FIELDS, parse_date),
    }
    raw_values = (
        get("fields", col("positions")[index]) for index in range(len(columns))
    )
    return [
        parsers.get(name, empty_to_null)(raw_value).alias(name)
        for name, raw_value in zip(columns, raw_values)
    ]


def combine_files(
    files: DataFrame,
    records: DataFrame,
    expected_columns: Sequence[str] = EXPECTED_COLUMNS,
    file_columns: Sequence[str] = ("file_path",),
    max_extra_columns: int = 100,
    text_keys: bool = False,
) -> DataFrame:
    """Combine the parseable records of all files into one table, matching columns by normalised name.

    Short records are padded with nulls and fields beyond the header are dropped. Every named field is preserved,
    regardless of the number of distinct names: in addition to `expected_columns`, the `max_extra_columns` names found
    in the most files become columns, and the rest go into `EXTRA_FIELDS_COLUMN`. A name that collides with a reserved
    column gets a trailing underscore, which normalised names never have. Non-integer keys become null, unless
    `text_keys` is set to keep all keys as strings.
    """
    valid_files = with_parsed_header(files).filter(has_valid_column_names())
    extras = (
        valid_files.select(explode("names").alias("name"))
        .filter(~col("name").isin(*expected_columns))
        .groupBy("name")
    )
    top_extra_names = [
        row.name
        for row in extras.count()
        .orderBy(desc("count"), "name")
        .take(max_extra_columns + 1)
    ]
    columns = [*expected_columns, *sorted(top_extra_names[:max_extra_columns])]
    metadata_cols = ("record_id", *file_columns)
    data_cols = extract_typed_fields(
        [
            f"{name}_" if name in (*metadata_cols, EXTRA_FIELDS_COLUMN) else name
            for name in columns
        ],
        text_keys,
    )
    if len(top_extra_names) > max_extra_columns:
        data_cols.append(_extra_fields_to_json(columns).alias(EXTRA_FIELDS_COLUMN))
    file_schemas = valid_files.select(
        "file_id", *file_columns, "names", column_positions(columns).alias("positions")
    )
    return (
        lookup(records, file_schemas, ["file_id"])
        .filter(is_well_formed(col("record_text")))
        .withColumn("fields", split_fields(col("record_text")))
        .select(*metadata_cols, *data_cols)
    )


def summarize_skipped_input(files: DataFrame, records: DataFrame) -> DataFrame:
    """Report the input that `combine_files` skips, with a `skipped_records` count per `file_id` and `reason`."""
    text = col("record_text")
    record_error = when(text == "", "empty_record").when(
        ~is_well_formed(text), "bad_quoting"
    )
    file_error = when(col("names").isNull(), "no_header").when(
        ~has_valid_column_names(), "bad_names"
    )
    reason = when(col("header").isNull(), "unknown_file").otherwise(
        coalesce(file_error, "record_fault")
    )
    return (
        records.groupBy("file_id", record_error.alias("record_fault"))
        .count()
        .join(with_parsed_header(files), "file_id", "full")
        .groupBy("file_id", "file_path", reason.alias("reason"))
        .agg(F.sum(coalesce("count", lit(0))).alias("skipped_records"))
        .filter("reason IS NOT NULL")
    )


def ingest_files(
    files: DataFrame, records: DataFrame, table_path: str, report_path: str
) -> DataFrame:
    """Write the combined table and the skipped-input report, log a summary of the report, and return the table."""
    table = write_dataset(combine_files(files, records), table_path)
    report = write_dataset(summarize_skipped_input(files, records), report_path)
    for reason, file_count, skipped_count in (
        report.groupBy("reason").agg(count("*"), F.sum("skipped_records")).collect()
    ):
        log.warning(
            "skipped %d records in %d files: %s; see %s",
            skipped_count,
            file_count,
            reason,
            report_path,
        )
    return table


def _extra_fields_to_json(columns: Sequence[str]) -> Column:
    """Return a record's non-empty fields that are not in `columns` as a JSON object, or null if there are none."""

    def is_extra_field(entry: Column) -> Column:
        return (entry["fields"] != "") & ~entry["names"].isin(*columns)

    return nullif(
        to_json(
            map_from_entries(F.filter(arrays_zip("names", "fields"), is_extra_field))
        ),
        lit("{}"),
    )
