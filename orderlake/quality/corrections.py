"""Suggested corrections for values that the pipeline nulls out or leaves inconsistent. Stored data is not modified."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from orderlake.functions.aggregates import max_by_weight
from orderlake.functions.dates import ISO_DATE_FORMAT, parse_date
from orderlake.functions.text import is_non_blank, matches
from orderlake.operators.joins import join_nulls_equal, lookup
from orderlake.schema import LINE_KEY
from orderlake.sources.scratch import materialize

# Reports group by these columns, so each spelling variant produces a separate group.
DIMENSIONS = (
    "ship_mode",
    "segment",
    "country",
    "state",
    "city",
    "category",
    "sub_category",
)

_DATE_WITH_OPTIONAL_TIME_PATTERN = (
    r"\A\s*+([0-9/-]++)(?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?\s*+\z"
)
_UNPADDED_DIGIT_PATTERN = "(?<![0-9])([0-9])(?=/)"


def recover_order_dates(records: DataFrame) -> DataFrame:
    """Suggest a `recovered_date` for each raw record whose order date fails strict parsing.

    `method` is 'other_format' if lenient parsing succeeds (surrounding whitespace, unpadded digits, ISO format or a
    time suffix), else 'same_order' if imputed from the order's most frequent date, or null if there is no suggestion.
    """
    raw_date = col("order_date")
    parsed_date = col("day")
    parsed_records = records.select(
        "record_id", LINE_KEY, "order_id", raw_date, parse_date(raw_date).alias("day")
    )
    reparsed_records = materialize(
        parsed_records.filter(parsed_date.isNull()).withColumn(
            "day", _parse_date_lenient(raw_date)
        )
    )
    unresolved_orders = materialize(
        reparsed_records.filter(parsed_date.isNull() & is_non_blank("order_id"))
        .select("order_id")
        .distinct()
    )
    date_counts = (
        lookup(parsed_records, unresolved_orders, ["order_id"], "left_semi")
        .groupBy("order_id", "day")
        .count()
    )
    modal_dates = materialize(
        date_counts.groupBy("order_id").agg(
            max_by_weight("day", "count").alias("usual_day")
        )
    )
    method = when(parsed_date.isNotNull(), "other_format").when(
        col("usual_day").isNotNull(), "same_order"
    )
    recovery_columns = {
        "recovered_date": coalesce("day", "usual_day"),
        "method": method,
    }
    return (
        lookup(reparsed_records, modal_dates, ["order_id"], "left")
        .withColumns(recovery_columns)
        .drop("day", "usual_day")
    )


def find_spelling_variants(
    lines: DataFrame, columns: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return each `spelling` that differs only in case or whitespace from its most frequent form, `standard`."""
    normalised = trim(regexp_replace(lower("spelling"), r"[\s\p{Z}]+", " "))
    value_counts = (
        lines.unpivot([], list(columns), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .count()
    )
    spellings = materialize(value_counts.withColumn("folded", normalised)).filter(
        "folded != ''"
    )
    canonical_spellings = spellings.groupBy("column_name", "folded").agg(
        max_by_weight("spelling", "count").alias("standard")
    )
    variants = lookup(spellings, canonical_spellings, ["column_name", "folded"]).filter(
        "spelling != standard"
    )
    return variants.select(
        "column_name", "spelling", col("count").alias("line_count"), "standard"
    )


def suggest_postal_code_repairs(lines: DataFrame) -> DataFrame:
    """Return all-digit postal codes shorter than their country's most common length, e.g. after a numeric cast.

    `repaired_code` restores the leading zeros, and `seen_in_city` flags whether that code occurs in the same city.
    """
    location_keys = ["country", "city"]
    code_length = length("postal_code")
    code_counts = materialize(
        lines.groupBy(*location_keys, "postal_code").agg(count("*").alias("line_count"))
    )
    code_counts = code_counts.filter(
        is_non_blank("country") & matches(col("postal_code"), "[0-9]++")
    )
    length_counts = code_counts.groupBy("country", code_length.alias("width")).agg(
        F.sum("line_count").alias("lines")
    )
    modal_lengths = materialize(
        length_counts.groupBy("country").agg(
            max_by_weight("width", "lines").alias("width")
        )
    )
    short_codes = lookup(code_counts, modal_lengths, ["country"]).filter(
        code_length < col("width")
    )
    repaired_codes = short_codes.select(
        *code_counts.columns,
        lpad("postal_code", col("width"), "0").alias("repaired_code")
    )
    known_codes = code_counts.select(
        *location_keys,
        col("postal_code").alias("repaired_code"),
        lit(True).alias("seen_in_city")
    )
    return join_nulls_equal(
        repaired_codes, known_codes, [*location_keys, "repaired_code"], "left"
    ).fillna({"seen_in_city": False})


def _parse_date_lenient(raw_date: Column) -> Column:
    date_text = regexp_extract(raw_date, _DATE_WITH_OPTIONAL_TIME_PATTERN, 1)
    return coalesce(
        parse_date(regexp_replace(date_text, _UNPADDED_DIGIT_PATTERN, "0$1")),
        parse_date(date_text, ISO_DATE_FORMAT),
    )
