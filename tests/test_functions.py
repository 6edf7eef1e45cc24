"""Tests for column expressions on hand-picked values. Names and malformed text are synthetic."""

import csv
import io
from datetime import date, datetime, timedelta, timezone
from itertools import product
from math import inf, nan

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from orderlake.functions import csv_text
from orderlake.functions.aggregates import max_by_weight
from orderlake.functions.dates import parse_date, run_timestamp
from orderlake.functions.names import (
    ColumnNameError,
    to_snake_case,
    normalize_header,
    snake_case_values,
)
from orderlake.functions.numbers import parse_amount, parse_integer, sum_revenue
from orderlake.functions.text import split_full_name, standardise_text
from tests.comparison import assert_same_rows

HEADER_NAMES = {
    "Row ID": "row_id",
    " Row.ID": "row_id",
    "Sub-Category": "sub_category",
    "customerID": "customer_id",
    "HTTPServer": "httpserver",
    "line2Total": "line2_total",
    "__a__b__": "a_b",
    "Año": "a_o",
    "%": "",
}


def assert_maps(spark, column_fn, expected):
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert_same_rows(input_df.select("text", column_fn(col("text"))), expected.items())


def test_snake_case_is_consistent_for_column_names_and_values(spark):
    assert {name: to_snake_case(name) for name in HEADER_NAMES} == HEADER_NAMES
    assert_maps(spark, snake_case_values, HEADER_NAMES)


@given(st.text())
def test_to_snake_case_is_idempotent(name):
    assert to_snake_case(to_snake_case(name)) == to_snake_case(name)


@pytest.mark.parametrize("header", [["Order ID", "order-id"], ["Sales", "%"]])
def test_normalize_header_rejects_duplicate_or_empty_names(header):
    with pytest.raises(ColumnNameError):
        normalize_header(header)


def test_parse_date_requires_exact_format_and_valid_date(spark):
    invalid_inputs = [
        "8/11/2017",
        "31/02/2018",
        "29/02/2019",
        "2018-01-02",
        " 08/11/2017",
        "08/11/2017\n",
        "",
        None,
    ]
    valid_cases = {"08/11/2017": date(2017, 11, 8), "29/02/2020": date(2020, 2, 29)}
    assert_maps(spark, parse_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_date_with_custom_formats(spark):
    expected = {"11.08.2017": date(2017, 11, 8), "11x08x2017": None}
    assert_maps(spark, lambda text: parse_date(text, "MM.dd.yyyy"), expected)
    with pytest.raises(ValueError):
        parse_date(col("text"), "d MMM yy")


def test_run_timestamp_is_in_utc(spark):
    noon = datetime(2019, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(run_timestamp(noon)).first()[0] == datetime(
        2019, 1, 1, 10
    )


def test_parse_amount(spark):
    valid_cases = {
        "12.5": 12.5,
        " 7\t": 7.0,
        "-1E2": -100.0,
        ".5": 0.5,
        "nan": nan,
        "-Inf": -inf,
        "1e999": inf,
    }
    assert_maps(
        spark,
        parse_amount,
        valid_cases | dict.fromkeys(["12,5", "$3", "12d", "0x1p3", ".", "", None]),
    )


def test_parse_integer(spark):
    valid_cases = {"+7": 7, "007": 7, str(-(2**63)): -(2**63)}
    assert_maps(
        spark,
        parse_integer,
        valid_cases | dict.fromkeys([str(2**63), " 7", "7.0", "٧"]),
    )


def test_sum_revenue_ignores_non_finite_values(spark):
    amounts_df = spark.createDataFrame(
        [(1.004,), (-0.5,), (nan,), (inf,), (None,)], "sales double"
    )
    assert amounts_df.agg(sum_revenue()).first()[0] == 0.5
    assert amounts_df.limit(0).agg(sum_revenue()).first()[0] == 0


def test_text_is_trimmed_before_separators_are_replaced(spark):
    assert_maps(
        spark,
        lambda text: standardise_text(text, "city"),
        {"\t a ,\n": "  a   ", " a ": "a", "": "", None: None},
    )
    assert_maps(
        spark,
        lambda text: standardise_text(text, "country"),
        {" groß,land": "GROSS LAND"},
    )
    assert_maps(
        spark, lambda text: standardise_text(text, "order_id"), {" o,1 ": " o 1 "}
    )


def test_full_name_splits_on_single_spaces(spark):
    expected = {
        "Ann Lee": ["Ann", "Lee", None],
        "Mo": ["Mo", None, None],
        "A  B": ["A", "", "B"],
        " X Y": ["", "X", "Y"],
        "A B C D": ["A", "B", "C D"],
        "": ["", None, None],
        None: [None, None, None],
    }
    assert_maps(spark, lambda name: array(*split_full_name(name)), expected)


def test_max_by_weight_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame(
        [(None, 9), ("c", 2), ("b", 2), ("a", 1), ("0", None)],
        "value string, weight int",
    )
    assert df.agg(max_by_weight("value", "weight")).first()[0] == "b"


def test_csv_fields_parses_csv_writer_output(spark):
    valid_cases = {}
    for values in product(["", "a", ",", '"', '","', "\r\n", "é\\"], repeat=3):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(values)
        valid_cases[buffer.getvalue().removesuffix("\r\n")] = list(values)
    malformed_cases = dict.fromkeys(
        ["", '"open', 'a"b', '"a"b', '"a\\"b"', "a\nb", "a\n"]
    )
    assert_maps(spark, csv_text.fields, valid_cases | malformed_cases)
    assert_maps(
        spark, csv_text.count_fields, dict.fromkeys(valid_cases, 3) | malformed_cases
    )


def test_count_fields_handles_very_long_records(spark):
    long_field = '"' + 'x"",' * 100_000 + '"'
    many_fields = '"a",' * 100_000
    assert_maps(
        spark,
        csv_text.count_fields,
        {long_field: 1, many_fields: 100_001, long_field[:-1]: None},
    )
