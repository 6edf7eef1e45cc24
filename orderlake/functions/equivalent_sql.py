"""Parsing and cleaning rules in DuckDB SQL, used to build each package's reference queries.

The SQL favours readability over scalability. It never runs in a job; the tests compare job output against it.
"""

from collections.abc import Iterable

from orderlake.schema import DATE_FIELDS, DAY_PARTITION_COLUMNS, LINE_VALUES

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
WINDOW_STARTS = {
    "last_month": "2018-11-30",
    "last_6_months": "2018-07-03",
    "last_12_months": "2017-12-30",
}
DAY_PARTS_OF_ORDER_DATE = "year(order_date)::INT AS order_year, month(order_date)::INT AS order_month, day(order_date)::INT AS order_day"
_TRIMMED_FIELDS = (
    "country",
    "state",
    "city",
    "segment",
    "category",
    "sub_category",
    "product_name",
)


def parse_day_first_date(expr: str) -> str:
    """Build SQL that parses a date in exactly dd/MM/yyyy format, returning null for invalid input."""
    has_valid_format = f"regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND right({expr}, 4) <> '0000'"
    return (
        f"CASE WHEN {has_valid_format} THEN try_strptime({expr}, '%d/%m/%Y')::DATE END"
    )


def parse_amount(expr: str) -> str:
    """Build SQL that parses a number, NaN or infinity, returning null for invalid input."""
    trimmed_expr = rf"regexp_replace({expr}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')"
    is_numeric = f"regexp_full_match({trimmed_expr}, '(?i){NUMBER_PATTERN}|nan|[+-]?inf(inity)?')"
    return f"CASE WHEN {is_numeric} THEN try_cast({trimmed_expr} AS DOUBLE) END"


def finite_or_null(expr: str) -> str:
    """Build SQL that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def sum_revenue(expr: str = "sales") -> str:
    """Build SQL that sums the finite values and rounds to cents, returning 0 if there are none."""
    return f"round(coalesce(sum({finite_or_null(expr)}), 0), 2)"


def standardise_text(column_name: str) -> str:
    """Build SQL that applies the silver standardisation rules to a string column."""
    expr = (
        f"trim({column_name}, ' ')" if column_name in _TRIMMED_FIELDS else column_name
    )
    expr = _upper_case(expr) if column_name == "country" else expr
    return rf"regexp_replace({expr}, '[,\t\r\n]', ' ', 'g')"


def order_by_desc(columns: Iterable[str]) -> str:
    """Build an ORDER BY list that sorts by each column descending, with nulls last."""
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns)


def window_counts(expr: str, prefix: str) -> str:
    """Build SQL that counts the distinct values of `expr` in each gold recency window and over all time."""
    count_exprs = [
        f"count(DISTINCT {expr}) FILTER (order_date >= DATE '{start_date}') AS {prefix}_{name}"
        for name, start_date in WINDOW_STARTS.items()
    ]
    return ", ".join([*count_exprs, f"count(DISTINCT {expr}) AS {prefix}_all_time"])


def bronze_rows(records_table: str) -> str:
    """Build a query that converts raw records to the bronze schema, with record_id as the last column."""
    value_exprs = [
        parse_day_first_date(name) if name in DATE_FIELDS else f"nullif({name}, '')"
        for name in LINE_VALUES
    ]
    typed_columns = ", ".join(
        f"{expr} AS {name}" for expr, name in zip(value_exprs, LINE_VALUES)
    )
    return f"""
        SELECT * EXCLUDE (record_id), {DAY_PARTS_OF_ORDER_DATE}, record_id
        FROM (SELECT row_id, {typed_columns}, file_path, loaded_at AS execution_datetime, record_id FROM {records_table})"""


def cleaned_lines(bronze_table: str) -> str:
    """Build a query that parses the sales amount and standardises the string columns of bronze lines."""
    text_columns = ", ".join(
        f"{standardise_text(name)} AS {name}"
        for name in LINE_VALUES
        if name not in (*DATE_FIELDS, "sales")
    )
    return f"SELECT * REPLACE ({text_columns}, {parse_amount('sales')} AS sales) FROM {bronze_table}"


def gold_customers(silver_table: str) -> str:
    """Build a query that aggregates silver lines into gold customer rows."""
    return f"""
        SELECT customer_id, string_split(customer_name, ' ')[1] AS customer_first_name,
               string_split(customer_name, ' ')[2] AS customer_last_name, nullif(segment, '') AS segment, country,
               {window_counts("order_id", "orders")}
        FROM {silver_table} GROUP BY 1, 2, 3, 4, 5"""


def _upper_case(expr: str) -> str:
    """Build SQL that upper-cases text, expanding sharp s and Latin ligatures first as DuckDB maps case one-to-one."""
    for letter in "ßﬀﬁﬂﬃﬄﬅﬆ":
        expr = f"replace({expr}, '{letter}', '{letter.upper()}')"
    return f"upper({expr})"


LATEST_LINE_ORDERING = order_by_desc(
    ("execution_datetime", *LINE_VALUES, *DAY_PARTITION_COLUMNS)
)
