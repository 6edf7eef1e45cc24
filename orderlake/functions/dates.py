"""Strict date parsing, date parts and the run timestamp."""

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    lit,
    month,
    substring,
    trunc,
    try_to_date,
    when,
)

from orderlake.functions.text import matches
from orderlake.schema import DAY_PARTITION_COLUMNS

# Date format used in the source files.
DAY_FIRST_FORMAT = "dd/MM/yyyy"
ISO_DATE_FORMAT = "yyyy-MM-dd"


def date_format_to_regex(date_format: str) -> str:
    """Convert a numeric date format to a regex. The regex checks the format only, not that the date is valid."""
    if sorted(re.findall(r"d+|M+|y+|[A-Za-z]", date_format)) != ["MM", "dd", "yyyy"]:
        raise ValueError(
            f"a date format consists of dd, MM, yyyy and separators, not {date_format!r}"
        )
    return re.sub("[dMy]", "[0-9]", re.escape(date_format))


def parse_date(text: Column, date_format: str = DAY_FIRST_FORMAT) -> Column:
    """Parse a date in exactly `date_format`, returning null for invalid input, including year 0."""
    parsed_date = when(
        matches(text, date_format_to_regex(date_format)), try_to_date(text, date_format)
    )
    year = substring(text, date_format.index("yyyy") + 1, 4)
    return when(year != "0000", parsed_date)


def day_parts(date_col: Column | str = "order_date") -> dict[str, Column]:
    """Return the year, month and day partition columns of a date, for use with `withColumns`."""
    return dict(
        zip(
            DAY_PARTITION_COLUMNS,
            (F.year(date_col), month(date_col), dayofmonth(date_col)),
        )
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(date_col) * 12 + month(date_col)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def run_timestamp(run_time: datetime | None = None) -> Column:
    """Return a `timestamp_ntz` literal, defaulting to the current UTC time.

    Using a literal keeps the value constant across all actions and task retries in a run.
    """
    run_time = run_time or utc_now()
    if run_time.tzinfo:
        run_time = run_time.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(run_time.isoformat()).cast("timestamp_ntz")
