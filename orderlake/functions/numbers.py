"""Numeric parsing and monetary aggregates. Invalid values never raise an error, with or without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from orderlake.functions.text import matches

INTEGER = "[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
NON_FINITE_PATTERN = "(?i:nan|[+-]?inf(?:inity)?)"


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint, returning null for invalid input or 64-bit overflow."""
    return when(matches(text, INTEGER), text.try_cast("bigint"))


def parse_amount(text: Column, padding: str = r"\s") -> Column:
    """Parse decimal or scientific notation, NaN or infinity as a double, returning null for invalid input.

    `padding` is the character class ignored at both ends. A plain cast would also accept Java literals
    such as `12d` and `0x1p3`.
    """
    return when(
        matches(
            text, f"{padding}*+(?:{DECIMAL_PATTERN}|{NON_FINITE_PATTERN}){padding}*+"
        ),
        text.try_cast("double"),
    )


def is_finite(amount: Column | str) -> Column:
    """Check that the amount is neither infinite nor NaN, which Spark orders above infinity. Null input returns null."""
    return F.abs(amount) < float("inf")


def finite_or_null(amount: Column | str) -> Column:
    """Replace non-finite amounts with null so that aggregates skip them."""
    return when(is_finite(amount), col(amount) if isinstance(amount, str) else amount)


def round_to_cents(amount: Column) -> Column:
    """Round an amount to cents, treating null as 0."""
    return F.round(coalesce(amount, lit(0.0)), 2)


def sum_revenue(amount: Column | str = "sales") -> Column:
    """Sum the finite amounts and round to cents, returning 0 if there are none."""
    return round_to_cents(F.sum(finite_or_null(amount)))
