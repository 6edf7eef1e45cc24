"""Normalisation of source headers to snake_case column names."""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, lit, lower, regexp_extract_all

# Matches one word of a header. Words end at any character other than an ASCII letter or digit, and at camelCase boundaries.
_WORD_PATTERN = "[A-Z]+[a-z0-9]*|[a-z0-9]+"


class ColumnNameError(ValueError):
    """Raised when header names are empty or duplicated after normalisation."""


def to_snake_case(name: str) -> str:
    """Convert a name to snake_case: `Row ID`, `rowID` and ` Row.ID` all become `row_id`."""
    return "_".join(re.findall(_WORD_PATTERN, name)).lower()


def snake_case_values(name: Column) -> Column:
    """Convert a column's values to snake_case using the same rules as `to_snake_case`."""
    return lower(array_join(regexp_extract_all(name, lit(_WORD_PATTERN), 0), "_"))


def normalize_header(raw_names: Sequence[str]) -> list[str]:
    """Normalise all header names, raising `ColumnNameError` if any result is empty or duplicated."""
    normalised_names = [to_snake_case(name) for name in raw_names]
    name_counts = Counter(normalised_names)
    invalid_names = [
        raw_name
        for raw_name, name in zip(raw_names, normalised_names)
        if not name or name_counts[name] > 1
    ]
    if invalid_names:
        raise ColumnNameError(
            f"these names are empty or equal once normalised: {invalid_names}"
        )
    return normalised_names


def with_snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name in one projection."""
    return df.toDF(*normalize_header(df.columns))
