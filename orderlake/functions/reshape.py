"""Unpivoting from wide to long format."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct


def stack_named_rows(
    label_col: str, fields_by_label: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator expression that emits one row per entry: its label in `label_col`, followed by its fields.

    Reports use this to compute all their metrics in a single aggregation and still return one row per metric.
    """
    structs = [
        struct(
            lit(label).alias(label_col),
            *(value.alias(field_name) for field_name, value in fields.items())
        )
        for label, fields in fields_by_label.items()
    ]
    return inline(array(*structs))
