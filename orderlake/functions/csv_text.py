"""Strict RFC 4180 validation and parsing of CSV records in a string column.

Spark's CSV reader is permissive: it does not report invalid quoting or a record's field count.
All regex quantifiers below are possessive, so matching takes linear time and constant stack space for any input length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from orderlake.functions.text import matches

QUOTED_FIELD = '"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'{QUOTED_FIELD}|[^",\r\n]*+'
_RECORD = f"(?:{_FIELD})(?:,(?:{_FIELD}))*+"


def strip_bom(text: Column | str) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add to a file."""
    return regexp_replace(text, r"\A\uFEFF", "")


def is_well_formed(record: Column) -> Column:
    """Check that the record is non-empty and each field is either unquoted or fully quoted with inner quotes doubled."""
    return (record != "") & matches(record, _RECORD)


def count_fields(record: Column) -> Column:
    """Return the record's field count, or null if the record is malformed."""
    stripped_record = when(
        record.contains('"'), regexp_replace(record, '"[^"]*+"', "")
    ).otherwise(record)
    delimiter_count = octet_length(stripped_record) - octet_length(
        replace(stripped_record, lit(","))
    )
    return when(is_well_formed(record), delimiter_count + 1)


def fields(record: Column) -> Column:
    """Parse the record into an array of unquoted fields, or null if the record is malformed."""
    return when(is_well_formed(record), split_fields(record))


def split_fields(record: Column) -> Column:
    """Parse the record like `fields`, but without validation. The record must be well-formed."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner_text = field.substr(lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(field)
