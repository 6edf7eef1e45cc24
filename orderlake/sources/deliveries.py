"""Batch and streaming readers for delivered CSV files of order lines."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orderlake.functions.csv_text import QUOTED_FIELD
from orderlake.functions.dates import DAY_FIRST_FORMAT
from orderlake.functions.names import normalize_header
from orderlake.functions.text import empty_to_null, matches
from orderlake.schema import LINE_FIELDS, LINE_KEY, POSITION_COLUMN
from orderlake.sources.csv_files import DOUBLED_QUOTES
from orderlake.sources.scratch import materialize

# Keys, dates and amounts are read as strings so that they can be parsed strictly, and postal codes keep their
# leading zeros. Only files that were re-published from an archive of earlier loads have the first three columns.
DECLARED_TYPES = {
    "record_id": LongType(),
    "file_path": StringType(),
    "loaded_at": TimestampNTZType(),
    **dict.fromkeys(LINE_FIELDS, StringType()),
}

_CORRUPT_RECORD_COLUMN = "_misshapen_record"
_SCREENING_HINT = (
    "set csv.screen_files to load the sound records and leave out the broken ones"
)


class MalformedDeliveryError(ValueError):
    """Raised when delivered files cannot be read without losing or merging order lines."""


@dataclass(frozen=True)
class DeliveryFormat:
    """CSV format settings for delivered files. Quotes inside a quoted field are escaped by doubling.

    A file with line breaks inside quoted fields is read by a single task; other files are split by size.
    `multi_line` treats every file as multiline, which skips the detection scan.
    `infer_types` infers the types of undeclared columns at the cost of an extra pass. `column_types` declares
    extra columns or overrides a declared one, by snake-case name and SQL type, as in `{"quantity": "int"}`.
    `screen_files` allows files to have different headers, and skips unusable files and malformed records.
    """

    delimiter: str = ","
    date_format: str = DAY_FIRST_FORMAT
    multi_line: bool = False
    infer_types: bool = False
    column_types: Mapping[str, str] = field(default_factory=dict)
    screen_files: bool = False

    def __post_init__(self) -> None:
        is_default_format = (self.delimiter, self.date_format) == (
            ",",
            DAY_FIRST_FORMAT,
        )
        if self.screen_files and (
            not is_default_format or self.infer_types or self.column_types
        ):
            raise ValueError(
                f"screened files have commas, {DAY_FIRST_FORMAT} dates and text in all further columns"
            )

    def reader_options(self) -> dict[str, str | bool]:
        """Return the Spark CSV reader options for this format."""
        return {"header": True, "sep": self.delimiter, **DOUBLED_QUOTES}


def infer_delivery_schema(
    spark: SparkSession,
    path: str | Sequence[str],
    csv_format: DeliveryFormat = DeliveryFormat(),
    existing_schema: StructType = StructType(),
) -> StructType:
    """Return the schema of the files at `path`, with the original header names and the declared types.

    String columns in `existing_schema` are read as strings, so that inference cannot turn `007` into `7`.
    """
    reader = spark.read.options(
        **csv_format.reader_options(),
        multiLine=csv_format.multi_line or csv_format.infer_types,
    )
    file_schema = reader.csv(path, inferSchema=csv_format.infer_types).schema
    declared_types = {
        f.name: f.dataType for f in existing_schema if f.dataType == StringType()
    } | DECLARED_TYPES
    declared_types |= {
        name: DataType.fromDDL(dtype)
        for name, dtype in csv_format.column_types.items()
        if name != LINE_KEY
    }
    normalized_names = normalize_header(file_schema.names)
    return StructType(
        [
            StructField(f.name, declared_types.get(name, f.dataType))
            for f, name in zip(file_schema, normalized_names)
        ]
    )


def read_delivery(
    spark: SparkSession,
    path: str | Sequence[str],
    csv_format: DeliveryFormat = DeliveryFormat(),
    existing_schema: StructType = StructType(),
) -> DataFrame:
    """Read the files at `path` into records with snake-case column names, `file_path` and `POSITION_COLUMN`.

    The files are parsed once, into a scratch table, and the key is cast by `with_typed_key`. An all-null inferred
    column takes its type from `existing_schema`; a new one is dropped until a delivery has values to infer it from.
    All files must have the same header: a mismatch fails the read instead of populating the wrong columns. An
    unclosed quote also fails the read, as it would merge the following records into one field.
    """
    records = _parse_csv(
        spark,
        path,
        infer_delivery_schema(spark, path, csv_format, existing_schema),
        csv_format,
    )
    if csv_format.infer_types:
        declared_columns = {
            *DECLARED_TYPES,
            *csv_format.column_types,
            *(f.name for f in existing_schema if f.dataType == StringType()),
        }
        inferred_string_columns = [
            name
            for name, dtype in records.dtypes
            if dtype == "string" and name not in declared_columns
        ]
        non_null_counts = records.agg(
            array(*map(F.count, inferred_string_columns))
        ).first()[0]
        all_null_columns = {
            name
            for name, count in zip(inferred_string_columns, non_null_counts)
            if not count
        }
        typed_nulls = {
            f.name: lit(None).cast(f.dataType)
            for f in existing_schema
            if f.name in all_null_columns
        }
        records = records.withColumns(typed_nulls).drop(
            *(all_null_columns - typed_nulls.keys())
        )
    return with_typed_key(records, csv_format.column_types.get(LINE_KEY))


def with_typed_key(records: DataFrame, declared_type: str | None = None) -> DataFrame:
    """Cast a string key to bigint if every value round-trips unchanged. Otherwise leave it as a string.

    This keeps `7`, `07` and `A7` distinct, and only an empty field becomes a null key. With a `declared_type`, cast
    to that type and raise if a key does not round-trip. The records are read twice, so they should be materialized.
    """
    if dict(records.dtypes).get(LINE_KEY) != "string":
        return records
    raw_key = empty_to_null(col(LINE_KEY))
    typed_key = raw_key.try_cast(declared_type or "bigint")
    (incompatible_key,) = records.agg(
        F.min(when(~typed_key.cast("string").eqNullSafe(raw_key), raw_key))
    ).first()
    if incompatible_key is not None and declared_type:
        raise MalformedDeliveryError(
            f"{LINE_KEY} is declared as {declared_type}, but the delivery has the key {incompatible_key!r}"
        )
    return records.withColumn(
        LINE_KEY, typed_key if incompatible_key is None else raw_key
    )


def stream_deliveries(
    spark: SparkSession,
    path: str,
    schema: StructType,
    csv_format: DeliveryFormat = DeliveryFormat(),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that land at `path`, each read by one task. `schema` must use the original header names."""
    reader = spark.readStream.schema(schema).options(
        **csv_format.reader_options(), multiLine=True, enforceSchema=False
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _normalise_scan(reader.csv(path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def with_position_in_block(records: DataFrame) -> DataFrame:
    """Extend `POSITION_COLUMN` with the row order within each block. The records must still be in scan order."""
    if POSITION_COLUMN not in records.columns:
        return records
    return records.withColumn(
        POSITION_COLUMN,
        struct(POSITION_COLUMN, monotonically_increasing_id().alias("place")),
    )


def _parse_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType,
    csv_format: DeliveryFormat,
) -> DataFrame:
    def read_files(files: str | Sequence[str], multi_line: bool) -> DataFrame:
        reader = spark.read.schema(
            StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())])
        )
        options = {
            "multiLine": multi_line,
            "enforceSchema": False,
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        }
        return _normalise_scan(
            reader.options(**csv_format.reader_options(), **options).csv(files)
        )

    file_groups = (
        {True: path}
        if csv_format.multi_line
        else _group_files_by_multiline(spark, path, csv_format.delimiter)
    )
    records = reduce(
        DataFrame.union,
        (read_files(files, multi_line) for multi_line, files in file_groups.items()),
    )
    spans_lines = concat_ws("", *normalize_header(schema.names)).contains("\n")
    is_misquoted = col(_CORRUPT_RECORD_COLUMN).isNotNull() & ~_has_valid_quoting(
        col(_CORRUPT_RECORD_COLUMN), csv_format.delimiter
    )
    unclosed_quote_file = when(is_misquoted & spans_lines, col("file_path"))
    observation = Observation()
    records = materialize(
        with_position_in_block(records)
        .observe(observation, F.min(unclosed_quote_file).alias("file"))
        .drop(_CORRUPT_RECORD_COLUMN)
    )
    if observation.get["file"] is not None:
        raise MalformedDeliveryError(
            f"an unclosed quote joins records of {observation.get['file']}; {_SCREENING_HINT}"
        )
    return records


def _group_files_by_multiline(
    spark: SparkSession, path: str | Sequence[str], delimiter: str
) -> dict[bool, list[str]]:
    """Group files by whether any line ends inside a quoted field. Collects at most one row per file to the driver."""
    lines = spark.read.text(path)
    line = col("value")
    odd_quote_lines = lines.filter(
        (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1
    )
    file_stats = odd_quote_lines.groupBy("_metadata.file_path").agg(
        F.count("*"), bool_or(_ends_inside_quotes(line, delimiter))
    )
    multiline_files = set()
    for uri, odd_quote_line_count, has_open_quote in file_stats.collect():
        if has_open_quote and odd_quote_line_count % 2:
            raise MalformedDeliveryError(
                f"{uri} has an unpaired quote; {_SCREENING_HINT}"
            )
        if has_open_quote:
            multiline_files.add(_uri_to_path(uri))
    file_groups = {}
    for file in map(_uri_to_path, lines.inputFiles()):
        file_groups.setdefault(file in multiline_files, []).append(escape_glob(file))
    return file_groups


def _uri_to_path(uri: str) -> str:
    return unquote(uri).replace(":///", ":/", 1)


def _ends_inside_quotes(line: Column, delimiter: str) -> Column:
    separator = re.escape(delimiter)
    closed_field_pattern = f'(?:{QUOTED_FIELD}|(?!"))(?:(?!{separator}).)*+'
    return matches(
        concat(line, lit('"')),
        f"(?s)(?:{closed_field_pattern}{separator})*+{QUOTED_FIELD}",
    )


def _has_valid_quoting(record: Column, delimiter: str) -> Column:
    separator = re.escape(delimiter)
    field_pattern = f'(?:{QUOTED_FIELD}|(?:(?!{separator})[^"])*+)'
    return matches(
        record, rf"[\r\n]*+{field_pattern}(?:{separator}{field_pattern})*+[\r\n]*+"
    )


def _normalise_scan(df: DataFrame) -> DataFrame:
    """Normalize column names, and add `file_path` if it is missing and `POSITION_COLUMN` if `record_id` is missing.

    Positions sort by file modification time, then file path, then block offset within the file.
    """
    source_columns = [name for name in df.columns if name != _CORRUPT_RECORD_COLUMN]
    metadata = col("_metadata")
    rename_map = dict(zip(source_columns, normalize_header(source_columns)))
    added_columns = {}
    if "file_path" not in rename_map.values():
        added_columns["file_path"] = metadata.file_path
    if "record_id" not in rename_map.values():
        added_columns[POSITION_COLUMN] = struct(
            metadata.file_modification_time,
            metadata.file_path,
            metadata.file_block_start,
        )
    return df.select("*", *added_columns.values()).toDF(
        *(rename_map.get(name, name) for name in df.columns), *added_columns
    )
