"""Read the CSV files in a landing folder into the `files` and `records` intake tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    split_part,
    struct,
    xxhash64,
)

from orderlake.functions.csv_text import is_well_formed
from orderlake.operators.joins import lookup
from orderlake.operators.ordered import running_totals
from orderlake.sources.scratch import materialize


def read_landed_files(
    spark: SparkSession, path: str | Sequence[str], ranges: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return `files` and `records` for all non-empty files under `path`, using each file's folder name as its feed.

    Files are read as text lines and numbered across `ranges` range partitions, so a large file is split over many
    tasks even though quoted fields may contain line breaks. A line with an unclosed quote is merged with any number
    of following lines if the result is a well-formed record. Otherwise it remains a single malformed record, so an
    unclosed quote cannot consume the rest of the file. Every line belongs to exactly one record.
    """
    metadata = col("_metadata")
    text = col("value")
    quote = lit('"')
    is_valid_inside_quotes = ~text.contains('"') | is_well_formed(
        concat(quote, text, quote)
    )
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        metadata.file_path.alias("file_path"),
        metadata.file_modification_time.cast("timestamp_ntz").alias("loaded_at"),
        metadata.file_block_start.alias("block"),
        monotonically_increasing_id().alias("position"),
        lit(1).alias("lines"),
        (~is_valid_inside_quotes).cast("int").alias("stops"),
        text,
    )
    numbered = running_totals(
        lines, ["file_path", "block", "position"], ["lines", "stops"], ranges=ranges
    )
    line_cols = (
        col("running_lines").alias("line"),
        col("running_stops").alias("stop"),
        expr("stops = 1 AS is_stop"),
    )
    assembled = materialize(
        _assemble_records(
            materialize(numbered.select("file_path", "loaded_at", *line_cols, text))
        )
    )
    assembled = assembled.withColumn("file_id", xxhash64("file_path"))

    header_ids = materialize(
        assembled.groupBy("file_path")
        .agg(F.min("record_id").alias("record_id"))
        .select("record_id")
    )
    headers, records = (
        lookup(assembled, header_ids, ["record_id"], how)
        for how in ("left_semi", "left_anti")
    )
    feed = split_part("file_path", lit("/"), lit(-2)).alias("feed")
    files = headers.select(
        "file_id",
        feed,
        "file_path",
        "loaded_at",
        col("record_text").alias("header_text"),
    )
    return materialize(files), records.select("record_id", "file_id", "record_text")


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records. `stop` is the running count of lines that cannot occur inside a quoted field.

    A multiline record spans from one such boundary line to the next, so `stop` is the join key for finding its lines.
    """
    spans = _find_multiline_spans(lines.filter("is_stop"))
    spans_by_stop = materialize(
        spans.withColumn("stop", explode(array("stop", col("stop") + 1)))
    )
    with_spans = lookup(lines, spans_by_stop, ["stop"], "left")
    in_span = (col("line") <= col("last")).eqNullSafe(True)
    file_cols = ("file_path", "loaded_at")
    sorted_lines = sort_array(collect_list(struct("line", "value")))["value"]
    multiline = (
        with_spans.filter(in_span)
        .groupBy(*file_cols, "first")
        .agg(array_join(sorted_lines, "\n"))
    )
    records = (
        with_spans.filter(~in_span)
        .select(*file_cols, col("line").alias("record_id"), "value")
        .union(multiline)
    )
    return records.select(
        *file_cols, "record_id", _strip_trailing_cr(col("value")).alias("record_text")
    )


def _find_multiline_spans(boundaries: DataFrame) -> DataFrame:
    """Find the `first` and `last` line of each multiline record. A line that can close a record never opens one."""
    text, quote = col("value"), lit('"')
    can_open = is_well_formed(concat(text, quote))
    can_close = is_well_formed(concat(quote, _strip_trailing_cr(text)))
    starts = boundaries.filter(can_open).select(
        "file_path", "stop", col("line").alias("first")
    )
    ends = boundaries.filter(can_close).select(
        "file_path", (col("stop") - 1).alias("stop"), col("line").alias("last")
    )
    spans = starts.join(ends, ["file_path", "stop"]).drop("file_path")
    return spans.join(spans.select(col("last").alias("first")), "first", "left_anti")


def _strip_trailing_cr(text: Column) -> Column:
    return regexp_replace(text, r"\r\z", "")
