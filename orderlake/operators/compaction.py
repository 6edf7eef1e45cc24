"""Compaction of the small files that appends leave in a partitioned table."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor

from orderlake.functions.aggregates import total
from orderlake.operators.joins import lookup
from orderlake.session import get_shuffle_partitions
from orderlake.sources.scratch import materialize
from orderlake.sources.table import FILE_NUMBER_COLUMN, Partition, PartitionedTable

log = logging.getLogger(__name__)

MIN_ROWS_PER_FILE = 100_000
MAX_ROWS_PER_FILE = 4_000_000


def compact(
    table: PartitionedTable, rows_per_file: int | None = None
) -> set[Partition]:
    """Rewrite and return the partitions that have more files than their row count requires. Data is unchanged.

    Large partitions are spread across one task per output file. Rows are assigned by their position in the source
    files, which is deterministic, fills each new file exactly, and avoids skew even when many rows are identical.
    """
    table.recover()
    df = table.read()
    rows = df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )
    files = materialize(
        rows.groupBy(*table.layout, "_file").agg(count("*").alias("_rows"))
    )
    rows_per_file = rows_per_file or _target_rows_per_file(files)
    excess_files = count("*") - ceil(F.sum("_rows") / rows_per_file)
    partitions = table.partitions_of(
        files.groupBy(*table.layout)
        .agg(excess_files.alias("_surplus"))
        .filter("_surplus > 0")
    )
    if partitions:
        row_offset = F.sum("_rows").over(
            Window.partitionBy(*table.layout).orderBy("_file")
        ) - col("_rows")
        file_offsets = files.select("_file", "_rows", row_offset.alias("_first_row"))
        with_offsets = lookup(
            rows.filter(table.within(partitions)),
            file_offsets,
            ["_file"],
            weight="_rows",
        )
        file_number = floor((col("_first_row") + col("_row")) / rows_per_file)
        table.rewrite(
            with_offsets.select(*df.columns, file_number.alias(FILE_NUMBER_COLUMN)),
            partitions,
            rows_per_file,
        )
    log.info("compacted %d partitions of %s", len(partitions), table.path)
    return partitions


def _target_rows_per_file(files: DataFrame) -> int:
    """Return the table's rows per shuffle partition, clamped to the minimum and maximum rows per file."""
    rows_per_task = files.agg(total("_rows")).first()[0] // get_shuffle_partitions(
        files.sparkSession
    )
    return min(max(rows_per_task, MIN_ROWS_PER_FILE), MAX_ROWS_PER_FILE)
