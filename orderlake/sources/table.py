"""Partitioned Parquet tables with crash-recoverable partition rewrites.

Tables are plain Hive-style folders that any Parquet reader understands. Each table supports one writer at a time.
"""

import json
import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    greatest,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.types import DataType, IntegerType, StringType, StructField, StructType

from orderlake.schema import DAY_PARTITION_COLUMNS
from orderlake.session import conf_defaults
from orderlake.sources.folders import (
    Folder,
    UnexpectedContentError,
    ManagedFolder,
    get_no_checksum_options,
)

log = logging.getLogger(__name__)

# A layout maps partition columns to their types; a partition is a tuple of their values as strings.
PartitionLayout = Mapping[str, DataType]
Partition = tuple[str, ...]

BY_DAY: PartitionLayout = dict.fromkeys(DAY_PARTITION_COLUMNS, IntegerType())
BY_MONTH: PartitionLayout = dict.fromkeys(DAY_PARTITION_COLUMNS[:2], IntegerType())
BY_SEGMENT: PartitionLayout = {"segment": StringType()}

# Assigns each row to an output file within its partition when a rewrite sets `rows_per_file`.
FILE_NUMBER_COLUMN = "_file_number"

# Minimum number of a partition's staged rows for which writing a separate file is cheaper than shuffling them.
MIN_RUN_ROWS = 5_000
_MAX_RUNS_PER_PARTITION = 4
_ROWS_PER_STAGED_FILE = 1_000_000

# Placeholder for null in a Hive-style partition path.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_REWRITES_DIR = "_rewrites"
_PENDING_MARKER = "pending.json"
_PUBLISHED_MARKER = "published.json"
_METADATA_FILE = "_table.json"

# File creation dominates a small write to many partitions, so it is still worth parallelizing across all cores.
# A task that writes directly from a scan sorts its entire input, which takes about ten times its size in Parquet.
_WRITE_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    "spark.sql.files.maxPartitionBytes": "32m",
}


class UnfinishedRewriteError(RuntimeError):
    """The table may be inconsistent because a rewrite is in progress or was interrupted."""


def require_no_pending_rewrites(spark: SparkSession, path: str) -> None:
    """Raise if `path` has a pending rewrite and may therefore contain a mix of old and new partitions."""
    if _list_pending_rewrites(Folder(spark, path)):
        raise UnfinishedRewriteError(
            f"{path} is partly rewritten; the next job that writes it finishes that"
        )


def get_scan_version(df: DataFrame) -> str:
    """Fingerprint a scan's input file names inside the JVM. This acts as a version since Spark never reuses a name."""
    files = df.sparkSession._jvm.scala.Predef.genericWrapArray(
        df._jdf.inputFiles()
    ).toSet()
    return f"{files.size()}:{files.hashCode()}"


class TableState(NamedTuple):
    """A table's data (`rows`) and saved metadata (`facts`). The metadata is empty if any file has changed since."""

    rows: DataFrame
    facts: Mapping[str, Any]


@dataclass(frozen=True)
class PartitionedTable:
    """A Snappy-compressed Parquet table at `path`, partitioned by the columns in `layout`.

    `success_markers` enables `_SUCCESS` files, and `checksum_files` enables `.crc` files on a local file system.
    """

    spark: SparkSession
    path: str
    layout: PartitionLayout
    success_markers: bool = True
    checksum_files: bool = False

    def exists(self) -> bool:
        """Return whether the path has data or a pending rewrite. Errors are raised, not treated as a missing table."""
        return self._folder.holds_data() or bool(_list_pending_rewrites(self._folder))

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table, by default with the merged schema of all its files.

        Schema merging reads every file's footer, and is skipped if `schema` is passed or saved in the table metadata.
        """
        if schema is None:
            return self.state().rows
        require_no_pending_rewrites(self.spark, self.path)
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def state(self) -> TableState:
        """Return the table's data, along with its saved metadata if that is still valid."""
        require_no_pending_rewrites(self.spark, self.path)
        if metadata := self._noted():
            df = self.spark.read.schema(
                StructType.fromJson(metadata["schema"])
            ).parquet(self.path)
            if get_scan_version(df) == metadata["version"]:
                return TableState(df, metadata)
        inferred_df = self.spark.read.parquet(self.path, mergeSchema=True)
        schema = StructType(
            [
                StructField(f.name, self.layout.get(f.name, f.dataType))
                for f in inferred_df.schema
            ]
        )
        return TableState(
            inferred_df if schema == inferred_df.schema else self.read(schema), {}
        )

    def note(self, schema: StructType, **metadata: Any) -> None:
        """Save the schema and extra metadata for the current files, so that later jobs need not recompute them."""
        content = {
            "version": get_scan_version(self.read(schema)),
            "schema": schema.jsonValue(),
            **metadata,
        }
        self._folder.overwrite(_METADATA_FILE, json.dumps(content).encode())

    def replace(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the table with `df`. Existing rows stay readable until the new ones are committed, even on failure.

        The `rebalance` shuffle can be skipped for a new table read directly from one with the same partition layout.
        """
        self._folder.require_only(f"{next(iter(self.layout))}=*")
        self.recover()
        if self.exists():
            old_files_df = self._folder.files()
            self.rewrite(
                df, self._partitions_of_files(old_files_df), before=old_files_df
            )
        else:
            self._write(
                self._balanced(df) if rebalance else df,
                "overwrite",
                partitionOverwriteMode="static",
            )
            self._keep_columns(df.schema)

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table as new files."""
        self.recover()
        if self.exists():
            self._write(self._balanced(df), "append")
        else:
            self.replace(df)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in `df`, leaving all other partitions untouched."""
        self.recover()
        if self.exists():
            self._write(
                self._balanced(df), "overwrite", partitionOverwriteMode="dynamic"
            )
        else:
            self.replace(df)

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        rows_per_file: int = 0,
        before: DataFrame | None = None,
    ) -> None:
        """Overwrite `partitions` with `df`, which may be derived from the table itself.

        The rows are first staged in a hidden folder of the table. A failure during staging leaves the table unchanged;
        after that, `recover` can complete the rewrite from the staged copy, whichever partitions were already
        replaced. If `before`, an earlier scan of the table, is given, a failure that changed no files aborts the
        rewrite instead, so that a permanently failing rewrite does not block other jobs.

        Listed partitions that receive no rows are truncated. Adaptive query execution sizes the files unless
        `rows_per_file` is set, in which case `df` must include `FILE_NUMBER_COLUMN`, which is dropped on write.
        """
        staging = self._stage(df, partitions, rows_per_file)
        try:
            self._publish(staging)
        except Exception:
            if before is not None and get_scan_version(before) == get_scan_version(
                self._folder.files()
            ):
                staging.remove()
            raise
        staging.remove()

    def recover(self) -> None:
        """Complete any rewrite left pending by an earlier run. Its staging folder is kept for manual cleanup."""
        for staging in _list_pending_rewrites(self._folder):
            self._publish(staging)
            log.warning(
                "finished an interrupted rewrite of %s; %s is no longer needed",
                self.path,
                staging.path,
            )

    def leftovers(self) -> list[str]:
        """List the staging folders left by interrupted runs. They may contain rows that are no longer in the table."""
        return [folder.path for folder in _list_staging_folders(self._folder)]

    def partitions(self) -> set[Partition]:
        """Return every partition that has a data file."""
        return self._partitions_of_files(self._folder.files())

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partitions in `df`. Only one small tuple per partition is collected to the driver."""
        return set(map(_as_partition, df.select(*self.layout).distinct().collect()))

    def within(self, partitions: Collection[Partition]) -> Column:
        """Build a filter for `partitions` that uses only partition columns, so that Spark prunes all others."""
        return self._among(partitions)

    @property
    def write_options(self) -> dict[str, str | bool]:
        """Spark writer options for the table's compression, success markers and checksum files."""
        checksum_options = (
            {} if self.checksum_files else get_no_checksum_options(self.spark)
        )
        marker_options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": self.success_markers
        }
        return {"compression": "snappy", **marker_options, **checksum_options}

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _noted(self) -> dict[str, Any]:
        """Read the table metadata, or return an empty dict if the file is missing or was truncated by a crash."""
        try:
            return (
                json.loads(self._folder.read_text(_METADATA_FILE))
                if _METADATA_FILE in self._folder.names()
                else {}
            )
        except json.JSONDecodeError:
            return {}

    def _partitions_of_files(self, files_df: DataFrame) -> set[Partition]:
        pattern = "".join(f"/{name}=[^/]*" for name in self.layout) + r"(?=/[^/]*\z)"
        folders = [
            folder
            for (folder,) in files_df.select(regexp_extract("path", pattern, 0))
            .distinct()
            .collect()
        ]
        if "" in folders:
            raise UnexpectedContentError(
                f"{self.path} holds files that are not partitioned by {', '.join(self.layout)}"
            )
        return {
            tuple(unquote(name.partition("=")[2]) for name in folder.split("/")[1:])
            for folder in folders
        }

    def _stage(
        self, df: DataFrame, partitions: Collection[Partition], rows_per_file: int = 0
    ) -> ManagedFolder:
        staging = ManagedFolder(
            self.spark, self._folder.child(_REWRITES_DIR), "rewrite"
        )
        try:
            df.write.option("maxRecordsPerFile", _ROWS_PER_STAGED_FILE).parquet(
                staging.child("rows")
            )
        except Exception:
            staging.remove()
            raise
        manifest = {
            "schema": df.schema.jsonValue(),
            "partitions": sorted(partitions),
            "rows_per_file": rows_per_file,
        }
        staging.write_text(_PENDING_MARKER, json.dumps(manifest))
        return staging

    def _publish(self, staging: Folder) -> None:
        manifest = json.loads(staging.read_text(_PENDING_MARKER))
        staged_df = self.spark.read.schema(
            StructType.fromJson(manifest["schema"])
        ).parquet(staging.child("rows"))
        clustered_files = self._long_runs(staged_df)
        if rows_per_file := manifest["rows_per_file"]:
            df = staged_df.repartition(*self.layout, FILE_NUMBER_COLUMN).drop(
                FILE_NUMBER_COLUMN
            )
        elif clustered_keys := [
            (*partition, file)
            for partition, files in clustered_files.items()
            for file in files
        ]:
            is_clustered = self._among(clustered_keys, col("_metadata.file_name"))
            df = staged_df.filter(is_clustered).union(
                self._balanced(staged_df.filter(~is_clustered))
            )
        else:
            df = self._balanced(staged_df)
        self._write(
            df,
            "overwrite",
            partitionOverwriteMode="dynamic",
            maxRecordsPerFile=rows_per_file,
        )
        if (
            empty_partitions := {tuple(values) for values in manifest["partitions"]}
            - clustered_files.keys()
        ):
            self._empty(empty_partitions, df.schema)
        staging.rename(_PENDING_MARKER, _PUBLISHED_MARKER)

    def _long_runs(self, df: DataFrame) -> dict[Partition, list[str]]:
        """Map each staged partition to the files, if any, that hold enough of its rows to skip the shuffle."""
        runs_df = df.groupBy(
            *self.layout, col("_metadata.file_name").alias("_file")
        ).agg(count("*").alias("_run"))
        threshold = (
            F.sum("_run").over(Window.partitionBy(*self.layout))
            / _MAX_RUNS_PER_PARTITION
        )
        clustered_file = when(
            col("_run") >= greatest(threshold, lit(MIN_RUN_ROWS)), col("_file")
        )
        rows = (
            runs_df.withColumn("_file", clustered_file)
            .groupBy(*self.layout)
            .agg(collect_list("_file"))
            .collect()
        )
        return {_as_partition(values): files for *values, files in rows}

    def _among(
        self, keys: Collection[tuple[str, ...]], *extra_columns: Column
    ) -> Column:
        values = [
            coalesce(col(name).cast("string"), lit(_NULL_PARTITION_VALUE))
            for name in self.layout
        ]
        return concat_ws("\0", *values, *extra_columns).isin(
            ["\0".join(key) for key in keys]
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files. Adaptive execution splits skewed partitions."""
        return df.hint("rebalance", *self.layout)

    def _write(self, df: DataFrame, mode: str, **options: str | int) -> None:
        with conf_defaults(df.sparkSession, _WRITE_CONF):
            self._writer(df).options(**options).partitionBy(*self.layout).mode(
                mode
            ).parquet(self.path)

    def _empty(self, partitions: Collection[Partition], schema: StructType) -> None:
        """Truncate partitions that receive no rows, which a dynamic partition overwrite would leave untouched.

        Multi-column layouts can have too many to truncate one by one, so one job overwrites each with a hidden marker.
        """
        if len(self.layout) == 1:
            for (value,) in partitions:
                self._overwrite_with_no_rows(value, schema)
        else:
            marker_df = self.spark.createDataFrame(
                pa.table(dict(zip(self.layout, zip(*partitions))))
            )
            writer = (
                self._writer(marker_df.withColumn("value", lit("")))
                .partitionBy(*self.layout)
                .mode("overwrite")
            )
            writer = writer.option("mapreduce.output.basename", "_emptied").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.text(self.path, compression="none")
        self._keep_columns(schema)

    def _overwrite_with_no_rows(self, value: str, schema: StructType) -> None:
        if not self._folder.holds_data():
            return
        (column,), empty_df = self.layout, self._no_rows(schema).drop(*self.layout)
        reader = self.spark.read.schema(
            StructType([*empty_df.schema, StructField(column, StringType())])
        )
        table_df = reader.options(
            **self.write_options, partitionOverwriteMode="static"
        ).parquet(self.path)
        statement = f"INSERT OVERWRITE {{table}} PARTITION ({column} = :value) TABLE {{no_rows}}"
        self.spark.sql(statement, {"value": value}, table=table_df, no_rows=empty_df)

    def _keep_columns(self, schema: StructType) -> None:
        """Write an empty Parquet file if the table has no data, so that readers can still infer its schema."""
        if not self._folder.holds_data():
            partition_path = self._folder.child(
                "/".join(f"{name}={_NULL_PARTITION_VALUE}" for name in self.layout)
            )
            self._writer(self._no_rows(schema).drop(*self.layout)).mode(
                "append"
            ).parquet(partition_path)

    def _no_rows(self, schema: StructType) -> DataFrame:
        columns = [
            *(name for name in schema.names if name not in self.layout),
            *self.layout,
        ]
        return self.spark.range(0).select(
            *(lit(None).cast(schema[name].dataType).alias(name) for name in columns)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.options(**self.write_options)


def _as_partition(values: Iterable[Any]) -> Partition:
    return tuple(
        _NULL_PARTITION_VALUE if value in (None, "") else str(value) for value in values
    )


def _list_staging_folders(table_folder: Folder) -> list[Folder]:
    staging_root = Folder(table_folder.spark, table_folder.child(_REWRITES_DIR))
    return [
        Folder(table_folder.spark, staging_root.child(name))
        for name in staging_root.names()
    ]


def _list_pending_rewrites(table_folder: Folder) -> list[Folder]:
    return [
        folder
        for folder in _list_staging_folders(table_folder)
        if _PENDING_MARKER in folder.names()
    ]
