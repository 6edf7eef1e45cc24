"""Ingestion ledger that tracks the source files loaded into a table, stored in a hidden folder of that table."""

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_millis

from orderlake.functions.dates import run_timestamp
from orderlake.sources.deliveries import escape_glob
from orderlake.sources.folders import Folder
from orderlake.sources.table import PartitionedTable

# A file counts as new when any of these differs, so a file redelivered under the same name is reloaded.
_FILE_IDENTITY_COLUMNS = ["path", "length", "modified"]


class DeliveredFiles(NamedTuple):
    """A snapshot of source file metadata, taken at listing time."""

    listing: pa.Table

    @property
    def paths(self) -> list[str]:
        """The file paths, glob-escaped so that a Spark reader matches exactly these files."""
        return [escape_glob(path) for path in self.listing["path"].to_pylist()]


@dataclass(frozen=True)
class IngestionLedger:
    """Tracks the path, size, modification time and load time of each file merged into `table`."""

    table: PartitionedTable

    def unseen(self, raw_path: str, recursive: bool = False) -> DeliveredFiles:
        """Return the files at `raw_path` not yet in the ledger. Only their metadata is collected to the driver."""
        files_df = _select_file_identities(
            Folder(self.table.spark, raw_path).files(recursive)
        )
        if self._folder.holds_data() and self.table.exists():
            files_df = files_df.join(
                self._entries(), _FILE_IDENTITY_COLUMNS, "left_anti"
            )
        return DeliveredFiles(files_df.toArrow())

    def record(self, files: DeliveredFiles, run_time: datetime) -> None:
        """Append the files of a completed load to the ledger."""
        entries_df = self.table.spark.createDataFrame(files.listing).withColumn(
            "loaded_at", run_timestamp(run_time)
        )
        writer = (
            entries_df.withColumn("loaded_at", col("loaded_at").cast("string"))
            .coalesce(1)
            .write
        )
        writer.options(**self.table.write_options).json(
            self._folder.path, mode="append", compression="none"
        )

    def loads(self) -> dict[datetime, list[str]]:
        """Return the ingested paths grouped by load time. Raise if a file has since been deleted or modified."""
        if not self._folder.holds_data():
            raise FileNotFoundError(
                f"{self.table.path} has no record of its delivered files"
            )
        entries_df, loads = self._entries(), {}
        for path, loaded_at in (
            entries_df.select("path", "loaded_at").orderBy("loaded_at").collect()
        ):
            loads.setdefault(loaded_at, []).append(escape_glob(path))
        files_df = self.table.spark.read.format("binaryFile").load(
            [path for paths in loads.values() for path in paths]
        )
        if changed := entries_df.join(
            _select_file_identities(files_df), _FILE_IDENTITY_COLUMNS, "left_anti"
        ).first():
            raise FileNotFoundError(
                f"{changed.path} no longer holds what was loaded at {changed.loaded_at}"
            )
        return loads

    @property
    def _folder(self) -> Folder:
        return Folder(
            self.table.spark,
            Folder(self.table.spark, self.table.path).child("_loaded_files"),
        )

    def _entries(self) -> DataFrame:
        schema = "path string, length bigint, modified bigint, loaded_at timestamp_ntz"
        return self.table.spark.read.schema(schema).json(self._folder.path)


def _select_file_identities(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        "path", "length", unix_millis("modificationTime").alias("modified")
    )
