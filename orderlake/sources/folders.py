"""Folder operations on any file system that Spark is configured for: HDFS, an object store or a local disk."""

import uuid
from dataclasses import dataclass
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession


class UnexpectedContentError(RuntimeError):
    """Raised when an output path contains entries that the job would not have written."""


def get_no_checksum_options(spark: SparkSession) -> dict[str, str]:
    """Return write options that suppress local `.crc` files, unless the session sets its own `fs.file.impl`."""
    if spark.conf.get("spark.hadoop.fs.file.impl", None):
        return {}
    return {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))


@dataclass(frozen=True)
class Folder:
    """A folder path with the Hadoop FileSystem operations that the jobs need."""

    spark: SparkSession
    path: str

    def child(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.path.rstrip('/')}/{name}"

    def names(self) -> list[str]:
        """Return the sorted names of all entries, or an empty list if the folder does not exist."""
        return sorted(status.getPath().getName() for status in self._statuses())

    def holds_data(self) -> bool:
        """Return whether a Spark reader would find a file here. Raises an error if the folder cannot be listed."""
        for status in self._statuses():
            name = status.getPath().getName()
            if _is_visible(name) and (
                status.isFile() or Folder(self.spark, self.child(name)).holds_data()
            ):
                return True
        return False

    def require_only(self, pattern: str) -> None:
        """Raise if a visible entry does not match `pattern`, so that a mistyped path does not cause data loss."""
        unexpected_names = [
            name
            for name in self.names()
            if _is_visible(name) and not fnmatch(name, pattern)
        ]
        if unexpected_names:
            raise UnexpectedContentError(
                f"{self.path} is not an earlier output of this job: it holds {unexpected_names[:3]}"
            )

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each visible file directly in this folder. For many files, `files` is faster."""
        return [
            s.getLen()
            for s in self._statuses()
            if s.isFile() and _is_visible(s.getPath().getName())
        ]

    def files(self, recursive: bool = True) -> DataFrame:
        """List the `path`, `length` and `modificationTime` of each visible, non-empty file without opening it."""
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", recursive)
            .load(self.path)
        )
        return listing.select("path", "length", "modificationTime")

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small UTF-8 text file using `write_bytes`."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f"{name}.draft"
        self.overwrite(temp_name, content)
        self.rename(temp_name, name)

    def overwrite(self, name: str, content: bytes) -> None:
        """Overwrite a small file in place. Not atomic: a crash can leave it incomplete."""
        stream = self._file_system().create(self._hadoop_path(self.child(name)), True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._file_system().open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. `new_name` must not already exist."""
        if not self._file_system().rename(
            self._hadoop_path(self.child(name)), self._hadoop_path(self.child(new_name))
        ):
            raise OSError(f"could not rename {self.child(name)} to {new_name}")

    def _hadoop_path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _file_system(self):
        return self._hadoop_path(self.path).getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _statuses(self):
        file_system = self._file_system()
        path = self._hadoop_path(self.path)
        return file_system.listStatus(path) if file_system.exists(path) else []


class ManagedFolder(Folder):
    """A uniquely named folder created by this run. It is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(
            spark, Folder(spark, parent).child(f"{prefix}-{uuid.uuid4().hex}")
        )
        if not self._file_system().mkdirs(self._hadoop_path(self.path)):
            raise OSError(f"could not create {self.path}")

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._file_system().delete(self._hadoop_path(self.path), True)
