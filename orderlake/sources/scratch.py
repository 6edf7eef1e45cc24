"""Intermediate results in the shared folder named by `spark.checkpoint.dir`, where they outlive any executor."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import conf_defaults
from orderlake.sources.folders import ManagedFolder, get_no_checksum_options

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_created_folders: list[ManagedFolder] = []
_intermediate_folders: ContextVar[list[ManagedFolder]] = ContextVar(
    "folders on the way to a result"
)
_local_roots: list[tempfile.TemporaryDirectory] = []


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. In local mode, default to a temporary one removed when Python exits."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    _local_roots.append(
        tempfile.TemporaryDirectory(prefix="orderlake-", ignore_cleanup_errors=True)
    )
    sc.setCheckpointDir(_local_roots[-1].name)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create an empty scratch folder that persists until it is removed or `release_scratch` is called."""
    folder = ManagedFolder(spark, get_scratch_root(spark), label)
    _created_folders.append(folder)
    _intermediate_folders.get([]).append(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and return a scan of it, so that it is computed only once.

    This truncates the lineage like `checkpoint()`, but downstream steps benefit from column pruning, and Spark
    chooses their join strategies from the table's actual size.
    """
    return _materialize_to_folder(df, create_scratch_folder(df.sparkSession, "step"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then clean up its intermediate scratch tables and shuffle files."""
    folder = create_scratch_folder(spark, "result")
    with temporary_scratch(), conf_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        return _materialize_to_folder(compute(), folder)


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the scratch tables created inside the `with` block."""
    folders = []
    token = _intermediate_folders.set(folders)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in folders:
            if folder in _created_folders:
                _release(folder)


@contextmanager
def stored(spark: SparkSession, df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` for the duration of a `with` block, reading it back in the `spark` session.

    Streaming sinks that read a micro-batch more than once use this to avoid re-running stateful operators.
    """
    folder = create_scratch_folder(spark, "batch")
    try:
        yield _materialize_to_folder(df, folder)
    finally:
        _release(folder)


class IterationCheckpointer:
    """Materializes the state of each iteration of a job and retains only the latest checkpoint."""

    def __init__(self, label: str):
        self._label = label
        self._current: ManagedFolder | None = None

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Checkpoint the next state. This invalidates the DataFrame returned by the previous call."""
        folder = create_scratch_folder(state_df.sparkSession, self._label)
        checkpointed_df = _materialize_to_folder(state_df, folder)
        if self._current:
            _release(self._current)
        self._current = folder
        return checkpointed_df


def release_scratch(spark: SparkSession) -> None:
    """Delete the scratch folders created by this application. Call it once all results are consumed."""
    for folder in [
        folder
        for folder in _created_folders
        if folder.spark.sparkContext is spark.sparkContext
    ]:
        _release(folder)


def _materialize_to_folder(df: DataFrame, folder: ManagedFolder) -> DataFrame:
    df.write.options(**get_no_checksum_options(folder.spark)).parquet(
        folder.child("rows")
    )
    return folder.spark.read.schema(df.schema).parquet(folder.child("rows"))


def _release(folder: ManagedFolder) -> None:
    folder.remove()
    _created_folders.remove(folder)
