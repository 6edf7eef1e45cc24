"""Helpers for running NumPy code on a partition's texts in size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.llm.arrays import sizes_to_offsets, split_by_size, run_starts
from orderlake.sources.folders import ManagedFolder
from orderlake.sources.scratch import get_scratch_root

Batches = Iterable[pa.RecordBatch]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 * 2**20
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: StructType | str, *args
) -> DataFrame:
    """Apply `func(batches, *args)` to the Arrow batches of each partition.

    Spark's default 10,000-row batches are large for text data, and both the JVM and Python reserve memory for several.
    This therefore sets a byte limit per batch unless the session already has one. The limit does not affect results.
    """
    spark = df.sparkSession
    _ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    return df.mapInArrow(
        lambda batches: _iter_and_release_memory(func(batches, *args)), schema
    )


def append_fields(schema: StructType, fields_ddl: str) -> StructType:
    """Return the schema with the fields from a DDL string appended."""
    return StructType([*schema, *StructType.fromDDL(fields_ddl)])


def append_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Return the batch with the given columns appended."""
    return pa.record_batch(
        [*batch.columns, *columns.values()], names=[*batch.schema.names, *columns]
    )


def iter_text_chunks(
    batches: Batches, max_bytes: int = 2**21, row_bytes: int = 256
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `max_bytes` of `text`, or one oversized row. Each row adds `row_bytes` of overhead."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + row_bytes
        )
        for start, end in split_by_size(sizes, max_bytes):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, binary.offset * 8
    )
    return data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]


def encode_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode the values between consecutive offsets as the rows of a binary column. See `decode_binary_column`."""
    buffers = pa.py_buffer((offsets * values.itemsize).astype(np.int32)), pa.py_buffer(
        values.tobytes()
    )
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def decode_binary_column(
    column: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of values and row offsets. Inverse of `encode_binary_column`."""
    data, byte_offsets = text_bytes(column)
    return np.frombuffer(data, dtype), byte_offsets // np.dtype(dtype).itemsize


def rebatch_on_group_boundaries(batches: Batches, key: str) -> Batches:
    """Rebatch a partition so that no group spans two batches. The partition must be sorted by `key`."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = run_starts(batch[key].to_numpy())[-1]
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def iter_groups(batches: Batches, key: str) -> Batches:
    """Yield one batch per group. The partition must be sorted by `key`."""
    for batch in rebatch_on_group_boundaries(batches, key):
        for start, end in pairwise([*run_starts(batch[key].to_numpy()), len(batch)]):
            yield batch.slice(start, end - start)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, substituting the replacement character for invalid UTF-8."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and each text's offsets."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


class Words(NamedTuple):
    """Dictionary-encoded words: `codes` index into `vocabulary`, and `bounds` holds each text's offsets in `codes`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def _iter_and_release_memory(results: Batches) -> Batches:
    """Yield the results, then release unused memory from both memory pools.

    Python workers are reused across tasks, so each pool would otherwise retain its peak allocation.
    """
    yield from results
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they do not need it installed.

    The archive stays in the shared folder so that replacement executors can fetch it. Shipping is skipped if the
    package already runs from an archive, since that was submitted with the application.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                path.relative_to(_PACKAGE_DIR.parent).as_posix(), path.read_bytes()
            )
    folder = ManagedFolder(spark, get_scratch_root(spark), "code")
    archive_name = f"{_PACKAGE_DIR.name}-tasks.zip"
    folder.write_bytes(archive_name, buffer.getvalue())
    sc.addPyFile(folder.child(archive_name))
    _shipped_app_ids.add(sc.applicationId)
