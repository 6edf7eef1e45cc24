"""Store a tokenized corpus as searchable shards, each a compressed file holding a wavelet matrix of token ids.

A shard is a single-row, Zstandard-compressed Parquet file. It contains the bit planes with their rank counts
(`BitPlane.to_bytes`) and its document ids and offsets, so it can be queried independently. Using Parquet as the
container format lets Spark commit the files to any storage backend and recover from executor loss.

Each write task splits one `doc_id` range partition (a *part*) into shards. Duplicate rows are ordered by source
partition so that they can be spread across multiple parts. The `parts` table is written last, next to the shards,
and records the global token offset of each part.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, make_valid_utf8, spark_partition_id

from orderlake.llm.arrays import sizes_to_offsets, split_by_size
from orderlake.llm.batches import Batches, map_batches, iter_text_chunks
from orderlake.llm.documents import DOC_KEY, with_doc_key
from orderlake.llm.tokenizer import CHUNK_BYTES, Encoding
from orderlake.llm.wavelet_matrix import BitPlane, WaveletMatrix

_SHARD_SCHEMA = "part int, part_offset long, n_tokens long, doc_ids array<long>, doc_bounds array<long>, planes array<binary>"


@dataclass(frozen=True)
class TokenShards:
    """The token shards stored under `path`. Positions are zero-based token offsets into the whole corpus."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        path: str,
        encoding: Encoding,
        shard_tokens: int = 2**22,
    ) -> "TokenShards":
        """Tokenize all rows and write them in ascending `doc_id` order. `path` must not already contain shards.

        Each shard holds at most `shard_tokens` tokens, or a single oversized document. Null or empty text encodes to
        just the end-of-document token. Duplicate rows are kept, null ids sort last, and other columns are ignored.
        Empty input produces no shards.
        """
        keyed_df = with_doc_key(docs_df).select(
            *DOC_KEY, "doc_id", make_valid_utf8("text").alias("text")
        )
        partitioned_df = (
            keyed_df.withColumn("origin", spark_partition_id())
            .repartitionByRange(*DOC_KEY, "origin")
            .drop("origin")
        )
        shards_df = map_batches(
            partitioned_df.sortWithinPartitions(*DOC_KEY),
            _build_shards,
            _SHARD_SCHEMA,
            encoding,
            shard_tokens,
        )
        options = {
            "maxRecordsPerFile": "1",
            "compression": "zstd",
            "parquet.enable.dictionary": "false",
        }
        shards_df.write.options(**options).parquet(f"{path}/shards")

        shards = cls(docs_df.sparkSession, path)
        sizes_df = (
            shards._files().groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
        )
        part_start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
        sizes_df.select("part", part_start.alias("part_start")).write.parquet(
            f"{path}/parts"
        )
        return shards

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` position, `n_tokens`, and `ids` as little-endian 32-bit integers."""
        return self._ask(
            _Shard.documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the `token_id` at each distinct `position`, ignoring out-of-range positions."""
        return self._ask(
            _Shard.tokens_at,
            "position long, token_id long",
            np.unique(np.array(positions, np.int64)),
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the `occurrences` of each `token_id`."""
        shard_counts_df = self._ask(
            _Shard.counts, "token_id long, occurrences long", sorted(set(token_ids))
        )
        return shard_counts_df.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every `position` of a token, with its `doc_id` and its `token_offset` in that document."""
        return self._ask(
            _Shard.occurrences,
            "position long, doc_id long, token_offset long",
            token_id,
        )

    def _files(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _ask(self, query_fn: Callable[..., dict], schema: str, *args) -> DataFrame:
        """Run `query_fn` on every shard. `parts` has at most one row per shuffle partition, so it is broadcast."""
        parts_df = self.spark.read.schema("part int, part_start long").parquet(
            f"{self.path}/parts"
        )
        return map_batches(
            self._files().join(broadcast(parts_df), "part"),
            _query_shards,
            schema,
            query_fn,
            args,
        )


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    def documents(self) -> dict:
        buffer = memoryview(self.matrix.decode().astype("<u4"))
        ids = pa.array(
            [
                buffer[begin:end].tobytes()
                for begin, end in zip(self.bounds[:-1], self.bounds[1:])
            ],
            pa.binary(),
        )
        starts = self.start + self.bounds[:-1]
        return {
            "doc_id": self.doc_ids,
            "start": starts,
            "n_tokens": np.diff(self.bounds),
            "ids": ids,
        }

    def tokens_at(self, positions: np.ndarray) -> dict:
        positions_in_shard = positions[
            (positions >= self.start) & (positions < self.start + self.bounds[-1])
        ]
        return {
            "position": positions_in_shard,
            "token_id": self.matrix.access(positions_in_shard - self.start),
        }

    def counts(self, token_ids: list[int]) -> dict:
        counts = np.array(
            [self.matrix.count(token_id) for token_id in token_ids], np.int64
        )
        return {"token_id": np.array(token_ids, np.int64), "occurrences": counts}

    def occurrences(self, token_id: int) -> dict:
        local_positions = self.matrix.locate(token_id)
        doc_idx = np.searchsorted(self.bounds, local_positions, "right") - 1
        offsets = local_positions - self.bounds[doc_idx]
        return {
            "position": self.start + local_positions,
            "doc_id": self.doc_ids.take(doc_idx),
            "token_offset": offsets,
        }


def _query_shards(
    batches: Batches, query_fn: Callable[..., dict], args: tuple
) -> Batches:
    for batch in batches:
        for row in batch.to_struct_array():
            bounds = row["doc_bounds"].values.to_numpy()
            matrix = WaveletMatrix(
                [
                    BitPlane.from_bytes(int(bounds[-1]), plane)
                    for plane in row["planes"].as_py()
                ]
            )
            start = row["part_start"].as_py() + row["part_offset"].as_py()
            yield pa.record_batch(
                query_fn(_Shard(start, row["doc_ids"].values, bounds, matrix), *args)
            )


def _build_shards(batches: Batches, encoding: Encoding, shard_tokens: int) -> Batches:
    offset = 0
    for documents in _split_into_shards(batches, encoding, shard_tokens):
        ids = np.concatenate(
            [chunk.flatten().to_numpy() for chunk in documents["ids"].chunks]
        )
        planes = [plane.to_bytes() for plane in WaveletMatrix.of(ids).planes]
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "part_offset": [offset],
                "n_tokens": [len(ids)],
                "doc_ids": pa.array(
                    [documents["doc_id"].to_pylist()], pa.list_(pa.int64())
                ),
                "doc_bounds": [sizes_to_offsets(documents["n_tokens"].to_numpy())],
                "planes": pa.array([planes], pa.list_(pa.binary())),
            }
        )
        offset += len(ids)


def _split_into_shards(
    batches: Batches, encoding: Encoding, shard_tokens: int
) -> Iterator[pa.Table]:
    """Tokenize a partition's documents and yield one table per shard, preserving order."""
    remainder = []
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        ids, bounds = encoding.encode(chunk["text"])
        id_lists = pa.LargeListArray.from_arrays(bounds, ids)
        encoded = pa.table(
            {"doc_id": chunk["doc_id"], "n_tokens": np.diff(bounds), "ids": id_lists}
        )
        buffered = pa.concat_tables([*remainder, encoded])
        shards = [
            buffered[begin:end]
            for begin, end in split_by_size(
                buffered["n_tokens"].to_numpy(), shard_tokens
            )
        ]
        yield from shards[:-1]
        remainder = shards[-1:]
    yield from remainder
