"""Exact substring deduplication: remove long byte strings that repeat in a corpus, using sharded suffix arrays.

A *window* is `min_bytes` consecutive bytes of one text. Its *seed* is a substring a third as long, selected by content
alone, so identical windows have identical seeds. Adjacent windows that select the same seed form a *segment* (`pieces`
in column and parameter names). Segments are sharded by seed, and each shard adds them in batches to a
`SuffixArrayFamily`. Shards are processed independently.

Suffix sorting is skipped where it cannot change the result: for segments whose seed occurs once, and for all but one
of a set of identical segments, which are already known to be full duplicates. Any number of copies therefore costs the
same as one segment. A hot seed with many distinct segments is salted across several shards, whose distinct windows are
then compared. Both comparisons use 128-bit digests.
"""

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from orderlake.functions.salting import assign_salt
from orderlake.llm.arrays import (
    sizes_to_offsets,
    split_by_size,
    compute_minimizers,
    concat_ranges,
    run_starts,
)
from orderlake.llm.batches import (
    Batches,
    map_batches,
    text_bytes,
    iter_text_chunks,
    append_columns,
)
from orderlake.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, skew_join, with_doc_key
from orderlake.llm.suffix_arrays import SuffixArrayFamily
from orderlake.sources.scratch import materialize

_SEGMENT_SCHEMA = f"{DOC_KEY_SCHEMA}, first int, windows int, end int, copies int, seed long, high long, low long"
_SEGMENT_TEXT_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, first int, shard long, salted boolean, text binary"
)
_MATCH_SCHEMA = f"{DOC_KEY_SCHEMA}, first int, end int, window binary"
_REMOVAL_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<first: int, end: int>>, kept binary"
_CONTENT_HASH_COLUMNS = ["high", "low"]


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_windows: int = 2**18,
    batch_windows: int = 2**15,
    seed_pieces: int = 2**13,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once in the input.

    Occurrences may be in the same text and may overlap. All are removed, including the first. Substrings never cross
    document boundaries. For each row, returns `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` as
    [`first`, `end`) ranges, and the `kept` bytes, which may start or end mid-character. Null text is treated as empty,
    and a duplicate row counts as another occurrence of its text.

    The remaining parameters only affect performance. Each shard holds about `shard_windows` windows and processes
    `batch_windows` at a time. Seeds with more than `seed_pieces` distinct segments are salted.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    keyed_docs = with_doc_key(docs).select(
        *DOC_KEY, "doc_id", col("text").cast("binary")
    )
    segments = _find_segments_with_shared_seeds(keyed_docs, min_bytes)
    distinct_segments = materialize(_deduplicate_segments(segments))
    duplicate_hashes = distinct_segments.filter("copies > 1").select(
        *_CONTENT_HASH_COLUMNS, "copies"
    )
    duplicate_spans = skew_join(
        segments.drop("copies"), duplicate_hashes, _CONTENT_HASH_COLUMNS, "copies"
    ).select(*DOC_KEY, "first", "end")

    shard_assignments = _assign_segments_to_shards(
        distinct_segments, shard_windows, seed_pieces
    )
    segment_texts = map_batches(
        keyed_docs.join(shard_assignments, DOC_KEY),
        _read_segments,
        _SEGMENT_TEXT_SCHEMA,
        min_bytes,
    )
    shards = segment_texts.repartition("shard").sortWithinPartitions(
        "shard", *DOC_KEY, "first"
    )
    matches = map_batches(
        shards, _search_shards, _MATCH_SCHEMA, min_bytes, batch_windows
    )

    spans = duplicate_spans.unionByName(_get_confirmed_spans(matches))
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        collect_set(struct("first", "end")).alias("spans")
    )
    return map_batches(
        keyed_docs.join(spans_by_doc, DOC_KEY, "left"), _remove_spans, _REMOVAL_SCHEMA
    )


def _find_segments_with_shared_seeds(rows: DataFrame, min_bytes: int) -> DataFrame:
    segments = materialize(
        map_batches(rows, _find_segments, _SEGMENT_SCHEMA, min_bytes)
    )
    shared_seeds = materialize(
        segments.groupBy("seed").agg(F.sum("copies").alias("seen")).filter("seen > 1")
    )
    return materialize(skew_join(segments, shared_seeds, ["seed"], "seen").drop("seen"))


def _deduplicate_segments(pieces: DataFrame) -> DataFrame:
    """Deduplicate segments by content, summing `copies` and keeping the one with the lowest location hash as `example`.

    Fields are aggregated individually because aggregating a struct makes Spark sort all the rows in a task.
    """
    location_hash = xxhash64(*DOC_KEY, "first")
    representative = struct(
        *(
            min_by(name, location_hash).alias(name)
            for name in (*DOC_KEY, "first", "windows")
        )
    ).alias("example")
    return pieces.groupBy("seed", *_CONTENT_HASH_COLUMNS).agg(
        F.sum("copies").alias("copies"), representative
    )


def _assign_segments_to_shards(
    distinct_segments: DataFrame, shard_windows: int, seed_pieces: int
) -> DataFrame:
    """Assign a shard to each segment that needs suffix sorting, and collect them per document in `pieces`."""
    agg_exprs = (
        count("*").alias("pieces"),
        F.sum("example.windows").alias("all_windows"),
        F.min("copies").alias("fewest"),
    )
    seed_stats = materialize(
        distinct_segments.groupBy("seed")
        .agg(*agg_exprs)
        .filter("pieces > 1 AND fewest = 1")
    )
    shard_count = math.ceil(
        (seed_stats.agg(F.sum("all_windows")).first()[0] or 1) / shard_windows
    )
    assignment = struct(
        col("example.first"),
        col("example.windows"),
        pmod(
            xxhash64("seed", assign_salt("low", "pieces", seed_pieces)),
            lit(shard_count),
        ).alias("shard"),
        (col("pieces") > seed_pieces).alias("salted"),
    )
    segments_by_doc = skew_join(
        distinct_segments, seed_stats, ["seed"], "pieces"
    ).groupBy(*(f"example.{name}" for name in DOC_KEY))
    return segments_by_doc.agg(collect_list(assignment).alias("pieces"))


def _get_confirmed_spans(matches: DataFrame) -> DataFrame:
    """Return duplicate spans found within a shard, plus windows of salted seeds that occur in multiple shards.

    Each shard emits a given window at most once, so a window's row count equals its shard count.
    """
    is_confirmed = col("window").isNull()
    shard_count = count("*").over(
        Window.partitionBy("window", when(is_confirmed, xxhash64(*DOC_KEY, "first")))
    )
    flagged_matches = matches.withColumn("repeated", is_confirmed | (shard_count > 1))
    return flagged_matches.filter("repeated").select(*DOC_KEY, "first", "end")


def _find_segments(batches: Batches, min_bytes: int) -> Batches:
    """Split each text into segments.

    Consecutive identical segments, as in periodic text, are collapsed into one row with the `end` of the last one.
    """
    seed_bytes = max(1, min_bytes // 3)
    for chunk in iter_text_chunks(batches, max_bytes=2**20):
        data, offsets = text_bytes(chunk["text"])
        ngrams = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
        ngrams = ngrams if seed_bytes >= 8 else ngrams & (256**seed_bytes - 1)
        window_counts = np.maximum(np.diff(offsets) - min_bytes + 1, 0)
        doc_idx, starts, ends, seed_starts = compute_minimizers(
            ngrams, min_bytes - seed_bytes + 1, offsets[:-1], window_counts
        )
        hash_high, hash_low = _hash_slices(data, starts, ends + min_bytes - 1).T
        run_idx = run_starts(doc_idx, hash_high, hash_low)
        copies = np.diff(run_idx, append=len(doc_idx))
        doc_offsets = offsets[doc_idx[run_idx]]
        yield append_columns(
            chunk.select(DOC_KEY).take(doc_idx[run_idx]),
            first=(starts[run_idx] - doc_offsets).astype(np.int32),
            windows=(ends - starts)[run_idx].astype(np.int32),
            end=(ends[run_idx + copies - 1] + min_bytes - 1 - doc_offsets).astype(
                np.int32
            ),
            copies=copies.astype(np.int32),
            seed=_hash_slices(
                data, seed_starts[run_idx], seed_starts[run_idx] + seed_bytes
            )[:, 0],
            high=hash_high[run_idx],
            low=hash_low[run_idx],
        )


def _hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the 128-bit hash of each slice as two 64-bit integers."""
    slices = map(data.__getitem__, map(slice, memoryview(starts), memoryview(ends)))
    return (
        np.fromiter(map(xxhash.xxh3_128_digest, slices), "S16", len(starts))
        .view(np.int64)
        .reshape(-1, 2)
    )


def _read_segments(batches: Batches, min_bytes: int) -> Batches:
    for chunk in iter_text_chunks(batches):
        data, offsets = text_bytes(chunk["text"])
        doc_idx, segments = (
            chunk["pieces"].value_parent_indices().to_numpy(),
            chunk["pieces"].flatten(),
        )
        starts = offsets[doc_idx] + segments.field("first").to_numpy()
        ends = starts + segments.field("windows").to_numpy() + min_bytes - 1
        texts = pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )
        fields = {name: segments.field(name) for name in ("first", "shard", "salted")}
        yield append_columns(chunk.select(DOC_KEY).take(doc_idx), **fields, text=texts)


def _search_shards(batches: Batches, min_bytes: int, batch_windows: int) -> Batches:
    for segments in _iter_shards(batches):
        data, offsets = text_bytes(segments["text"])
        suffix_arrays = SuffixArrayFamily(min_bytes)
        window_counts = np.diff(offsets) - min_bytes + 1
        for start, end in split_by_size(window_counts, batch_windows):
            window_starts = concat_ranges(
                offsets[start:end] - offsets[start], window_counts[start:end]
            )
            suffix_arrays.add(data[offsets[start] : offsets[end]], window_starts)

        duplicate_starts = suffix_arrays.repeated()
        run_idx = run_starts(duplicate_starts - np.arange(len(duplicate_starts)))
        lengths = np.diff(run_idx, append=len(duplicate_starts)) + min_bytes - 1
        yield _to_document_spans(
            segments,
            offsets,
            duplicate_starts[run_idx],
            lengths,
            pa.nulls(len(run_idx), pa.binary()),
        )

        distinct_starts = suffix_arrays.distinct()
        salted_starts = distinct_starts[
            np.repeat(
                segments["salted"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )[distinct_starts]
        ]
        digest_buffer = pa.py_buffer(
            _hash_slices(data, salted_starts, salted_starts + min_bytes).tobytes()
        )
        window_digests = pa.Array.from_buffers(
            pa.binary(16), len(salted_starts), [None, digest_buffer]
        ).cast(pa.binary())
        yield _to_document_spans(
            segments, offsets, salted_starts, min_bytes, window_digests
        )


def _iter_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield one batch of segments per shard, deduplicating segments that were read from duplicate input rows."""
    for _, shard_batches in groupby(
        _split_batches_by_shard(batches), key=lambda batch: batch["shard"][0].as_py()
    ):
        yield _drop_consecutive_duplicates(pa.concat_batches(list(shard_batches)))


def _split_batches_by_shard(batches: Batches) -> Batches:
    for batch in map(_drop_consecutive_duplicates, batches):
        shard_starts = run_starts(batch["shard"].to_numpy())
        yield from map(
            batch.slice, shard_starts, np.diff(shard_starts, append=batch.num_rows)
        )


def _drop_consecutive_duplicates(pieces: pa.RecordBatch) -> pa.RecordBatch:
    return pieces.take(
        run_starts(*(pieces[name].to_numpy() for name in (*DOC_KEY, "first")))
    )


def _to_document_spans(
    pieces: pa.RecordBatch,
    offsets: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray | int,
    windows: pa.Array,
) -> pa.RecordBatch:
    """Convert positions in a shard's concatenated text to document-relative spans."""
    segment_idx = np.searchsorted(offsets, positions, "right") - 1
    starts = pieces["first"].to_numpy()[segment_idx] + positions - offsets[segment_idx]
    ends = (starts + lengths).astype(np.int32)
    return append_columns(
        pieces.select(DOC_KEY).take(segment_idx),
        first=starts.astype(np.int32),
        end=ends,
        window=windows,
    )


def _remove_spans(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        data, offsets = text_bytes(chunk["text"])
        doc_idx, starts, ends = _merge_spans(chunk["spans"], offsets)
        boundaries = np.stack((starts, ends), axis=1) + offsets[doc_idx, None]
        run_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        retained_bytes = np.frombuffer(data, np.uint8)[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        span_offsets = sizes_to_offsets(np.bincount(doc_idx, minlength=chunk.num_rows))
        cumulative_removed = sizes_to_offsets(ends - starts)[span_offsets]
        retained_buffers = [
            None,
            pa.py_buffer((offsets - cumulative_removed).astype(np.int32)),
            pa.py_buffer(retained_bytes),
        ]
        spans = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["first", "end"]
        )
        yield append_columns(
            chunk.select(["doc_id"]),
            n_bytes=np.diff(offsets),
            n_removed=np.diff(cumulative_removed),
            spans=pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            kept=pa.Array.from_buffers(pa.binary(), chunk.num_rows, retained_buffers),
        )


def _merge_spans(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their row indices, start offsets and end offsets, in order."""
    doc_idx = spans.value_parent_indices().to_numpy()
    flat_spans = spans.flatten()
    padded_offsets = offsets[doc_idx] + doc_idx
    starts, ends = (
        flat_spans.field(name).to_numpy() + padded_offsets for name in ("first", "end")
    )
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = starts > np.insert(max_ends, 0, -1)[:-1]
    return (
        doc_idx[is_new_span],
        (starts - padded_offsets)[is_new_span],
        (max_ends - padded_offsets)[np.roll(is_new_span, -1)],
    )
