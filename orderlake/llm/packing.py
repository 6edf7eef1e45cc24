"""Length-bucketed training batches that minimize padding for a given number of buckets."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    get,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from orderlake.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)
from orderlake.llm.batches import (
    Batches,
    map_batches,
    text_bytes,
    iter_text_chunks,
    append_columns,
    append_fields,
)
from orderlake.llm.documents import with_doc_key, select_and_cast
from orderlake.llm.tokenizer import CHUNK_BYTES, Encoding
from orderlake.operators.ordered import with_row_number
from orderlake.session import get_shuffle_partitions
from orderlake.sources.scratch import materialize

_SEQUENCE_SCHEMA = (
    "doc_id long, token_offset long, n_tokens long, digest long, packed binary"
)
_SORT_COLUMNS = ["draw", "doc_id", "token_offset", "n_tokens"]
_RANGES_PER_TASK = 8


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    max_length: int = 4096,
    buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and batch documents, returning the `assign_bucketed_batches` columns plus unpadded `token_ids`.

    Each batch is in a single partition, in row order, so the output files can be used for training directly; the data
    loader adds the padding. Texts are tokenized once, and the token ids are materialized once and shuffled once, in
    the encoder's compact dtype.

    A null or empty text becomes a sequence of just the end token, if the encoding has one. Duplicate rows are packed
    separately, rows with a duplicate or null id keep their own tokens, and other columns are ignored. Empty input
    produces no batches.
    """
    _validate_batch_params(max_length, buckets, batch_tokens)
    texts = with_doc_key(docs).select(
        "doc_id", "digest", make_valid_utf8("text").alias("text")
    )
    encoded = map_batches(
        texts, _encode_sequences, _SEQUENCE_SCHEMA, encoding, max_length
    )
    sequences = materialize(encoded.withColumn("row", monotonically_increasing_id()))
    bucketed, batch_count = _assign_buckets(sequences, buckets, batch_tokens, seed)
    batched = _assign_batches(_rank_within_buckets(bucketed, batch_count), "packed")
    return map_batches(
        batched,
        _unpack_token_ids,
        append_fields(batched.drop("packed").schema, "token_ids array<int>"),
    )


def assign_bucketed_batches(
    lengths: DataFrame,
    max_length: int = 4096,
    buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign all tokens of the (`doc_id`, `n_tokens`) rows to batches of at most `batch_tokens`, including padding.

    Documents longer than `max_length` are split into several sequences, so the histogram that `optimal_boundaries`
    uses to choose the buckets has at most `max_length` rows. Sequences in a bucket are ordered pseudo-randomly by
    `seed` and numbered one range at a time. Every batch is full except possibly the last in each bucket.

    Returns one row per sequence: `doc_id`, `token_offset` within the document, `n_tokens`, `bucket`, `padded_length`,
    `batch_id` (contiguous from 0) and `batch_row`. Documents with a null length or no tokens produce no sequences.
    Duplicate rows and null ids are packed like any other row, and other columns are ignored.
    """
    _validate_batch_params(max_length, buckets, batch_tokens)
    documents = select_and_cast(lengths, doc_id="long", n_tokens="long").filter(
        "n_tokens > 0"
    )
    documents = materialize(documents.withColumn("row", monotonically_increasing_id()))
    offsets = explode(sequence(lit(0), col("n_tokens") - 1, lit(max_length)))
    length = least(col("n_tokens") - col("token_offset"), lit(max_length)).alias(
        "n_tokens"
    )
    sequences = documents.withColumn("token_offset", offsets).select(
        "doc_id", "token_offset", length, "row"
    )
    bucketed, _ = _assign_buckets(sequences, buckets, batch_tokens, seed)
    return _assign_batches(
        with_row_number(bucketed, [*_SORT_COLUMNS, "row"], "place", ["bucket"])
    )


def optimal_boundaries(
    sizes: np.ndarray, counts: np.ndarray, buckets: int
) -> np.ndarray:
    """Choose at most `buckets` upper boundaries from the ascending `sizes` to minimize total padding.

    Uses dynamic programming: `min_cost[k, j]` is the minimum padded token count for the `j` shortest sizes in `k`
    buckets, where the last bucket ends at size `j`.
    """
    cumulative_counts = sizes_to_offsets(counts)
    min_cost = np.full((buckets + 1, len(sizes) + 1), 2**62)
    min_cost[:, 0] = 0
    last_start = np.zeros_like(min_cost)
    for end, size in enumerate(sizes, 1):
        costs = min_cost[:-1, :end] + size * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        min_cost[1:, end], last_start[1:, end] = costs.min(axis=1), costs.argmin(axis=1)
    boundaries, end = [], len(sizes)
    while end:
        boundaries.append(sizes[end - 1])
        end = last_start[buckets + 1 - len(boundaries), end]
    return np.array(boundaries[::-1], np.int64)


def _validate_batch_params(max_length: int, buckets: int, batch_tokens: int) -> None:
    if not 0 < max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "there must be a bucket, and a batch must hold a sequence of max_length"
        )


def _assign_buckets(
    sequences: DataFrame, buckets: int, batch_tokens: int, seed: int
) -> tuple[DataFrame, int]:
    """Return the sequences with their `bucket`, its metadata and a random sort key (`draw`), plus the batch count."""
    sizes, counts = (
        np.array(sorted(sequences.groupBy("n_tokens").count().collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    boundaries = optimal_boundaries(sizes, counts, buckets)
    bucket_counts = np.diff(
        sizes_to_offsets(counts)[np.searchsorted(sizes, boundaries, "right")], prepend=0
    )
    capacities = batch_tokens // boundaries
    batch_offsets = sizes_to_offsets(-(-bucket_counts // capacities))

    bucket = F.size(
        F.filter(
            _long_array_literal(boundaries), lambda boundary: boundary < col("n_tokens")
        )
    )
    bucketed = sequences.withColumns(
        {"bucket": bucket, "draw": xxhash64(lit(seed), "doc_id", "token_offset")}
    )
    metadata = {
        "padded_length": boundaries,
        "capacity": capacities,
        "first_batch": batch_offsets,
    }
    enriched = bucketed.withColumns(
        {
            name: get(_long_array_literal(values), "bucket")
            for name, values in metadata.items()
        }
    )
    return enriched, int(batch_offsets[-1])


def _rank_within_buckets(bucketed: DataFrame, batch_count: int) -> DataFrame:
    """Add each sequence's rank in its bucket (`place`), shuffling the token ids once into ranges of whole batches.

    The range boundaries, a few per task, are computed without the token ids. Each sequence is then assigned to its
    range by binary search. The unique `row` is the final tiebreaker, so duplicates of one document can span many ranges.
    """
    sort_cols = [*_SORT_COLUMNS, "digest", "row"]
    sort_key = struct("bucket", *sort_cols)
    batches_per_range = batch_count // (
        _RANGES_PER_TASK * get_shuffle_partitions(bucketed.sparkSession)
    )
    is_range_start = (col("place") - 1) % (
        col("capacity") * (batches_per_range + 1)
    ) == 0
    range_starts = (
        with_row_number(bucketed.drop("packed"), sort_cols, "place", ["bucket"])
        .filter(is_range_start)
        .select(sort_key.alias("key"), "place")
    )
    range_count, ranges_json = range_starts.agg(
        count("*"), to_json(sort_array(collect_list(struct("*"))))
    ).first()
    ranges = from_json(lit(ranges_json), ArrayType(range_starts.schema))

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            get(ranges, index + step)["key"] <= sort_key, index + step
        ).otherwise(index)

    steps = lit([2**power for power in range(range_count.bit_length(), -1, -1)])
    rank = (
        get(ranges, "lot")["place"]
        + row_number().over(Window.partitionBy("lot").orderBy(*sort_cols))
        - 1
    )
    return bucketed.withColumn(
        "lot", aggregate(steps, lit(0), binary_search_step)
    ).withColumn("place", rank)


def _assign_batches(ranked: DataFrame, *passthrough_cols: str) -> DataFrame:
    batch_id = expr("first_batch + (place - 1) div capacity").alias("batch_id")
    batch_row = expr("(place - 1) % capacity").alias("batch_row")
    return ranked.select(
        "doc_id",
        "token_offset",
        "n_tokens",
        "bucket",
        "padded_length",
        batch_id,
        batch_row,
        *passthrough_cols,
    )


def _encode_sequences(batches: Batches, encoding: Encoding, max_length: int) -> Batches:
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        ids, doc_offsets = encoding.encode(chunk["text"])
        counts = -(-np.diff(doc_offsets) // max_length)
        doc_indices = sizes_to_parent_indices(counts)
        token_offsets = concat_ranges(np.zeros_like(counts), counts) * max_length
        sequence_offsets = np.append(doc_offsets[doc_indices] + token_offsets, len(ids))
        buffers = [
            None,
            pa.py_buffer((sequence_offsets * ids.itemsize).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield append_columns(
            chunk.select(["doc_id"]).take(doc_indices),
            token_offset=token_offsets,
            n_tokens=np.diff(sequence_offsets),
            digest=chunk["digest"].take(doc_indices),
            packed=pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        )


def _unpack_token_ids(batches: Batches) -> Batches:
    for batch in batches:
        (data, _), offsets = text_bytes(batch["packed"]), sizes_to_offsets(
            batch["n_tokens"].to_numpy()
        )
        ids = np.frombuffer(data, f"u{len(data) // offsets[-1]}").astype(np.int32)
        token_ids = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        yield append_columns(batch.drop_columns("packed"), token_ids=token_ids)


def _long_array_literal(values: np.ndarray) -> Column:
    return lit(values.tolist()).cast("array<long>")
