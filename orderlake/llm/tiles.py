"""Co-locate the occurrences (*starts*) of each seed in *tiles*, along with the context words that follow them.

A seed's occurrences normally form one tile. To limit skew, those of a common seed are salted into slices: each slice is
a tile, and the first occurrence is replicated to all of them. Tiles are shuffled by *group*. Seeds from the same
passage share a `home`, which determines their group, so a document shuffles the passage's words once rather than once
per start. Common seeds with the same home are spread over a few groups per slice.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, inline, struct

from orderlake.llm.arrays import (
    sizes_to_offsets,
    split_by_size,
    sizes_to_parent_indices,
    concat_ranges,
    run_starts,
    mix64,
    windows,
)
from orderlake.llm.batches import (
    Batches,
    encode_binary_column,
    map_batches,
    decode_binary_column,
    iter_text_chunks,
    rebatch_on_group_boundaries,
    append_columns,
)
from orderlake.llm.documents import DOC_KEY, DOC_KEY_SCHEMA
from orderlake.llm.seeds import (
    FORK_DTYPE,
    LATER,
    NO_WORD,
    WAYPOINT,
    SeedSettings,
    truncate_hashes,
    hash_words,
)
from orderlake.session import get_shuffle_partitions

# A start's context is the `size` words at `offset` in its row's word array. It queries for a match longer than
# `settled` words, up to `longest`. If `offers` is set, it can be a match source for other starts.
START_DTYPE = np.dtype(
    [
        *((name, "<u8") for name in ("seed", "home", "count")),
        *(
            (name, "<i4")
            for name in (
                "place",
                "before",
                "offset",
                "size",
                "settled",
                "longest",
                "offers",
            )
        ),
    ]
)

_PACKED_SCHEMA = f"{DOC_KEY_SCHEMA}, starts binary, words binary"
_PAYLOAD_SCHEMA = f"{_PACKED_SCHEMA}, group long"
_NEIGHBOURS_PER_SLICE = 64
_GROUPS_PER_SLICE = 16
_TILE_BATCH_ROWS = 4_096


class ShufflePass(NamedTuple):
    """One pass of a multi-pass shuffle, covering the groups where `group % lots == number`."""

    number: int
    lots: int


class Tiles(NamedTuple):
    """Complete tiles, each in document order, with the `DOC_KEY`, tile index, fields and context of every start."""

    keys: pa.RecordBatch
    tile: np.ndarray
    starts: np.ndarray
    words: np.ndarray


class CommonSeeds(NamedTuple):
    """Hot keys: the sorted `seeds` with more than `slice_size` starts, and their `counts`.

    `firsts` holds the `DOC_KEY` and position of each seed's first occurrence.
    """

    slice_size: int
    seeds: np.ndarray
    counts: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, packed_df: DataFrame, slice_size: int) -> "CommonSeeds":
        """Find common seeds in the output of `pack_starts`. Collects fewer than one row per `slice_size` starts."""
        seeds_df = packed_df.select(*DOC_KEY, inline("seeds"))
        first_occurrence = F.min(struct(*DOC_KEY, "place")).alias("first")
        counts_df = (
            seeds_df.groupBy("seed")
            .agg(F.sum("count").alias("count"))
            .filter(col("count") > slice_size)
        )
        common_seeds = (
            seeds_df.drop("count")
            .join(broadcast(counts_df), "seed")
            .groupBy("seed", "count")
            .agg(first_occurrence)
        )
        common_seeds = (
            common_seeds.select("seed", "count", "first.*").toArrow().sort_by("seed")
        )
        seeds, counts, *first_columns = (
            column.to_numpy() for column in common_seeds.columns
        )
        return cls(slice_size, seeds, counts, np.column_stack(first_columns))

    def find(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the starts with a common seed, and the corresponding indices into `self.seeds`."""
        seeds = starts["seed"].astype(np.int64)
        seed_idx = np.searchsorted(self.seeds, seeds)
        indices = np.flatnonzero(seed_idx < len(self.seeds))
        indices = indices[self.seeds[seed_idx[indices]] == seeds[indices]]
        return indices, seed_idx[indices]


def pack_starts(texts_df: DataFrame, settings: SeedSettings) -> DataFrame:
    """Pack each document's `starts`, the `words` and `marks` in their contexts, and their distinct `seeds`."""
    seeds_schema = "seeds array<struct<seed: long, count: long, place: long>>"
    return map_batches(
        texts_df, _packed, f"{_PACKED_SCHEMA}, marks binary, {seeds_schema}", settings
    )


def filter_common_starts(packed_df: DataFrame, common_seeds: CommonSeeds) -> DataFrame:
    """Keep only `starts` with a common seed and their context `words` and `marks`. Drop documents that have none."""
    return map_batches(
        packed_df.drop("seeds"),
        _filter_common_start_batches,
        f"{_PACKED_SCHEMA}, marks binary",
        common_seeds,
    )


def shuffle_tiles(
    packed_df: DataFrame, common_seeds: CommonSeeds, lot: ShufflePass
) -> DataFrame:
    """Shuffle the groups of one pass, producing the input for `iter_complete_tiles`."""
    return _repartition_by_group(
        map_batches(
            packed_df.select(*DOC_KEY, "starts", "words"),
            _build_payloads,
            _PAYLOAD_SCHEMA,
            common_seeds,
            lot,
        )
    )


def measure_shuffle_bytes(packed_df: DataFrame, common_seeds: CommonSeeds) -> int:
    """Return the total payload size in bytes of `shuffle_tiles` across all passes."""
    sizes_df = map_batches(
        packed_df.select(*DOC_KEY, "starts", "words"),
        _measure_payload_bytes,
        "bytes long",
        common_seeds,
    )
    return sizes_df.agg(F.sum("bytes")).first()[0] or 0


def shuffle_match_requests(
    packed_df: DataFrame, common_seeds: CommonSeeds, lot: ShufflePass
) -> DataFrame:
    """Like `shuffle_tiles`, but each entry in a document's `meetings` routes the starts at `places` to a `tile`.

    If `asks` is set, those starts query for a match longer than `settled` words. Otherwise they are match sources.
    """
    return _repartition_by_group(
        map_batches(
            packed_df, _build_request_payloads, _PAYLOAD_SCHEMA, common_seeds, lot
        )
    )


def iter_complete_tiles(batches: Batches, context_words: int) -> Iterator[Tiles]:
    """Yield a partition's tiles in batches of a few thousand starts, dropping starts with no match candidate."""
    for payloads in rebatch_on_group_boundaries(batches, "group"):
        row_idx, starts, words, context_offsets = unpacked(payloads)
        group_ids = payloads["group"].to_numpy()[row_idx]
        order = np.lexsort((starts["seed"], group_ids))
        tile_bounds = np.append(
            run_starts(group_ids[order], starts["seed"][order]), len(order)
        )
        tile_idx = sizes_to_parent_indices(np.diff(tile_bounds))
        is_query = starts["longest"][order] > 0
        is_source = starts["offers"][order] > 0
        starts["count"][order] = np.maximum(
            starts["count"][order], np.diff(tile_bounds).view(np.uint64)[tile_idx]
        )
        query_cumsum = sizes_to_offsets(is_query)
        source_cumsum = sizes_to_offsets(is_source)
        has_candidate = is_query & (
            source_cumsum[:-1] > source_cumsum[tile_bounds[tile_idx]]
        ) | is_source & (query_cumsum[1:] < query_cumsum[tile_bounds[tile_idx + 1]])
        order = order[has_candidate]
        sizes = np.diff(run_starts(tile_idx[has_candidate]), append=has_candidate.sum())
        word_windows = windows(words, context_words)
        tile_bounds = sizes_to_offsets(sizes)
        for begin, end in split_by_size(sizes, _TILE_BATCH_ROWS):
            indices = order[tile_bounds[begin] : tile_bounds[end]]
            contexts = word_windows[context_offsets[indices]]
            contexts[
                np.arange(context_words, dtype=np.int32)
                >= starts["size"][indices, None]
            ] = NO_WORD
            yield Tiles(
                payloads.select(DOC_KEY).take(row_idx[indices]),
                sizes_to_parent_indices(sizes[begin:end]),
                starts.take(indices),
                contexts,
            )


def unpacked(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Decode packed rows into (row index of each start, starts, words, offset of each start's context in words)."""
    (starts, start_bounds), (words, word_bounds) = decode_binary_column(
        batch["starts"], START_DTYPE
    ), decode_binary_column(batch["words"], "<u4")
    row_idx = sizes_to_parent_indices(np.diff(start_bounds))
    return row_idx, starts.copy(), words, word_bounds[row_idx] + starts["offset"]


def _repartition_by_group(payloads_df: DataFrame) -> DataFrame:
    return payloads_df.repartition(
        get_shuffle_partitions(payloads_df.sparkSession), "group"
    ).sortWithinPartitions("group", *DOC_KEY)


def _packed(batches: Batches, settings: SeedSettings) -> Batches:
    last_key = None
    for chunk in iter_text_chunks(batches):
        # Deduplicate by document key. Duplicate rows are adjacent but may span chunk boundaries.
        keys = [chunk[name].to_numpy() for name in DOC_KEY]
        chunk, last_key = chunk.take(
            run_starts(*keys)[int(last_key == [key[0] for key in keys]) :]
        ), [key[-1] for key in keys]
        if not len(chunk):
            continue
        (words, word_bounds), (forks, start_bounds) = hash_words(
            chunk["text"]
        ), decode_binary_column(chunk["starts"], FORK_DTYPE)
        words = truncate_hashes(words)
        row_idx = sizes_to_parent_indices(np.diff(start_bounds))
        starts = np.zeros(len(forks), START_DTYPE)
        context_offsets = word_bounds[row_idx] + forks["place"]
        for name in ("home", "place", "longest"):
            starts[name] = forks[name]
        starts["seed"], starts["offers"] = (
            settings.hashes(words)[context_offsets],
            forks["flags"] & LATER,
        )
        starts["before"] = np.where(
            forks["flags"] & WAYPOINT, NO_WORD, words[context_offsets - 1]
        )
        starts["size"] = np.minimum(
            word_bounds[row_idx + 1] - context_offsets, settings.context_words
        )
        packed = _pack_rows(
            chunk,
            row_idx,
            start_bounds[:-1],
            starts,
            context_offsets,
            words=words,
            marks=decode_binary_column(chunk["marks"], "u1")[0],
        )
        yield append_columns(
            packed, seeds=_distinct_seeds(row_idx, starts, start_bounds)
        )


def _distinct_seeds(
    row_idx: np.ndarray, starts: np.ndarray, start_bounds: np.ndarray
) -> pa.ListArray:
    order = np.lexsort((starts["seed"], row_idx))
    run_offsets = run_starts(row_idx, starts["seed"][order])
    seeds, positions = (
        starts[name][order[run_offsets]].astype(np.int64) for name in ("seed", "place")
    )
    counts = np.diff(run_offsets, append=len(order))
    seed_stats = pa.StructArray.from_arrays(
        [seeds, counts, positions], ["seed", "count", "place"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(run_offsets, start_bounds).astype(np.int32), seed_stats
    )


def _filter_common_start_batches(
    batches: Batches, common_seeds: CommonSeeds
) -> Batches:
    for batch in filter(len, batches):
        (row_idx, starts, words, context_offsets), (marks, _) = unpacked(
            batch
        ), decode_binary_column(batch["marks"], "u1")
        if len(indices := common_seeds.find(starts)[0]):
            yield _pack_rows(
                batch,
                row_idx[indices],
                run_starts(row_idx[indices]),
                starts.take(indices),
                context_offsets[indices],
                words=words,
                marks=marks,
            )


def _build_payloads(
    batches: Batches, common_seeds: CommonSeeds, lot: ShufflePass
) -> Batches:
    """Build the payloads for one shuffle pass. Slices are assigned by hash, so task retries are deterministic."""
    for batch in filter(len, batches):
        row_idx, starts, words, context_offsets = unpacked(batch)
        indices, seed_idx = common_seeds.find(starts)
        doc_ids, digests = (
            batch[name].to_numpy()[row_idx[indices]] for name in DOC_KEY
        )
        positions = starts["place"][indices]
        n_slices = (common_seeds.counts[seed_idx] - 1) // common_seeds.slice_size + 1
        block_keys = (digests + positions // _NEIGHBOURS_PER_SLICE).view(np.uint64)
        slice_idx = (
            mix64(mix64(doc_ids.view(np.uint64)) + block_keys).view(np.int64) % n_slices
        )
        is_first = (
            np.column_stack([doc_ids, digests, positions])
            == common_seeds.firsts[seed_idx]
        ).all(axis=1)
        starts["count"][indices], n_replicas = common_seeds.counts[seed_idx], np.where(
            is_first, n_slices, 1
        )
        salted_idx = np.repeat(indices, n_replicas)
        rare_idx = np.delete(np.arange(len(starts)), indices)
        home_keys = (
            starts["home"][salted_idx] * _GROUPS_PER_SLICE
            + starts["seed"][salted_idx] % _GROUPS_PER_SLICE
        )
        salted_keys = mix64(home_keys) + concat_ranges(
            np.where(is_first, 0, slice_idx), n_replicas
        ).view(np.uint64)
        indices, group_ids = np.append(rare_idx, salted_idx), mix64(
            np.append(starts["home"][rare_idx], salted_keys)
        ).view(np.int64)
        in_pass = group_ids % lot.lots == lot.number
        yield from _pack_by_group(
            batch,
            row_idx[indices[in_pass]],
            starts.take(indices[in_pass]),
            context_offsets[indices[in_pass]],
            words,
            group_ids[in_pass],
        )


def _measure_payload_bytes(batches: Batches, common_seeds: CommonSeeds) -> Batches:
    columns = (
        payloads[name]
        for payloads in _build_payloads(batches, common_seeds, ShufflePass(0, 1))
        for name in ("starts", "words")
    )
    yield pa.record_batch(
        {"bytes": [sum(pc.sum(pc.binary_length(column)).as_py() for column in columns)]}
    )


def _build_request_payloads(
    batches: Batches, common_seeds: CommonSeeds, lot: ShufflePass
) -> Batches:
    for batch in batches:
        entries = sizes_to_offsets(
            batch["meetings"].flatten().field("places").value_lengths().to_numpy()
        )
        sizes = np.diff(
            entries[sizes_to_offsets(batch["meetings"].value_lengths().to_numpy())]
        )
        for begin, end in split_by_size(sizes, _TILE_BATCH_ROWS):
            docs = batch.slice(begin, end - begin)
            row_idx, starts, words, context_offsets = unpacked(docs)
            request_rows = docs["meetings"].value_parent_indices().to_numpy()
            requests = docs["meetings"].flatten()
            in_pass = requests.field("tile").to_numpy() % lot.lots == lot.number
            tile_ids, is_query, entries = requests.filter(in_pass).flatten()
            request_idx = entries.value_parent_indices().to_numpy()
            request_rows = request_rows[in_pass][request_idx]
            tile_ids = tile_ids.to_numpy()[request_idx]
            is_query = is_query.to_numpy(False)[request_idx]
            positions, matched_lengths = (
                column.to_numpy() for column in entries.flatten().flatten()
            )
            indices = np.searchsorted(
                row_idx << 32 | starts["place"], request_rows << 32 | positions
            )
            starts = starts.take(indices)
            starts["count"] = common_seeds.counts[common_seeds.find(starts)[1]]
            starts["settled"], starts["longest"], starts["offers"] = (
                matched_lengths,
                starts["longest"] * is_query,
                ~is_query,
            )
            yield from _pack_by_group(
                docs, request_rows, starts, context_offsets[indices], words, tile_ids
            )


def _pack_by_group(
    docs: pa.RecordBatch,
    row_idx: np.ndarray,
    starts: np.ndarray,
    context_offsets: np.ndarray,
    words: np.ndarray,
    group_ids: np.ndarray,
) -> Batches:
    """Emit one row per (document, group) with its starts and their contexts, storing overlapping words only once."""
    order = np.lexsort((context_offsets, group_ids, row_idx))
    sizes = np.diff(run_starts(row_idx[order], group_ids[order]), append=len(order))
    start_bounds = sizes_to_offsets(sizes)
    for begin, end in split_by_size(sizes, _TILE_BATCH_ROWS):
        indices = order[start_bounds[begin] : start_bounds[end]]
        row_offsets = start_bounds[begin:end] - start_bounds[begin]
        payloads = _pack_rows(
            docs,
            row_idx[indices],
            row_offsets,
            starts.take(indices),
            context_offsets[indices],
            words=words,
        )
        yield append_columns(payloads, group=group_ids[indices[row_offsets]])


def _count_added_words(
    row_offsets: np.ndarray, context_offsets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Count the words in each context not covered by the previous one. A new row begins at each of `row_offsets`."""
    n_added = np.minimum(
        np.diff(context_offsets.astype(np.int64) + sizes, prepend=0), sizes
    )
    n_added[row_offsets] = sizes[row_offsets]
    return n_added


def _pack_rows(
    docs: pa.RecordBatch,
    row_idx: np.ndarray,
    row_offsets: np.ndarray,
    starts: np.ndarray,
    context_offsets: np.ndarray,
    **per_word_arrays,
) -> pa.RecordBatch:
    """Pack starts and their contexts into binary columns, beginning a new row at each of `row_offsets`.

    `context_offsets` index into `per_word_arrays` and must be ascending within each output row.
    """
    n_added = _count_added_words(row_offsets, context_offsets, starts["size"])
    word_cumsum = sizes_to_offsets(n_added)
    start_bounds = np.append(row_offsets, len(starts))
    starts["offset"] = (
        word_cumsum[1:]
        - starts["size"]
        - np.repeat(word_cumsum[row_offsets], np.diff(start_bounds))
    )
    word_idx = concat_ranges(context_offsets + starts["size"] - n_added, n_added)
    columns = {
        name: encode_binary_column(values[word_idx], word_cumsum[start_bounds])
        for name, values in per_word_arrays.items()
    }
    return append_columns(
        docs.select(DOC_KEY).take(row_idx[row_offsets]),
        starts=encode_binary_column(starts, start_bounds),
        **columns,
    )
