"""Pre-filter a join on seed pairs by identifying rows that cannot match the other side.

A pair statistics record (stored in `notes`) summarizes a pair's occurrences on one side: their `count`, their maximum
`DOC_KEY`, and the preceding and following words where all occurrences agree. Records are pre-aggregated in each task
and then merged by shard, so even a frequent pair produces few of them.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from orderlake.llm.arrays import run_starts
from orderlake.llm.batches import (
    Batches,
    encode_binary_column,
    map_batches,
    decode_binary_column,
    iter_groups,
)
from orderlake.llm.documents import DOC_KEY
from orderlake.llm.seeds import NO_WORD
from orderlake.sources.scratch import stored

NEIGHBOUR_FIELDS = ("before", "after")
PAIR_STATS_DTYPE = np.dtype(
    [
        *((name, "<i8") for name in ("pair", *DOC_KEY, "count")),
        *((name, "<i4") for name in NEIGHBOUR_FIELDS),
    ]
)
PAIR_STATS_SCHEMA = "shard long, notes binary"
MAX_CELLS = 2**22
MAX_NOTES = 2**20

_CELLS_PER_PAIR = 2
_HASH_SHIFTS = (40, 46, 52)


class Sieve(NamedTuple):
    """A blocked Bloom filter where each pair sets three bits in one cell, plus statistics (`notes`) for sorted `pairs`.

    Statistics are kept only for the most frequent pairs. Rows for other pairs skip that check and are left to the join.
    """

    cells: np.ndarray
    pairs: np.ndarray
    notes: np.ndarray

    @classmethod
    def of(cls, stats_df: DataFrame, shards: int) -> "Sieve":
        """Build the filter from `shard_pair_stats` rows, collecting only one bounded-size part per shard to the driver."""
        with stored(stats_df.sparkSession, stats_df) as stats_df:
            record_count = (
                stats_df.agg(F.sum(length("notes"))).first()[0] or 0
            ) // PAIR_STATS_DTYPE.itemsize
            cells_per_shard = max(
                min(2 ** (record_count * _CELLS_PER_PAIR).bit_length(), MAX_CELLS)
                // shards,
                1,
            )
            by_shard = stats_df.repartition("shard").sortWithinPartitions("shard")
            parts = map_batches(
                by_shard,
                _build_filter_shards,
                f"{PAIR_STATS_SCHEMA}, cells binary",
                shards,
                cells_per_shard,
                MAX_NOTES // shards,
            ).toArrow()
        cells, (stats, _) = np.zeros(
            (cells_per_shard, shards), np.int64
        ), decode_binary_column(parts["notes"].combine_chunks(), PAIR_STATS_DTYPE)
        cells.T[parts["shard"].to_numpy()] = decode_binary_column(
            parts["cells"].combine_chunks(), "<i8"
        )[0].reshape(-1, cells_per_shard)
        order = np.argsort(stats["pair"])
        return cls(cells.ravel(), stats["pair"][order], stats.take(order))

    def held(self, pairs: np.ndarray) -> np.ndarray:
        """Return the indices of the `pairs` that the Bloom filter might contain."""
        indices = np.arange(len(pairs))
        cells = self.cells[pairs & (len(self.cells) - 1)]
        for shift in _HASH_SHIFTS:
            hits = np.flatnonzero(cells >> (pairs >> shift & 63) & 1)
            indices = indices[hits]
            cells = cells[hits]
            pairs = pairs[hits]
        return indices

    def useless(self, others: np.ndarray) -> np.ndarray:
        """Return the indices of the probe-side records in `others` that can be pruned before the join.

        A record can be pruned if it precedes no build-side occurrence of its pair, or shares a neighbouring word with
        all of them.
        """
        positions = np.searchsorted(self.pairs, others["pair"])
        indices = np.flatnonzero(positions < len(self.pairs))
        indices = indices[self.pairs[positions[indices]] == others["pair"][indices]]
        probe = others.take(indices)
        build = self.notes.take(positions[indices])
        not_earlier = np.where(
            probe["doc"] == build["doc"],
            probe["digest"] >= build["digest"],
            probe["doc"] > build["doc"],
        )
        same_before, same_after = (
            (probe[name] != NO_WORD) & (probe[name] == build[name])
            for name in NEIGHBOUR_FIELDS
        )
        return indices[not_earlier | same_before | same_after]


def shard_pair_stats(notes: np.ndarray, shards: int) -> pa.RecordBatch:
    """Merge pair statistics and group them by shard into `PAIR_STATS_SCHEMA` rows. `shards` must be a power of two."""
    notes = _merge_pair_stats(notes)
    notes = notes.take(np.argsort(notes["pair"] % shards))
    shard_ids = notes["pair"] % shards
    shard_starts = run_starts(shard_ids)
    return pa.record_batch(
        {
            "shard": shard_ids[shard_starts],
            "notes": encode_binary_column(notes, np.append(shard_starts, len(notes))),
        }
    )


def _merge_pair_stats(notes: np.ndarray) -> np.ndarray:
    """Aggregate the statistics into one record per pair."""
    notes = notes.take(np.lexsort((~notes["digest"], ~notes["doc"], notes["pair"])))
    group_starts = run_starts(notes["pair"])
    merged = notes.take(group_starts)
    merged["count"] = np.add.reduceat(notes["count"], group_starts)
    for name in NEIGHBOUR_FIELDS:
        min_word = np.minimum.reduceat(notes[name], group_starts)
        max_word = np.maximum.reduceat(notes[name], group_starts)
        merged[name] = np.where(min_word == max_word, min_word, NO_WORD)
    return merged


def _build_filter_shards(
    batches: Batches, shards: int, size: int, max_pairs: int
) -> Batches:
    for rows in iter_groups(batches, "shard"):
        stats = _merge_pair_stats(
            decode_binary_column(rows["notes"], PAIR_STATS_DTYPE)[0]
        )
        cells = np.zeros(size, "<i8")
        for shift in _HASH_SHIFTS:
            np.bitwise_or.at(
                cells,
                stats["pair"] // shards % size,
                1 << (stats["pair"] >> shift & 63),
            )
        most_frequent = stats.take(
            np.argsort(-stats["count"], kind="stable")[:max_pairs]
        )
        yield pa.record_batch(
            {
                "shard": rows["shard"][:1],
                "notes": [most_frequent.tobytes()],
                "cells": [cells.tobytes()],
            }
        )
