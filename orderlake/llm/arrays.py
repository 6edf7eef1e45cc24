"""NumPy helpers for ragged arrays: variable-length sequences concatenated into one flat array."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_BYTE_SUM_MULTIPLIER = np.uint64(0x0101010101010101)
_HASH_BATCH_SIZE = 2**14
_MIN_SLOT_BITS = 16
_WINDOW_BATCH_SIZE = 2**15


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 mixing function."""
    values = values + GOLDEN_RATIO
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a signed, position-independent polynomial hash of each range of uint64 values."""
    inverse = np.uint64(pow(int(GOLDEN_RATIO), -1, 2**64))
    powers, inverse_powers = (
        np.cumprod(np.full(len(values), base)) for base in (GOLDEN_RATIO, inverse)
    )
    prefix_sums = np.insert(np.cumsum(values * powers), 0, 0)
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]).view(
        np.int64
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence in the flat array, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def first_occurrence_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the index of each uint64 hash's first occurrence, without sorting. Slot collisions are rehashed."""
    slot_bits = max(len(hashes).bit_length() - 2, _MIN_SLOT_BITS)
    table = np.full(2**slot_bits, len(hashes))
    indices = np.empty(len(hashes), np.int64)
    collided = np.empty(len(hashes), bool)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        batch = slice(start, start + _HASH_BATCH_SIZE)
        slots = (hashes[batch] >> 64 - slot_bits).view(np.int64)
        np.minimum.at(table, slots, np.arange(start, start + len(slots)))
        indices[batch] = table.take(slots)
        collided[batch] = hashes.take(indices[batch]) != hashes[batch]
    if len(collided := np.flatnonzero(collided)):
        indices[collided] = collided[
            first_occurrence_indices(hashes[collided] * GOLDEN_RATIO)
        ]
    return indices


def has_adjacent_duplicate(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that equal the previous or next value."""
    equals_next = values[1:] == values[:-1]
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[1:] |= equals_next
    is_duplicate[:-1] |= equals_next
    return is_duplicate


def running_counts(flags: np.ndarray) -> np.ndarray:
    """Return the cumulative count of set flags along each row. Counts that fit in a byte are added eight at a time."""
    num_rows, width = flags.shape
    if width > 255:
        return np.cumsum(flags, axis=1)
    counts = np.zeros((num_rows, -(-width // 8) * 8), np.uint8)
    counts[:, :width], packed = flags, counts.view("<u8")
    packed[:, 1:] += np.cumsum(np.bitwise_count(packed), axis=1, dtype=np.uint8)[:, :-1]
    packed *= _BYTE_SUM_MULTIPLIER
    return counts[:, :width]


def windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a sliding window view with `width` values per position, zero-padded at the end."""
    return sliding_window_view(np.pad(values, (0, width)), width)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges with a total size of at most `limit`. An oversized item gets its own range."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


class Minimizers(NamedTuple):
    """Runs of windows: those of sequence `owner` that start in `[first, end)` share the minimizer at index `anchor`."""

    owner: np.ndarray
    first: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def compute_minimizers(
    values: np.ndarray, window_size: int, offsets: np.ndarray, window_counts: np.ndarray
) -> Minimizers:
    """Find each sliding window's minimizer, the leftmost value with the smallest hash, so equal windows always agree.

    Sequence `i` has `window_counts[i]` consecutive windows, the first of which starts at `offsets[i]`.
    """
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for batch_start in range(0, len(values) - window_size + 1, _WINDOW_BATCH_SIZE):
        batch = values[batch_start : batch_start + _WINDOW_BATCH_SIZE + window_size - 1]
        minima = (batch * GOLDEN_RATIO) & ~_LOW_32_BITS_MASK | np.arange(
            len(batch), dtype=np.uint64
        )
        span = 1
        while span < window_size:
            step = min(span, window_size - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        changes = run_starts(minima)
        starts.append(batch_start + changes)
        anchors.append(
            batch_start + (minima[changes] & _LOW_32_BITS_MASK).astype(np.int64)
        )
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    changes = run_starts(anchors)
    starts = np.append(starts[changes], len(values))
    anchors = anchors[changes]
    ends = offsets + window_counts

    first_runs = np.searchsorted(starts, offsets, "right") - 1
    run_counts = np.where(
        window_counts > 0, np.searchsorted(starts, ends) - first_runs, 0
    )
    parent = sizes_to_parent_indices(run_counts)
    run = concat_ranges(first_runs, run_counts)
    start = np.maximum(starts[run], offsets[parent])
    end = np.minimum(starts[run + 1], ends[parent])
    return Minimizers(parent, start, end, anchors[run])
