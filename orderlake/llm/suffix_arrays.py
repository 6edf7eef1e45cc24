"""Incremental suffix arrays for finding duplicate fixed-length substrings in text that arrives in batches.

Each batch is sorted into its own suffix array and merge-scanned against every level. It then becomes a new level, and
levels with equal batch counts are merged like carries in a binary counter (the logarithmic method of Bentley and Saxe,
1980). After n batches there are at most log2(n) + 1 levels. Each suffix is sorted once and merged at most log2(n) times.
"""

from typing import NamedTuple

import numpy as np

from orderlake.llm.arrays import run_starts

_BYTES_PER_SCAN_STEP = 2**19


class Level(NamedTuple):
    """A suffix array (`suffixes`) and the number of `batches` merged into it."""

    suffixes: np.ndarray
    batches: int


class SuffixArrayFamily:
    """A multi-level index of suffixes, sorted and deduplicated by their first `depth` bytes."""

    def __init__(self, depth: int):
        self.depth = depth
        self.text = b""
        self.levels: list[Level] = []
        self._matches = [np.empty(0, np.int64)]

    def add(self, text: bytes, starts: np.ndarray) -> None:
        """Append `text` and index its suffixes at offsets `starts`. Each must have at least `depth` bytes in `text`."""
        positions = len(self.text) + starts
        self.text += text
        suffixes = self._sort(positions)
        for level in self.levels:
            insert_indices, is_match = self._merge_scan(suffixes, level.suffixes)
            self._matches += [
                suffixes[is_match],
                level.suffixes[insert_indices[is_match]],
            ]
            suffixes = suffixes[~is_match]

        new_level = Level(suffixes, 1)
        while self.levels and self.levels[-1].batches == new_level.batches:
            old_level = self.levels.pop()
            insert_indices, _ = self._merge_scan(new_level.suffixes, old_level.suffixes)
            new_level = Level(
                np.insert(old_level.suffixes, insert_indices, new_level.suffixes),
                2 * old_level.batches,
            )
        self.levels.append(new_level)

    def repeated(self) -> np.ndarray:
        """Return the sorted positions of all suffixes that share their first `depth` bytes with another suffix."""
        return self._ascending(self._matches)

    def distinct(self) -> np.ndarray:
        """Return one position per distinct substring, in ascending order."""
        return self._ascending([level.suffixes for level in self.levels])

    def _sort(self, positions: np.ndarray) -> np.ndarray:
        """Build the deduplicated suffix array of a batch and record its duplicates as matches."""
        prefixes = self._strings(positions)
        order = np.argsort(prefixes, kind="stable")
        suffixes = positions[order]
        run_offsets = run_starts(prefixes[order])
        run_sizes = np.diff(run_offsets, append=len(suffixes))
        self._matches.append(suffixes[np.repeat(run_sizes > 1, run_sizes)])
        return suffixes[run_offsets]

    def _merge_scan(
        self, suffixes: np.ndarray, level: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sorted suffix's insertion index in `level` and whether it matches the entry at that index.

        Both arrays are scanned once, block by block, always advancing the one whose current block ends first.
        """
        insert_indices = np.full(len(suffixes), len(level))
        is_match = np.zeros(len(suffixes), bool)
        step = max(1, _BYTES_PER_SCAN_STEP // self.depth)
        cursor = 0
        pending = self._strings(suffixes[:step])
        for block_start in range(0, len(level), step):
            if not len(pending):
                break
            block = self._strings(level[block_start : block_start + step])
            while count := int(np.searchsorted(pending, block[-1:], "right")[0]):
                offsets = np.searchsorted(block, pending[:count])
                out_slice = slice(cursor, cursor + count)
                insert_indices[out_slice], is_match[out_slice] = (
                    block_start + offsets,
                    block[offsets] == pending[:count],
                )
                cursor += count
                pending = (
                    pending[count:]
                    if count < len(pending)
                    else self._strings(suffixes[cursor : cursor + step])
                )
        return insert_indices, is_match

    def _strings(self, positions: np.ndarray) -> np.ndarray:
        """Return the `depth`-byte substrings at `positions`. NumPy compares them as unsigned bytes."""
        sliding_windows = np.ndarray(
            len(self.text) - self.depth + 1, f"S{self.depth}", self.text, strides=(1,)
        )
        return sliding_windows[positions]

    def _ascending(self, position_lists: list[np.ndarray]) -> np.ndarray:
        present = np.zeros(len(self.text), bool)
        for positions in position_lists:
            present[positions] = True
        return np.flatnonzero(present)
