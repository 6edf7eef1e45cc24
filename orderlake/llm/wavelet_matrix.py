"""Wavelet matrix: an integer sequence stored as bit planes that can be queried without decoding.

See Claude et al., "The wavelet matrix" (2015). Plane 0 holds the most significant bit of every value. Each
subsequent plane holds the next bit, after a stable sort of the values by the previous bit.
"""

from dataclasses import dataclass

import numpy as np

from orderlake.llm.arrays import sizes_to_offsets

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_SELECT_BATCH_SIZE = 4096


@dataclass(frozen=True)
class BitPlane:
    """A rank/select bit vector: `size` bits in 512-bit blocks, plus the count of ones before each (1/16 overhead)."""

    size: int
    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack an array of booleans."""
        packed = np.zeros((len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        blocks = packed.view("<u8").reshape(-1, _BLOCK_WORDS)
        return cls(
            len(bits),
            blocks,
            sizes_to_offsets(np.bitwise_count(blocks).sum(axis=1)).astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, size: int, data: bytes) -> "BitPlane":
        """Deserialize the output of `to_bytes` without copying."""
        blocks = np.frombuffer(data, "<u8", (size // _BLOCK_BITS + 1) * _BLOCK_WORDS)
        return cls(
            size,
            blocks.reshape(-1, _BLOCK_WORDS),
            np.frombuffer(data, "<u4", offset=blocks.nbytes),
        )

    def to_bytes(self) -> bytes:
        """Serialize the blocks, followed by their rank counts and the total as 32-bit integers, all little-endian."""
        return self.blocks.tobytes() + self.ones_before.tobytes()

    @property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.size - int(self.ones_before[-1])

    def unpacked(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        return np.unpackbits(
            self.blocks.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at `positions`."""
        return (
            self.blocks.ravel()[positions // 64] >> (positions % 64).astype(np.uint64)
            & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        block_idx, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        mask_widths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        masks = np.where(
            mask_widths == 64,
            ~np.uint64(0),
            (np.uint64(1) << mask_widths % 64) - np.uint64(1),
        )
        return self.ones_before[block_idx] + np.bitwise_count(
            self.blocks[block_idx] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th (zero-based) occurrence of `bit` for each k in `ranks`."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        block_idx = np.searchsorted(block_ranks, ranks, "right") - 1
        positions = block_idx * _BLOCK_BITS
        local_ranks = ranks - block_ranks[block_idx]
        for start in range(0, len(ranks), _SELECT_BATCH_SIZE):
            batch_slice = slice(start, start + _SELECT_BATCH_SIZE)
            is_match = (
                np.unpackbits(
                    self.blocks[block_idx[batch_slice]].view(np.uint8),
                    axis=1,
                    bitorder="little",
                )
                == bit
            )
            positions[batch_slice] += (
                is_match.cumsum(axis=1, dtype=np.int16)
                <= local_ranks[batch_slice, None]
            ).sum(axis=1)
        return positions

    def descend(self, positions: np.ndarray, bits: np.ndarray | bool) -> np.ndarray:
        """Map `positions` to their positions in the next plane, given their `bits` in this one."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """An index over fewer than 2**32 non-negative integers, with one plane per bit of the maximum value."""

    planes: list[BitPlane]

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a sequence of integers."""
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for shift in reversed(range(max_value.bit_length())):
            bits = values & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            values = np.concatenate((values.compress(~bits), values.compress(bits)))
        return cls(planes)

    def decode(self) -> np.ndarray:
        """Reconstruct the original sequence by inverting each plane's sort, from last to first."""
        values = np.zeros(
            self.planes[0].size, np.min_scalar_type(2 ** len(self.planes) - 1)
        )
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpacked()
            unsorted = np.empty_like(values)
            unsorted[np.flatnonzero(~bits)] = values[: plane.zeros]
            unsorted[np.flatnonzero(bits)] = values[plane.zeros :] | (1 << shift)
            values = unsorted
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at `positions`, using one rank query per plane for each position."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            values = 2 * values + bits
            positions = plane.descend(positions, bits)
        return values

    def count(self, value: int) -> int:
        """Count the occurrences of `value`, using two rank queries per plane."""
        return len(self._sorted_range(value))

    def locate(self, value: int) -> np.ndarray:
        """Return the sorted positions of `value`, using one select query per plane for each occurrence."""
        match_range = self._sorted_range(value)
        positions = np.arange(match_range.start, match_range.stop)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = bool(value >> shift & 1)
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _sorted_range(self, value: int) -> range:
        """Return the contiguous index range that `value` occupies after the final sort."""
        if not 0 <= value < 2 ** len(self.planes):
            return range(0)
        bounds = np.array([0, self.planes[0].size])
        for level, plane in enumerate(self.planes, 1):
            bounds = plane.descend(
                bounds, bool(value >> (len(self.planes) - level) & 1)
            )
        return range(*bounds)
