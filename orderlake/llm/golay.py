"""Golay-code join keys: any two 64-bit fingerprints within Hamming distance 4 share at least one key.

The binary Golay code is perfect: each of the 2**23 segments lies within three bits of exactly one of its 4,096
codewords. Decoding a segment and its 23 neighbours gives either one or six codeword indices (Berkovich and El-Qawasmeh,
"Reversing the error-correction scheme for a fault-tolerant indexing", 2000). Two segments within two bits of each other
share a neighbour, and therefore an index.

A fingerprint is split into two such segments and an 18-bit remainder. A part with no bit errors matches exactly, a part
with one error matches on one half, and a part with two matches on an index or on one third. Every distribution of four
errors is covered by a row of this table, and concatenating the listed parts gives a shared key:

    errors in segment A, segment B, remainder     key
    0,        up to 2,  any                       A, an index of B
    0,        any,      up to 1                   A, half of the remainder
    up to 2,  any,      0                         an index of A, the remainder
    up to 1,  up to 2,  up to 1                   half of A, an index of B, half of the remainder
    1,        1,        2                         half of A, half of B, a third of the remainder

Every key has at least 28 bits, so about one in eight million pairs of unrelated fingerprints collides.
"""

from functools import cache, reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np

MAX_DISTANCE = 4
SEGMENT_BITS = 23

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, and its degree.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_CHECK_BITS = 11
_INDEX_BITS = SEGMENT_BITS - _CHECK_BITS
_MAX_INDICES = 6
_REMAINING_BITS = 64 - 2 * SEGMENT_BITS
_KEY_BITS = SEGMENT_BITS + _INDEX_BITS


class _Choices(NamedTuple):
    """Candidate key parts: one row of `values` per fingerprint, each value `bits` wide. Negative values are padding."""

    values: np.ndarray
    bits: int

    def beside(self, other: "_Choices") -> "_Choices":
        combined = self.values[:, :, None] << other.bits | other.values[:, None, :]
        return _Choices(
            combined.reshape(-1, combined.shape[1] * combined.shape[2]),
            self.bits + other.bits,
        )


def decode(segments: np.ndarray) -> np.ndarray:
    """Return the index of each segment's nearest codeword, i.e. the codeword's top 12 bits."""
    return (segments ^ _error_patterns()[_syndromes(segments)]) >> _CHECK_BITS


def nearby_indices(segments: np.ndarray) -> np.ndarray:
    """Return the distinct codeword indices of each segment's neighbours, padded with -1 to six per row."""
    indices = np.sort(
        decode(segments[:, None] ^ (1 << np.arange(SEGMENT_BITS))), axis=1
    )
    distinct = np.where(np.diff(indices, axis=1, prepend=-1) > 0, indices, -1)
    return np.sort(distinct, axis=1)[:, -_MAX_INDICES:]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (fingerprint indices, join keys) for signed 64-bit fingerprints, with about 80 keys per fingerprint."""
    low, high = (
        fingerprints >> shift & 2**SEGMENT_BITS - 1 for shift in (0, SEGMENT_BITS)
    )
    remainder, remainder_halves, remainder_thirds = (
        _split_bits(
            fingerprints >> 2 * SEGMENT_BITS & 2**_REMAINING_BITS - 1,
            _REMAINING_BITS,
            n_parts,
        )
        for n_parts in (1, 2, 3)
    )
    segments, halves = (
        [_split_bits(segment, SEGMENT_BITS, n_parts) for segment in (low, high)]
        for n_parts in (1, 2)
    )
    indices = [
        _Choices(nearby_indices(segment), _INDEX_BITS) for segment in (low, high)
    ]

    key_layouts = [(*halves, remainder_thirds)]
    for a, b in (0, 1), (1, 0):
        key_layouts += [
            (segments[a], indices[b]),
            (segments[a], remainder_halves),
            (indices[a], remainder),
        ]
        key_layouts += [(halves[a], indices[b], remainder_halves)]
    keys = np.hstack(
        [
            layout_id << _KEY_BITS | reduce(_Choices.beside, parts).values
            for layout_id, parts in enumerate(key_layouts)
        ]
    )
    return np.nonzero(keys >= 0)[0], keys[keys >= 0]


def _split_bits(values: np.ndarray, bits: int, n_parts: int) -> _Choices:
    """Split `bits`-wide values into `n_parts` parts, each prefixed with its part index."""
    width = -(-bits // n_parts)
    part_indices = np.arange(n_parts)
    parts = values[:, None] >> width * part_indices & 2**width - 1
    return _Choices(part_indices << width | parts, width + (n_parts - 1).bit_length())


def _syndromes(segments: np.ndarray) -> np.ndarray:
    """Return each segment modulo the generator polynomial, which is 0 for codewords."""
    for bit in reversed(range(_CHECK_BITS, SEGMENT_BITS)):
        segments = segments ^ (segments >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return segments


@cache
def _error_patterns() -> np.ndarray:
    """Build the lookup table from each syndrome to its unique error pattern of at most three bits."""
    error_positions = (
        positions
        for n_errors in range(4)
        for positions in combinations(range(SEGMENT_BITS), n_errors)
    )
    patterns = np.array(
        [sum(1 << pos for pos in positions) for positions in error_positions]
    )
    return patterns[np.argsort(_syndromes(patterns))]
