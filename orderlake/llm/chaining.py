"""Find near-duplicate passages in two word sequences by chaining and extending their shared seeds.

An *anchor* is a pair of target and source positions at which the same seed starts. Anchors whose positions increase
in both sequences are chained, as in Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome comparison"
(2005). The words between a chain's anchors and beyond its ends are then aligned.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, count
from operator import ne
from typing import NamedTuple

Anchor = tuple[int, int]

_NO_PREDECESSOR = (-math.inf, -1)


class Passage(NamedTuple):
    """Target words `[first, end)` aligned to a source span with `edits` substitutions, insertions or deletions."""

    first: int
    end: int
    source_first: int
    source_end: int
    edits: int


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries over `places` positions."""

    def __init__(self, places: int):
        self._nodes = [_NO_PREDECESSOR] * (places + 1)

    def raise_to(self, index: int, value: tuple[float, int]) -> None:
        """Set the entry at `index` to the maximum of its current value and `value`."""
        node, nodes = index + 1, self._nodes
        while node < len(nodes) and nodes[node] < value:
            nodes[node] = value
            node += node & -node

    def before(self, index: int) -> tuple[float, int]:
        """Return the maximum value over all positions before `index`."""
        best, nodes = _NO_PREDECESSOR, self._nodes
        while index:
            best = max(best, nodes[index])
            index &= index - 1
        return best


def chain_anchors(anchors: Sequence[Anchor], max_gap: int) -> Iterator[list[Anchor]]:
    """Group anchors into chains that strictly increase in both sequences, yielding the highest-scoring chain first.

    Each anchor scores `2 * max_gap`, with a gap penalty of 1 per word between anchors in each sequence. The penalty
    decomposes into one term per anchor, so the best predecessor is a prefix maximum over source positions.
    """
    anchors = sorted(anchors, key=lambda anchor: (anchor[0], -anchor[1]))
    source_positions = sorted({source_pos for _, source_pos in anchors})
    tree = MaxFenwickTree(len(source_positions))
    scores = []
    predecessors = []
    for index, (target_pos, source_pos) in enumerate(anchors):
        rank = bisect_left(source_positions, source_pos)
        prefix_max, predecessor = tree.before(rank)
        chain_score = prefix_max - target_pos - source_pos
        scores.append(2 * max_gap + max(chain_score, 0))
        predecessors.append(predecessor if chain_score > 0 else -1)
        tree.raise_to(rank, (scores[-1] + target_pos + source_pos, index))

    visited = {-1}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def edit_distance(target: Sequence[int], source: Sequence[int]) -> int:
    """Compute the Levenshtein distance with the bit-vector algorithm of Myers (1999)."""
    if target == source:
        return 0
    for _ in range(2):
        # Strip the common prefix and suffix, which do not affect the distance.
        prefix_length = next(
            compress(count(), map(ne, target, source)), min(len(target), len(source))
        )
        target = target[prefix_length:][::-1]
        source = source[prefix_length:][::-1]
    match_masks = {}
    for position, word in enumerate(target):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(target)) - 1
    vert_pos, vert_neg = full_mask, 0
    for word in source:
        matches = match_masks.get(word, 0) | vert_neg
        diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos) | matches
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(source) + vert_pos.bit_count() - vert_neg.bit_count()


@dataclass(frozen=True)
class Aligner:
    """Finds passages of at least `min_words` target words, with at most one edit per `words_per_edit` target words.

    Only words within `max_gap` of an anchor are aligned, and extension stops after `patience` edits without a score
    improvement.
    """

    min_words: int = 50
    words_per_edit: int = 5
    max_gap: int = 128
    patience: int = 4

    def passages(
        self, target: Sequence[int], source: Sequence[int], anchors: Sequence[Anchor]
    ) -> Iterator[Passage]:
        """Yield the aligned passages of each chain. Only source slices within `max_gap` words of an anchor are read."""
        for chain in chain_anchors(anchors, self.max_gap):
            for segment, edits in self._sound_stretches(target, source, chain):
                candidates = self._alignments(target, source, segment, edits)
                yield from (
                    passage
                    for passage in candidates
                    if passage.end - passage.first >= self.min_words
                )

    def _alignments(
        self,
        target: Sequence[int],
        source: Sequence[int],
        segment: list[Anchor],
        edits: int,
    ) -> Iterator[Passage]:
        """Yield the segment's alignment, plus that of any anchor near its ends that extends further on its own.

        The latter can happen when repeated text pulls the chain onto the wrong diagonal.
        """
        head, tail = segment[0], segment[-1]
        passage = self._grown(target, source, head, tail, edits)
        yield passage
        for anchor in segment if edits else ():
            near_start = anchor[0] < passage.first + self.min_words and _diagonal(
                anchor
            ) != _diagonal(head)
            near_end = anchor[0] > passage.end - self.min_words and _diagonal(
                anchor
            ) != _diagonal(tail)
            if near_start or near_end:
                anchor_passage = self._grown(target, source, anchor, anchor, 0)
                if (
                    anchor_passage.first < passage.first
                    or anchor_passage.end > passage.end
                ):
                    yield anchor_passage

    def _grown(
        self,
        target: Sequence[int],
        source: Sequence[int],
        head: Anchor,
        tail: Anchor,
        edits: int,
    ) -> Passage:
        left = self._extend(
            self._before(target, head[0]), self._before(source, head[1])
        )
        right = self._extend(
            target[tail[0] : tail[0] + self.max_gap],
            source[tail[1] : tail[1] + self.max_gap],
        )
        start, end = head[0] - left[0], tail[0] + right[0]
        return Passage(
            start,
            end,
            head[1] - left[1],
            tail[1] + right[1],
            edits + left[2] + right[2],
        )

    def _before(self, words: Sequence[int], position: int) -> Sequence[int]:
        return words[max(0, position - self.max_gap) : position][::-1]

    def _sound_stretches(
        self, target: Sequence[int], source: Sequence[int], chain: list[Anchor]
    ) -> Iterator[tuple[list[Anchor], int]]:
        """Split a chain at gaps that are too long or exceed the edit rate, yielding each segment and its edit count."""
        segment, edits = chain[:1], 0
        for previous, current in zip(chain, chain[1:]):
            target_gap = current[0] - previous[0]
            source_gap = current[1] - previous[1]
            gap_edits = math.inf
            if max(target_gap, source_gap) <= 2 * self.max_gap:
                gap_edits = edit_distance(
                    target[previous[0] : current[0]], source[previous[1] : current[1]]
                )
            if gap_edits * self.words_per_edit <= target_gap:
                segment.append(current)
                edits += gap_edits
            else:
                yield segment, edits
                segment, edits = [current], 0
        yield segment, edits

    def _extend(
        self, target: Sequence[int], source: Sequence[int]
    ) -> tuple[int, int, int]:
        """Return the target length, source length and edit count of the best-scoring prefix alignment.

        Each target word scores 1 and each edit `-words_per_edit`. For each edit count, `wavefront` holds the furthest
        target position reached on each diagonal.
        """
        best = (0, 0, 0)
        best_score = 0
        edits = 0
        wavefront = {0: 0}
        while wavefront and edits - best[2] <= self.patience:
            next_wavefront = {}
            for diagonal, position in wavefront.items():
                limit = min(len(target), len(source) - diagonal)
                if position > limit:
                    continue
                while (
                    position < limit and target[position] == source[position + diagonal]
                ):
                    position += 1
                if position - edits * self.words_per_edit > best_score:
                    best = (position, position + diagonal, edits)
                    best_score = position - edits * self.words_per_edit
                for next_diagonal, next_position in (
                    (diagonal, position + 1),
                    (diagonal - 1, position + 1),
                    (diagonal + 1, position),
                ):
                    if next_position > next_wavefront.get(next_diagonal, -1):
                        next_wavefront[next_diagonal] = next_position
            wavefront, edits = next_wavefront, edits + 1
        return best


def _diagonal(anchor: Anchor) -> int:
    return anchor[1] - anchor[0]
