"""Find anchors: the first and last seed of each short passage that a document shares with an earlier document.

A *match* starts and ends with a shared seed, is `min_words` to `max_gap` words long, and stays within the edit rate
allowed for a passage. For each start position produced by `seeds`, we find the longest match among all earlier
occurrences of its seed. Occurrences with the same preceding word are skipped, since an earlier start covers them.

Occurrences are joined on the end seed, so those that share only a phrase are never compared. The first occurrence with
both seeds at the same distance is tried first, which resolves a passage in n documents with about n comparisons.
If another occurrence could still give a longer match, the search falls back to trying all of them.

A common seed is first searched within each slice of its occurrences. `far_seeds` then requests matches from the other
slices, but only those that reach a still unmatched word, since shorter ones would add no coverage.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import cached_property, partial, reduce
from itertools import pairwise
from operator import and_

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, octet_length, size

from orderlake.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    split_by_size,
    first_occurrence_indices,
    concat_ranges,
    run_starts,
    running_counts,
    mix64,
    windows,
)
from orderlake.llm.batches import Batches, map_batches, append_columns
from orderlake.llm.chaining import Aligner
from orderlake.llm.documents import DOC_KEY, DOC_KEY_SCHEMA
from orderlake.llm.far_seeds import with_meetings
from orderlake.llm.seeds import NO_WORD, SeedSettings, find_match_starts
from orderlake.llm.tiles import (
    START_DTYPE,
    CommonSeeds,
    ShufflePass,
    Tiles,
    shuffle_match_requests,
    shuffle_tiles,
    pack_starts,
    measure_shuffle_bytes,
    iter_complete_tiles,
)
from orderlake.operators.latest import latest_per_key
from orderlake.sources.scratch import materialize_result

SOURCE_KEY = ["source", "source_digest"]
MATCH_COLUMNS = ["place", "end", "source_place", "source_end"]
HOLDERS_PER_SLICE = 2_048
MIN_LOT_BYTES = 2**26

_BATCH_BYTES_PER_TEXT_BYTE = 2
_MATCH_SCHEMA = f"{DOC_KEY_SCHEMA}, source long, source_digest long, {', '.join(f'{name} long' for name in MATCH_COLUMNS)}, count long"
_PAIR_BATCH_SIZE = 2_048
_WORD_CLASSES = 2**11
_SOURCE_BATCH_SIZE = 256
_OCCURRENCES_PER_END = 16
_FIRST_ROUND_SIZE = 4
_PREFILTER_BATCH_SIZE = 2**20

Pairs = tuple[np.ndarray, np.ndarray]


def find_matches(
    rows: DataFrame, seed_words: int, seed_window: int, aligner: Aligner
) -> DataFrame:
    """Return one row per match: `DOC_KEY`, `SOURCE_KEY`, `MATCH_COLUMNS` and the occurrence `count` of its first seed.

    Tiles are shuffled and searched in passes of about twice the total text size. Each pass is freed before the next.
    """
    max_length = max(aligner.max_gap, aligner.min_words + seed_window - 1)
    settings = SeedSettings(
        seed_words, seed_window, aligner.min_words, max_length, aligner.words_per_edit
    )
    spark = rows.sparkSession
    texts_df = rows.select(*DOC_KEY, "text")
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    bytes_per_start = START_DTYPE.itemsize + 4 * settings.context_words

    def build_packed_starts() -> DataFrame:
        starts_df = materialize_result(
            spark, lambda: find_match_starts(texts_df, settings, total_bytes)
        )
        return pack_starts(
            texts_df.join(
                latest_per_key(starts_df, DOC_KEY, []).hint("merge"), DOC_KEY
            ),
            settings,
        )

    def run_in_passes(
        search: Callable[[ShufflePass], DataFrame], shuffle_bytes: int
    ) -> list[DataFrame]:
        num_passes = -(
            -shuffle_bytes
            // max(_BATCH_BYTES_PER_TEXT_BYTE * total_bytes, MIN_LOT_BYTES)
        )
        return [
            materialize_result(spark, partial(search, ShufflePass(i, num_passes)))
            for i in range(num_passes)
        ]

    def search_slices(shuffle_pass: ShufflePass) -> DataFrame:
        return map_batches(
            shuffle_tiles(packed_df, common_seeds, shuffle_pass),
            _matches,
            _MATCH_SCHEMA,
            settings,
        )

    def search_across_slices(shuffle_pass: ShufflePass) -> DataFrame:
        return map_batches(
            shuffle_match_requests(requests_df, common_seeds, shuffle_pass),
            _matches,
            _MATCH_SCHEMA,
            settings,
        )

    packed_df = materialize_result(spark, build_packed_starts)
    common_seeds = CommonSeeds.of(packed_df, HOLDERS_PER_SLICE)
    matches_df = reduce(
        DataFrame.union,
        run_in_passes(
            search_slices, measure_shuffle_bytes(packed_df, common_seeds) or 1
        ),
    )
    if not len(common_seeds.seeds):
        return matches_df
    requests_df = materialize_result(
        spark, lambda: with_meetings(packed_df, matches_df, settings, common_seeds)
    )
    num_starts = (
        requests_df.select(inline("meetings")).agg(F.sum(size("places"))).first()[0]
        or 0
    )
    if cross_slice_dfs := run_in_passes(
        search_across_slices, num_starts * bytes_per_start
    ):
        return matches_df.union(
            latest_per_key(
                reduce(DataFrame.union, cross_slice_dfs), [*DOC_KEY, "place"], ["end"]
            )
        )
    return matches_df


class _SeedOccurrences:
    """Search state for complete tiles: their starts, in document order per tile, and each start's best match so far."""

    def __init__(self, tiles: Tiles, settings: SeedSettings):
        self.seed_words = settings.seed_words
        self.seeding = settings
        self.reach = settings.reach
        starts = tiles.starts
        self.words = tiles.words
        self.tile = _run_start_per_row(tiles.tile)
        self.before = np.ascontiguousarray(starts["before"])
        self.offers = starts["offers"] > 0
        self.document = _run_start_per_row(
            self.tile, *(tiles.keys[name].to_numpy() for name in DOC_KEY)
        )
        can_start_match = (self.before == NO_WORD) | (
            _run_start_per_row(self.tile, self.before) > self.tile
        )
        self.longest = np.where(
            can_start_match & (self.document > self.tile), starts["longest"], 0
        )
        # Split the target into eight zones and tag each word position with its zone's bit.
        self.zones = (1 << np.arange(self.reach) * 8 // self.reach).astype(np.uint8)
        self.length = starts["settled"].astype(np.int64)
        self.source, self.source_length = np.zeros((2, len(starts)), np.int64)
        # Per source and word bucket, a bitmask of the target `zones` near which the source has no word in that bucket.
        self.lacks = np.empty((len(starts), _WORD_CLASSES), np.uint8)
        self.lacks_row = np.full(len(starts), -1)

    @cached_property
    def classes(self) -> np.ndarray:
        """The hash bucket of each word."""
        return self.words.astype(np.uint16) & _WORD_CLASSES - 1

    @cached_property
    def near(self) -> np.ndarray:
        """For each source position, a bitmask of the target `zones` that it can be aligned with."""
        distances = np.abs(
            np.arange(self.words.shape[1])[:, None] - np.arange(self.reach)
        )
        return np.bitwise_or.reduce(
            self.zones * (distances <= self.reach // self.seeding.words_per_edit),
            axis=1,
        )

    @cached_property
    def contexts(self) -> np.ndarray:
        """A hash of each start's context words."""
        return np.einsum(
            "ij,j->i",
            self.words,
            mix64(np.arange(self.words.shape[1], dtype=np.uint64)),
        )

    def search(self) -> None:
        """Find the longest match for each start, ignoring matches that do not exceed its `settled` length."""
        self._try_first_holders()
        rows, ends, seeds = self._far_seeds()
        if len(rows):
            asks = self._asks(rows, ends, seeds)
            self._try_level_holders(rows, ends, seeds, asks)
            self._try_all_holders(rows, ends, seeds, asks & self._longer(rows, ends))

    def _try_level_holders(
        self, rows: np.ndarray, ends: np.ndarray, seeds: np.ndarray, asks: np.ndarray
    ) -> None:
        """Compare with the first occurrence of each end seed at the same offset, trying the farthest seed first."""
        lengths = np.arange(1, self.reach + 1, dtype=ends.dtype)
        length_mask = (lengths >= self.seeding.min_words) & (
            lengths <= self.longest.astype(ends.dtype)[:, None]
        )
        end_range = slice(
            *np.searchsorted(ends, [self.seeding.min_words, self.reach + 1])
        )
        ends = ends[end_range]
        join_keys = (seeds[:, end_range] << 32).view(np.uint64)
        join_keys += ends
        join_keys *= GOLDEN_RATIO
        first_rows = (
            np.repeat(rows, len(ends))
            .take(first_occurrence_indices(join_keys.ravel()))
            .reshape(join_keys.shape)
        )
        eligible = asks[:, end_range] & (
            first_rows < self.document[rows, None].astype(rows.dtype)
        )
        tried = first_rows[np.arange(len(rows)), -1 - eligible[:, ::-1].argmax(axis=1)]
        has_source = eligible.any(axis=1)
        self._compare(
            rows[has_source].astype(np.int64),
            tried[has_source].astype(np.int64),
            length_mask,
        )
        cells = np.flatnonzero(
            eligible & self._longer(rows, ends) & (first_rows != tried[:, None])
        )
        pairs = np.sort(
            rows.astype(np.int64)[cells // len(ends)] << 32 | first_rows.take(cells)
        )
        self._compare(*np.divmod(pairs[run_starts(pairs)], 2**32), length_mask)

    def _try_all_holders(
        self, rows: np.ndarray, ends: np.ndarray, seeds: np.ndarray, asks: np.ndarray
    ) -> None:
        """Compare with every earlier occurrence of the end seeds selected by the `asks` mask."""
        is_queried = np.zeros(seeds.size, bool)
        is_queried[seeds[asks]] = True
        if not len(cells := np.flatnonzero(is_queried.take(seeds))):
            return
        by_seed = np.sort(seeds.take(cells) << 32 | cells)
        seed, cells = by_seed >> 32, by_seed & 2**32 - 1
        row = np.repeat(rows, len(ends)).take(cells).astype(np.int64)
        end = np.tile(ends, len(rows)).take(cells).astype(int)
        seed_start = _run_start_per_row(seed)
        doc_start = _run_start_per_row(seed, self.document.take(row))
        queries = np.flatnonzero(asks.take(cells))
        length_mask = np.zeros((len(self.words), self.reach), bool)
        is_source = self._distinct_offers()
        length_mask[rows, ends[0] - 1 :] = asks[:, : self.reach + 1 - int(ends[0])]
        high_fanout = (
            np.bincount(
                row[queries],
                (doc_start - seed_start)[queries] - _OCCURRENCES_PER_END,
                len(self.words),
            )
            > 0
        )
        queries = queries[~high_fanout[row[queries]]]
        queries = np.sort(row[queries] << 32 | queries) % 2**32

        def iter_candidate_pairs() -> Iterator[Pairs]:
            sizes = doc_start[queries] - seed_start[queries]
            offsets = np.append(run_starts(row[queries]), len(queries))
            for low, high in split_by_size(
                np.diff(sizes_to_offsets(sizes)[offsets]), 16 * _PAIR_BATCH_SIZE
            ):
                batch = slice(offsets[low], offsets[high])
                probes = np.repeat(queries[batch], sizes[batch])
                hits = concat_ranges(seed_start[queries[batch]], sizes[batch])
                in_band = (
                    np.abs(end[hits] - end[probes]) * self.seeding.words_per_edit
                    <= end[probes]
                )
                pairs = np.sort(
                    (row[probes] << 32 | row[hits])[in_band & is_source[row[hits]]]
                )
                yield np.divmod(pairs[run_starts(pairs)], 2**32)
            if high_fanout.any():
                yield from self._share_enough_words(
                    np.flatnonzero(high_fanout), length_mask, is_source
                )

        for targets, sources in _rebatch_pairs(iter_candidate_pairs()):
            # Skip pairs with the same preceding word, since an earlier start covers them.
            can_start_match = (self.before[targets] == NO_WORD) | (
                self.before[targets] != self.before[sources]
            )
            self._compare(
                targets[can_start_match], sources[can_start_match], length_mask
            )

    def _try_first_holders(self) -> None:
        """Resolve the starts that have a maximum-length match with the first occurrence in their tile.

        This fast path is tried when that is the only earlier occurrence, or both have the same farthest end seed.
        """
        targets = np.flatnonzero(self.longest > self.length)
        sources = self.tile[targets]
        seed_positions = self.longest[targets, None] - np.arange(1, self.seed_words + 1)
        eligible = (
            self.words[targets[:, None], seed_positions]
            == self.words[sources[:, None], seed_positions]
        ).all(axis=1)
        eligible |= self.document[targets] == sources + 1
        eligible &= (self.before[targets] == NO_WORD) | (
            self.before[targets] != self.before[sources]
        )
        targets = targets[eligible]
        sources = sources[eligible]
        mismatches = self.words[targets] != self.words[sources]
        inexact = np.flatnonzero(
            mismatches.any(axis=1) & (mismatches.argmax(axis=1) < self.longest[targets])
        )
        lengths = np.tile(self.longest[targets], (2, 1))
        lengths[:, inexact] = self._longest(
            targets[inexact], sources[inexact], lengths[0, inexact]
        )
        is_full = lengths[0] == self.longest[targets]
        resolved = targets[is_full]
        self.source[resolved], (self.length[resolved], self.source_length[resolved]) = (
            sources[is_full],
            lengths[:, is_full],
        )

    def _far_seeds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows to search, the possible end offsets of a match, and an end seed ID per row and offset.

        A seed's ID is the flat index of its first occurrence, and IDs are never shared between tiles. Each tile is
        included up to its last start that could still find a longer match.
        """
        unresolved_counts = sizes_to_offsets(self.longest > self.length)
        rows = np.flatnonzero(
            unresolved_counts[:-1]
            < unresolved_counts[np.searchsorted(self.tile, self.tile, "right")]
        )
        min_end = max(
            self.seeding.min_words
            - self.seeding.min_words // self.seeding.words_per_edit,
            self.seed_words,
        )
        words = self.words[rows]
        width = self.words.shape[1] - min_end + 1
        seeds = np.repeat(
            mix64(self.tile[rows].astype(np.uint64))[:, None], width, axis=1
        )
        for position in range(min_end - self.seed_words, min_end):
            seeds += words[:, position : position + width]
            seeds *= GOLDEN_RATIO
        ends = np.arange(
            min_end, min_end + width, dtype=np.min_scalar_type(min_end + width)
        )
        return (
            rows.astype(np.min_scalar_type(len(self.words))),
            ends,
            first_occurrence_indices(seeds.ravel()).reshape(seeds.shape),
        )

    def _asks(
        self, rows: np.ndarray, ends: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the end seeds to query: those that could give a longer match with an earlier document.

        A seed is skipped if all of its occurrences so far belong to starts with the same preceding word.
        """
        prev_words = self.before[rows, None]
        cell_rows = np.repeat(rows[:, None], len(ends), axis=1)

        def find_first_rows(mask: np.ndarray) -> np.ndarray:
            first_rows = np.full(seeds.size, len(self.words), rows.dtype)
            np.minimum.at(first_rows, seeds[mask].ravel(), cell_rows[mask].ravel())
            return first_rows.take(seeds)

        asks = (prev_words == NO_WORD) | (
            find_first_rows(np.repeat(prev_words, len(ends)).take(seeds) != prev_words)
            <= cell_rows
        )
        asks &= find_first_rows(self.offers[rows]) < self.document[rows, None].astype(
            rows.dtype
        )
        asks &= (ends >= self.seeding.min_words) & (
            ends <= self.longest[rows, None].astype(ends.dtype)
        )
        return asks & self._longer(rows, ends)

    def _longer(self, rows: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return ends > np.minimum(self.length[rows, None], self.reach).astype(ends.dtype)

    def _distinct_offers(self) -> np.ndarray:
        """Return a mask of the source rows, deduplicated by tile, preceding word and context, keeping the first."""
        rows = np.flatnonzero(self.offers)
        is_source = np.zeros_like(self.offers)
        group_hashes = mix64(
            (self.tile[rows] << 32 ^ self.before[rows].astype(np.uint32)).view(
                np.uint64
            )
        )
        is_source[
            rows[np.unique(self.contexts[rows] + group_hashes, return_index=True)[1]]
        ] = True
        return is_source

    def _compare(
        self, targets: np.ndarray, sources: np.ndarray, length_mask: np.ndarray
    ) -> None:
        """Align each target with its sorted sources in rounds, while a longer match in `length_mask` is possible."""
        eligible = (self.tile[targets] == self.tile[sources]) & (
            self.longest[targets] > self.length[targets]
        )
        targets, sources = targets[eligible], sources[eligible]
        exact = np.flatnonzero(
            self.words[targets, self.reach - 1] == self.words[sources, self.reach - 1]
        )
        target_words, source_words = (
            self.words[rows[exact], : self.reach] for rows in (targets, sources)
        )
        exact = exact[(target_words == source_words).all(axis=1)]
        resolved, first_indices = np.unique(targets[exact], return_index=True)
        self.source[resolved] = sources[exact][first_indices]
        self.length[resolved] = self.source_length[resolved] = (
            self.words[resolved, : self.reach] != NO_WORD
        ).sum(axis=1)
        upper_bounds = self._hopes(targets, sources, length_mask)
        round_size = _FIRST_ROUND_SIZE
        while len(pending := np.flatnonzero(upper_bounds > self.length[targets])):
            batch = pending[
                (
                    np.arange(len(pending)) - _run_start_per_row(targets[pending])
                    < round_size
                )
                | (len(pending) <= _PAIR_BATCH_SIZE)
            ]
            target, source = targets[batch], sources[batch]
            length, source_length = self._longest(target, source, upper_bounds[batch])
            order = np.lexsort((-length, target))
            best = order[run_starts(target[order])]
            best = best[length[best] > self.length[target[best]]]
            improved = target[best]
            (
                self.length[improved],
                self.source[improved],
                self.source_length[improved],
            ) = (length[best], source[best], source_length[best])
            upper_bounds[batch], round_size = 0, round_size * _FIRST_ROUND_SIZE

    def _lacks_of(self, sources: np.ndarray) -> np.ndarray:
        """Return each source's row index in `lacks`. Rows are computed lazily, since most starts are never a source."""
        uncached = np.flatnonzero(np.bincount(sources[self.lacks_row[sources] < 0]))
        num_cached = self.lacks_row.max() + 1
        self.lacks_row[uncached] = num_cached + np.arange(len(uncached))
        for offset in range(0, len(uncached), _SOURCE_BATCH_SIZE):
            batch = uncached[offset : offset + _SOURCE_BATCH_SIZE]
            missing = self.lacks[num_cached + offset :][: len(batch)].reshape(-1)
            missing[:], cells = (
                255,
                np.ascontiguousarray(self.classes[batch].T)
                + np.arange(len(batch)) * _WORD_CLASSES,
            )
            for start, end in pairwise([*run_starts(self.near), len(self.near)]):
                missing[cells[start:end].ravel()] &= ~self.near[start]
        return self.lacks_row[sources]

    def _hopes(
        self, targets: np.ndarray, sources: np.ndarray, length_mask: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each pair's match length, restricted to the lengths in `length_mask`.

        Every target word that is missing from the nearby source positions costs an edit.
        """
        lengths = np.arange(1, self.reach + 1, dtype=np.min_scalar_type(self.reach + 1))
        row_offsets = self._lacks_of(sources) * _WORD_CLASSES
        upper_bounds = np.empty(len(targets), lengths.dtype)
        for start in range(0, len(targets), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            missing = self.lacks.take(
                self.classes[targets[batch], : self.reach] + row_offsets[batch, None]
            )
            within_budget = (
                running_counts(missing & self.zones > 0)
                <= lengths // self.seeding.words_per_edit
            )
            upper_bounds[batch] = (
                (within_budget & length_mask[targets[batch]]) * lengths
            ).max(axis=1)
        return upper_bounds

    def _share_enough_words(
        self, targets: np.ndarray, length_mask: np.ndarray, is_source: np.ndarray
    ) -> Iterator[Pairs]:
        """Pair each target with the sources from earlier documents in its tile that have a nonzero `_hopes` bound."""
        source_ends = np.zeros(len(is_source), np.int64)
        np.maximum.at(source_ends, self.tile[targets], self.document[targets])
        is_source = is_source & (np.arange(len(is_source)) < source_ends[self.tile])
        sources = np.flatnonzero(is_source)
        source_offsets = sizes_to_offsets(is_source)
        tile_offsets = source_offsets[self.tile]
        num_earlier = source_offsets[self.document] - source_offsets[self.tile]
        used_buckets = (
            np.bincount(
                self.classes[targets, : self.reach].ravel(), minlength=_WORD_CLASSES
            )
            > 0
        )
        missing = np.ascontiguousarray(
            self.lacks[self._lacks_of(sources)].compress(used_buckets, axis=1).T
        )
        row_bytes = (len(sources) + 7) // 8
        by_zone = {
            zone: windows(np.packbits(missing & zone, axis=1).ravel(), row_bytes)
            for zone in set(self.zones)
        }
        targets = targets[np.argsort(-num_earlier[targets])]
        while len(targets) and num_earlier[targets[0]]:
            batch, targets = np.split(
                targets, [_PREFILTER_BATCH_SIZE // num_earlier[targets[0]] + 1]
            )
            byte_offsets, bit_offsets = np.divmod(tile_offsets[batch], 8)
            width = ((bit_offsets + num_earlier[batch]).max() + 7) // 8
            positions = (sizes_to_offsets(used_buckets) * row_bytes).take(
                self.classes[batch, : self.reach].T
            ) + byte_offsets
            edit_bitmaps = (
                by_zone[zone][indices, :width]
                for zone, indices in zip(self.zones, positions)
            )
            passed = within_edit_rate(
                edit_bitmaps, length_mask[batch], width, self.seeding.words_per_edit
            )
            for low, high in split_by_size(
                np.bitwise_count(passed).sum(axis=1), 16 * _PAIR_BATCH_SIZE
            ):
                row, byte = np.nonzero(passed[low:high])
                hit, bit = np.divmod(
                    np.flatnonzero(np.unpackbits(passed[low + row, byte]).view(bool)), 8
                )
                target = batch[low + row[hit]]
                source_index = byte[hit] * 8 + bit - bit_offsets[low + row[hit]]
                in_range = (source_index >= 0) & (source_index < num_earlier[target])
                yield target[in_range], sources[
                    (tile_offsets[target] + source_index)[in_range]
                ]

    def _longest(
        self, targets: np.ndarray, sources: np.ndarray, upper_bounds: np.ndarray
    ) -> np.ndarray:
        """Run `find_longest_matches` once per distinct pair of contexts, up to each batch's largest upper bound."""
        pair_hashes = mix64(self.contexts[targets]) + self.contexts[sources]
        _, distinct, inverse = np.unique(
            pair_hashes, return_index=True, return_inverse=True
        )
        lengths = np.empty((2, len(distinct)), np.int64)
        order = np.argsort(upper_bounds[distinct], kind="stable")
        for start in range(0, len(distinct), _PAIR_BATCH_SIZE):
            batch = order[start : start + _PAIR_BATCH_SIZE]
            settings = replace(
                self.seeding, reach=int(upper_bounds[distinct[batch[-1]]])
            )
            target_words, source_words = (
                self.words[rows[distinct[batch]], : settings.context_words]
                for rows in (targets, sources)
            )
            lengths[:, batch] = find_longest_matches(
                target_words, source_words, settings
            )
        return lengths[:, inverse]


def within_edit_rate(
    edit_bitmaps: Iterable[np.ndarray],
    length_mask: np.ndarray,
    width: int,
    words_per_edit: int,
) -> np.ndarray:
    """Return a `width`-byte bitmap per target, marking sources within the edit rate at some length in `length_mask`.

    `edit_bitmaps` yields bitmaps of the same shape for each word, marking the sources that need an edit there. Edits
    are summed in a bit-sliced counter with one array per binary digit, so each byte operation handles eight pairs.
    The top digit is a sticky overflow flag: once it is set, the count exceeds the edit budget of every length.
    """
    passed, *digits = np.zeros(
        (
            (length_mask.shape[1] // words_per_edit).bit_length() + 2,
            len(length_mask),
            width,
        ),
        np.uint8,
    )
    checked_budget = np.full(len(length_mask), -1)
    for length, (ends_here, carry) in enumerate(zip(length_mask.T, edit_bitmaps), 1):
        for digit in digits[:-1]:
            next_carry = digit & carry
            digit ^= carry
            carry = next_carry
        digits[-1] |= carry
        edit_budget = length // words_per_edit
        if len(rows := np.flatnonzero(ends_here & (checked_budget < edit_budget))):
            over_budget, checked_budget[rows] = 0, edit_budget
            for bit, digit in enumerate(digits):
                over_budget = (
                    over_budget & digit[rows]
                    if edit_budget >> bit & 1
                    else over_budget | digit[rows]
                )
            passed[rows] |= ~over_budget
    return passed


def find_longest_matches(
    targets: np.ndarray, sources: np.ndarray, settings: SeedSettings
) -> np.ndarray:
    """Return the target and source lengths of the longest match for each pair of contexts, or zeros if there is none.

    Computes banded Levenshtein distances with one bit per diagonal, following Hyyrö, "A bit-vector algorithm for
    computing Levenshtein and Damerau edit distances" (2003). For each length, this gives the distance on the lowest
    diagonal and the positive and negative deltas from there. Distances are evaluated only where a run of equal words
    ends, and only while the negative deltas up to the last such diagonal could still lead to a better match.
    """
    max_length = settings.reach
    words_per_edit = settings.words_per_edit
    lengths = np.zeros((2, len(targets)), np.int64)
    band = max_length // words_per_edit
    match_masks = _build_match_bitmasks(targets[:, :max_length], sources, band)
    pos_deltas, neg_deltas, diag_zeros = (
        np.empty((max_length + 1, len(targets)), match_masks.dtype) for _ in range(3)
    )
    neg_deltas[0], diag_zeros[0] = 2**band - 1, 1
    pos_deltas[0] = ~neg_deltas[0]
    for step, (matches, vert_pos, vert_neg, diag_zero) in enumerate(
        zip(match_masks, pos_deltas, neg_deltas, diag_zeros[1:]), 1
    ):
        np.bitwise_or(
            (matches & vert_pos) + vert_pos ^ vert_pos,
            matches | vert_neg,
            out=diag_zero,
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        diag_zero = diag_zero >> 1
        np.bitwise_or(horiz_neg, ~(diag_zero | horiz_pos), out=pos_deltas[step])
        np.bitwise_and(diag_zero, horiz_pos, out=neg_deltas[step])
    base_distances = (diag_zeros & 1 == 0).astype(np.min_scalar_type(max_length))
    for previous, distances in pairwise(base_distances):
        distances += previous

    ends = reduce(
        and_,
        (
            match_masks[settings.min_words - 1 - lag : max_length - lag]
            for lag in range(settings.seed_words)
        ),
    )
    ends[:-1] &= ~ends[1:]
    pairs, rows = np.divmod(np.flatnonzero((ends != 0).T), len(ends))
    length = rows + settings.min_words
    diagonals = ends.take(rows * len(targets) + pairs)
    cells = length * len(targets) + pairs
    span_mask = diagonals >> 1
    for power in range((2 * band).bit_length()):
        span_mask |= span_mask >> 2**power
    vert_pos = pos_deltas.take(cells)
    vert_neg = neg_deltas.take(cells) & span_mask
    lower_bounds = (
        band
        + base_distances.take(cells).astype(np.int64)
        - np.bitwise_count(vert_neg).astype(np.int64)
    )
    best_edits = np.zeros(len(targets), np.int64)
    pending = np.arange(len(pairs))

    def is_better_match(
        pair: np.ndarray, num_words: np.ndarray, edits: np.ndarray
    ) -> np.ndarray:
        return (edits * words_per_edit <= num_words) & (
            num_words + (edits < best_edits[pair]) > lengths[0][pair]
        )

    while len(pending):
        low_mask = ~diagonals & diagonals - 1
        min_edits = lower_bounds[pending] + np.bitwise_count(
            vert_pos[pending] & low_mask
        ).astype(np.int64)
        candidates = np.flatnonzero(
            is_better_match(pairs[pending], length[pending], min_edits)
        )
        pending = pending[candidates]
        diagonals = diagonals[candidates]
        low_mask = low_mask[candidates]
        pair, num_words = pairs[pending], length[pending]
        edits = min_edits[candidates] + np.bitwise_count(
            vert_neg[pending] & ~low_mask
        ).astype(np.int64)
        best = np.flatnonzero(is_better_match(pair, num_words, edits))
        best = best[run_starts(pair[best]) - 1]
        lengths[:, pair[best]] = (
            num_words[best],
            num_words[best] + np.bitwise_count(low_mask[best]) - band,
        )
        best_edits[pair[best]], diagonals = edits[best], diagonals & diagonals - 1
        remaining = np.flatnonzero((diagonals != 0) & (num_words >= lengths[0, pair]))
        pending = pending[remaining]
        diagonals = diagonals[remaining]
    return lengths


def _build_match_bitmasks(
    targets: np.ndarray, sources: np.ndarray, band: int
) -> np.ndarray:
    """Return a bitmask per target position and pair, marking the equal source words within `band` positions."""
    target_words = np.ascontiguousarray(targets.T)
    source_words = np.pad(np.ascontiguousarray(sources.T), ((band, 0), (0, 0)))
    match_masks = np.zeros(
        target_words.shape,
        np.uint32 if 2 * band < 32 else np.uint64 if 2 * band < 64 else object,
    )
    for low in reversed(range(0, 2 * band + 1, 8)):
        byte = np.zeros(target_words.shape, np.uint8)
        for diagonal in reversed(range(low, min(low + 8, 2 * band + 1))):
            byte += byte
            byte += (
                source_words[diagonal : diagonal + len(target_words)] == target_words
            ).view(np.uint8)
        match_masks <<= 8
        match_masks |= byte
    match_masks[target_words == NO_WORD] = 0
    return match_masks


def _matches(batches: Batches, settings: SeedSettings) -> Batches:
    for tiles in iter_complete_tiles(batches, settings.context_words):
        occurrences = _SeedOccurrences(tiles, settings)
        positions = tiles.starts["place"].astype(np.int64)
        occurrences.search()
        target = np.flatnonzero(occurrences.source_length)
        source = occurrences.source[target]
        yield append_columns(
            tiles.keys.take(target),
            **dict(zip(SOURCE_KEY, tiles.keys.take(source).columns)),
            place=positions[target],
            end=positions[target] + occurrences.length[target],
            source_place=positions[source],
            source_end=positions[source] + occurrences.source_length[target],
            count=tiles.starts["count"][target].astype(np.int64),
        )


def _rebatch_pairs(batches: Iterable[Pairs]) -> Iterator[Pairs]:
    """Coalesce small batches of pairs into batches large enough to compare efficiently."""
    buffer, num_pairs = [], 0
    for batch in batches:
        buffer.append(batch)
        num_pairs += len(batch[0])
        if num_pairs >= 16 * _PAIR_BATCH_SIZE:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, num_pairs = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _run_start_per_row(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the start index of its run of equal rows."""
    starts = run_starts(*columns)
    return np.repeat(starts, np.diff(starts, append=len(columns[0])))
