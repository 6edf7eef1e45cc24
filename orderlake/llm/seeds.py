"""Find candidate start positions for passages shared between documents.

A *seed* is an n-gram of `seed_words` words. An exact match between two texts begins at a *fork*: a left-maximal seed,
whose occurrences are not all preceded by the same word. Within long exact matches, one in every `seed_window` seeds is
selected as a *waypoint*: a minimizer anchor that is treated as having no preceding word. All other seeds only extend
matches that begin at a fork or waypoint.

Each seed occurrence gets a *mark*: bit flags for whether it also occurs in an earlier document and in a later one. An
unmatched seed implies an edit, so a fork or waypoint is a candidate *start* only if the marks after it allow a match
within the edit budget. Marks are computed from truncated hashes and range-bucketed document ids, so they can have
false positives but no false negatives.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from orderlake.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    compute_minimizers,
    sizes_to_parent_indices,
    concat_ranges,
    has_adjacent_duplicate,
    run_starts,
    running_counts,
    mix64,
    windows,
)
from orderlake.llm.batches import (
    Batches,
    Words,
    encode_binary_column,
    map_batches,
    decode_binary_column,
    iter_groups,
    iter_text_chunks,
    append_columns,
)
from orderlake.llm.documents import DOC_KEY, DOC_KEY_SCHEMA
from orderlake.session import get_shuffle_partitions

NO_WORD = 0
EARLIER, LATER, WAYPOINT = 1, 2, 4
# `longest` is a start's maximum match length in words. `flags` marks waypoints and possible sources for later documents.
FORK_DTYPE = np.dtype(
    [("home", "<u8"), ("place", "<i4"), ("longest", "<i4"), ("flags", "u1")]
)

_SHARD_TEXT_BYTES = 2**22
_HOME_RANGE_WORDS = 256
_FORK_BATCH_SIZE = 2**13
# Tag layout, high to low bits: 32 bits of seed hash, document id bucket (era), offset within a page of a chunk's words.
_ERA_BITS, _PAGE_BITS = 12, 20
_ERA_MASK = 2**_ERA_BITS - 1
_PAGE_MASK = 2**_PAGE_BITS - 1
_SEED_SUMMARY_DTYPE = np.dtype([("tag", "<u8"), ("before", "<u4")])
_DOCUMENT_DTYPE = np.dtype([(name, "<i8") for name in (*DOC_KEY, "words")])
_CHUNK_METADATA_SCHEMA = "chunk long, page long, documents binary, layout binary"


@dataclass(frozen=True)
class SeedSettings:
    """Seeding parameters: each seed has `seed_words` words, and one in every `seed_window` seeds is a waypoint.

    A match is `min_words` to `reach` words long, with at most one edit per `words_per_edit` words.
    """

    seed_words: int
    seed_window: int
    min_words: int
    reach: int
    words_per_edit: int

    def __post_init__(self):
        if (
            min(self.seed_words, self.seed_window) < 1
            or self.seed_words + self.seed_window - 1 > self.min_words
        ):
            raise ValueError(
                "a passage must be long enough to hold a whole window of seeds"
            )

    @property
    def context_words(self) -> int:
        """The maximum number of words a match can span in its source document."""
        return self.reach + self.reach // self.words_per_edit

    def target_ends(self, marks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a mask of the seeds where a match could end, for contexts of `sizes` words with a row of `marks` each.

        Each non-overlapping seed that occurs in no earlier document requires one edit.
        """
        matched = (
            np.ascontiguousarray(
                marks[:, : self.reach - self.seed_words + 1].T & EARLIER
            )
            > 0
        )
        edits, covered_until = np.zeros((2, len(marks)), np.min_scalar_type(self.reach))
        for position, end in enumerate(range(self.seed_words, self.reach + 1)):
            needs_edit = (~matched[position] & (covered_until <= position)).astype(
                edits.dtype
            )
            edits = edits + needs_edit
            covered_until = np.maximum(covered_until, needs_edit * end)
            matched[position] &= (
                (edits <= end // self.words_per_edit) & (sizes >= end)
                if end >= self.min_words
                else False
            )
        return matched.T

    def source_ends(self, marks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Like `target_ends`, but for matches with later documents. Each edit invalidates at most `seed_words` seeds."""
        ends = np.arange(self.seed_words, self.context_words + 1, dtype=sizes.dtype)
        lengths = np.arange(self.min_words, self.reach + 1)[:, None]
        max_edits = lengths // self.words_per_edit
        dtype = np.min_scalar_type(self.context_words + 1)
        intact_seeds = np.maximum(lengths + 1 - self.seed_words * (max_edits + 1), 0)
        min_matches = (
            np.where(
                np.abs(ends - lengths) <= max_edits,
                intact_seeds,
                self.context_words + 1,
            )
            .min(axis=0)
            .astype(dtype)
        )
        matched = marks[:, : len(ends)] & LATER > 0
        return (
            matched
            & (running_counts(matched) >= min_matches)
            & (ends <= sizes[:, None])
        )

    def hashes(self, word_hashes: np.ndarray) -> np.ndarray:
        """Hash the seed at each position of the `truncate_hashes` output. Seeds that overrun their text are invalid."""
        word_hashes, seeds = np.pad(word_hashes, (0, self.seed_words)), np.zeros(
            len(word_hashes), np.uint64
        )
        for offset in range(self.seed_words):
            seeds += word_hashes[offset : offset + len(seeds)]
            seeds *= GOLDEN_RATIO
        seeds ^= seeds >> 32
        return seeds


def find_match_starts(
    texts: DataFrame, settings: SeedSettings, total_bytes: int
) -> DataFrame:
    """Return each `DOC_KEY` that has `starts` (ascending `FORK_DTYPE` records), with its seed `marks` (a byte per word).

    Seeds are pre-aggregated per chunk of texts and then merged by shard, so a frequent seed costs only two entries per
    chunk. The results are then shuffled back by chunk. `total_bytes` is the size of `texts`, which are sorted within
    partitions so that a retried task produces the same chunks.
    """
    shards = max(total_bytes // _SHARD_TEXT_BYTES + 1, 256)
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    sample = texts.select("doc").orderBy(xxhash64("doc")).limit(_ERA_MASK).collect()
    id_boundaries = np.unique(np.array([row.doc for row in sample], np.int64))
    sorted_texts = texts.sortWithinPartitions(*DOC_KEY)
    summaries = map_batches(
        sorted_texts,
        _summarize_chunk_seeds,
        f"{_CHUNK_METADATA_SCHEMA}, shard long, tallies binary",
        settings,
        id_boundaries,
        shards,
    )
    by_shard = summaries.repartition("shard").sortWithinPartitions("shard")
    resolved = map_batches(
        by_shard,
        _resolve_shared_seeds,
        f"{_CHUNK_METADATA_SCHEMA}, marks binary, forks binary",
    )
    by_chunk = resolved.repartition(num_partitions, "chunk").sortWithinPartitions(
        "chunk"
    )
    return map_batches(
        by_chunk,
        _find_chunk_starts,
        f"{DOC_KEY_SCHEMA}, starts binary, marks binary",
        settings,
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased word and each text's offsets into those hashes."""
    words = Words.of(pc.ascii_lower(texts))
    return words.vocabulary_hashes().take(words.codes), words.bounds


def truncate_hashes(word_hashes: np.ndarray) -> np.ndarray:
    """Truncate word hashes to 32 bits, avoiding the `NO_WORD` sentinel."""
    return np.maximum(word_hashes.astype("<u4"), NO_WORD + 1)


def _select_anchors(
    word_hashes: np.ndarray, doc_offsets: np.ndarray, settings: SeedSettings
) -> list[int]:
    seeds = np.zeros(max(0, len(word_hashes) - settings.seed_words + 1), np.uint64)
    for offset in range(settings.seed_words):
        seeds *= GOLDEN_RATIO
        seeds += word_hashes[offset : offset + len(seeds)]
    window_counts = np.maximum(
        np.diff(doc_offsets) - settings.seed_words - settings.seed_window + 2, 0
    )
    return _thin_positions(
        compute_minimizers(
            seeds, settings.seed_window, doc_offsets[:-1], window_counts
        ).anchor.tolist(),
        settings.seed_window,
    )


def _thin_positions(positions: list[int], max_gap: int) -> list[int]:
    """Drop each position whose removal leaves a gap of at most `max_gap`. In periodic text, this drops most of them."""
    selected = positions[:1]
    for position, next_position in pairwise(positions):
        if next_position - selected[-1] > max_gap:
            selected.append(position)
    return selected + positions[-1:]


def _common_preceding_word(
    prev_words: np.ndarray, group_starts: np.ndarray
) -> np.ndarray:
    """Return the preceding word shared by all occurrences of each seed, or `NO_WORD` if they differ."""
    differs = np.diff(prev_words, prepend=prev_words[:1]) != 0
    common = prev_words[group_starts]
    differs[group_starts] = False
    common[np.searchsorted(group_starts, np.flatnonzero(differs)) - 1] = NO_WORD
    return common


def _summarize_chunk_seeds(
    batches: Batches, settings: SeedSettings, id_boundaries: np.ndarray, shards: int
) -> Batches:
    """Yield a summary row per page and shard, plus a passthrough row with each chunk's `documents` and `layout`.

    For each word, `layout` stores the locally known flags in the low byte and, in the higher bits, the distance back to
    the occurrence that represents its seed in the summary.
    """
    for chunk_number, chunk in enumerate(
        iter_text_chunks(batches), TaskContext.get().partitionId() << 32
    ):
        word_hashes, doc_offsets = hash_words(chunk["text"])
        documents = np.rec.fromarrays(
            [*(chunk[name].to_numpy() for name in DOC_KEY), np.diff(doc_offsets)],
            _DOCUMENT_DTYPE,
        )
        chunk_id = xxhash.xxh3_64_intdigest(documents.tobytes(), chunk_number) >> 1
        truncated = truncate_hashes(word_hashes)
        layout = np.zeros(len(word_hashes) + 1, "<u4")
        layout[doc_offsets] = layout[
            _select_anchors(word_hashes, doc_offsets, settings)
        ] = WAYPOINT
        seeds = settings.hashes(truncated)
        prev_words = np.where(layout, NO_WORD, np.insert(truncated, 0, NO_WORD))
        id_buckets = (
            np.searchsorted(id_boundaries, documents["doc"]).astype(np.uint64)
            << _PAGE_BITS
        )
        doc_indices = np.repeat(
            np.arange(len(chunk), dtype=np.min_scalar_type(len(chunk))),
            documents["words"],
        )
        distinct_docs = run_starts(*(documents[name] for name in DOC_KEY))
        seed_positions = concat_ranges(
            doc_offsets[distinct_docs],
            np.maximum(documents["words"][distinct_docs] - settings.seed_words + 1, 0),
        )
        for positions in np.split(
            seed_positions, run_starts(seed_positions >> _PAGE_BITS)
        )[1:]:
            page_start = int(positions[0]) & ~_PAGE_MASK
            positions = page_start + (
                np.sort(
                    seeds.view(np.int64)[positions] & ~_PAGE_MASK
                    | positions - page_start
                )
                & _PAGE_MASK
            )
            positions, common_prev_words = _first_and_last_occurrences(
                positions, run_starts(seeds[positions]), doc_indices, prev_words, layout
            )
            page_seeds = seeds[positions]
            summaries = np.empty(len(positions), _SEED_SUMMARY_DTYPE)
            summaries["tag"], summaries["before"] = (
                page_seeds << 32
                | id_buckets[doc_indices[positions]]
                | (positions - page_start).view(np.uint64),
                common_prev_words,
            )
            shard_ids = (page_seeds.view(np.int64) >> 32) * shards >> 32
            shard_starts = run_starts(shard_ids)
            yield _build_summary_batch(
                chunk_id,
                page_start,
                b"",
                b"",
                shard_ids[shard_starts],
                encode_binary_column(
                    summaries, np.append(shard_starts, len(positions))
                ),
            )
        yield _build_summary_batch(
            chunk_id,
            0,
            documents.tobytes(),
            layout[:-1].tobytes(),
            [chunk_id],
            pa.array([b""]),
        )


def _build_summary_batch(
    chunk_id: int,
    page_start: int,
    documents: bytes,
    layout: bytes,
    shards,
    summaries: pa.Array,
) -> pa.RecordBatch:
    metadata = {
        "chunk": chunk_id,
        "page": page_start,
        "documents": documents,
        "layout": layout,
    }
    batch = pa.record_batch(
        {name: pa.repeat(value, len(summaries)) for name, value in metadata.items()}
    )
    return append_columns(batch, shard=pa.array(shards), tallies=summaries)


def _first_and_last_occurrences(
    positions: np.ndarray,
    group_starts: np.ndarray,
    doc_indices: np.ndarray,
    prev_words: np.ndarray,
    layout: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative position from each seed's first and last document, with the common preceding word.

    `positions` must be sorted by seed. Updates `layout` in place with the distance from each remaining occurrence back
    to its representative, and sets both marks for occurrences in the documents in between.
    """
    sizes = np.diff(group_starts, append=len(positions))
    prev_words = prev_words[positions]
    group_starts = group_starts[sizes > 1]
    sizes = sizes[sizes > 1]
    dup_indices = concat_ranges(group_starts, sizes)
    offsets = sizes_to_offsets(sizes)
    dup_positions = positions[dup_indices]
    group_ids = sizes_to_parent_indices(sizes)
    dup_docs = doc_indices[dup_positions]
    in_first_doc = dup_docs == dup_docs[offsets[:-1]][group_ids]
    in_last_doc = dup_docs == dup_docs[offsets[1:] - 1][group_ids]
    doc_starts = run_starts(group_ids, dup_docs)
    representatives = dup_positions[
        np.where(
            in_last_doc,
            np.repeat(doc_starts, np.diff(doc_starts, append=len(dup_positions))),
            offsets[group_ids],
        )
    ]
    layout[dup_positions] |= (
        (dup_positions - representatives) << 8
        | np.where(in_first_doc | in_last_doc, 0, EARLIER | LATER)
    ).astype(np.uint32)
    prev_words[group_starts] = _common_preceding_word(
        prev_words[dup_indices], offsets[:-1]
    )
    keep_mask = np.ones(len(positions), bool)
    keep_mask[dup_indices] = dup_positions == representatives
    return positions[keep_mask], prev_words[keep_mask]


def _resolve_shared_seeds(batches: Batches) -> Batches:
    """Yield each row's shared-seed `marks` and the `home` keys of its `forks`, both packed above the page offset bits.

    A fork's `home` is a locality key: a word range in the page with the lowest hash among those containing the seed.
    Most seeds of a shared passage therefore get the same key.
    """
    for rows in iter_groups(batches, "shard"):
        summaries, row_offsets = decode_binary_column(
            rows["tallies"], _SEED_SUMMARY_DTYPE
        )
        index_bits = max(len(summaries).bit_length(), _PAGE_BITS)
        sorted_tags = np.sort(
            summaries["tag"] >> _PAGE_BITS << index_bits
            | np.arange(len(summaries), dtype=np.uint64)
        )
        is_shared = has_adjacent_duplicate(sorted_tags >> index_bits + _ERA_BITS)
        indices = (sorted_tags[is_shared] & 2**index_bits - 1).view(np.int64)
        occurrences = sorted_tags[is_shared] >> index_bits
        group_starts = run_starts(occurrences >> _ERA_BITS)
        ties = np.flatnonzero(np.diff(occurrences) == 0)
        sizes = np.diff(group_starts, append=len(indices))
        marks = np.full(len(indices), EARLIER | LATER, "<u4")
        marks[group_starts], marks[group_starts + sizes - 1] = LATER, EARLIER
        marks[ties] = marks[ties + 1] = EARLIER | LATER

        row_indices = sizes_to_parent_indices(np.diff(row_offsets))[indices]
        positions = summaries["tag"][indices] & _PAGE_MASK
        page_hashes = mix64(
            (rows["chunk"].to_numpy() + rows["page"].to_numpy()).view(np.uint64)
        )
        locality_keys = np.minimum.reduceat(
            (page_hashes[row_indices] >> _PAGE_BITS + 1)
            + positions // _HOME_RANGE_WORDS
            + 1,
            group_starts,
        )
        locality_keys = np.repeat(
            np.where(
                _common_preceding_word(summaries["before"][indices], group_starts)
                == NO_WORD,
                locality_keys,
                0,
            ),
            sizes,
        )
        order = np.argsort(
            row_indices.astype(np.min_scalar_type(len(rows))), kind="stable"
        )
        fork_indices = order[locality_keys[order] > 0]
        row_numbers = np.arange(len(row_offsets))
        mark_offsets = np.searchsorted(row_indices[order], row_numbers)
        resolved = append_columns(
            rows.drop_columns(["shard", "tallies"]),
            marks=encode_binary_column(
                (marks << _PAGE_BITS | positions.astype("<u4"))[order], mark_offsets
            ),
            forks=encode_binary_column(
                locality_keys[fork_indices] << _PAGE_BITS | positions[fork_indices],
                np.searchsorted(row_indices[fork_indices], row_numbers),
            ),
        )
        yield resolved.filter((np.diff(mark_offsets) > 0) | (np.diff(row_offsets) == 0))


def _find_chunk_starts(batches: Batches, settings: SeedSettings) -> Batches:
    for rows in iter_groups(batches, "chunk"):
        (documents, _), (layout, _) = decode_binary_column(
            rows["documents"], _DOCUMENT_DTYPE
        ), decode_binary_column(rows["layout"], "<u4")
        doc_offsets = sizes_to_offsets(documents["words"])
        representatives = np.arange(len(layout)) - (layout >> 8)
        marks = (
            _scatter_to_words(rows, "marks", "<u4", len(layout))[representatives]
            | layout
        ).astype(np.uint8)
        locality_keys = _scatter_to_words(rows, "forks", "<u8", len(layout))[
            representatives
        ]
        positions = np.flatnonzero(locality_keys)
        doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
        forks = np.zeros(len(positions), FORK_DTYPE)
        forks["home"], forks["place"] = (
            locality_keys[positions],
            positions - doc_offsets[doc_indices],
        )
        remaining_words = (doc_offsets[doc_indices + 1] - positions).astype(np.int32)
        contexts = windows(marks, settings.context_words)
        for start in range(0, len(positions), _FORK_BATCH_SIZE):
            batch_slice = slice(start, start + _FORK_BATCH_SIZE)
            forks["longest"][batch_slice], forks["flags"][batch_slice] = (
                _fork_lengths_and_flags(
                    contexts[positions[batch_slice]],
                    remaining_words[batch_slice],
                    settings,
                )
            )
        is_start = (forks["longest"] > 0) | (forks["flags"] & LATER > 0)
        start_offsets = np.searchsorted(
            doc_indices[is_start], np.arange(len(doc_offsets))
        )
        keys = pa.record_batch(
            {name: np.ascontiguousarray(documents[name]) for name in DOC_KEY}
        )
        result = append_columns(
            keys,
            starts=encode_binary_column(forks[is_start], start_offsets),
            marks=encode_binary_column(marks & EARLIER + LATER, doc_offsets),
        )
        yield result.filter(np.diff(start_offsets) > 0)


def _scatter_to_words(
    rows: pa.RecordBatch, column: str, dtype: str, word_count: int
) -> np.ndarray:
    """Scatter the values packed in `column` to their word positions in the chunk, leaving 0 elsewhere."""
    (packed, row_offsets), values = decode_binary_column(rows[column], dtype), np.zeros(
        word_count, dtype
    )
    page_starts = np.repeat(rows["page"].to_numpy(), np.diff(row_offsets))
    values[page_starts + (packed & _PAGE_MASK).astype(np.int64)] = packed >> _PAGE_BITS
    return values


def _fork_lengths_and_flags(
    marks: np.ndarray, sizes: np.ndarray, settings: SeedSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the `longest` and `flags` fields for a batch of forks."""
    max_lengths = np.zeros(len(marks), np.int32)
    flags = marks[:, 0] & WAYPOINT
    targets = np.flatnonzero(marks[:, 0] & EARLIER)
    sources = np.flatnonzero(marks[:, 0] & LATER)
    end_mask = settings.target_ends(marks[targets], sizes[targets])
    lengths = np.arange(
        settings.seed_words,
        settings.reach + 1,
        dtype=np.min_scalar_type(settings.reach + 1),
    )
    max_lengths[targets] = (end_mask * lengths).max(axis=1)
    flags[
        sources[settings.source_ends(marks[sources], sizes[sources]).any(axis=1)]
    ] |= LATER
    return max_lengths, flags
