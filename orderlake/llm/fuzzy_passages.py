"""Remove passages that are exact or near duplicates of text in an earlier document.

1. `anchors` finds short matches between each document and all earlier ones. The seeds at the ends of a match are its
   anchors. The first occurrence of a passage is kept.
2. The source words around those seeds are joined to the later documents as blocks of word hashes.
3. `chaining` extends the seeds into aligned passages.

Words are split on ASCII whitespace and ASCII-lowercased. Barring hash collisions, every exact copy is found, as is
every edited copy that starts and ends with a seed and has at most `max_gap - seed_window + 1` words (105 by default).
Longer edited copies are chained from segments that meet these conditions.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    greatest,
    length,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from orderlake.functions.salting import assign_salt
from orderlake.llm.anchors import MATCH_COLUMNS, SOURCE_KEY, find_matches
from orderlake.llm.arrays import sizes_to_offsets, run_starts
from orderlake.llm.batches import (
    Batches,
    map_batches,
    decode_binary_column,
    iter_text_chunks,
    append_columns,
    append_fields,
)
from orderlake.llm.chaining import Aligner, Anchor, Passage, edit_distance
from orderlake.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    NULL_ID,
    with_doc_key,
    restore_columns,
    select_id_and_text,
)
from orderlake.llm.seeds import hash_words
from orderlake.sources.scratch import materialize_result

_BLOCK_WORDS = 128
_MAX_SALTS = 1_000
_READERS_PER_SALT = 500
_PASSAGE_TYPE = pa.struct(
    [("source_id", pa.int64()), *((name, pa.int32()) for name in Passage._fields)]
)
_PASSAGE_FIELDS = ", ".join(f"{name}: int" for name in Passage._fields)
_REMOVAL_SCHEMA = f"text string, n_words long, n_removed long, passages array<struct<source_id: long, {_PASSAGE_FIELDS}>>"


@dataclass(frozen=True)
class PassageSearchConfig:
    """Search settings. Seeds are n-grams of `seed_words` words; in matching runs, the search restarts in each `seed_window`.

    At one edit per five words, a passage of 50 or more words always has four consecutive unedited words.
    """

    seed_words: int = 4
    seed_window: int = 24
    aligner: Aligner = Aligner()


def find_shared_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, remaining `text`, original `n_words`, `n_removed` word count and removed `passages`.

    Each passage has the earlier document's `source_id` plus the fields of `Passage`. Passages may overlap and are all
    matched against the original input. Repeats within a document are not detected. Rows with the same ID and text are
    treated as one document and get the same result. Texts with no shared passage, including nulls, are unchanged.
    """
    return _with_passage_removals(
        with_doc_key(select_id_and_text(docs)), config
    ).select("doc_id", "text", "n_words", "n_removed", "passages")


def remove_shared_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove the passages found by `find_shared_passages` and drop documents that had every word removed.

    If there is an `n_chars` column, it is recomputed for texts that changed.
    """
    changed = col("n_removed") > 0
    remaining = _with_passage_removals(with_doc_key(docs), config).filter(
        ~changed | (col("n_removed") < col("n_words"))
    )
    return restore_columns(remaining, docs, n_chars=when(changed, length("text")))


def _with_passage_removals(docs: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Remove shared passages from `text` and append the removal details.

    Both joins on the texts use the same key and columns, so Spark shuffles them only once.
    """
    pairs = materialize_result(
        docs.sparkSession, lambda: _build_candidate_pairs(docs, config)
    )
    block_requests = pairs.select(
        *DOC_KEY, *SOURCE_KEY, "salt", explode("blocks").alias("block")
    )
    source_blocks = block_requests.join(
        _fetch_source_blocks(docs, block_requests), [*SOURCE_KEY, "block", "salt"]
    )
    source_records = source_blocks.unionByName(
        pairs.select(*DOC_KEY, *SOURCE_KEY, "matches"), allowMissingColumns=True
    )
    source_struct = struct(*SOURCE_KEY, "matches", "block", "words")
    passthrough = docs.drop("text")
    joined = docs.join(
        source_records.groupBy(*DOC_KEY).agg(
            collect_list(source_struct).alias("clues")
        ),
        DOC_KEY,
        "left",
    )
    return map_batches(
        joined,
        _remove_passages,
        append_fields(passthrough.schema, _REMOVAL_SCHEMA),
        passthrough.columns,
        config,
    )


def _build_candidate_pairs(docs: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return one row per document-source pair, with its `matches`, the surrounding source `blocks` and a `salt`.

    Sources with common seeds get several salts to spread their matching documents across tasks and avoid skew.
    """
    match_rows = find_matches(
        docs, config.seed_words, config.seed_window, config.aligner
    )
    matches = collect_set(array(*MATCH_COLUMNS)).alias("matches")
    pairs = (
        match_rows.repartition(*DOC_KEY)
        .groupBy(*DOC_KEY, *SOURCE_KEY)
        .agg(matches, F.max("count").alias("readers"))
    )
    blocks = transform(
        "matches",
        lambda match: _blocks_around(match[2], match[3], config.aligner.max_gap),
    )
    salt = assign_salt(struct(*DOC_KEY), "readers", _READERS_PER_SALT) % _MAX_SALTS
    pairs = pairs.withColumns({"blocks": array_distinct(flatten(blocks)), "salt": salt})
    return pairs.withColumn("matches", flatten("matches"))


def _blocks_around(start: Column, end: Column, max_gap: int) -> Column:
    first = greatest(start - max_gap, lit(0))
    last = end + max_gap - 1
    return sequence(floor(first / _BLOCK_WORDS), floor(last / _BLOCK_WORDS))


def _fetch_source_blocks(docs: DataFrame, block_requests: DataFrame) -> DataFrame:
    """Return the hashed `words` of each requested block, replicated for each salt of its source."""
    per_source = block_requests.groupBy(*SOURCE_KEY).agg(
        collect_set("block"), collect_set("salt")
    )
    source_docs = docs.join(per_source.toDF(*DOC_KEY, "blocks", "salts"), DOC_KEY)
    blocks = map_batches(
        source_docs,
        _read_blocks,
        f"{DOC_KEY_SCHEMA}, salts array<int>, block long, words binary",
    )
    return blocks.select(*DOC_KEY, "block", "words", explode("salts")).toDF(
        *SOURCE_KEY, "block", "words", "salt"
    )


def _read_blocks(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        chunk = chunk.take(run_starts(*(chunk[name].to_numpy() for name in DOC_KEY)))
        words, offsets = hash_words(chunk["text"])
        row_indices = chunk["blocks"].value_parent_indices().to_numpy()
        blocks = chunk["blocks"].flatten()
        starts = offsets[row_indices] + blocks.to_numpy() * _BLOCK_WORDS
        ends, words = np.minimum(
            starts + _BLOCK_WORDS, offsets[row_indices + 1]
        ), words.astype("<u4")
        contents = pa.array(
            [words[start:end].tobytes() for start, end in zip(starts, ends)],
            pa.binary(),
        )
        yield append_columns(
            chunk.select([*DOC_KEY, "salts"]).take(row_indices),
            block=blocks,
            words=contents,
        )


class _MatchedSource:
    """A document's matches with one source, plus the fetched word blocks. Supports slicing by source word position."""

    def __init__(self):
        self.matches: list[list[int]] = []
        self.blocks: dict[int, np.ndarray] = {}

    def anchors(self, seed_words: int) -> list[Anchor]:
        """Return the seeds at both ends of each match, or only the end seed if it overlaps the previous match."""
        anchors, prev_end = [], 0
        for start, end, source_start, source_end in self.matches:
            if start >= prev_end:
                anchors.append((start, source_start))
            anchors.append((end - seed_words, source_end - seed_words))
            prev_end = end
        return anchors

    def __getitem__(self, part: slice) -> list[int]:
        words = []
        for block in range(
            part.start // _BLOCK_WORDS, (part.stop - 1) // _BLOCK_WORDS + 1
        ):
            offset = block * _BLOCK_WORDS
            words += self.blocks[block][
                max(0, part.start - offset) : part.stop - offset
            ].tolist()
        return words


def _remove_passages(
    batches: Batches, passed: list[str], config: PassageSearchConfig
) -> Batches:
    for chunk in iter_text_chunks(batches):
        has_sources = chunk["clues"].is_valid()
        words, offsets = hash_words(chunk["text"].filter(has_sources))
        offsets = offsets[sizes_to_offsets(has_sources.to_numpy(zero_copy_only=False))]
        remaining = chunk["text"].cast(pa.binary()).to_pylist()
        passages, n_removed = [[] for _ in remaining], np.zeros(
            len(remaining), np.int64
        )
        for row, sources in _iter_row_sources(chunk["clues"]):
            target = words[offsets[row] : offsets[row + 1]].astype(np.uint32).tolist()
            passages[row] = sorted(
                _align_passages(target, sources, config),
                key=lambda passage: passage[1:],
            )
            if passages[row]:
                remaining[row], n_removed[row] = _remove_word_spans(
                    remaining[row], [passage[1:3] for passage in passages[row]]
                )
        yield append_columns(
            chunk.select(passed),
            text=pa.array(remaining, pa.binary()).view(pa.string()),
            n_words=_count_words(chunk["text"]),
            n_removed=n_removed,
            passages=pa.array(passages, pa.list_(_PASSAGE_TYPE)),
        )


def _iter_row_sources(
    source_records: pa.ListArray,
) -> Iterator[tuple[int, dict[tuple[int, int], _MatchedSource]]]:
    """Yield (row index, sources by key) for each row that has source records."""
    columns = source_records.value_parent_indices(), *source_records.flatten().flatten()
    records = zip(
        *(column.to_numpy(zero_copy_only=False).tolist() for column in columns)
    )
    for row, row_records in groupby(records, key=itemgetter(0)):
        sources = defaultdict(_MatchedSource)
        for _, source_id, digest, matches, block, words in row_records:
            if words is None:
                sources[source_id, digest].matches = _find_minimal_cover(
                    matches.reshape(-1, len(MATCH_COLUMNS)).tolist()
                )
            else:
                sources[source_id, digest].blocks[int(block)] = np.frombuffer(
                    words, "<u4"
                )
        yield row, sources


def _find_minimal_cover(matches: list[list[int]]) -> list[list[int]]:
    """Return a minimal subset of matches that covers the same target words, sorted by target position."""
    cover = []
    for match in sorted(matches, key=lambda match: (match[0], -match[1], match[2:])):
        if not cover or match[1] > cover[-1][1]:
            if len(cover) > 1 and match[0] < cover[-2][1]:
                cover.pop()
            cover.append(match)
    return cover


def _align_passages(
    target: list[int],
    sources: dict[tuple[int, int], _MatchedSource],
    config: PassageSearchConfig,
) -> Iterator[tuple]:
    """Align the target with each source, earliest first.

    Chaining is skipped if every word within `max_gap` of a source's anchors is already removed. A match that the chains
    do not fully cover, e.g. because its edits are clustered, becomes a separate passage if it is within the edit limit.
    """
    keep_mask = bytearray(b"\1") * len(target)
    aligner = config.aligner

    def align_source(source: _MatchedSource) -> Iterator[Passage]:
        anchors = source.anchors(config.seed_words)
        max_gap = aligner.max_gap
        if any(
            1 in keep_mask[max(0, pos - max_gap) : pos + max_gap] for pos, _ in anchors
        ):
            yield from set(aligner.passages(target, source, anchors))
        for start, end, source_start, source_end in source.matches:
            if 1 in keep_mask[start:end]:
                edits = edit_distance(
                    target[start:end], source[source_start:source_end]
                )
                if edits * aligner.words_per_edit <= end - start:
                    yield Passage(start, end, source_start, source_end, edits)

    for (source_id, _), source in sorted(sources.items()):
        for passage in align_source(source):
            keep_mask[passage.first : passage.end] = bytes(passage.end - passage.first)
            yield (None if source_id == NULL_ID else source_id, *passage)


def _is_whitespace(content: np.ndarray) -> np.ndarray:
    return (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))


def _count_words(texts: pa.Array) -> np.ndarray:
    content, offsets = decode_binary_column(texts, "u1")
    is_space = _is_whitespace(content)
    after_boundary = np.insert(is_space, 0, True)
    after_boundary[offsets] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(after_boundary[:-1] & ~is_space), offsets)
    )


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """Remove word spans and their trailing whitespace. Return the remaining text and the number of words removed."""
    content = np.frombuffer(text, np.uint8)
    is_space = _is_whitespace(content)
    word_starts = np.flatnonzero(~is_space & np.insert(is_space[:-1], 0, True))
    keep_mask = np.ones(len(word_starts) + 1, bool)
    for start, end in spans:
        keep_mask[start + 1 : end + 1] = False
    return content[
        np.repeat(keep_mask, np.diff(word_starts, prepend=0, append=len(content)))
    ].tobytes(), int((~keep_mask).sum())
