"""Find which documents with a common seed still need comparing after each of the seed's slices has been searched.

A longer match ends in a *far seed* present in both documents. Each start position therefore emits a *query* (`asks`)
for every far seed at which a match could cover a still unmatched word, and is compared with the earlier *candidate*
starts (`offers`) that have the same *pair* of seeds. Documents that share only a phrase or a line are never compared,
however many there are.

Repetitive text contains the same pair at many positions. Each row therefore represents one pair in one block
(`stretch`) of a document and lists its endpoints there in `ends`. A block has as many words as a slice has starts. The
row is joined and assigned to tiles once for all of its endpoints.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from orderlake.functions.salting import explode_salts, assign_salt
from orderlake.llm.arrays import GOLDEN_RATIO, split_by_size, run_starts, mix64, windows
from orderlake.llm.batches import (
    Batches,
    map_batches,
    decode_binary_column,
    append_columns,
)
from orderlake.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    with_columns_evaluated_once,
    skew_join,
)
from orderlake.llm.seeds import NO_WORD, SeedSettings
from orderlake.llm.sieves import (
    NEIGHBOUR_FIELDS,
    PAIR_STATS_DTYPE,
    PAIR_STATS_SCHEMA,
    Sieve,
    shard_pair_stats,
)
from orderlake.llm.tiles import CommonSeeds, filter_common_starts, unpacked
from orderlake.session import get_shuffle_partitions
from orderlake.sources.scratch import materialize, materialize_result

_ENDPOINT_TYPE = "struct<place: int, settled: int, before: int, after: int>"
_PAIR_SCHEMA = f"{DOC_KEY_SCHEMA}, stretch long, pair long, asks boolean, ends array<{_ENDPOINT_TYPE}>"
_START_BATCH_SIZE = 2_048


def with_meetings(
    packed: DataFrame,
    matches: DataFrame,
    seed_settings: SeedSettings,
    common_seeds: CommonSeeds,
) -> DataFrame:
    """Return the `packed` documents that need more comparisons, given the `matches` already found within slices.

    The `meetings` column holds their requests for `shuffle_match_requests`. The query and candidate sides are each
    prefiltered by a `Sieve` built from the other, so most unmatched pairs never become rows. If a pair is itself a hot
    key, both sides are salted and every query slice is compared with every candidate slice.
    """
    spark = packed.sparkSession
    shard_count = 2 ** (get_shuffle_partitions(packed.sparkSession).bit_length() - 1)
    matches_by_doc = matches.groupBy(*DOC_KEY).agg(
        collect_list(struct("place", "end")).alias("matched")
    )
    docs_with_matches = materialize_result(
        spark,
        lambda: filter_common_starts(packed, common_seeds).join(
            matches_by_doc.hint("merge"), DOC_KEY, "left"
        ),
    )
    common_seed_docs = docs_with_matches.drop("matched")

    def build_filtered_endpoints(
        docs: DataFrame, asks: bool, pair_stats: DataFrame
    ) -> DataFrame:
        pair_filter = spark.sparkContext.broadcast(Sieve.of(pair_stats, shard_count))
        endpoints = materialize(
            map_batches(
                docs,
                _generate_pair_endpoints,
                _PAIR_SCHEMA,
                seed_settings,
                common_seeds,
                asks,
                pair_filter,
            )
        )
        pair_filter.unpersist()
        return endpoints

    candidates = build_filtered_endpoints(
        common_seed_docs,
        False,
        map_batches(
            docs_with_matches,
            _shard_query_records,
            PAIR_STATS_SCHEMA,
            seed_settings,
            common_seeds,
            shard_count,
        ),
    )
    queries = build_filtered_endpoints(
        docs_with_matches,
        True,
        map_batches(
            candidates, _shard_candidate_records, PAIR_STATS_SCHEMA, shard_count
        ),
    )
    endpoints = materialize(_with_partners(queries, candidates))

    is_query = col("asks")
    other_salt = col("met")
    position_count = size("places")
    agg_exprs = F.sum(position_count).alias("count"), F.sum(
        position_count * is_query.cast("int")
    ).alias("askers")
    pair_counts = materialize(endpoints.groupBy("pair").agg(*agg_exprs))
    side_count = when(is_query, col("askers")).otherwise(col("count") - col("askers"))
    endpoints = skew_join(endpoints, pair_counts, ["pair"], "count").withColumns(
        {"own": side_count, "others": col("count") - side_count}
    )
    endpoints = endpoints.filter("others > 0").withColumn(
        "met", explode_salts("others", common_seeds.slice_size)
    )
    salt = assign_salt(struct(*DOC_KEY, "stretch"), "own", common_seeds.slice_size)
    tile = (
        when(is_query, xxhash64("pair", salt, other_salt))
        .otherwise(xxhash64("pair", other_salt, salt))
        .alias("tile")
    )
    match_requests = endpoints.groupBy(*DOC_KEY).agg(
        collect_list(struct(tile, "asks", "places")).alias("meetings")
    )
    return common_seed_docs.drop("marks").join(match_requests.hint("merge"), DOC_KEY)


def _with_partners(asked: DataFrame, offered: DataFrame) -> DataFrame:
    """Keep query and candidate rows that could match a document on the other side, listing those starts in `places`."""
    joined_stats = _aggregate_join_side(asked, "asked", F.max).join(
        _aggregate_join_side(offered, "offered", F.min), "pair"
    )
    pair_stats = materialize(
        joined_stats.withColumn("count", col("asked.count") + col("offered.count"))
    )
    is_query = col("asks")
    doc_key = struct(*DOC_KEY)
    other_side = when(is_query, col("offered")).otherwise(col("asked"))
    endpoints = skew_join(asked.union(offered), pair_stats, ["pair"], "count")
    endpoints = endpoints.filter(
        when(is_query, doc_key > other_side["outermost"]).otherwise(
            doc_key < other_side["outermost"]
        )
    )

    def can_be_maximal(endpoint: Column) -> Column:
        """Check whether a match at this endpoint could be maximal.

        If both sides have the same adjacent word, the match is part of a longer one, which another pair covers.
        """
        left_maximal, right_maximal = (
            (endpoint[name] == NO_WORD) | (endpoint[name] != other_side[name])
            for name in NEIGHBOUR_FIELDS
        )
        return left_maximal & right_maximal

    positions = transform(
        F.filter("ends", can_be_maximal),
        lambda endpoint: endpoint.dropFields(*NEIGHBOUR_FIELDS),
    )
    endpoints = with_columns_evaluated_once(
        endpoints, places=array_distinct(positions)
    ).filter(size("places") > 0)
    return endpoints.select(*DOC_KEY, "stretch", "pair", "asks", "places")


def _aggregate_join_side(
    ends: DataFrame, side: str, doc_key_agg: Callable[[Column], Column]
) -> DataFrame:
    """Return each pair's row `count`, min or max document key (`outermost`) and the adjacent words all rows share."""

    def get_shared_neighbour(name: str) -> Column:
        min_word = F.min(array_min(f"ends.{name}"))
        max_word = F.max(array_max(f"ends.{name}"))
        return when(min_word == max_word, min_word).otherwise(NO_WORD).alias(name)

    agg_exprs = (
        count("*").alias("count"),
        doc_key_agg(struct(*DOC_KEY)).alias("outermost"),
        *map(get_shared_neighbour, NEIGHBOUR_FIELDS),
    )
    return ends.groupBy("pair").agg(struct(*agg_exprs).alias(side))


def _build_endpoint_records(ends: pa.RecordBatch, invert_keys: bool) -> np.ndarray:
    """Build one pair statistics record per endpoint.

    Set `invert_keys` to reverse the document key order when the earliest document should take precedence.
    """
    row_idx = ends["ends"].value_parent_indices().to_numpy()
    flat_endpoints = ends["ends"].flatten()
    return _noted(
        ends["pair"].to_numpy()[row_idx],
        ends,
        row_idx,
        invert_keys,
        *map(flat_endpoints.field, NEIGHBOUR_FIELDS),
    )


def _noted(
    pairs: np.ndarray,
    docs: pa.RecordBatch,
    doc_idx: np.ndarray,
    invert_keys: bool,
    *neighbours,
) -> np.ndarray:
    doc_keys = (docs[name].to_numpy()[doc_idx] for name in DOC_KEY)
    columns = (
        pairs,
        *(~key if invert_keys else key for key in doc_keys),
        np.ones_like(pairs),
        *neighbours,
    )
    return np.asarray(np.rec.fromarrays(columns, PAIR_STATS_DTYPE))


def _shard_query_records(
    batches: Batches,
    seed_settings: SeedSettings,
    common_seeds: CommonSeeds,
    shards: int,
) -> Batches:
    return (
        shard_pair_stats(_build_endpoint_records(endpoints, False), shards)
        for endpoints in filter(
            len,
            _generate_pair_endpoints(batches, seed_settings, common_seeds, True, None),
        )
    )


def _shard_candidate_records(batches: Batches, shards: int) -> Batches:
    return (
        shard_pair_stats(_build_endpoint_records(endpoints, True), shards)
        for endpoints in filter(len, batches)
    )


def _generate_pair_endpoints(
    batches: Batches,
    seed_settings: SeedSettings,
    common_seeds: CommonSeeds,
    asks: bool,
    pair_filter: Broadcast | None,
) -> Batches:
    """Yield the seed pairs for starts with a common seed: queries if `asks` is true, otherwise candidates.

    If given, `pair_filter` is the other side's broadcast `Sieve`, and only pairs that pass it are emitted.
    """
    for batch in filter(len, batches):
        (doc_idx, starts, words, word_offsets), (marks, _) = unpacked(
            batch
        ), decode_binary_column(batch["marks"], "u1")
        common_idx, seed_idx = common_seeds.find(starts)
        if asks:
            starts["settled"][common_idx] = _matched_run_lengths(
                batch["matched"], doc_idx[common_idx], starts["place"][common_idx]
            )
            doc_keys = np.column_stack(
                [batch[name].to_numpy()[doc_idx[common_idx]] for name in DOC_KEY]
            )
            is_later_doc = (
                doc_keys != common_seeds.firsts[seed_idx, : len(DOC_KEY)]
            ).any(axis=1)
            common_idx = common_idx[
                is_later_doc & (starts["longest"] > starts["settled"])[common_idx]
            ]
        else:
            common_idx = common_idx[starts["offers"][common_idx] > 0]
        seed_hashes = seed_settings.hashes(words)
        marks = windows(marks, seed_settings.context_words)
        block_ids = starts["place"].astype(np.int64) // common_seeds.slice_size
        for start_idx in _chunk_starts(
            common_idx, run_starts(doc_idx[common_idx], block_ids[common_idx])
        ):
            end_mask = (
                seed_settings.target_ends if asks else seed_settings.source_ends
            )(marks[word_offsets[start_idx]], starts["size"][start_idx])
            if asks:
                end_mask &= (
                    np.arange(seed_settings.seed_words, seed_settings.reach + 1)
                    > starts["settled"][start_idx, None]
                )
            row_idx, far_offsets = np.divmod(
                np.flatnonzero(end_mask), end_mask.shape[1]
            )
            pairs = (
                mix64(starts["seed"][start_idx] * GOLDEN_RATIO)[row_idx]
                + seed_hashes[word_offsets[start_idx][row_idx] + far_offsets]
            ).view(np.int64)
            selected = pair_filter.value.held(pairs) if pair_filter else slice(None)
            start_idx, pairs, match_lengths = (
                start_idx[row_idx[selected]],
                pairs[selected],
                far_offsets[selected] + seed_settings.seed_words,
            )
            max_lengths = np.minimum(
                starts["size"][start_idx],
                seed_settings.reach if asks else seed_settings.context_words,
            )
            next_words = np.where(
                match_lengths < max_lengths,
                words.take(word_offsets[start_idx] + match_lengths, mode="clip"),
                NO_WORD,
            ).astype(np.int32)
            if pair_filter:
                pruned = pair_filter.value.useless(
                    _noted(
                        pairs,
                        batch,
                        doc_idx[start_idx],
                        asks,
                        starts["before"][start_idx],
                        next_words,
                    )
                )
                start_idx, pairs, next_words = (
                    np.delete(column, pruned)
                    for column in (start_idx, pairs, next_words)
                )
            order = np.lexsort((start_idx << 32 | next_words.view(np.uint32), pairs))
            order = order[run_starts(start_idx[order], pairs[order], next_words[order])]
            start_idx, pairs = start_idx[order], pairs[order]
            fields = {
                name: starts[name][start_idx] for name in ("place", "settled", "before")
            } | {"after": next_words[order]}
            group_offsets = run_starts(pairs, doc_idx[start_idx], block_ids[start_idx])
            endpoints = pa.record_batch(fields).to_struct_array()
            yield append_columns(
                batch.select(DOC_KEY).take(doc_idx[start_idx[group_offsets]]),
                stretch=block_ids[start_idx[group_offsets]],
                pair=pairs[group_offsets],
                asks=np.full(len(group_offsets), asks),
                ends=pa.ListArray.from_arrays(
                    np.append(group_offsets, len(start_idx)).astype(np.int32), endpoints
                ),
            )


def _chunk_starts(
    starts: np.ndarray, block_offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Split `starts` into chunks of bounded size, breaking only at `block_offsets`."""
    boundaries = np.append(block_offsets, len(starts))
    return (
        starts[boundaries[start] : boundaries[end]]
        for start, end in split_by_size(np.diff(boundaries), _START_BATCH_SIZE)
    )


def _matched_run_lengths(
    matched_spans: pa.ListArray, doc_idx: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Count the consecutive words, from each position in `places`, covered by existing matches in that document."""
    doc_offsets = matched_spans.value_parent_indices().to_numpy().astype(np.int64) << 32
    starts, ends = (
        np.append(doc_offsets + field.to_numpy(), -1)
        for field in matched_spans.flatten().flatten()
    )
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    gap_idx = np.flatnonzero(starts[1:] > ends[:-1])
    global_positions = (doc_idx << 32) + places
    return np.maximum(
        np.append(ends[gap_idx], ends[-1])[
            np.searchsorted(starts[gap_idx + 1], global_positions, "right")
        ]
        - global_positions,
        0,
    )
