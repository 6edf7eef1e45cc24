"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before comparison. Candidate pairs are generated from `golay` blocking keys, which have
no false negatives, and verified by Hamming distance. Each task emits only a spanning forest of the edges it finds, so
a cluster of near duplicates never expands into all of its pairs. Skewed keys are salted into slices, and each pair of
slices forms a tile that any task can process.
"""

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    nullif,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from orderlake.functions.salting import explode_salts, assign_salt
from orderlake.llm import golay
from orderlake.llm.arrays import sizes_to_parent_indices, concat_ranges, run_starts
from orderlake.llm.batches import (
    Batches,
    map_batches,
    split_words,
    text_bytes,
    iter_text_chunks,
    append_columns,
)
from orderlake.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    NULL_ID,
    broadcast_if_small,
    with_doc_key,
    restore_columns,
)
from orderlake.operators.components import connected_components
from orderlake.operators.joins import lookup
from orderlake.session import choose_num_partitions
from orderlake.sources.scratch import materialize

HASH_SEED = 42

_EDGE_SCHEMA = "one long, other long"
_EDGES_PER_FOREST = 2**20
_MIN_FINGERPRINTS_PER_TASK = 5_000
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the `DOC_KEY`, `doc_id` and 64-bit SimHash `fingerprint` of each row.

    Texts are ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set in the XXH64 hash of
    more than half of the shingles, counting duplicates. A text with fewer than `shingle_words` words forms a single
    shingle, and a text that is null or has no words gets fingerprint 0.
    """
    keyed_docs = with_doc_key(docs).select(*DOC_KEY, "doc_id", "text")
    return map_batches(
        keyed_docs,
        _fingerprint_batches,
        f"{DOC_KEY_SCHEMA}, doc_id long, fingerprint long",
        shingle_words,
    )


def group_fingerprints(
    df: DataFrame, max_distance: int = 4, slice_size: int = 1024
) -> DataFrame:
    """Map each `fingerprint` within `max_distance` bits of another to its `group`, the minimum in its component."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"the keys cover distances from 0 to {golay.MAX_DISTANCE}")
    distinct = materialize(df.select("fingerprint").distinct())
    repartitioned = distinct.repartition(
        choose_num_partitions(
            df.sparkSession, distinct.count(), _MIN_FINGERPRINTS_PER_TASK
        ),
        "fingerprint",
    )
    blocking_keys = map_batches(
        repartitioned, _with_blocking_keys, "fingerprint long, key long"
    )
    skewed_keys = materialize(
        blocking_keys.groupBy("key").count().filter(col("count") > slice_size)
    )
    with_counts = lookup(
        blocking_keys, skewed_keys, ["key"], "left", weight="count"
    ).fillna(1, "count")
    salted = with_counts.withColumn(
        "slice", assign_salt("fingerprint", "count", slice_size)
    )
    replicated = salted.withColumn("partner", explode_salts("count", slice_size))
    tile_id = xxhash64("key", least("slice", "partner"), greatest("slice", "partner"))
    tiles = replicated.select(tile_id.alias("tile"), "fingerprint").repartition("tile")
    tiles = tiles.sortWithinPartitions("tile", "fingerprint")

    edges = materialize(
        map_batches(tiles, _verify_tiles, _EDGE_SCHEMA, max_distance).distinct()
    )
    forests = map_batches(
        edges.coalesce(math.ceil((edges.count() + 1) / _EDGES_PER_FOREST)),
        _merge_forests,
        _EDGE_SCHEMA,
    )
    components = connected_components(forests, "one", "other")
    return components.select(
        col("node").alias("fingerprint"), col("component").alias("group")
    )


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint`, `component_id` and `component_size` (in rows).

    Rows are connected if their fingerprints differ by at most `max_distance` bits. Each connected component is
    identified by its minimum `doc_id`, or null if all its ids are null. Texts that are null or have no words share a
    fingerprint and are clustered like any other.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    return lookup(
        members, _group_representatives(members), ["group"], "left", weight="size"
    ).select(
        "doc_id",
        "fingerprint",
        nullif(coalesce("leader.doc", "doc"), lit(NULL_ID)).alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate component: the first in `DOC_KEY` order.

    Ties between rows with the same id and text are broken by a hash of the other columns.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    keyed_docs = with_doc_key(docs)
    with_representative = lookup(
        members, _group_representatives(members), ["group"], weight="size"
    )
    aggregates = bool_or(struct(*DOC_KEY) == col("leader")).alias("leads"), count(
        "*"
    ).alias("repeats")
    duplicate_keys = materialize(
        with_representative.groupBy(*DOC_KEY)
        .agg(*aggregates)
        .filter("NOT leads OR repeats > 1")
    )
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select(*DOC_KEY)), DOC_KEY, "left_anti"
    )
    tied_keys = duplicate_keys.filter("leads").select(*DOC_KEY)
    if not tied_keys.isEmpty():
        window = Window.partitionBy(*DOC_KEY).orderBy(
            xxhash64(to_json(struct(*keyed_docs.drop("text").columns)))
        )
        ranked = keyed_docs.join(
            broadcast_if_small(tied_keys), DOC_KEY, "left_semi"
        ).withColumn("rank", row_number().over(window))
        deduplicated = deduplicated.unionByName(ranked.filter("rank = 1").drop("rank"))
    return restore_columns(deduplicated, docs)


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    with_groups = lookup(
        fingerprints,
        materialize(group_fingerprints(fingerprints, max_distance)),
        ["fingerprint"],
        "left",
    )
    return materialize(
        with_groups.withColumn("group", coalesce("group", "fingerprint"))
    )


def _group_representatives(members: DataFrame) -> DataFrame:
    """Return the minimum `DOC_KEY` (`leader`) and the `size` of each group with more than one row."""
    groups = members.groupBy("group").agg(
        F.min(struct(*DOC_KEY)).alias("leader"), count("*").alias("size")
    )
    return materialize(groups.filter("size > 1"))


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for chunk in iter_text_chunks(batches, max_bytes=2**20, row_bytes=512):
        words, doc_offsets = split_words(
            pc.ascii_lower(chunk["text"].cast(pa.string()))
        )
        normalized_text, word_starts = text_bytes(
            pc.binary_join_element_wise(words, "", " ")
        )
        word_counts = np.diff(doc_offsets)
        shingle_counts = np.maximum(
            word_counts - shingle_words + 1, np.minimum(word_counts, 1)
        )
        doc_indices, shingle_starts = sizes_to_parent_indices(
            shingle_counts
        ), concat_ranges(doc_offsets[:-1], shingle_counts)
        byte_ends = (
            word_starts[
                np.minimum(shingle_starts + shingle_words, doc_offsets[doc_indices + 1])
            ]
            - 1
        )
        shingles = (
            normalized_text[start:end]
            for start, end in zip(
                memoryview(word_starts[shingle_starts]), memoryview(byte_ends)
            )
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            "<u8",
            len(shingle_starts),
        )

        bin_offsets, hash_bytes = (
            256 * doc_indices,
            hashes.view(np.uint8).reshape(-1, 8).T,
        )
        byte_counts = (
            np.bincount(
                bin_offsets + byte, minlength=256 * len(shingle_counts)
            ).reshape(-1, 256)
            for byte in hash_bytes
        )
        bit_counts = np.concatenate(
            [histogram @ _BYTE_TO_BITS for histogram in byte_counts], axis=1
        )
        majority = np.packbits(
            2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
        )
        yield append_columns(
            chunk.drop_columns("text"), fingerprint=majority.view("<i8").ravel()
        )


def _with_blocking_keys(batches: Batches) -> Batches:
    for batch in batches:
        row_indices, keys = golay.fuzzy_keys(batch["fingerprint"].to_numpy())
        yield append_columns(batch.take(row_indices), key=keys)


def _verify_tiles(batches: Batches, max_distance: int) -> Batches:
    """Verify candidate pairs tile by tile, buffering each batch's last tile because it may continue in the next batch."""
    tiles = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        tiles = np.append(tiles, batch["tile"].to_numpy())
        fingerprints = np.append(fingerprints, batch["fingerprint"].to_numpy())
        last_tile_start = run_starts(tiles).max(initial=0)
        yield _verify_candidates(
            tiles[:last_tile_start], fingerprints[:last_tile_start], max_distance
        )
        tiles = tiles[last_tile_start:]
        fingerprints = fingerprints[last_tile_start:]
    yield _verify_candidates(tiles, fingerprints, max_distance)


def _verify_candidates(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each tile, one row offset at a time, and return a spanning forest of the matches."""
    tile_ends = np.searchsorted(tiles, tiles, "right")
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(tiles))
    rows = np.arange(len(tiles))
    offset = 1
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        roots = _union_roots(roots, matches, matches + offset)
        offset = offset + 1
    return _forest_edges(fingerprints, roots)


def _merge_forests(batches: Batches) -> Batches:
    """Reduce bounded buffers of edges to star graphs, saving most iterations of distributed connected components."""
    buffer = []
    for batch in batches:
        buffer.append(
            np.stack((batch["one"].to_numpy(), batch["other"].to_numpy()), axis=1)
        )
        if sum(map(len, buffer)) >= _EDGES_PER_FOREST:
            yield _reduce_to_stars(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _reduce_to_stars(np.concatenate(buffer))


def _reduce_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    return _forest_edges(
        nodes, _union_roots(np.arange(len(nodes)), endpoints[0::2], endpoints[1::2])
    )


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges using union-find with path compression, and return the minimum node of each node's component."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _forest_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    non_roots = np.flatnonzero(nodes != nodes[roots])
    return pa.record_batch({"one": nodes[non_roots], "other": nodes[roots[non_roots]]})
