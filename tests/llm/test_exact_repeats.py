"""Tests that suffix array deduplication removes exactly the same spans as brute-force window counting."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import exact_repeats, queries, suffix_arrays
from orderlake.llm.arrays import compute_minimizers
from orderlake.llm.exact_repeats import remove_duplicate_substrings
from orderlake.sources.scratch import materialize
from tests.builders import get_physical_plan
from tests.comparison import assert_same_rows
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import ODD_IDS, ODD_TEXTS, documents, generate_text


def assert_matches_brute_force(result_df, doc_ids, texts, min_length):
    rows = result_df.selectExpr(
        "doc_id", "n_bytes - n_removed", "kept", "spans"
    ).collect()
    rows = [
        (doc_id, size, bytes(kept_bytes), [*map(tuple, spans)])
        for doc_id, size, kept_bytes, spans in rows
    ]
    expected = [
        (doc_id, len(kept_bytes), kept_bytes, spans)
        for doc_id, (kept_bytes, spans) in zip(
            doc_ids, remove_repeated_spans(texts, min_length)
        )
    ]
    assert_same_rows(rows, expected)


def test_sample_matches_brute_force(spark, sample_tables, sample_rows):
    expected = [
        (
            row.doc_id,
            len(row.text.encode()),
            len(row.text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for row, (kept_bytes, spans) in zip(
            sample_rows, remove_repeated_spans([row.text for row in sample_rows], 400)
        )
    ]
    assert_same_rows(queries.exact_repeat_removal(spark, sample_tables), expected)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0a\xff"), min_size=3, max_size=20).map(bytes),
        min_size=1,
        max_size=12,
    )
)
def test_levels_merge_in_powers_of_two_stay_sorted_and_find_all_duplicates(batches):
    index, substrings = suffix_arrays.SuffixArrayFamily(depth=3), {}
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(suffix_arrays, "_BYTES_PER_SCAN_STEP", 7)
        for batch in batches:
            substrings |= {
                len(index.text) + start: batch[start : start + 3]
                for start in range(len(batch) - 2)
            }
            index.add(batch, np.arange(len(batch) - 2))
    counts = Counter(substrings.values())
    assert [level.batches for level in index.levels] == [
        size for size in (8, 4, 2, 1) if size & len(batches)
    ]
    assert all(
        [*level.suffixes] == sorted(level.suffixes, key=substrings.get)
        for level in index.levels
    )
    assert index.repeated().tolist() == [
        position for position, substring in substrings.items() if counts[substring] > 1
    ]
    assert sorted(map(substrings.get, index.distinct())) == sorted(counts)


def test_identical_windows_have_same_minimizer_regardless_of_position():
    values = np.tile(
        np.random.default_rng(0).integers(0, 5, 50_021).astype(np.uint64), 2
    )
    runs = compute_minimizers(
        values, 9, np.array([0, 50_021]), np.array([50_013, 50_013])
    )
    offsets = np.repeat(
        runs.anchor - 50_021 * runs.owner, runs.end - runs.first
    ).reshape(2, -1) - np.arange(50_013)
    assert (offsets[0] == offsets[1]).all() and (offsets.min(), offsets.max()) == (0, 8)


@pytest.mark.parametrize("length", [2, 11, 30])
def test_salted_seeds_and_small_shards_do_not_change_results(spark, length):
    rng = random.Random(length)
    shared_substring = "".join(rng.choices("abé", k=length))
    texts = [
        "".join(
            rng.choices(
                ["a", "b", "é", shared_substring], [9, 9, 3, 1], k=rng.randrange(70)
            )
        )
        for _ in range(60)
    ]
    result_df = remove_duplicate_substrings(
        documents(spark, texts),
        length,
        shard_windows=200,
        batch_windows=20,
        seed_pieces=3,
    )
    assert_matches_brute_force(result_df, range(60), texts, length)


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_respects_min_length_and_document_boundaries(spark):
    long_enough, too_short, split_text = (
        generate_text(seed, 100)[:size] for seed, size in enumerate((400, 399, 600))
    )
    texts = [
        f"<{long_enough}>",
        f"({long_enough})",
        f"<{too_short}>",
        f"({too_short})",
        split_text[:300],
        split_text[300:],
        split_text,
    ]
    texts += ["a" * 400, "b" * 401, *[generate_text(9, 70)] * 300]
    result_df = remove_duplicate_substrings(documents(spark, texts)).cache()
    assert [row.n_removed for row in result_df.orderBy("doc_id").take(9)] == [
        400,
        400,
        0,
        0,
        0,
        0,
        0,
        0,
        401,
    ]
    assert_matches_brute_force(result_df, range(len(texts)), texts, 400)


def test_counts_duplicates_without_sort_aggregate(spark, monkeypatch):
    plans = []
    texts = [generate_text(i % 3, 100) + "!" * i for i in range(5)]

    def record_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(exact_repeats, "materialize", record_plan_and_materialize)
    assert_matches_brute_force(
        remove_duplicate_substrings(documents(spark, texts)), range(5), texts, 400
    )
    assert plans and not any("SortAggregate" in plan for plan in plans)


def test_handles_edge_case_and_empty_input(odd_docs, no_docs):
    assert_matches_brute_force(
        remove_duplicate_substrings(odd_docs), ODD_IDS, ODD_TEXTS, 400
    )
    assert remove_duplicate_substrings(no_docs).isEmpty()
