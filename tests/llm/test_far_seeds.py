"""Tests that occurrences of a frequent seed are joined only at candidate match ends, without losing matches."""

import numpy as np
import pytest

from orderlake.llm import anchors, arrays, far_seeds, sieves
from orderlake.llm.chaining import Aligner
from orderlake.llm.documents import with_doc_key
from tests.llm.corpora import documents, generate_text

# The line and the passage form a single match only in the few texts where the gap between them is short.
LINE = generate_text("line", 13)
PASSAGE = generate_text("passage", 80, "south")
GAPS = [
    [f"own{doc_id}.{position}" for position in range(15 if doc_id % 50 == 49 else 30)]
    for doc_id in range(200)
]
TEXTS = [" ".join([LINE, *gap, PASSAGE]) for gap in GAPS]
COPIED_WORDS = {
    (doc_id, position)
    for doc_id in range(1, 200)
    for position in range(
        0 if doc_id in (99, 149, 199) else 13 + len(GAPS[doc_id]),
        93 + len(GAPS[doc_id]),
    )
}


def matched_words(spark):
    matches = anchors.find_matches(
        with_doc_key(documents(spark, TEXTS)), 4, 24, Aligner()
    ).collect()
    return {
        (row.doc, position) for row in matches for position in range(row.place, row.end)
    }


def test_duplicate_passages_are_not_joined_on_every_seed(spark, monkeypatch):
    original_join = far_seeds._with_partners
    row_counts = []

    def record_join_input_sizes(targets_df, sources_df):
        row_counts.extend([targets_df.count(), sources_df.count()])
        return original_join(targets_df, sources_df)

    monkeypatch.setattr(anchors, "HOLDERS_PER_SLICE", 20)
    monkeypatch.setattr(far_seeds, "_with_partners", record_join_input_sizes)
    assert matched_words(spark) == COPIED_WORDS
    assert 0 < min(row_counts) and max(row_counts) < 4 * len(TEXTS)


def test_pairs_exceeding_prefilter_capacity_are_still_joined(spark, monkeypatch):
    monkeypatch.setattr(anchors, "HOLDERS_PER_SLICE", 20)
    monkeypatch.setattr(sieves, "MAX_NOTES", 8)
    monkeypatch.setattr(sieves, "MAX_CELLS", 1)
    assert matched_words(spark) == COPIED_WORDS


@pytest.mark.parametrize("count", [0, 1, 300_000])
def test_first_occurrence_indices_match_numpy_unique(count):
    hashes = arrays.mix64(
        np.random.default_rng(0).integers(0, 200_000, count, np.uint64)
    )
    _, first_indices, inverse_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    assert np.array_equal(
        arrays.first_occurrence_indices(hashes), first_indices[inverse_indices]
    )


@pytest.mark.parametrize("width", [1, 8, 150, 255, 256])
def test_running_counts_equal_cumulative_sums(width):
    flags = (
        np.random.default_rng(width).random((11, width))
        < np.linspace(0, 1, 11)[:, None]
    )
    assert np.array_equal(arrays.running_counts(flags), flags.cumsum(axis=1))
