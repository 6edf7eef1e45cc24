"""Tests that batch-comparing many occurrences of a seed pair gives the same result as pairwise alignment."""

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import anchors
from orderlake.llm.fuzzy_passages import find_shared_passages
from orderlake.llm.seeds import SeedSettings
from orderlake.llm.tiles import START_DTYPE, Tiles
from tests.comparison import assert_same_rows
from tests.llm.brute_force import tokenize_lowercase
from tests.llm.corpora import ODD_IDS, ODD_TEXTS, documents, generate_text


def test_dense_tile_is_prefiltered_in_one_pass_without_losing_matches(monkeypatch):
    # Synthetic data: contexts that start with the same seed and consist of repeated runs of five distinct words.
    seed_settings = SeedSettings(4, 24, 50, 128, 5)
    rng = np.random.default_rng(0)
    num_docs = 150
    contexts = (
        np.repeat([1, *rng.integers(1, 6, 39)], rng.integers(4, 30, 40))
        for _ in range(num_docs)
    )
    words = np.array(
        [context[: seed_settings.context_words] for context in contexts], np.uint32
    )
    starts = np.zeros(num_docs, START_DTYPE)
    starts["longest"], starts["offers"] = seed_settings.reach, 1
    keys = pa.record_batch({"doc": np.arange(num_docs), "digest": np.arange(num_docs)})
    tile_ids = np.arange(num_docs) // 77
    prefilter = anchors._SeedOccurrences._share_enough_words
    calls = []
    monkeypatch.setattr(
        anchors._SeedOccurrences,
        "_share_enough_words",
        lambda *args: calls.append(1) or prefilter(*args),
    )
    occurrences = anchors._SeedOccurrences(
        Tiles(keys, tile_ids, starts, words), seed_settings
    )
    occurrences.search()

    (targets, sources), expected = np.nonzero(
        np.tril(tile_ids[:, None] == tile_ids, -1)
    ), np.zeros(num_docs, np.int64)
    np.maximum.at(
        expected,
        targets,
        anchors.find_longest_matches(words[targets], words[sources], seed_settings)[0],
    )
    assert expected.any() and occurrences.length.tolist() == expected.tolist()
    assert len(calls) == 1


@pytest.mark.parametrize(
    ("reach", "words_per_edit"), [(128, 5), (35, 5), (64, 2), (9, 20)]
)
def test_bit_packed_edit_rate_check_matches_cumulative_sums(reach, words_per_edit):
    rng = np.random.default_rng(reach)
    lengths = np.arange(1, reach + 1)
    edit_mask = rng.random((reach, 30, 40)) < rng.random((30, 40))
    length_mask = rng.random((30, reach)) < 0.1
    within_limit = (
        edit_mask.cumsum(axis=0) <= (lengths // words_per_edit)[:, None, None]
    )
    actual = anchors.within_edit_rate(
        np.packbits(edit_mask, axis=2), length_mask, 5, words_per_edit
    )
    assert (
        np.unpackbits(actual, axis=1)
        == (within_limit & length_mask.T[:, :, None]).any(axis=0)
    ).all()


def test_counts_words_in_unmatched_texts(odd_docs):
    word_counts = [len(tokenize_lowercase(text or "")) for text in ODD_TEXTS]
    assert_same_rows(
        find_shared_passages(odd_docs).select("doc_id", "n_words"),
        list(zip(ODD_IDS, word_counts)),
    )


def test_removes_duplicates_among_large_unmatched_texts(spark):
    texts = [
        text
        for i in range(150)
        for text in (f"{i}{'w' * 40_000}", *[generate_text(i, 60)] * 2)
    ]
    rows = (
        find_shared_passages(documents(spark, texts))
        .select("doc_id", "n_words", "n_removed")
        .collect()
    )
    assert [row[1:] for row in sorted(rows)] == [(1, 0), (60, 0), (60, 60)] * 150
