"""Tests for the MaxEnt language model: counts, normalization, gradients and held-out performance."""

import zlib

import numpy as np
import pytest

from orderlake.llm import queries
from orderlake.llm.maxent import MaxEntModel, MaxEntSettings
from orderlake.llm.softmax_tables import (
    Tokens,
    add_feature_counts,
    slot_log_probabilities,
)
from tests.comparison import assert_same_rows
from tests.llm.brute_force import unigram_scores
from tests.llm.corpora import ODD_IDS, ODD_TEXTS, documents

SMALL = MaxEntSettings(
    classes=4, table_size=512, steps=2, common_words=20, tokens_per_task=1_000
)
MASSES = np.array([[9, 5, 1], [4, 4, 0], [2, 1, 1]])


def make_tokens(*slots):
    return Tokens(np.array(slots) + 100, np.array(slots), np.array([0, len(slots)]))


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_texts(
    spark, sample_tables, sample_rows
):
    held_out = [zlib.crc32(str(row.doc_id).encode()) % 7 == 2 for row in sample_rows]
    texts = [row.text for row in sample_rows]
    expected = unigram_scores(
        [text for text, is_held_out in zip(texts, held_out) if not is_held_out], texts
    )
    rows = sorted(queries.maxent_scores(spark, sample_tables).collect())
    assert [row.held_out for row in rows] == held_out
    assert np.allclose(
        [(row.n_tokens, row.n_known, row.base_score) for row in rows],
        expected,
        rtol=1e-12,
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_slot_probabilities_sum_to_one():
    weights = np.random.default_rng(0).normal(size=(3, 64)).astype(np.float32)
    log_probs = [
        slot_log_probabilities(make_tokens(4, 0, 7, slot), weights, MASSES)[-1]
        for slot in np.flatnonzero(MASSES)
    ]
    assert np.sum(10 ** np.array(log_probs)) == pytest.approx(1)


def test_feature_count_gradient_matches_finite_difference():
    weights, direction = np.random.default_rng(1).normal(size=(2, 3, 64))
    tokens = make_tokens(0, 3, 3, 8, 1, 0, 3, 6)
    counts = np.zeros((2, 3, 64))
    add_feature_counts(counts, tokens, weights, MASSES)
    forward, backward = (
        slot_log_probabilities(tokens, weights + step * direction, MASSES).sum()
        for step in (1e-5, -1e-5)
    )
    assert np.sum((counts[0] - counts[1]) * direction) == pytest.approx(
        (forward - backward) * np.log(10) / 2e-5
    )


def test_learns_word_order_regardless_of_partitioning(spark):
    train_df = documents(spark, ["red green blue black " * 30] * 40)
    test_df = documents(spark, ["red green blue black", "black blue green red"])
    first, second = (
        sorted(MaxEntModel.fit(train_df.repartition(n), SMALL).score(test_df).collect())
        for n in (1, 5)
    )
    assert (
        first[0].base_score == pytest.approx(first[1].base_score)
        and first[0].score > first[1].score + 1
    )
    assert [row.score for row in first] == pytest.approx(
        [row.score for row in second], rel=1e-4
    )


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_edge_case_rows_and_words_outside_broadcast_vocabulary(odd_docs):
    model = MaxEntModel.fit(odd_docs.filter("lang = 'north'"), SMALL)
    scores = model.score(odd_docs).filter("score < 0 AND score > -1e9")
    expected = unigram_scores(
        [row[1] for row in odd_docs.filter("lang = 'north'").collect()], ODD_TEXTS
    )
    assert len(model.lexicon.words) <= SMALL.common_words < model.lexicon.n_types
    assert_same_rows(
        scores.drop("score", "perplexity"),
        [(doc_id, *row) for doc_id, row in zip(ODD_IDS, expected)],
    )


def test_model_fit_on_empty_input_treats_all_tokens_as_unknown(spark, no_docs):
    model = MaxEntModel.fit(no_docs, SMALL)
    assert model.score(no_docs).isEmpty()
    assert_same_rows(
        model.score(documents(spark, ["a b"])).select(
            "n_tokens", "n_known", "base_score"
        ),
        [(3, 0, 0.0)],
    )
