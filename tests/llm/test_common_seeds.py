"""Tests for frequent seeds whose occurrences do not fit in one slice."""

import random
from itertools import combinations, product

import numpy as np
import pytest

from orderlake.llm import anchors
from orderlake.llm.chaining import Aligner, edit_distance
from orderlake.llm.documents import with_doc_key
from orderlake.llm.far_seeds import with_meetings
from orderlake.llm.seeds import SeedSettings
from tests.llm.corpora import documents, generate_text
from tests.shuffles import track_shuffle_bytes


def test_covered_passage_is_matched_once_across_slices(spark, monkeypatch):
    monkeypatch.setattr(anchors, "HOLDERS_PER_SLICE", 10)
    docs = documents(
        spark,
        [
            f"head{doc_id} {generate_text('passage', 50)} tail{doc_id}"
            for doc_id in range(200)
        ],
    )
    matches = (
        anchors.find_matches(with_doc_key(docs), 4, 24, Aligner())
        .select("doc", "place", "end")
        .collect()
    )
    assert sorted(map(tuple, matches)) == [(doc_id, 1, 51) for doc_id in range(1, 200)]


def test_shuffle_size_scales_linearly_when_documents_share_only_one_line(
    spark, monkeypatch
):
    monkeypatch.setattr(anchors, "HOLDERS_PER_SLICE", 10)

    def measure_shuffle_bytes(num_docs):
        docs = documents(
            spark,
            [
                f"{generate_text('line', 13)} {generate_text(doc_id, 120, 'south')}"
                for doc_id in range(num_docs)
            ],
        )
        with track_shuffle_bytes(spark) as bytes_written:
            assert not anchors.find_matches(
                with_doc_key(docs), 4, 24, Aligner()
            ).collect()
        return sum(bytes_written)

    assert measure_shuffle_bytes(800) < 5 * measure_shuffle_bytes(200)


def test_sliced_search_covers_same_words_as_brute_force(spark, monkeypatch):
    monkeypatch.setattr(anchors, "HOLDERS_PER_SLICE", 3)
    # Synthetic data: a few lines in random order, with typos.
    rng = random.Random(2)
    lines = [generate_text(num_words, num_words) for num_words in (8, 11, 13, 16, 19)]
    texts = [" ".join(rng.choices(lines, k=5)).split() for _ in range(30)]
    texts = [
        [word if rng.random() > 0.05 else f"typo{rng.random()}" for word in text]
        for text in texts
    ]
    expected = set()
    for (_, source), (doc_id, target) in combinations(enumerate(texts), 2):
        position_pairs = product(range(len(target) - 3), range(len(source) - 3))
        seeds = [
            (i, j) for i, j in position_pairs if target[i : i + 4] == source[j : j + 4]
        ]
        for start_seed, end_seed in combinations(seeds, 2):
            target_span = target[start_seed[0] : end_seed[0] + 4]
            source_span = source[start_seed[1] : end_seed[1] + 4]
            if len(target_span) >= 50 and edit_distance(
                target_span, source_span
            ) * 5 <= len(target_span):
                expected.update(
                    (doc_id, position)
                    for position in range(start_seed[0], end_seed[0] + 4)
                )
    matches = anchors.find_matches(
        with_doc_key(documents(spark, list(map(" ".join, texts)))), 4, 24, Aligner()
    ).collect()
    assert (
        expected
        and {
            (row.doc, position)
            for row in matches
            for position in range(row.place, row.end)
        }
        == expected
    )


def test_repetitive_text_is_sent_once_per_tile_and_role(spark, monkeypatch):
    # Synthetic data: texts made of repeated runs of three distinct words.
    rng, tile_assignments = random.Random(3), []
    texts = [
        "".join(f"{word} " * rng.randint(4, 16) for word in rng.choices("abc", k=6))
        for _ in range(120)
    ]

    def get_matched_positions():
        matches = anchors.find_matches(
            with_doc_key(documents(spark, texts)), 4, 24, Aligner()
        ).collect()
        return {
            (row.doc, position)
            for row in matches
            for position in range(row.place, row.end)
        }

    def record_tile_assignments(*args):
        df = with_meetings(*args)
        tile_assignments.extend(
            (row.doc, assignment.tile, assignment.asks)
            for row in df.collect()
            for assignment in row.meetings
        )
        return df

    unsliced_positions = get_matched_positions()
    monkeypatch.setattr(anchors, "HOLDERS_PER_SLICE", 60)
    monkeypatch.setattr(anchors, "with_meetings", record_tile_assignments)
    assert get_matched_positions() == unsliced_positions
    assert tile_assignments and len(tile_assignments) == len(set(tile_assignments))


def test_matches_passage_at_large_offset(spark):
    passage = generate_text("passage", 50)
    docs = documents(
        spark, [" ".join([*map(str, range(2**20 - 20)), passage]), passage]
    )
    matches = (
        anchors.find_matches(with_doc_key(docs), 4, 24, Aligner())
        .select("doc", *anchors.MATCH_COLUMNS)
        .collect()
    )
    assert list(map(tuple, matches)) == [(1, 0, 50, 2**20 - 20, 2**20 + 30)]


@pytest.mark.parametrize("reach", [20, 63, 70])
def test_longest_matches_equal_brute_force(reach):
    seed_settings = SeedSettings(
        seed_words=2, seed_window=2, min_words=8, reach=reach, words_per_edit=2
    )
    targets, sources = np.random.default_rng(reach).integers(
        1, 5, (2, 25, seed_settings.context_words), np.uint32
    )
    actual = anchors.find_longest_matches(targets, sources, seed_settings).T.tolist()
    for target, source, lengths in zip(targets.tolist(), sources.tolist(), actual):
        end_pairs = product(range(8, reach + 1), range(2, len(source) + 1))
        candidates = [
            (a, edit_distance(target[:a], source[:b]), b)
            for a, b in end_pairs
            if target[a - 2 : a] == source[b - 2 : b]
        ]
        best = min(
            ((-a, edits, b) for a, edits, b in candidates if edits * 2 <= a),
            default=(0, 0, 0),
        )
        assert lengths == [-best[0], best[2]]
