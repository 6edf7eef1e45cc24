"""Language profiles are sums of bound letter vectors and correctly classify held-out texts."""

import zlib

import numpy as np
import pytest

from orderlake.llm import queries
from orderlake.llm.language_id import (
    LanguageProfiles,
    ProfileSpace,
    identify_languages,
    filter_by_language_score,
)
from tests.comparison import assert_same_rows
from tests.llm.brute_force import ngrams
from tests.llm.corpora import SYLLABLES, documents, generate_text


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(lang, generate_text(lang, 500, lang)) for lang in SYLLABLES] + [
        (None, "zzz"),
        ("digits", "123"),
        ("none", None),
    ]
    return LanguageProfiles.fit(spark.createDataFrame(rows, "lang string, text string"))


def test_held_out_accuracy(spark, sample_tables, sample_rows):
    predictions = sorted(queries.language_predictions(spark, sample_tables).collect())
    assert [row.held_out for row in predictions] == [
        zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in sample_rows
    ]
    assert (
        np.mean(
            [
                row.lang_pred == doc.lang
                for row, doc in zip(predictions, sample_rows)
                if row.held_out
            ]
        )
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions)


@pytest.mark.parametrize("letters, margin", [(2, " "), (3, " "), (4, "  ")])
def test_profile_is_sum_of_ngram_vectors(letters, margin):
    space = ProfileSpace(dimensions=128, gram_letters=letters)
    profiles = space.profiles(["ab!", "Été, 12  да.", "4", "x"])
    for profile, normalized in zip(profiles, ["ab", "été да", None, "x"]):
        grams = (
            ngrams([*map(ord, f"{margin}{normalized}{margin}")], letters)
            if normalized
            else []
        )
        assert (
            profile
            == (1 - 2.0 * space.bind(np.array(grams).reshape(-1, letters))).sum(axis=0)
        ).all()


def test_binding_is_sensitive_to_letter_order():
    abc_vector, acb_vector = 1 - 2.0 * ProfileSpace().bind(
        np.array([[*map(ord, "abc")], [*map(ord, "acb")]])
    )
    assert abs(abc_vector @ acb_vector) < 0.1 * len(abc_vector)


def test_long_text_is_not_truncated(spark, profiles):
    text = f"{generate_text(1, 3_000, 'north')} {generate_text(2, 40_000, 'east')}"
    assert (
        identify_languages(documents(spark, [text]), profiles).first().lang_pred
        == "east"
    )


def test_edge_case_rows(odd_docs, profiles):
    predictions = identify_languages(odd_docs, profiles).collect()
    assert profiles.languages == ["east", "north", "south"]
    assert [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ] == [(n, 0) for n in (0, 1, 2, 3, None)]
    assert [row.lang_pred for row in predictions[5:11]] == [
        "south",
        "north",
        "east",
        "east",
        "north",
        "north",
    ]
    expected = [
        row
        for row, prediction in zip(odd_docs.collect(), predictions)
        if prediction.score >= 0.05
    ]
    assert_same_rows(filter_by_language_score(odd_docs, profiles), expected)


def test_ties_and_empty_tables(spark, no_docs, profiles):
    tied_profiles = LanguageProfiles.fit(
        spark.createDataFrame(
            [("b", "same"), ("a", "same")], "lang string, text string"
        )
    )
    assert tied_profiles.nearest(["same"])[0] == ["a"]
    assert_same_rows(
        identify_languages(documents(spark, ["text"]), LanguageProfiles.fit(no_docs)),
        [(0, "und", 0.0)],
    )
    assert identify_languages(no_docs, profiles).isEmpty()
