"""Tests for customer identity resolution. All people and places are fictional."""

import pytest

from orderlake.analytics.identity import (
    build_identity_clusters,
    find_probable_duplicates,
    screen_signups,
)
from orderlake.analytics.queries import customer_fuzzy_match, signup_duplicate_screening
from tests.builders import silver_lines
from tests.comparison import assert_same_rows, run_sql


def make_accounts(spark, *rows):
    columns = ("customer_id", "customer_name", "postal_code", "city", "country")
    return silver_lines(spark, *(dict(zip(columns, row)) for row in rows))


def test_clusters_are_transitive_and_ignore_blank_match_keys(spark):
    linked_rows = [
        ("C3", "Ann Lee", "1"),
        ("C2", " ann  LEE", "1"),
        ("C2", "Ann Berg", "2"),
        ("C1", "Ann Berg", "2"),
    ]
    blank_key_rows = [
        ("C4", "Ann Lee", ""),
        ("C5", "Ann Lee", ""),
        ("C6", None, "1"),
        (" ", "Ann Lee", "1"),
    ]
    expected = [
        ("C1", "C1", 3),
        ("C2", "C1", 3),
        ("C3", "C1", 3),
        ("C4", "C4", 1),
        ("C5", "C5", 1),
        ("C6", "C6", 1),
    ]
    assert_same_rows(
        build_identity_clusters(make_accounts(spark, *linked_rows, *blank_key_rows)),
        expected,
    )


def test_finds_duplicates_despite_typos_word_order_and_address_changes(spark):
    lines_df = make_accounts(
        spark,
        ("A1", "Marit Solberg", "0111", "Ostby"),
        ("A2", "SÓLBERG, Marit", "111", "Ostby"),
        ("B1", "Tomas Lindgren", "222", "Vestby"),
        ("B2", "Tomas Lidngren", "223", "Vestby"),
        ("C1", "Ingrid Halvorsen", "333", "Nordby"),
        ("C2", "Halvorsn Ingrid", "333", "Nordby"),
        ("D1", "Oskar Brevik", "444", "Midtby"),
        ("D2", "Oskar Brevik", "555", "Sorby"),
        ("abroad", "Marit Solberg", "999", "Portby", "SUDLAND"),
        ("neighbour", "Henrik Solberg", "0111", "Ostby"),
        ("short1", "Al Bo", "666"),
        ("short2", "Al Bu", "666"),
        ("nameless1", None, "777"),
        ("nameless2", " ", "777"),
        (None, "Marit Solberg", "0111"),
    )
    assert_same_rows(
        find_probable_duplicates(lines_df).select(
            "customer_id", "matched_customer_id", "name_match", "shared_place"
        ),
        [
            ("A2", "A1", "same", "postal_code"),
            ("B2", "B1", "typo", "city"),
            ("C2", "C1", "typo", "postal_code"),
            ("D2", "D1", "same", "market"),
            ("short2", "short1", "typo", "postal_code"),
        ],
    )


def test_common_and_short_names_match_with_lower_scores(spark):
    relocated_rows = [
        (f"A{i}", "Oskar Brevik", f"1{i}", city)
        for i, city in enumerate(["Aby", "Beby", "Ceby"])
    ]
    relocated_rows += [
        ("B0", "Runa Moe", "20", "Deby"),
        ("B1", "Runa Moe", "21", "Eby"),
    ]
    typo_rows = [
        ("C0", "Al Bo", "3"),
        ("C1", "Al Bu", "3"),
        ("D0", "Tom Lindgren", "4"),
        ("D1", "Tom Lindgran", "4"),
    ]
    scores = dict(
        find_probable_duplicates(make_accounts(spark, *relocated_rows, *typo_rows))
        .select("customer_id", "score")
        .collect()
    )
    assert scores.keys() == {"A1", "A2", "B1", "C1", "D1"}
    assert (
        0 < scores["A1"] == scores["A2"] < scores["B1"]
        and 0 < scores["C1"] < scores["D1"]
    )


def test_frequent_match_key_yields_one_match_per_duplicate(spark):
    lines_df = make_accounts(
        spark, *((f"C{i:03}", "Counter Guest") for i in range(300))
    )
    assert_same_rows(
        find_probable_duplicates(lines_df).groupBy("matched_customer_id").count(),
        [("C000", 299)],
    )


def test_screen_signups_returns_best_match_for_new_accounts_only(spark):
    existing_df = make_accounts(
        spark,
        ("K1", "Marit Solberg", "111"),
        ("K2", "Runa Moe", "222"),
        ("K3", "Runa Moe", "222"),
    )
    signups_df = make_accounts(
        spark,
        ("A1", "solberg marit", "111"),
        ("N1", "Runa Moe", "223"),
        ("N2", "Tom Lind", "111"),
    )
    actual_df = screen_signups(signups_df, existing_df).select(
        "customer_id", "matched_customer_id", "shared_place"
    )
    assert_same_rows(actual_df, [("A1", "K1", "postal_code"), ("N1", "K2", "city")])


@pytest.mark.parametrize(
    "query, table",
    [
        (customer_fuzzy_match, "silver_lines"),
        (signup_duplicate_screening, "account_signups"),
    ],
)
def test_matches_all_sample_accounts_with_same_name_and_postal_code(
    spark, large_tables, query, table
):
    duplicates_sql = f"""
        SELECT unnest(list(DISTINCT customer_id)) FROM {table}
        WHERE trim(customer_id) <> '' AND customer_name ~ '.*[a-z].*' AND postal_code ~ '.*[1-9].*'
        GROUP BY customer_name, postal_code HAVING count(DISTINCT customer_id) > 1"""
    expected = {
        customer_id for (customer_id,) in run_sql(duplicates_sql, large_tables)[1]
    }
    assert expected and expected <= {
        customer_id
        for row in query(spark, large_tables).collect()
        for customer_id in row[:2]
    }
