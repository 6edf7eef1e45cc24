"""Tests comparing the tiled top-k search for unpurchased products with brute-force scoring."""

import random
from datetime import date

import pytest

from orderlake.models import recommendations
from tests.builders import silver_lines
from tests.comparison import assert_same_rows


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_tiled_top_k_matches_brute_force_and_breaks_ties_by_id(spark, monkeypatch):
    for name, size in {
        "FIRST_DEPTH": 8,
        "PRODUCTS_PER_TILE": 10,
        "CUSTOMERS_PER_TILE": 5,
    }.items():
        monkeypatch.setattr(recommendations, name, size)
    rng = random.Random(0)
    catalogue = [f"P{i:02}" for i in range(40)]
    shares = {
        product: [rng.randint(1, 4) / 64 for _ in range(2)] for product in catalogue
    }
    purchases = {
        f"C{size}": rng.sample(catalogue, size) for size in (*range(1, 11), 38, 40)
    }
    factor_weights = {
        name: [weight / 11, 1 - weight / 11] for weight, name in enumerate(purchases)
    }
    rankings, expected = [], []
    for factor in range(2):
        ranked = sorted((-share[factor], product) for product, share in shares.items())
        rankings += [
            (factor, product, -share, position)
            for position, (share, product) in enumerate(ranked, 1)
        ]
    for name, purchased in purchases.items():
        w0, w1 = factor_weights[name]
        candidates = sorted(
            (-len(purchased) * (w0 * a + w1 * b), item)
            for item, (a, b) in shares.items()
            if item not in purchased
        )
        expected += [
            (name, rank, product) for rank, (_, product) in enumerate(candidates[:3], 1)
        ]

    customers = [
        (name, len(purchased), factor_weights[name])
        for name, purchased in purchases.items()
    ]
    actual = recommendations._top_unpurchased_products(
        spark.createDataFrame(customers, ["customer_id", "owned", "mix"]),
        spark.createDataFrame(rankings, ["taste", "product_id", "share", "position"]),
        spark.createDataFrame(
            [(name, item) for name in purchases for item in purchases[name]],
            ["customer_id", "product_id"],
        ),
        top=3,
    )
    assert_same_rows(
        actual.select("customer_id", "product_rank", "product_id"), expected
    )


def test_empty_history_returns_no_recommendations(spark):
    assert recommendations.recommend_products(
        silver_lines(spark, {}), cutoff=date(1900, 1, 1)
    ).isEmpty()
