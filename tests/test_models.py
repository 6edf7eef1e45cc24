"""Tests for model accuracy against baselines on a time-based holdout, output coverage and data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import cache
from itertools import islice
from statistics import mean
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import col, expr

from orderlake.functions.equivalent_sql import window_counts
from orderlake.models import HISTORY_END, queries
from orderlake.models.category_recommendations import recommend_by_sub_category
from orderlake.models.clusters import recency_clusters
from orderlake.models.forecast import forecast_daily_orders
from orderlake.models.recommendations import recommend_products, taste_mixes
from orderlake.models.repeat_purchase import repeat_purchase
from orderlake.models.ship_delay import ship_delay
from orderlake.models.sub_category import predict_sub_categories
from orderlake.sources.datasets import read_snapshot
from tests.builders import silver_lines
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql

EARLY_DATE = date(2018, 1, 1)
RECOMMENDERS = [
    queries.product_recommendations,
    queries.category_product_recommendations,
]


def get_purchases_by_customer(tables, condition):
    valid_ids = "trim(customer_id, ' ') <> '' AND trim(product_id, ' ') <> ''"
    sql = f"SELECT customer_id, list(product_id) FROM silver_lines WHERE {valid_ids} AND {condition} GROUP BY 1"
    return {customer: set(products) for customer, products in run_sql(sql, tables)[1]}


@cache
def recommendations(spark, tables, query):
    rows_by_customer = defaultdict(list)
    for row in sorted(query(spark, tables).collect()):
        rows_by_customer[row.customer_id].append(row)
    return rows_by_customer


def test_clusters_have_low_within_cluster_variance(spark, large_tables):
    table = np.array(
        queries.customer_recency_clusters(spark, large_tables)
        .drop("customer_id")
        .collect()
    )
    points = np.log1p(table[:, :4])
    labels = table[:, 4]
    assert set(labels) == set(range(5))
    distances = np.stack(
        [
            ((points - points[labels == label].mean(0)) ** 2).sum(1)
            for label in range(5)
        ],
        axis=1,
    )
    assert (distances.argmin(1) == labels).mean() >= 0.9
    assert (
        distances[np.arange(len(labels)), labels].sum()
        <= 0.35 * ((points - points.mean(0)) ** 2).sum()
    )


def test_clusters_cover_all_customers_and_group_identical_points(spark, awkward_tables):
    clusters = queries.customer_recency_clusters(spark, awkward_tables)
    counts_sql = f"SELECT customer_id, {window_counts('order_id', 'orders')} FROM silver_lines GROUP BY 1"
    assert_matches_sql(
        clusters.drop("cluster_no"),
        f"{counts_sql} HAVING customer_id IS NOT NULL",
        awkward_tables,
    )
    points = clusters.drop("customer_id").distinct()
    assert points.count() == points.drop("cluster_no").distinct().count()


def test_repeat_purchase_ranks_returning_customers_higher(spark, large_tables):
    scored = queries.repeat_purchase_model(spark, large_tables)
    table = np.array(scored.select("ordered_again", "probability").collect())
    returning = table[table[:, 0] == 1, 1]
    churned = table[table[:, 0] == 0, 1]
    area_under_curve = (np.sign(returning[:, None] - churned).mean() + 1) / 2
    assert area_under_curve >= 0.75


def test_repeat_purchase_does_not_leak_future_data(spark, awkward_tables):
    lines = read_snapshot(spark, awkward_tables, "silver_lines")
    scored = repeat_purchase(lines)
    expected_sql = """
        SELECT customer_id, count(DISTINCT order_id) FILTER (order_date < '2018-07-03') AS past_orders,
               bool_or(order_date BETWEEN '2018-07-03' AND '2018-12-30') AS ordered_again
        FROM silver_lines WHERE customer_id IS NOT NULL AND order_id IS NOT NULL GROUP BY 1 HAVING past_orders > 0"""
    assert_matches_sql(
        scored.filter("probability BETWEEN 0 AND 1").drop("probability"),
        expected_sql,
        awkward_tables,
    )
    scored_on_history = repeat_purchase(lines.filter("order_date < '2018-07-03'"))
    assert_same_rows(
        scored.drop("ordered_again"), scored_on_history.drop("ordered_again").collect()
    )


def test_ship_delay_beats_global_median_baseline(spark, large_tables):
    shipments_sql = "SELECT DISTINCT order_id, ship_mode, country, order_date, ship_date FROM silver_lines"
    train_filter = "order_id IS NOT NULL AND ship_date < '2018-07-03' AND ship_date - order_date BETWEEN 0 AND 60"
    ((median,),) = run_sql(
        f"SELECT median(ship_date - order_date) FROM ({shipments_sql}) WHERE {train_filter}",
        large_tables,
    )[1]
    rows = (
        queries.ship_delay_model(spark, large_tables)
        .filter("actual_days IS NOT NULL")
        .collect()
    )
    error = mean(abs(row.predicted_days - row.actual_days) for row in rows)
    assert error <= 0.7 * mean(abs(median - row.actual_days) for row in rows)


def test_ship_delay_falls_back_for_unseen_modes_and_ignores_later_shipments(spark):
    def make_shipments(mode, days, count):
        dates = {
            "order_date": EARLY_DATE,
            "ship_date": EARLY_DATE + timedelta(days=days),
        }
        return [{"order_id": f"O{i}", "ship_mode": mode, **dates} for i in range(count)]

    history = (
        make_shipments("Courier", 1, 10)
        + make_shipments("Freight", 9, 11)
        + make_shipments("Courier", 99, 30)
    )
    holdout = [{"ship_mode": " courier"}, {"ship_mode": None, "ship_date": None}]
    holdout += [{"ship_mode": "Kite", "ship_date": EARLY_DATE}]
    actual = ship_delay(silver_lines(spark, *history, *holdout)).select(
        "ship_mode", "actual_days", "predicted_days"
    )
    assert_same_rows(
        actual, [(" courier", 2, 1.0), (None, None, 9.0), ("Kite", None, 9.0)]
    )
    assert ship_delay(silver_lines(spark, {})).first().predicted_days is None


def test_sub_category_classifier_accuracy_on_new_products(spark, large_tables):
    rows = (
        queries.sub_category_classifier(spark, large_tables)
        .filter("actual_sub_category IS NOT NULL")
        .collect()
    )
    assert (
        mean(row.actual_sub_category == row.predicted_sub_category for row in rows)
        >= 0.8
    )


def test_classifier_prefers_informative_tokens_to_brands_and_falls_back_to_majority_class(
    spark,
):
    examples = {
        "Acme Saw": "Saws",
        "Bolt Saw": "Saws",
        "Cord Saw": "Saws",
        "Acme Tent": "Tents",
        "Dune Tent": "Tents",
    }
    history = [
        {"product_name": name, "sub_category": label, "order_date": EARLY_DATE}
        for name, label in examples.items()
    ]
    holdout = [
        {"product_name": name, "sub_category": label}
        for name, label in {" CORD TENT": "Later", "42": " "}.items()
    ]
    actual = predict_sub_categories(
        silver_lines(spark, *history, *holdout, {"product_name": None})
    )
    assert_same_rows(actual, [(" CORD TENT", "Later", "Tents"), ("42", None, "Saws")])


def test_forecast_beats_four_week_mean_baseline(spark, large_tables):
    recent_filter = (
        "order_id IS NOT NULL AND order_date BETWEEN '2018-11-03' AND '2018-11-30'"
    )
    sql = f"SELECT country, count(DISTINCT (order_date, order_id)) / 28 FROM silver_lines WHERE {recent_filter} GROUP BY 1"
    baseline = dict(run_sql(sql, large_tables)[1])
    rows = queries.daily_orders_forecast(spark, large_tables).collect()
    error = sum(abs(row.forecast_orders - row.actual_orders) for row in rows)
    assert error <= 0.8 * sum(
        abs(baseline.get(row.country, 0) - row.actual_orders) for row in rows
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    mondays = [date(2018, 11, 26) - timedelta(weeks=weeks) for weeks in range(52)]
    orders = {**dict.fromkeys(mondays, 4), mondays[1]: 60, date(2018, 12, 4): 70}
    lines = [
        {"order_date": day, "order_id": f"O{i}"}
        for day, count in orders.items()
        for i in range(count)
    ]
    actual = forecast_daily_orders(
        silver_lines(spark, *lines, *lines, {"country": None}, {"country": "TINY"})
    )
    december = [date(2018, 12, i) for i in range(1, 31)]
    expected = [
        ("NORDLAND", day, orders.get(day, 0), 4.0 if day.weekday() == 0 else 0.0)
        for day in december
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "query, share",
    [
        (queries.product_recommendations, 0.8),
        (queries.category_product_recommendations, 1.15),
    ],
)
def test_recommendation_hit_rate_against_best_seller_baseline(
    spark, large_tables, query, share
):
    history, holdout = (
        get_purchases_by_customer(large_tables, f"order_date {op} '2018-07-03'")
        for op in ("<", ">=")
    )
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommended = recommendations(spark, large_tables, query)

    def count_hits(recommend):
        return sum(
            not holdout.get(customer, set()).isdisjoint(recommend(customer))
            for customer in history
        )

    baseline = count_hits(
        lambda customer: islice(
            (item for item in best_sellers if item not in history[customer]), 10
        )
    )
    assert (
        count_hits(lambda customer: [row.product_id for row in recommended[customer]])
        >= share * baseline
    )


@pytest.mark.parametrize("query", RECOMMENDERS)
def test_recommends_up_to_ten_unpurchased_products_per_customer(
    spark, awkward_tables, query
):
    purchases = get_purchases_by_customer(awkward_tables, "order_date < '2018-07-03'")
    catalogue = set().union(*purchases.values())
    recommended = recommendations(spark, awkward_tables, query)
    assert recommended.keys() <= purchases.keys()
    for customer, products in purchases.items():
        rows, unpurchased = recommended[customer], catalogue - products
        assert [row.product_rank for row in rows] == list(
            range(1, min(10, len(unpurchased)) + 1)
        )
        assert len({row.product_id for row in rows} & unpurchased) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_taste_mixes_combines_factors_from_all_customer_slices(spark, monkeypatch):
    def count_odd_and_even_items(_als, ratings):
        factors = expr(
            "array(count_if(item % 2 = 1), count_if(item % 2 = 0)) AS features"
        )
        return SimpleNamespace(
            userFactors=ratings.groupBy(col("user").alias("id")).agg(factors)
        )

    monkeypatch.setattr(ALS, "fit", count_odd_and_even_items)
    purchases = spark.createDataFrame(
        [("C1", f"P{i}") for i in range(25)], ["customer_id", "product_id"]
    )
    actual = taste_mixes(purchases, tastes=2, blocks=1, slice_size=3).first()
    assert (actual.owned, actual.taste) == (25, 0) and actual.mix == pytest.approx(
        [13 / 25, 12 / 25]
    )


def test_recommends_top_product_of_secondary_factor_despite_low_primary_rank(
    spark, monkeypatch
):
    purchases = {f"camper{i}": [f"T{item:03}" for item in range(100)] for i in range(3)}
    purchases |= {f"joiner{i}": ["saw"] for i in range(4)} | {"me": ["T000"]}
    profiles = {"c": ([1.0, 0.0], 0), "j": ([0.0, 1.0], 1), "m": ([0.51, 0.49], 0)}
    customers = [
        (name, len(products), *profiles[name[0]])
        for name, products in purchases.items()
    ]
    customer_factors = spark.createDataFrame(
        customers, ["customer_id", "owned", "mix", "taste"]
    )
    monkeypatch.setattr(
        "orderlake.models.recommendations.taste_mixes", lambda *_: customer_factors
    )
    lines = [
        {"customer_id": name, "product_id": item, "order_date": EARLY_DATE}
        for name in purchases
        for item in purchases[name]
    ]
    actual = recommend_products(silver_lines(spark, *lines), top=3).filter(
        "customer_id = 'me'"
    )
    assert_same_rows(
        actual.select("product_rank", "product_id"),
        [(1, "saw"), (2, "T001"), (3, "T002")],
    )


def test_recommendations_reserve_slot_for_favourite_sub_category(spark):
    def make_purchase(customer, product, sub_category):
        return {
            "customer_id": customer,
            "product_id": product,
            "sub_category": sub_category,
            "order_date": EARLY_DATE,
        }

    other_purchases = [
        make_purchase(f"C{i}", product, "Tents")
        for i in range(20)
        for product in ("T1", "T2", "T3")
    ]
    other_purchases += [make_purchase(f"C{i}", "S1", "Saws") for i in range(20)] + [
        make_purchase("C0", "S2", "Saws")
    ]
    recommended = recommend_by_sub_category(
        silver_lines(spark, *other_purchases, make_purchase("me", "S1", " ")), top=2
    )
    actual = recommended.filter("customer_id = 'me'").select(
        "product_rank", "product_id", "sub_category", "favourite"
    )
    assert_same_rows(actual, [(1, "T1", "Tents", "Saws"), (2, "S2", "Saws", "Saws")])


def test_repeat_purchase_and_clustering_handle_small_datasets(spark):
    ages_by_customer = {
        "regular": range(5, 170, 20),
        "lapsed": [1_500],
        "long_gone": [3_000],
    }
    orders = [
        {
            "customer_id": customer,
            "order_id": f"O{age}",
            "order_date": HISTORY_END - timedelta(days=age),
        }
        for customer, order_ages in ages_by_customer.items()
        for age in order_ages
    ]
    probabilities = dict(
        repeat_purchase(silver_lines(spark, *orders))
        .select("customer_id", "probability")
        .collect()
    )
    assert (
        1
        > probabilities["regular"]
        > probabilities["lapsed"]
        > probabilities["long_gone"]
        > 0
    )
    clusters = dict(
        recency_clusters(silver_lines(spark, *orders))
        .select("customer_id", "cluster_no")
        .collect()
    )
    assert clusters["lapsed"] == clusters["long_gone"] != clusters["regular"]


def test_ship_delay_applies_shrinkage_to_small_groups(spark):
    def make_shipment(index, mode, days):
        return {
            "order_id": f"O{index}",
            "ship_mode": mode,
            "order_date": EARLY_DATE,
            "ship_date": EARLY_DATE + timedelta(days),
        }

    history = [make_shipment(i, "Freight", 9) for i in range(20)] + [
        make_shipment(0, "Courier", 1)
    ]
    assert 1 < ship_delay(silver_lines(spark, *history, {})).first().predicted_days < 9


@pytest.mark.parametrize(
    "query",
    [queries.customer_recency_clusters, queries.repeat_purchase_model, *RECOMMENDERS],
)
def test_empty_input_returns_empty_result(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()
