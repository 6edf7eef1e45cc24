"""Tests for distributed operators: results against pure Python references, and physical plan parallelism."""

import random
from collections import Counter
from contextlib import ExitStack
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql.functions import lit, repeat, spark_partition_id

from orderlake.analytics.baskets import compute_pair_affinity
from orderlake.operators.components import connected_components
from orderlake.operators.cooccurrence import (
    neighbour_counts,
    index_items,
    find_cooccurring_pairs,
    materialize_memberships,
)
from orderlake.operators.joins import fits_broadcast, join_nulls_equal, lookup
from orderlake.operators.latest import latest_per_key
from orderlake.operators.ordered import exact_quantiles, running_totals, with_previous
from orderlake.operators.pagerank import shared_basket_pagerank
from orderlake.operators.recency import RecencyWindows, count_distinct_by_recency
from orderlake.session import conf_defaults
from tests.builders import get_physical_plan
from tests.comparison import assert_same_rows

_RNG = random.Random(1)
BASKETS = [
    *(_RNG.sample(range(150), size) for size in (140, 60, 50, 40)),
    *([0, *_RNG.sample(range(1, 30), _RNG.randint(0, 4))] for _ in range(60)),
    [998],
    [999],
]
PAIR_COUNTS = Counter(
    pair for basket in BASKETS for pair in combinations(sorted(basket), 2)
)
ITEMS = {item for basket in BASKETS for item in basket}


@pytest.fixture
def memberships(spark):
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(BASKETS)
        for item in basket * 2
    ]
    return materialize_memberships(
        spark.createDataFrame(rows, "order int, product int"), "order", "product"
    )


def test_latest_per_key_is_independent_of_row_order(spark):
    rows = [
        (1, 2, None),
        (1, 2, "a"),
        (1, 2, "é"),
        (1, None, "z"),
        (None, 1, "x"),
        (None, 3, None),
    ]
    for ordered_rows in (rows, rows[::-1]):
        versions = spark.createDataFrame(
            ordered_rows, "key int, version int, value string"
        )
        assert_same_rows(
            latest_per_key(versions, ["key"], ["version"]),
            [(1, 2, "é"), (None, 3, None)],
        )


def test_latest_per_key_partially_deduplicates_before_shuffle(spark):
    plan = get_physical_plan(
        latest_per_key(
            spark.range(9).selectExpr("id % 3 AS key", "id"), ["key"], ["id"]
        )
    )
    assert plan.index("Exchange hashpartitioning") < plan.index(
        "row_number(), 1, Partial"
    )
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "bounded, expected", [(False, (3, 5, 7, 9)), (True, (1, 4, 6, 9))]
)
def test_recency_windows_include_start_date(spark, bounded, expected):
    today = date(2020, 3, 1)
    ages = {
        "a": [30],
        "b": [31],
        "c": [180, 400],
        "d": [181],
        "e": [365],
        "f": [366],
        None: [0],
    }
    ages |= {"future": [-1], "partly future": [-1, 99]}
    rows = [
        ("x", order, today - timedelta(days=age))
        for order, days in ages.items()
        for age in days
    ]
    rows += [("x", "undated", None), (None, None, None)]
    lines = spark.createDataFrame(rows, "who string, id string, day date")
    counts = count_distinct_by_recency(
        lines, ["who"], "id", "day", "n", RecencyWindows(today, bounded=bounded)
    )
    assert_same_rows(counts, [("x", *expected), (None, 0, 0, 0, 0)])
    assert "Expand" not in get_physical_plan(counts)


def test_broadcast_check_measures_bytes_not_rows(spark):
    assert fits_broadcast(spark.range(10_000))
    assert not fits_broadcast(
        spark.range(40).select(repeat(lit("x"), 2**20).alias("text"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_lookup_in_large_table_matches_null_safe_join(spark, how):
    df = spark.createDataFrame(
        [(key,) for key in [None] * 9 + [1] * 8 + [7] * 7 + [2, 3, 8]], "key int"
    )
    lookup_df = spark.createDataFrame(
        [(None, "n"), (1, "a"), (2, "b"), (4, "d")], "key int, value string"
    )
    expected = join_nulls_equal(df, lookup_df, ["key"], how).collect()
    assert_same_rows(lookup(df, lookup_df, ["key"], how, hot_keys=3), expected)


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_lookup_keeps_hot_key_spread_across_partitions(spark):
    df = spark.range(0, 3_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS id"
    )
    joined = lookup(df, spark.range(3_000), ["id"], hot_keys=1).withColumn(
        "task", spark_partition_id()
    )
    assert len({row.task for row in joined.collect() if row.id == 0}) == 6


def test_running_totals_across_range_boundaries(spark):
    groups = {"big": range(200), None: range(90), "small": range(2)}
    df = spark.createDataFrame(
        [(g, n) for g, numbers in groups.items() for n in numbers], "g string, n int"
    )
    expected = [
        (g, n, cumsum, sum(ns))
        for g, ns in groups.items()
        for n, cumsum in zip(ns, accumulate(ns))
    ]
    assert_same_rows(running_totals(df, ["n"], ["n"], ["g"], ranges=5), expected)


def test_lag_across_range_boundaries(spark):
    squares = [i**2 for i in range(50)]
    actual = with_previous(
        spark.createDataFrame(zip(squares), "n int"), "n", "previous", ranges=5
    )
    assert_same_rows(actual, zip(squares, [None, *squares]))


def test_exact_quantiles_returns_lower_quantiles(spark):
    df = spark.createDataFrame(
        [("a", n) for n in (1, 2, 3, 4, None)] + [(None, 7)] * 3, "g string, n int"
    )
    actual = exact_quantiles(
        df, ["g"], "n", {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    )
    assert_same_rows(actual, [("a", 4, 2, 4), (None, 3, 7, 7)])


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [*pairwise(chain), *((300, leaf) for leaf in range(200, 300)), (500, 500)]
    actual = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert_same_rows(
        actual,
        [(node, 0, 100) for node in chain]
        + [(node, 200, 101) for node in range(200, 301)],
    )


@pytest.mark.parametrize("min_shared", [1, 3])
def test_cooccurrence_counts_are_exact_with_large_baskets(memberships, min_shared):
    expected = [
        (*pair, count) for pair, count in PAIR_COUNTS.items() if count >= min_shared
    ]
    assert_same_rows(
        find_cooccurring_pairs(memberships, min_shared, large_basket=4), expected
    )


def test_full_catalogue_basket_avoids_pair_explosion(spark):
    catalogue = spark.range(200_000).select(lit(0).alias("order"), "id")
    df = catalogue.union(
        spark.createDataFrame([(1, 5), (1, 6), (2, 5), (2, 6)], "order int, id bigint")
    )
    assert_same_rows(
        find_cooccurring_pairs(materialize_memberships(df, "order", "id"), 3),
        [(5, 6, 3)],
    )


def test_neighbour_counts(memberships):
    indexed, items = index_items(memberships)
    degrees = Counter(item for pair in PAIR_COUNTS for item in pair)
    actual = items.join(neighbour_counts(indexed, large_basket=4), "item").drop("item")
    assert_same_rows(actual, [(item, degrees[item]) for item in ITEMS])


@pytest.mark.parametrize("large", [False, True])
def test_pagerank_matches_edge_list_reference(request, memberships, large):
    edges = [
        (a, b, count)
        for pair, count in PAIR_COUNTS.items()
        for a, b in (pair, pair[::-1])
    ]
    out_weights = Counter()
    for source, _, count in edges:
        out_weights[source] += count
    scores = dict.fromkeys(ITEMS, 1 / len(ITEMS))
    for _ in range(3):
        contributions = dict.fromkeys(
            ITEMS, sum(scores[item] for item in ITEMS - out_weights.keys()) / len(ITEMS)
        )
        for source, target, count in edges:
            contributions[target] += scores[source] * count / out_weights[source]
        scores = {
            item: 0.15 / len(ITEMS) + 0.85 * amount
            for item, amount in contributions.items()
        }

    indexed, items = index_items(memberships)
    if large:
        request.getfixturevalue("nothing_fits_a_broadcast")
    actual = shared_basket_pagerank(
        indexed, steps=3, members_per_slice=7 if large else 1_000
    )
    assert_same_rows(items.join(actual, "item").drop("item"), scores.items())


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_pair_affinity_avoids_partition_skew_for_hot_product(spark):
    products_expr = "explode(array('A', 'P' || id % 400)) AS product_id"
    orders = spark.range(1_200).selectExpr("string(id) AS order_id", products_expr)
    with conf_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts = (
            compute_pair_affinity(orders)
            .groupBy("product_a", "orders_a", spark_partition_id())
            .count()
            .collect()
        )
    sizes = [row["count"] for row in partition_counts]
    assert (
        {row[:2] for row in partition_counts} == {("A", 1_200)}
        and sum(sizes) == 400
        and max(sizes) < 150
    )


def test_overlapping_conf_defaults_keep_setting_until_last_context_exits(spark):
    first, second = (
        conf_defaults(spark, {"spark.orderlake.madeUp": "1"}) for _ in range(2)
    )
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get("spark.orderlake.madeUp", None) == "1"
    assert spark.conf.get("spark.orderlake.madeUp", None) is None
