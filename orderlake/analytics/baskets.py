"""Market basket analysis. A basket is an order's set of distinct products or sub-categories, with no size limit."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    expr,
    lit,
    size,
    sort_array,
    try_divide,
)

from orderlake.functions.aggregates import total
from orderlake.functions.text import is_non_blank
from orderlake.operators.cooccurrence import (
    neighbour_counts,
    index_items,
    find_cooccurring_pairs,
    materialize_memberships,
)
from orderlake.operators.joins import lookup
from orderlake.operators.pagerank import shared_basket_pagerank
from orderlake.sources.scratch import materialize


def compute_pair_affinity(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with confidence and lift."""
    memberships = _build_product_baskets(lines)
    basket_count = (
        memberships.groupBy("basket_size")
        .count()
        .agg(total(expr("count DIV basket_size")))
        .first()[0]
    )
    frequent_items = materialize(
        memberships.groupBy("item").count().filter(col("count") >= min_orders)
    )
    frequent_memberships = lookup(
        memberships, frequent_items, ["item"], "left_semi", weight="count"
    )
    pairs = find_cooccurring_pairs(frequent_memberships, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    confidence = col("pair_orders") / col("orders_a")
    for product_col, count_col in (
        ("product_a", "orders_a"),
        ("product_b", "orders_b"),
    ):
        pairs = lookup(
            pairs,
            frequent_items.toDF(product_col, count_col),
            [product_col],
            weight=count_col,
        )
    return pairs.withColumns(
        {"confidence": confidence, "lift": confidence * basket_count / col("orders_b")}
    )


def compute_copurchase_pagerank(
    lines: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's neighbour count and PageRank in the co-purchase graph."""
    memberships, products = index_items(_build_product_baskets(lines))
    return (
        products.join(neighbour_counts(memberships), "item")
        .join(shared_basket_pagerank(memberships, iterations, damping), "item")
        .select(col("item_name").alias("product_id"), "neighbour_count", "score")
    )


def find_frequent_itemsets(
    lines: DataFrame, min_orders: int = 5, support_denominator: int = 500
) -> DataFrame:
    """Find sub-category itemsets with at least `min_orders` orders and support of at least 1 / `support_denominator`.

    Infrequent sub-categories cannot be part of a frequent itemset and are pruned before baskets are collected, so
    basket size is bounded by the number of frequent sub-categories.
    """
    valid_lines = lines.filter(is_non_blank("order_id") & is_non_blank("sub_category"))
    memberships = materialize(valid_lines.select("order_id", "sub_category").distinct())
    basket_count = memberships.select("order_id").distinct().count()
    min_count = max(
        min_orders, (basket_count + support_denominator - 1) // support_denominator
    )
    frequent_items = materialize(
        memberships.groupBy("sub_category").count().filter(col("count") >= min_count)
    )
    by_order = lookup(
        memberships, frequent_items, ["sub_category"], "left_semi", weight="count"
    ).groupBy("order_id")
    baskets = materialize(
        by_order.agg(collect_list("sub_category").alias("items")).filter(
            "size(items) > 1"
        )
    )

    itemsets = frequent_items.select(
        array("sub_category").alias("items"), col("count").alias("freq")
    )
    multi_item_basket_count = baskets.count()
    if multi_item_basket_count >= min_count:
        # FP-growth rounds minSupport up to a count; subtract 0.5 so floating-point error cannot raise the threshold.
        model = FPGrowth(minSupport=(min_count - 0.5) / multi_item_basket_count).fit(
            baskets
        )
        itemsets = itemsets.unionByName(model.freqItemsets.filter("size(items) > 1"))
    return itemsets.select(
        array_join(sort_array("items"), "|").alias("sub_categories"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        try_divide("freq", lit(basket_count)).alias("support"),
    )


def _build_product_baskets(lines: DataFrame) -> DataFrame:
    return materialize_memberships(
        lines.filter(is_non_blank("order_id") & is_non_blank("product_id")),
        "order_id",
        "product_id",
    )
