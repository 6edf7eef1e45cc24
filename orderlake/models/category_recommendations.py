"""Product recommendations based on each customer's most purchased sub-categories."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    lit,
    try_divide,
    when,
)

from orderlake.functions.aggregates import max_by_weight, total
from orderlake.functions.text import is_non_blank
from orderlake.models import HISTORY_END
from orderlake.models.shortlists import (
    top_n_per_customer,
    purchase_history,
    find_unpurchased_candidates,
)
from orderlake.operators.joins import lookup
from orderlake.operators.ordered import running_totals
from orderlake.sources.scratch import materialize

# Smoothing prior: each customer's history is blended with this many purchases of an average customer.
PRIOR_PURCHASES = 4.0


def recommend_by_sub_category(
    lines: DataFrame, cutoff: date = HISTORY_END, top: int = 10
) -> DataFrame:
    """Recommend the `top` unpurchased products for each customer, using order lines before `cutoff`.

    `score` is the probability that the customer buys the product next. It mixes product popularity within the
    customer's purchased sub-categories with popularity across the catalogue. The best candidates therefore come
    from the top of those rankings, and no others are scored. A product's `sub_category` and a customer's
    `favourite` are the most frequent sub-categories on their lines. One slot is always reserved for the best
    unpurchased product in the favourite sub-category.
    """
    label = when(is_non_blank("sub_category"), col("sub_category")).alias(
        "sub_category"
    )
    history = materialize(
        purchase_history(lines, cutoff)
        .groupBy("customer_id", "product_id", label)
        .count()
    )
    labels = materialize(_most_frequent_sub_category(history, "product_id"))
    pair_counts = history.groupBy("customer_id", "product_id").agg(
        F.sum("count").alias("count")
    )
    purchases = materialize(lookup(pair_counts, labels, ["product_id"]))

    requests = (
        _expand_ranking_scopes(purchases)
        .groupBy("customer_id", "shelf")
        .agg(count("*").alias("owned"))
    )
    affinity = when(col("shelf").isNotNull(), col("owned")).otherwise(0)
    requests = requests.select(
        "customer_id",
        "shelf",
        affinity.alias("pull"),
        (col("owned") + top).alias("depth"),
    )
    weight = col("pull") * col("share") + PRIOR_PURCHASES * col("overall_share")
    candidates = find_unpurchased_candidates(
        requests, _rank_products(purchases), "shelf", purchases
    )
    candidates = candidates.groupBy("customer_id", "product_id", "sub_category").agg(
        F.max(weight).alias("weight")
    )

    favourites = _most_frequent_sub_category(
        purchases, "customer_id"
    ).withColumnRenamed("sub_category", "favourite")
    customers = materialize(
        favourites.join(purchases.groupBy("customer_id").count(), "customer_id")
    )
    scored = lookup(candidates, customers, ["customer_id"], weight="count")
    scored = materialize(
        scored.withColumn("score", col("weight") / (col("count") + PRIOR_PURCHASES))
    )
    columns = (
        "customer_id",
        "product_rank",
        "product_id",
        "sub_category",
        "favourite",
        "score",
    )
    return _top_with_favourite_category(scored, top).select(*columns)


def _most_frequent_sub_category(df: DataFrame, key: str) -> DataFrame:
    counts = df.groupBy(key, "sub_category").agg(F.sum("count").alias("count"))
    return counts.groupBy(key).agg(
        max_by_weight("sub_category", "count").alias("sub_category")
    )


def _expand_ranking_scopes(df: DataFrame) -> DataFrame:
    """Emit each row once per ranking scope (`shelf`): null for the whole catalogue, plus its sub-category if set."""
    return df.withColumn(
        "shelf", explode(array_distinct(array(lit(None), "sub_category")))
    )


def _rank_products(purchases: DataFrame) -> DataFrame:
    """Rank products by buyer count, returning their `position` and `share` per scope and their `overall_share`."""
    products = purchases.groupBy("product_id", "sub_category").agg(
        count("*").alias("buyers"), lit(1).alias("places")
    )
    total_purchases = lit(products.agg(total("buyers")).first()[0])
    ranked = running_totals(
        _expand_ranking_scopes(products),
        [desc("buyers"), "product_id"],
        ["places", "buyers"],
        ["shelf"],
    )
    shares = {
        "share": try_divide("buyers", "total_buyers"),
        "overall_share": try_divide("buyers", total_purchases),
    }
    position = col("running_places").alias("position")
    return materialize(
        ranked.withColumns(shares).select(
            "shelf", position, "product_id", "sub_category", *shares
        )
    )


def _top_with_favourite_category(scored: DataFrame, top: int) -> DataFrame:
    by_score = [desc("score"), "product_id"]
    reserved = top_n_per_customer(
        scored.filter("sub_category = favourite"), by_score, 1
    )
    candidates = top_n_per_customer(scored, by_score, top).union(
        reserved.withColumn("product_rank", lit(0))
    )
    deduplicated = candidates.groupBy(*scored.columns).agg(
        F.min("product_rank").alias("claim")
    )
    return top_n_per_customer(
        top_n_per_customer(deduplicated, ["claim"], top), by_score, top
    )
