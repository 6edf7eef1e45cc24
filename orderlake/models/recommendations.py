"""Collaborative filtering recommendations of products that a customer has not yet purchased."""

from collections.abc import Callable
from datetime import date
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructType

from orderlake.functions.salting import explode_salts, assign_salt
from orderlake.models import HISTORY_END
from orderlake.models.shortlists import top_n_per_customer, purchase_history
from orderlake.operators.joins import lookup
from orderlake.operators.ordered import with_row_number
from orderlake.session import get_shuffle_partitions
from orderlake.sources.scratch import materialize

# Smoothing prior, in purchases, that shrinks a product's share within a taste group towards its overall share.
PRIOR_PURCHASES = 5.0

# Search depth multiplier, applied whenever an unscored product could still enter a customer's top N.
_DEPTH_GROWTH_FACTOR = 4

# Initial search depth in products, and the dimensions of the product-by-customer tile that one task scores.
FIRST_DEPTH = 2_048
PRODUCTS_PER_TILE = 16_384
CUSTOMERS_PER_TILE = 4_096


def recommend_products(
    lines: DataFrame,
    cutoff: date = HISTORY_END,
    top: int = 10,
    tastes: int = 20,
    blocks: int = 4,
    slice_size: int = 50_000,
    seed: int = 0,
) -> DataFrame:
    """Recommend the `top` unpurchased products for each customer, using purchases before `cutoff`.

    ALS gives each customer weights over `tastes` latent factors. Customers are grouped by their dominant factor, and
    each group ranks the whole catalogue by smoothed purchase share. Products are scored by combining all groups'
    shares with the customer's weights, and the result is the exact top N over the catalogue. `score` is the expected
    number of purchases of the product if the customer bought the same number of products again. Set `blocks` to
    roughly one per million purchases.
    """
    purchases = materialize(
        purchase_history(lines, cutoff).select("customer_id", "product_id").distinct()
    )
    products = materialize(
        purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    )
    customers = materialize(taste_mixes(purchases, tastes, blocks, slice_size, seed))
    groups = customers.select("customer_id", "owned", "taste")
    rankings = _rank_products_by_group(
        lookup(purchases, groups, ["customer_id"], weight="owned"),
        products,
        purchases.count(),
    )
    return _top_unpurchased_products(customers, rankings, purchases, top).select(
        "customer_id", "product_rank", "product_id", "score"
    )


def taste_mixes(
    purchases: DataFrame, tastes: int, blocks: int, slice_size: int, seed: int = 0
) -> DataFrame:
    """Return each customer's product count (`owned`), factor weights (`mix`) and dominant factor (`taste`).

    The weights sum to 1. ALS processes all purchases of a customer or product in one task, so keys with more than
    `slice_size` purchases are salted into slices. A customer's factors are summed across their slices.
    """
    users = _number_slices(purchases, "customer_id", "user", slice_size)
    items = _number_slices(purchases, "product_id", "item", slice_size)
    ratings = purchases.withColumn("rating", lit(1.0))
    for slices, key, other_key in (
        (users, "customer_id", "product_id"),
        (items, "product_id", "customer_id"),
    ):
        id_col = slices.columns[-1]
        with_counts = lookup(ratings, slices.filter("slice = 0"), [key], weight="count")
        ratings = with_counts.withColumn(
            id_col, col(id_col) + assign_salt(other_key, "count", slice_size)
        ).drop("slice", "count")

    factors = users.select("user", array().cast("array<float>").alias("features"))
    if not purchases.isEmpty():
        als = ALS(
            rank=tastes,
            maxIter=6,
            regParam=0.1,
            alpha=10,
            implicitPrefs=True,
            nonnegative=True,
            seed=seed,
        )
        factors = (
            als.setNumBlocks(blocks)
            .fit(ratings)
            .userFactors.withColumnRenamed("id", "user")
        )
    sums = (
        coalesce(F.sum(get("features", factor_idx)), lit(0.0)) + 1e-9
        for factor_idx in range(tastes)
    )
    customer_factors = (
        users.join(factors, "user", "left")
        .groupBy("customer_id", "count")
        .agg(array(*sums).alias("factors"))
    )
    return customer_factors.withColumn(
        "all", aggregate("factors", lit(0.0), lambda acc, x: acc + x)
    ).select(
        "customer_id",
        col("count").alias("owned"),
        transform("factors", lambda factor: factor / col("all")).alias("mix"),
        (array_position("factors", array_max("factors")) - 1).alias("taste"),
    )


def _top_unpurchased_products(
    customers: DataFrame, rankings: DataFrame, purchases: DataFrame, top: int
) -> DataFrame:
    """Find each customer's `top` products by scanning all group rankings together (threshold algorithm).

    The weighted sum of each ranking's highest remaining share gives an upper bound on any unscored product. A
    customer's search stops once that bound falls below their `top` scores. Each new range of products is scored in
    tiles, and each tile emits only its `top` rows per customer.
    """
    tastes = sorted(taste for (taste,) in rankings.select("taste").distinct().collect())
    shares = sort_array(collect_list(struct("taste", "share")))["share"].alias("shares")
    product_shares = materialize(
        rankings.groupBy("product_id").agg(shares, F.min("position").alias("level"))
    )
    ranked = materialize(
        with_row_number(product_shares, ["level", "product_id"], "position")
    )
    positions = ranked.select(
        "product_id", "position", array_max("shares").alias("best_share")
    )
    purchased = materialize(
        lookup(purchases, positions, ["product_id"], weight="best_share").select(
            "customer_id", "position"
        )
    )
    weights = (
        array(*(col("mix")[taste] for taste in tastes))
        .cast("array<double>")
        .alias("mix")
    )

    pending = customers.select(
        "customer_id", "owned", weights, lit(0.0).alias("to_beat")
    )
    prev_depth = 0
    depth = FIRST_DEPTH
    partial_results = []
    final_results = []
    while True:
        candidates = reduce(
            DataFrame.unionByName,
            partial_results,
            _score_tile_candidates(pending, ranked, purchased, prev_depth, depth, top),
        )
        top_n = materialize(
            top_n_per_customer(candidates, [desc("score"), "product_id"], top)
        )
        unscored = (
            ranked.filter(col("position") > depth)
            .select(posexplode("shares"))
            .groupBy("pos")
            .max("col")
        )
        max_shares = sorted(unscored.collect())
        if not max_shares:
            return reduce(DataFrame.unionByName, final_results, top_n)
        upper_bound = col("owned") * sum(
            col("mix")[taste] * share for taste, share in max_shares
        )
        thresholds = top_n.filter(col("product_rank") == top).select(
            "customer_id", col("score").alias("to_beat")
        )
        with_thresholds = (
            pending.drop("to_beat")
            .join(thresholds, "customer_id", "left")
            .fillna({"to_beat": 0.0})
        )
        pending = materialize(with_thresholds.filter(col("to_beat") <= upper_bound))
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, final_results, top_n)
        final_results.append(top_n.join(pending, "customer_id", "left_anti"))
        partial_results = [
            top_n.join(pending, "customer_id", "left_semi").drop("product_rank")
        ]
        prev_depth = depth
        depth = depth * _DEPTH_GROWTH_FACTOR


def _score_tile_candidates(
    pending: DataFrame,
    ranked: DataFrame,
    purchased: DataFrame,
    prev_depth: int,
    depth: int,
    top: int,
) -> DataFrame:
    """Return each customer's `top` unpurchased products per block, for positions in (`prev_depth`, `depth`]."""
    parts = pending.count() // CUSTOMERS_PER_TILE + 1
    blocks = -(-(depth - prev_depth) // PRODUCTS_PER_TILE)
    in_range = col("position").between(prev_depth + 1, depth)
    block = (col("position") % blocks).cast("int").alias("block")
    all_parts, all_blocks = (
        explode(sequence(lit(0), lit(count - 1))) for count in (parts, blocks)
    )
    products = ranked.filter(in_range).select(
        all_parts.alias("part"), block, "product_id", "position", "shares"
    )
    excluded = (
        purchased.filter(in_range)
        .groupBy("customer_id", block)
        .agg(collect_list("position").alias("had"))
    )
    part = pmod(xxhash64("customer_id"), lit(parts)).cast("int")
    customers = pending.withColumn("block", all_blocks).join(
        excluded, ["customer_id", "block"], "left"
    )
    num_partitions = min(
        4 * parts * blocks, 4 * get_shuffle_partitions(pending.sparkSession)
    )
    sides = customers.withColumn("part", part), products
    customers, products = (
        side.repartition(num_partitions, "part", "block").groupBy("part", "block")
        for side in sides
    )
    schema = StructType(
        [pending.schema["customer_id"], ranked.schema["product_id"]]
    ).add("score", "double")
    return customers.cogroup(products).applyInArrow(_make_tile_scorer(top), schema)


def _make_tile_scorer(
    top: int, scores_per_batch: int = 2**18
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the tile scorer as a closure, so it is pickled by value and runs on executors without this library.

    A matrix multiplication selects candidates, with a tolerance for floating-point error. Their scores are then
    summed one factor at a time, so scores and ties do not depend on the tile boundaries.
    """

    def score_tile(customers: pa.Table, products: pa.Table) -> pa.Table:
        products = products.sort_by("product_id")
        results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        if len(customers) and len(products):
            weights = (
                customers["mix"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(customers), -1)
            )
            shares = (
                products["shares"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(products), -1)
                .T.copy()
            )
            purchase_counts = customers["owned"].to_numpy()
            purchased = customers["had"].combine_chunks()
            thresholds = customers["to_beat"].to_numpy() / purchase_counts
            positions = products["position"].to_numpy()
            by_position = np.argsort(positions)
            batch_size = max(1, scores_per_batch // len(products))
            for start in range(0, len(customers), batch_size):
                approx_scores = weights[start : start + batch_size] @ shares
                threshold = thresholds[start:][:batch_size]
                excluded = purchased.slice(start, batch_size)
                excluded_columns = by_position[
                    np.searchsorted(
                        positions, excluded.flatten().to_numpy(), sorter=by_position
                    )
                ]
                approx_scores[
                    excluded.value_parent_indices().to_numpy(), excluded_columns
                ] = -1
                if not threshold.all() and len(products) > top:
                    threshold = np.maximum(
                        threshold, np.partition(approx_scores, -top, axis=1)[:, -top]
                    )
                row, column = np.divmod(
                    np.flatnonzero(approx_scores >= threshold[:, None] * (1 - 1e-12)),
                    len(products),
                )
                row += start
                scores = purchase_counts[row] * sum(
                    weights[row, taste] * share[column]
                    for taste, share in enumerate(shares)
                )
                order = np.lexsort((-scores, row))
                top_indices = order[
                    np.arange(len(row)) - np.searchsorted(row, row) < top
                ]
                results.append(
                    (row[top_indices], column[top_indices], scores[top_indices])
                )
        row, column, scores = map(np.concatenate, zip(*results))
        names = ["customer_id", "product_id", "score"]
        return pa.table(
            [
                customers["customer_id"].take(row),
                products["product_id"].take(column),
                scores,
            ],
            names,
        )

    return score_tile


def _number_slices(
    purchases: DataFrame, key: str, id_col: str, slice_size: int
) -> DataFrame:
    """Return one row per `key` value and `slice`, with the key's row `count` and a consecutive ID in `id_col`."""
    slices = (
        purchases.groupBy(key)
        .count()
        .withColumn("slice", explode_salts("count", slice_size))
    )
    return materialize(with_row_number(slices, [key, "slice"], id_col))


def _rank_products_by_group(
    purchases_by_group: DataFrame, products: DataFrame, total_purchases: int
) -> DataFrame:
    """Return every product's smoothed purchase `share` and its `position` by that share within each taste group."""
    observed = materialize(purchases_by_group.groupBy("taste", "product_id").count())
    sizes = observed.groupBy("taste").agg(F.sum("count")).collect()
    groups = array(*(struct(lit(taste), lit(size)) for taste, size in sizes))
    overall_share = try_divide("buyers", lit(total_purchases))
    lift = (coalesce("count", lit(0)) + PRIOR_PURCHASES) / (
        overall_share * col("size") + PRIOR_PURCHASES
    )
    shares = (
        products.select(
            "*", inline(groups.cast("array<struct<taste: bigint, size: bigint>>"))
        )
        .join(observed, ["taste", "product_id"], "left")
        .select("taste", "product_id", (overall_share * lift).alias("share"))
    )
    return materialize(
        with_row_number(shares, [desc("share"), "product_id"], "position", ["taste"])
    )
