"""Exact item co-occurrence statistics that avoid a join explosion on very large baskets.

The functions expect `memberships` as returned by `materialize_memberships`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from orderlake.functions.salting import explode_salts, assign_salt
from orderlake.operators.joins import lookup
from orderlake.operators.ordered import with_row_number
from orderlake.sources.scratch import materialize

# Baskets with more items than this are kept out of joins where possible, and otherwise salted into slices of this size.
LARGE_BASKET_SIZE = 64


def materialize_memberships(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Materialize one row per distinct basket and `item`, with a numeric `basket` ID and the `basket_size`."""
    members = materialize(
        df.select(
            col(basket_col).alias("basket_name"), col(item_col).alias("item")
        ).distinct()
    )
    sizes = members.groupBy("basket_name").agg(count("*").alias("basket_size"))
    baskets = materialize(sizes.withColumn("basket", monotonically_increasing_id()))
    indexed = lookup(members, baskets, ["basket_name"], weight="basket_size")
    return materialize(indexed.select("basket", "item", "basket_size"))


def index_items(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Index items from 1 by descending frequency. Return the indexed memberships and an `item`/`item_name` mapping."""
    named = memberships.withColumnRenamed("item", "item_name")
    popularity = with_row_number(
        named.groupBy("item_name").count(), [desc("count"), "item_name"], "item"
    )
    items = materialize(popularity.withColumn("item", col("item").cast("int")))
    indexed = lookup(named, items, ["item_name"], weight="count").select(
        *memberships.columns
    )
    return materialize(indexed), items.select("item", "item_name")


def find_cooccurring_pairs(
    memberships: DataFrame, min_shared: int, large_basket: int = LARGE_BASKET_SIZE
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that share at least `min_shared` baskets, with the count in `shared`.

    This is a set similarity join with a prefix filter. Up to `min_shared - 1` of each item's largest baskets form
    its suffix, and the rest form its prefix. The smallest basket a qualifying pair shares is in both prefixes, so
    candidates are generated from prefixes alone. Suffixes are only probed to complete each candidate's count.
    """
    suffix = materialize(
        _largest_baskets(memberships, min_shared - 1, large_basket).select(
            "basket", "item"
        )
    )
    suffix_lists = suffix.groupBy("item").agg(collect_list("basket").alias("baskets"))
    prefix = _exclude_memberships(
        memberships.filter("basket_size > 1"), suffix, large_basket
    )
    left, right = (
        prefix.withColumnRenamed("item", name) for name in ("item_a", "item_b")
    )
    pairs = _join_basket_contents(left, right, "item_a", large_basket).filter(
        "item_a < item_b"
    )
    candidates = materialize(
        pairs.groupBy("item_a", "item_b").agg(count("*").alias("shared"))
    )

    def probe_suffix(
        item_col: str, other_col: str, other_baskets: DataFrame
    ) -> DataFrame:
        """Find shared baskets in the suffix of `item_col`. Lookup joins avoid shuffling a hot item's many pairs."""
        large = other_baskets.filter(col("basket_size") > large_basket).selectExpr(
            "basket", f"item AS {other_col}"
        )
        with_suffix = lookup(
            candidates, suffix_lists.withColumnRenamed("item", item_col), [item_col]
        )
        matches = lookup(
            with_suffix.withColumn("basket", explode("baskets")),
            large,
            ["basket", other_col],
            "left_semi",
        )
        return matches.select("item_a", "item_b", lit(1).alias("shared"))

    counts = candidates.union(probe_suffix("item_a", "item_b", memberships)).union(
        probe_suffix("item_b", "item_a", prefix)
    )
    return (
        counts.groupBy("item_a", "item_b")
        .agg(F.sum("shared").alias("shared"))
        .filter(col("shared") >= min_shared)
    )


def neighbour_counts(
    memberships: DataFrame, large_basket: int = LARGE_BASKET_SIZE
) -> DataFrame:
    """Count the distinct other items that share a basket with each indexed `item`, as `neighbour_count`.

    Baskets are encoded as sparse bitsets of 64 items per word, with frequent items packed together. An item's
    neighbours are the union of its baskets. Its largest basket, if above `large_basket`, is left out of the union:
    its size is added instead and the overlap is subtracted.
    """
    per_word = memberships.groupBy(
        "basket", "basket_size", shiftright("item", 6).alias("word")
    )
    basket_words = materialize(
        per_word.agg(bit_or(expr("shiftleft(1L, item & 63)")).alias("bits"))
    )
    largest = materialize(_largest_baskets(memberships, 1, large_basket))
    item_words = _join_basket_contents(
        _exclude_memberships(memberships, largest, large_basket),
        basket_words,
        "item",
        large_basket,
    )
    neighbour_bits = materialize(
        item_words.groupBy("item", "word").agg(bit_or("bits").alias("united"))
    )
    large_words = basket_words.filter(col("basket_size") > large_basket)
    overlap = neighbour_bits.join(largest, "item").join(large_words, ["basket", "word"])
    terms = (
        neighbour_bits.select("item", bit_count("united").alias("items"))
        .union(largest.select("item", "basket_size"))
        .union(
            overlap.select("item", -bit_count(col("united").bitwiseAND(col("bits"))))
        )
    )
    return terms.groupBy("item").agg((F.sum("items") - 1).alias("neighbour_count"))


def _largest_baskets(
    memberships: DataFrame, limit: int, large_basket: int
) -> DataFrame:
    """Return each item's memberships in its `limit` largest baskets with more than `large_basket` items."""
    position = row_number().over(
        Window.partitionBy("item").orderBy(desc("basket_size"), "basket")
    )
    large = memberships.filter(col("basket_size") > large_basket)
    return (
        large.withColumn("position", position)
        .filter(col("position") <= limit)
        .drop("position")
    )


def _exclude_memberships(
    memberships: DataFrame, excluded: DataFrame, large_basket: int
) -> DataFrame:
    """Remove the `excluded` memberships. These only occur in large baskets, so small baskets skip the anti join."""
    is_large = col("basket_size") > large_basket
    return memberships.filter(~is_large).unionByName(
        memberships.filter(is_large).join(excluded, ["basket", "item"], "left_anti")
    )


def _join_basket_contents(
    members: DataFrame, contents: DataFrame, member_col: str, large_basket: int
) -> DataFrame:
    """Join members to the contents of their baskets, salting large baskets to spread them across tasks."""
    salted = members.select(
        "basket",
        member_col,
        assign_salt(member_col, "basket_size", large_basket).alias("slice"),
    )
    return salted.join(
        contents.withColumn("slice", explode_salts("basket_size", large_basket)),
        ["basket", "slice"],
    )
