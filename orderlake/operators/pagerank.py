"""PageRank over the item co-occurrence graph, weighted by shared basket count, without building the edge list.

In each iteration, an item contributes its score divided by its weighted degree to each of its baskets, then sums
the other items' contributions to them. The cost is linear in the number of memberships, regardless of basket size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, greatest, lit

from orderlake.functions.salting import explode_salts, assign_salt
from orderlake.operators.joins import fits_broadcast, lookup
from orderlake.session import choose_num_partitions
from orderlake.sources.scratch import IterationCheckpointer, materialize

# Maximum memberships of one basket or item per salted join key.
MEMBERS_PER_SLICE = 100_000

_CHECKPOINT_INTERVAL = 2
_MIN_CONTRIBUTIONS_PER_TASK = 25_000


def shared_basket_pagerank(
    memberships: DataFrame,
    steps: int = 20,
    damping: float = 0.85,
    members_per_slice: int = MEMBERS_PER_SLICE,
) -> DataFrame:
    """Return the PageRank `score` of each `item` after `steps` iterations, starting from uniform scores.

    `memberships` must use numeric IDs. Isolated items (dangling nodes) distribute their score over all items. They
    all have the score `base`, which every other item also receives before its neighbours' contributions are added.
    """
    size = col("basket_size")
    per_item = memberships.groupBy("item")
    items = materialize(
        per_item.agg(count_if(size > 1).alias("links"), F.sum(size - 1).alias("weight"))
    )
    item_count, isolated_count = items.agg(
        greatest(count("*"), lit(1)), count_if(col("links") == 0)
    ).first()
    linked_items = items.filter("links > 0")

    base = 1 / item_count
    scores = linked_items.select("item", "links", lit(base).alias("score"))
    network = _Network.of(memberships, linked_items, members_per_slice)
    checkpointer = IterationCheckpointer("scores")
    try:
        for step in range(1, steps + 1):
            base = (1 - damping + damping * isolated_count * base) / item_count
            scores = network.pass_on(scores).select(
                "item", "links", (base + damping * col("paid")).alias("score")
            )
            if step % _CHECKPOINT_INTERVAL == 0 or step == steps:
                scores = checkpointer.advance(scores)
    finally:
        network.flows.unpersist()
    return scores.select("item", "score").union(
        items.filter("links = 0").select("item", lit(base))
    )


@dataclass(frozen=True)
class _Network:
    """The item-basket edges used to propagate scores, partitioned by basket and cached.

    If the scores can be broadcast and no basket needs salting, an iteration shuffles only the new scores.
    Cached partitions lost with an executor are recomputed from the materialized edges.
    """

    flows: DataFrame
    basket_key: list[str]
    members_per_slice: int
    scores_are_small: bool

    @classmethod
    def of(
        cls, memberships: DataFrame, linked_items: DataFrame, members_per_slice: int
    ) -> "_Network":
        """Build the graph, adding a synthetic basket per item that cancels the item's contribution to itself."""
        shared = lookup(
            memberships.filter("basket_size > 1"),
            linked_items,
            ["item"],
            weight="links",
        )
        self_correction = {
            "basket": -col("item"),
            "basket_size": lit(1),
            "gain": -col("links"),
        }
        salts = {
            "item_slice": assign_salt("basket", "links", members_per_slice),
            "basket_slice": assign_salt("item", "basket_size", members_per_slice),
        }
        edges = shared.withColumn("gain", lit(1)).unionByName(
            linked_items.withColumns(self_correction)
        )
        edges = materialize(edges.withColumns(salts))
        basket_key = (
            ["basket"]
            if edges.filter("basket_slice > 0").isEmpty()
            else ["basket", "basket_slice"]
        )
        num_partitions = choose_num_partitions(
            edges.sparkSession, edges.count(), _MIN_CONTRIBUTIONS_PER_TASK
        )
        edges = (
            edges.repartition(num_partitions, *basket_key)
            .sortWithinPartitions(*basket_key)
            .persist()
        )
        edges.count()
        return cls(edges, basket_key, members_per_slice, fits_broadcast(linked_items))

    def pass_on(self, scores: DataFrame) -> DataFrame:
        """Propagate scores once, returning the sum of each item's neighbour contributions as `paid`."""
        salted = scores.select(
            "item",
            "score",
            explode_salts("links", self.members_per_slice).alias("item_slice"),
        )
        salted = broadcast(salted) if self.scores_are_small else salted
        per_basket = self.flows.join(salted, ["item", "item_slice"]).groupBy(
            "basket", "basket_size"
        )
        basket_sums = per_basket.agg(F.sum(col("score") / col("weight")).alias("pot"))
        if "basket_slice" in self.basket_key:
            basket_sums = basket_sums.withColumn(
                "basket_slice", explode_salts("basket_size", self.members_per_slice)
            )
        contributions = self.flows.join(
            basket_sums.drop("basket_size").hint("merge"), self.basket_key
        )
        return contributions.groupBy("item", "links").agg(
            F.sum(col("pot") * col("gain")).alias("paid")
        )
