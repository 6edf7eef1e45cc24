"""Candidate generation from product rankings without cross joining customers and products."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, least, row_number, sequence

from orderlake.functions.salting import explode_salts
from orderlake.functions.text import is_non_blank
from orderlake.operators.joins import lookup

_POSITIONS_PER_RANGE = 1_000


def purchase_history(lines: DataFrame, cutoff: date) -> DataFrame:
    """Return the lines ordered before `cutoff` that have non-blank customer and product IDs."""
    return lines.filter(
        (col("order_date") < cutoff)
        & is_non_blank("customer_id")
        & is_non_blank("product_id")
    )


def find_unpurchased_candidates(
    requests: DataFrame, rankings: DataFrame, ranking_key: str, purchases: DataFrame
) -> DataFrame:
    """For each customer and ranking in `requests`, return the unpurchased products in the first `depth` positions.

    If a customer has purchased k products in a ranking, their top n unpurchased ones are within the first k + n.
    Positions are split into ranges, so a customer who has bought the whole catalogue is spread across many tasks.
    """
    ranges = requests.withColumn(
        "range", explode_salts("depth", _POSITIONS_PER_RANGE)
    ).repartition("customer_id", "range")
    offset = col("range").cast("bigint") * _POSITIONS_PER_RANGE
    positions = explode(
        sequence(offset + 1, least(offset + _POSITIONS_PER_RANGE, "depth"))
    )
    candidates = lookup(
        ranges.withColumn("position", positions), rankings, [ranking_key, "position"]
    )
    return candidates.join(purchases, ["customer_id", "product_id"], "left_anti").drop(
        "range", "depth"
    )


def top_n_per_customer(
    candidates: DataFrame, order_by: Sequence[Column | str], top: int
) -> DataFrame:
    """Return each customer's `top` candidates with their `product_rank`. Spark prunes rows before the shuffle."""
    rank = row_number().over(Window.partitionBy("customer_id").orderBy(*order_by))
    return candidates.withColumn("product_rank", rank).filter(
        col("product_rank") <= top
    )
