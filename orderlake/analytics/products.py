"""Product dimension, derived from order lines because no upstream source provides one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from orderlake.functions.aggregates import max_by_weight
from orderlake.functions.numbers import finite_or_null, round_to_cents
from orderlake.functions.text import is_non_blank
from orderlake.sources.scratch import materialize

PRODUCT_ATTRIBUTES = ("product_name", "category", "sub_category")


def build_catalogue(lines: DataFrame) -> DataFrame:
    """Build one row per product_id with the most frequent value of each attribute and a sales summary.

    Blank values are ignored, so the table can also fill in missing categories and sub-categories on order lines.
    """
    variants = materialize(
        lines.filter(is_non_blank("product_id"))
        .groupBy("product_id", *PRODUCT_ATTRIBUTES)
        .agg(
            F.min("order_date").alias("first_day"),
            F.max("order_date").alias("last_day"),
            count("*").alias("lines"),
            F.sum(finite_or_null("sales")).alias("amount"),
        )
    )
    attributes = (
        variants.unpivot(
            ["product_id", "lines"], list(PRODUCT_ATTRIBUTES), "attribute", "value"
        )
        .filter(is_non_blank("value"))
        .groupBy("product_id", "value")
        .agg(
            *(
                F.sum(when(col("attribute") == name, col("lines"))).alias(name)
                for name in PRODUCT_ATTRIBUTES
            )
        )
        .groupBy("product_id")
        .agg(*(max_by_weight("value", name).alias(name) for name in PRODUCT_ATTRIBUTES))
    )
    sales_summary = variants.groupBy("product_id").agg(
        F.min("first_day").alias("first_order_date"),
        F.max("last_day").alias("last_order_date"),
        F.sum("lines").alias("line_count"),
        round_to_cents(F.sum("amount")).alias("revenue"),
    )
    return attributes.join(sales_summary, "product_id", "right")
