"""Shipping lead time and order backlog reports."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, greatest, try_divide, when

from orderlake.functions.dates import month_start
from orderlake.operators.ordered import lower_quantile


def compute_lead_times(lines_df: DataFrame) -> DataFrame:
    """Compute order-to-ship lead times by ship mode and month, with exact percentiles from a histogram of whole days."""
    group_keys = ("ship_mode", "month_start")
    days_to_ship = col("days")
    shipment_count = col("count")
    shipments_df = lines_df.select("order_id", "ship_mode", "order_date", "ship_date")
    histogram_df = (
        shipments_df.dropna(subset=["order_id", "order_date"])
        .distinct()
        .withColumns(
            {
                "month_start": month_start("order_date"),
                "days": datediff("ship_date", "order_date"),
            }
        )
        .groupBy(*group_keys, "days")
        .count()
        .withColumn("lead_days", when(days_to_ship >= 0, days_to_ship))
    )

    def count_shipments_if(condition: Column) -> Column:
        return F.sum(when(condition, shipment_count).otherwise(0))

    shipped_count = count_shipments_if(days_to_ship >= 0)
    group_window = Window.partitionBy(*group_keys)
    cumulative_df = histogram_df.withColumns(
        {
            "running": shipped_count.over(group_window.orderBy(days_to_ship)),
            "total": shipped_count.over(group_window),
        }
    )
    return cumulative_df.groupBy(*group_keys).agg(
        shipped_count.alias("shipped"),
        count_shipments_if(days_to_ship < 0).alias("shipped_early"),
        count_shipments_if(days_to_ship.isNull()).alias("unshipped"),
        try_divide(F.sum(col("lead_days") * shipment_count), shipped_count).alias(
            "mean_days"
        ),
        lower_quantile("lead_days", "running", "total", Fraction(1, 2)).alias(
            "median_days"
        ),
        lower_quantile("lead_days", "running", "total", Fraction(9, 10)).alias(
            "p90_days"
        ),
        F.max("lead_days").alias("max_days"),
    )


def compute_backlog(lines_df: DataFrame) -> DataFrame:
    """Count the orders opened, closed and still open per country and day. An order closes with its last shipment."""
    opened_date = F.min("order_date")
    last_ship_date = F.max("ship_date")
    closed_date = when(
        last_ship_date.isNotNull(), greatest(opened_date, last_ship_date)
    )
    cumulative_window = Window.partitionBy("country").orderBy("backlog_date")
    return (
        lines_df.dropna(subset=["order_id", "order_date"])
        .groupBy("country", "order_id")
        .agg(opened_date.alias("opened"), closed_date.alias("closed"))
        .unpivot("country", ["opened", "closed"], "event", "backlog_date")
        .filter(col("backlog_date").isNotNull())
        .groupBy("country", "backlog_date")
        .agg(
            *(
                count_if(col("event") == event).alias(event)
                for event in ("opened", "closed")
            )
        )
        .withColumn(
            "backlog", F.sum(col("opened") - col("closed")).over(cumulative_window)
        )
    )
