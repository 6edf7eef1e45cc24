"""Sales reports by order, calendar, category, product and country."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
    year,
)

from orderlake.functions.aggregates import max_by_weight
from orderlake.functions.dates import day_parts, month_index, month_start
from orderlake.functions.numbers import (
    finite_or_null,
    is_finite,
    sum_revenue,
    round_to_cents,
)
from orderlake.operators.rollup import ids_by_level
from orderlake.schema import DAY_PARTITION_COLUMNS, REFERENCE_DATE

_CALENDAR_LEVELS = {
    "day": DAY_PARTITION_COLUMNS,
    "month": DAY_PARTITION_COLUMNS[:2],
    "year": DAY_PARTITION_COLUMNS[:1],
    "total": (),
}


def compute_order_totals(lines_df: DataFrame) -> DataFrame:
    """Return each order's totals and the product on its highest-value line."""
    order_products_df = (
        lines_df.filter(col("order_id").isNotNull())
        .withColumn("amount", finite_or_null("sales"))
        .groupBy("order_id", "product_id")
        .agg(
            F.min("order_date").alias("ordered"),
            F.max("ship_date").alias("shipped"),
            count("*").alias("lines"),
            count("amount").alias("priced"),
            F.sum("amount").alias("amount"),
            F.max("amount").alias("dearest"),
        )
    )
    return order_products_df.groupBy("order_id").agg(
        F.min("ordered").alias("order_date"),
        F.max("shipped").alias("ship_date"),
        F.sum("lines").alias("line_count"),
        count("product_id").alias("product_count"),
        round_to_cents(F.sum("amount")).alias("revenue"),
        F.sum(col("lines") - col("priced")).alias("unpriced_lines"),
        max_by_weight("product_id", "dearest").alias("top_product_id"),
    )


def build_calendar_rollup(lines_df: DataFrame) -> DataFrame:
    """Roll up line count, distinct orders, distinct customers and revenue by day, month, year and grand total."""
    measures_df = lines_df.withColumns(
        {**day_parts(), "lines": lit(1), "amount": finite_or_null("sales")}
    )
    level_ids_df = ids_by_level(
        measures_df,
        _CALENDAR_LEVELS,
        ["order_id", "customer_id"],
        {"lines": F.sum, "amount": F.sum},
    )
    is_order_row = col("id_column") == "order_id"
    return level_ids_df.groupBy("grouping_level", *DAY_PARTITION_COLUMNS).agg(
        F.sum(when(is_order_row, col("lines"))).alias("line_count"),
        count(when(is_order_row, col("id"))).alias("order_count"),
        count(when(~is_order_row, col("id"))).alias("customer_count"),
        round_to_cents(F.sum(when(is_order_row, col("amount")))).alias("revenue"),
    )


def compute_monthly_growth(lines_df: DataFrame) -> DataFrame:
    """Return monthly revenue per sub-category with prior-month, year-over-year and year-to-date metrics."""
    group_keys = ("category", "sub_category")
    valid_df = lines_df.filter(col("order_date").isNotNull() & is_finite("sales"))
    monthly_df = valid_df.groupBy(
        *group_keys, month_start("order_date").alias("month_start")
    ).agg(sum_revenue().alias("revenue"))
    month_window = Window.partitionBy(*group_keys).orderBy(month_index("month_start"))
    ytd_window = Window.partitionBy(*group_keys, year("month_start")).orderBy(
        "month_start"
    )
    previous_year_revenue = F.max("revenue").over(month_window.rangeBetween(-12, -12))
    return monthly_df.select(
        "*",
        F.max("revenue")
        .over(month_window.rangeBetween(-1, -1))
        .alias("previous_month_revenue"),
        previous_year_revenue.alias("previous_year_revenue"),
        when(
            previous_year_revenue > 0, try_divide("revenue", previous_year_revenue)
        ).alias("year_ratio"),
        round_to_cents(F.sum("revenue").over(ytd_window)).alias("year_to_date"),
    )


def get_top_products(
    lines_df: DataFrame,
    top_n: int = 10,
    reference_date: date = REFERENCE_DATE,
    lookback_days: int = 365,
) -> DataFrame:
    """Return the top products by revenue per country and category in the lookback period ending on `reference_date`."""
    in_lookback = col("order_date").between(
        reference_date - timedelta(days=lookback_days), reference_date
    )
    rank_window = Window.partitionBy("country", "category").orderBy(
        desc("revenue"), "product_id"
    )
    return (
        lines_df.filter(
            in_lookback & col("product_id").isNotNull() & is_finite("sales")
        )
        .groupBy("country", "category", "product_id")
        .agg(
            sum_revenue().alias("revenue"),
            count_distinct("order_id").alias("order_count"),
        )
        .withColumn("product_rank", row_number().over(rank_window))
        .filter(col("product_rank") <= top_n)
        .select(
            "country",
            "category",
            "product_rank",
            "product_id",
            "revenue",
            "order_count",
        )
    )


def detect_volume_anomalies(
    lines_df: DataFrame,
    reference_date: date = REFERENCE_DATE,
    baseline_weeks: int = 4,
    min_baseline: float = 3,
    factor: float = 2,
) -> DataFrame:
    """Return the days on which a country's line count is above `baseline * factor` or below `baseline / factor`.

    The baseline is the mean count for the same weekday over the previous `baseline_weeks` weeks.
    Each daily count is exploded onto the later dates whose baseline includes it, so days with no lines are covered too.
    """
    valid_df = lines_df.filter(
        col("country").isNotNull() & (col("order_date") <= reference_date)
    )
    daily_count = col("count")
    week_offset = col("weeks_on")
    line_count = col("line_count")
    baseline = col("baseline")
    anomaly = when(line_count > baseline * factor, "spike").when(
        line_count < baseline / factor, "drop"
    )
    return (
        valid_df.groupBy("country", "order_date")
        .count()
        .withColumn("weeks_on", explode(sequence(lit(0), lit(baseline_weeks))))
        .groupBy("country", date_add("order_date", week_offset * 7).alias("order_date"))
        .agg(
            F.sum(when(week_offset == 0, daily_count).otherwise(0)).alias("line_count"),
            (F.sum(when(week_offset > 0, daily_count)) / baseline_weeks).alias(
                "baseline"
            ),
        )
        .withColumn("anomaly", anomaly)
        .filter(
            (col("order_date") <= reference_date)
            & (baseline >= min_baseline)
            & col("anomaly").isNotNull()
        )
    )
