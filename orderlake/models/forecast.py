"""Daily order forecasts per country."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    get,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from orderlake.schema import REFERENCE_DATE
from orderlake.sources.scratch import materialize

WEEKDAY_WEEKS = 52
LEVEL_WEEKS = 8


def forecast_daily_orders(
    lines: DataFrame,
    last_day: date = REFERENCE_DATE,
    horizon_days: int = 30,
    min_orders: int = 50,
) -> DataFrame:
    """Return forecast and actual orders per country for the `horizon_days` ending on `last_day`.

    Only countries with at least `min_orders` earlier orders are included. The forecast is the country's recent
    level times a weekday seasonality factor. The factor is shared by all countries because small ones have too few
    orders to estimate their own. Outlier days, such as promotions and outages, are excluded from both estimates.
    """
    first_day = last_day - timedelta(days=horizon_days - 1)
    day, orders = col("day"), col("orders")
    valid_lines = lines.dropna(subset=["country", "order_id"]).filter(
        col("order_date") <= last_day
    )
    per_day = valid_lines.groupBy("country", col("order_date").alias("day"))
    daily_orders = materialize(per_day.agg(count_distinct("order_id").alias("orders")))

    calendar = _history_calendar(daily_orders, first_day).collect()
    factors = {row.day.weekday(): row.weekday_mean for row in calendar}
    level_days = [
        row.day
        for row in calendar
        if row.ordinary and row.day >= first_day - timedelta(weeks=LEVEL_WEEKS)
    ]
    expected = sum(factors[level_day.weekday()] for level_day in level_days)

    countries = daily_orders.filter(day < first_day).groupBy("country")
    countries = countries.agg(
        F.sum(orders).alias("total"),
        F.sum(when(day.isin(level_days), orders)).alias("recent"),
    )
    factor = get(lit([factors[weekday] for weekday in range(7)]), F.weekday(day))
    return (
        countries.filter(col("total") >= min_orders)
        .withColumn("day", explode(sequence(lit(first_day), lit(last_day))))
        .join(daily_orders, ["country", "day"], "left")
        .select(
            "country",
            day.alias("forecast_date"),
            coalesce(orders, lit(0)).alias("actual_orders"),
            coalesce(try_divide("recent", lit(expected)) * factor, lit(0.0)).alias(
                "forecast_orders"
            ),
        )
    )


def _history_calendar(daily_orders: DataFrame, first_day: date) -> DataFrame:
    """Return one row for each of the `WEEKDAY_WEEKS` * 7 days before `first_day`.

    `ordinary` is false for outliers: days whose orders differ from the rolling median for that weekday both by more
    than a factor of two and by more than random noise. `weekday_mean` excludes outliers.
    """
    start = first_day - timedelta(weeks=WEEKDAY_WEEKS)
    end = first_day - timedelta(days=1)
    date_spine = explode(sequence(lit(start), lit(end))).alias("day")
    zeros = daily_orders.sparkSession.range(1).select(
        date_spine, lit(0).alias("orders")
    )
    per_day = (
        daily_orders.filter(col("day").between(start, end))
        .select("day", "orders")
        .union(zeros)
        .groupBy("day")
    )
    by_weekday = Window.partitionBy(F.weekday("day"))
    orders, median = col("orders"), col("usual")
    window_orders = sort_array(
        collect_list(orders).over(by_weekday.orderBy("day").rowsBetween(-3, 3))
    )
    return (
        per_day.agg(F.sum(orders).alias("orders"))
        .withColumn("nearby", window_orders)
        .withColumn("usual", get("nearby", shiftright(size("nearby"), 1)))
        .withColumn(
            "ordinary",
            orders.between(median / 2, median * 2)
            | (F.abs(orders - median) <= 4 * sqrt(median + 1)),
        )
        .withColumn(
            "weekday_mean",
            coalesce(avg(when(col("ordinary"), orders)).over(by_weekday), lit(0.0)),
        )
        .select("day", "ordinary", "weekday_mean")
    )
