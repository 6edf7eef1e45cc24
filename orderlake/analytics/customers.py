"""Customer reports: order counts over time, master data, RFM scores, cohort retention and revenue concentration."""

from collections.abc import Mapping, Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from orderlake.functions.dates import month_index, month_start
from orderlake.functions.numbers import sum_revenue
from orderlake.functions.text import is_non_blank, split_full_name
from orderlake.operators.ordered import exact_quantiles, running_totals
from orderlake.operators.recency import WINDOW_DAYS, RecencyWindows
from orderlake.operators.rollup import ids_by_level
from orderlake.schema import REFERENCE_DATE
from orderlake.sources.scratch import materialize

_MARKET_LEVELS = {
    "segment_country": ("segment", "country"),
    "segment": ("segment",),
    "country": ("country",),
    "total": (),
}


def get_customer_orders(lines: DataFrame) -> DataFrame:
    """Return the earliest order_date per customer_id and order_id, ignoring lines where any of the three is null."""
    valid_lines = lines.dropna(subset=["customer_id", "order_id", "order_date"])
    return valid_lines.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("order_date")
    )


def count_daily_orders(lines: DataFrame) -> DataFrame:
    """Count orders per customer and order date as `orders_that_day`."""
    return (
        get_customer_orders(lines)
        .groupBy("customer_id", "order_date")
        .agg(count("*").alias("orders_that_day"))
    )


def build_recency_snapshots(
    lines: DataFrame,
    reference_dates: Sequence[date],
    window_days: Mapping[str, int] = WINDOW_DAYS,
) -> DataFrame:
    """Compute each customer's order counts as of each reference date in a single pass over the lines."""
    age = datediff("reference_date", "order_date")
    orders = col("orders_that_day")
    counts = [
        F.sum(when(age <= days, orders).otherwise(0)).alias(f"orders_{n}")
        for n, days in window_days.items()
    ]
    return (
        count_daily_orders(lines)
        .repartition("customer_id")
        .withColumn(
            "reference_date",
            explode(lit(sorted(set(reference_dates))).cast("array<date>")),
        )
        .filter(age >= 0)
        .groupBy("reference_date", "customer_id")
        .agg(*counts, F.sum(orders).alias("orders_all_time"))
    )


def compute_rolling_orders(
    lines: DataFrame, window_days: Mapping[str, int] = WINDOW_DAYS
) -> DataFrame:
    """Compute trailing order counts and days since the previous order date, per customer and order date."""
    customer_window = Window.partitionBy("customer_id").orderBy("day_no")
    frames = {
        f"orders_{name}": customer_window.rangeBetween(-days, 0)
        for name, days in window_days.items()
    }
    frames["orders_all_time"] = customer_window
    return (
        count_daily_orders(lines)
        .withColumn("day_no", unix_date("order_date"))
        .withColumns(
            {
                name: F.sum("orders_that_day").over(frame)
                for name, frame in frames.items()
            }
        )
        .withColumn(
            "days_since_previous", col("day_no") - lag("day_no").over(customer_window)
        )
        .drop("day_no")
    )


def compute_market_recency(
    lines: DataFrame, windows: RecencyWindows = RecencyWindows()
) -> DataFrame:
    """Count distinct orders and customers in each window by segment and country, with subtotals and a grand total."""
    id_prefixes = {"order_id": "orders", "customer_id": "customers"}
    dated_lines = lines.withColumn("last_day", windows.countable(col("order_date")))
    counts = [
        count(when((col("id_column") == id_column) & in_window, col("id"))).alias(name)
        for id_column, prefix in id_prefixes.items()
        for name, in_window in windows.membership(col("last_day"), prefix).items()
    ]
    distinct_ids = ids_by_level(
        dated_lines, _MARKET_LEVELS, list(id_prefixes), {"last_day": F.max}
    )
    return distinct_ids.groupBy("grouping_level", "segment", "country").agg(*counts)


def build_master_records(lines: DataFrame) -> DataFrame:
    """Build one record per customer_id with the latest non-blank value of each attribute and an order summary."""
    attributes = ("customer_name", "segment", "country")
    valid_lines = lines.filter(col("customer_id").isNotNull())
    variants = valid_lines.groupBy("customer_id", *attributes).agg(
        F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day")
    )
    current_records = variants.groupBy("customer_id").agg(
        *(
            F.max(when(is_non_blank(name), struct("last_day", name)))[name].alias(name)
            for name in attributes
        ),
        count_distinct(when(is_non_blank("customer_name"), col("customer_name"))).alias(
            "name_variants"
        ),
        F.min("first_day").alias("first_order_date"),
        F.max("last_day").alias("last_order_date"),
    )
    order_counts = valid_lines.groupBy("customer_id").agg(
        count_distinct("order_id").alias("order_count")
    )
    return current_records.join(order_counts, "customer_id")


def split_names(lines: DataFrame) -> DataFrame:
    """Split each distinct customer name as the gold layer does, reporting the discarded text and customer count."""
    first, last, rest = split_full_name("customer_name")
    name_parts = (
        first.alias("customer_first_name"),
        last.alias("customer_last_name"),
        rest.alias("lost_text"),
    )
    name_counts = lines.groupBy("customer_name").agg(
        count_distinct("customer_id").alias("customer_count")
    )
    return name_counts.select("customer_name", *name_parts, "customer_count")


def build_attribute_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's segment and country, using each day's most frequent pair."""
    valid_lines = lines.dropna(subset=["customer_id", "order_date"]).filter(
        "segment != '' AND country != ''"
    )
    state_counts = valid_lines.groupBy(
        "customer_id", "order_date", "segment", "country"
    ).count()
    most_frequent_state = F.max(
        struct("count", struct("segment", "country").alias("state"))
    )["state"]
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    has_changed = ~col("state").eqNullSafe(lag("state").over(customer_window))
    periods = (
        state_counts.groupBy("customer_id", "order_date")
        .agg(most_frequent_state.alias("state"))
        .withColumn("changed_on", when(has_changed, col("order_date")))
        .withColumn("valid_from", F.max("changed_on").over(customer_window))
        .groupBy("customer_id", "valid_from", "state")
        .agg(count("*").alias("order_days"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("valid_from")
    )
    return periods.select(
        "customer_id", "valid_from", valid_to.alias("valid_to"), "state.*", "order_days"
    )


def compute_rfm_scores(
    lines: DataFrame, reference_date: date = REFERENCE_DATE, num_buckets: int = 5
) -> DataFrame:
    """Score each customer's recency, frequency and monetary value by the share of customers who rank strictly lower.

    A score is one plus the number of exact quantile cutoffs the value exceeds. Using only these few cutoffs avoids
    both a global ranking of customers and a skewed join on values that many customers share.
    """
    valid_lines = lines.dropna(subset=["customer_id", "order_id"]).filter(
        col("order_date") <= reference_date
    )
    customers = materialize(
        valid_lines.groupBy("customer_id").agg(
            datediff(lit(reference_date), F.max("order_date")).alias("recency_days"),
            count_distinct("order_id").alias("order_count"),
            sum_revenue().alias("revenue"),
        )
    )
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "monetary_score": col("revenue"),
    }
    values = customers.unpivot(
        [],
        [metric.cast("double").alias(n) for n, metric in metrics.items()],
        "score",
        "merit",
    )
    probabilities = {
        f"cut_{bucket}": Fraction(bucket, num_buckets)
        for bucket in range(1, num_buckets)
    }
    quantiles = exact_quantiles(values, ["score"], "merit", probabilities).collect()
    cutoffs = {row.score: [row[name] for name in probabilities] for row in quantiles}
    above_cutoff = {
        name: [(metric > c).cast("int") for c in cutoffs.get(name, ())]
        for name, metric in metrics.items()
    }
    return customers.withColumns(
        {name: sum(above_cutoff[name], lit(1)) for name in metrics}
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    active_months = (
        get_customer_orders(lines)
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
    )
    months_since = month_index("month") - month_index("cohort_month")
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def compute_revenue_concentration(lines: DataFrame) -> DataFrame:
    """Rank customers with positive revenue and compute their individual and cumulative shares of the total."""
    customers = (
        lines.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(sum_revenue().alias("revenue"))
    )
    paying_customers = customers.filter("revenue > 0").withColumn("customers", lit(1))
    return running_totals(
        paying_customers, [desc("revenue"), "customer_id"], ["customers", "revenue"]
    ).select(
        "customer_id",
        "revenue",
        col("running_customers").alias("revenue_rank"),
        (col("revenue") / col("total_revenue")).alias("revenue_share"),
        least(col("running_revenue") / col("total_revenue"), lit(1.0)).alias(
            "cumulative_share"
        ),
    )
