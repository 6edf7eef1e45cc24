"""Validate the published gold datasets against business rules and reconcile them with silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    sort_array,
    when,
)

from orderlake.functions.aggregates import total
from orderlake.functions.dates import day_parts
from orderlake.operators.recency import RecencyWindows
from orderlake.plans.gold import (
    CUSTOMER_KEY,
    ORDER_FIELDS,
    customer_orders,
    with_customer_key,
)
from orderlake.quality.checks import Check, run_checks, ships_before_order
from orderlake.schema import DAY_PARTITION_COLUMNS


def build_consistency_report(
    lines: DataFrame,
    sales: DataFrame,
    customers: DataFrame,
    windows: RecencyWindows = RecencyWindows(),
) -> DataFrame:
    """Reconcile gold `sales` and `customers` with the silver `lines`, counting the orders and accounts that fail.

    Each sales row is compared with the lines of its order, and each count in each customer row with a recomputed
    count, so errors cannot cancel out. Even up-to-date gold can double-count an order whose lines spell the
    customer in two ways.
    """
    return _check_gold_sales(lines, sales).unionByName(
        _check_gold_customers(lines, customers, windows)
    )


def count_future_orders(
    lines: DataFrame, windows: RecencyWindows = RecencyWindows()
) -> DataFrame:
    """Return the gold customer rows whose trailing counts would drop if the windows ended at the reference date.

    Each `future_` column counts the orders that are in that window only because of a future date, such as a typo.
    """
    order_date = col("order_date")
    orders = (
        with_customer_key(lines)
        .filter(col("order_id").isNotNull())
        .groupBy(*CUSTOMER_KEY, "order_id")
    )
    order_dates = orders.agg(
        F.max(order_date).alias("latest"),
        F.max(when(order_date <= windows.reference_date, order_date)).alias("in_time"),
    )
    in_window = windows.membership(col("in_time"), "future")
    future_columns = [f"future_{name}" for name in windows.days]
    return (
        order_dates.filter(col("latest") > windows.reference_date)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            *(
                count_if(~in_window[name].eqNullSafe(True)).alias(name)
                for name in future_columns
            )
        )
        .filter(array_max(array(*future_columns)) > 0)
    )


def _check_gold_sales(lines: DataFrame, sales: DataFrame) -> DataFrame:
    in_wrong_partition = array(*DAY_PARTITION_COLUMNS) != array(*day_parts().values())
    gold = sales.select(
        "order_id",
        *ORDER_FIELDS,
        lit(1).alias("gold_rows"),
        in_wrong_partition.alias("misplaced"),
    )
    silver = lines.select("order_id", *ORDER_FIELDS, lit(True).alias("in_silver"))
    agg_exprs = total("gold_rows").alias("gold_rows"), *(
        bool_or(name).alias(name) for name in ("misplaced", "in_silver")
    )
    versions = (
        gold.unionByName(silver, allowMissingColumns=True)
        .groupBy("order_id", *ORDER_FIELDS)
        .agg(*agg_exprs)
    )
    orders = versions.groupBy("order_id").agg(
        bool_or(isnull("in_silver")).alias("unlike_any_line"),
        bool_or((col("gold_rows") > 0) & ships_before_order()).alias("ships_early"),
        *agg_exprs,
    )
    checks = [
        Check("missing_key", "order_id", count_if(col("gold_rows") == 0)),
        Check("unknown_key", "order_id", count_if(isnull("in_silver"))),
        Check("duplicate_key", "order_id", count_if(col("gold_rows") > 1)),
        Check(
            "stale_values",
            "order_id",
            count_if(col("in_silver") & col("unlike_any_line")),
        ),
        Check("wrong_partition", "order_date", count_if("misplaced")),
        Check("ship_before_order", "ship_date", count_if("ships_early")),
    ]
    return run_checks(orders, "gold_sales", checks)


def _check_gold_customers(
    lines: DataFrame, customers: DataFrame, windows: RecencyWindows
) -> DataFrame:
    window_columns = [
        f"orders_{name}" for name in sorted(windows.days, key=windows.days.get)
    ]
    count_columns = [*window_columns, "orders_all_time"]
    all_time = col("orders_all_time")
    is_unordered = (array(*count_columns) != sort_array(array(*count_columns))).alias(
        "unordered"
    )
    gold = customers.select(*CUSTOMER_KEY, *count_columns, is_unordered)
    negated_expected = customer_orders(lines, windows).withColumns(
        {"due": all_time, **{name: -col(name) for name in count_columns}}
    )
    by_customer_key = gold.unionByName(
        negated_expected, allowMissingColumns=True
    ).groupBy(*CUSTOMER_KEY)
    sum_exprs = (F.sum(name).alias(name) for name in (*count_columns, "due"))
    count_diffs = by_customer_key.agg(
        *sum_exprs, bool_or("unordered").alias("unordered")
    )

    distinct_orders = lines.select("customer_id", "order_id").distinct()
    by_account = count_diffs.unionByName(
        distinct_orders, allowMissingColumns=True
    ).groupBy("customer_id")
    accounts = by_account.agg(
        bool_or("unordered").alias("unordered"),
        bool_or(all_time < 0).alias("lost"),
        (bool_or(all_time > 0) | (total("due") > count("order_id"))).alias("doubled"),
        *(bool_or(col(name) != 0).alias(name) for name in window_columns),
    )
    checks = [
        Check("windows_not_nested", "customer_id", count_if("unordered")),
        Check("orders_lost", "orders_all_time", count_if("lost")),
        Check("orders_counted_twice", "orders_all_time", count_if("doubled")),
        *(Check("stale_count", name, count_if(name)) for name in window_columns),
    ]
    return run_checks(accounts, "gold_customers", checks)
