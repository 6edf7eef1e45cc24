"""Entry points that run the analytics reports on the `silver_lines` snapshot."""

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from orderlake.analytics import baskets, customers, identity, products, sales, shipping
from orderlake.schema import REFERENCE_DATE
from orderlake.sources.datasets import read_snapshot
from orderlake.sources.scratch import create_scratch_folder
from orderlake.sources.table import PartitionedTable

_YEAR = REFERENCE_DATE.year
MONTH_ENDS = tuple(
    date(_YEAR, month, calendar.monthrange(_YEAR, month)[1]) for month in range(1, 13)
)


def customer_recency_backfill(
    spark: SparkSession, data_dir: str, reference_dates: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Backfill customer order counts as of each reference date into a table partitioned by that date."""
    snapshots = customers.build_recency_snapshots(
        _read_silver_lines(spark, data_dir), reference_dates
    )
    table = PartitionedTable(
        spark,
        create_scratch_folder(spark, "recency").child("snapshots"),
        {"reference_date": DateType()},
    )
    table.overwrite_partitions(snapshots)
    return table.read(snapshots.schema)


def customer_rolling_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing order counts per customer and order date."""
    return customers.compute_rolling_orders(_read_silver_lines(spark, data_dir))


def recency_by_segment_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recent orders and active customers by segment and country, with subtotals."""
    return customers.compute_market_recency(_read_silver_lines(spark, data_dir))


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current master record for each customer_id."""
    return customers.build_master_records(_read_silver_lines(spark, data_dir))


def customer_name_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each customer name as the gold layer does and report any discarded text."""
    return customers.split_names(_read_silver_lines(spark, data_dir))


def customer_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer's segment and country."""
    return customers.build_attribute_history(_read_silver_lines(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(_read_silver_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for customer cohorts defined by first order month."""
    return customers.compute_cohort_retention(_read_silver_lines(spark, data_dir))


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue, with cumulative revenue shares."""
    return customers.compute_revenue_concentration(_read_silver_lines(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by matching name and postal code."""
    return identity.build_identity_clusters(_read_silver_lines(spark, data_dir))


def customer_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicate accounts, allowing for typos, reordered names and address changes."""
    return identity.find_probable_duplicates(_read_silver_lines(spark, data_dir))


def signup_duplicate_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts in `account_signups` with a probable duplicate in that table or in `silver_lines`."""
    return identity.screen_signups(
        read_snapshot(spark, data_dir, "account_signups"),
        _read_silver_lines(spark, data_dir),
    )


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per product_id with its most frequent name, category and sub-category, and a sales summary."""
    return products.build_catalogue(_read_silver_lines(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's line and product counts, revenue and top product."""
    return sales.compute_order_totals(_read_silver_lines(spark, data_dir))


def calendar_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line, order and customer counts and revenue by day, month and year, with a grand total."""
    return sales.build_calendar_rollup(_read_silver_lines(spark, data_dir))


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sub-category's monthly revenue month over month and year over year."""
    return sales.compute_monthly_growth(_read_silver_lines(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per country and category over the last twelve months."""
    return sales.get_top_products(_read_silver_lines(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in each country's daily line count."""
    return sales.detect_volume_anomalies(_read_silver_lines(spark, data_dir))


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from order to shipment by ship mode and month."""
    return shipping.compute_lead_times(_read_silver_lines(spark, data_dir))


def unshipped_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders placed but not yet shipped, per country and day."""
    return shipping.compute_backlog(_read_silver_lines(spark, data_dir))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with confidence and lift."""
    return baskets.compute_pair_affinity(_read_silver_lines(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph."""
    return baskets.compute_copurchase_pagerank(_read_silver_lines(spark, data_dir))


def frequent_basket_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of sub-categories across orders."""
    return baskets.find_frequent_itemsets(_read_silver_lines(spark, data_dir))


def _read_silver_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_snapshot(spark, data_dir, "silver_lines")
