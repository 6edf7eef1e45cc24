"""Queries that train and apply the models on the `silver_lines` snapshot."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.models.category_recommendations import recommend_by_sub_category
from orderlake.models.clusters import recency_clusters
from orderlake.models.forecast import forecast_daily_orders
from orderlake.models.recommendations import recommend_products
from orderlake.models.repeat_purchase import repeat_purchase
from orderlake.models.ship_delay import ship_delay
from orderlake.models.sub_category import predict_sub_categories
from orderlake.sources.datasets import read_snapshot


def customer_recency_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five behavioural clusters by their order counts."""
    return recency_clusters(read_snapshot(spark, data_dir, "silver_lines"))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's repeat purchase probability for the six months up to the reference date."""
    return repeat_purchase(read_snapshot(spark, data_dir, "silver_lines"))


def ship_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the days from order to shipment for recent orders."""
    return ship_delay(read_snapshot(spark, data_dir, "silver_lines"))


def sub_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a sub-category for each new or unclassified product name."""
    return predict_sub_categories(read_snapshot(spark, data_dir, "silver_lines"))


def daily_orders_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily orders per country for the 30 days up to the reference date."""
    return forecast_daily_orders(read_snapshot(spark, data_dir, "silver_lines"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products for each customer."""
    return recommend_products(read_snapshot(spark, data_dir, "silver_lines"))


def category_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products for each customer, favouring their most purchased sub-categories."""
    return recommend_by_sub_category(read_snapshot(spark, data_dir, "silver_lines"))
