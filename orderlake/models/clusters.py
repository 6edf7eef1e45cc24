"""Behavioural clustering of customers by order counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log1p, transform

from orderlake.operators.joins import lookup
from orderlake.operators.recency import RecencyWindows, count_distinct_by_recency
from orderlake.sources.scratch import materialize

_MAX_ATTEMPTS = 10


def recency_clusters(
    lines: DataFrame,
    num_clusters: int = 5,
    windows: RecencyWindows = RecencyWindows(),
    seed: int = 0,
) -> DataFrame:
    """Return each customer's order counts and `cluster_no`, assigned by k-means on ln(1 + count).

    Many customers have identical counts, so the model is fitted on the distinct points, weighted by customer
    count. Clustering is skipped when there are fewer than two distinct points.
    """
    valid_lines = lines.filter(col("customer_id").isNotNull())
    customers = count_distinct_by_recency(
        valid_lines, ["customer_id"], "order_id", "order_date", "orders", windows
    )
    count_cols = windows.columns("orders")
    customers = materialize(customers).withColumn("point", array(*count_cols))
    points = materialize(
        customers.groupBy("point").agg(F.count("*").alias("customers"))
    )
    num_clusters = min(num_clusters, points.count())
    if num_clusters < 2:
        return customers.select("customer_id", *count_cols, lit(0).alias("cluster_no"))
    labels = materialize(
        _k_means(points, num_clusters, seed).select("point", "customers", "cluster_no")
    )
    return lookup(customers, labels, ["point"], weight="customers").select(
        "customer_id", *count_cols, "cluster_no"
    )


def _k_means(points: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Assign points to clusters, retrying with a new seed if any cluster is empty."""
    features = points.withColumn(
        "features", array_to_vector(transform("point", lambda count: log1p(count)))
    )
    estimator = KMeans(
        k=num_clusters,
        weightCol="customers",
        predictionCol="cluster_no",
        maxIter=50,
        tol=0.005,
    )
    estimator.setInitSteps(num_clusters - 1)
    for attempt in range(_MAX_ATTEMPTS):
        model = estimator.setSeed(seed + attempt).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model.transform(features)
