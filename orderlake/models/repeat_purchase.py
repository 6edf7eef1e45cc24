"""Repeat purchase probability model."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log,
    log1p,
    when,
)

from orderlake.models import HISTORY_END
from orderlake.schema import REFERENCE_DATE
from orderlake.sources.scratch import materialize

# Pseudo-observations that act as a prior: a regular customer who ordered again and a one-time customer who did not.
_PRIOR_CUSTOMERS = """
    VALUES (0.03D, 3, 6, 10, true), (0.003D, 0, 0, 300, false)
    AS prior (daily_rate, orders_90_days, orders_180_days, idle_days, ordered_again)"""


def repeat_purchase(
    lines: DataFrame, cutoff: date = HISTORY_END, last_day: date = REFERENCE_DATE
) -> DataFrame:
    """Predict the probability that each customer seen before `cutoff` orders from `cutoff` through `last_day`.

    A logistic regression is trained on the preceding period of equal length, with features as of its start and
    labels from orders before `cutoff`. Regularisation and two pseudo-observations keep the fit well defined and
    stable even with very few real customers.
    """
    period = last_day - cutoff + timedelta(days=1)
    columns = ["customer_id", "order_id", "order_date"]
    orders = lines.select(*columns).dropna().filter(col("order_date") <= last_day)
    training = _customer_features_as_of(
        orders.filter(col("order_date") < cutoff), cutoff - period
    )
    prior = lines.sparkSession.sql(_PRIOR_CUSTOMERS)
    probability = _fit_probability_expression(
        materialize(training.select(*prior.columns).union(prior))
    ).alias("probability")
    return _customer_features_as_of(orders, cutoff).select(
        "customer_id", "past_orders", "ordered_again", probability
    )


def _customer_features_as_of(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute customer features from orders before `as_of`, labelled by whether they ordered on or after it."""
    age = datediff(lit(as_of), "order_date")
    past_age = when(age > 0, age)
    per_order = orders.groupBy("customer_id", "order_id").agg(
        F.min(past_age).alias("age"), bool_or(age <= 0).alias("later")
    )
    customers = per_order.groupBy("customer_id").agg(
        count("age").alias("past_orders"),
        count_if(col("age") <= 90).alias("orders_90_days"),
        count_if(col("age") <= 180).alias("orders_180_days"),
        F.min("age").alias("idle_days"),
        F.max("age").alias("known_days"),
        bool_or("later").alias("ordered_again"),
    )
    # Add 30 days to each customer's tenure so that a first order yesterday does not imply one order per day.
    daily_rate = col("past_orders") / (col("known_days") + 30)
    return customers.filter("past_orders > 0").withColumn("daily_rate", daily_rate)


def _fit_probability_expression(training: DataFrame) -> Column:
    """Fit the regression and return it as a column expression, so scoring sends no model object to executors."""
    overdue_orders = col("idle_days") * col("daily_rate")
    features = [
        log("daily_rate"),
        *map(log1p, ("orders_90_days", "orders_180_days", "idle_days", overdue_orders)),
    ]
    examples = training.select(
        array_to_vector(array(*features)).alias("features"),
        col("ordered_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(examples)
    log_odds = model.intercept + sum(
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-log_odds))
