"""Shipping delay model that predicts the days from order to shipment."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    datediff,
    lit,
    nvl,
    percentile,
    weekday,
    when,
)

from orderlake.functions.text import words
from orderlake.models import HISTORY_END
from orderlake.operators.joins import lookup
from orderlake.sources.scratch import materialize

MAX_PLAUSIBLE_DAYS = 60

# Shrinkage strength: the parent group's prediction is weighted as this many shipments.
PRIOR_SHIPMENTS = 2

# Grouping levels, from most to least specific.
_GROUPINGS = (("mode", "place", "weekend"), ("mode", "place"), ("mode",))


def ship_delay(lines: DataFrame, cutoff: date = HISTORY_END) -> DataFrame:
    """Predict days to ship for every shipment ordered on or after `cutoff`, even if the actual delay is unknown.

    The prediction is the median delay of earlier shipments with the same mode, country and weekend flag, since the
    median minimises absolute error. It is shrunk towards the parent group's prediction, more strongly for small
    groups, and rounded to whole days. Each median keeps at most one counter per plausible number of days.
    """
    key = ("order_id", "ship_mode", "country", "order_date", "ship_date")
    delay_days = datediff("ship_date", "order_date")
    features = {
        "actual_days": when(delay_days.between(0, MAX_PLAUSIBLE_DAYS), delay_days),
        "mode": concat_ws(" ", words("ship_mode")),
        "place": concat_ws(" ", words("country")),
        "weekend": weekday("order_date") >= 5,
    }
    shipments = (
        lines.dropna(subset=["order_id", "order_date"])
        .select(*key)
        .distinct()
        .withColumns(features)
    )
    training = shipments.filter(
        col("actual_days").isNotNull() & (col("ship_date") < cutoff)
    )
    histogram = materialize(training.groupBy(*_GROUPINGS[0], "actual_days").count())
    median = percentile("actual_days", 0.5, col("count"))

    holdout = shipments.filter(col("order_date") >= cutoff)
    global_median = lit(histogram.agg(median).first()[0]).cast("double")
    groups = holdout.select(*_GROUPINGS[0], global_median.alias("days")).distinct()
    for grouping in reversed(_GROUPINGS):
        stats = histogram.groupBy(*grouping).agg(
            median.alias("median"), F.sum("count").alias("seen")
        )
        shrunk = (col("seen") * col("median") + PRIOR_SHIPMENTS * col("days")) / (
            col("seen") + PRIOR_SHIPMENTS
        )
        groups = groups.join(stats, list(grouping), "left").select(
            *_GROUPINGS[0], nvl(shrunk, "days").alias("days")
        )
    predictions = materialize(
        groups.select(*_GROUPINGS[0], F.round("days").alias("predicted_days"))
    )
    return lookup(holdout, predictions, _GROUPINGS[0]).select(
        *key, "actual_days", "predicted_days"
    )
