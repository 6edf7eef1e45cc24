"""Dry run of merging an incoming batch into bronze, reporting row-level and partition-level changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from orderlake.functions.reshape import stack_named_rows
from orderlake.functions.text import empty_to_null, concat_matching_names
from orderlake.operators.joins import join_nulls_equal, lookup
from orderlake.operators.latest import latest_per_key
from orderlake.plans.bronze import to_bronze_rows
from orderlake.schema import DATE_FIELDS, LINE_KEY, LINE_VALUES
from orderlake.sources.scratch import materialize

_TIMESTAMP_COLUMN = "execution_datetime"


def build_change_feed(bronze: DataFrame, records: DataFrame) -> DataFrame:
    """Classify each incoming row_id as insert, stale, unchanged or update, listing the changed columns for updates.

    Bronze is filtered to the incoming keys before deduplication, so only matching rows are ranked.
    """
    batch = to_bronze_rows(records).select(
        LINE_KEY, "record_id", _TIMESTAMP_COLUMN, *LINE_VALUES
    )
    incoming = materialize(
        latest_per_key(batch, [LINE_KEY], [_TIMESTAMP_COLUMN, "record_id"])
    )
    candidates = bronze.select(LINE_KEY, _TIMESTAMP_COLUMN, *LINE_VALUES)
    candidates = lookup(candidates, incoming.select(LINE_KEY), [LINE_KEY], "left_semi")
    normalised_columns = [
        name if name in DATE_FIELDS else empty_to_null(col(name)).alias(name)
        for name in LINE_VALUES
    ]
    existing = latest_per_key(candidates, [LINE_KEY], [_TIMESTAMP_COLUMN])
    existing = existing.select(
        LINE_KEY, struct(_TIMESTAMP_COLUMN, *normalised_columns).alias("old")
    )

    old = col("old")
    changed_columns = concat_matching_names(
        {name: ~old[name].eqNullSafe(col(name)) for name in LINE_VALUES}
    )
    action = (
        when(old.isNull(), "insert")
        .when(col(_TIMESTAMP_COLUMN) < old[_TIMESTAMP_COLUMN], "stale")
        .when(col("differences") == "", "unchanged")
        .otherwise("update")
    )
    joined = join_nulls_equal(incoming, existing, [LINE_KEY], "left").withColumn(
        "differences", changed_columns
    )
    return joined.select(
        LINE_KEY,
        "record_id",
        action.alias("action"),
        when(action == "update", col("differences")).alias("changed_columns"),
        old["order_date"].alias("old_order_date"),
        col("order_date").alias("new_order_date"),
    )


def compute_partition_impact(bronze: DataFrame, records: DataFrame) -> DataFrame:
    """Return pre- and post-merge row counts per order date, with a status of new, emptied, changed or untouched."""
    existing = bronze.select(
        LINE_KEY, struct(_TIMESTAMP_COLUMN, "order_id", "order_date").alias("old")
    )
    incoming = to_bronze_rows(records).select(
        LINE_KEY, struct(_TIMESTAMP_COLUMN, "record_id", "order_date").alias("new")
    )
    combined = existing.unionByName(incoming, allowMissingColumns=True)
    latest_by_key = combined.groupBy(LINE_KEY).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )

    old, new = col("old"), col("new")
    should_upsert = new.isNotNull() & (
        old.isNull() | (new[_TIMESTAMP_COLUMN] >= old[_TIMESTAMP_COLUMN])
    )
    metrics = {
        "rows_before": {"order_date": old["order_date"], "happens": old.isNotNull()},
        "rows_removed": {
            "order_date": old["order_date"],
            "happens": old.isNotNull() & should_upsert,
        },
        "rows_added": {"order_date": new["order_date"], "happens": should_upsert},
    }
    rows_before, rows_removed, rows_added = map(col, metrics)
    status = (
        when(rows_before == 0, "new")
        .when(col("rows_after") == 0, "emptied")
        .when(rows_removed + rows_added > 0, "changed")
        .otherwise("untouched")
    )
    return (
        latest_by_key.select(stack_named_rows("effect", metrics))
        .filter("happens")
        .groupBy("order_date")
        .agg(*(count_if(col("effect") == name).alias(name) for name in metrics))
        .withColumn("rows_after", rows_before - rows_removed + rows_added)
        .withColumn("status", status)
    )
