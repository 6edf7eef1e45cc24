"""Gold layer: publish the order-level sales dataset and the customer-level order counts."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, when

from orderlake.functions.dates import run_timestamp
from orderlake.functions.text import empty_to_null, split_full_name
from orderlake.operators.joins import join_nulls_equal, lookup
from orderlake.operators.latest import latest_per_key
from orderlake.operators.recency import RecencyWindows, count_distinct_by_recency
from orderlake.operators.upsert import INCOMING_COLUMN, MergeRule, replace_keys, upsert
from orderlake.plans.result import LayerResult
from orderlake.quality.checks import gold_report, log_report
from orderlake.schema import DAY_PARTITION_COLUMNS
from orderlake.sources.scratch import materialize
from orderlake.sources.table import PartitionedTable

log = logging.getLogger(__name__)

ORDER_FIELDS = ("order_date", "ship_date", "ship_mode", "city")
SALES_COLUMNS = (
    "order_id",
    "order_date",
    *DAY_PARTITION_COLUMNS,
    "ship_date",
    "ship_mode",
    "city",
)
CUSTOMER_KEY = (
    "customer_id",
    "customer_first_name",
    "customer_last_name",
    "segment",
    "country",
)


@dataclass(frozen=True)
class SilverChange:
    """The silver versions `before` and `after` a run, and the `affected` order and customer IDs.

    Gold records the silver version it was built from. If that matches `before`, only the affected rows are recomputed.
    After an interrupted run or a settings change, the recorded state does not match and gold is fully rebuilt.
    """

    before: str | None
    after: str
    affected: DataFrame | None


@dataclass(frozen=True)
class _DatasetSpec:
    """Build specification for a gold dataset. All order lines that contribute to a row share its `key`."""

    layer: str
    key: str
    build: Callable[[DataFrame], DataFrame]
    settings: str = ""


def order_sales(lines_df: DataFrame) -> DataFrame:
    """Return one row per order_id, including null, taking all values from its most recently stored line."""
    candidates_df = lines_df.select(*SALES_COLUMNS, "execution_datetime")
    return latest_per_key(
        candidates_df, ("order_id",), ("execution_datetime", *ORDER_FIELDS)
    ).select(*SALES_COLUMNS)


def with_customer_key(lines_df: DataFrame) -> DataFrame:
    """Add first and last name columns, and convert an empty segment to null as a partitioned write would."""
    first_name, last_name, _ = split_full_name("customer_name")
    segment = empty_to_null(col("segment"))
    return lines_df.withColumns(
        {
            "customer_first_name": first_name,
            "customer_last_name": last_name,
            "segment": segment,
        }
    )


def customer_orders(
    lines_df: DataFrame, windows: RecencyWindows = RecencyWindows()
) -> DataFrame:
    """Count distinct orders in each recency window, grouped by customer_id and exact name, segment and country."""
    return count_distinct_by_recency(
        with_customer_key(lines_df),
        CUSTOMER_KEY,
        "order_id",
        "order_date",
        "orders",
        windows,
    )


def publish_sales(
    gold: PartitionedTable,
    lines_df: DataFrame,
    silver_path: str,
    run_time: datetime | None = None,
    change: SilverChange | None = None,
) -> LayerResult:
    """Publish gold sales from `lines_df`, recording `silver_path` as the source, and run quality checks on its key.

    Failures are logged and re-raised, and leave the previous dataset readable.
    """

    def build(source_df: DataFrame) -> DataFrame:
        return _with_provenance(order_sales(source_df), silver_path, run_time)

    return _publish(
        gold, _DatasetSpec("gold_sales", "order_id", build), lines_df, change
    )


def publish_customers(
    gold: PartitionedTable,
    lines_df: DataFrame,
    silver_path: str,
    windows: RecencyWindows = RecencyWindows(),
    run_time: datetime | None = None,
    change: SilverChange | None = None,
) -> LayerResult:
    """Publish gold customer order counts from `lines_df`, with the same checks and error handling as `publish_sales`."""

    def build(source_df: DataFrame) -> DataFrame:
        return _with_provenance(
            customer_orders(source_df, windows), silver_path, run_time
        )

    return _publish(
        gold,
        _DatasetSpec("gold_customers", "customer_id", build, repr(windows)),
        lines_df,
        change,
    )


def refresh_customers(
    gold: PartitionedTable,
    lines_df: DataFrame,
    new_lines_df: DataFrame,
    silver_path: str,
    windows: RecencyWindows = RecencyWindows(),
    run_time: datetime | None = None,
) -> DataFrame:
    """Incrementally update gold customers after `new_lines_df` was added to silver. `lines_df` is the full silver table.

    Only customers with new lines are recomputed, using all their lines so that an order with both old and new lines
    is counted once. Returns the changed rows, with `change_type` 'insert' or 'update'. If a correction removed a
    line from a customer, republish the full dataset instead.
    """
    affected_ids_df = materialize(new_lines_df.select("customer_id").distinct())
    recomputed_df = customer_orders(
        lookup(lines_df, affected_ids_df, ["customer_id"], "left_semi"), windows
    )
    counts = array(*windows.columns("orders"))
    gold.recover()
    existing_df = gold.read().select(*CUSTOMER_KEY, counts.alias("before"))
    change_type = when(col("before").isNull(), "insert").when(
        col("before") != counts, "update"
    )
    compared_df = join_nulls_equal(
        recomputed_df, existing_df, CUSTOMER_KEY, "left"
    ).withColumn("change_type", change_type)
    changes_df = materialize(
        compared_df.filter(col("change_type").isNotNull()).drop("before")
    )
    rule = MergeRule(CUSTOMER_KEY, (INCOMING_COLUMN,), stored_keys_unique=True)
    upsert(
        gold,
        _with_provenance(changes_df.drop("change_type"), silver_path, run_time),
        rule,
    )
    return changes_df


def _with_provenance(
    df: DataFrame, silver_path: str, run_time: datetime | None
) -> DataFrame:
    return df.withColumns(
        {"file_path": lit(silver_path), "execution_datetime": run_timestamp(run_time)}
    )


def _publish(
    gold: PartitionedTable,
    dataset: _DatasetSpec,
    lines_df: DataFrame,
    change: SilverChange | None,
) -> LayerResult:
    gold_df = dataset.build(lines_df)
    try:
        gold.recover()
        built_from = (
            gold.state().facts.get("built_from") if change and gold.exists() else None
        )
        if change and built_from == [change.after, dataset.settings]:
            log.info("%s is up to date", dataset.layer)
        elif (
            change
            and built_from == [change.before, dataset.settings]
            and change.affected is not None
        ):
            keys_df = materialize(change.affected.select(dataset.key).distinct())
            replace_keys(
                gold,
                keys_df,
                dataset.build(lookup(lines_df, keys_df, [dataset.key], "left_semi")),
            )
        else:
            gold.replace(gold_df)
    except Exception:
        log.exception("publishing %s at %s failed", dataset.layer, gold.path)
        raise
    if change:
        gold.note(gold_df.schema, built_from=[change.after, dataset.settings])
    return LayerResult(
        gold,
        gold_df.schema,
        log_report(gold_report(gold.read(gold_df.schema), dataset.layer, dataset.key)),
    )
