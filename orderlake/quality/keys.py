"""Key integrity checks: duplicate keys, sequence gaps, conflicting order fields and bronze-to-silver reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    getbit,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    try_subtract,
    when,
)

from orderlake.functions.numbers import finite_or_null, parse_amount, sum_revenue
from orderlake.operators.joins import lookup
from orderlake.operators.ordered import with_previous
from orderlake.schema import LINE_KEY, LINE_VALUES
from orderlake.sources.scratch import materialize

ORDER_LEVEL_FIELDS = ("order_date", "ship_date", "ship_mode", "city", "customer_id")


def find_duplicate_keys(lines: DataFrame) -> DataFrame:
    """Return duplicate row_ids with their counts of distinct versions, orders and order dates.

    One version means harmless exact duplicates; multiple dates mean a stale copy in another partition. Null counts as
    a value. Duplicates are detected from the key column alone, so only their rows need a full comparison.
    """
    duplicate_keys = materialize(lines.groupBy(LINE_KEY).count().filter("count > 1"))
    versions = lookup(
        lines, duplicate_keys, [LINE_KEY], "left_semi", weight="count"
    ).groupBy(LINE_KEY, *LINE_VALUES)
    timestamp = col("execution_datetime")
    return (
        versions.agg(
            count("*").alias("rows"),
            F.min(timestamp).alias("first"),
            F.max(timestamp).alias("last"),
        )
        .groupBy(LINE_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("version_count"),
            count_distinct(struct("order_id")).alias("order_count"),
            count_distinct(struct("order_date")).alias("day_count"),
            F.min("first").alias("first_stored"),
            F.max("last").alias("last_stored"),
        )
    )


def find_key_gaps(lines: DataFrame) -> DataFrame:
    """Return the ranges of missing IDs between the minimum and maximum row_id."""
    range_start = col("first")
    previous_end = col("previous")
    key_ranges = with_previous(_get_contiguous_key_ranges(lines), "last", "previous")
    return key_ranges.filter(previous_end + 1 < range_start).select(
        (previous_end + 1).alias("gap_start"),
        (range_start - 1).alias("gap_end"),
        try_subtract(range_start - 1, previous_end).alias("missing_ids"),
    )


def find_order_conflicts(lines: DataFrame) -> DataFrame:
    """Return the order-level fields that conflict within an order, with the line count of the most frequent value.

    Nearly all orders have a single combination of these fields and are filtered out before the unpivot.
    """
    headers = materialize(
        lines.filter(col("order_id").isNotNull())
        .groupBy("order_id", *ORDER_LEVEL_FIELDS)
        .count()
    )
    conflicting_orders = materialize(
        headers.groupBy("order_id")
        .agg(count("*").alias("headers"))
        .filter("headers > 1")
    )
    string_columns = [
        col(name).cast("string").alias(name) for name in ORDER_LEVEL_FIELDS
    ]
    return (
        lookup(headers, conflicting_orders, ["order_id"], "left_semi", weight="headers")
        .unpivot(["order_id", "count"], string_columns, "column_name", "value")
        .groupBy("order_id", "column_name", "value")
        .agg(F.sum("count").alias("lines"))
        .groupBy("order_id", "column_name")
        .agg(
            count("*").alias("value_count"),
            F.sum("lines").alias("line_count"),
            F.max("lines").alias("majority_lines"),
        )
        .filter("value_count > 1")
    )


def reconcile_layers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the row_ids per order date that exist in only one layer, differ in date or amount, or match.

    A single aggregation selects and pairs the latest row per key from each layer, avoiding a join.
    """

    def project_layer(lines: DataFrame, layer: str, amount: Column) -> DataFrame:
        line_struct = struct(
            "execution_datetime", "order_date", finite_or_null(amount).alias("amount")
        )
        return lines.filter(col(LINE_KEY).isNotNull()).select(
            LINE_KEY, line_struct.alias(layer)
        )

    combined = project_layer(bronze, "bronze", parse_amount(col("sales"))).unionByName(
        project_layer(silver, "silver", col("sales")), allowMissingColumns=True
    )
    latest_by_key = combined.groupBy(LINE_KEY).agg(
        F.max("bronze").alias("bronze"), F.max("silver").alias("silver")
    )
    status = (
        when(col("silver").isNull(), "bronze_only")
        .when(col("bronze").isNull(), "silver_only")
        .when(
            ~col("bronze.order_date").eqNullSafe(col("silver.order_date")),
            "date_differs",
        )
        .when(~col("bronze.amount").eqNullSafe(col("silver.amount")), "amount_differs")
        .otherwise("equal")
    )
    order_date = coalesce("bronze", "silver")["order_date"]
    return latest_by_key.groupBy(
        order_date.alias("order_date"), status.alias("status")
    ).agg(
        count("*").alias("line_count"),
        sum_revenue("bronze.amount").alias("bronze_sales"),
        sum_revenue("silver.amount").alias("silver_sales"),
    )


def compute_daily_control_totals(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return daily row counts for both layers and silver sales, as a post-run check that avoids a shuffle by row_id."""
    in_bronze = col("in_bronze")
    combined = bronze.select("order_date", lit(True).alias("in_bronze")).unionByName(
        silver.select("order_date", lit(False).alias("in_bronze"), "sales"),
        allowMissingColumns=True,
    )
    return combined.groupBy("order_date").agg(
        count_if(in_bronze).alias("bronze_rows"),
        count_if(~in_bronze).alias("silver_rows"),
        sum_revenue().alias("silver_sales"),
    )


def _get_contiguous_key_ranges(lines: DataFrame) -> DataFrame:
    """Return contiguous row_id ranges from `first` to `last`, each within one block of 64 IDs.

    Each block is encoded as a 64-bit bitmap, which compresses dense IDs by up to 64x before the shuffle.
    """
    key, bitmap = col(LINE_KEY), col("bits")
    bit_mask = expr(f"shiftleft(1L, CAST({LINE_KEY} & 63 AS INT))")
    blocks = (
        lines.filter(key.isNotNull())
        .groupBy(key.bitwiseAND(-64).alias("block"))
        .agg(bit_or(bit_mask).alias("bits"))
    )

    def get_boundary_keys(neighbour_mask: Column) -> Column:
        boundary_bits = bitmap.bitwiseAND(bitwise_not(neighbour_mask))
        offsets = F.filter(
            sequence(lit(0), lit(63)), lambda offset: getbit(boundary_bits, offset) == 1
        )
        return transform(offsets, lambda offset: col("block") + offset)

    range_starts = get_boundary_keys(shiftleft(bitmap, 1))
    range_ends = get_boundary_keys(shiftrightunsigned(bitmap, 1))
    return blocks.select(inline(arrays_zip(range_starts, range_ends))).toDF(
        "first", "last"
    )
