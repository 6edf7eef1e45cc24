"""Load history reports: quality trends, late arrivals, file lineage, version history and monthly restatements.

All functions take raw records with `record_id`, `file_path` and `loaded_at`. Each distinct `loaded_at` identifies a
load. Records are deduplicated per load before windowing by row_id, so duplicates do not inflate window partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from orderlake.functions.dates import month_start, parse_date
from orderlake.functions.numbers import finite_or_null, parse_amount, round_to_cents
from orderlake.functions.text import hash_columns, empty_to_null
from orderlake.operators.latest import latest_per_key
from orderlake.operators.ordered import running_totals, with_previous
from orderlake.quality.checks import count_excess_rows, is_missing
from orderlake.schema import (
    ARRIVAL_ORDER,
    CRITICAL_FIELDS,
    DATE_FIELDS,
    LINE_KEY,
    LINE_VALUES,
)
from orderlake.sources.scratch import materialize


def compute_quality_trend(records: DataFrame) -> DataFrame:
    """Return the failure rate of each ingestion check per load, along with its rate in the previous load."""
    checks = {
        "duplicate_row_id": count_excess_rows(LINE_KEY),
        **{f"missing_{name}": count_if(is_missing(name)) for name in CRITICAL_FIELDS},
        **{
            f"unreadable_{name}": count_if(parse_date(col(name)).isNull())
            for name in DATE_FIELDS
        },
    }
    load_metrics = records.groupBy("loaded_at").agg(
        count("*").alias("total_rows"),
        *(failures.alias(name) for name, failures in checks.items()),
    )
    failure_rate = col("failed_rows") / col("total_rows")
    previous_rate = lag(failure_rate).over(
        Window.partitionBy("check_name").orderBy("loaded_at")
    )
    return (
        load_metrics.unpivot(
            ["loaded_at", "total_rows"], list(checks), "check_name", "failed_rows"
        )
        .select("loaded_at", "check_name", "failed_rows", "total_rows")
        .withColumns({"failure_rate": failure_rate, "previous_rate": previous_rate})
    )


def count_late_arrivals(records: DataFrame) -> DataFrame:
    """Count new and late-arriving lines per load. A new line is late if ordered before the previous load's date."""
    first_record = F.min(struct(*ARRIVAL_ORDER, "order_date")).alias("first")
    first_arrivals = (
        records.filter(col(LINE_KEY).isNotNull())
        .groupBy(LINE_KEY)
        .agg(first_record)
        .select("first.*")
    )
    daily_counts = first_arrivals.groupBy(
        "loaded_at", parse_date(col("order_date")).alias("day")
    ).count()
    loads = with_previous(
        records.select("loaded_at").distinct(), "loaded_at", "previous_load"
    )
    is_late = col("day") < col("previous_load").cast("date")
    return (
        loads.join(daily_counts, "loaded_at", "left")
        .groupBy("loaded_at")
        .agg(
            F.sum(coalesce("count", lit(0))).alias("new_lines"),
            F.sum(when(is_late, col("count")).otherwise(0)).alias("late_lines"),
            count_if(is_late).alias("reopened_days"),
            F.max(when(is_late, datediff(col("loaded_at").cast("date"), "day"))).alias(
                "max_days_late"
            ),
        )
    )


def build_file_lineage(records: DataFrame) -> DataFrame:
    """Count each source file's records retained in bronze, superseded within the file or superseded by other files."""
    per_key_and_file = records.groupBy(LINE_KEY, "file_path").agg(
        F.max(struct(*ARRIVAL_ORDER)).alias("arrival"), count("*").alias("records")
    )
    retained_by_file = latest_per_key(
        per_key_and_file, [LINE_KEY], ["arrival"]
    ).groupBy("file_path")
    retained_counts = retained_by_file.agg(
        count("*").alias("surviving_rows"), F.sum("records").alias("of_won_keys")
    )
    file_stats = records.groupBy("file_path").agg(
        F.max("loaded_at").alias("last_loaded_at"), count("*").alias("record_count")
    )
    return (
        file_stats.join(retained_counts, "file_path", "left")
        .fillna(0, ["surviving_rows", "of_won_keys"])
        .withColumn("superseded_in_file", col("of_won_keys") - col("surviving_rows"))
        .withColumn("superseded_elsewhere", col("record_count") - col("of_won_keys"))
        .drop("of_won_keys")
    )


def build_version_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each line. Resending an unchanged record does not create a new version.

    Changes are detected by content hash, so most columns are not shuffled.
    """
    version_window = Window.partitionBy(LINE_KEY).orderBy("loaded_at")
    content_hash = hash_columns(
        *(empty_to_null(col(name)).alias(name) for name in LINE_VALUES)
    ).alias("content")
    hashed_records = records.filter(col(LINE_KEY).isNotNull()).select(
        LINE_KEY, *ARRIVAL_ORDER, "order_id", "sales", content_hash
    )
    versions = (
        latest_per_key(hashed_records, [LINE_KEY, "loaded_at"], ["record_id"])
        .withColumn(
            "resent", col("content").eqNullSafe(lag("content").over(version_window))
        )
        .filter("NOT resent")
    )
    valid_to = lead("loaded_at").over(version_window)
    return versions.select(
        LINE_KEY,
        row_number().over(version_window).alias("version_no"),
        "record_id",
        "order_id",
        "sales",
        col("loaded_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def compute_monthly_sales_as_of_loads(records: DataFrame) -> DataFrame:
    """Return monthly line counts and revenue as of each load.

    Records are pre-aggregated by validity interval, and only those aggregates are exploded per load.
    Amounts are never subtracted, so an extreme value leaves no floating-point error once it is corrected.
    """
    loads = running_totals(
        records.select("loaded_at", lit(1).alias("loads")).distinct(),
        ["loaded_at"],
        ["loads"],
    )
    loads = materialize(
        loads.select("loaded_at", col("running_loads").alias("load_no"), "total_loads")
    )
    interval_ends = loads.select(
        col("loaded_at").alias("replaced_at"), (col("load_no") - 1).alias("last_no")
    )
    intervals = (
        _aggregate_by_validity_interval(records)
        .join(loads, "loaded_at")
        .join(interval_ends, "replaced_at", "left")
    )
    intervals = intervals.withColumn(
        "last_no", coalesce("last_no", "total_loads")
    ).withColumnRenamed("load_no", "first_no")

    interval_window = Window.partitionBy("month_start", "first_no").orderBy(
        desc("last_no")
    )
    cumulative_totals = intervals.withColumns(
        {
            "lines": F.sum("lines").over(interval_window),
            "amount": F.sum("amount").over(interval_window),
            "from_no": coalesce(lead("last_no").over(interval_window) + 1, "first_no"),
        }
    )
    monthly_totals = (
        cumulative_totals.withColumn("load_no", explode(sequence("from_no", "last_no")))
        .groupBy("load_no", "month_start")
        .agg(
            F.sum("lines").alias("line_count"),
            round_to_cents(F.sum("amount")).alias("revenue"),
            F.sum(
                when(col("first_no") == col("load_no"), col("lines")).otherwise(0)
            ).alias("fresh_lines"),
        )
    )
    as_of = col("loaded_at").alias("as_of")
    return monthly_totals.join(loads, "load_no").select(
        as_of, "month_start", "line_count", "revenue", "fresh_lines"
    )


def _aggregate_by_validity_interval(records: DataFrame) -> DataFrame:
    """Aggregate line counts and amounts by month, `loaded_at` and `replaced_at` (null if still current)."""
    projected = records.select(LINE_KEY, *ARRIVAL_ORDER, "order_date", "sales")
    versions = latest_per_key(projected, [LINE_KEY, "loaded_at"], ["record_id"]).select(
        month_start(parse_date(col("order_date"))).alias("month_start"),
        "loaded_at",
        lead("loaded_at")
        .over(Window.partitionBy(LINE_KEY).orderBy("loaded_at"))
        .alias("replaced_at"),
        parse_amount(col("sales")).alias("amount"),
    )
    intervals = versions.groupBy("month_start", "loaded_at", "replaced_at")
    return intervals.agg(
        count("*").alias("lines"), F.sum(finite_or_null("amount")).alias("amount")
    )
