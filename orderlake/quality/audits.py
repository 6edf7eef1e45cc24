"""Value-level audits of date parsing, amount conversion and text cleaning."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    trim,
    when,
)

from orderlake.functions.dates import (
    DAY_FIRST_FORMAT,
    ISO_DATE_FORMAT,
    date_format_to_regex,
    parse_date,
)
from orderlake.functions.numbers import finite_or_null, is_finite, parse_amount
from orderlake.functions.text import (
    SEPARATORS,
    TRIMMED_FIELDS,
    matches,
    standardise_text,
)
from orderlake.operators.joins import lookup
from orderlake.operators.ordered import exact_quantiles
from orderlake.schema import DATE_FIELDS
from orderlake.sources.scratch import materialize

TEXT_FIELDS = (
    "order_id",
    "ship_mode",
    "customer_id",
    "customer_name",
    "postal_code",
    "product_id",
    *TRIMMED_FIELDS,
)

_WHITESPACE_PATTERN = r"[ \t\r\n]"


def audit_date_parsing(records: DataFrame) -> DataFrame:
    """Count date parsing outcomes (success or failure reason) per source file and date column.

    Values are pre-aggregated so each distinct string is classified once per file and column.
    """
    raw_date = col("text")
    outcome = (
        when(raw_date.isNull() | (trim(raw_date) == ""), "missing")
        .when(parse_date(raw_date).isNotNull(), "parsed")
        .when(matches(raw_date, date_format_to_regex(DAY_FIRST_FORMAT)), "impossible")
        .when(matches(raw_date, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"), "unpadded")
        .when(matches(raw_date, date_format_to_regex(ISO_DATE_FORMAT)), "iso")
        .otherwise("other")
    )
    date_values = records.unpivot("file_path", list(DATE_FIELDS), "column_name", "text")
    value_counts = date_values.groupBy("file_path", "column_name", "text").count()
    return value_counts.groupBy(
        "file_path", "column_name", outcome.alias("outcome")
    ).agg(F.sum("count").alias("record_count"), F.min(raw_date).alias("example"))


def audit_amount_parsing(bronze: DataFrame) -> DataFrame:
    """Return row counts and total sales per source file and parsing outcome (sign or failure reason)."""
    raw_amount = col("sales")
    amount = col("amount")
    outcome = (
        when(~is_finite(amount), "not_finite")
        .when(amount > 0, "positive")
        .when(amount == 0, "zero")
        .when(amount < 0, "negative")
        .when(
            raw_amount.isNull() | matches(raw_amount, f"{_WHITESPACE_PATTERN}*"),
            "missing",
        )
        .otherwise("unreadable")
    )
    return (
        bronze.withColumn(
            "amount", parse_amount(raw_amount, padding=_WHITESPACE_PATTERN)
        )
        .groupBy("file_path", outcome.alias("outcome"))
        .agg(
            count("*").alias("row_count"),
            F.sum(finite_or_null(amount)).alias("total_sales"),
        )
    )


def audit_text_cleaning(bronze: DataFrame) -> DataFrame:
    """Count the rows changed by silver text cleaning and the distinct values before and after, per column."""
    original = col("original")
    cleaned = col("cleaned")
    values = bronze.unpivot([], list(TEXT_FIELDS), "column_name", "original").filter(
        original.isNotNull()
    )
    cleaning_expr = coalesce(
        *(
            when(col("column_name") == name, standardise_text(original, name))
            for name in TEXT_FIELDS
        )
    )
    value_counts = (
        values.groupBy("column_name", "original")
        .count()
        .withColumn("cleaned", cleaning_expr)
    )
    column_names_df = bronze.sparkSession.range(1).select(
        explode(lit(list(TEXT_FIELDS))).alias("column_name")
    )
    metrics = {
        "changed_rows": cleaned != original,
        "scrubbed_rows": original.rlike(SEPARATORS),
        "still_padded_rows": cleaned != trim(cleaned),
    }
    return (
        value_counts.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in metrics.items()
            ),
            count(original).alias("distinct_before"),
            count_distinct(cleaned).alias("distinct_after"),
        )
    )


def find_amount_outliers(
    lines: DataFrame, factor: float = 20, min_lines: int = 10
) -> DataFrame:
    """Return lines with sales above `factor` times the product's exact median, e.g. from a missing decimal point.

    Only positive, finite amounts are considered. Products with fewer than `min_lines` such amounts are skipped.
    """
    sales = col("sales")
    valid_lines = lines.filter(
        col("product_id").isNotNull() & (sales > 0) & is_finite(sales)
    )
    valid_lines = valid_lines.select("row_id", "order_id", "product_id", "sales")
    quantiles = {"median_sales": Fraction(1, 2), "max_sales": Fraction(1)}
    threshold = factor * col("median_sales")
    product_stats = exact_quantiles(valid_lines, ["product_id"], "sales", quantiles)
    outlier_products = materialize(
        product_stats.filter(
            (col("value_count") >= min_lines) & (col("max_sales") > threshold)
        )
    )
    outliers = lookup(valid_lines, outlier_products, ["product_id"]).filter(
        sales > threshold
    )
    return outliers.select(
        *valid_lines.columns,
        "median_sales",
        (sales / col("median_sales")).alias("ratio"),
    )
