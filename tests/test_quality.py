"""Tests for data quality checks and suggested corrections, using hand-written order lines."""

from datetime import date
from math import nan

from pyspark.sql.functions import expr, lit

from orderlake.plans.gold import customer_orders, order_sales
from orderlake.quality import checks, corrections, keys, published
from orderlake.quality.quarantine import quarantine_lines
from orderlake.sources.datasets import read_snapshot
from tests.builders import get_physical_plan, make_records, silver_lines
from tests.comparison import assert_same_rows


def failures(report):
    return {
        (row.check_name, row.column_name): row.failed_rows
        for row in checks.log_report(report)
        if not row.passed
    }


def test_bronze_checks_warn_without_raising(spark, caplog):
    records = make_records(
        spark,
        {"sales": " NaN"},
        {"sales": ""},
        {"row_id": None, "sales": "  ", "order_id": None},
    )
    assert failures(checks.bronze_report(records)) == {
        ("duplicate_key", "row_id"): 2,
        ("null_key", "row_id"): 1,
        ("missing_value", "order_id"): 1,
        ("missing_value", "sales"): 2,
    }
    assert "bronze check duplicate_key on row_id: 2 of 3 rows fail" in caplog.text


def test_checks_adapt_to_input_schema(spark):
    amounts = spark.createDataFrame([(nan,), (0.0,), (None,)], "sales double")
    assert_same_rows(
        checks.bronze_report(amounts),
        [("bronze", "missing_value", "sales", 2, 3, False)],
    )
    assert_same_rows(
        checks.silver_report(amounts),
        [("silver", "non_positive_sales", "sales", 1, 3, False)],
    )
    assert checks.silver_report(spark.range(1)).isEmpty()


def test_gold_checks_count_duplicate_keys_once(spark):
    lines = silver_lines(
        spark, {}, {}, {"customer_id": None}, {"order_id": None}, {"order_id": None}
    )
    assert failures(checks.gold_report(lines, "gold", "order_id")) == {
        ("duplicate_key", "order_id"): 2,
        ("null_key", "order_id"): 3,
    }


def test_report_uses_single_scan_with_column_pruning(spark, sample_tables):
    plan = get_physical_plan(
        checks.bronze_report(read_snapshot(spark, sample_tables, "raw_lines"))
    )
    assert plan.count("FileScan") == 1 and "product_name" not in plan


def test_union_of_valid_and_quarantined_lines_equals_input(
    spark, awkward_tables, tmp_path
):
    lines = read_snapshot(spark, awkward_tables, "silver_lines")
    quarantined = quarantine_lines(
        lines, str(tmp_path / "valid"), str(tmp_path / "quarantine")
    )
    valid = spark.read.parquet(str(tmp_path / "valid"))
    assert_same_rows(valid.union(quarantined.drop("reasons")), lines.collect())
    assert not failures(checks.silver_report(valid))


def test_finds_key_gaps_at_block_boundaries_and_bigint_limits(spark):
    row_ids = [
        -(2**63),
        -(2**63) + 2,
        -1,
        *range(0, 128),
        129,
        191,
        192,
        2**63 - 1,
        None,
        0,
    ]
    actual = keys.find_key_gaps(
        spark.createDataFrame(zip(row_ids), "row_id bigint")
    ).select("gap_start", "gap_end")
    assert_same_rows(
        actual,
        [
            (1 - 2**63, 1 - 2**63),
            (3 - 2**63, -2),
            (128, 128),
            (130, 190),
            (193, 2**63 - 2),
        ],
    )


def test_consistency_report_detects_stale_and_corrupt_gold_tables(spark):
    old_lines = silver_lines(spark, {}, {"order_id": "withdrawn", "customer_id": "C2"})
    lines = silver_lines(spark, {}, {"order_id": "new"})
    assert not failures(
        published.build_consistency_report(
            lines, order_sales(lines), customer_orders(lines)
        )
    )
    sales = order_sales(old_lines).withColumn("order_day", lit(None).cast("int"))
    customers = customer_orders(old_lines).withColumn("orders_last_month", lit(5))
    assert failures(published.build_consistency_report(lines, sales, customers)) == {
        ("missing_key", "order_id"): 1,
        ("unknown_key", "order_id"): 1,
        ("wrong_partition", "order_date"): 2,
        ("windows_not_nested", "customer_id"): 2,
        ("orders_lost", "orders_all_time"): 1,
        ("orders_counted_twice", "orders_all_time"): 1,
        ("stale_count", "orders_last_month"): 2,
        ("stale_count", "orders_last_6_months"): 2,
        ("stale_count", "orders_last_12_months"): 2,
    }


def test_missing_and_double_counted_orders_for_same_customer_do_not_cancel_out(spark):
    lines = silver_lines(
        spark,
        {"order_date": None},
        {"order_date": None, "order_id": "O2", "segment": "Shop"},
    )
    customers = customer_orders(lines).withColumn(
        "orders_all_time", expr("if(segment = 'Shop', 2, 0)")
    )
    actual = failures(
        published.build_consistency_report(lines, order_sales(lines), customers)
    )
    assert actual == {
        ("orders_lost", "orders_all_time"): 1,
        ("orders_counted_twice", "orders_all_time"): 1,
    }


def test_consistency_report_detects_stale_order_date(spark):
    old_lines = silver_lines(spark, {"order_date": date(2018, 8, 1)})
    lines = silver_lines(spark, {})
    actual = failures(
        published.build_consistency_report(
            lines, order_sales(old_lines), customer_orders(old_lines)
        )
    )
    assert actual == {
        ("stale_values", "order_id"): 1,
        ("stale_count", "orders_last_month"): 1,
    }


def test_date_recovery_tries_other_formats_before_same_order_fallback(spark):
    raw_dates = ["15/12/2018", "8/1/2018", " 2018-01-02 10:00", "31/02/2018"]
    records = make_records(
        spark,
        *({"order_date": text} for text in raw_dates),
        {"order_date": None, "order_id": "alone"}
    )
    assert_same_rows(
        corrections.recover_order_dates(records).select(
            "record_id", "recovered_date", "method"
        ),
        [
            (1, date(2018, 1, 8), "other_format"),
            (2, date(2018, 1, 2), "other_format"),
            (3, date(2018, 12, 15), "same_order"),
            (4, None, None),
        ],
    )


def test_most_frequent_spelling_is_canonical(spark):
    lines = silver_lines(spark, {}, {}, {"city": "OSTBY\u00a0"}, {"city": "Ost by"})
    assert_same_rows(
        corrections.find_spelling_variants(lines), [("city", "OSTBY\u00a0", 1, "Ostby")]
    )


def test_postal_codes_are_zero_padded_per_country(spark):
    short_code = {"postal_code": "1234"}
    lines = silver_lines(
        spark,
        {},
        {},
        {},
        short_code,
        {"postal_code": "99"},
        {**short_code, "country": "SUDLAND"},
    )
    actual = corrections.suggest_postal_code_repairs(lines).select(
        "country", "repaired_code", "seen_in_city"
    )
    assert_same_rows(
        actual, [("NORDLAND", "01234", True), ("NORDLAND", "00099", False)]
    )
