"""Tests for streaming jobs with late-arriving data and micro-batch replay after a crash."""

from datetime import date, datetime

import pytest

from orderlake.sources.table import BY_DAY, BY_MONTH, BY_SEGMENT, PartitionedTable
from orderlake.streaming import layers, monitors
from orderlake.streaming.replay import split_into_batches
from orderlake.streaming.resends import start_distinct_records
from orderlake.streaming.runner import StreamSettings, stream_parquet
from tests.builders import list_data_files, make_records, silver_lines
from tests.comparison import assert_same_rows

LATER_TIMESTAMP = datetime(2019, 2, 1)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a runner that streams batches through a job, simulating a crash between the last write and its commit."""

    def run(start_query, partitioning, *batches):
        input_path = str(tmp_path / "inbox")
        table = PartitionedTable(spark, str(tmp_path / "table"), partitioning)

        def process_available():
            stream_df = stream_parquet(spark, input_path, batches[0].schema)
            start_query(
                stream_df, table, StreamSettings(str(tmp_path / "progress"))
            ).awaitTermination()

        for batch in batches:
            batch.write.parquet(input_path, mode="append")
            process_available()
        for commit_file in (tmp_path / "progress/commits").glob(
            f"*{len(batches) - 1}*"
        ):
            commit_file.unlink()
        process_available()
        return table.read()

    return run


def test_late_arriving_records_do_not_overwrite_newer_versions(spark, feed):
    first = make_records(
        spark,
        {"record_id": 5, "city": "current"},
        {"row_id": 2, "order_date": "01/12/2018"},
    )
    second = make_records(
        spark,
        {"record_id": 4, "city": "older"},
        {"row_id": 2, "loaded_at": LATER_TIMESTAMP, "city": "moved"},
    )
    bronze = feed(layers.start_bronze, BY_DAY, first, second)
    assert_same_rows(
        bronze.select("row_id", "city", "order_day"),
        [(1, "current", 15), (2, "moved", 15)],
    )


def test_order_is_counted_once_per_matching_recency_window(spark, feed):
    first = silver_lines(
        spark, {"order_date": date(2018, 8, 1)}, {"customer_id": None, "order_id": None}
    )
    second = silver_lines(spark, {}, {}, {"order_id": "O2", "order_date": None})
    gold = feed(layers.start_gold_customers, BY_SEGMENT, first, second)
    counts = gold.select(
        "customer_id", "orders_last_month", "orders_last_6_months", "orders_all_time"
    )
    assert_same_rows(counts, [("C1", 1, 1, 2), (None, 0, 0, 0)])


def test_small_batch_rewrites_only_affected_bucket(spark, tmp_path, feed):
    files_before_each_start = []

    def start_query(stream_df, gold, settings):
        files_before_each_start.append(list_data_files(gold.path))
        return layers.start_gold_customers(stream_df, gold, settings)

    large_batch = silver_lines(spark, *({"customer_id": f"C{i}"} for i in range(30)))
    gold = feed(
        start_query,
        layers.BY_SEGMENT_AND_BUCKET,
        large_batch,
        silver_lines(spark, {"order_id": "O2"}),
    )
    assert_same_rows(gold.groupBy("orders_all_time").count(), [(1, 29), (2, 1)])
    files_before = files_before_each_start[1]
    files_after = list_data_files(tmp_path / "table")
    assert len(files_before) > 8 and len(files_before - files_after) == 1


def test_correction_rewrites_only_affected_day_partitions(spark, tmp_path, feed):
    files_before_each_start = []

    def start_query(stream_df, totals, settings):
        current_lines = PartitionedTable(spark, str(tmp_path / "lines"), BY_DAY)
        files_before_each_start.append(list_data_files(current_lines.path))
        return monitors.start_daily_sales(stream_df, current_lines, totals, settings)

    first = make_records(
        spark, *({"row_id": day, "order_date": f"0{day}/12/2018"} for day in (1, 2, 3))
    )
    totals = feed(
        start_query,
        BY_MONTH,
        first,
        make_records(spark, {"loaded_at": LATER_TIMESTAMP, "order_date": "02/12/2018"}),
    )
    assert_same_rows(
        totals.selectExpr("day(order_date)", "line_count"), [(2, 2), (3, 1)]
    )
    assert [
        file.parent.name
        for file in files_before_each_start[1] & list_data_files(tmp_path / "lines")
    ] == ["order_day=3"]


def test_deduplicates_resent_records_and_keeps_corrections(spark, feed):
    first = make_records(spark, {"city": None}, {"city": None})
    second = make_records(
        spark, {"city": None, "loaded_at": LATER_TIMESTAMP}, {"city": ""}
    )

    def start_query(stream_df, output, settings):
        return start_distinct_records(stream_df, output.path, settings)

    assert_same_rows(
        feed(start_query, {}, first, second).select("city"), [(None,), ("",)]
    )


def test_date_correction_removes_line_from_old_daily_total(spark, tmp_path, feed):
    def start_query(stream_df, totals, settings):
        current_lines = PartitionedTable(spark, str(tmp_path / "lines"), BY_MONTH)
        return monitors.start_daily_sales(stream_df, current_lines, totals, settings)

    first = make_records(
        spark,
        {"order_date": "01/01/2018", "sales": "1e18"},
        {"row_id": 2, "sales": "n/a"},
    )
    totals = feed(
        start_query,
        BY_MONTH,
        first,
        make_records(spark, {"loaded_at": LATER_TIMESTAMP, "sales": "0.01"}),
    )
    assert_same_rows(totals.drop(*BY_MONTH), [(date(2018, 12, 15), 2, 1, 0.01)])


def test_late_lines_are_counted_in_all_four_sliding_windows(spark, feed):
    monday = datetime(2019, 1, 28)
    sunday = datetime(2019, 1, 27, 23, 59)
    first = silver_lines(spark, {"execution_datetime": monday})
    second = silver_lines(spark, {"execution_datetime": sunday, "sales": 0.0})
    metrics = feed(
        monitors.start_quality_windows, monitors.BY_WINDOW_YEAR, first, second
    )
    actual = metrics.selectExpr("day(window_start)", "total_rows", "non_positive_sales")
    assert_same_rows(
        actual, [(31, 1, 1), (7, 2, 1), (14, 2, 1), (21, 2, 1), (28, 1, 0)]
    )


def test_split_into_batches_includes_each_row_exactly_once(spark):
    rows = [(arrival,) for arrival in (None, 1, 1, 1, 1, 2, 3, 4, 2**62 + 1)]
    batches = split_into_batches(
        spark.createDataFrame(rows, "arrival bigint"), "arrival", 3
    )
    assert_same_rows([row for batch in batches for row in batch.collect()], rows)
