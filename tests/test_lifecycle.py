"""Tests for the lake across multiple runs: incremental loads, publish failures, rollbacks and customer erasure."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from orderlake.config import STORED_LAYERS, LakeConfig
from orderlake.operators import upsert
from orderlake.operators.recency import RecencyWindows
from orderlake.plans import retention
from orderlake.plans.bronze import merge_into_bronze
from orderlake.plans.export import export_layers
from orderlake.plans.gold import customer_orders, order_sales, publish_customers
from orderlake.plans.inspection import inspect_layer
from orderlake.plans.medallion import run_medallion
from orderlake.plans.rollback import roll_back_load
from orderlake.sources.table import PartitionedTable, UnfinishedRewriteError
from tests.builders import list_data_files, write_delivery, make_records, silver_lines
from tests.comparison import assert_same_rows

RUN_TIMESTAMPS = [datetime(2019, 1, day, 4) for day in (1, 2, 3)]
UNCHANGED_LINE = {
    "row_id": 9,
    "order_id": "O9",
    "order_date": "01/01/2017",
    "customer_id": "C9",
    "segment": "Shop",
}


@pytest.fixture
def lake(tmp_path):
    return LakeConfig.under(str(tmp_path))


def crash(*_args, **_kwargs):
    raise ConnectionError("made-up crash")


def assert_gold_matches_full_rebuild(spark, lake):
    lines_df, sales_df, customers_df = (
        lake.table(spark, layer).read() for layer in STORED_LAYERS[1:]
    )
    for stored_df, rebuilt_df in (
        (sales_df, order_sales(lines_df)),
        (customers_df, customer_orders(lines_df, lake.windows)),
    ):
        assert_same_rows(stored_df.select(*rebuilt_df.columns), rebuilt_df.collect())


def test_incremental_load_updates_only_affected_partitions_and_customers(
    spark, tmp_path, lake
):
    write_delivery(
        tmp_path / "raw/a.csv",
        {"row_id": 1},
        {"row_id": 2, "order_id": "O2"},
        UNCHANGED_LINE,
    )
    run_medallion(spark, lake, RUN_TIMESTAMPS[0])
    unchanged_files = {
        file
        for file in list_data_files(tmp_path)
        if {"order_year=2017", "segment=Shop"} & set(file.parts)
    }
    assert len(unchanged_files) == len(STORED_LAYERS)

    write_delivery(
        tmp_path / "raw/b.csv",
        {
            "row_id": 2,
            "order_id": "O3",
            "order_date": "01/02/2018",
            "customer_id": "C2",
        },
    )
    bronze_df = run_medallion(spark, lake, RUN_TIMESTAMPS[1])["bronze"].read()
    provenance_df = bronze_df.selectExpr(
        "row_id", "right(file_path, 5)", "execution_datetime"
    )
    assert_same_rows(
        provenance_df,
        [
            (1, "a.csv", RUN_TIMESTAMPS[0]),
            (2, "b.csv", RUN_TIMESTAMPS[1]),
            (9, "a.csv", RUN_TIMESTAMPS[0]),
        ],
    )
    assert unchanged_files <= (files_after_second_run := list_data_files(tmp_path))
    assert_gold_matches_full_rebuild(spark, lake)

    run_medallion(spark, lake, RUN_TIMESTAMPS[2])
    assert list_data_files(tmp_path) == files_after_second_run
    prior_year_config = replace(lake, windows=RecencyWindows(date(2017, 12, 30)))
    run_medallion(spark, prior_year_config, first_layer="gold_customers")
    assert_gold_matches_full_rebuild(spark, prior_year_config)


def test_existing_keys_are_checked_for_duplicates_only_after_external_write(
    spark, lake, monkeypatch
):
    bronze = lake.table(spark, "bronze")
    duplicate_df = merge_into_bronze(
        bronze, make_records(spark, {"order_date": "01/01/2017"})
    ).read()
    with monkeypatch.context() as patch:
        patch.setattr(upsert, "_partitions_of_contested_keys", crash)
        merge_into_bronze(bronze, make_records(spark, {"row_id": 2}))
    duplicate_df.write.partitionBy(*bronze.layout).parquet(bronze.path, mode="append")
    assert_same_rows(
        merge_into_bronze(bronze, make_records(spark, {"row_id": 3}))
        .read()
        .select("row_id"),
        zip([1, 2, 3]),
    )


def test_non_retryable_publish_failure_leaves_gold_intact(spark, tmp_path, lake):
    gold = lake.table(spark, "gold_customers")
    published = publish_customers(
        gold,
        silver_lines(spark, {}, {"segment": None}, {"segment": "It's/$"}),
        "silver",
    )
    published_rows = published.read().collect()
    overlong_segment_df = silver_lines(spark, {"segment": "x" * 300})
    with pytest.raises((PySparkException, Py4JJavaError)):
        publish_customers(gold, overlong_segment_df, "silver")
    with pytest.raises((PySparkException, Py4JJavaError)):
        upsert.replace_keys(
            gold,
            spark.sql("SELECT 'C1' AS customer_id"),
            customer_orders(overlong_segment_df),
        )
    assert_same_rows(published.read(), published_rows)
    publish_customers(gold, silver_lines(spark, {"segment": "Shop"}), "silver")
    assert [
        folder.name for folder in (tmp_path / "gold_customers").glob("segment=*")
    ] == ["segment=Shop"]


def test_export_and_inspection_reject_table_with_unfinished_rewrite(
    spark, tmp_path, lake, monkeypatch
):
    merge_into_bronze(lake.table(spark, "bronze"), make_records(spark, {}))
    monkeypatch.setattr(PartitionedTable, "_empty", crash)
    with pytest.raises(ConnectionError):
        merge_into_bronze(
            lake.table(spark, "bronze"),
            make_records(spark, {"order_date": "01/01/2017"}),
        )
    with pytest.raises(UnfinishedRewriteError):
        export_layers(
            spark, {"bronze": lake.paths["bronze"]}, str(tmp_path / "exports")
        )
    with pytest.raises(UnfinishedRewriteError):
        inspect_layer(spark, lake.paths, "bronze")


def test_rollback_does_not_restore_previously_rolled_back_load(spark, tmp_path, lake):
    loads = (
        [{"sales": "1"}],
        [{"sales": "2"}, UNCHANGED_LINE],
        [{"sales": "3", "order_date": "01/02/2018"}],
    )
    for run_time, lines in zip(RUN_TIMESTAMPS, loads):
        write_delivery(tmp_path / f"raw/{run_time.day}.csv", *lines)
        silver = run_medallion(spark, lake, run_time)["silver"]
    assert_same_rows(
        roll_back_load(spark, lake, RUN_TIMESTAMPS[1].date()), [(9, "removed")]
    )
    assert_same_rows(
        roll_back_load(spark, lake, RUN_TIMESTAMPS[2].date()), [(1, "restored")]
    )
    assert_same_rows(
        silver.read().select("row_id", "order_month", "sales"), [(1, 12, 1.0)]
    )
    assert_gold_matches_full_rebuild(spark, lake)

    files = list_data_files(tmp_path)
    assert (
        roll_back_load(spark, lake, RUN_TIMESTAMPS[2].date()).isEmpty()
        and list_data_files(tmp_path) == files
    )
    write_delivery(tmp_path / "raw/1.csv", UNCHANGED_LINE)
    with pytest.raises(FileNotFoundError, match="no longer holds"):
        roll_back_load(spark, lake, RUN_TIMESTAMPS[0].date())


def test_retry_completes_interrupted_erasure_including_null_order_dates(
    spark, lake, monkeypatch
):
    dormant_customer = {"customer_id": "C9", "customer_name": "Old Name"}
    lake.table(spark, "bronze").replace(
        silver_lines(spark, {**dormant_customer, "order_date": date(2017, 12, 29)})
    )
    lake.table(spark, "silver").replace(
        silver_lines(spark, {**dormant_customer, "order_date": None}, {})
    )
    original_rewrite = PartitionedTable.rewrite
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            PartitionedTable, "rewrite", lambda *args: crash(original_rewrite(*args))
        )
        retention.erase_dormant_customers(spark, lake)
    retention.erase_dormant_customers(spark, lake)

    bronze_df, silver_df, gold_df = (
        lake.table(spark, layer).read()
        for layer in ("bronze", "silver", "gold_customers")
    )
    identities_df = bronze_df.union(silver_df).select(
        *retention.IDENTIFYING_FIELDS, "sales"
    )
    assert_same_rows(
        identities_df,
        [(None, None, None, 10.0)] * 2 + [("C1", "Ann Lee", "01234", 10.0)],
    )
    assert_same_rows(
        gold_df.select("customer_id", "customer_last_name"),
        [(None, None), ("C1", "Lee")],
    )
