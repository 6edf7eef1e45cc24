"""End-to-end pipeline tests, from CSV files on disk to both gold datasets."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from orderlake.config import LakeConfig
from orderlake.operators.upsert import MissingColumnsError
from orderlake.plans.bronze import ingest_delivery
from orderlake.plans.gold import (
    customer_orders,
    order_sales,
    publish_customers,
    refresh_customers,
)
from orderlake.plans.medallion import run_medallion
from orderlake.schema import LAYER_COLUMNS, PROVENANCE_COLUMNS
from orderlake.session import conf_defaults
from orderlake.sources.deliveries import DeliveryFormat
from tests.builders import list_data_files, write_delivery, silver_lines
from tests.comparison import assert_same_rows

FIRST_RUN = datetime(2019, 1, 1, 4)
SECOND_RUN = datetime(2019, 1, 2, 4)


@pytest.fixture
def lake(tmp_path):
    return LakeConfig.under(str(tmp_path))


def test_first_run_builds_all_layers_with_provenance(spark, tmp_path, lake):
    older_order = {
        "row_id": 3,
        "order_id": "O2",
        "order_date": "01/08/2018",
        "country": " nordland",
        "sales": "-1",
    }
    write_delivery(
        tmp_path / "raw/a.csv",
        {"row_id": 1},
        {"row_id": 2, "product_name": "Saw, big"},
        older_order,
    )
    bronze, silver, sales, customers = run_medallion(spark, lake, FIRST_RUN).values()

    assert all(row.file_path.endswith("/raw/a.csv") for row in bronze.read().collect())
    assert all(lake.paths["bronze"] in row.file_path for row in silver.read().collect())
    assert_same_rows(
        silver.read().filter("row_id = 2").select("product_name", "sales"),
        [("Saw  big", 10.0)],
    )
    assert [row.check_name for row in silver.quality if not row.passed] == [
        "non_positive_sales"
    ]
    provenance = (lake.paths["silver"], FIRST_RUN)
    orders_df = sales.read().select("order_id", "order_month", *PROVENANCE_COLUMNS)
    assert_same_rows(orders_df, [("O1", 12, *provenance), ("O2", 8, *provenance)])
    assert_same_rows(
        customers.read(),
        [("C1", "Ann", "Lee", "Home", "NORDLAND", 1, 2, 2, 2, *provenance)],
    )


def test_interrupted_run_preserves_gold_and_retry_rewrites_only_changed_partitions(
    spark, tmp_path, lake, caplog
):
    unchanged_line = {
        "row_id": 2,
        "order_id": "O2",
        "order_date": "01/01/2017",
        "customer_id": "C2",
        "segment": "Shop",
    }
    write_delivery(tmp_path / "raw/a.csv", {"row_id": 1}, unchanged_line)
    gold = run_medallion(spark, lake, FIRST_RUN)["gold_customers"]
    published_rows = gold.read().collect()
    unchanged_files = list_data_files(tmp_path / "silver/order_year=2017")

    def interrupt_run(layer, _result):
        raise InterruptedError(layer)

    write_delivery(
        tmp_path / "raw/a.csv",
        {"row_id": 1, "order_date": "01/02/2018", "segment": "Trade"},
    )
    with pytest.raises(InterruptedError):
        run_medallion(spark, lake, SECOND_RUN, on_layer_done=interrupt_run)
    assert "the run stopped at bronze" in caplog.text
    assert_same_rows(gold.read(), published_rows)

    layers = run_medallion(spark, lake, SECOND_RUN)
    assert_same_rows(
        layers["silver"].read().select("row_id", "order_month"), [(1, 2), (2, 1)]
    )
    assert_same_rows(
        gold.read().select("segment", "orders_last_12_months"),
        [("Trade", 1), ("Shop", 0)],
    )
    assert not (tmp_path / "gold_customers/segment=Home").exists()
    assert list_data_files(tmp_path / "silver/order_year=2017") == unchanged_files


@pytest.mark.parametrize("screened", [False, True])
def test_deduplication_prefers_newer_file_and_later_record(
    spark, tmp_path, lake, screened
):
    duplicate_records = [{"row_id": 1, "sales": amount} for amount in range(99, 9, -1)]
    os.utime(
        write_delivery(
            tmp_path / "raw/z.csv", *duplicate_records, {"row_id": 2, "sales": "9"}
        ),
        (0, 0),
    )
    write_delivery(tmp_path / "raw/a.csv", {"row_id": 2, "sales": "1"})
    csv_format = DeliveryFormat(screen_files=screened)
    with conf_defaults(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        bronze_df = ingest_delivery(
            lake.table(spark, "bronze"), lake.paths["raw"], csv_format
        ).read()
    assert bronze_df.columns == list(LAYER_COLUMNS)
    assert_same_rows(bronze_df.select("row_id", "sales"), [(1, "10"), (2, "1")])


def test_screening_loads_mixed_schemas_and_logs_rejected_counts(
    spark, tmp_path, lake, caplog
):
    write_delivery(tmp_path / "raw/a.csv", {"row_id": 1})
    # Synthetic bad input: an unclosed quote and a file missing the key column.
    (tmp_path / "raw/b.csv").write_text(
        'shipDate,orderDate,rowID,Channel\n,01/02/2018,2,web\n,,3,"unclosed\n'
    )
    (tmp_path / "raw/c.csv").write_text("Order ID\nO1\n")
    bronze = ingest_delivery(
        lake.table(spark, "bronze"),
        lake.paths["raw"],
        DeliveryFormat(screen_files=True),
    )
    assert_same_rows(
        bronze.read().select("row_id", "order_month", "channel"),
        [(1, 12, None), (2, 2, "web")],
    )
    assert "refused 1 files with 1 records: missing_columns" in caplog.text
    assert "left out 1 broken records of the 3" in caplog.text


def test_runs_from_silver_need_no_raw_files_and_do_not_restore_stale_duplicates(
    spark, lake
):
    stale_duplicate = {
        "order_date": date(2018, 1, 1),
        "execution_datetime": datetime(2018, 1, 2),
    }
    lake.table(spark, "bronze").replace(silver_lines(spark, {}, stale_duplicate))
    for _ in range(2):
        layers = run_medallion(spark, lake, first_layer="silver")
        assert list(layers) == ["silver", "gold_sales", "gold_customers"]
        assert_same_rows(layers["gold_sales"].read().select("order_month"), [[12]])


def test_rejected_delivery_skips_downstream_layers(spark, tmp_path, lake):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/a.csv").write_text("Order ID,Sales\nO1,5\n")
    with pytest.raises(MissingColumnsError):
        run_medallion(spark, lake)
    assert [folder.name for folder in tmp_path.iterdir()] == ["raw"]


def test_run_supports_layers_written_by_plain_spark_with_inferred_types(
    spark, tmp_path, lake
):
    inferred_types = {
        "row_id": "int",
        "postal_code": "int",
        "execution_datetime": "timestamp",
    }
    existing_df = silver_lines(
        spark, {"row_id": 9, "order_id": "O9", "order_date": date(2017, 1, 1)}
    )
    existing_df = existing_df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in inferred_types.items()}
    )
    for layer in ("bronze", "silver"):
        existing_df.write.partitionBy(*lake.partition_columns).parquet(
            lake.paths[layer]
        )
    write_delivery(tmp_path / "raw/a.csv", {"row_id": 2**40})
    settings = {
        "data_paths": lake.paths,
        "csv": {"column_types": {"postal_code": "int", "sales": "double"}},
    }
    layers = run_medallion(spark, LakeConfig.from_mapping(settings))
    assert_same_rows(
        layers["silver"].read().select("row_id", "postal_code"),
        [(9, 1234), (2**40, 1234)],
    )
    assert layers["gold_customers"].read().first().orders_all_time == 2


def test_order_sales_takes_all_attributes_from_one_line(spark):
    lines_df = silver_lines(
        spark,
        {"city": "Z", "ship_mode": "A"},
        {"city": None, "ship_mode": "B"},
        {"order_id": None},
    )
    actual_df = order_sales(lines_df).select("order_id", "ship_mode", "city")
    assert_same_rows(actual_df, [("O1", "B", None), (None, "Courier", "Ostby")])


def test_incremental_customer_refresh_matches_full_rebuild(spark, lake):
    initial_df = silver_lines(
        spark, {}, {"customer_id": "C2"}, {"customer_id": "C3", "segment": "Shop"}
    )
    incremental_df = silver_lines(
        spark,
        {},
        {"customer_id": "C2", "order_id": "O2"},
        {"customer_id": None, "segment": ""},
    )
    gold = lake.table(spark, "gold_customers")
    lines_df = initial_df.union(incremental_df)
    published = publish_customers(gold, initial_df, "silver")
    changes_df = refresh_customers(gold, lines_df, incremental_df, "silver")
    assert_same_rows(
        changes_df.select("customer_id", "change_type"),
        [("C2", "update"), (None, "insert")],
    )
    assert_same_rows(
        published.read().drop(*PROVENANCE_COLUMNS), customer_orders(lines_df).collect()
    )
