"""Tests for source file ingestion, partitioned tables and scratch storage."""

from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from orderlake.operators.compaction import compact
from orderlake.plans.inspection import filter_day_partitions, partition_summary
from orderlake.sources.datasets import read_dataset, write_dataset
from orderlake.sources.deliveries import DeliveryFormat, read_delivery
from orderlake.sources.folders import UnexpectedContentError
from orderlake.sources.scratch import (
    IterationCheckpointer,
    materialize,
    release_scratch,
)
from orderlake.sources.table import BY_DAY, BY_SEGMENT, PartitionedTable
from tests.builders import list_data_files, write_delivery, silver_lines
from tests.comparison import assert_same_rows


def days(spark, *days_of_month):
    return silver_lines(
        spark, *({"order_date": day and date(2018, 12, day)} for day in days_of_month)
    )


def test_read_delivery_normalises_names_applies_types_and_adds_source_path(
    spark, tmp_path
):
    path = write_delivery(
        tmp_path / "a.csv",
        {"row_id": 2**40, "product_name": '14" saw, big', "quantity": 3},
    )
    row = read_delivery(spark, path).first()
    assert (row.row_id, row.postal_code, row.product_name, row.quantity) == (
        2**40,
        "01234",
        '14" saw, big',
        "3",
    )
    assert row.file_path.endswith("/a.csv")


@pytest.mark.parametrize(
    "csv",
    [
        DeliveryFormat(infer_types=True),
        DeliveryFormat(column_types={"quantity": "int"}),
    ],
)
def test_extra_columns_use_inferred_or_declared_types(spark, tmp_path, csv):
    row = read_delivery(
        spark, write_delivery(tmp_path / "a.csv", {"quantity": 3}), csv
    ).first()
    assert (row.quantity, row.postal_code) == (3, "01234")


def test_quoted_line_breaks(spark, tmp_path):
    path = write_delivery(tmp_path / "a.csv", {"product_name": "two\nlines"})
    df = read_delivery(spark, path, DeliveryFormat(multi_line=True))
    assert_same_rows(df.select("product_name"), [["two\nlines"]])


def test_mismatched_csv_headers_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Order ID,Sales\nO1,5\n")
    (tmp_path / "b.csv").write_text("Sales,Order ID\n6,O2\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        read_delivery(spark, str(tmp_path)).collect()


def test_format_is_inferred_from_file_extension(spark, tmp_path):
    assert (
        dict(read_dataset(spark, write_delivery(tmp_path / "a.csv", {})).dtypes)[
            "Row Id"
        ]
        == "string"
    )
    write_dataset(spark.range(3), str(tmp_path / "numbers"))
    assert read_dataset(spark, str(tmp_path / "numbers")).count() == 3


@pytest.mark.parametrize("segment", ["007", None])
def test_read_dataset_preserves_partition_column_types(spark, tmp_path, segment):
    lines = silver_lines(spark, {"segment": segment, "order_date": None})
    lines.write.partitionBy("segment", "order_year").parquet(str(tmp_path / "lines"))
    actual = read_dataset(spark, str(tmp_path / "lines")).select(lines.columns)
    assert actual.dtypes == lines.dtypes and actual.first() == lines.first()


def test_replace_drops_stale_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), BY_DAY)
    assert not table.exists()
    table.replace(days(spark, 1, 2))
    table.replace(days(spark, 2, None))
    assert_same_rows(table.read().select("order_day"), [[2], [None]])
    assert all(
        file.name.endswith(".snappy.parquet") for file in list_data_files(tmp_path)
    )


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), BY_DAY)
    table.replace(days(spark, 1, 2, 2))
    files_before = list_data_files(tmp_path)
    table.overwrite_partitions(days(spark, 2, 3))
    assert [file.parent.name for file in files_before & list_data_files(tmp_path)] == [
        "order_day=1"
    ]
    assert_same_rows(table.read().select("order_day"), [[1], [2], [3]])


def test_empty_table_preserves_schema(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), BY_DAY)
    empty_df = days(spark)
    table.replace(empty_df)
    assert table.read().dtypes == empty_df.dtypes


def test_partition_values_round_trip_and_rewrite_clears_partitions(spark, tmp_path):
    segments = ["007", "Trade/Resale", "50%=x", " é+ ", None]
    table = PartitionedTable(spark, str(tmp_path), BY_SEGMENT)
    table.replace(silver_lines(spark, *({"segment": segment} for segment in segments)))
    assert_same_rows(table.read().select("segment"), zip(segments))
    assert table.partitions() == table.partitions_of(table.read())
    table.rewrite(table.read().filter("segment = '007'"), table.partitions())
    assert_same_rows(table.read().select("segment"), [["007"]])


@pytest.mark.parametrize("wanted", [True, False])
def test_success_markers_and_checksum_files_are_optional(spark, tmp_path, wanted):
    table = PartitionedTable(
        spark, str(tmp_path), BY_DAY, success_markers=wanted, checksum_files=wanted
    )
    table.replace(days(spark, 1))
    assert (tmp_path / "_SUCCESS").exists() == wanted
    assert any(tmp_path.rglob("*.crc")) == wanted


def test_refuses_to_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(UnexpectedContentError):
        PartitionedTable(spark, str(tmp_path), BY_DAY).replace(days(spark, 1))
    with pytest.raises(UnexpectedContentError):
        write_dataset(days(spark, 1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_date_range_read_prunes_partitions(spark, tmp_path):
    lines = silver_lines(
        spark,
        *(
            {"order_date": date(2018, *day)}
            for day in ((11, 29), (11, 30), (12, 1), (12, 2))
        )
    )
    table = PartitionedTable(spark, str(tmp_path), BY_DAY)
    table.replace(lines)
    for file in list_data_files(tmp_path):
        if file.parent.name in ("order_day=29", "order_day=2"):
            file.write_text("made unreadable for the test")
    actual = filter_day_partitions(
        table.read(lines.schema), date(2018, 11, 30), date(2018, 12, 1)
    )
    assert_same_rows(
        actual.select("order_date"), [[date(2018, 11, 30)], [date(2018, 12, 1)]]
    )


def test_compaction_preserves_rows_and_splits_large_partition_of_duplicates(
    spark, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path), BY_DAY)
    table.append(days(spark, 3))
    for _ in range(4):
        table.append(days(spark, 1, None, *[2] * 50))
    rows_before = table.read().collect()
    assert len(compact(table, rows_per_file=70)) == 3
    assert_same_rows(table.read(), rows_before)
    file_counts = {
        row.order_day: row.file_count
        for row in partition_summary(table.read()).collect()
    }
    assert file_counts == {1: 1, 2: 3, 3: 1, None: 1}
    assert compact(table, rows_per_file=70) == set()


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "another-job").write_text("keep me")
    assert all(
        str(checkpoint_dir) in file for file in materialize(spark.range(3)).inputFiles()
    )
    release_scratch(spark)
    assert (
        not list_data_files(checkpoint_dir)
        and (checkpoint_dir / "another-job").exists()
    )


def test_iteration_checkpointer_keeps_only_latest_state(spark):
    checkpointer = IterationCheckpointer("counting")
    state = checkpointer.advance(
        checkpointer.advance(spark.range(1)).selectExpr("id + 1 AS id")
    )
    assert state.first().id == 1
    assert (
        len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("counting-*"))) == 1
    )
