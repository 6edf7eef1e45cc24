"""Tests for upserts: record precedence, partition moves, schema evolution and failure handling."""

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.types import IntegerType

from orderlake.operators.evolution import SchemaConflictError
from orderlake.operators.upsert import (
    INCOMING_COLUMN,
    MergeRule,
    MissingColumnsError,
    upsert,
)
from orderlake.plans.bronze import merge_into_bronze, overwrite_day_partitions
from orderlake.sources.table import BY_DAY, PartitionedTable, UnfinishedRewriteError
from tests.builders import list_data_files, make_records
from tests.comparison import assert_same_rows

SCHEMA = "key int, version int, value string, day int"
RULE = MergeRule(("key",), ("version", INCOMING_COLUMN))
SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path), {"day": IntegerType()})


def merge(table, *rows, columns=SCHEMA, rule=RULE):
    upsert(table, table.spark.createDataFrame(list(rows), columns), rule)


def test_initial_load_deduplicates_by_key(table):
    merge(
        table,
        (1, 1, "a", 1),
        (1, 1, "b", 1),
        (1, 0, "z", 2),
        (None, 1, "x", 1),
        (None, 2, None, None),
    )
    assert_same_rows(table.read(), [(1, 1, "b", 1), (None, 2, None, None)])


@pytest.mark.parametrize("keys_unique", [False, True])
def test_upsert_handles_partition_moves_stale_rows_and_ties_idempotently(
    table, keys_unique
):
    rule = MergeRule(RULE.keys, RULE.precedence, stored_keys_unique=keys_unique)
    merge(
        table,
        (1, 5, "moves", 1),
        (2, 5, "stays", 2),
        (3, 5, "tied", 2),
        (4, 5, "idle", 4),
        (None, 5, "moves", None),
    )
    unaffected_files = list_data_files(f"{table.path}/day=4")
    batch = [
        (1, 6, None, 3),
        (2, 4, "replayed", 9),
        (3, 5, "arrives", 2),
        (None, 6, "moved", 3),
    ]
    for _ in range(2):
        merge(table, *batch, rule=rule)
        assert_same_rows(
            table.read(), [batch[0], (2, 5, "stays", 2), *batch[2:], (4, 5, "idle", 4)]
        )
    assert list_data_files(f"{table.path}/day=4") == unaffected_files


def test_empty_batch_deduplicates_existing_rows(spark, table):
    table.replace(
        spark.createDataFrame(
            [(1, 1, "stale", 1), (1, 2, "new", 2), (1, 2, "new", 2)], SCHEMA
        )
    )
    merge(table)
    assert_same_rows(table.read(), [(1, 2, "new", 2)])


def test_added_and_missing_columns_are_resolved_by_name(table, caplog):
    merge(table, (1, 1, "a", 1), (2, 1, "b", 2))
    merge(table, (0.5, 2, 2, 2), columns="extra double, day int, key int, version int")
    assert_same_rows(
        table.read().select("key", "value", "extra"), [(1, "a", None), (2, None, 0.5)]
    )
    assert "added: extra; absent: value" in caplog.text


def test_type_widening_rewrites_every_partition(table):
    merge(table, (1, 1, "a", 1))
    merge(
        table, (2**40, 1, 7, 2), columns="key bigint, version int, value int, day int"
    )
    assert_same_rows(table.read(), [(1, 1, "a", 1), (2**40, 1, "7", 2)])


def test_rejected_batches_leave_data_files_unchanged(table):
    merge(table, (1, 1, "a", 1))
    files_before = list_data_files(table.path)
    with pytest.raises(SchemaConflictError):
        merge(table, (1, "two", 1), columns="key int, version string, day int")
    with pytest.raises(MissingColumnsError):
        merge(table, (2, 1), columns="version int, day int")
    assert list_data_files(table.path) == files_before


def test_corrupt_table_is_not_treated_as_initial_load(table):
    merge(table, (1, 1, "a", 1))
    (data_file,) = list_data_files(table.path)
    data_file.write_text("made unreadable for the test")
    with pytest.raises(SPARK_EXCEPTIONS):
        merge(table, (2, 1, "b", 1))
    assert list_data_files(table.path) == {data_file}


def test_task_failure_leaves_table_unchanged(spark, table):
    merge(table, (1, 1, "a", 1))
    failing_df = spark.createDataFrame([(1, 2, "b", 2)], SCHEMA).withColumn(
        "value", raise_error("stop").cast("string")
    )
    with pytest.raises(SPARK_EXCEPTIONS):
        upsert(table, failing_df, RULE)
    assert_same_rows(table.read(), [(1, 1, "a", 1)])


def test_next_merge_recovers_partition_lost_in_publish_crash(table, monkeypatch):
    merge(table, (1, 1, "moves", 1), (2, 1, "bystander", 2))

    def delete_partition_files_and_raise(*_args, **_kwargs):
        for data_file in list_data_files(f"{table.path}/day=2"):
            data_file.unlink()
        raise ConnectionError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "_write", delete_partition_files_and_raise)
        merge(table, (1, 2, "moved", 2))
    with pytest.raises(UnfinishedRewriteError):
        table.read()
    merge(table, (3, 1, "next", 3))
    assert_same_rows(
        table.read(), [(1, 2, "moved", 2), (2, 1, "bystander", 2), (3, 1, "next", 3)]
    )


def test_bronze_merge_prefers_latest_load_then_last_record(spark, tmp_path):
    latest_ts = datetime(2019, 2, 1)
    batch_df = make_records(
        spark,
        {"loaded_at": latest_ts, "city": "z"},
        {"loaded_at": latest_ts, "city": ""},
        {"city": "old"},
    )
    result = merge_into_bronze(PartitionedTable(spark, str(tmp_path), BY_DAY), batch_df)
    assert_same_rows(
        result.read().select("city", "execution_datetime"), [(None, latest_ts)]
    )
    assert [
        (row.check_name, row.failed_rows) for row in result.quality if not row.passed
    ] == [("duplicate_key", 2)]


def test_partition_overwrite_casts_to_existing_schema(spark, tmp_path):
    bronze = PartitionedTable(spark, str(tmp_path), BY_DAY)
    overwrite_day_partitions(
        bronze, make_records(spark, {"order_date": "01/12/2018"}, {})
    )
    overwrite_day_partitions(
        bronze, make_records(spark, {}, {}).withColumn("postal_code", lit(77))
    )
    assert_same_rows(
        bronze.read().select("order_day", "postal_code"),
        [(1, "01234"), (15, "77"), (15, "77")],
    )
