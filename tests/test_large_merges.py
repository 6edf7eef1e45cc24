"""Tests that large merges shuffle only the rows that need to be compared."""

import pytest
from pyspark.sql.functions import concat, expr, lit, sha2
from pyspark.sql.types import IntegerType

from orderlake.operators.upsert import INCOMING_COLUMN, MergeRule, merge_rows, upsert
from orderlake.sources.table import PartitionedTable
from tests.comparison import assert_same_rows
from tests.shuffles import track_shuffle_bytes


@pytest.fixture
def table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("orderlake.operators.upsert.SMALL_MERGE_ROWS", 0, raising=False)
    monkeypatch.setattr("orderlake.sources.table.MIN_RUN_ROWS", 100, raising=False)
    return PartitionedTable(spark, str(tmp_path), {"day": IntegerType()})


def make_incompressible_rows(spark, row_count, key_expr, salt):
    """Build a DataFrame with about 1 KB of incompressible data per row."""
    payload = concat(
        *(sha2(concat(lit(f"{salt}{i}"), "id"), 512) for i in range(8))
    ).alias("value")
    day_expr = f"int(nullif(pmod(hash(id, '{salt}'), 4), 0)) AS day"
    return spark.range(row_count).select(
        *map(expr, (f"{key_expr} AS key", "id % 3 AS version", day_expr)), payload
    )


@pytest.mark.parametrize(
    "precedence", [("version", INCOMING_COLUMN), (INCOMING_COLUMN, "version")]
)
def test_rows_without_key_conflicts_are_not_shuffled(spark, table, precedence):
    existing_df = make_incompressible_rows(spark, 4_000, "nullif(id % 3980, 0)", "old")
    incoming_df = make_incompressible_rows(
        spark, 120, "nullif(id % 100 * 50, 0)", "new"
    )
    rule = MergeRule(("key",), precedence)
    table.replace(existing_df)
    with track_shuffle_bytes(spark) as shuffle_bytes:
        upsert(table, incoming_df, rule)
    assert_same_rows(
        table.read().select(existing_df.columns),
        merge_rows(existing_df, incoming_df, rule).collect(),
    )
    assert sum(shuffle_bytes) < 1_000_000


def test_saturated_key_filter_loses_no_rows_on_initial_or_incremental_load(
    spark, table, monkeypatch
):
    monkeypatch.setattr("orderlake.operators.joins._MAX_SIEVE_CELLS", 2)
    initial_df = make_incompressible_rows(spark, 450, "nullif(id % 400, 0)", "old")
    incremental_df = make_incompressible_rows(spark, 60, "id % 50 * 9", "new")
    rule = MergeRule(("key",), (INCOMING_COLUMN, "version"))
    for batch_df in (initial_df, incremental_df):
        upsert(table, batch_df, rule)
    assert_same_rows(
        table.read().select(initial_df.columns),
        merge_rows(initial_df, incremental_df, rule).collect(),
    )
