"""Tests for semi and anti joins with key sets too large to broadcast."""

import pytest
from pyspark.sql.functions import concat, expr, lit, sha2

from orderlake.operators.joins import join_nulls_equal, lookup
from orderlake.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.shuffles import track_shuffle_bytes

pytestmark = pytest.mark.usefixtures("nothing_fits_a_broadcast")


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_unmatched_rows_are_not_shuffled(spark, how):
    payload = concat(*(sha2(concat(lit(f"{i}:"), "id"), 512) for i in range(4))).alias(
        "value"
    )
    df = materialize(spark.range(8_000).select(expr("nullif(id, 0) AS key"), payload))
    keys_df = spark.range(0, 8_000, 100).selectExpr("nullif(id, 0) AS key")
    with track_shuffle_bytes(spark) as shuffle_bytes:
        actual_rows = lookup(df, keys_df, ["key"], how, hot_keys=2).collect()
    assert_same_rows(join_nulls_equal(df, keys_df, ["key"], how), actual_rows)
    assert sum(shuffle_bytes) < 400_000


def test_join_keys_of_different_types_match(spark):
    keys_df = spark.range(3).selectExpr("int(id) AS id")
    assert_same_rows(lookup(spark.range(5), keys_df, ["id"], "left_anti"), [(3,), (4,)])
