"""Tests that materializing a result cleans up its intermediate scratch tables."""

from pathlib import Path

import pytest

from orderlake.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_result,
    get_scratch_root,
)


def list_scratch_folders(spark):
    return set(Path(get_scratch_root(spark)).iterdir())


def test_cleanup_keeps_only_result_and_existing_tables(spark):
    existing = materialize(spark.range(10))
    folders_before = list_scratch_folders(spark)

    def count_remainders():
        checkpointer = IterationCheckpointer("remainders")
        checkpointer.advance(existing)
        nested_result = materialize_result(
            spark, lambda: materialize(existing.selectExpr("id % 3 AS id"))
        )
        return checkpointer.advance(nested_result.groupBy("id").count())

    result = materialize_result(spark, count_remainders)
    assert len(list_scratch_folders(spark) - folders_before) == 1
    assert (
        sorted(result.collect()) == [(0, 4), (1, 3), (2, 3)] and existing.count() == 10
    )


def test_failed_computation_cleans_up_intermediate_tables(spark):
    folders_before = list_scratch_folders(spark)

    def fail():
        materialize(spark.range(3))
        raise KeyError

    with pytest.raises(KeyError):
        materialize_result(spark, fail)
    assert not any(
        any(folder.iterdir()) for folder in list_scratch_folders(spark) - folders_before
    )
