"""Tests that the multi-level distinct ID rollup scales its partition count with data volume."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from orderlake.operators import rollup


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(rollup, "ENTRIES_PER_TASK", 1_000, raising=False)
    df = spark.range(10_000).selectExpr("id AS order_id", "id % 7 AS day", "1 AS lines")
    level_ids = rollup.ids_by_level(
        df, {"day": ["day"], "total": []}, ["order_id"], {"lines": F.sum}
    )
    sizes = [
        size
        for _, size in level_ids.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == 20_000 and max(sizes) < 1_200
