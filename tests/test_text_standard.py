"""Tests that silver text standardisation operates on raw bytes, without decoding them for a regex."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace

from orderlake.functions.text import SEPARATORS, standardise_text
from orderlake.sources.scratch import materialize
from tests.builders import get_physical_plan


def test_separator_replacement_matches_regexp_replace_without_using_regex(spark):
    # Synthetic data: the last value is deliberately invalid UTF-8.
    raw_values = [None, b"", b"\ta,,b\r\n", "é, \0".encode(), b"a\xff,\xc3,b\xe2\x82\n"]
    df = materialize(
        spark.createDataFrame(zip(raw_values), "raw binary").selectExpr(
            "string(raw) AS text"
        )
    )
    standardised = standardise_text(col("text"), "ship_mode")
    pairs = df.select(
        F.hex(standardised), F.hex(regexp_replace("text", SEPARATORS, " "))
    ).collect()
    assert [actual for actual, _ in pairs] == [expected for _, expected in pairs]
    assert "regexp_replace" not in get_physical_plan(df.select(standardised))
