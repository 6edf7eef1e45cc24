"""Tests for CSV export and layer inspection."""

import csv
import math
from itertools import product

import pytest
from pyspark.sql.functions import col, format_string

from orderlake.config import UnknownLayerError
from orderlake.plans import queries
from orderlake.plans.export import export_csv, sample_orders
from orderlake.plans.inspection import inspect_layer, preview
from orderlake.sources.csv_files import CsvDialect
from orderlake.sources.datasets import read_dataset, read_snapshot
from orderlake.sources.deliveries import DeliveryFormat, read_delivery
from orderlake.sources.folders import UnexpectedContentError
from tests.comparison import assert_matches_sql, assert_same_rows

TEXTS = [" padded ", '14" saw, big', "back\\", "two\r\nlines", "😀"]


def test_export_round_trips_through_python_csv_reader(spark, tmp_path):
    df = spark.createDataFrame(enumerate(TEXTS), "number int, text string")
    export = export_csv(
        df, str(tmp_path / "new/folder"), single_file=True, preview_rows=2
    )
    (file,) = (tmp_path / "new/folder").glob("*.csv")
    assert file.read_text(encoding="utf-8").startswith('"number","text"\n"')
    with file.open(newline="", encoding="utf-8") as handle:
        assert sorted(record["text"] for record in csv.DictReader(handle)) == sorted(
            TEXTS
        )
    assert (export.row_count, export.size_bytes, len(export.preview)) == (
        len(TEXTS),
        file.stat().st_size,
        2,
    )


def test_special_characters_round_trip_through_all_readers(spark, tmp_path):
    rows = [
        ("".join(characters),) * 2
        for characters in product('"\\,\n\r \0#a\ufeff', repeat=3)
    ]
    export = export_csv(
        spark.createDataFrame(rows, "city string, state string"),
        str(tmp_path / "texts.csv"),
    )
    delivery_df = read_delivery(spark, export.path, DeliveryFormat(multi_line=True))
    for actual_df in (
        export.read(spark),
        read_dataset(spark, export.path),
        delivery_df,
    ):
        assert_same_rows(actual_df.select("city", "state"), rows)


def test_export_overwrites_previous_export_and_distinguishes_null_from_empty(
    spark, tmp_path
):
    export_csv(spark.range(100), str(tmp_path))
    rows = [(1, None), (2, ""), (3, "a;b")]
    dialect = CsvDialect(header=False, delimiter=";", null_marker="NULL")
    export = export_csv(
        spark.createDataFrame(rows, "number int, text string"), str(tmp_path), dialect
    )
    assert_same_rows(export.read(spark), rows)


def test_empty_export_writes_header(spark, tmp_path):
    export = export_csv(
        spark.range(5).filter("id < 0"), str(tmp_path), single_file=True
    )
    assert export.row_count == 0
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == ['"id"\n']


def test_failed_export_logs_and_raises(spark, tmp_path, caplog):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(UnexpectedContentError):
        export_csv(spark.range(1), str(tmp_path))
    assert f"the export to {tmp_path} failed" in caplog.text


def test_sampling_is_deterministic_by_order_id_and_seed(spark):
    lines_df = spark.range(20_000).select(
        format_string("O%d", col("id") % 10_000).alias("order_id")
    )

    def count_sampled_lines(df, fraction=0.05, seed=0):
        return dict(
            sample_orders(df, fraction, seed).groupBy("order_id").count().collect()
        )

    sample = count_sampled_lines(lines_df)
    assert set(sample.values()) == {2}
    assert abs(len(sample) - 500) <= 1.1 * math.sqrt(10_000)
    assert (
        sample.keys()
        == count_sampled_lines(lines_df.distinct()).keys()
        != count_sampled_lines(lines_df, seed=1).keys()
    )
    assert sample.keys() > count_sampled_lines(lines_df, 0.01).keys()


def test_full_sample_exports_all_order_lines(spark, awkward_tables):
    expected_sql = "SELECT order_id, count(*) AS line_count FROM silver_lines WHERE order_id IS NOT NULL GROUP BY 1"
    assert_matches_sql(
        queries.order_sample_extract(spark, awkward_tables, fraction=1),
        expected_sql,
        awkward_tables,
    )


def test_preview_returns_complete_stored_rows(spark, awkward_tables):
    lines_df = read_snapshot(spark, awkward_tables, "silver_lines")
    preview_df = queries.preview_layer(spark, awkward_tables)
    assert preview_df.count() == 50 and preview_df.exceptAll(lines_df).isEmpty()


def test_explicit_path_takes_precedence_and_unknown_layer_raises(spark, tmp_path):
    file = tmp_path / "a.csv"
    file.write_text("Row.ID,Sales\n1,\n2,3\n")
    actual_df = inspect_layer(spark, {"silver": "absent"}, "silver", str(file))
    assert_same_rows(
        actual_df,
        [
            ("silver", "Row.ID", 1, "string", 2, 2, 0),
            ("silver", "Sales", 2, "string", 2, 2, 1),
        ],
    )
    with pytest.raises(UnknownLayerError):
        preview(spark, {"silver": str(file)}, "platinum")
