"""Tests for the configuration file and CLI commands, run against a minimal data lake."""

import logging
from datetime import date
from pathlib import Path

import pytest
import yaml

from orderlake.cli import load_config, parse_arguments
from orderlake.config import STORED_LAYERS, LakeConfig
from orderlake.logs import logging_to
from orderlake.reports import REPORTS, Lake
from tests.builders import write_delivery
from tests.comparison import assert_same_rows

EXAMPLE_CONFIG = Path(__file__).parents[1] / "config/lake.yaml"

# Two valid order lines for one customer and product have no data quality issues and give models no history to train on.
REPORTS_WITHOUT_FINDINGS = {
    *(
        "schema-drift",
        "broken-records",
        "repaired-records",
        "recovered-dates",
        "duplicate-keys",
        "order-conflicts",
    ),
    *(
        "amount-outliers",
        "spelling-variants",
        "postal-codes",
        "probable-duplicates",
        "product-pairs",
        "frequent-sets",
    ),
    *(
        "repeat-purchase",
        "order-forecast",
        "recommendations",
        "category-recommendations",
        "volume-anomalies",
    ),
}


def run_command(spark, root, *arguments):
    options = parse_arguments(
        ["--config", str(root / "lake.yaml"), *map(str, arguments)]
    )
    options.command(spark, load_config(options), options)


def create_lake(root):
    settings = {
        "data_paths": LakeConfig.under(str(root)).paths,
        "etl": {"partition_columns": ["order_year"]},
    }
    (root / "lake.yaml").write_text(yaml.safe_dump(settings))
    write_delivery(
        root / "raw/a.csv",
        {"row_id": 1},
        {"row_id": 3, "order_id": "O2", "order_date": "01/03/2019"},
    )
    return root


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    root = create_lake(tmp_path_factory.mktemp("lake"))
    run_command(spark, root, "--reference-date", "2019-03-15", "run")
    return root


@pytest.fixture(scope="module")
def report_inputs(spark, lake):
    return Lake(spark, LakeConfig.from_yaml(str(lake / "lake.yaml")))


def test_example_config_matches_defaults():
    assert LakeConfig.from_yaml(str(EXAMPLE_CONFIG)) == LakeConfig.under("lake")


def test_disable_crc_turns_off_success_markers_and_checksum_files():
    config = LakeConfig.from_mapping({"data_paths": {}, "spark": {"disable_crc": True}})
    assert not config.success_markers and not config.checksum_files


@pytest.mark.parametrize(
    "settings",
    [
        {"data_paths": {"bronze": "lake", "silver": "lake/silver"}},
        {"data_paths": {}, "etl": {"partition_columns": ["city"]}},
        {"data_paths": {}, "etl": {"refrence_date": "2019-01-01"}},
    ],
)
def test_invalid_config_is_rejected(settings):
    with pytest.raises((ValueError, TypeError)):
        LakeConfig.from_mapping(settings)


def test_run_uses_reference_date_and_partition_columns(spark, lake):
    gold = spark.read.parquet(str(lake / "gold_customers"))
    assert_same_rows(gold.select("orders_last_month", "orders_all_time"), [(1, 2)])
    assert any((lake / "silver/order_year=2019").glob("*.parquet"))


def test_inspect_prints_schema_and_rows(spark, lake, capsys):
    run_command(spark, lake, "inspect", "--layer", "gold_sales", "--rows", 1)
    stdout = capsys.readouterr().out
    assert "timestamp_ntz" in stdout and stdout.count("Ostby") == 1


def test_export_writes_every_layer(spark, lake, tmp_path):
    run_command(spark, lake, "export", "--output", tmp_path, "--single-file")
    line_counts = {
        file.parent.stem: len(file.read_text().splitlines())
        for file in tmp_path.glob("*/part-*.csv")
    }
    assert line_counts == {
        "bronze": 3,
        "silver": 3,
        "gold_sales": 3,
        "gold_customers": 2,
    }


@pytest.mark.parametrize(
    "name, column, expected",
    [
        ("key-gaps", "gap_start", [2]),
        ("control-totals", "silver_sales", [10.0, 10.0]),
        ("version-history", "row_id", [1, 3]),
        ("file-admission", "verdict", ["accepted"]),
        ("order-totals", "order_date", [date(2018, 12, 15), date(2019, 3, 1)]),
    ],
)
def test_report_command_writes_expected_rows(
    spark, lake, tmp_path, name, column, expected
):
    run_command(spark, lake, "report", name, "--output", tmp_path)
    assert_same_rows(spark.read.parquet(str(tmp_path)).select(column), zip(expected))


@pytest.mark.parametrize("name", REPORTS)
def test_every_registered_report_runs_on_stored_layers(report_inputs, name):
    assert bool(REPORTS[name](report_inputs).collect()) == (
        name not in REPORTS_WITHOUT_FINDINGS
    )


def test_stream_merges_each_landed_file_once(spark, tmp_path):
    def stream_and_get_timestamps():
        run_command(spark, tmp_path, "stream", "--progress", tmp_path / "progress")
        return dict(
            spark.read.parquet(str(tmp_path / "bronze"))
            .select("row_id", "execution_datetime")
            .collect()
        )

    create_lake(tmp_path)
    first = stream_and_get_timestamps()
    write_delivery(tmp_path / "raw/b.csv", {"row_id": 3})
    second = stream_and_get_timestamps()
    assert second[1] == first[1] and second[3] > first[3]


def test_erase_and_withdraw_update_stored_layers(spark, tmp_path):
    run_command(spark, create_lake(tmp_path), "run")
    run_command(
        spark,
        tmp_path,
        "--reference-date",
        "2019-04-01",
        "erase-dormant",
        "--retention-days",
        30,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "gold_customers")).select("customer_id"),
        [[None]],
    )
    run_command(
        spark,
        tmp_path,
        "withdraw",
        spark.read.parquet(str(tmp_path / "bronze")).first().execution_datetime.date(),
    )
    assert all(
        spark.read.parquet(str(tmp_path / layer)).count() == 0
        for layer in STORED_LAYERS
    )


def test_log_file_is_more_verbose_than_console(tmp_path, capsys):
    with logging_to("WARNING", str(tmp_path / "logs")):
        logging.getLogger("orderlake.plans").info("a detail")
    (file,) = (tmp_path / "logs").iterdir()
    assert "a detail" in file.read_text() and "a detail" not in capsys.readouterr().err
