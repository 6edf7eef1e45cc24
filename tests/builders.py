"""Builders for small test inputs. Tests override only the values they need; the defaults are synthetic."""

import csv
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions.dates import day_parts
from orderlake.schema import LINE_FIELDS

DEFAULT_TIMESTAMP = datetime(2019, 1, 1)

_RECORD_DEFAULTS = {
    "row_id": 1,
    "order_id": "O1",
    "order_date": "15/12/2018",
    "ship_date": "17/12/2018",
    "ship_mode": "Courier",
    "customer_id": "C1",
    "customer_name": "Ann Lee",
    "segment": "Home",
    "country": "NORDLAND",
    "city": "Ostby",
    "state": "North",
    "postal_code": "01234",
    "product_id": "P1",
    "category": "Tools",
    "sub_category": "Saws",
    "product_name": "Bow Saw",
    "sales": "10.00",
}
_DATE_DEFAULTS = {"order_date": date(2018, 12, 15), "ship_date": date(2018, 12, 17)}
_SQL_TYPES = {
    int: "bigint",
    float: "double",
    str: "string",
    date: "date",
    datetime: "timestamp_ntz",
}


def make_records(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one raw record per override, with `record_id` defaulting to its position."""
    overrides_with_ids = [
        {"record_id": i, **override} for i, override in enumerate(overrides)
    ]
    return _make_dataframe(
        spark,
        {
            "record_id": 0,
            "file_path": "in/a.csv",
            "loaded_at": DEFAULT_TIMESTAMP,
            **_RECORD_DEFAULTS,
        },
        overrides_with_ids,
    )


def silver_lines(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one silver order line per override, including the partition columns."""
    defaults = {
        **_RECORD_DEFAULTS,
        **_DATE_DEFAULTS,
        "sales": 10.0,
        "file_path": "bronze/a.parquet",
        "execution_datetime": DEFAULT_TIMESTAMP,
    }
    return _make_dataframe(spark, defaults, overrides).withColumns(day_parts())


def write_delivery(path: Path, *overrides: dict) -> str:
    """Write a CSV file with source-style column names, such as "Order Date", and return its path."""
    columns = list(
        dict.fromkeys(
            [*LINE_FIELDS, *(name for override in overrides for name in override)]
        )
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(name.replace("_", " ").title() for name in columns)
        writer.writerows(
            [{**_RECORD_DEFAULTS, **override}.get(name) for name in columns]
            for override in overrides
        )
    return str(path)


def list_data_files(table_dir: Path | str) -> set[Path]:
    """Return the Parquet files visible to a reader of the directory."""
    return {
        path
        for path in Path(table_dir).rglob("part-*.parquet")
        if "_rewrites" not in path.parts
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _make_dataframe(spark: SparkSession, defaults: dict, overrides) -> DataFrame:
    schema = ", ".join(
        f"{name} {_SQL_TYPES[type(value)]}" for name, value in defaults.items()
    )
    return spark.createDataFrame(
        [tuple({**defaults, **override}.values()) for override in overrides], schema
    )
