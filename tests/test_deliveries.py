"""Ingestion never drops or merges distinct records. All files, including the malformed ones, are synthetic."""

import pytest

from orderlake.config import LakeConfig
from orderlake.plans.bronze import ingest_delivery
from orderlake.plans.medallion import run_medallion
from orderlake.session import conf_defaults
from orderlake.sources.deliveries import (
    MalformedDeliveryError,
    DeliveryFormat,
    read_delivery,
)
from tests.builders import write_delivery, get_physical_plan
from tests.comparison import assert_same_rows

TEXT_KEYS = ["A1", "A,1", "A 1", " 3", "03", "3.0", "3"]


def ingest(spark, root, delivery_format=DeliveryFormat()):
    config = LakeConfig.under(str(root))
    return ingest_delivery(
        config.table(spark, "bronze"), config.paths["raw"], delivery_format
    ).read()


@pytest.mark.parametrize("screened", [False, True])
def test_string_keys_remain_distinct_and_only_empty_keys_are_null(
    spark, tmp_path, screened
):
    write_delivery(
        tmp_path / "raw/a.csv", *({"row_id": key} for key in (*TEXT_KEYS, "", None))
    )
    bronze = ingest(spark, tmp_path, DeliveryFormat(screen_files=screened))
    assert_same_rows(bronze.select("row_id"), zip([*TEXT_KEYS, None]))


def test_stored_numeric_keys_widen_to_string_when_string_keys_arrive(spark, tmp_path):
    write_delivery(
        tmp_path / "raw/a.csv",
        {"row_id": 3, "sales": "1"},
        {"row_id": 4, "order_date": "01/01/2017"},
    )
    assert (
        dict(
            run_medallion(spark, LakeConfig.under(str(tmp_path)))["silver"]
            .read()
            .dtypes
        )["row_id"]
        == "bigint"
    )
    write_delivery(tmp_path / "raw/b.csv", *({"row_id": key} for key in TEXT_KEYS))
    silver = run_medallion(spark, LakeConfig.under(str(tmp_path)))["silver"].read()
    assert_same_rows(
        silver.select("row_id", "sales"), [(key, 10.0) for key in (*TEXT_KEYS, "4")]
    )


def test_rejects_keys_that_do_not_match_declared_type(spark, tmp_path):
    path = write_delivery(tmp_path / "a.csv", {"row_id": "07"})
    with pytest.raises(MalformedDeliveryError, match="'07'"):
        read_delivery(spark, path, DeliveryFormat(column_types={"row_id": "int"}))


def test_default_settings_keep_quoted_line_breaks_and_parse_each_file_once(
    spark, tmp_path
):
    names = {"two [1] %41.csv": "two\nlines", "plain.csv": "one line"}
    for file, name in names.items():
        write_delivery(tmp_path / file, *[{"product_name": name}] * 30)
    with conf_defaults(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        delivery = read_delivery(spark, str(tmp_path))
    assert_same_rows(
        delivery.select("product_name", "sales"),
        [(name, "10.00") for name in names.values()] * 30,
    )
    assert "FileScan csv" not in get_physical_plan(delivery)


@pytest.mark.parametrize(
    "records", ['1,x,"open\n2,x,y\n', '1,"open,y\n2,x,y\n3,x,5" saw\n']
)
def test_unclosed_quote_raises_instead_of_merging_records(spark, tmp_path, records):
    (tmp_path / "a.csv").write_text(f"Row ID,City,Product Name\n{records}")
    with pytest.raises(MalformedDeliveryError, match="screen_files"):
        read_delivery(spark, str(tmp_path))


def test_tolerates_unescaped_quote_and_missing_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Row ID,Product Name,City\n1,5" saw,Ostby\n2,Tent\n'
    )
    (tmp_path / "b.csv").write_text('Row ID,Product Name,City\n3,"two\nlines"\n')
    result_df = read_delivery(spark, str(tmp_path)).select(
        "row_id", "product_name", "city"
    )
    assert_same_rows(
        result_df, [(1, '5" saw', "Ostby"), (2, "Tent", None), (3, "two\nlines", None)]
    )


def test_type_inference_respects_stored_schema(spark, tmp_path):
    write_delivery(
        tmp_path / "raw/a.csv", {"row_id": 1, "quantity": 3, "voucher": "X1"}
    )
    ingest(spark, tmp_path, DeliveryFormat(infer_types=True))
    write_delivery(
        tmp_path / "raw/b.csv", {"row_id": 2, "quantity": None, "voucher": "007"}
    )
    bronze = ingest(spark, tmp_path, DeliveryFormat(infer_types=True))
    assert_same_rows(
        bronze.select("row_id", "quantity", "voucher"), [(1, 3, "X1"), (2, None, "007")]
    )


def test_all_null_column_type_is_inferred_from_first_non_null_values(spark, tmp_path):
    write_delivery(tmp_path / "raw/a.csv", {"row_id": 1, "quantity": None})
    assert (
        "quantity"
        not in ingest(spark, tmp_path, DeliveryFormat(infer_types=True)).columns
    )
    write_delivery(tmp_path / "raw/b.csv", {"row_id": 2, "quantity": 3})
    bronze = ingest(spark, tmp_path, DeliveryFormat(infer_types=True))
    assert_same_rows(bronze.select("row_id", "quantity"), [(1, None), (2, 3)])
