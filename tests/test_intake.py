"""Tests for ingesting delivered files as raw text. All records, including the malformed ones, are synthetic."""

import json

import pytest

from orderlake.intake import headers, records
from orderlake.intake.landing import read_landed_files
from orderlake.intake.queries import csv_malformed_quarantine, csv_record_repair
from orderlake.intake.repair import repair_records
from orderlake.session import conf_defaults
from orderlake.sources.datasets import read_snapshot
from tests.comparison import assert_same_rows


def make_intake_tables(spark, *files):
    """Build the file and record intake DataFrames. Each file is given as a header followed by its records."""
    file_rows = [
        (file_id, f"in/{file_id}.csv", file[0]) for file_id, file in enumerate(files)
    ]
    record_rows = [
        (file_id, text) for file_id, file in enumerate(files) for text in file[1:]
    ]
    return (
        spark.createDataFrame(
            file_rows, "file_id bigint, file_path string, header_text string"
        ),
        spark.createDataFrame(
            [(record_id, *row) for record_id, row in enumerate(record_rows)],
            "record_id bigint, file_id bigint, record_text string",
        ),
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_landed_files_are_split_into_records_across_tasks_and_ranges(
    spark, tmp_path, line_end
):
    templates = ["{},plain", '{},"two\nlines"', '{},"a ""b""\r\n\nc"']
    templates += ['{},"unclosed', "{},x", '{},"sound, too"', "", '{},3"x']
    raw_records = [template.format(i) for i in range(20) for template in templates]
    (tmp_path / "north").mkdir()
    (tmp_path / "north/a.csv").write_bytes(
        line_end.join(["Row ID,Name", *raw_records, ""]).encode()
    )
    (tmp_path / "north/b.csv").write_bytes(b'"Row\nID"')
    with conf_defaults(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        files_df, records_df = read_landed_files(spark, str(tmp_path), ranges=23)
    assert [
        row.record_text for row in records_df.orderBy("record_id").collect()
    ] == raw_records
    assert_same_rows(
        files_df.select("feed", "header_text"),
        [("north", "Row ID,Name"), ("north", '"Row\nID"')],
    )
    assert_same_rows(
        headers.get_file_shapes(files_df, records_df).select(
            "column_count", "row_count"
        ),
        [(2, 140), (1, 0)],
    )


def test_long_multiline_record_is_not_split(spark, tmp_path):
    raw_records = [
        '1,"unclosed',
        "2,plain",
        '3,"' + "\n".join(f'line ""{i}""' for i in range(500)) + '"',
        "4,last",
    ]
    (tmp_path / "a.csv").write_text("\n".join(["Row ID,Name", *raw_records]))
    _, records_df = read_landed_files(spark, str(tmp_path), ranges=5)
    assert [
        row.record_text for row in records_df.orderBy("record_id").collect()
    ] == raw_records


def test_combine_files_preserves_all_fields_of_very_wide_file(spark):
    wide_record = {f"extra{i}": f"value {i}" for i in range(2_001)}
    files = (
        [",".join(wide_record), ",".join(wide_record.values())],
        ["Row ID,Zone", "1,east"],
        ["Zone", "west"],
    )
    first_row, *other_rows = (
        records.combine_files(*make_intake_tables(spark, *files))
        .orderBy("record_id")
        .collect()
    )
    assert (
        wide_record.items()
        <= (first_row.asDict() | json.loads(first_row.further_fields)).items()
    )
    assert [(row.row_id, row.zone, row.further_fields) for row in other_rows] == [
        (1, "east", None),
        (None, "west", None),
    ]


def test_ingest_files_keeps_extra_columns_and_reports_skipped_records(spark, tmp_path):
    files = (
        ["Row ID,Gift Wrap", "1,yes", '2,"open', ""],
        ["sales,rowID", "5.0,3,surplus", "6.0"],
        ["A,a", "1,2"],
    )
    ingested_df = records.ingest_files(
        *make_intake_tables(spark, *files),
        str(tmp_path / "lines"),
        str(tmp_path / "skipped"),
    )
    expected = [(1, None, "yes"), (3, "5.0", None), (None, "6.0", None)]
    assert_same_rows(ingested_df.select("row_id", "sales", "gift_wrap"), expected)
    skipped_df = spark.read.parquet(str(tmp_path / "skipped")).drop("file_path")
    assert_same_rows(
        skipped_df, [(0, "bad_quoting", 1), (0, "empty_record", 1), (2, "bad_names", 1)]
    )


def test_every_record_is_either_accepted_or_quarantined(
    spark, awkward_tables, tmp_path
):
    files_df, records_df = (
        read_snapshot(spark, awkward_tables, name)
        for name in ("csv_files", "csv_records")
    )
    quarantined_df = records.quarantine_records(
        files_df, records_df, str(tmp_path / "accepted"), str(tmp_path / "broken")
    )
    accepted_df = spark.read.parquet(str(tmp_path / "accepted"))
    assert_same_rows(
        accepted_df.union(quarantined_df.select(records_df.columns)),
        records_df.collect(),
    )


def test_repair_recovers_values_from_malformed_records(spark):
    valid_records = [f'{n},Ostby,"Bow Saw, {n} cm",{n}.50' for n in range(30)] + [
        '30,"Ostby, Old Town",Tent,1.00'
    ]
    malformed_cases = {
        "40,Ostby,Bow Saw, 9 cm,2.00": ("rejoined", "Ostby", "Bow Saw, 9 cm", "2.00"),
        "41,Vestby, New Town,Axe, 3 kg,2.00": (
            "rejoined",
            "Vestby, New Town",
            "Axe, 3 kg",
            "2.00",
        ),
        '42,Ostby,Saw 14" wide,2.00': ("requoted", "Ostby", 'Saw 14" wide', "2.00"),
        '43,Ostby,"Saw 14\\" wide, red",2.00': (
            "requoted",
            "Ostby",
            'Saw 14" wide, red',
            "2.00",
        ),
        '44,Ostby,"Bow Saw, 9 cm,2.00': (
            "requoted,rejoined",
            "Ostby",
            "Bow Saw, 9 cm",
            "2.00",
        ),
        "45,Ostby,Tent,2.00,stray": ("dropped_surplus", "Ostby", "Tent", "2.00"),
        '46,Ostby,"Bow S': ("requoted,cut_short", "Ostby", None, None),
    }
    repaired_df = repair_records(
        *make_intake_tables(
            spark, ["Row ID,City,Product Name,Sales", *valid_records, *malformed_cases]
        )
    )
    actual_df = repaired_df.select(
        "record_text", "repairs", "city", "product_name", "sales"
    )
    assert_same_rows(
        actual_df, [(text, *values) for text, values in malformed_cases.items()]
    )


def test_repair_covers_all_records_with_bad_quoting_or_too_many_fields(
    spark, awkward_tables
):
    malformed_df = csv_malformed_quarantine(spark, awkward_tables).filter(
        "reason IN ('bad_quoting', 'too_many_fields')"
    )
    columns = ["record_id", "reason", "record_text"]
    assert_same_rows(
        csv_record_repair(spark, awkward_tables).select(columns),
        malformed_df.select(columns).collect(),
    )
