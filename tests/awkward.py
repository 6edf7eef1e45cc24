"""Table snapshots sampled from a small set of edge-case values, so that ties, duplicates and malformed text are common.

All names and corrupted text are synthetic test data.
"""

import csv
import io
import random
from datetime import date, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderlake.schema import DAY_PARTITION_COLUMNS, LAYER_COLUMNS, LINE_FIELDS

_BLANKS = [None, "", " "]
_DATES = [
    *map(
        date.fromisoformat,
        (
            "2018-12-30",
            "2018-12-31",
            "2018-11-30",
            "2018-11-29",
            "2018-12-23",
            "2018-12-16",
        ),
    ),
    *map(
        date.fromisoformat,
        (
            "2018-07-03",
            "2018-07-02",
            "2017-12-30",
            "2017-12-29",
            "1500-02-28",
            "2099-01-01",
        ),
    ),
]
_MALFORMED_DATES = [
    "8/11/2017",
    "31/02/2018",
    "2018-01-02",
    "30/11/2018\n",
    "30/11/2018 9:00",
    "٣٠/١١/٢٠١٨",
    "01/01/0000",
]
_TIMESTAMPS = [
    datetime(2019, 1, 6, 23, 59, 59, 999_999),
    datetime(2019, 1, 7),
    datetime(2019, 3, 31, 2, 30),
]

_TEXT_VALUES = {
    "row_id": [
        None,
        None,
        -70,
        -1,
        *range(0, 200, 3),
        *range(60, 70),
        2**40,
        2**63 - 1,
        *[7] * 30,
    ],
    "order_id": [
        *_BLANKS,
        "a",
        "A",
        "A ",
        "A,",
        "A\t",
        "NaN",
        *(f"O{i}" for i in range(40)),
    ],
    "order_date": [
        *_BLANKS,
        *_MALFORMED_DATES,
        *(f"{day:%d/%m/%Y}" for day in _DATES * 2),
    ],
    "ship_date": [*_BLANKS, *_MALFORMED_DATES, *(f"{day:%d/%m/%Y}" for day in _DATES)],
    "ship_mode": [*_BLANKS, "Courier", "courier ", "Regular  Post"],
    "customer_id": [
        *_BLANKS,
        " nan ",
        "c1",
        *(f"C{i}" for i in range(25)),
        *["WALK-IN"] * 12,
    ],
    "customer_name": [
        *_BLANKS,
        "Ann Lee",
        "ann  lee",
        " Ann Lee",
        "Ann\tLee",
        "Lee, Ann",
        "Mo",
        "A B C D",
        "ИВАН Ли",
    ],
    "segment": [*_BLANKS, "Trade/Resale", " Home", "Home", "007", "50%=x"],
    "country": [*_BLANKS, "Großland", "grossland ", "\tNord", "😀", "ﬁn"],
    "city": [*_BLANKS, "Ostby", "ostby\u00a0", "Ost,by", "\uffee", "😀"],
    "state": [*_BLANKS, "North "],
    "postal_code": [
        *_BLANKS,
        "01234",
        "01234",
        "1234",
        "AB 1",
        "ab  1",
        *map(str, range(10_000, 10_040)),
    ],
    "product_id": [*_BLANKS, "p1", *(f"P{i}" for i in range(12))],
    "category": [*_BLANKS, "Tools", " Tools,"],
    "sub_category": [*_BLANKS, "Saws", "saws", "Tents", "Cups", "Éclairs"],
    "product_name": [
        *_BLANKS,
        '14" saw, big',
        '"',
        '""',
        "back\\",
        '\\"',
        "a\r\nb",
        "a\rb",
        "\n",
        "#1",
        "\ufeffx",
    ],
    "sales": [
        *_BLANKS,
        "12.50",
        " 7 ",
        "\t4\n",
        "1e2",
        "-3.25",
        "-0.0",
        ".5",
        "5.",
        "NaN",
        " nan ",
        "-infinity",
    ]
    + ["1e999", "12,5", "$3", "12d", "0x1p3"],
    "file_path": ["in/a.csv", "in/A.csv", "in/b, c.csv"],
}
_RAW_VALUES = {**_TEXT_VALUES, "loaded_at": _TIMESTAMPS}
_EVOLVED_VALUES = {
    **{name: values for name, values in _RAW_VALUES.items() if name != "state"},
    "postal_code": [None, 1234, -1],
    "channel": [*_BLANKS, "web"],
    "quantity": [None, 3],
    "discount": [None, 0.25],
}
_BRONZE_VALUES = {
    **_TEXT_VALUES,
    "order_date": [None, *_DATES],
    "ship_date": [None, *_DATES],
    "execution_datetime": _TIMESTAMPS,
}
_SILVER_VALUES = {
    **_BRONZE_VALUES,
    "sales": [None, nan, inf, -0.0, -2.5, 0.25, 1.0, 1.0, 3.75, 900.0],
}

_TYPES = {
    **dict.fromkeys(("row_id", "record_id", "file_id"), pa.int64()),
    **dict.fromkeys(("loaded_at", "execution_datetime"), pa.timestamp("us")),
    **dict.fromkeys((*DAY_PARTITION_COLUMNS, "quantity"), pa.int32()),
    "discount": pa.float64(),
}

_HEADERS = [
    "Row ID,Order Date,Ship Date,Sales",
    '\ufeff"rowID",shipDate,orderDate,"Note, ""free"""',
    "ROW_ID,Sales,File Path,Order ID",
    "Row ID,row-id,Order Date,Ship Date",
    "%,Año,HTTPServer,",
    'Row"ID,Sales',
    "",
    "Row ID,Order Date,Ship Date,Quantity",
    "Row ID,Order Date,Ship Date",
]
_FIELD_VALUES = [
    ["1", "+2", "-2147483648", "007", ""],
    ["30/11/2018", "2018-02-28", 'a "b", c', "x\r\ny", " ", ""],
    ["2018-02-28", "2020-02-29", ""],
    ["1.5", "NaN", "9223372036854775808", "1e3", ""],
]
_MALFORMED_RECORDS = [
    "",
    ",",
    '"',
    '1,"open,2,3',
    '1,a"b,2,3',
    '1,"a\\"b",2,3',
    "1,2,3,4,5",
    "1,2,3,4\n",
    _HEADERS[0],
]


def write_edge_case_tables(output_dir: Path, rows: int, seed: int = 0) -> str:
    """Write every table to `output_dir`, each with up to `rows` rows, and return the directory path."""
    rng = random.Random(seed)
    raw_columns = ("record_id", "file_path", "loaded_at", *LINE_FIELDS)
    date_types = dict.fromkeys(("order_date", "ship_date"), pa.date32())

    def write_table(
        name: str,
        records: list[dict],
        columns: tuple[str, ...],
        **type_overrides: pa.DataType,
    ) -> None:
        schema = pa.schema(
            [
                (column, {**_TYPES, **type_overrides}.get(column, pa.string()))
                for column in columns
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )

    write_table("raw_lines", _generate_records(rng, _RAW_VALUES, rows), raw_columns)
    write_table(
        "raw_increment", _generate_records(rng, _RAW_VALUES, rows // 10), raw_columns
    )
    evolved_records = _generate_records(rng, _EVOLVED_VALUES, rows // 10)
    write_table(
        "raw_evolved",
        evolved_records,
        ("record_id", *_EVOLVED_VALUES),
        postal_code=pa.int32(),
    )
    write_table(
        "bronze_lines",
        _generate_stored_lines(rng, _BRONZE_VALUES, rows // 3),
        LAYER_COLUMNS,
        **date_types,
    )
    write_table(
        "silver_lines",
        _generate_stored_lines(rng, _SILVER_VALUES, rows),
        LAYER_COLUMNS,
        **date_types,
        sales=pa.float64(),
    )
    csv_files = [
        {
            "file_id": i,
            "feed": "ab"[i % 2],
            "file_path": f"in/{i}.csv",
            "header_text": header,
        }
        | {"loaded_at": rng.choice(_TIMESTAMPS)}
        for i, header in enumerate(_HEADERS[:rows])
    ]
    write_table(
        "csv_files",
        csv_files,
        ("file_id", "feed", "file_path", "loaded_at", "header_text"),
    )
    csv_records = [
        {
            "record_id": i,
            "file_id": rng.randrange(-1, len(_HEADERS) - 1),
            "record_text": _generate_csv_record(rng),
        }
        for i in range(rows)
    ]
    write_table("csv_records", csv_records, ("record_id", "file_id", "record_text"))
    return str(output_dir)


def _generate_lines(
    rng: random.Random, column_values: dict[str, list], num_rows: int
) -> list[dict]:
    """Generate order lines, about 30% of which duplicate an earlier line with at most one value changed."""
    lines: list[dict] = []
    for _ in range(num_rows):
        line = {name: rng.choice(choices) for name, choices in column_values.items()}
        if lines and rng.random() < 0.3:
            changed_column = rng.choice(list(column_values))
            line = {**rng.choice(lines), changed_column: line[changed_column]}
        lines.append(line)
    return lines


def _generate_records(
    rng: random.Random, column_values: dict[str, list], num_rows: int
) -> list[dict]:
    return [
        {**line, "record_id": i}
        for i, line in enumerate(_generate_lines(rng, column_values, num_rows))
    ]


def _generate_stored_lines(
    rng: random.Random, column_values: dict[str, list], num_rows: int
) -> list[dict]:
    def get_partition_values(day: date | None) -> dict[str, int]:
        return dict(zip(DAY_PARTITION_COLUMNS, day.timetuple())) if day else {}

    return [
        {**line, **get_partition_values(line["order_date"])}
        for line in _generate_lines(rng, column_values, num_rows)
    ]


def _generate_csv_record(rng: random.Random) -> str:
    if rng.random() < 0.3:
        return rng.choice(_MALFORMED_RECORDS)
    buffer = io.StringIO()
    quoting = rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
    csv.writer(buffer, quoting=quoting).writerow(
        [rng.choice(values) for values in _FIELD_VALUES]
    )
    return buffer.getvalue().removesuffix("\r\n")
