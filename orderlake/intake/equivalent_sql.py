"""DuckDB reference queries over the table snapshots, defining the expected output of the intake jobs."""

from orderlake.functions import equivalent_sql as sql
from orderlake.schema import DATE_FIELDS, LINE_VALUES

_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'


def _fields(expr: str) -> str:
    return f"""
        CASE WHEN {expr} <> '' AND regexp_full_match({expr} || ',', '({_FIELD_PATTERN},)+') THEN
            [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN regexp_extract_all({expr} || ',', '{_FIELD_PATTERN},', 1)]
        END"""


def _parse_integer(expr: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def _extract_field(column_name: str) -> str:
    expr = f"nullif(fields[list_position(names, '{column_name}')], '')"
    return sql.parse_day_first_date(expr) if column_name in DATE_FIELDS else expr


def _missing_columns(expected_columns: list[str]) -> str:
    return f"coalesce(array_to_string([n FOR n IN {expected_columns} IF NOT list_contains(coalesce(names, []), n)], ','), '')"


_PARSED = rf"""
    WITH files AS (
        SELECT *, [lower(trim(regexp_replace(regexp_replace(n, '([a-z0-9])([A-Z])', '\1_\2', 'g'),
                                             '[^A-Za-z0-9]+', '_', 'g'), '_')) FOR n IN raw_names] AS names,
               (SELECT count(*) FROM csv_records r WHERE r.file_id = f.file_id AND record_text <> '') AS record_count
        FROM (SELECT *, {_fields("bare_header")} AS raw_names
              FROM (SELECT *, regexp_replace(header_text, '^' || chr(65279), '') AS bare_header FROM csv_files)) f),
    columns AS (
        SELECT file_id, generate_subscripts(names, 1)::INT AS column_position, unnest(raw_names) AS raw_name,
               unnest(names) AS column_name
        FROM files),
    records AS (SELECT *, {_fields("record_text")} AS fields FROM csv_records)"""

_HAS_INVALID_NAMES = "(list_contains(names, '') OR list_unique(names) < len(names))"

FILE_SHAPES = f"""{_PARSED}
    SELECT file_id, file_path, coalesce(len(names), 0)::INT AS column_count,
           array_to_string(raw_names, '|') AS column_names, record_count AS row_count
    FROM files"""

HEADER_NAMES = f"""{_PARSED}
    SELECT *, CASE WHEN column_name = '' THEN 'empty'
                   WHEN count(*) OVER (PARTITION BY file_id, column_name) > 1 THEN 'collision' END AS problem
    FROM columns"""

FILE_VALIDATION = f"""{_PARSED}
    SELECT file_id,
           CASE WHEN names IS NULL THEN 'no_header' WHEN {_HAS_INVALID_NAMES} THEN 'bad_names'
                WHEN missing_columns <> '' THEN 'missing_columns' WHEN record_count = 0 THEN 'no_records'
                ELSE 'accepted' END AS verdict,
           missing_columns, skipped_checks, record_count
    FROM (SELECT *, {_missing_columns(["order_date", "row_id", "ship_date"])} AS missing_columns,
                 {_missing_columns(["customer_id", "order_id", "product_id", "sales"])} AS skipped_checks FROM files)"""

SCHEMA_DRIFT = f"""{_PARSED},
    steps AS (
        SELECT file_id, feed, names, lag(file_id) OVER arrival AS previous_file_id, lag(names) OVER arrival AS previous
        FROM files WHERE names IS NOT NULL WINDOW arrival AS (PARTITION BY feed ORDER BY loaded_at, file_id))
    SELECT DISTINCT file_id, column_name, feed, previous_file_id,
           if(list_contains(names, column_name), 'added', 'removed') AS change_type
    FROM (SELECT *, unnest(names || previous) AS column_name FROM steps)
    WHERE column_name <> '' AND list_contains(names, column_name) <> list_contains(previous, column_name)"""

COMBINED_FILES = f"""{_PARSED}
    SELECT record_id, file_path, {_parse_integer(_extract_field("row_id"), "BIGINT")} AS row_id,
           {", ".join(f"{_extract_field(name)} AS {name}" for name in (*LINE_VALUES, "quantity", "discount"))}
    FROM records JOIN files USING (file_id) WHERE fields IS NOT NULL AND NOT {_HAS_INVALID_NAMES}"""

MALFORMED_RECORDS = f"""{_PARSED}
    SELECT record_id, file_id,
           CASE WHEN names IS NULL THEN 'no_header' WHEN record_text = '' THEN 'empty'
                WHEN fields IS NULL THEN 'bad_quoting' WHEN record_text = bare_header THEN 'repeated_header'
                WHEN len(fields) < len(names) THEN 'too_few_fields'
                WHEN len(fields) > len(names) THEN 'too_many_fields' END AS reason,
           len(names)::INT AS expected_fields, len(fields)::INT AS found_fields, record_text
    FROM records LEFT JOIN files USING (file_id) WHERE reason IS NOT NULL"""

COLUMN_TYPES = rf"""{_PARSED},
    cells AS (
        SELECT file_id, generate_subscripts(fields, 1) AS column_position, unnest(fields) AS v
        FROM records JOIN files USING (file_id) WHERE len(fields) = len(names))
    SELECT file_id, columns.column_position, raw_name,
           CASE WHEN bool_and({_parse_integer("v", "INT")} IS NOT NULL) THEN 'int'
                WHEN bool_and({_parse_integer("v", "BIGINT")} IS NOT NULL) THEN 'bigint'
                WHEN bool_and(regexp_full_match(v, '{sql.NUMBER_PATTERN}|NaN')) THEN 'double'
                WHEN bool_and(regexp_full_match(v, '\d\d\d\d-\d\d-\d\d') AND try_cast(v AS DATE) IS NOT NULL)
                    THEN 'date'
                WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean' ELSE 'string' END AS inferred_type,
           count(v) AS value_count
    FROM columns LEFT JOIN (FROM cells WHERE v <> '') USING (file_id, column_position) GROUP BY 1, 2, 3"""
