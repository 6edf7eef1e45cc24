"""DuckDB reference queries that compute the expected output of the lake's jobs from the table snapshots."""

from orderlake.functions import equivalent_sql as sql
from orderlake.intake.equivalent_sql import (
    FILE_VALIDATION,
    MALFORMED_RECORDS,
    COMBINED_FILES,
)
from orderlake.schema import LAYER_COLUMNS, LINE_VALUES

_BRONZE_DEDUP_CLAUSE = f"""
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY {sql.order_by_desc(("execution_datetime", "record_id", *LAYER_COLUMNS))}) = 1"""


def _merged_silver_sql(bronze: str) -> str:
    return f"""
        SELECT * EXCLUDE (file_path, execution_datetime, side)
        FROM (SELECT *, 1 AS side FROM ({sql.cleaned_lines(bronze)}) UNION ALL SELECT *, 0 FROM silver_lines)
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY side DESC, {sql.LATEST_LINE_ORDERING}) = 1"""


INGESTED_BRONZE = f"SELECT * EXCLUDE (record_id) FROM ({sql.bronze_rows('raw_lines')}) {_BRONZE_DEDUP_CLAUSE}"

MERGED_BRONZE = f"""
    SELECT * EXCLUDE (record_id)
    FROM (SELECT * FROM bronze_lines UNION ALL BY NAME {sql.bronze_rows("raw_increment")}) {_BRONZE_DEDUP_CLAUSE}"""

_EVOLVED_DELIVERY = f"""
    WITH old_layout AS (
        SELECT * REPLACE (postal_code::VARCHAR AS postal_code), NULL::VARCHAR AS state FROM raw_evolved),
    incoming AS (
        SELECT typed.*, nullif(channel, '') AS channel, quantity, discount
        FROM ({sql.bronze_rows("old_layout")}) typed JOIN raw_evolved USING (record_id))"""

EVOLVED_BRONZE = f"""{_EVOLVED_DELIVERY}
    SELECT * EXCLUDE (record_id) FROM (FROM bronze_lines UNION ALL BY NAME FROM incoming) {_BRONZE_DEDUP_CLAUSE}"""

BRONZE_WITH_INFERRED_TYPES = f"{_EVOLVED_DELIVERY} SELECT * EXCLUDE (record_id, state) FROM incoming {_BRONZE_DEDUP_CLAUSE}"

SCREENED_BRONZE = f"""
    SELECT {", ".join(LAYER_COLUMNS)}
    FROM (SELECT lines.*, loaded_at AS execution_datetime, {sql.DAY_PARTS_OF_ORDER_DATE}
          FROM ({COMBINED_FILES}) lines ANTI JOIN ({MALFORMED_RECORDS}) USING (record_id)
          JOIN csv_records USING (record_id) JOIN csv_files USING (file_id) JOIN ({FILE_VALIDATION}) USING (file_id)
          WHERE verdict = 'accepted') {_BRONZE_DEDUP_CLAUSE}"""

RELOADED_DAYS = f"""
    WITH sides AS (
        SELECT *, false AS replaced FROM bronze_lines
        UNION ALL BY NAME SELECT *, true AS replaced FROM ({sql.bronze_rows("raw_increment")}))
    SELECT order_year, order_month, order_day, replaced, count(*) AS row_count, count(DISTINCT row_id) AS key_count
    FROM (FROM sides QUALIFY replaced = max(replaced) OVER (PARTITION BY order_year, order_month, order_day))
    GROUP BY ALL"""

REBUILT_SILVER = f"""
    SELECT * EXCLUDE (file_path, execution_datetime) FROM ({sql.cleaned_lines("bronze_lines")})
    QUALIFY row_number() OVER (PARTITION BY row_id, order_id ORDER BY {sql.LATEST_LINE_ORDERING}) = 1"""

MERGED_SILVER = _merged_silver_sql("bronze_lines")

LAST_MONTH_LINES = f"""
    SELECT * REPLACE ({sql.DAY_PARTS_OF_ORDER_DATE}) FROM silver_lines
    WHERE order_date BETWEEN DATE '2018-11-30' AND DATE '2018-12-30'"""

_ORDER_VALUES = (
    "order_date",
    "ship_date",
    "ship_mode",
    "city",
    "order_year",
    "order_month",
    "order_day",
)

ORDER_SALES = f"""
    SELECT order_id, order_date, order_year, order_month, order_day, ship_date, ship_mode, city FROM silver_lines
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY execution_datetime DESC, {sql.order_by_desc(_ORDER_VALUES)}) = 1"""

CUSTOMER_ORDERS = sql.gold_customers("silver_lines")

CHANGED_CUSTOMER_ORDERS = f"""
    WITH earlier AS (FROM silver_lines WHERE execution_datetime < (SELECT max(execution_datetime) FROM silver_lines)),
    before AS ({sql.gold_customers("earlier")}),
    changed AS (({CUSTOMER_ORDERS}) EXCEPT FROM before)
    SELECT *, CASE WHEN EXISTS (
            FROM before b
            WHERE [b.customer_id, b.customer_first_name, b.customer_last_name, b.segment, b.country]
                IS NOT DISTINCT FROM [c.customer_id, c.customer_first_name, c.customer_last_name, c.segment, c.country]
        ) THEN 'update' ELSE 'insert' END AS change_type
    FROM changed c"""

CUSTOMER_ORDERS_AFTER_FIRST_RUN = f"""
    WITH bronze AS ({INGESTED_BRONZE}), silver AS ({sql.cleaned_lines("bronze")}) {sql.gold_customers("silver")}"""

CUSTOMER_ORDERS_AFTER_NEXT_RUN = f"""
    WITH bronze AS ({MERGED_BRONZE}), silver AS ({_merged_silver_sql("bronze")}) {sql.gold_customers("silver")}"""

SILVER_AFTER_WITHDRAWAL = f"""
    WITH other_loads AS (FROM raw_lines WHERE loaded_at::DATE <> DATE '2018-12-01'),
    bronze AS (FROM ({sql.bronze_rows("other_loads")}) {_BRONZE_DEDUP_CLAUSE})
    SELECT before.row_id,
           CASE WHEN before.execution_datetime::DATE <> DATE '2018-12-01' THEN 'kept'
                WHEN after.record_id IS NOT NULL THEN 'restored' ELSE 'removed' END AS action,
           {", ".join(f"after.{name}" for name in LINE_VALUES)}
    FROM ({INGESTED_BRONZE}) before
    LEFT JOIN ({sql.cleaned_lines("bronze")}) after ON after.row_id IS NOT DISTINCT FROM before.row_id"""

LAYERS_AFTER_ERASURE = f"""
    WITH layers AS (
        SELECT 'raw' AS layer, * REPLACE ({sql.parse_day_first_date("order_date")} AS order_date) FROM raw_lines
        UNION ALL BY NAME SELECT 'bronze' AS layer, * FROM bronze_lines
        UNION ALL BY NAME SELECT 'silver' AS layer, * EXCLUDE (sales) FROM silver_lines)
    SELECT layer, row_id, order_id, order_date, if(dormant, NULL, customer_id) AS customer_id,
           if(dormant, NULL, customer_name) AS customer_name, if(dormant, NULL, postal_code) AS postal_code
    FROM (SELECT *, trim(customer_id, ' ') <> ''
                    AND max(order_date) OVER (PARTITION BY customer_id) < DATE '2017-12-30' AS dormant FROM layers)"""

EXPORTED_SILVER = "SELECT {} FROM silver_lines".format(
    ", ".join(
        f"CASE WHEN {name}::VARCHAR <> '' THEN {name} END AS {name}"
        for name in LAYER_COLUMNS
    )
)

EXPORT_SHAPES = f"""
    SELECT 'bronze' AS layer, count(*) AS row_count, 22 AS column_count FROM bronze_lines
    UNION ALL SELECT 'silver', count(*), 22 FROM silver_lines
    UNION ALL SELECT 'gold_sales', count(*), 10 FROM ({ORDER_SALES})
    UNION ALL SELECT 'gold_customers', count(*), 11 FROM ({CUSTOMER_ORDERS})"""

LAYER_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, '{name}' AS column_name, {position} AS column_position,
           CASE typeof(min({name})) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(typeof(min({name}))) END AS data_type,
           count(*) AS row_count, 22 AS column_count, count(*) FILTER ({name} IS NULL) AS null_count
    FROM {layer}_lines"""
    for layer in ("bronze", "silver")
    for position, name in enumerate(LAYER_COLUMNS, start=1)
)
