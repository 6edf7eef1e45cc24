"""DuckDB reference queries over the table snapshots, defining the expected output of quality reports and audits."""

from orderlake.functions import equivalent_sql as sql
from orderlake.plans.equivalent_sql import CUSTOMER_ORDERS, ORDER_SALES
from orderlake.schema import CRITICAL_FIELDS, DATE_FIELDS, ID_FIELDS, LINE_VALUES

_DUPLICATE_ROW_COUNT = "count(*) - count(DISTINCT row_id)"
_ORDER_DATE = sql.parse_day_first_date("order_date")
_LATEST_RECORD_WINDOW = "PARTITION BY row_id ORDER BY loaded_at DESC, record_id DESC"
_LATEST_INCOMING = f"""
    FROM ({sql.bronze_rows("raw_increment")})
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY execution_datetime DESC, record_id DESC) = 1"""


def _missing_count_sql(name: str) -> str:
    return f"count(*) FILTER ({name} IS NULL OR {name} = '' OR lower(trim({name}, ' ')) = 'nan')"


def _build_report_sql(
    layer: str, table: str, checks: list[tuple[str, str, str]]
) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{layer}' AS layer, '{check}' AS check_name, '{column}' AS column_name, {failures} AS failed_rows,
                   count(*) AS total_rows, {failures} = 0 AS passed FROM {table}"""
        for check, column, failures in checks
    )


def _null_key_check(name: str) -> tuple[str, str, str]:
    return "null_key", name, f"count(*) FILTER ({name} IS NULL)"


def _build_gold_report_sql(table: str, key: str) -> str:
    duplicate_count_sql = f"(SELECT count(*) FROM (SELECT {key} FROM {table} GROUP BY 1 HAVING count(*) > 1))"
    return _build_report_sql(
        table,
        table,
        [("duplicate_key", key, duplicate_count_sql), _null_key_check(key)],
    )


BRONZE_CHECKS = _build_report_sql(
    "bronze",
    "raw_lines",
    [("duplicate_key", "row_id", _DUPLICATE_ROW_COUNT), _null_key_check("row_id")]
    + [("missing_value", name, _missing_count_sql(name)) for name in CRITICAL_FIELDS],
)

SILVER_CHECKS = _build_report_sql(
    "silver",
    "silver_lines",
    [
        ("ship_before_order", "ship_date", "count(*) FILTER (ship_date < order_date)"),
        ("non_positive_sales", "sales", "count(*) FILTER (sales <= 0)"),
        *map(_null_key_check, ID_FIELDS),
    ],
)

GOLD_CHECKS = f"""
    WITH gold_sales AS ({ORDER_SALES}), gold_customers AS ({CUSTOMER_ORDERS})
    {_build_gold_report_sql("gold_sales", "order_id")} UNION ALL {_build_gold_report_sql("gold_customers", "customer_id")}"""

INVALID_LINES = """
    SELECT row_id, order_id, customer_id, product_id, order_date, ship_date, sales, file_path,
           concat_ws(',', if(ship_date < order_date, 'ship_before_order', NULL),
                     if(sales <= 0, 'non_positive_sales', NULL), if(order_id IS NULL, 'null_order_id', NULL),
                     if(customer_id IS NULL, 'null_customer_id', NULL),
                     if(product_id IS NULL, 'null_product_id', NULL)) AS reasons
    FROM silver_lines WHERE reasons <> ''"""

DATE_PARSE_OUTCOMES = rf"""
    SELECT file_path, column_name,
           CASE WHEN coalesce(trim(text, ' '), '') = '' THEN 'missing'
                WHEN {sql.parse_day_first_date("text")} IS NOT NULL THEN 'parsed'
                WHEN regexp_full_match(text, '\d\d/\d\d/\d\d\d\d') THEN 'impossible'
                WHEN regexp_full_match(text, '\d\d?/\d\d?/\d\d\d\d') THEN 'unpadded'
                WHEN regexp_full_match(text, '\d\d\d\d-\d\d-\d\d') THEN 'iso' ELSE 'other' END AS outcome,
           count(*) AS record_count, min(text) AS example
    FROM (SELECT file_path, 'order_date' AS column_name, order_date AS text FROM raw_lines
          UNION ALL SELECT file_path, 'ship_date', ship_date FROM raw_lines)
    GROUP BY ALL"""

AMOUNT_CAST_OUTCOMES = rf"""
    SELECT file_path,
           CASE WHEN coalesce(text, '') = '' THEN 'missing'
                WHEN NOT regexp_full_match(text, '(?i){sql.NUMBER_PATTERN}|nan|[+-]?inf(inity)?') THEN 'unreadable'
                WHEN number > 0 THEN 'positive' WHEN number = 0 THEN 'zero' WHEN number < 0 THEN 'negative'
                ELSE 'not_finite' END AS outcome,
           count(*) AS row_count, sum(number) AS total_sales
    FROM (SELECT file_path, regexp_replace(sales, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS text,
                 {sql.finite_or_null(sql.parse_amount("sales"))} AS number FROM bronze_lines)
    GROUP BY ALL"""

CLEANING_EFFECTS = " UNION ALL ".join(
    rf"""
    SELECT '{name}' AS column_name, count(*) FILTER (cleaned <> original) AS changed_rows,
           count(*) FILTER (regexp_matches(original, '[,\t\r\n]')) AS scrubbed_rows,
           count(*) FILTER (cleaned LIKE ' %' OR cleaned LIKE '% ') AS still_padded_rows,
           count(DISTINCT original) AS distinct_before, count(DISTINCT cleaned) AS distinct_after
    FROM (SELECT {name} AS original, {sql.standardise_text(name)} AS cleaned FROM bronze_lines)"""
    for name in LINE_VALUES
    if name not in (*DATE_FIELDS, "sales")
)

AMOUNT_OUTLIERS = """
    WITH priced AS (FROM silver_lines WHERE sales > 0 AND isfinite(sales)),
    medians AS (
        SELECT product_id, list_sort(list(sales))[(count(*) + 1) // 2] AS median_sales
        FROM priced GROUP BY 1 HAVING count(*) >= 10)
    SELECT row_id, order_id, product_id, sales, median_sales, sales / median_sales AS ratio
    FROM priced JOIN medians USING (product_id) WHERE sales > 20 * median_sales"""

DUPLICATE_KEYS = f"""
    SELECT row_id, count(*) AS row_count, count(DISTINCT row({", ".join(LINE_VALUES)})) AS version_count,
           count(DISTINCT [order_id]) AS order_count, count(DISTINCT [order_date]) AS day_count,
           min(execution_datetime) AS first_stored, max(execution_datetime) AS last_stored
    FROM bronze_lines GROUP BY 1 HAVING count(*) > 1"""

KEY_GAPS = """
    SELECT lag(row_id) OVER (ORDER BY row_id) + 1 AS gap_start, row_id - 1 AS gap_end,
           gap_end - gap_start + 1 AS missing_ids
    FROM (SELECT row_id FROM bronze_lines UNION SELECT row_id FROM silver_lines) WHERE row_id IS NOT NULL
    QUALIFY gap_start <= gap_end"""

ORDER_CONFLICTS = " UNION ALL ".join(
    f"""
    SELECT order_id, '{name}' AS column_name, count(*) AS value_count, sum(n)::BIGINT AS line_count,
           max(n) AS majority_lines
    FROM (SELECT order_id, {name}, count(*) AS n FROM silver_lines WHERE order_id IS NOT NULL GROUP BY ALL)
    GROUP BY 1 HAVING count(*) > 1"""
    for name in ("order_date", "ship_date", "ship_mode", "city", "customer_id")
)

_LATEST_AMOUNT_FILTER = f"""
    WHERE row_id IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY {sql.order_by_desc(("execution_datetime", "order_date", "amount"))}) = 1"""

LAYER_RECONCILIATION = f"""
    WITH b AS (
        SELECT row_id, order_date, {sql.finite_or_null(sql.parse_amount("sales"))} AS amount FROM bronze_lines {_LATEST_AMOUNT_FILTER}),
    s AS (SELECT row_id, order_date, {sql.finite_or_null("sales")} AS amount FROM silver_lines {_LATEST_AMOUNT_FILTER})
    SELECT if(b.row_id IS NULL, s.order_date, b.order_date) AS order_date,
           CASE WHEN s.row_id IS NULL THEN 'bronze_only' WHEN b.row_id IS NULL THEN 'silver_only'
                WHEN b.order_date IS DISTINCT FROM s.order_date THEN 'date_differs'
                WHEN b.amount IS DISTINCT FROM s.amount THEN 'amount_differs' ELSE 'equal' END AS status,
           count(*) AS line_count, {sql.sum_revenue("b.amount")} AS bronze_sales, {sql.sum_revenue("s.amount")} AS silver_sales
    FROM b FULL JOIN s ON b.row_id = s.row_id GROUP BY 1, 2"""

_LOAD_CHECKS = " UNION ALL ".join(
    f"""SELECT loaded_at, '{check}' AS check_name, {failures} AS failed_rows, count(*) AS total_rows
        FROM raw_lines GROUP BY 1"""
    for check, failures in (
        ("duplicate_row_id", _DUPLICATE_ROW_COUNT),
        *((f"missing_{name}", _missing_count_sql(name)) for name in CRITICAL_FIELDS),
        *(
            (
                f"unreadable_{name}",
                f"count(*) - count({sql.parse_day_first_date(name)})",
            )
            for name in DATE_FIELDS
        ),
    )
)

QUALITY_TREND = f"""
    SELECT *, failed_rows / total_rows AS failure_rate,
           lag(failed_rows / total_rows) OVER (PARTITION BY check_name ORDER BY loaded_at) AS previous_rate
    FROM ({_LOAD_CHECKS})"""

LATE_ARRIVALS = f"""
    WITH loads AS (SELECT loaded_at, lag(loaded_at::DATE) OVER (ORDER BY loaded_at) AS due FROM raw_lines GROUP BY 1),
    firsts AS (
        SELECT row_id, loaded_at, {_ORDER_DATE} AS ordered FROM raw_lines WHERE row_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at, record_id) = 1)
    SELECT loaded_at, count(row_id) AS new_lines, count(*) FILTER (ordered < due) AS late_lines,
           count(DISTINCT ordered) FILTER (ordered < due) AS reopened_days,
           (max(loaded_at::DATE - ordered) FILTER (ordered < due))::INT AS max_days_late
    FROM loads LEFT JOIN firsts USING (loaded_at) GROUP BY 1"""

FILE_LINEAGE = f"""
    SELECT file_path, max(loaded_at) AS last_loaded_at, count(*) AS record_count,
           count(*) FILTER (place = 1) AS surviving_rows,
           count(*) FILTER (place > 1 AND winner = file_path) AS superseded_in_file,
           count(*) FILTER (winner <> file_path) AS superseded_elsewhere
    FROM (SELECT *, row_number() OVER ({_LATEST_RECORD_WINDOW}) AS place,
                 first_value(file_path) OVER ({_LATEST_RECORD_WINDOW}) AS winner FROM raw_lines)
    GROUP BY 1"""

_CONTENT = "[{}]".format(", ".join(f"coalesce({name}, '')" for name in LINE_VALUES))

VERSION_HISTORY = f"""
    WITH per_load AS (
        FROM raw_lines WHERE row_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY row_id, loaded_at ORDER BY record_id DESC) = 1),
    starts AS (
        FROM per_load
        QUALIFY {_CONTENT} IS DISTINCT FROM lag({_CONTENT}) OVER (PARTITION BY row_id ORDER BY loaded_at))
    SELECT row_id, (row_number() OVER by_load)::INT AS version_no, record_id, order_id, sales, loaded_at AS valid_from,
           lead(loaded_at) OVER by_load AS valid_to, valid_to IS NULL AS is_current
    FROM starts WINDOW by_load AS (PARTITION BY row_id ORDER BY loaded_at)"""

MONTHLY_SALES_AS_OF_LOADS = f"""
    WITH kept AS (
        SELECT as_of, loaded_at, date_trunc('month', {_ORDER_DATE})::DATE AS month_start,
               {sql.parse_amount("sales")} AS amount
        FROM raw_lines JOIN (SELECT DISTINCT loaded_at AS as_of FROM raw_lines) ON loaded_at <= as_of
        QUALIFY row_number() OVER (PARTITION BY as_of, row_id ORDER BY loaded_at DESC, record_id DESC) = 1)
    SELECT as_of, month_start, count(*) AS line_count, {sql.sum_revenue("amount")} AS revenue,
           count(*) FILTER (loaded_at = as_of) AS fresh_lines
    FROM kept GROUP BY 1, 2"""

_CHANGED_COLUMNS = "concat_ws(',', {})".format(
    ", ".join(
        f"if(coalesce(i.{name}::VARCHAR, '') <> coalesce(s.{name}::VARCHAR, ''), '{name}', NULL)"
        for name in LINE_VALUES
    )
)

CHANGE_FEED = f"""
    WITH i AS ({_LATEST_INCOMING}),
    s AS (FROM bronze_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY {sql.LATEST_LINE_ORDERING}) = 1)
    SELECT i.row_id, record_id,
           CASE WHEN s.file_path IS NULL THEN 'insert' WHEN i.execution_datetime < s.execution_datetime THEN 'stale'
                WHEN {_CHANGED_COLUMNS} = '' THEN 'unchanged' ELSE 'update' END AS action,
           if(action = 'update', {_CHANGED_COLUMNS}, NULL) AS changed_columns,
           s.order_date AS old_order_date, i.order_date AS new_order_date
    FROM i LEFT JOIN s ON i.row_id IS NOT DISTINCT FROM s.row_id"""

PARTITION_IMPACT = f"""
    WITH i AS ({_LATEST_INCOMING}),
    s AS (FROM bronze_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY {sql.LATEST_LINE_ORDERING}) = 1),
    applied AS (
        FROM i ANTI JOIN s ON i.row_id IS NOT DISTINCT FROM s.row_id AND i.execution_datetime < s.execution_datetime),
    effects AS (
        SELECT order_date, 'before' AS effect FROM s
        UNION ALL SELECT order_date, 'removed' FROM s SEMI JOIN applied ON applied.row_id IS NOT DISTINCT FROM s.row_id
        UNION ALL SELECT order_date, 'added' FROM applied)
    SELECT order_date, count(*) FILTER (effect = 'before') AS rows_before,
           count(*) FILTER (effect = 'removed') AS rows_removed, count(*) FILTER (effect = 'added') AS rows_added,
           rows_before - rows_removed + rows_added AS rows_after,
           CASE WHEN rows_before = 0 THEN 'new' WHEN rows_after = 0 THEN 'emptied'
                WHEN rows_removed + rows_added > 0 THEN 'changed' ELSE 'untouched' END AS status
    FROM effects GROUP BY 1"""

_SALES_RULES = [
    (
        "missing_key",
        "order_id",
        "(SELECT count(*) FROM (FROM orders EXCEPT SELECT order_id FROM gold_sales))",
    ),
    (
        "unknown_key",
        "order_id",
        "(SELECT count(*) FROM (SELECT order_id FROM gold_sales EXCEPT FROM orders))",
    ),
    ("duplicate_key", "order_id", "count(*) - count(DISTINCT [order_id])"),
    (
        "stale_values",
        "order_id",
        """(SELECT count(*) FROM (SELECT order_id, order_date, ship_date, ship_mode, city FROM gold_sales
            EXCEPT SELECT order_id, order_date, ship_date, ship_mode, city FROM silver_lines))""",
    ),
    (
        "wrong_partition",
        "order_date",
        """count(*) FILTER ([order_year, order_month, order_day]
            IS DISTINCT FROM [year(order_date), month(order_date), day(order_date)])""",
    ),
    ("ship_before_order", "ship_date", "count(*) FILTER (ship_date < order_date)"),
]

_CUSTOMER_RULES = [
    ("windows_not_nested", "customer_id", "count(*) FILTER (NOT nested)"),
    ("orders_lost", "orders_all_time", "count(*) FILTER (published < placed)"),
    ("orders_counted_twice", "orders_all_time", "count(*) FILTER (published > placed)"),
    *(("stale_count", f"orders_{name}", "0::BIGINT") for name in sql.WINDOW_STARTS),
]

GOLD_CONSISTENCY = f"""
    WITH gold_sales AS ({ORDER_SALES}), orders AS (SELECT order_id FROM silver_lines),
    accounts AS (
        SELECT sum(orders_all_time) AS published,
               bool_and(orders_last_month <= orders_last_6_months AND orders_last_6_months <= orders_last_12_months
                        AND orders_last_12_months <= orders_all_time) AS nested,
               (SELECT count(DISTINCT order_id) FROM silver_lines s
                WHERE s.customer_id IS NOT DISTINCT FROM g.customer_id) AS placed
        FROM ({CUSTOMER_ORDERS}) g GROUP BY customer_id)
    {_build_report_sql("gold_sales", "gold_sales", _SALES_RULES)}
    UNION ALL {_build_report_sql("gold_customers", "accounts", _CUSTOMER_RULES)}"""

_LINES_AS_OF_REFERENCE_DATE = """
    (SELECT * REPLACE (if(order_date <= '2018-12-30', order_date, NULL) AS order_date) FROM silver_lines)"""

FUTURE_ORDER_COUNTS = f"""
    SELECT customer_id, customer_first_name, customer_last_name, segment, country,
           {", ".join(f"sum(side * orders_{name})::BIGINT AS future_{name}" for name in sql.WINDOW_STARTS)}
    FROM (SELECT *, 1 AS side FROM ({CUSTOMER_ORDERS})
          UNION ALL SELECT *, -1 FROM ({sql.gold_customers(_LINES_AS_OF_REFERENCE_DATE)}))
    GROUP BY ALL HAVING future_last_month > 0"""

RECOVERED_ORDER_DATES = rf"""
    WITH records AS (
        SELECT *, {_ORDER_DATE} AS parsed,
               regexp_extract(order_date, '^\s*(\d\d?/\d\d?/\d{{4}}|\d{{4}}-\d\d-\d\d)([ T]\d\d?:\d\d(:\d\d)?)?\s*$', 1)
                   AS day_text
        FROM raw_lines),
    order_days AS (
        SELECT order_id, parsed AS usual
        FROM records WHERE parsed IS NOT NULL AND trim(order_id, ' ') <> '' GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, parsed) = 1),
    undated AS (
        SELECT *, try_strptime(day_text, ['%d/%m/%Y', '%Y-%m-%d'])::DATE AS any_year,
               if(year(any_year) > 0, any_year, NULL) AS reread
        FROM records WHERE parsed IS NULL)
    SELECT record_id, row_id, order_id, order_date, coalesce(reread, usual) AS recovered_date,
           CASE WHEN reread IS NOT NULL THEN 'other_format' WHEN usual IS NOT NULL THEN 'same_order' END AS method
    FROM undated LEFT JOIN order_days USING (order_id)"""

SPELLING_VARIANTS = r"""
    WITH spellings AS (
        SELECT column_name, spelling, count(*) AS line_count,
               trim(regexp_replace(lower(spelling), '[\t-\r\pZ]+', ' ', 'g'), ' ') AS folded
        FROM (UNPIVOT (SELECT ship_mode, segment, country, state, city, category, sub_category FROM silver_lines)
              ON COLUMNS(*) INTO NAME column_name VALUE spelling)
        GROUP BY 1, 2)
    SELECT column_name, spelling, line_count,
           first_value(spelling) OVER (PARTITION BY column_name, folded ORDER BY line_count DESC, spelling) AS standard
    FROM spellings WHERE folded <> '' QUALIFY spelling <> standard"""

PADDED_POSTAL_CODES = """
    WITH codes AS (
        SELECT country, city, postal_code, count(*) AS line_count FROM silver_lines
        WHERE trim(country, ' ') <> '' AND regexp_full_match(postal_code, '[0-9]+') GROUP BY ALL),
    widths AS (
        SELECT country, length(postal_code)::INT AS width FROM codes GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY country ORDER BY sum(line_count) DESC, width) = 1),
    padded AS (
        SELECT codes.*, lpad(postal_code, width, '0') AS repaired_code
        FROM codes JOIN widths USING (country) WHERE length(postal_code) < width)
    SELECT *, EXISTS (FROM codes c WHERE c.country = p.country AND c.city IS NOT DISTINCT FROM p.city
                      AND c.postal_code = p.repaired_code) AS seen_in_city
    FROM padded p"""
