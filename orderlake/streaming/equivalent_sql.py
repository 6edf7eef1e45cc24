"""Reference DuckDB SQL over the table snapshots, giving each streaming job's expected output after all input.

The bronze and gold customer streams must match the batch jobs, and share their SQL.
"""

from orderlake.functions import equivalent_sql as sql
from orderlake.plans.equivalent_sql import INGESTED_BRONZE

CURRENT_SILVER = f"""
    SELECT * EXCLUDE (file_path, execution_datetime) FROM ({sql.cleaned_lines("bronze_lines")})
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY {sql.LATEST_LINE_ORDERING}) = 1"""

CURRENT_ORDERS = f"""
    SELECT order_id, order_date, {sql.DAY_PARTS_OF_ORDER_DATE}, ship_date, ship_mode, city,
           execution_datetime AS last_updated
    FROM silver_lines
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY {sql.order_by_desc(("execution_datetime", "order_date", "ship_date", "ship_mode", "city"))}) = 1"""

DISTINCT_RECORDS = (
    "SELECT DISTINCT * EXCLUDE (record_id, file_path, loaded_at) FROM raw_lines"
)

DAILY_SALES = f"""
    SELECT order_date, count(*) AS line_count, count({sql.finite_or_null("amount")}) AS priced_lines,
           {sql.sum_revenue("amount")} AS revenue
    FROM (SELECT order_date, {sql.parse_amount("sales")} AS amount FROM ({INGESTED_BRONZE})) GROUP BY 1"""

QUALITY_WINDOWS = """
    SELECT window_start, window_start + INTERVAL 28 DAY AS window_end, count(*) AS total_rows,
           count(*) FILTER (ship_date < order_date) AS ship_before_order,
           count(*) FILTER (sales <= 0) AS non_positive_sales,
           count(*) FILTER (order_id IS NULL OR customer_id IS NULL OR product_id IS NULL) AS null_keys
    FROM (SELECT *, date_trunc('week', execution_datetime)::TIMESTAMP - to_weeks(unnest(range(4))) AS window_start
          FROM silver_lines)
    GROUP BY 1"""
