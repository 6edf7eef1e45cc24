"""DuckDB reference queries for the reports on `silver_lines`. Approximate results are checked against exact values."""

from orderlake.functions import equivalent_sql as sql
from orderlake.schema import LAYER_COLUMNS

_ORDERS = """
    SELECT customer_id, order_id, min(order_date) AS ordered FROM silver_lines
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2"""
_BASKETS = """
    SELECT DISTINCT order_id, product_id FROM silver_lines
    WHERE trim(order_id, ' ') <> '' AND trim(product_id, ' ') <> ''"""
_MONTH_START = "date_trunc('month', order_date)::DATE AS month_start"


def _order_counts_as_of(date_column: str) -> str:
    return f"""
        count(*) FILTER (ordered >= {date_column} - 30) AS orders_last_month,
        count(*) FILTER (ordered >= {date_column} - 180) AS orders_last_6_months,
        count(*) FILTER (ordered >= {date_column} - 365) AS orders_last_12_months, count(*) AS orders_all_time"""


def _latest_non_blank(name: str) -> str:
    return f"first({name} ORDER BY order_date DESC NULLS LAST, {name} DESC) FILTER (trim({name}, ' ') <> '') AS {name}"


def _quintile_score(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INT"


RECENCY_SNAPSHOTS = f"""
    SELECT reference_date, customer_id, {_order_counts_as_of("reference_date")}
    FROM ({_ORDERS}) JOIN (SELECT last_day(make_date(2018, m, 1)) AS reference_date FROM range(1, 13) months(m))
        ON ordered <= reference_date
    GROUP BY 1, 2"""

ROLLING_ORDERS = f"""
    WITH orders AS ({_ORDERS}), days AS (SELECT DISTINCT customer_id, ordered AS order_date FROM orders)
    SELECT customer_id, order_date, count(*) FILTER (ordered = order_date) AS orders_that_day,
           {_order_counts_as_of("order_date")},
           (order_date - max(ordered) FILTER (ordered < order_date))::INT AS days_since_previous
    FROM days JOIN orders USING (customer_id) WHERE ordered <= order_date GROUP BY 1, 2"""

MARKET_RECENCY = f"""
    SELECT ['segment_country', 'segment', 'country', 'total'][grouping(segment, country) + 1] AS grouping_level,
           segment, country, {sql.window_counts("order_id", "orders")}, {sql.window_counts("customer_id", "customers")}
    FROM silver_lines GROUP BY CUBE (segment, country) HAVING count(*) > 0"""

MASTER_RECORDS = f"""
    SELECT customer_id, {_latest_non_blank("customer_name")}, {_latest_non_blank("segment")}, {_latest_non_blank("country")},
           count(DISTINCT customer_name) FILTER (trim(customer_name, ' ') <> '') AS name_variants,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           count(DISTINCT order_id) AS order_count
    FROM silver_lines WHERE customer_id IS NOT NULL GROUP BY 1"""

SPLIT_NAMES = """
    SELECT customer_name, pieces[1] AS customer_first_name, pieces[2] AS customer_last_name,
           if(len(pieces) > 2, array_to_string(pieces[3:], ' '), NULL) AS lost_text,
           count(DISTINCT customer_id) AS customer_count
    FROM (SELECT *, string_split(customer_name, ' ') AS pieces FROM silver_lines) GROUP BY ALL"""

ATTRIBUTE_HISTORY = """
    WITH days AS (
        SELECT customer_id, order_date, segment, country FROM silver_lines
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND segment <> '' AND country <> '' GROUP BY 1, 2, 3, 4
        QUALIFY row_number() OVER (
            PARTITION BY customer_id, order_date ORDER BY count(*) DESC, segment DESC, country DESC) = 1),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date)
                  - row_number() OVER (PARTITION BY customer_id, segment, country ORDER BY order_date) AS island
        FROM days)
    SELECT customer_id, min(order_date) AS valid_from,
           lead(min(order_date)) OVER (PARTITION BY customer_id ORDER BY min(order_date)) AS valid_to,
           segment, country, count(*) AS order_days
    FROM islands GROUP BY customer_id, segment, country, island"""

RFM_SCORES = f"""
    SELECT *, {_quintile_score("recency_days DESC")} AS recency_score, {_quintile_score("order_count")} AS frequency_score,
           {_quintile_score("revenue")} AS monetary_score
    FROM (SELECT customer_id, (DATE '2018-12-30' - max(order_date))::INT AS recency_days,
                 count(DISTINCT order_id) AS order_count, {sql.sum_revenue()} AS revenue
          FROM silver_lines
          WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date <= DATE '2018-12-30' GROUP BY 1)"""

COHORT_RETENTION = f"""
    WITH orders AS ({_ORDERS}),
    members AS (SELECT customer_id, date_trunc('month', min(ordered))::DATE AS cohort_month FROM orders GROUP BY 1),
    sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY 1)
    SELECT cohort_month, date_diff('month', cohort_month, ordered)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
    FROM orders JOIN members USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2, 4"""

REVENUE_CONCENTRATION = f"""
    SELECT *, row_number() OVER ranking AS revenue_rank, revenue / sum(revenue) OVER () AS revenue_share,
           sum(revenue) OVER ranking / sum(revenue) OVER () AS cumulative_share
    FROM (SELECT customer_id, {sql.sum_revenue()} AS revenue FROM silver_lines WHERE customer_id IS NOT NULL GROUP BY 1)
    WHERE revenue > 0 WINDOW ranking AS (ORDER BY revenue DESC, customer_id)"""

IDENTITY_CLUSTERS = """
    WITH RECURSIVE clues AS (
        SELECT DISTINCT customer_id, regexp_replace(trim(lower(customer_name), ' '), ' +', ' ', 'g') AS name,
               regexp_replace(trim(lower(postal_code), ' '), ' +', ' ', 'g') AS code
        FROM silver_lines WHERE trim(customer_id, ' ') <> ''),
    links AS (
        SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
        FROM clues a JOIN clues b USING (name, code) WHERE name <> '' AND code <> ''),
    reach(customer_id, here) AS (
        SELECT customer_id, customer_id FROM clues UNION SELECT customer_id, there FROM reach JOIN links USING (here))
    SELECT customer_id, min(here) AS cluster_id, count(DISTINCT here) AS cluster_size FROM reach GROUP BY 1"""

ORDER_TOTALS = f"""
    SELECT order_id, min(order_date) AS order_date, max(ship_date) AS ship_date, count(*) AS line_count,
           count(DISTINCT product_id) AS product_count, {sql.sum_revenue()} AS revenue,
           count(*) - count({sql.finite_or_null("sales")}) AS unpriced_lines,
           first(product_id ORDER BY sales DESC, product_id)
               FILTER (product_id IS NOT NULL AND isfinite(sales)) AS top_product_id
    FROM silver_lines WHERE order_id IS NOT NULL GROUP BY 1"""

CALENDAR_ROLLUP = f"""
    SELECT ['day', 'month', 'year', 'total'][bit_count(grouping(order_year, order_month, order_day)) + 1]
               AS grouping_level,
           order_year, order_month, order_day, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
           count(DISTINCT customer_id) AS customer_count, {sql.sum_revenue()} AS revenue
    FROM (SELECT * REPLACE ({sql.DAY_PARTS_OF_ORDER_DATE}) FROM silver_lines)
    GROUP BY ROLLUP (order_year, order_month, order_day) HAVING count(*) > 0"""

MONTHLY_GROWTH = f"""
    WITH months AS (
        SELECT category, sub_category, {_MONTH_START}, {sql.sum_revenue()} AS revenue
        FROM silver_lines WHERE order_date IS NOT NULL AND isfinite(sales) GROUP BY 1, 2, 3)
    SELECT m.*, max(o.revenue) FILTER (o.month_start = m.month_start - INTERVAL 1 MONTH) AS previous_month_revenue,
           max(o.revenue) FILTER (o.month_start = m.month_start - INTERVAL 1 YEAR) AS previous_year_revenue,
           if(previous_year_revenue > 0, m.revenue / previous_year_revenue, NULL) AS year_ratio,
           round(sum(o.revenue) FILTER (year(o.month_start) = year(m.month_start)), 2) AS year_to_date
    FROM months m JOIN months o ON m.category IS NOT DISTINCT FROM o.category
        AND m.sub_category IS NOT DISTINCT FROM o.sub_category AND o.month_start <= m.month_start
    GROUP BY 1, 2, 3, 4"""

TOP_PRODUCTS = f"""
    SELECT country, category,
           (row_number() OVER (PARTITION BY country, category ORDER BY revenue DESC, product_id))::INT AS product_rank,
           product_id, revenue, order_count
    FROM (SELECT country, category, product_id, {sql.sum_revenue()} AS revenue, count(DISTINCT order_id) AS order_count
          FROM silver_lines
          WHERE product_id IS NOT NULL AND isfinite(sales) AND order_date BETWEEN '2017-12-30' AND '2018-12-30'
          GROUP BY 1, 2, 3)
    QUALIFY product_rank <= 10"""

VOLUME_ANOMALIES = """
    WITH counts AS (
        SELECT country, order_date, count(*) AS n FROM silver_lines
        WHERE country IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
    calendar AS (
        SELECT country, unnest(generate_series(min(order_date), DATE '2018-12-30', INTERVAL 1 DAY))::DATE AS order_date
        FROM counts GROUP BY 1)
    SELECT country, order_date, coalesce(n, 0) AS line_count,
           sum(n) OVER (PARTITION BY country, isodow(order_date) ORDER BY order_date
                        ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) / 4 AS baseline,
           CASE WHEN line_count > 2 * baseline THEN 'spike' WHEN line_count < baseline / 2 THEN 'drop' END AS anomaly
    FROM calendar LEFT JOIN counts USING (country, order_date) QUALIFY baseline >= 3 AND anomaly IS NOT NULL"""

LEAD_TIMES = f"""
    SELECT ship_mode, {_MONTH_START}, count(days) AS shipped, count(*) FILTER (ship_date < order_date) AS shipped_early,
           count(*) FILTER (ship_date IS NULL) AS unshipped, avg(days) AS mean_days,
           list(days ORDER BY days NULLS LAST)[(shipped + 1) // 2] AS median_days,
           list(days ORDER BY days NULLS LAST)[(9 * shipped + 9) // 10] AS p90_days, max(days) AS max_days
    FROM (SELECT DISTINCT order_id, ship_mode, order_date, ship_date,
                 if(ship_date >= order_date, ship_date - order_date, NULL)::INT AS days
          FROM silver_lines WHERE order_id IS NOT NULL AND order_date IS NOT NULL)
    GROUP BY 1, 2"""

BACKLOG = """
    WITH orders AS (
        SELECT country, min(order_date) AS opens, max(ship_date) AS ships FROM silver_lines
        WHERE order_id IS NOT NULL AND order_date IS NOT NULL GROUP BY country, order_id)
    SELECT country, backlog_date, count(*) FILTER (step = 1) AS opened, count(*) FILTER (step = -1) AS closed,
           (sum(sum(step)) OVER (PARTITION BY country ORDER BY backlog_date))::BIGINT AS backlog
    FROM (SELECT country, opens AS backlog_date, 1 AS step FROM orders
          UNION ALL SELECT country, greatest(opens, ships), -1 FROM orders WHERE ships IS NOT NULL)
    GROUP BY 1, 2"""

PAIR_AFFINITY = f"""
    WITH baskets AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM ({_BASKETS}))
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders, a.n AS orders_a,
           b.n AS orders_b, count(*) / a.n AS confidence,
           count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
    FROM baskets a JOIN baskets b USING (order_id) WHERE a.product_id < b.product_id
    GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3"""

_PAGERANK_STEPS = ", ".join(f"""
    step_{step + 1} AS MATERIALIZED (
        SELECT p.product_id, p.n, 0.15 / p.n + 0.85 * (coalesce(sum(s.score * e.share), 0) + (
            SELECT coalesce(sum(score), 0) FROM step_{step} WHERE product_id NOT IN (SELECT giver FROM edges)) / p.n
        ) AS score
        FROM step_0 p LEFT JOIN edges e ON e.taker = p.product_id LEFT JOIN step_{step} s ON s.product_id = e.giver
        GROUP BY 1, 2)""" for step in range(20))

COPURCHASE_PAGERANK = f"""
    WITH baskets AS ({_BASKETS}),
    edges AS MATERIALIZED (
        SELECT a.product_id AS giver, b.product_id AS taker,
               count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
        FROM baskets a JOIN baskets b USING (order_id) WHERE a.product_id <> b.product_id GROUP BY 1, 2),
    step_0 AS MATERIALIZED (SELECT product_id, count(*) OVER () AS n, 1 / n AS score FROM baskets GROUP BY 1),
    {_PAGERANK_STEPS}
    SELECT product_id, (SELECT count(*) FROM edges WHERE giver = product_id) AS neighbour_count, score FROM step_20"""

FREQUENT_ITEMSETS = """
    WITH RECURSIVE members AS (
        SELECT DISTINCT order_id, sub_category FROM silver_lines
        WHERE trim(order_id, ' ') <> '' AND trim(sub_category, ' ') <> ''),
    sets(order_id, sub_categories, last_member, set_size, order_count, n) AS (
        SELECT order_id, NULL::VARCHAR, '', 0, count(*) OVER (), count(*) OVER () FROM members GROUP BY 1
        UNION ALL
        SELECT order_id, concat_ws('|', sub_categories, sub_category), sub_category, set_size + 1,
               count(*) OVER (PARTITION BY sub_categories, sub_category) AS holders, n
        FROM sets JOIN members USING (order_id) WHERE sub_category > last_member
        QUALIFY holders >= 5 AND holders * 500 >= n)
    SELECT DISTINCT sub_categories, set_size, order_count, order_count / n AS support FROM sets WHERE set_size > 0"""

HOT_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name} AS key_value, count(*) AS rows_estimate FROM silver_lines
    WHERE {name} IS NOT NULL GROUP BY 2 HAVING count(*) * 100 >= (SELECT count(*) FROM silver_lines)"""
    for name in ("customer_id", "order_id", "product_id", "city")
)

EXACT_CUSTOMER_RECENCY = f"""
    SELECT customer_id, count(*) AS line_count, {sql.window_counts("order_id", "orders")}
    FROM silver_lines GROUP BY 1"""

EXACT_CARDINALITY = " UNION ALL ".join(
    f"SELECT '{name}', count({name}), count(DISTINCT {name}) FROM silver_lines"
    for name in LAYER_COLUMNS
)

SORTED_AMOUNTS = """
    SELECT category, year(order_date) AS order_year, list(sales ORDER BY sales) AS amounts
    FROM silver_lines WHERE isfinite(sales) GROUP BY 1, 2"""

EXACT_ACTIVE_CUSTOMERS = """
    SELECT segment, reference_date,
           count(DISTINCT customer_id) FILTER (age BETWEEN 0 AND 30) AS customers_last_month,
           count(DISTINCT customer_id) FILTER (age BETWEEN 0 AND 180) AS customers_last_6_months,
           count(DISTINCT customer_id) FILTER (age BETWEEN 0 AND 365) AS customers_last_12_months
    FROM (SELECT *, reference_date - order_date AS age
          FROM (SELECT *, DATE '2018-01-01' + unnest(range(364))::INT AS reference_date
                FROM (SELECT DISTINCT segment, customer_id, order_date FROM silver_lines
                      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)))
    GROUP BY 1, 2"""

_MOST_FREQUENT_ATTRIBUTES = ", ".join(
    f"""(SELECT {name} FROM silver_lines s WHERE s.product_id = p.product_id AND trim({name}, ' ') <> ''
         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS {name}"""
    for name in ("product_name", "category", "sub_category")
)

PRODUCT_CATALOGUE = f"""
    SELECT product_id, {_MOST_FREQUENT_ATTRIBUTES}, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           count(*) AS line_count, {sql.sum_revenue()} AS revenue
    FROM silver_lines p WHERE trim(product_id, ' ') <> '' GROUP BY product_id"""
