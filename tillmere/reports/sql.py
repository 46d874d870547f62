"""DuckDB reference queries that define the expected report results for a snapshot."""

from tillmere.plans.sql import LINE_JOIN_CONDITION, shipments
from tillmere.sources.sql import (
    CURRENT_LINES,
    DATED_BRONZE,
    DATED_SILVER,
    LINE_KEY_LIST,
    deduplicate_lines_sql,
)

ORDER_TOTALS = f"""
    SELECT order_id, min(order_date) AS order_date, max(ship_date) AS last_ship_date, count(*) AS line_count,
           count(DISTINCT [CAST(ship_date AS VARCHAR), ship_mode, city]) AS shipment_count,
           count(DISTINCT customer_id) AS customer_count, coalesce(sum(sales), 0) AS sales_total
    FROM {CURRENT_LINES}
    WHERE order_id IS NOT NULL
    GROUP BY order_id
"""

DAILY_SALES_WINDOWS = f"""
    SELECT *,
           sum(sales_total) OVER (days RANGE INTERVAL 30 DAYS PRECEDING) AS sales_30_days,
           sum(sales_total) OVER (days RANGE INTERVAL 180 DAYS PRECEDING) AS sales_180_days,
           sum(sales_total) OVER (days RANGE INTERVAL 365 DAYS PRECEDING) AS sales_365_days
    FROM (
        SELECT country, order_date, count(DISTINCT order_id) AS order_count, coalesce(sum(sales), 0) AS sales_total
        FROM {CURRENT_LINES}
        WHERE order_date IS NOT NULL
        GROUP BY ALL
    )
    WINDOW days AS (PARTITION BY country ORDER BY order_date)
"""

SALES_ROLLUP = f"""
    SELECT CASE grouping(segment, country, city)
               WHEN 0 THEN 'city' WHEN 1 THEN 'country' WHEN 3 THEN 'segment' ELSE 'all'
           END AS grain,
           segment, country, city, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
           count(DISTINCT customer_id) AS customer_count, coalesce(sum(sales), 0) AS sales_total
    FROM {CURRENT_LINES}
    GROUP BY ROLLUP (segment, country, city)
"""

MONTHLY_GROWTH = f"""
    WITH months AS (
        SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
               coalesce(sum(sales), 0) AS sales_total
        FROM {CURRENT_LINES}
        WHERE order_date IS NOT NULL
        GROUP BY ALL
    )
    SELECT this.*, this.sales_total / last_month.sales_total AS month_ratio,
           this.sales_total / last_year.sales_total AS year_ratio
    FROM months AS this
    LEFT JOIN months AS last_month ON last_month.category IS NOT DISTINCT FROM this.category
        AND last_month.order_month = this.order_month - INTERVAL 1 MONTH AND last_month.sales_total >= 0.0005
    LEFT JOIN months AS last_year ON last_year.category IS NOT DISTINCT FROM this.category
        AND last_year.order_month = this.order_month - INTERVAL 1 YEAR AND last_year.sales_total >= 0.0005
"""

SALES_RESTATEMENTS = f"""
    WITH arrivals AS (
        SELECT * FROM {deduplicate_lines_sql(DATED_BRONZE, key=f"{LINE_KEY_LIST}, execution_datetime")} WHERE order_date IS NOT NULL
    ), taken AS (
        SELECT order_date, execution_datetime, coalesce(sales, 0) AS amount,
               lag(amount) OVER (PARTITION BY {LINE_KEY_LIST} ORDER BY execution_datetime) AS replaced
        FROM arrivals new
        WHERE NOT EXISTS (
            SELECT 1 FROM arrivals old
            WHERE {LINE_JOIN_CONDITION} AND old.execution_datetime < new.execution_datetime
                AND (new.row_id IS NULL OR old.row_id >= new.row_id)
        )
    )
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, execution_datetime,
           count(*) - count(replaced) AS new_lines, count(replaced) AS corrected_lines,
           coalesce(sum(amount) FILTER (replaced IS NULL), 0) AS new_sales,
           coalesce(sum(amount - replaced), 0) AS corrected_sales,
           sum(new_sales + corrected_sales) OVER (PARTITION BY order_month ORDER BY execution_datetime) AS sales_to_date
    FROM taken
    GROUP BY order_month, execution_datetime
"""

CUSTOMER_SALES_WINDOWS = f"""
    SELECT customer_id, coalesce(sum(sales) FILTER (age <= 30), 0) AS sales_last_30_days,
           coalesce(sum(sales) FILTER (age <= 180), 0) AS sales_last_6_months,
           coalesce(sum(sales) FILTER (age <= 365), 0) AS sales_last_12_months, coalesce(sum(sales), 0) AS total_sales
    FROM (SELECT *, max(order_date) OVER () - order_date AS age FROM {CURRENT_LINES})
    GROUP BY customer_id
"""

CUSTOMER_HISTORY = f"""
    WITH daily AS (
        SELECT customer_id, customer_name, segment, country, order_date AS valid_from
        FROM {DATED_SILVER}
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY customer_id, order_date
            ORDER BY row_id DESC NULLS LAST, customer_name DESC NULLS LAST, segment DESC NULLS LAST,
                     country DESC NULLS LAST
        )
    ),
    changes AS (
        SELECT * FROM daily
        QUALIFY [customer_name, segment, country]
            IS DISTINCT FROM lag([customer_name, segment, country]) OVER (PARTITION BY customer_id ORDER BY valid_from)
    )
    SELECT customer_id, CAST(row_number() OVER days AS INT) AS version_no, customer_name, segment, country, valid_from,
           lead(valid_from) OVER days AS valid_to, lead(valid_from) OVER days IS NULL AS is_current
    FROM changes
    WINDOW days AS (PARTITION BY customer_id ORDER BY valid_from)
"""

IDENTITY_GROUPS = """
    WITH RECURSIVE buyers AS (SELECT DISTINCT customer_id, order_id FROM silver_lines WHERE customer_id IS NOT NULL),
    people AS (SELECT DISTINCT customer_id, customer_name, postal_code FROM silver_lines WHERE customer_id IS NOT NULL),
    links AS (
        SELECT a.customer_id AS one, b.customer_id AS other FROM buyers AS a JOIN buyers AS b USING (order_id)
        UNION
        SELECT a.customer_id, b.customer_id FROM people AS a JOIN people AS b USING (customer_name, postal_code)
    ),
    reachable AS (
        SELECT customer_id, customer_id AS member FROM people
        UNION
        SELECT customer_id, other FROM reachable JOIN links ON one = member
    )
    SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id
"""

RFM_SCORES = f"""
    WITH per_customer AS (
        SELECT customer_id, CAST(max(max(order_date)) OVER () - max(order_date) AS INT) AS recency_days,
               count(DISTINCT order_id) AS order_count,
               coalesce(sum(CAST(CAST(CASE WHEN abs(sales) < 1e15 THEN sales END AS VARCHAR) AS DECIMAL(38, 4))), 0)
                   AS sales_total
        FROM {CURRENT_LINES}
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY customer_id
    )
    SELECT *,
           CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INT) AS recency_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INT) AS frequency_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY sales_total) - 1) // count(*) OVER () AS INT) AS monetary_score
    FROM per_customer
"""

COHORT_RETENTION = f"""
    WITH months AS (
        SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
               min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
        FROM {DATED_SILVER}
        WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL
    ),
    cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM months GROUP BY cohort_month)
    SELECT cohort_month, CAST(date_diff('month', cohort_month, order_month) AS INT) AS months_since,
           count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
    FROM months JOIN cohorts USING (cohort_month)
    GROUP BY cohort_month, order_month, cohort_size
"""

ROLLING_CUSTOMERS = f"""
    WITH visits AS (SELECT DISTINCT customer_id, order_date FROM {DATED_SILVER})
    SELECT as_of_date, count(DISTINCT customer_id) FILTER (order_date = as_of_date) AS active_on_day,
           count(DISTINCT customer_id) FILTER (order_date >= as_of_date - 30) AS active_30_days,
           count(DISTINCT customer_id) FILTER (order_date >= as_of_date - 180) AS active_180_days,
           count(DISTINCT customer_id) AS active_365_days
    FROM (SELECT DISTINCT order_date AS as_of_date FROM visits)
    JOIN visits ON order_date BETWEEN as_of_date - 365 AND as_of_date
    GROUP BY as_of_date
"""

MONTH_END_COUNTS = f"""
    SELECT as_of_date, customer_id,
           count(DISTINCT order_id) FILTER (order_date >= as_of_date - 30) AS order_quantity_last_30_days,
           count(DISTINCT order_id) FILTER (order_date >= as_of_date - 180) AS order_quantity_last_6_months,
           count(DISTINCT order_id) FILTER (order_date >= as_of_date - 365) AS order_quantity_last_12_months,
           count(DISTINCT order_id) AS orders_to_date
    FROM (SELECT DISTINCT last_day(order_date) AS as_of_date FROM {DATED_SILVER})
    JOIN {DATED_SILVER} ON order_date <= as_of_date
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
"""

LEAD_TIMES = f"""
    SELECT * EXCLUDE (sorted), sorted[(len(sorted) + 1) // 2] AS median_days,
           sorted[(95 * len(sorted) + 99) // 100] AS p95_days
    FROM (
        SELECT ship_mode, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS shipment_count,
               count(*) - count(ship_date) AS no_ship_date,
               count(*) FILTER (ship_date < order_date) AS shipped_before_order,
               list_sort(list(CAST(ship_date - order_date AS INT)) FILTER (ship_date >= order_date)) AS sorted
        FROM {shipments(DATED_SILVER)}
        WHERE order_date IS NOT NULL
        GROUP BY ALL
    )
"""

SHIPMENT_BACKLOG = f"""
    SELECT report_date, ship_mode, count(*) AS open_shipments,
           count(*) FILTER (report_date - order_date > 30) AS open_over_30_days
    FROM (SELECT DISTINCT order_date AS report_date FROM {DATED_SILVER})
    JOIN {shipments(DATED_SILVER)} ON order_date <= report_date AND ship_date > report_date
    GROUP BY ALL
"""

PRODUCT_CATALOG = f"""
    SELECT product_id,
           first(product_name ORDER BY order_date DESC NULLS LAST, row_id DESC NULLS LAST, product_name DESC)
               FILTER (product_name IS NOT NULL) AS product_name,
           first(category ORDER BY order_date DESC NULLS LAST, row_id DESC NULLS LAST, category DESC)
               FILTER (category IS NOT NULL) AS category,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date, count(*) AS line_count,
           count(*) FILTER (sales < 0) AS refund_count, coalesce(sum(sales), 0) AS sales_total
    FROM {CURRENT_LINES}
    WHERE product_id IS NOT NULL
    GROUP BY product_id
"""

TOP_PRODUCTS = f"""
    SELECT order_month, category,
           CAST(row_number() OVER (PARTITION BY order_month, category ORDER BY order_count DESC, product_id) AS INT)
               AS product_rank,
           product_id, order_count, customer_count
    FROM (
        SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, category, product_id,
               count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
        FROM {DATED_SILVER}
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY ALL
    )
    QUALIFY product_rank <= 10
"""

PAIR_AFFINITY = """
    WITH contents AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS product_orders
        FROM (SELECT DISTINCT order_id, product_id FROM silver_lines)
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    )
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
           a.product_orders AS orders_a, b.product_orders AS orders_b,
           count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.product_orders * b.product_orders) AS lift
    FROM contents AS a JOIN contents AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.product_orders, b.product_orders
    HAVING count(*) >= 3
"""
