"""DuckDB reference queries for the expected results of the data quality checks and audits on a snapshot."""

from tillmere.plans.sql import SILVER_FROM_BRONZE, customers, shipments
from tillmere.sources.sql import (
    CURRENT_LINES,
    DATED_BRONZE,
    DATED_SILVER,
    DECIMAL_PATTERN,
    FOLDER_LINE_COUNTS,
    HEADER_FIELDS,
    LINE_KEY_LIST,
    TIEBREAK_ORDER,
    SOURCE_COLUMN_LIST,
    SPLIT_LINES,
    INTEGER_PATTERN,
    folder,
    parse_lenient_date_sql,
    parse_source_date_sql,
)


def _build_report_sql(*checks: tuple[str, str, str]) -> str:
    """Build a report query from (check name, target, violation count query) tuples."""
    union_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, '{target}' AS target, CAST(({count_sql}) AS BIGINT) AS violations"
        for name, target, count_sql in checks
    )
    return f"SELECT *, violations = 0 AS passed FROM ({union_sql})"


def _build_lineage_checks(table: str) -> list[tuple[str, str, str]]:
    missing_column_sql = f"SELECT 1 - count(*) FROM (DESCRIBE SELECT * FROM {table}) WHERE column_name = "
    return [
        ("metadata", name, f"{missing_column_sql}'{name}'")
        for name in ("file_path", "execution_datetime")
    ]


def _build_gold_checks(target: str, id_column: str) -> list[tuple[str, str, str]]:
    missing_ids_sql = f"SELECT count(DISTINCT {id_column}) FROM silver_lines ANTI JOIN gold_{target} USING ({id_column})"
    null_ids_sql = f"SELECT count(*) FROM gold_{target} WHERE {id_column} IS NULL"
    return [("row_count", target, missing_ids_sql), ("not_null", target, null_ids_sql)]


FOLDER_LOADS = """(
    SELECT file_path AS folder, count(*) AS bronze_rows, count(DISTINCT execution_datetime) AS load_count
    FROM bronze_lines
    GROUP BY 1
)"""

ROW_COUNT_MISMATCH = f"""
    SELECT coalesce(sum(abs(source_rows - bronze_rows)), 0) FROM {FOLDER_LINE_COUNTS} JOIN {FOLDER_LOADS} USING (folder)
"""

BRONZE_CHECKS = _build_report_sql(
    ("row_count", "bronze", ROW_COUNT_MISMATCH),
    *[
        ("not_null", name, f"SELECT count(*) FROM bronze_lines WHERE {name} IS NULL")
        for name in ("order_id", "product_id", "order_date", "sales")
    ],
    *[
        (
            "partition",
            part,
            f"SELECT count(*) FROM {DATED_BRONZE} WHERE {part}(order_date) IS NULL",
        )
        for part in ("year", "month", "day")
    ],
    *_build_lineage_checks("bronze_lines"),
)

INVALID_COLUMN_NAME_COUNT = """
    SELECT count(*) FROM (DESCRIBE SELECT * FROM silver_lines)
    WHERE contains(column_name, ' ') OR column_name <> lower(column_name) OR column_name = upper(column_name)
"""

DUPLICATE_KEY_COUNT = """
    SELECT count(*) FROM (SELECT 1 FROM silver_lines GROUP BY order_date, product_id, order_id HAVING count(*) > 1)
"""

SILVER_CHECKS = _build_report_sql(
    ("snake_case", "silver", INVALID_COLUMN_NAME_COUNT),
    ("unique_key", "silver", DUPLICATE_KEY_COUNT),
    *_build_lineage_checks("silver_lines"),
)

DUPLICATE_SHIPMENT_COUNT = "SELECT count(*) FROM (SELECT *, count(*) AS copies FROM gold_sales GROUP BY ALL) WHERE copies > 1"

DUPLICATE_CUSTOMER_ID_COUNT = """
    SELECT count(customer_id) FROM (SELECT customer_id FROM gold_customer GROUP BY 1 HAVING count(*) > 1)
"""

GOLD_CHECKS = (
    f"WITH gold_sales AS {shipments(DATED_SILVER)}, gold_customer AS {customers(DATED_SILVER)} "
    + _build_report_sql(
        *_build_gold_checks("sales", "order_id"),
        *_build_gold_checks("customer", "customer_id"),
        ("duplicate", "sales", DUPLICATE_SHIPMENT_COUNT),
        ("duplicate", "customer", DUPLICATE_CUSTOMER_ID_COUNT),
        (
            "partition",
            "sales",
            "SELECT count(*) FROM gold_sales WHERE order_date IS NULL",
        ),
    )
)

HEADER_NAMES = f"""
    SELECT file_id, field_no, header_name, column_name,
           regexp_full_match(column_name, '[a-z][a-z0-9_]*') AS is_snake_case,
           count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides
    FROM {HEADER_FIELDS}
"""

FIELD_PROFILES = f"""(
    SELECT file_id, arrived_at, field_no, header_name, column_name, count(value) AS filled_count,
           max(CASE
               WHEN regexp_full_match(value, {INTEGER_PATTERN}) AND TRY_CAST(value AS INT) IS NOT NULL THEN 1
               WHEN regexp_full_match(value, {INTEGER_PATTERN}) AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 2
               WHEN regexp_full_match(value, {DECIMAL_PATTERN}) THEN 3
               WHEN value IS NOT NULL THEN 4
           END) AS width,
           count(*) FILTER (regexp_full_match(value, '0[0-9]+')) AS leading_zero_count
    FROM (
        SELECT header.*, nullif(fields[field_no], '') AS value
        FROM {HEADER_FIELDS} AS header LEFT JOIN {SPLIT_LINES} USING (file_id)
    )
    GROUP BY ALL
)"""

INFERRED_TYPES = f"""
    SELECT file_id, field_no, header_name, filled_count,
           ['int', 'bigint', 'double', 'string'][coalesce(width, 4)] AS inferred_type, leading_zero_count
    FROM {FIELD_PROFILES}
"""

SCHEMA_DRIFT = f"""
    SELECT column_name, count(*) AS file_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
           ['int', 'bigint', 'double', 'string'][coalesce(max(width), 4)] AS merged_type,
           count(DISTINCT width) > 1 AS type_conflict
    FROM (SELECT * FROM {FIELD_PROFILES} QUALIFY field_no = min(field_no) OVER (PARTITION BY file_id, column_name))
    GROUP BY column_name
"""

MERGED_COLUMN_COMPLETENESS = f"""
    WITH lines AS {SPLIT_LINES}
    SELECT column_name, count(value) AS filled_rows, (SELECT count(*) FROM lines) - count(value) AS null_rows,
           count(DISTINCT value) AS distinct_values
    FROM (
        SELECT column_name, nullif(fields[list_position(names, column_name)], '') AS value
        FROM (SELECT fields, names, unnest(list_distinct(names)) AS column_name FROM lines)
    )
    GROUP BY column_name
"""

DATE_AUDIT = f"""
    SELECT column_name, raw_text,
           CASE
               WHEN raw_text IS NULL THEN 'missing'
               WHEN NOT regexp_full_match(raw_text, '[0-9][0-9]/[0-9][0-9]/[0-9][0-9][0-9][0-9]') THEN 'wrong_format'
               WHEN {parse_source_date_sql("raw_text")} IS NULL THEN 'impossible'
               ELSE 'valid'
           END AS status,
           CAST({parse_source_date_sql("raw_text")} AS VARCHAR) AS iso_text, count(*) AS row_count
    FROM (
        SELECT 'order_date' AS column_name, order_date AS raw_text FROM bronze_lines
        UNION ALL
        SELECT 'ship_date', ship_date FROM bronze_lines
    )
    GROUP BY column_name, raw_text
"""

RECOVERED_DATES = f"""
    SELECT raw_text,
           CASE
               WHEN recovered_date IS NULL THEN NULL
               WHEN contains(raw_text, '/') THEN 'slashes' WHEN contains(raw_text, '.') THEN 'dots' ELSE 'iso'
           END AS form,
           recovered_date, count(*) AS row_count
    FROM (
        SELECT order_date AS raw_text, {parse_lenient_date_sql("order_date")} AS recovered_date
        FROM bronze_lines
        WHERE order_date IS NOT NULL AND {parse_source_date_sql("order_date")} IS NULL
    )
    GROUP BY raw_text, recovered_date
"""

LATE_ARRIVALS = f"""
    SELECT execution_datetime,
           CASE
               WHEN delay IS NULL THEN 'undated' WHEN delay < 0 THEN 'future' WHEN delay <= 7 THEN '0-7'
               WHEN delay <= 30 THEN '8-30' WHEN delay <= 180 THEN '31-180' ELSE 'over_180'
           END AS delay_band,
           count(*) AS row_count, count(DISTINCT order_date) AS partition_count,
           CAST(max(delay) AS INT) AS max_delay_days
    FROM (SELECT *, CAST(execution_datetime AS DATE) - order_date AS delay FROM {DATED_BRONZE})
    GROUP BY ALL
"""

RESENT_ROWS = f"""
    SELECT file_path, execution_datetime, count(*) AS row_count, count(*) FILTER (copy = 1) AS new_rows,
           count(*) FILTER (run > 1) AS known_rows, count(*) FILTER (run = 1 AND copy > 1) AS repeated_rows,
           min(copy) > 1 AS is_resend
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {SOURCE_COLUMN_LIST} ORDER BY execution_datetime, file_path) AS copy,
               dense_rank() OVER (PARTITION BY {SOURCE_COLUMN_LIST} ORDER BY execution_datetime) AS run
        FROM bronze_lines
    )
    GROUP BY file_path, execution_datetime
"""

LOAD_VOLUMES = f"""
    WITH loads AS (
        SELECT {folder("rtrim(file_path, '/')")} AS sender, file_path, execution_datetime, count(*) AS row_count
        FROM bronze_lines
        GROUP BY file_path, execution_datetime
    ),
    compared AS (
        SELECT *, CAST(count(*) OVER recent AS INT) AS compared_loads, median(row_count) OVER recent AS usual_rows
        FROM loads
        WINDOW recent AS (
            PARTITION BY sender ORDER BY execution_datetime, file_path ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
        )
    )
    SELECT *,
           CASE
               WHEN usual_rows IS NULL THEN 'new' WHEN row_count < 0.6 * usual_rows THEN 'low'
               WHEN row_count > 1.7 * usual_rows THEN 'high' ELSE 'usual'
           END AS status
    FROM compared
"""

DELIVERY_ERROR_COUNTS = f"""
    SELECT file_path, execution_datetime, count(*) AS row_count,
           count(*) - count(order_id) AS null_order_id, count(*) - count(product_id) AS null_product_id,
           count(*) - count(order_date) AS null_order_date, count(*) - count(sales) AS null_sales,
           count(order_date) - count({parse_source_date_sql("order_date")}) AS bad_order_date,
           null_order_id + null_product_id + null_order_date + null_sales + bad_order_date = 0 AS passed
    FROM bronze_lines
    GROUP BY file_path, execution_datetime
"""

DELIVERY_ROW_COUNTS = f"""
    SELECT *,
           CASE
               WHEN source_rows IS NULL THEN 'archived' WHEN source_rows = bronze_rows THEN 'match'
               WHEN bronze_rows = 0 THEN 'not_loaded' WHEN bronze_rows < source_rows THEN 'short' ELSE 'excess'
           END AS status
    FROM (
        SELECT folder, source_rows, coalesce(bronze_rows, 0) AS bronze_rows, coalesce(load_count, 0) AS load_count
        FROM {FOLDER_LINE_COUNTS} FULL JOIN {FOLDER_LOADS} USING (folder)
    )
"""

KEY_RECONCILIATION = f"""
    WITH b AS (
        SELECT order_id, product_id, order_date, count(*) AS copies, max(row_id) AS row_id
        FROM {DATED_BRONZE} GROUP BY ALL
    ),
    s AS (
        SELECT order_id, product_id, order_date, count(*) AS copies, max(row_id) AS row_id
        FROM {DATED_SILVER} GROUP BY ALL
    )
    SELECT coalesce(b.order_date, s.order_date) AS order_date,
           CAST(coalesce(sum(b.copies), 0) AS BIGINT) AS bronze_rows,
           CAST(coalesce(sum(s.copies), 0) AS BIGINT) AS silver_rows,
           count(*) FILTER (s.copies IS NULL) AS bronze_only_keys,
           count(*) FILTER (b.copies IS NULL) AS silver_only_keys,
           count(s.copies) FILTER (b.row_id > s.row_id OR b.row_id IS NOT NULL AND s.row_id IS NULL) AS stale_keys,
           count(*) - bronze_only_keys - silver_only_keys - stale_keys AS current_keys
    FROM b FULL JOIN s ON b.order_id IS NOT DISTINCT FROM s.order_id
        AND b.product_id IS NOT DISTINCT FROM s.product_id AND b.order_date IS NOT DISTINCT FROM s.order_date
    GROUP BY 1
"""

SOURCE_LINEAGE = f"""
    SELECT CAST(order_date AS VARCHAR) AS order_date, file_path,
           count(*) FILTER (NOT kept) AS delivered_rows, count(*) FILTER (kept) AS kept_rows
    FROM (
        SELECT order_date, file_path, false AS kept FROM {DATED_BRONZE}
        UNION ALL
        SELECT order_date, file_path, true FROM {SILVER_FROM_BRONZE}
    )
    GROUP BY ALL
"""

COUNTRY_GAPS = f"""
    WITH days AS (SELECT DISTINCT country, order_date FROM {DATED_SILVER} WHERE order_date IS NOT NULL),
    gaps AS (
        SELECT country, lag(order_date) OVER (PARTITION BY country ORDER BY order_date) + 1 AS gap_start,
               order_date - 1 AS gap_end
        FROM days
    )
    SELECT *, CAST(gap_end - gap_start + 1 AS INT) AS missing_days,
           NOT EXISTS (SELECT 1 FROM days WHERE order_date BETWEEN gap_start AND gap_end) AS all_countries
    FROM gaps
    WHERE gap_start <= gap_end
"""

DUPLICATE_KEYS = f"""
    SELECT order_id, product_id, order_date, count(*) AS row_count, count(DISTINCT [row_id]) AS version_count,
           count(DISTINCT execution_datetime) AS run_count,
           CASE
               WHEN max(variant) > 1 THEN 'conflict' WHEN version_count > 1 THEN 'correction' ELSE 'repeat'
           END AS cause
    FROM (
        SELECT *,
               dense_rank() OVER (PARTITION BY order_id, product_id, order_date, row_id ORDER BY {SOURCE_COLUMN_LIST})
                   AS variant
        FROM silver_lines
    )
    GROUP BY order_id, product_id, order_date
    HAVING count(*) > 1
"""

LINE_REVISIONS = f"""
    WITH versions AS (
        SELECT * FROM {DATED_BRONZE}
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL AND row_id IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY order_id, product_id, order_date, row_id
            ORDER BY {SOURCE_COLUMN_LIST.replace(",", " DESC NULLS LAST,")} DESC NULLS LAST
        )
    )
    SELECT order_id, product_id, order_date, row_id, lag(row_id) OVER line AS previous_row_id,
           concat_ws(',',
               CASE WHEN ship_date IS DISTINCT FROM lag(ship_date) OVER line THEN 'ship_date' END,
               CASE WHEN ship_mode IS DISTINCT FROM lag(ship_mode) OVER line THEN 'ship_mode' END,
               CASE WHEN customer_id IS DISTINCT FROM lag(customer_id) OVER line THEN 'customer_id' END,
               CASE WHEN city IS DISTINCT FROM lag(city) OVER line THEN 'city' END,
               CASE WHEN sales IS DISTINCT FROM lag(sales) OVER line THEN 'sales' END
           ) AS changed_columns,
           lag(sales) OVER line AS previous_sales, sales, lead(row_id) OVER line IS NULL AS is_current
    FROM versions
    WINDOW line AS (PARTITION BY order_id, product_id, order_date ORDER BY row_id)
    QUALIFY previous_row_id IS NOT NULL
"""

NULL_KEY_COLLISIONS = f"""
    SELECT {LINE_KEY_LIST}, row_id, customer_id, sales, first_value(row_id) OVER line AS kept_row_id,
           first_value(customer_id) OVER line IS DISTINCT FROM customer_id AS is_other_customer
    FROM (SELECT DISTINCT {SOURCE_COLUMN_LIST} FROM {DATED_BRONZE})
    WHERE order_id IS NULL OR product_id IS NULL OR order_date IS NULL
    WINDOW line AS (PARTITION BY {LINE_KEY_LIST} ORDER BY {TIEBREAK_ORDER})
    QUALIFY row_number() OVER line > 1
"""

REDATED_LINES = f"""
    SELECT order_id, product_id, max(order_date) FILTER (age = 1) AS newest_order_date, count(*) AS date_count,
           coalesce(sum(sales) FILTER (age > 1), 0) AS surplus_sales
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, product_id ORDER BY row_id DESC NULLS LAST, order_date DESC NULLS LAST
        ) AS age
        FROM {CURRENT_LINES}
    )
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY order_id, product_id
    HAVING count(*) > 1
"""

ATTRIBUTE_CONFLICTS = f"""
    SELECT customer_id, count(*) AS gold_rows,
           count(DISTINCT [customer_first_name, customer_last_name]) AS name_variants,
           count(DISTINCT [segment]) AS segment_variants, count(DISTINCT [country]) AS country_variants
    FROM {customers(DATED_SILVER)}
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING count(*) > 1
"""

NAME_SPLIT_ERRORS = """
    SELECT customer_name, pieces[1] AS customer_first_name, coalesce(pieces[2], '') AS customer_last_name,
           coalesce(array_to_string(pieces[3:], ' '), '') AS lost_text,
           CASE
               WHEN customer_first_name = '' THEN 'empty_first' WHEN customer_last_name = '' THEN 'empty_last'
               WHEN trim(lost_text, ' ') <> '' THEN 'lost_words'
           END AS issue,
           customer_count
    FROM (
        SELECT customer_name, string_split(customer_name, ' ') AS pieces, count(DISTINCT customer_id) AS customer_count
        FROM silver_lines
        WHERE customer_name IS NOT NULL
        GROUP BY customer_name
    )
    WHERE issue IS NOT NULL
"""

SPELLING_VARIANTS = """
    WITH spellings AS (
        SELECT column_name, spelling, count(*) AS row_count,
               lower(trim(regexp_replace(spelling, '[ ' || chr(9) || chr(160) || ']+', ' ', 'g'), ' ')) AS folded
        FROM (
            SELECT unnest(['order_id', 'customer_id', 'product_id', 'city', 'ship_mode']) AS column_name,
                   unnest([order_id, customer_id, product_id, city, ship_mode]) AS spelling
            FROM silver_lines
        )
        WHERE spelling IS NOT NULL
        GROUP BY column_name, spelling
    )
    SELECT column_name, spelling,
           first_value(spelling) OVER (PARTITION BY column_name, folded ORDER BY row_count DESC, spelling)
               AS usual_spelling,
           row_count
    FROM spellings
    QUALIFY spelling <> usual_spelling
"""

SALES_OUTLIERS = f"""
    WITH amounts AS (
        SELECT * FROM {CURRENT_LINES} WHERE product_id IS NOT NULL AND sales > 0 AND isfinite(sales)
    )
    SELECT order_id, product_id, order_date, sales, exp(avg(ln(sales)) OVER product) AS usual_sales,
           (ln(sales) - avg(ln(sales)) OVER product) / stddev_pop(ln(sales)) OVER product AS deviation
    FROM amounts
    WINDOW product AS (PARTITION BY product_id)
    QUALIFY count(DISTINCT sales) OVER product > 1 AND abs(deviation) >= 4
"""
