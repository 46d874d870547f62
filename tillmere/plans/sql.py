"""DuckDB SQL equivalents of the layer jobs' output for a snapshot, excluding run timestamps and scratch paths."""

from string import ascii_lowercase, ascii_uppercase

from tillmere.sources.sql import (
    CURRENT_LINES,
    DATED_BRONZE,
    DATED_SILVER,
    DECIMAL_PATTERN,
    DELIVERED_ROWS,
    FOLDER_LINE_COUNTS,
    EXTRACTED_LINES,
    TIEBREAK_ORDER,
    SOURCE_COLUMN_LIST,
    INTEGER_PATTERN,
    parse_lenient_date_sql,
    extract_source_columns_sql,
    deduplicate_lines_sql,
    parse_source_date_sql,
    parse_numeric_columns_sql,
    parse_date_columns_sql,
    format_iso_dates_sql,
)

DATE_PARTS = "CAST(year({0}) AS INT) AS year, CAST(month({0}) AS INT) AS month, CAST(day({0}) AS INT) AS day"
LINE_JOIN_CONDITION = """old.order_id IS NOT DISTINCT FROM new.order_id AND old.product_id IS NOT DISTINCT FROM new.product_id
    AND old.order_date IS NOT DISTINCT FROM new.order_date"""


def shipments(relation: str) -> str:
    """Return a subquery that builds the sales table from a relation with parsed dates."""
    return f"(SELECT DISTINCT order_id, order_date, ship_date, ship_mode, city FROM {relation})"


def customers(relation: str, as_of: str = "max(order_date) OVER ()") -> str:
    """Return a subquery that builds the customer table from a relation with parsed dates."""
    return f"""(
        SELECT customer_id,
               string_split(customer_name, ' ')[1] AS customer_first_name,
               string_split(customer_name || ' ', ' ')[2] AS customer_last_name,
               segment,
               country,
               count(DISTINCT order_id) FILTER (as_of - order_date BETWEEN 0 AND 30) AS order_quantity_last_30_days,
               count(DISTINCT order_id) FILTER (as_of - order_date BETWEEN 0 AND 180) AS order_quantity_last_6_months,
               count(DISTINCT order_id) FILTER (as_of - order_date BETWEEN 0 AND 365) AS order_quantity_last_12_months,
               count(DISTINCT order_id) AS total_quantity_of_orders
        FROM (SELECT *, {as_of} AS as_of FROM {relation})
        GROUP BY ALL
    )"""


def folded(expr: str) -> str:
    """Return a SQL expression that trims surrounding spaces and lowercases ASCII letters."""
    return f"translate(trim({expr}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


SILVER_FROM_BRONZE = deduplicate_lines_sql(DATED_BRONZE)
SILVER_FROM_DELIVERIES = deduplicate_lines_sql(
    parse_date_columns_sql(DELIVERED_ROWS), lineage=False
)

LOADED_BRONZE = f"SELECT *, {DATE_PARTS.format(parse_source_date_sql('order_date'))} FROM {DELIVERED_ROWS}"

BRONZE_WITH_NEW_DELIVERIES = f"""
    SELECT file_path, {parse_source_date_sql("order_date")} AS order_day, count(*) AS row_count,
           coalesce(sum(sales), 0) AS sales_total, appended
    FROM (
        SELECT file_path, order_date, sales, false AS appended FROM bronze_lines
        UNION ALL
        SELECT file_path, order_date, sales, true FROM {DELIVERED_ROWS}
        WHERE file_path NOT IN (SELECT file_path FROM bronze_lines)
    )
    GROUP BY ALL
"""

RELOADED_DELIVERIES = f"""
    SELECT file_path, coalesce(source_rows <> rows_before, false) AS reloaded, rows_before,
           CASE WHEN reloaded THEN source_rows ELSE rows_before END AS rows_after,
           coalesce(CASE WHEN reloaded THEN source_sales ELSE stored_sales END, 0) AS sales_after
    FROM (SELECT file_path, count(*) AS rows_before, sum(sales) AS stored_sales FROM bronze_lines GROUP BY 1)
    LEFT JOIN (SELECT file_path, sum(sales) AS source_sales FROM {DELIVERED_ROWS} GROUP BY 1) USING (file_path)
    LEFT JOIN {FOLDER_LINE_COUNTS} ON folder = file_path
"""

# Assumes one file per partition, which holds unless a partition has millions of rows.
COMPACTED_PARTITIONS = f"""
    SELECT {DATE_PARTS.format("order_date")}, count(*) AS row_count, count(DISTINCT execution_datetime) AS load_count,
           coalesce(sum(sales), 0) AS sales_total, CAST(1 AS BIGINT) AS file_count
    FROM {DATED_BRONZE}
    GROUP BY order_date
"""

REJECTION_REASON = f"""
    CASE
        WHEN NOT regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",][^,]*|))*') THEN 'bad_quoting'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN order_id IS NULL OR product_id IS NULL OR order_date IS NULL OR sales IS NULL THEN 'missing_value'
        WHEN NOT regexp_full_match(sales, {DECIMAL_PATTERN}) OR NOT regexp_full_match(row_id, {INTEGER_PATTERN})
             OR row_id IS NOT NULL AND TRY_CAST(row_id AS BIGINT) IS NULL THEN 'bad_number'
        WHEN {parse_source_date_sql("order_date")} IS NULL
             OR ship_date IS NOT NULL AND {parse_source_date_sql("ship_date")} IS NULL THEN 'bad_date'
    END
"""

REJECTED_LINES = f"""
    SELECT line_id, file_path, line_text, {REJECTION_REASON} AS reason FROM {EXTRACTED_LINES} WHERE reason IS NOT NULL
"""

REPAIRED_LINES = f"""
    WITH separated AS (
        SELECT line_id, file_id,
               CASE
                   WHEN reason = 'field_count' AND NOT contains(line_text, '"')
                        AND len(string_split(line_text, ';')) > len(string_split(line_text, ','))
                   THEN '"' || replace(line_text, ';', '","') || '"'
                   ELSE line_text
               END AS line_text
        FROM ({REJECTED_LINES}) JOIN source_files USING (file_path)
    ), mended AS (
        SELECT * REPLACE (
            trim(row_id, ' ') AS row_id,
            CASE
                WHEN regexp_full_match(sales, ' *[+-]?[0-9]+,[0-9][0-9]? *') THEN replace(trim(sales, ' '), ',', '.')
                WHEN regexp_full_match(sales, ' *[+-]?[0-9][0-9]?[0-9]?(,[0-9][0-9][0-9])+[.][0-9]+ *')
                THEN replace(trim(sales, ' '), ',', '')
                ELSE trim(sales, ' ')
            END AS sales,
            coalesce(strftime({parse_lenient_date_sql("order_date")}, '%d/%m/%Y'), order_date) AS order_date,
            coalesce(strftime({parse_lenient_date_sql("ship_date")}, '%d/%m/%Y'), ship_date) AS ship_date
        )
        FROM {extract_source_columns_sql("separated")}
    ), sound AS (
        SELECT * FROM mended WHERE {REJECTION_REASON} IS NULL
    )
    SELECT file_path || ':' || line_id AS mended_from, {SOURCE_COLUMN_LIST} FROM {parse_numeric_columns_sql("sound")}
"""

LOADED_SILVER = f"""
    WITH partitioned AS (SELECT {SOURCE_COLUMN_LIST}, {DATE_PARTS.format("order_date")} FROM {SILVER_FROM_BRONZE})
    SELECT * FROM {format_iso_dates_sql("partitioned")}
"""

MERGED_SILVER = f"""
    WITH old AS (SELECT *, true AS present FROM {CURRENT_LINES}),
    winners AS (
        SELECT new.*, CASE WHEN old.present THEN 'updated' ELSE 'inserted' END AS merge_action
        FROM {SILVER_FROM_BRONZE} AS new LEFT JOIN old ON {LINE_JOIN_CONDITION}
        WHERE old.present IS NULL OR new.row_id > old.row_id OR old.row_id IS NULL AND new.row_id IS NOT NULL
    ),
    merged AS (
        SELECT {SOURCE_COLUMN_LIST}, merge_action FROM winners
        UNION ALL
        SELECT {SOURCE_COLUMN_LIST}, 'kept' FROM old ANTI JOIN winners AS new ON {LINE_JOIN_CONDITION}
    )
    SELECT * FROM {format_iso_dates_sql("merged")}
"""

BACKFILLED_SILVER = f"""
    WITH taken AS (
        SELECT *, coalesce(order_date BETWEEN DATE '2024-09-01' AND DATE '2024-09-30', false) AS rebuilt
        FROM {DATED_BRONZE}
        WHERE rebuilt OR execution_datetime < TIMESTAMP '2024-10-01'
    )
    SELECT {SOURCE_COLUMN_LIST}, rebuilt FROM {format_iso_dates_sql(deduplicate_lines_sql("taken"))}
"""

REPAIRED_SILVER = f"""
    WITH counted AS (
        SELECT *, count(*) OVER (PARTITION BY order_id, product_id, order_date) - 1 AS removed_rows FROM {DATED_SILVER}
    )
    SELECT * FROM {format_iso_dates_sql(deduplicate_lines_sql("counted"))}
"""

WITHDRAWN_LINES = f"""
    WITH loads AS (SELECT *, execution_datetime = max(execution_datetime) OVER () AS is_latest FROM {DATED_BRONZE})
    SELECT old.order_id, old.product_id, CAST(old.order_date AS VARCHAR) AS order_date,
           CASE WHEN new.is_latest IS NULL THEN 'deleted' ELSE 'restored' END AS change_type,
           old.row_id AS withdrawn_row_id, old.sales AS withdrawn_sales,
           new.row_id AS restored_row_id, new.sales AS restored_sales
    FROM {deduplicate_lines_sql("loads")} AS old
    LEFT JOIN {deduplicate_lines_sql("(SELECT * FROM loads WHERE NOT is_latest)")} AS new ON {LINE_JOIN_CONDITION}
    WHERE old.is_latest
"""

REFRESHED_PARTITIONS = f"""
    SELECT {DATE_PARTS.format("order_date")},
           count(*) FILTER (execution_datetime < (SELECT max(execution_datetime) FROM silver_lines)) AS rows_before,
           count(*) AS rows_after
    FROM {DATED_SILVER}
    GROUP BY order_date
"""

LATEST_ORDER_DATE = f"""
    SELECT max(order_date) AS latest_date,
           year(latest_date) || '-' || month(latest_date) || '-' || day(latest_date) AS latest_text,
           count(DISTINCT order_date) AS partition_count
    FROM {DATED_SILVER}
"""

SALES_TABLE = f"SELECT * FROM {format_iso_dates_sql(shipments(DATED_SILVER))}"

CUSTOMER_TABLE = f"SELECT * FROM {customers(DATED_SILVER)}"

EARLIER_CUSTOMER_TABLE = (
    f"""SELECT * FROM {customers(DATED_SILVER, "DATE '2023-06-05'")}"""
)

GOLD_SUMMARY = f"""
    SELECT *, (SELECT max(order_date) FROM {DATED_SILVER}) AS as_of_date
    FROM (
        SELECT 'sales' AS table_name, count(*) AS row_count, count(DISTINCT order_id) AS order_count
        FROM {shipments(DATED_SILVER)}
        UNION ALL
        SELECT 'customer', count(*), CAST(coalesce(sum(total_quantity_of_orders), 0) AS BIGINT)
        FROM {customers(DATED_SILVER)}
    )
"""

SALES_IN_RANGE = f"""
    SELECT * REPLACE (CAST(ship_date AS VARCHAR) AS ship_date)
    FROM {shipments(DATED_SILVER)}
    WHERE order_date BETWEEN DATE '2023-11-15' AND DATE '2024-01-15'
"""

SALES_CHANGES = f"""
    WITH earlier AS (SELECT * FROM {DATED_BRONZE} WHERE execution_datetime < TIMESTAMP '2025-04-01'),
    old AS {format_iso_dates_sql(shipments(deduplicate_lines_sql("earlier")))},
    new AS {format_iso_dates_sql(shipments(SILVER_FROM_BRONZE))}
    SELECT *, 'added' AS change_type FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
    UNION ALL
    SELECT *, 'removed' FROM (SELECT * FROM old EXCEPT SELECT * FROM new)
"""

CUSTOMER_CHANGES = f"""
    WITH earlier AS (SELECT * FROM {DATED_SILVER} QUALIFY execution_datetime < max(execution_datetime) OVER ()),
    old AS {customers("earlier")},
    new AS {customers(DATED_SILVER)}
    SELECT *,
           CASE WHEN EXISTS (
               SELECT 1 FROM old
               WHERE [old.customer_id, old.customer_first_name, old.customer_last_name, old.segment, old.country]
               IS NOT DISTINCT FROM [c.customer_id, c.customer_first_name, c.customer_last_name, c.segment, c.country]
           ) THEN 'updated' ELSE 'inserted' END AS change_type
    FROM (SELECT * FROM new EXCEPT SELECT * FROM old) AS c
"""

CUSTOMERS_FROM_DELIVERIES = f"SELECT * FROM {customers(SILVER_FROM_DELIVERIES)}"

SALES_FROM_DELIVERIES = (
    f"SELECT * FROM {format_iso_dates_sql(shipments(SILVER_FROM_DELIVERIES))}"
)

RETAINED_DELIVERIES = f"""
    WITH held AS (
        SELECT order_id, product_id, order_date, max(row_id) AS row_id, true AS present
        FROM {DATED_BRONZE}
        WHERE execution_datetime < TIMESTAMP '2024-10-01'
        GROUP BY ALL
    ),
    deliveries AS (
        SELECT file_path, max(execution_datetime) AS last_load, count(*) AS rows_before,
               count(*) FILTER (
                   old.present IS NULL OR new.row_id > old.row_id OR old.row_id IS NULL AND new.row_id IS NOT NULL
               ) AS pending_rows
        FROM {DATED_BRONZE} AS new LEFT JOIN held AS old ON {LINE_JOIN_CONDITION}
        GROUP BY file_path
    )
    SELECT *,
           CASE
               WHEN CAST(max(last_load) OVER () AS DATE) - CAST(last_load AS DATE) <= 180 THEN 'recent'
               WHEN pending_rows > 0 THEN 'held' ELSE 'expired'
           END AS status,
           CASE WHEN status = 'expired' THEN 0 ELSE rows_before END AS rows_after
    FROM deliveries
"""

DAYS_AFTER_INCREMENTAL_LOAD = f"""
    WITH loaded AS (
        SELECT {SOURCE_COLUMN_LIST} FROM bronze_lines
        UNION ALL
        SELECT {SOURCE_COLUMN_LIST} FROM {DELIVERED_ROWS} WHERE file_path NOT IN (SELECT file_path FROM bronze_lines)
    ),
    lines AS (
        SELECT *, count(*) FILTER (NOT stored) OVER (PARTITION BY order_id, product_id, order_date) AS in_bronze
        FROM (
            SELECT *, false AS stored FROM {parse_date_columns_sql("loaded")}
            UNION ALL
            SELECT {SOURCE_COLUMN_LIST}, true FROM {DATED_SILVER}
        )
        QUALIFY row_number() OVER (
            PARTITION BY order_id, product_id, order_date
            ORDER BY row_id DESC NULLS LAST, stored DESC, {TIEBREAK_ORDER}
        ) = 1
    )
    SELECT order_date, CAST(sum(in_bronze) AS BIGINT) AS bronze_rows, count(*) AS silver_rows,
           count(*) FILTER (in_bronze = 0) AS history_rows,
           count(DISTINCT (order_id, ship_date, ship_mode, city)) AS shipment_rows,
           coalesce(sum(sales), 0) AS sales_total
    FROM lines
    GROUP BY order_date
"""

ERASED_LAYERS = f"""
    WITH lines AS (
        SELECT layer, order_date AS order_day, customer_id, segment, country, customer_name, postal_code,
               EXISTS (
                   SELECT 1 FROM erasure_requests AS request
                   WHERE {folded("request.customer_id")} = nullif({folded("line.customer_id")}, '')
               ) AS matches
        FROM (SELECT 'bronze' AS layer, * FROM {DATED_BRONZE} UNION ALL SELECT 'silver', * FROM {DATED_SILVER}) AS line
    ),
    gold AS (
        SELECT DISTINCT customer_id, segment, country, string_split(customer_name || ' ', ' ')[:2] AS names, matches
        FROM lines
        WHERE layer = 'silver'
    )
    SELECT layer, order_day,
           count(coalesce(customer_name, postal_code)) FILTER (matches) AS erased_rows, erased_rows > 0 AS rewritten,
           count(*) AS row_count, count(customer_name) FILTER (NOT matches) AS named_rows,
           count(postal_code) FILTER (NOT matches) AS postal_rows
    FROM lines
    GROUP BY layer, order_day
    UNION ALL
    SELECT 'gold', NULL, count(names) FILTER (matches) AS erased_rows, erased_rows > 0,
           count(DISTINCT (customer_id, segment, country, CASE WHEN NOT matches THEN names END)),
           count(names) FILTER (NOT matches), 0
    FROM gold
    HAVING count(*) > 0
"""
