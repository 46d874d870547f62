"""DuckDB SQL for the expected output of the streaming jobs after processing a full snapshot.

The final bronze and gold tables match the output of the batch jobs; see ``plans.sql``.
"""

from tillmere.plans.sql import SILVER_FROM_BRONZE
from tillmere.sources.sql import (
    DATED_BRONZE,
    SOURCE_COLUMN_LIST,
    parse_source_date_sql,
    format_iso_dates_sql,
)

STREAMED_SILVER = (
    f"SELECT {SOURCE_COLUMN_LIST} FROM {format_iso_dates_sql(SILVER_FROM_BRONZE)}"
)

DAILY_SEGMENT_SALES = f"""
    SELECT order_date, segment, count(*) AS line_count, coalesce(sum(sales), 0) AS sales_total
    FROM {format_iso_dates_sql(SILVER_FROM_BRONZE)}
    WHERE order_date IS NOT NULL
    GROUP BY ALL
"""

LOAD_QUALITY = f"""
    SELECT load_day, count(*) AS row_count,
           count(*) FILTER (order_id IS NULL OR product_id IS NULL OR order_date IS NULL OR sales IS NULL)
               AS critical_null_rows,
           count(order_date) - count(order_day) AS bad_date_rows,
           count(*) FILTER (load_day - order_day > 30) AS late_rows
    FROM (
        SELECT *, CAST(execution_datetime AS DATE) AS load_day, {parse_source_date_sql("order_date")} AS order_day
        FROM bronze_lines
    )
    GROUP BY load_day
"""

CLOSED_DAYS = f"""
    WITH loads AS (SELECT execution_datetime, max(order_date) AS newest FROM {DATED_BRONZE} GROUP BY 1)
    SELECT order_date, count(*) FILTER (NOT is_late) AS on_time_rows, count(*) FILTER (is_late) AS late_rows,
           min(execution_datetime) FILTER (is_late) AS first_late_load
    FROM (
        SELECT *, coalesce(
            (SELECT max(newest) FROM loads WHERE loads.execution_datetime < line.execution_datetime) - order_date > 30,
            false
        ) AS is_late
        FROM {DATED_BRONZE} AS line
    )
    GROUP BY order_date
"""
