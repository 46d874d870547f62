"""Test that every query with an exact result matches its reference SQL."""

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tillmere.plans import queries as plans
from tillmere.plans import sql as plans_sql
from tillmere.quality import queries as quality
from tillmere.quality import sql as quality_sql
from tillmere.reports import queries as reports
from tillmere.reports import sql as reports_sql
from tillmere.streaming import queries as streaming
from tillmere.streaming import sql as streaming_sql

EXACT_QUERIES = {
    plans.bronze_incremental_load: plans_sql.BRONZE_WITH_NEW_DELIVERIES,
    plans.bronze_delivery_reload: plans_sql.RELOADED_DELIVERIES,
    plans.bronze_compaction: plans_sql.COMPACTED_PARTITIONS,
    plans.bronze_retention: plans_sql.RETAINED_DELIVERIES,
    plans.csv_quarantine: plans_sql.REJECTED_LINES,
    plans.quarantine_replay: plans_sql.REPAIRED_LINES,
    plans.silver_upsert: plans_sql.MERGED_SILVER,
    plans.silver_partition_backfill: plans_sql.BACKFILLED_SILVER,
    plans.silver_rerun_repair: plans_sql.REPAIRED_SILVER,
    plans.silver_load_rollback: plans_sql.WITHDRAWN_LINES,
    plans.catalog_partition_refresh: plans_sql.REFRESHED_PARTITIONS,
    plans.latest_order_date: plans_sql.LATEST_ORDER_DATE,
    plans.gold_sales_load: plans_sql.SALES_TABLE,
    plans.gold_customer_load: plans_sql.CUSTOMER_TABLE,
    plans.gold_customer_as_of: plans_sql.EARLIER_CUSTOMER_TABLE,
    plans.gold_layer_load: plans_sql.GOLD_SUMMARY,
    plans.gold_sales_date_range: plans_sql.SALES_IN_RANGE,
    plans.gold_sales_refresh: plans_sql.SALES_CHANGES,
    plans.gold_customer_upsert: plans_sql.CUSTOMER_CHANGES,
    plans.gold_csv_export: plans_sql.CUSTOMER_TABLE,
    plans.medallion_full_run: plans_sql.CUSTOMERS_FROM_DELIVERIES,
    plans.medallion_restart: plans_sql.SALES_FROM_DELIVERIES,
    plans.medallion_incremental_run: plans_sql.DAYS_AFTER_INCREMENTAL_LOAD,
    plans.customer_erasure: plans_sql.ERASED_LAYERS,
    quality.bronze_validation: quality_sql.BRONZE_CHECKS,
    quality.silver_validation: quality_sql.SILVER_CHECKS,
    quality.gold_validation: quality_sql.GOLD_CHECKS,
    quality.column_name_normalization: quality_sql.HEADER_NAMES,
    quality.csv_type_inference: quality_sql.INFERRED_TYPES,
    quality.csv_schema_drift: quality_sql.SCHEMA_DRIFT,
    quality.schema_merge_read: quality_sql.MERGED_COLUMN_COMPLETENESS,
    quality.date_parse_audit: quality_sql.DATE_AUDIT,
    quality.date_recovery_audit: quality_sql.RECOVERED_DATES,
    quality.delivery_resend_report: quality_sql.RESENT_ROWS,
    quality.delivery_volume_report: quality_sql.LOAD_VOLUMES,
    quality.spelling_variant_audit: quality_sql.SPELLING_VARIANTS,
    quality.sales_outlier_lines: quality_sql.SALES_OUTLIERS,
    quality.late_arrival_report: quality_sql.LATE_ARRIVALS,
    quality.delivery_quality_gate: quality_sql.DELIVERY_ERROR_COUNTS,
    quality.delivery_row_reconciliation: quality_sql.DELIVERY_ROW_COUNTS,
    quality.layer_key_reconciliation: quality_sql.KEY_RECONCILIATION,
    quality.silver_source_lineage: quality_sql.SOURCE_LINEAGE,
    quality.partition_gaps: quality_sql.COUNTRY_GAPS,
    quality.duplicate_key_report: quality_sql.DUPLICATE_KEYS,
    quality.line_revision_log: quality_sql.LINE_REVISIONS,
    quality.incomplete_key_audit: quality_sql.NULL_KEY_COLLISIONS,
    quality.redated_line_audit: quality_sql.REDATED_LINES,
    quality.customer_attribute_conflicts: quality_sql.ATTRIBUTE_CONFLICTS,
    quality.customer_name_split_audit: quality_sql.NAME_SPLIT_ERRORS,
    reports.order_totals: reports_sql.ORDER_TOTALS,
    reports.daily_sales_windows: reports_sql.DAILY_SALES_WINDOWS,
    reports.sales_rollup: reports_sql.SALES_ROLLUP,
    reports.monthly_sales_growth: reports_sql.MONTHLY_GROWTH,
    reports.sales_restatement_report: reports_sql.SALES_RESTATEMENTS,
    reports.customer_sales_windows: reports_sql.CUSTOMER_SALES_WINDOWS,
    reports.customer_history: reports_sql.CUSTOMER_HISTORY,
    reports.customer_identity_groups: reports_sql.IDENTITY_GROUPS,
    reports.customer_rfm_scores: reports_sql.RFM_SCORES,
    reports.cohort_retention: reports_sql.COHORT_RETENTION,
    reports.rolling_active_customers: reports_sql.ROLLING_CUSTOMERS,
    reports.customer_month_end_snapshots: reports_sql.MONTH_END_COUNTS,
    reports.shipping_lead_times: reports_sql.LEAD_TIMES,
    reports.open_shipment_backlog: reports_sql.SHIPMENT_BACKLOG,
    reports.product_catalog: reports_sql.PRODUCT_CATALOG,
    reports.top_products_by_month: reports_sql.TOP_PRODUCTS,
    reports.product_pair_affinity: reports_sql.PAIR_AFFINITY,
    streaming.stream_landing_ingest: plans_sql.LOADED_BRONZE,
    streaming.stream_silver_upsert: streaming_sql.STREAMED_SILVER,
    streaming.stream_gold_sales: plans_sql.SALES_TABLE,
    streaming.stream_gold_customer: plans_sql.CUSTOMER_TABLE,
    streaming.stream_daily_sales: streaming_sql.DAILY_SEGMENT_SALES,
    streaming.stream_load_quality: streaming_sql.LOAD_QUALITY,
    streaming.stream_day_close: streaming_sql.CLOSED_DAYS,
}


def run_times(df):
    """Return the age in microseconds of each distinct execution timestamp, asserting all are under ten minutes old."""
    age = F.unix_micros(F.current_timestamp()) - F.unix_micros("execution_datetime")
    ages = [row[0] for row in df.select(age).distinct().collect()]
    assert all(0 <= age_micros < 600e6 for age_micros in ages)
    return ages


@pytest.mark.parametrize("query", EXACT_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, snapshot, query, plan_of):
    result_df = query(spark, snapshot)
    assert_matches_sql(result_df, snapshot, EXACT_QUERIES[query])
    plan = plan_of(result_df)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert "AS _place" not in plan or "row_number(), 1, Partial" in plan


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (plans.latest_order_date, "order_date"),
        (
            plans.gold_customer_as_of,
            "order_id order_date customer_id customer_name segment country",
        ),
        (quality.silver_validation, "order_id order_date product_id"),
        (quality.layer_key_reconciliation, "row_id order_id order_date product_id"),
        (reports.rolling_active_customers, "order_date customer_id"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_prunes_unused_columns(spark, odd_snapshot, plan_of, query, columns):
    read_schemas = re.findall(
        "ReadSchema: struct<(.*)>", plan_of(query(spark, odd_snapshot))
    )
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == set(columns.split())


def test_bronze_load_keeps_all_lines_with_one_execution_timestamp(spark, snapshot):
    bronze_df = plans.load_bronze_layer(spark, snapshot)
    assert_matches_sql(
        bronze_df.drop("execution_datetime"), snapshot, plans_sql.LOADED_BRONZE
    )
    assert len(run_times(bronze_df)) <= 1


def test_streaming_bronze_ingest_matches_batch_load(spark, snapshot):
    bronze_df = streaming.stream_bronze_ingest(spark, snapshot)
    assert_matches_sql(
        bronze_df.drop("execution_datetime"), snapshot, plans_sql.LOADED_BRONZE
    )
    assert bronze_df.isEmpty() or len(run_times(bronze_df)) > 1


def test_silver_load_keeps_latest_lines_and_sets_lineage_columns(spark, snapshot):
    silver_df = plans.load_silver_layer(spark, snapshot)
    assert_matches_sql(
        silver_df.drop("file_path", "execution_datetime"),
        snapshot,
        plans_sql.LOADED_SILVER,
    )
    assert len(run_times(silver_df)) <= 1
    assert {
        row.file_path for row in silver_df.select("file_path").distinct().collect()
    } <= {f"file://{snapshot}/"}
