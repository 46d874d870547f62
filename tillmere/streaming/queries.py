"""Queries that run the streaming jobs against a snapshot.

Each query streams all of its input and returns the final state of the job's output table. Tables are replayed in
load order, and the job is restarted between batches.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillmere.columns import CRITICAL_COLUMNS, SHIPMENT_COLUMNS, SOURCE_COLUMNS
from tillmere.functions.dates import from_utc_ntz
from tillmere.plans import gold
from tillmere.session import STATE_STORE_SETTINGS, settings
from tillmere.sources import snapshot
from tillmere.sources.deliveries import ArchivedDeliveries
from tillmere.sources.landing import restore_landing_to_scratch
from tillmere.sources.lines import bronze_table, silver_table
from tillmere.sources.scratch import new_scratch_path
from tillmere.streaming import customers, daily_sales, layers, monitors
from tillmere.streaming.batches import replay, run_available_now


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all raw delivery lines into bronze and return the resulting table."""
    archive = snapshot.deliveries(spark, folder)
    path = new_scratch_path(spark, "bronze")

    def build_writer(raw_lines_df: DataFrame) -> DataStreamWriter:
        return layers.ingest_bronze(
            ArchivedDeliveries(archive.files, raw_lines_df), path
        )

    replay(archive.raw_lines, F.col("line_id"), build_writer)
    return (
        bronze_table(spark, path)
        .read()
        .withColumn("execution_datetime", from_utc_ntz("execution_datetime"))
    )


def stream_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all delivery CSV files from a landing area and return the bronze table without load timestamps."""
    archive = snapshot.deliveries(spark, folder)
    path = new_scratch_path(spark, "bronze")
    table = bronze_table(spark, path).recover()
    writer = layers.ingest_landing_files(
        spark, restore_landing_to_scratch(archive), path
    )
    run_available_now(writer, new_scratch_path(spark, "checkpoint"))
    return table.read().drop("execution_datetime")


def stream_silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of all bronze rows into silver and return the resulting table."""
    path = new_scratch_path(spark, "silver")
    replay(
        snapshot.bronze(spark, folder),
        _get_load_sort_key(),
        partial(layers.maintain_silver, silver_path=path),
    )
    return silver_table(spark, path).read().select(*SOURCE_COLUMNS)


def stream_gold_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all silver rows and return the gold sales table."""
    path = new_scratch_path(spark, "gold")
    silver_df = snapshot.silver(spark, folder).select(
        *SHIPMENT_COLUMNS, "execution_datetime"
    )
    replay(
        silver_df, _get_load_sort_key(), partial(layers.maintain_sales, gold_path=path)
    )
    return gold.with_iso_order_date(gold.get_sales_table(spark, path).read())


def stream_gold_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all silver rows and return the gold customer table."""
    path = new_scratch_path(spark, "gold")
    silver_df = snapshot.silver(spark, folder).select(
        *gold.CUSTOMER_SOURCE_COLUMNS, "execution_datetime"
    )
    with settings(spark, STATE_STORE_SETTINGS):
        replay(
            silver_df,
            _get_load_sort_key(),
            partial(customers.maintain_customers, gold_path=path),
        )
    return gold.get_customer_table(spark, path).read()


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all bronze rows and return daily sales per segment."""
    path = new_scratch_path(spark, "daily-sales")
    replay(
        snapshot.bronze(spark, folder),
        _get_load_sort_key(),
        partial(daily_sales.maintain_daily_sales, path=path),
    )
    return daily_sales.get_totals_table(spark, path).read()


def stream_load_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all bronze rows and return data quality metrics per load date."""
    path = new_scratch_path(spark, "load-quality")
    bronze_df = snapshot.bronze(spark, folder).select(
        *CRITICAL_COLUMNS, "execution_datetime"
    )
    replay(bronze_df, _get_load_sort_key(), partial(monitors.watch_quality, path=path))
    return monitors.get_quality_table(spark, path).read()


def stream_day_close(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all bronze rows and return counts of rows that arrived before and after each order date was closed."""
    path = new_scratch_path(spark, "day-close")
    replay(
        snapshot.bronze(spark, folder),
        _get_load_sort_key(),
        partial(monitors.close_days, path=path),
    )
    return monitors.get_arrival_stats_table(spark, path).read().drop("first_load")


def _get_load_sort_key() -> Column:
    return F.unix_date(F.col("execution_datetime").cast("date"))
