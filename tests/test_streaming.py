"""Test that streaming jobs produce the same results regardless of micro-batch boundaries or interruptions."""

import os
from functools import partial
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tests.samples import SHORT_HEADER, write_landing_files, collect_sorted
from tillmere.columns import SOURCE_COLUMNS
from tillmere.plans import gold
from tillmere.plans import sql as plans_sql
from tillmere.sources import snapshot as snapshots
from tillmere.sources.journal import Journal
from tillmere.sources.lines import read_bronze, silver_table
from tillmere.sources.tables import Table
from tillmere.streaming import customers, daily_sales, layers, monitors, queries, sql
from tillmere.streaming.batches import run_available_now

SILVER_JOB = layers.maintain_silver, lambda *args: silver_table(*args).read().select(
    *SOURCE_COLUMNS
)
SALES_JOB = layers.maintain_sales, lambda *args: gold.with_iso_order_date(
    gold.get_sales_table(*args).read()
)
CUSTOMER_JOB = (
    customers.maintain_customers,
    lambda *args: gold.get_customer_table(*args).read(),
)
DAILY_SALES_JOB = (
    daily_sales.maintain_daily_sales,
    lambda *args: daily_sales.get_totals_table(*args).read(),
)
QUALITY_JOB = (
    monitors.watch_quality,
    lambda *args: monitors.get_quality_table(*args).read(),
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends any given rows to the stream source and runs a job on the available data."""

    def run_job(job, schema, batch_df=None):
        source_path = str(tmp_path / "inbox")
        if batch_df is not None:
            batch_df.write.mode("append").parquet(source_path)
        writer = job(
            spark.readStream.schema(schema).parquet(source_path),
            str(tmp_path / "target"),
        )
        run_available_now(writer, str(tmp_path / "checkpoint"))

    return run_job


@pytest.mark.parametrize(
    ("read", "job", "result", "expected", "stop"),
    [
        pytest.param(
            snapshots.bronze,
            *SILVER_JOB,
            sql.STREAMED_SILVER,
            (Journal, "record"),
            id="silver"
        ),
        pytest.param(
            snapshots.silver,
            *SALES_JOB,
            plans_sql.SALES_TABLE,
            (Journal, "record"),
            id="sales"
        ),
        pytest.param(
            snapshots.silver,
            *CUSTOMER_JOB,
            plans_sql.CUSTOMER_TABLE,
            (Journal, "record", 2),
            id="customers"
        ),
        pytest.param(
            snapshots.bronze,
            *DAILY_SALES_JOB,
            sql.DAILY_SEGMENT_SALES,
            (Table, "rewrite"),
            id="daily sales"
        ),
        pytest.param(
            snapshots.bronze,
            *QUALITY_JOB,
            sql.LOAD_QUALITY,
            (Table, "_overwrite"),
            id="quality"
        ),
    ],
)
def test_result_is_unaffected_by_out_of_order_batches_and_interruption(
    spark, odd_snapshot, tmp_path, feed, stop_at, read, job, result, expected, stop
):
    source_df = read(spark, odd_snapshot)
    first_df, second_df, third_df = [
        source_df.where(F.pmod(F.xxhash64(*source_df.columns), 3) == bucket)
        for bucket in range(3)
    ]
    feed(job, source_df.schema, first_df)
    with stop_at(*stop):
        feed(job, source_df.schema, second_df)
    feed(job, source_df.schema, third_df)
    assert_matches_sql(result(spark, str(tmp_path / "target")), odd_snapshot, expected)


def test_customer_windows_advance_with_each_batch(spark, odd_snapshot, tmp_path, feed):
    silver_df = snapshots.silver(spark, odd_snapshot)
    order_date = F.coalesce("order_date", F.lit(""))
    for start, end in pairwise(["", "2023-06-06", "2024-02-02", "2024-03-03", "~"]):
        feed(
            customers.maintain_customers,
            silver_df.schema,
            silver_df.where((order_date >= start) & (order_date < end)),
        )
        processed_df = silver_df.where(order_date < end)
        actual_df = gold.get_customer_table(spark, str(tmp_path / "target")).read()
        assert collect_sorted(actual_df) == collect_sorted(
            gold.compute_customer_activity(processed_df, gold.latest_date(processed_df))
        )


def test_late_rows_are_routed_to_backfill_once_when_load_spans_batches(
    spark, odd_snapshot, tmp_path, feed, stop_at
):
    bronze_df = snapshots.bronze(spark, odd_snapshot)
    target_path = str(tmp_path / "target")
    run_job = partial(feed, monitors.close_days, bronze_df.schema)
    in_first_batch = F.expr(
        "(execution_datetime, coalesce(row_id, 0)) < (TIMESTAMP_NTZ '2024-10-01', 5L)"
    )
    run_job(bronze_df.where(in_first_batch))
    with stop_at(Table, "rewrite"):
        run_job(bronze_df.where(~in_first_batch))
    run_job()
    arrival_stats_df = monitors.get_arrival_stats_table(spark, target_path).read()
    backfill_df = monitors.get_backfill_table(spark, target_path).read()
    assert_matches_sql(
        arrival_stats_df.drop("first_load"), odd_snapshot, sql.CLOSED_DAYS
    )
    assert (
        backfill_df.count() == arrival_stats_df.agg(F.sum("late_rows")).first()[0] > 0
    )
    assert backfill_df.exceptAll(bronze_df).isEmpty()


def test_landing_files_are_ingested_exactly_once_regardless_of_age_or_header(
    spark, tmp_path, stop_at
):
    landing_dir = tmp_path / "landing"
    bronze_path = str(tmp_path / "bronze")

    def ingest(files):
        run_available_now(
            layers.ingest_landing_files(
                spark, write_landing_files(landing_dir, files), bronze_path
            ),
            str(tmp_path / "checkpoint"),
        )

    ingest({"web/1/a b.csv": [SHORT_HEADER, "1,O1,P1,04/03/2024,,1"]})
    write_landing_files(landing_dir, {"web/2/a.csv": ["Discount,Row ID", "0.1,2"]})
    os.utime(landing_dir / "web/2/a.csv", (0, 86400))
    with stop_at(Journal, "record"):
        ingest({})
    ingest({})
    assert collect_sorted(
        read_bronze(spark, bronze_path), "row_id", "discount", "file_path"
    ) == [
        (1, None, "web/1/"),
        (2, "0.1", "web/2/"),
    ]


def test_streaming_silver_upsert_shuffles_each_of_two_batches_once(
    spark, odd_snapshot, shuffles_of
):
    assert shuffles_of(lambda: queries.stream_silver_upsert(spark, odd_snapshot)) == 2
