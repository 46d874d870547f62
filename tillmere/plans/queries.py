"""Run the layer jobs against a snapshot.

Each query sets up its job's initial state in scratch space, runs the job and reads back the stored result. This
previews a job's effect without modifying the source data.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmere.columns import (
    CUSTOMER_SCHEMA,
    LINE_COLUMNS,
    REPAIRED_FROM,
    PARTITION_COLUMNS,
    SHIPMENT_COLUMNS,
    SOURCE_COLUMNS,
    TOTAL_ORDERS,
)
from tillmere.functions.dates import (
    date_literal,
    parse_day,
    timestamp_literal,
    from_utc_ntz,
    format_unpadded_date,
)
from tillmere.functions.numbers import total
from tillmere.operators.joins import null_safe_join
from tillmere.plans import bronze, erasure, gold, mending, retention, silver
from tillmere.plans.pipeline import Lake, run_pipeline
from tillmere.session import settings
from tillmere.sources import catalog, snapshot
from tillmere.sources.exports import read_export
from tillmere.sources.folders import join_path
from tillmere.sources.landing import read_landing, restore_landing_to_scratch
from tillmere.sources.lines import (
    bronze_table,
    get_repaired_bronze_table,
    get_quarantine_table,
    read_bronze,
    read_silver,
    silver_table,
)
from tillmere.sources.scratch import materialize, new_scratch_path
from tillmere.sources.tables import Table, get_listing_settings


def load_bronze_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Load all deliveries from CSV into an empty bronze table and return its rows."""
    bronze_path = new_scratch_path(spark, "bronze")
    bronze.load_bronze(
        spark,
        restore_landing_to_scratch(snapshot.deliveries(spark, folder)),
        bronze_path,
    )
    return (
        bronze_table(spark, bronze_path)
        .read()
        .withColumn("execution_datetime", from_utc_ntz("execution_datetime"))
    )


def bronze_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append new deliveries to bronze and return row counts and sales totals per delivery and order date."""
    table = _build_snapshot_bronze(spark, folder)
    bronze.append_new_deliveries(snapshot.deliveries(spark, folder), table.path)
    existing_files = (
        snapshot.bronze(spark, folder)
        .select("file_path", F.lit(False).alias("appended"))
        .distinct()
    )
    grouped = table.read().groupBy(
        "file_path", table.layout.stored_day().alias("order_day")
    )
    totals = grouped.agg(
        F.count("*").alias("row_count"), total("sales").alias("sales_total")
    )
    return totals.join(existing_files, "file_path", "left").fillna({"appended": True})


def bronze_delivery_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Reload duplicated or partially loaded deliveries and return before and after totals for every loaded delivery."""
    table = _build_snapshot_bronze(spark, folder)
    before_df = bronze.reload_deliveries(snapshot.deliveries(spark, folder), table.path)
    after_df = (
        table.read()
        .groupBy("file_path")
        .agg(F.count("*").alias("rows_after"), F.sum("sales").alias("sales_after"))
    )
    zero_filled_columns = {
        name: F.coalesce(name, F.lit(0)) for name in ("rows_after", "sales_after")
    }
    return before_df.join(after_df, "file_path", "left").withColumns(
        zero_filled_columns
    )


def bronze_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact bronze and summarize the rows, loads, sales and files in each partition."""
    compacted_path = new_scratch_path(spark, "bronze")
    bronze.compact_bronze(spark, snapshot.bronze_path(spark, folder), compacted_path)
    return bronze.summarize_partitions(bronze_table(spark, compacted_path).read())


def bronze_retention(
    spark: SparkSession, folder: str, silver_built_before: date | str = "2024-10-01"
) -> DataFrame:
    """Expire old deliveries already processed into silver and return before and after counts per delivery.

    Silver is built from the loads before ``silver_built_before``.
    """
    table = _build_snapshot_bronze(spark, folder)
    silver_path = new_scratch_path(spark, "silver")
    bronze_df = read_bronze(spark, snapshot.bronze_path(spark, folder))
    silver.build_silver(
        bronze_df.where(_is_before("execution_datetime", silver_built_before)),
        silver_path,
    )
    before_df = retention.expire_deliveries(spark, table.path, silver_path)
    after_df = table.read().groupBy("file_path").agg(F.count("*").alias("rows_after"))
    return before_df.join(after_df, "file_path", "left").fillna({"rows_after": 0})


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines quarantined by a strict load of all deliveries, with their raw text and rejection reason."""
    quarantine_path = new_scratch_path(spark, "quarantine")
    bronze.load_strictly(
        snapshot.deliveries(spark, folder),
        new_scratch_path(spark, "bronze"),
        quarantine_path,
    )
    return get_quarantine_table(spark, quarantine_path).read()


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the quarantine after a strict load and return the repaired bronze rows with their source file and line."""
    deliveries = snapshot.deliveries(spark, folder)
    bronze_path = new_scratch_path(spark, "bronze")
    quarantine_path = new_scratch_path(spark, "quarantine")
    bronze.load_strictly(deliveries, bronze_path, quarantine_path)
    days = mending.replay_quarantine(deliveries, bronze_path, quarantine_path)
    bronze_df = get_repaired_bronze_table(spark, bronze_path).read(days)
    return bronze_df.dropna(subset=REPAIRED_FROM).select(REPAIRED_FROM, *SOURCE_COLUMNS)


def load_silver_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver table from all of bronze and return its rows."""
    silver_path = new_scratch_path(spark, "silver")
    silver.load_silver(spark, snapshot.bronze_path(spark, folder), silver_path)
    silver_df = (
        silver_table(spark, silver_path)
        .read()
        .select(*LINE_COLUMNS, *PARTITION_COLUMNS)
    )
    return silver_df.withColumn(
        "execution_datetime", from_utc_ntz("execution_datetime")
    )


def silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert bronze into silver and return each line labeled 'inserted', 'updated' or 'kept'.

    A merge only processes the order dates in its input, so silver is deduplicated first.
    """
    table = silver_table(spark, new_scratch_path(spark, "silver"))
    table.unshuffled().replace(
        silver.deduplicate_lines(
            read_silver(spark, snapshot.silver_path(spark, folder))
        )
    )
    run_at = silver.upsert_silver(
        read_bronze(spark, snapshot.bronze_path(spark, folder)), table.path
    )
    action = F.when(
        F.col("execution_datetime") == timestamp_literal(run_at), F.col("merge_action")
    ).otherwise("kept")
    return table.read().select(*SOURCE_COLUMNS, action.alias("merge_action"))


def silver_partition_backfill(
    spark: SparkSession,
    folder: str,
    built_before: date | str = "2024-10-01",
    first: date | str = "2024-09-01",
    last: date | str = "2024-09-30",
) -> DataFrame:
    """Build silver from loads before ``built_before``, backfill an order date range from all loads and return it."""
    bronze_path = snapshot.bronze_path(spark, folder)
    table = silver_table(spark, new_scratch_path(spark, "silver"))
    silver.build_silver(
        read_bronze(spark, bronze_path).where(
            _is_before("execution_datetime", built_before)
        ),
        table.path,
    )
    silver.backfill_silver(spark, bronze_path, table.path, first, last)
    in_range = table.layout.stored_day().between(
        date_literal(parse_day(first)), date_literal(parse_day(last))
    )
    return table.read().select(
        *SOURCE_COLUMNS, F.coalesce(in_range, F.lit(False)).alias("rebuilt")
    )


def silver_rerun_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver without the duplicates and stale versions from repeated appends, with ``removed_rows`` per line."""
    repaired_df = silver.repair_silver(
        spark, snapshot.silver_path(spark, folder), new_scratch_path(spark, "silver")
    )
    return repaired_df.select(*LINE_COLUMNS, "removed_rows")


def silver_load_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver from all of bronze, roll back the latest load and return the changed lines."""
    bronze_path = snapshot.bronze_path(spark, folder)
    silver_path = new_scratch_path(spark, "silver")
    silver.build_silver(read_bronze(spark, bronze_path), silver_path)
    return silver.withdraw_load(spark, bronze_path, silver_path)


def catalog_partition_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Count silver rows per partition through the catalog, before and after appending the latest run."""

    def count_rows_by_partition(count_alias: str) -> DataFrame:
        with settings(spark, get_listing_settings(spark)):
            return materialize(
                spark.table(table_name)
                .groupBy(*PARTITION_COLUMNS)
                .agg(F.count("*").alias(count_alias)),
                count_alias,
            )

    earlier_runs, latest_run = _split_off_latest_run(
        read_silver(spark, snapshot.silver_path(spark, folder))
    )
    table = silver_table(spark, new_scratch_path(spark, "silver"))
    table.append(earlier_runs)
    table_name = catalog.register(table, "silver", "sales")
    before_df = count_rows_by_partition("rows_before")
    catalog.register(table, "silver", "sales", table.append(latest_run))
    counts = null_safe_join(
        count_rows_by_partition("rows_after"), before_df, PARTITION_COLUMNS, "left"
    )
    return counts.select(*PARTITION_COLUMNS, "rows_before", "rows_after").fillna(
        {"rows_before": 0}
    )


def latest_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver's latest order date, as a date and an unpadded string, and its number of dated partitions."""
    order_dates = gold.get_distinct_order_dates(snapshot.silver(spark, folder))
    summary_df = order_dates.agg(
        F.max("order_date").alias("latest_date"), F.count("*").alias("partition_count")
    )
    return summary_df.select(
        "latest_date",
        format_unpadded_date("latest_date").alias("latest_text"),
        "partition_count",
    )


def gold_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales table from silver and return its rows."""
    gold_path = new_scratch_path(spark, "gold")
    gold.load_sales(spark, snapshot.silver_path(spark, folder), gold_path)
    return gold.with_iso_order_date(gold.get_sales_table(spark, gold_path).read())


def gold_customer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer table as of silver's latest order date and return its rows."""
    gold_path = new_scratch_path(spark, "gold")
    gold.load_customers(spark, snapshot.silver_path(spark, folder), gold_path)
    return gold.get_customer_table(spark, gold_path).read()


def gold_customer_as_of(
    spark: SparkSession, folder: str, as_of: date | str = "2023-6-5"
) -> DataFrame:
    """Compute the customer table for a historical as-of date."""
    return gold.compute_customer_activity(snapshot.silver(spark, folder), as_of)


def gold_layer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and register both gold tables and return the row count, order count and as-of date of each."""
    gold_path = new_scratch_path(spark, "gold")
    as_of = gold.load_gold(spark, snapshot.silver_path(spark, folder), gold_path)

    def summarize_table(name: str, table: Table, order_count: Column) -> DataFrame:
        counts = table.read().agg(
            F.count("*").alias("row_count"), order_count.alias("order_count")
        )
        return counts.select(
            F.lit(name).alias("table_name"),
            "*",
            date_literal(as_of).alias("as_of_date"),
        )

    sales_summary = summarize_table(
        "sales", gold.get_sales_table(spark, gold_path), F.count_distinct("order_id")
    )
    return sales_summary.unionByName(
        summarize_table(
            "customer", gold.get_customer_table(spark, gold_path), total(TOTAL_ORDERS)
        )
    )


def gold_sales_date_range(
    spark: SparkSession,
    folder: str,
    first: date | str = "2023-11-15",
    last: date | str = "2024-01-15",
) -> DataFrame:
    """Build the sales table and read back the shipments in an order date range."""
    gold_path = new_scratch_path(spark, "gold")
    gold.load_sales(spark, snapshot.silver_path(spark, folder), gold_path)
    return gold.read_sales_between(spark, gold_path, first, last)


def gold_sales_refresh(
    spark: SparkSession, folder: str, built_before: date | str = "2025-04-01"
) -> DataFrame:
    """Build sales from loads before ``built_before``, apply the rest and return the added and removed shipments."""
    bronze_path = snapshot.bronze_path(spark, folder)
    gold_path = new_scratch_path(spark, "gold")
    bronze_df = read_bronze(spark, bronze_path)
    is_before_cutoff = _is_before("execution_datetime", built_before)

    def to_silver(df: DataFrame) -> DataFrame:
        return silver.get_latest_values(silver.normalize_dates(df), SHIPMENT_COLUMNS)

    gold.get_sales_table(spark, gold_path).replace(
        gold.shipments(to_silver(bronze_df.where(is_before_cutoff)))
    )
    days = bronze.get_order_days(bronze_df.where(~is_before_cutoff))
    return gold.with_iso_order_date(
        gold.refresh_sales(
            to_silver(read_bronze(spark, bronze_path, days)), gold_path, days
        )
    )


def gold_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer table rows changed by silver's latest run."""
    silver_path = snapshot.silver_path(spark, folder)
    gold_path = new_scratch_path(spark, "gold")
    earlier_runs, _ = _split_off_latest_run(read_silver(spark, silver_path))
    gold.get_customer_table(spark, gold_path).replace(
        gold.compute_customer_activity(earlier_runs, gold.latest_date(earlier_runs))
    )
    return gold.upsert_customers(spark, silver_path, gold_path)


def gold_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export both gold tables to CSV and read back the customer export."""
    silver_df = read_silver(spark, snapshot.silver_path(spark, folder))
    export_path = new_scratch_path(spark, "export")
    gold.export_tables(
        gold.shipments(silver_df),
        gold.compute_customer_activity(silver_df, gold.latest_date(silver_df)),
        export_path,
    )
    return read_export(spark, join_path(export_path, "customer"), CUSTOMER_SCHEMA)


def medallion_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the CSV files and return the customer table."""
    landing_path = restore_landing_to_scratch(snapshot.deliveries(spark, folder))
    lake = run_pipeline(
        read_landing(spark, landing_path), new_scratch_path(spark, "lake")
    )
    return gold.get_customer_table(spark, lake.gold_path).read()


def medallion_restart(
    spark: SparkSession, folder: str, first_run_before: date | str = "2025-07-01"
) -> DataFrame:
    """Load the earlier files, stop a run over all files after bronze, resume it and return the sales table."""
    deliveries = snapshot.deliveries(spark, folder)
    lake_path = new_scratch_path(spark, "lake")
    run_pipeline(
        deliveries.where(_is_before("arrived_at", first_run_before)), lake_path
    )
    run_pipeline(deliveries, lake_path, stop_after="bronze")
    lake = run_pipeline(deliveries, lake_path)
    return gold.with_iso_order_date(gold.get_sales_table(spark, lake.gold_path).read())


def medallion_incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load new deliveries into a pre-populated lake and return each layer's row counts per order date.

    ``history_rows`` counts the silver lines that are not in bronze.
    """
    lake = _build_snapshot_lake(spark, folder)
    gold.load_sales(spark, snapshot.silver_path(spark, folder), lake.gold_path)
    run_pipeline(snapshot.deliveries(spark, folder), lake.path)

    bronze_df = silver.normalize_dates(bronze_table(spark, lake.bronze_path).read())
    silver_df = silver_table(spark, lake.silver_path).read()
    sales_df = gold.get_sales_table(spark, lake.gold_path).read()
    dfs_by_metric = {
        "bronze_rows": bronze_df.select("order_date"),
        "silver_rows": silver_df.select("order_date", "sales"),
        "history_rows": silver.find_missing_keys(silver_df, bronze_df).select(
            "order_date"
        ),
        "shipment_rows": gold.with_iso_order_date(sales_df).select("order_date"),
    }
    grouped = _union_with_labels(dfs_by_metric, "counted_as").groupBy(
        F.col("order_date").cast("date").alias("order_date")
    )
    counts = [
        F.count_if(F.col("counted_as") == name).alias(name) for name in dfs_by_metric
    ]
    return grouped.agg(*counts, total("sales").alias("sales_total"))


def customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the erasure requests and return counts of erased rows and remaining PII per layer and order date."""
    lake = _build_snapshot_lake(spark, folder)
    erased_counts = erasure.erase_customers(
        snapshot.erasure_requests(spark, folder),
        lake.bronze_path,
        lake.silver_path,
        lake.gold_path,
    )
    tables = {
        "bronze": bronze_table(spark, lake.bronze_path),
        "silver": silver_table(spark, lake.silver_path),
    }
    dfs_by_layer = {
        layer: table.read().select(
            table.layout.stored_day().alias("order_day"), *erasure.LINE_PII_COLUMNS
        )
        for layer, table in tables.items()
    }
    customers = gold.get_customer_table(spark, lake.gold_path).read()
    dfs_by_layer["gold"] = customers.select(
        F.coalesce(*erasure.CUSTOMER_PII_COLUMNS).alias("customer_name")
    )
    key_columns = ["layer", "order_day"]
    columns_by_metric = {
        "row_count": "*",
        "named_rows": "customer_name",
        "postal_rows": "postal_code",
    }
    remaining_counts = (
        _union_with_labels(dfs_by_layer, "layer")
        .groupBy(key_columns)
        .agg(
            *[F.count(column).alias(name) for name, column in columns_by_metric.items()]
        )
    )
    report = null_safe_join(
        remaining_counts, erased_counts, key_columns, "left"
    ).fillna({"erased_rows": 0})
    return report.select(
        *key_columns,
        "erased_rows",
        (F.col("erased_rows") > 0).alias("rewritten"),
        *columns_by_metric
    )


def _union_with_labels(
    dfs_by_label: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    labeled_dfs = [
        df.withColumn(label_column, F.lit(label)) for label, df in dfs_by_label.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs)


def _build_snapshot_lake(spark: SparkSession, folder: str) -> Lake:
    """Create a scratch lake with the snapshot's bronze and silver data and a customer table built from that silver."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    silver_path = snapshot.silver_path(spark, folder)
    bronze_table(spark, lake.bronze_path).append(
        read_bronze(spark, snapshot.bronze_path(spark, folder))
    )
    silver_table(spark, lake.silver_path).append(read_silver(spark, silver_path))
    gold.load_customers(spark, silver_path, lake.gold_path)
    return lake


def _is_before(time_column: str, cutoff_date: date | str) -> Column:
    return F.col(time_column) < date_literal(parse_day(cutoff_date)).cast(
        "timestamp_ntz"
    )


def _build_snapshot_bronze(spark: SparkSession, folder: str) -> Table:
    table = bronze_table(spark, new_scratch_path(spark, "bronze"))
    table.append(read_bronze(spark, snapshot.bronze_path(spark, folder)))
    return table


def _split_off_latest_run(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    latest_run_at = timestamp_literal(lines.agg(F.max("execution_datetime")).first()[0])
    return lines.where(F.col("execution_datetime") < latest_run_at), lines.where(
        F.col("execution_datetime") == latest_run_at
    )
