"""Bronze retention: delete old deliveries without losing order lines that silver hasn't ingested yet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmere.columns import LINE_KEY, PARTITION_COLUMNS
from tillmere.functions.dates import iso_date, source_date
from tillmere.operators.joins import null_safe_join
from tillmere.session import logged
from tillmere.sources.ledger import get_loaded_folders
from tillmere.sources.lines import bronze_table, read_bronze, silver_table
from tillmere.sources.scratch import materialize, materialized
from tillmere.sources.tables import Table, collect_distinct_dates

RETENTION_DAYS = 180


@logged("bronze retention")
def expire_deliveries(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Delete old deliveries from bronze once silver has the same or a newer version of all their lines.

    Returns each ``file_path`` with its ``last_load``, ``rows_before``, ``pending_rows`` (not yet in silver) and
    ``status``: 'recent' within ``keep_days`` of the table's latest load, else 'held' if any row is pending, else
    'expired'. Only partitions with expired rows are rewritten. A fully expired partition keeps a folder with no rows.
    """
    if keep_days < 0:
        raise ValueError("the days to keep can't be negative")
    bronze = bronze_table(spark, bronze_path).recover()
    silver = silver_table(spark, silver_path).recover()
    partition_stats = _count_pending_by_partition(bronze, silver)
    aggregates = [F.sum(name).alias(name) for name in ("rows_before", "pending_rows")]
    age_days = F.datediff(
        partition_stats.agg(F.max("last_load")).scalar().cast("date"),
        F.col("last_load").cast("date"),
    )
    # Treat deliveries without a load timestamp as recent, since their age is unknown.
    is_recent = F.coalesce(age_days <= keep_days, F.lit(True))
    status = (
        F.when(is_recent, "recent")
        .when(F.col("pending_rows") > 0, "held")
        .otherwise("expired")
    )
    deliveries = partition_stats.groupBy("file_path").agg(
        F.max("last_load").alias("last_load"), *aggregates
    )
    deliveries = materialize(deliveries.withColumn("status", status), "deliveries")

    expired = deliveries.where(F.col("status") == "expired").select("file_path")
    if dates := collect_distinct_dates(
        null_safe_join(partition_stats, expired, ["file_path"], "left_semi"),
        bronze.layout.stored_day(),
    ):
        # Record these folders in the ledger first, so they aren't reloaded if they are still in the landing area.
        get_loaded_folders(bronze)
        retained = null_safe_join(
            read_bronze(spark, bronze_path, dates), expired, ["file_path"], "left_anti"
        )
        bronze.rewrite(retained, dates)
    return deliveries


def _count_pending_by_partition(bronze: Table, silver: Table) -> DataFrame:
    """Count total and pending rows per delivery and partition. Pending rows are missing or outdated in silver."""
    silver_lines = silver.read().withColumn("order_date", iso_date("order_date"))
    latest_versions = silver_lines.groupBy(*LINE_KEY).agg(
        F.max("row_id").alias("held_id"), F.lit(True).alias("is_held")
    )
    with materialized(latest_versions, "held") as silver_versions:
        bronze_lines = bronze.read().withColumn("order_date", source_date("order_date"))
        joined = null_safe_join(bronze_lines, silver_versions, LINE_KEY, "left")
        is_newer = F.coalesce(
            F.col("row_id") > F.col("held_id"), F.col("row_id").isNotNull()
        )
        partition_stats = joined.groupBy("file_path", *PARTITION_COLUMNS).agg(
            F.max("execution_datetime").alias("last_load"),
            F.count("*").alias("rows_before"),
            F.count_if(F.col("is_held").isNull() | is_newer).alias("pending_rows"),
        )
        return materialize(partition_stats, "pending")
