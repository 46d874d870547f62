"""Aggregate daily sales per segment from a bronze stream, with corrections superseding earlier versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillmere.columns import SOURCE_COLUMNS, SOURCE_SCHEMA, build_schema
from tillmere.functions.dates import month_start
from tillmere.functions.numbers import total
from tillmere.plans.silver import normalize_dates, get_latest_versions
from tillmere.sources.folders import join_path
from tillmere.sources.layouts import DateColumnLayout
from tillmere.sources.tables import Table, collect_distinct_dates
from tillmere.streaming.batches import for_each_batch

TOTALS_SCHEMA = build_schema(
    order_date="string", segment="string", line_count="long", sales_total="double"
)
VERSIONS_SCHEMA = build_schema(SOURCE_SCHEMA, order_month="date")


def get_totals_table(spark: SparkSession, path: str) -> Table:
    """Return the totals table that ``maintain_daily_sales`` writes under ``path``."""
    return Table(spark, join_path(path, "totals"), TOTALS_SCHEMA)


def maintain_daily_sales(bronze: DataFrame, path: str) -> DataStreamWriter:
    """Maintain line counts and sales totals per order date and segment.

    Incoming versions are appended to a log, from which the affected dates are reaggregated. Subtracting superseded
    amounts instead would accumulate rounding errors and could never retract an infinite value.
    """

    def update_totals(batch_df: DataFrame, change: str) -> None:
        spark = batch_df.sparkSession
        versions = _get_versions_table(spark, path).recover()
        totals = get_totals_table(spark, path).recover()
        order_date = F.col("order_date").cast("date")
        months = versions.append(
            batch_df.withColumn("order_month", month_start(order_date)), change
        )
        is_affected = F.col("order_date").isin(
            [day.isoformat() for day in collect_distinct_dates(batch_df, order_date)]
        )
        updated_totals = (
            get_latest_versions(
                versions.read(months).where(is_affected).drop("order_month")
            )
            .groupBy("order_date", "segment")
            .agg(F.count("*").alias("line_count"), total("sales").alias("sales_total"))
        )
        totals.rewrite(
            totals.read().where(~is_affected).unionByName(updated_totals), change=change
        )

    return for_each_batch(
        normalize_dates(bronze.select(*SOURCE_COLUMNS)).dropna(subset="order_date"),
        update_totals,
    )


def _get_versions_table(spark: SparkSession, path: str) -> Table:
    """Return the version log, partitioned by month and sorted by date so Parquet statistics enable data skipping."""

    def cluster_by_date(df: DataFrame) -> DataFrame:
        return df.hint("rebalance", "order_month").sortWithinPartitions(
            "order_month", "order_date"
        )

    return Table(
        spark,
        join_path(path, "versions"),
        VERSIONS_SCHEMA,
        DateColumnLayout("order_month"),
        cluster_by_date,
    )
