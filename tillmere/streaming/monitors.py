"""Monitor a bronze stream for data quality issues and late-arriving rows."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillmere.columns import CRITICAL_COLUMNS, LINE_SCHEMA, build_schema
from tillmere.functions.dates import source_date
from tillmere.functions.numbers import total
from tillmere.sources.folders import join_path
from tillmere.sources.tables import Table
from tillmere.streaming.batches import cached, for_each_batch

LATE_AFTER_DAYS = 30

QUALITY_SCHEMA = build_schema(
    load_day="date",
    row_count="long",
    critical_null_rows="long",
    bad_date_rows="long",
    late_rows="long",
)
ARRIVAL_STATS_SCHEMA = build_schema(
    order_date="date",
    on_time_rows="long",
    late_rows="long",
    first_late_load="timestamp_ntz",
    first_load="timestamp_ntz",
)


def get_quality_table(spark: SparkSession, path: str) -> Table:
    """Return the table of daily quality metrics written by ``watch_quality``."""
    return Table(spark, path, QUALITY_SCHEMA)


def watch_quality(
    bronze: DataFrame, path: str, late_after_days: int = LATE_AFTER_DAYS
) -> DataStreamWriter:
    """Count rows, critical nulls, unparseable dates and late rows per load date. The state is one row per date."""
    with_dates = bronze.withColumns(
        {
            "load_day": F.col("execution_datetime").cast("date"),
            "order_day": source_date("order_date"),
        }
    )
    counts = with_dates.groupBy("load_day").agg(
        F.count("*").alias("row_count"),
        F.count_if(
            reduce(or_, [F.col(name).isNull() for name in CRITICAL_COLUMNS])
        ).alias("critical_null_rows"),
        F.count_if(F.col("order_date").isNotNull() & F.col("order_day").isNull()).alias(
            "bad_date_rows"
        ),
        F.count_if(F.datediff("load_day", "order_day") > late_after_days).alias(
            "late_rows"
        ),
    )

    def write_metrics(metrics: DataFrame, change: str) -> None:
        get_quality_table(metrics.sparkSession, path).recover().replace(metrics)

    return for_each_batch(counts, write_metrics, "complete")


def get_arrival_stats_table(spark: SparkSession, path: str) -> Table:
    """Return the table of on-time and late row counts per order date that ``close_days`` writes under ``path``."""
    return Table(spark, join_path(path, "days"), ARRIVAL_STATS_SCHEMA)


def get_backfill_table(spark: SparkSession, path: str) -> Table:
    """Return the table of unmodified late rows that ``close_days`` writes under ``path``."""
    return Table(spark, join_path(path, "backfill"), LINE_SCHEMA)


def close_days(
    bronze: DataFrame, path: str, open_days: int = LATE_AFTER_DAYS
) -> DataStreamWriter:
    """Close order dates more than ``open_days`` behind the latest in earlier loads, and route late rows to backfill.

    Loads must arrive in order, but a micro-batch may contain several loads or part of one. Spark's watermark is
    unsuitable here: it advances per micro-batch rather than per load, and drops late rows rather than emitting them.
    """

    def route_late_rows(batch_df: DataFrame, change: str) -> None:
        spark = batch_df.sparkSession
        stats = get_arrival_stats_table(spark, path).recover()
        backfill = get_backfill_table(spark, path).recover()
        raw_date_counts = batch_df.groupBy("order_date", "execution_datetime").count()
        with cached(
            raw_date_counts.withColumn("order_date", source_date("order_date"))
        ) as arrivals:
            first_loads = (
                stats.read()
                .select("order_date", "first_load")
                .union(arrivals.drop("count"))
            )
            closing_times = F.broadcast(_compute_closing_times(first_loads, open_days))
            is_late = F.col("execution_datetime") > F.col("_closed_at")

            late_rows = batch_df.join(
                closing_times,
                (source_date("order_date") == F.col("_day")) & is_late,
                "left_semi",
            )
            backfill.append(late_rows, change)

            classified_arrivals = arrivals.join(
                closing_times, (F.col("order_date") == F.col("_day")) & is_late, "left"
            )
            stats.rewrite(
                _update_arrival_stats(stats.read(), classified_arrivals), change=change
            )

    return for_each_batch(bronze, route_late_rows)


def _compute_closing_times(first_loads: DataFrame, open_days: int) -> DataFrame:
    """Return each order ``_day`` with ``_closed_at``, the first load containing a date over ``open_days`` later.

    There is one row per calendar day, so the data is small enough to sort in a single task and broadcast.
    """
    days = (
        first_loads.dropna()
        .groupBy(F.col("order_date").alias("_day"))
        .agg(F.min("first_load").alias("first_load"))
    )
    window = Window.orderBy(-F.unix_date("_day")).rangeBetween(
        Window.unboundedPreceding, -open_days - 1
    )
    return days.select("_day", F.min("first_load").over(window).alias("_closed_at"))


def _update_arrival_stats(stats: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Merge a micro-batch's row ``count`` per date and load into the stats. A non-null ``_closed_at`` means late."""
    is_late = F.col("_closed_at").isNotNull()
    load_time = F.col("execution_datetime")
    batch_stats = arrivals.select(
        "order_date",
        F.when(~is_late, F.col("count")).alias("on_time_rows"),
        F.when(is_late, F.col("count")).alias("late_rows"),
        F.when(is_late, load_time).alias("first_late_load"),
        load_time.alias("first_load"),
    )
    sum_exprs = [total(name).alias(name) for name in ("on_time_rows", "late_rows")]
    min_exprs = [F.min(name).alias(name) for name in ("first_late_load", "first_load")]
    return (
        stats.unionByName(batch_stats).groupBy("order_date").agg(*sum_exprs, *min_exprs)
    )
