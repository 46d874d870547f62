"""Reconciliation between adjacent layers: missing rows, duplicates and source lineage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmere.columns import LINE_KEY, SOURCE_COLUMNS
from tillmere.functions.dates import iso_date, source_date
from tillmere.operators.spans import distinct_days_subquery
from tillmere.plans.silver import normalize_dates, get_latest_versions
from tillmere.sources.deliveries import Deliveries
from tillmere.sources.scratch import materialize


def reconcile_deliveries(deliveries: Deliveries, bronze: DataFrame) -> DataFrame:
    """Compare source and bronze row counts per delivery folder, flagging missing, partial and duplicate loads."""
    bronze_counts = bronze.groupBy(F.col("file_path").alias("folder")).agg(
        F.count("*").alias("bronze_rows"),
        F.count_distinct("execution_datetime").alias("load_count"),
    )
    folder_counts = (
        deliveries.line_counts()
        .join(bronze_counts, "folder", "full")
        .fillna(0, ["bronze_rows", "load_count"])
    )
    source_rows = F.col("source_rows")
    bronze_rows = F.col("bronze_rows")
    status = (
        F.when(source_rows.isNull(), "archived")
        .when(bronze_rows == source_rows, "match")
        .when(bronze_rows == 0, "not_loaded")
        .when(bronze_rows < source_rows, "short")
        .otherwise("excess")
    )
    return folder_counts.withColumn("status", status)


def reconcile_keys(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count bronze-only, silver-only, stale and current line keys for each order date."""

    def select_keys(df: DataFrame, order_date: Column, is_bronze: bool) -> DataFrame:
        return df.select(*LINE_KEY, "row_id").withColumns(
            {"order_date": order_date, "is_bronze": F.lit(is_bronze)}
        )

    all_keys = select_keys(bronze, source_date("order_date"), True).union(
        select_keys(silver, iso_date("order_date"), False)
    )
    is_bronze = F.col("is_bronze")
    key_stats = all_keys.groupBy(*LINE_KEY).agg(
        F.count_if(is_bronze).alias("bronze_rows"),
        F.count_if(~is_bronze).alias("silver_rows"),
        F.max(F.when(is_bronze, F.col("row_id"))).alias("bronze_version"),
        F.max(F.when(~is_bronze, F.col("row_id"))).alias("silver_version"),
    )
    in_both_layers = (F.col("bronze_rows") > 0) & (F.col("silver_rows") > 0)
    is_current = F.greatest("bronze_version", "silver_version").eqNullSafe(
        F.col("silver_version")
    )
    return key_stats.groupBy("order_date").agg(
        F.sum("bronze_rows").alias("bronze_rows"),
        F.sum("silver_rows").alias("silver_rows"),
        F.count_if(F.col("silver_rows") == 0).alias("bronze_only_keys"),
        F.count_if(F.col("bronze_rows") == 0).alias("silver_only_keys"),
        F.count_if(in_both_layers & ~is_current).alias("stale_keys"),
        F.count_if(in_both_layers & is_current).alias("current_keys"),
    )


def summarize_source_lineage(bronze: DataFrame) -> DataFrame:
    """Count rows before and after silver deduplication for each order date and delivery."""
    group_keys = ["order_date", "file_path"]
    delivered_counts = bronze.groupBy(group_keys).agg(
        F.count("*").alias("delivered_rows")
    )
    delivered_counts = delivered_counts.withColumn(
        "order_date", source_date("order_date").cast("string")
    )
    deduplicated = get_latest_versions(
        normalize_dates(bronze.select(*SOURCE_COLUMNS, "file_path"))
    ).select(*group_keys, F.lit(1).alias("kept"))
    combined = delivered_counts.unionByName(deduplicated, allowMissingColumns=True)
    return combined.groupBy(group_keys).agg(
        F.sum("delivered_rows").alias("delivered_rows"),
        F.count("kept").alias("kept_rows"),
    )


def find_country_gaps(silver: DataFrame) -> DataFrame:
    """Find gaps in each country's order dates. ``all_countries`` flags gaps in which no country has rows."""
    date_strings = silver.select("country", "order_date").distinct()
    country_days = materialize(
        date_strings.select("country", iso_date("order_date").alias("day")).dropna(
            subset="day"
        ),
        "days",
    )
    lagged_days = country_days.withColumn(
        "day_before", F.lag("day").over(Window.partitionBy("country").orderBy("day"))
    )
    gaps = lagged_days.where(F.datediff("day", "day_before") > 1).withColumn(
        "all_days", distinct_days_subquery(country_days, "day")
    )
    # ``array_position`` is 1-based and ``get`` is 0-based, so this returns the next element.
    next_global_day = F.get(
        "all_days", F.array_position("all_days", F.col("day_before")).cast("int")
    )
    return gaps.select(
        "country",
        F.date_add("day_before", 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", "day_before") - 1).alias("missing_days"),
        (next_global_day == F.col("day")).alias("all_countries"),
    )
