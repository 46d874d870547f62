"""Build and publish the two gold tables.

``sales`` lists each order's distinct shipments and is partitioned by order date. ``customer`` counts each customer's
distinct orders in the last 30, 180 and 365 days and overall. Both read silver as is; duplicate rows don't affect them.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmere.columns import (
    CUSTOMER_KEY,
    CUSTOMER_SCHEMA,
    ORDER_WINDOWS,
    SALES_SCHEMA,
    SHIPMENT_COLUMNS,
    TOTAL_ORDERS,
)
from tillmere.functions.dates import (
    Day,
    date_literal,
    days_between,
    is_in_dates,
    iso_date,
    parse_day,
)
from tillmere.functions.names import first_name, last_name
from tillmere.operators.joins import compare_sets, null_safe_join
from tillmere.operators.latest import get_latest_per_key
from tillmere.session import logged
from tillmere.sources.catalog import register
from tillmere.sources.exports import write_export
from tillmere.sources.folders import join_path
from tillmere.sources.layouts import DateColumnLayout
from tillmere.sources.lines import read_silver, silver_table
from tillmere.sources.scratch import materialize
from tillmere.sources.tables import Table, collect_distinct_dates

# The silver columns that the customer table is computed from.
CUSTOMER_SOURCE_COLUMNS = (
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "order_id",
    "order_date",
)


def get_sales_table(spark: SparkSession, gold_path: str) -> Table:
    """Return the sales table under ``gold_path``."""
    return Table(
        spark,
        join_path(gold_path, "sales"),
        SALES_SCHEMA,
        DateColumnLayout("order_date"),
    )


def get_customer_table(spark: SparkSession, gold_path: str) -> Table:
    """Return the customer table under ``gold_path``."""
    return Table(spark, join_path(gold_path, "customer"), CUSTOMER_SCHEMA)


def select_shipments(silver: DataFrame) -> DataFrame:
    """Select the shipment columns from silver and cast them to the sales schema."""
    date_columns = {
        "order_date": iso_date("order_date"),
        "ship_date": iso_date("ship_date").cast("string"),
    }
    return silver.select(*SHIPMENT_COLUMNS).withColumns(date_columns)


def shipments(silver: DataFrame) -> DataFrame:
    """Return the distinct shipments that make up the sales table."""
    return select_shipments(silver).distinct()


def with_iso_order_date(sales: DataFrame) -> DataFrame:
    """Cast ``order_date`` to an ISO string to match ``ship_date``. As a partition column, it is read back as a date."""
    return sales.withColumn("order_date", F.col("order_date").cast("string"))


def select_customer_orders(silver: DataFrame) -> DataFrame:
    """Select the customer key, ``order_id`` and ``order_date`` from every silver row."""
    name_columns = {
        "customer_first_name": first_name("customer_name"),
        "customer_last_name": last_name("customer_name"),
    }
    return silver.withColumns(name_columns).select(
        *CUSTOMER_KEY, "order_id", iso_date("order_date").alias("order_date")
    )


def count_orders_by_window(
    orders: DataFrame, key: Sequence[str], as_of: Day
) -> DataFrame:
    """Count distinct ``order_id`` values per key, in each ``order_date`` window ending at ``as_of`` and overall.

    Four distinct counts in one aggregation would make Spark expand every row four times. Computing each order's age
    first and then counting orders shuffles each order once and distributes a skewed customer key by order.
    """
    age_days = F.datediff(date_literal(as_of), "order_date")
    order_ages = orders.groupBy(*key, "order_id").agg(
        F.min(F.when(age_days >= 0, age_days)).alias("age")
    )
    window_counts = [
        F.count(F.when(F.col("age") <= days, F.col("order_id"))).alias(name)
        for name, days in ORDER_WINDOWS.items()
    ]
    return order_ages.groupBy(*key).agg(
        *window_counts, F.count("order_id").alias(TOTAL_ORDERS)
    )


def compute_customer_activity(silver: DataFrame, as_of: date | str | None) -> DataFrame:
    """Compute the customer table rows. Undated orders and orders after ``as_of`` count only toward the total."""
    return count_orders_by_window(
        select_customer_orders(silver), CUSTOMER_KEY, as_of and parse_day(as_of)
    )


def get_distinct_order_dates(silver: DataFrame) -> DataFrame:
    """Return the distinct valid ``order_date`` values as dates, parsing each distinct string only once."""
    return (
        silver.select("order_date")
        .distinct()
        .select(iso_date("order_date").alias("order_date"))
        .dropna()
    )


def latest_date(silver: DataFrame) -> Day:
    """Return the latest order date in ``silver``, or None if no row has a valid date."""
    return get_distinct_order_dates(silver).agg(F.max("order_date")).first()[0]


def get_latest_stored_date(spark: SparkSession, silver_path: str) -> Day:
    """Return silver's latest order date. If partitioned, use the latest non-empty partition to avoid a full scan."""
    table = silver_table(spark, silver_path)
    if not table.is_partitioned():
        return latest_date(read_silver(spark, silver_path))
    return next(
        (day for day in table.newest_days() if day and not table.read([day]).isEmpty()),
        None,
    )


@logged("gold sales load")
def load_sales(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    days: Collection[Day] | None = None,
) -> None:
    """Overwrite the sales table, or only the partitions for ``days`` if given."""
    get_sales_table(spark, gold_path).recover().replace(
        shipments(read_silver(spark, silver_path, days)), days
    )


@logged("gold customer load")
def load_customers(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    as_of: date | str | None = None,
) -> Day:
    """Overwrite the customer table and return its as-of date, which defaults to silver's latest order date."""
    as_of = parse_day(as_of) if as_of else get_latest_stored_date(spark, silver_path)
    get_customer_table(spark, gold_path).recover().replace(
        compute_customer_activity(read_silver(spark, silver_path), as_of)
    )
    return as_of


@logged("gold load")
def load_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    days: Collection[Day] | None = None,
    as_of: date | str | None = None,
) -> Day:
    """Publish and register ``gold.sales`` and ``gold.customer``, and return the as-of date.

    ``days`` are the order days in which silver changed, if they are known.
    """
    load_sales(spark, silver_path, gold_path, days)
    as_of = load_customers(spark, silver_path, gold_path, as_of)
    register_gold(spark, gold_path, days)
    return as_of


def register_gold(
    spark: SparkSession, gold_path: str, days: Collection[Day] | None = None
) -> None:
    """Register ``gold.sales`` and ``gold.customer``. ``days`` are the order days that changed, if they are known."""
    register(get_sales_table(spark, gold_path), "gold", "sales", days)
    register(get_customer_table(spark, gold_path), "gold", "customer")


@logged("gold sales refresh")
def refresh_sales(
    silver: DataFrame, gold_path: str, days: Collection[Day]
) -> DataFrame:
    """Refresh the sales partitions for ``days``. ``silver`` must contain all rows for those order dates.

    Returns the shipments that were 'added' or 'removed'. Unchanged partitions aren't rewritten.
    """
    table = get_sales_table(silver.sparkSession, gold_path).recover()
    comparison_df = materialize(
        compare_sets(table.read(days), select_shipments(silver)), "shipments"
    )
    changes = comparison_df.where(F.col("in_old") != F.col("in_new"))
    if changed_days := collect_distinct_dates(changes, "order_date"):
        current_df = comparison_df.where(
            F.col("in_new") & is_in_dates("order_date", changed_days)
        )
        table.replace(current_df.select(*SHIPMENT_COLUMNS), changed_days)
    return changes.select(
        *SHIPMENT_COLUMNS,
        F.when(F.col("in_new"), "added").otherwise("removed").alias("change_type"),
    )


def compute_customer_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two customer tables, returning the changed rows with ``change_type`` 'inserted', 'updated' or 'deleted'."""
    diff_df = compare_sets(old_df, new_df).where(F.col("in_old") != F.col("in_new"))
    latest_df = get_latest_per_key(
        diff_df.drop("in_old"), CUSTOMER_KEY, ["in_new"], F.count("*").alias("states")
    )
    change_type = (
        F.when(F.col("states") > 1, "updated")
        .when(F.col("in_new"), "inserted")
        .otherwise("deleted")
    )
    return latest_df.select(*CUSTOMER_SCHEMA.names, change_type.alias("change_type"))


def apply_customer_changes(changes: DataFrame, gold_path: str) -> None:
    """Idempotently apply ``compute_customer_changes`` output to a customer table, such as a downstream copy."""
    table = get_customer_table(changes.sparkSession, gold_path).recover()
    unchanged_df = null_safe_join(table.read(), changes, CUSTOMER_KEY, "left_anti")
    table.rewrite(
        unchanged_df.unionByName(
            changes.where(F.col("change_type") != "deleted").drop("change_type")
        )
    )


@logged("gold customer upsert")
def upsert_customers(
    spark: SparkSession, silver_path: str, gold_path: str
) -> DataFrame:
    """Update the customer table from silver and return only the changed rows.

    All customers are recomputed, because a later as-of date also shifts the windows of customers with no new orders.
    """
    current_df = compute_customer_activity(
        read_silver(spark, silver_path), get_latest_stored_date(spark, silver_path)
    )
    changes = materialize(
        compute_customer_changes(
            get_customer_table(spark, gold_path).recover().read(), current_df
        ),
        "changes",
    )
    apply_customer_changes(changes, gold_path)
    return changes


def read_sales_between(
    spark: SparkSession, gold_path: str, first: date | str, last: date | str
) -> DataFrame:
    """Read the shipments in an inclusive order date range, scanning only the matching partitions."""
    return get_sales_table(spark, gold_path).read(days_between(first, last))


@logged("gold export")
def export_tables(sales: DataFrame, customers: DataFrame, export_path: str) -> None:
    """Export both tables as CSV to new ``sales`` and ``customer`` directories under ``export_path``."""
    write_export(sales, join_path(export_path, "sales"))
    write_export(customers, join_path(export_path, "customer"))
