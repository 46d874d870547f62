"""Incrementally maintain the gold customer table from a silver stream, without reaggregating history.

The as-of date is the latest order date, so an order is in a window if and only if its own latest date is. Counts
change when orders are new or move to a later date, and when dates expire from a window as the as-of date advances.
Both are derived from a sidecar table of order deltas, which records each order under the month of its latest date.
Spark's state store holds each order's date range, which determines the month partitions to read for it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillmere.columns import (
    CUSTOMER_KEY,
    CUSTOMER_KEY_SCHEMA,
    ORDER_COUNTS,
    ORDER_WINDOWS,
    TOTAL_ORDERS,
    WINDOW_DAYS,
    build_schema,
)
from tillmere.functions.dates import Day, date_literal, month_start, within_days
from tillmere.functions.numbers import total
from tillmere.operators.joins import null_safe_join
from tillmere.plans.gold import get_customer_table, select_customer_orders
from tillmere.sources.folders import join_path
from tillmere.sources.layouts import DateColumnLayout
from tillmere.sources.scratch import materialized
from tillmere.sources.tables import Table, collect_distinct_dates
from tillmere.streaming.batches import for_each_batch

ORDER_KEY = (*CUSTOMER_KEY, "order_id")
ORDER_DELTAS_SCHEMA = build_schema(
    CUSTOMER_KEY_SCHEMA,
    order_id="string",
    order_date="date",
    orders="long",
    order_month="date",
)
MAX_DAYS_IN_MONTH = 31


def maintain_customers(silver: DataFrame, gold_path: str) -> DataStreamWriter:
    """Incrementally update the customer table to match a full rebuild from all rows streamed so far.

    The state holds two dates and a flag for every order, since a line may arrive arbitrarily late and must not be
    double-counted. Start the job with ``session.STATE_STORE_SETTINGS`` to keep the state on disk.
    """

    def update_customers(orders: DataFrame, change: str) -> None:
        spark = orders.sparkSession
        customers = get_customer_table(spark, gold_path).recover()
        deltas_table = _get_order_deltas_table(spark, gold_path).recover()
        with materialized(orders, "orders") as staged_orders, materialized(
            _compute_order_deltas(staged_orders, deltas_table), "steps"
        ) as deltas:
            # Append the deltas last, so a retried micro-batch sees the same deltas table as the first attempt.
            _update_customer_counts(customers, deltas_table, deltas, change)
            deltas_table.append(deltas.where(F.col("orders") != 0), change)

    orders = select_customer_orders(silver).groupBy(*ORDER_KEY)
    date_bounds = F.min("order_date").alias("first_date"), F.max("order_date").alias(
        "last_date"
    )
    return for_each_batch(
        orders.agg(*date_bounds, F.bool_or(F.isnull("order_date")).alias("undated")),
        update_customers,
        "update",
    )


def _compute_order_deltas(orders: DataFrame, deltas_table: Table) -> DataFrame:
    """Return deltas that move each order in a micro-batch to its latest date, plus zero deltas for null order IDs.

    An order's previous deltas fall within its date range, so only those month partitions are read.
    """
    orders_with_id = orders.dropna(subset="order_id")
    month_range = F.sequence(
        month_start("first_date"), month_start("last_date"), F.expr("INTERVAL 1 MONTH")
    )
    months = F.when(
        F.col("undated"), F.array_append(month_range, F.lit(None).cast("date"))
    ).otherwise(month_range)
    previous_deltas = null_safe_join(
        deltas_table.read(
            collect_distinct_dates(orders_with_id, F.explode_outer(months))
        ),
        orders_with_id,
        ORDER_KEY,
        "left_semi",
    )

    retractions = previous_deltas.select(
        *ORDER_KEY, "order_date", (-F.col("orders")).alias("orders")
    )
    additions = orders.select(
        *ORDER_KEY, "last_date", F.col("order_id").isNotNull().cast("long")
    )
    net_deltas = (
        retractions.union(additions)
        .groupBy(*ORDER_KEY, "order_date")
        .agg(F.sum("orders").alias("orders"))
    )
    deltas = net_deltas.where((F.col("orders") != 0) | F.col("order_id").isNull())
    return deltas.withColumn("order_month", month_start("order_date"))


def _update_customer_counts(
    customers: Table, deltas_table: Table, deltas: DataFrame, change: str
) -> None:
    """Apply the deltas and expire orders from windows as the as-of date advances. Other customers are copied as is."""
    months = deltas_table.partitions().keys() - {None}
    old_as_of = next(
        filter(
            None,
            (
                _get_latest_order_date(deltas_table.read([month]))
                for month in sorted(months, reverse=True)
            ),
        ),
        None,
    )
    new_as_of = max(
        filter(None, [old_as_of, _get_latest_order_date(deltas)]), default=None
    )

    adjustments = _deltas_to_counts(deltas, new_as_of)
    if old_as_of and new_as_of > old_as_of:
        expiry_candidates = deltas_table.read(
            [
                month
                for month in months
                if _may_have_expiring_days(month, old_as_of, new_as_of)
            ]
        )
        retractions = _deltas_to_counts(
            expiry_candidates.withColumn("orders", -F.col("orders")), old_as_of
        )
        expirations = _sum_counts_by_customer(
            retractions.unionByName(_deltas_to_counts(expiry_candidates, new_as_of))
        )
        adjustments = adjustments.unionByName(
            expirations.where(F.least(*ORDER_WINDOWS) < 0)
        )
    with materialized(
        _sum_counts_by_customer(adjustments), "differences"
    ) as net_adjustments:
        changed, unchanged = (
            null_safe_join(customers.read(), net_adjustments, CUSTOMER_KEY, how)
            for how in ("left_semi", "left_anti")
        )
        customers.rewrite(
            unchanged.unionByName(
                _sum_counts_by_customer(changed.unionByName(net_adjustments))
            ),
            change=change,
        )


def _sum_counts_by_customer(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*CUSTOMER_KEY).agg(
        *[total(name).alias(name) for name in ORDER_COUNTS]
    )


def _deltas_to_counts(deltas: DataFrame, as_of: Day) -> DataFrame:
    """Return each delta's contribution to the customer order counts at an as-of date."""
    orders = F.col("orders")
    window_counts = [
        F.when(within_days("order_date", days, date_literal(as_of)), orders).alias(name)
        for name, days in ORDER_WINDOWS.items()
    ]
    return deltas.select(*CUSTOMER_KEY, *window_counts, orders.alias(TOTAL_ORDERS))


def _may_have_expiring_days(month: date, old_as_of: date, new_as_of: date) -> bool:
    """Return whether a month may contain dates that expire from any window when the as-of date advances."""
    return any(
        (old_as_of - month).days - MAX_DAYS_IN_MONTH < days < (new_as_of - month).days
        for days in WINDOW_DAYS
    )


def _get_latest_order_date(df: DataFrame) -> Day:
    return df.agg(F.max("order_date")).first()[0]


def _get_order_deltas_table(spark: SparkSession, gold_path: str) -> Table:
    return Table(
        spark,
        join_path(gold_path, "customer_tally"),
        ORDER_DELTAS_SCHEMA,
        DateColumnLayout("order_month"),
    )
