"""Shipping lead time and backlog reports. Both take the gold sales table as input."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmere.functions.dates import month_start
from tillmere.functions.numbers import total
from tillmere.operators.spans import (
    DateSpan,
    count_covering_spans,
    distinct_days_subquery,
)

OVERDUE_DAYS = 30


def lead_time_days() -> Column:
    """Return the number of days from order to shipment for a row of the sales table."""
    return F.datediff(F.col("ship_date").cast("date"), "order_date")


def compute_lead_times(sales: DataFrame) -> DataFrame:
    """Compute shipment counts, invalid ship date counts and exact median and p95 lead times per ship mode and month.

    Percentiles are computed from a histogram of whole days, which avoids sorting each group's shipments.
    """
    group_cols = ["ship_mode", "order_month"]
    with_month = sales.dropna(subset="order_date").withColumn(
        "order_month", month_start("order_date")
    )
    counts = with_month.groupBy(*group_cols, lead_time_days().alias("days")).count()
    days = F.col("days")
    shipment_count = F.col("count")
    valid_count = F.sum(F.when(days >= 0, shipment_count))
    window = Window.partitionBy(group_cols)
    histogram = counts.withColumns(
        {
            "reached": valid_count.over(window.orderBy("days")),
            "plausible": valid_count.over(window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("reached") >= percent * F.col("plausible"), days)
        )

    return histogram.groupBy(group_cols).agg(
        F.sum(shipment_count).alias("shipment_count"),
        total(F.when(days.isNull(), shipment_count)).alias("no_ship_date"),
        total(F.when(days < 0, shipment_count)).alias("shipped_before_order"),
        compute_percentile(50).alias("median_days"),
        compute_percentile(95).alias("p95_days"),
    )


def compute_shipment_backlog(sales: DataFrame) -> DataFrame:
    """Count shipments ordered but not yet shipped, and those open over 30 days, per ship mode as of each order date."""
    order_date = F.col("order_date")
    ship_date = F.col("ship_date").cast("date")
    span_counts = (
        sales.groupBy("ship_mode", "order_date", "ship_date")
        .count()
        .dropna(subset=["order_date", "ship_date"])
    )
    spans = {
        "open_shipments": DateSpan(order_date, ship_date),
        "open_over_30_days": DateSpan(
            F.date_add(order_date, OVERDUE_DAYS + 1), ship_date
        ),
    }
    counts = count_covering_spans(
        span_counts,
        ["ship_mode"],
        spans,
        distinct_days_subquery(sales, "order_date"),
        F.col("count"),
    )
    return counts.where(F.col("open_shipments") > 0).select(
        F.col("day").alias("report_date"), "ship_mode", *spans
    )
