"""Customer and order activity metrics over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmere.columns import ORDER_WINDOWS, WINDOW_DAYS, build_schema
from tillmere.functions.dates import (
    Day,
    date_literal,
    iso_date,
    month_number,
    month_start,
    within_days,
)
from tillmere.functions.sketches import distinct_sketch
from tillmere.operators.spans import (
    DateSpan,
    count_covering_spans,
    distinct_days_subquery,
)
from tillmere.plans.gold import get_distinct_order_dates
from tillmere.sources.layouts import DateColumnLayout
from tillmere.sources.tables import Table

ACTIVE_WINDOWS = {
    "active_on_day": 0,
    "active_30_days": 30,
    "active_180_days": 180,
    "active_365_days": 365,
}
MARKET_KEY = ("segment", "country")
MONTH_END_SCHEMA = build_schema(
    as_of_date="date",
    customer_id="string",
    **dict.fromkeys(ORDER_WINDOWS, "long"),
    orders_to_date="long",
)
SKETCH_SCHEMA = build_schema(
    segment="string",
    country="string",
    order_date="date",
    orders="binary",
    customers="binary",
)


def compute_cohort_retention(silver: DataFrame) -> DataFrame:
    """Compute the fraction of each monthly cohort of new customers that orders in each subsequent month."""
    customer_months = (
        silver.dropna(subset="order_id")
        .select("customer_id", month_start(iso_date("order_date")).alias("month"))
        .dropna()
        .distinct()
    )
    with_cohort = customer_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_since = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    counts = with_cohort.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers")
    )
    # Every member is active in the cohort's first month, so the maximum active count is the cohort size.
    with_size = counts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_size.withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size")
    )


def count_rolling_active_customers(silver: DataFrame) -> DataFrame:
    """Compute exact distinct customer counts for each order date and its trailing 30-, 180- and 365-day windows.

    Each order date starts an active span that lasts until the window expires or the customer's next order date. A
    customer's spans never overlap, so counting spans gives distinct customers without deduplicating each window.
    """
    activity = (
        silver.select("customer_id", iso_date("order_date").alias("day"))
        .dropna(subset="day")
        .distinct()
    )
    activity = activity.withColumn(
        "next_day", F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    )
    span_counts = activity.groupBy("day", "next_day").agg(
        F.count("customer_id").alias("customers")
    )
    per_window = span_counts.withColumn(
        "window_days", F.explode(F.lit(list(ACTIVE_WINDOWS.values())))
    )
    report_days = distinct_days_subquery(get_distinct_order_dates(silver), "order_date")
    active_span = DateSpan(F.col("day"), _active_until(F.col("window_days")))
    counts = count_covering_spans(
        per_window,
        ["window_days"],
        {"active": active_span},
        report_days,
        F.col("customers"),
    )
    pivot_columns = [
        F.max(F.when(F.col("window_days") == days, F.col("active"))).alias(name)
        for name, days in ACTIVE_WINDOWS.items()
    ]
    return counts.groupBy(F.col("day").alias("as_of_date")).agg(*pivot_columns)


def compute_month_end_counts(silver: DataFrame) -> DataFrame:
    """Compute each customer's order counts as of the end of every month with orders, in one pass over silver."""
    lines = silver.select(
        "customer_id", "order_id", iso_date("order_date").alias("day")
    )
    # An order with several dates counts once: each date's span ends where the next one starts.
    next_day = F.lead("day").over(
        Window.partitionBy("customer_id", "order_id").orderBy("day")
    )
    orders = (
        lines.dropna(subset=["customer_id", "day"])
        .distinct()
        .withColumn("next_day", next_day)
    )
    ends = {name: _active_until(days) for name, days in ORDER_WINDOWS.items()} | {
        "orders_to_date": F.col("next_day")
    }
    spans = {
        name: DateSpan(F.last_day("day"), F.last_day(end)) for name, end in ends.items()
    }
    month_ends = distinct_days_subquery(
        get_distinct_order_dates(silver), F.last_day("order_date")
    )
    counts = count_covering_spans(
        orders,
        ["customer_id"],
        spans,
        month_ends,
        F.col("order_id").isNotNull().cast("int"),
    )
    return counts.select(F.col("day").alias("as_of_date"), "customer_id", *spans)


def get_month_end_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the output of ``compute_month_end_counts``."""
    return Table(spark, path, MONTH_END_SCHEMA, DateColumnLayout("as_of_date"))


def build_daily_sketches(silver: DataFrame) -> DataFrame:
    """Build daily HLL sketches of ``orders`` and ``customers`` per segment and country, mergeable over any range."""
    dated_lines = silver.withColumn("order_date", iso_date("order_date")).dropna(
        subset="order_date"
    )
    return dated_lines.groupBy(*MARKET_KEY, "order_date").agg(
        distinct_sketch("order_id").alias("orders"),
        distinct_sketch("customer_id").alias("customers"),
    )


def get_sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the output of ``build_daily_sketches``. Its size is independent of order volume."""
    return Table(spark, path, SKETCH_SCHEMA)


def estimate_activity(
    sketches: DataFrame, as_of: Day, window_days: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct orders and customers per segment and country over trailing windows ending on ``as_of``."""
    in_window = within_days("order_date", F.col("window_days"), date_literal(as_of))

    def estimate_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(in_window, F.col(column)), True)
        ).alias(f"approx_{column}")

    per_window = sketches.withColumn("window_days", F.explode(F.lit(list(window_days))))
    return per_window.groupBy(*MARKET_KEY, "window_days").agg(
        estimate_distinct("orders"), estimate_distinct("customers")
    )


def _active_until(window_days: Column | int) -> Column:
    """Return the exclusive end date of a row's active span: ``next_day`` or the window's expiry, if earlier."""
    return F.least("next_day", F.date_add("day", window_days + 1))
