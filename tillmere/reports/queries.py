"""Entry points that run each report against a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmere.plans.gold import latest_date, shipments
from tillmere.plans.silver import get_current_lines
from tillmere.reports import activity, customers, products, sales, shipping
from tillmere.sources import snapshot
from tillmere.sources.scratch import new_scratch_path


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales total, line count and shipment count for each order."""
    return sales.order_totals(get_current_lines(snapshot.silver(spark, folder)))


def daily_sales_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily order counts and sales per country, with trailing totals."""
    return sales.compute_rolling_sales(
        get_current_lines(snapshot.silver(spark, folder))
    )


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up orders, customers and sales by segment, country and city, with subtotals and a grand total."""
    return sales.compute_sales_rollup(get_current_lines(snapshot.silver(spark, folder)))


def monthly_sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales per category, with month-over-month and year-over-year ratios."""
    return sales.compute_monthly_growth(
        get_current_lines(snapshot.silver(spark, folder))
    )


def sales_restatement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each load's changes to monthly sales from late-arriving lines and corrections."""
    return sales.compute_restatements(snapshot.bronze(spark, folder))


def customer_sales_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's sales in the 1, 6 and 12 months up to the latest order date, and overall."""
    silver = snapshot.silver(spark, folder)
    return customers.compute_sales_windows(
        get_current_lines(silver), latest_date(silver)
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer's name, segment and country."""
    return customers.build_customer_history(snapshot.silver(spark, folder))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer ids that belong to the same person."""
    return customers.resolve_identities(snapshot.silver(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) scores."""
    return customers.compute_rfm_scores(
        get_current_lines(snapshot.silver(spark, folder))
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of each monthly cohort of new customers that orders again in later months."""
    return activity.compute_cohort_retention(snapshot.silver(spark, folder))


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct active customers in the trailing windows ending on each order date."""
    return activity.count_rolling_active_customers(snapshot.silver(spark, folder))


def customer_month_end_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Write each customer's month-end order counts to a scratch table and read them back."""
    table = activity.get_month_end_table(spark, new_scratch_path(spark, "month-ends"))
    table.replace(activity.compute_month_end_counts(snapshot.silver(spark, folder)))
    return table.read()


def approx_activity_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct orders and customers in the gold windows from stored daily sketches."""
    table = activity.get_sketch_table(spark, new_scratch_path(spark, "sketches"))
    table.replace(activity.build_daily_sketches(snapshot.silver(spark, folder)))
    sketches = table.read()
    return activity.estimate_activity(
        sketches, sketches.agg(F.max("order_date")).first()[0]
    )


def shipping_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return order-to-shipment lead times in days per ship mode and month."""
    return shipping.compute_lead_times(shipments(snapshot.silver(spark, folder)))


def open_shipment_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count open shipments per ship mode as of each order date."""
    return shipping.compute_shipment_backlog(shipments(snapshot.silver(spark, folder)))


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's latest name and category, with its sales metrics."""
    return products.catalog(get_current_lines(snapshot.silver(spark, folder)))


def top_products_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by order count per category and month."""
    return products.get_top_products(snapshot.silver(spark, folder))


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that are frequently ordered together, with their lift."""
    return products.compute_pair_affinity(
        products.build_order_baskets(snapshot.silver(spark, folder))
    )
