"""Product reports: the product dimension, top sellers and market basket analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmere.functions.dates import iso_date, month_start
from tillmere.functions.numbers import total
from tillmere.operators.pairs import find_frequent_pairs
from tillmere.sources.scratch import materialize


def catalog(lines: DataFrame) -> DataFrame:
    """Build a product dimension with the latest non-null name and category, order date range and sales metrics."""

    def get_latest_non_null(column: str) -> Column:
        versioned_value = F.when(
            F.col(column).isNotNull(), F.struct("order_date", "row_id", column)
        )
        return F.max(versioned_value)[column].alias(column)

    return (
        lines.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(
            get_latest_non_null("product_name"),
            get_latest_non_null("category"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count("*").alias("line_count"),
            F.count_if(F.col("sales") < 0).alias("refund_count"),
            total("sales").alias("sales_total"),
        )
    )


def get_top_products(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by order count per month and category, breaking ties by lowest product id.

    Spark applies the rank limit in every task before the shuffle, so a large category isn't sorted in one partition.
    """
    with_month = silver.withColumn("order_month", month_start(iso_date("order_date")))
    valid_lines = with_month.dropna(subset=["order_id", "product_id", "order_month"])
    counts = valid_lines.groupBy("order_month", "category", "product_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    rank_window = Window.partitionBy("order_month", "category").orderBy(
        F.desc("order_count"), "product_id"
    )
    ranked = counts.withColumn("product_rank", F.row_number().over(rank_window)).where(
        F.col("product_rank") <= top_n
    )
    return ranked.select(
        "order_month",
        "category",
        "product_rank",
        "product_id",
        "order_count",
        "customer_count",
    )


def build_order_baskets(silver: DataFrame) -> DataFrame:
    """Return the distinct order-product pairs as ``basket`` and ``item``, materialized for reuse."""
    return materialize(
        silver.select("order_id", "product_id")
        .dropna()
        .distinct()
        .toDF("basket", "item"),
        "baskets",
    )


def compute_pair_affinity(baskets: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, given the output of ``build_order_baskets``.

    ``lift`` is the ratio of observed co-occurrences to those expected if the products were ordered independently.
    """
    total_orders = baskets.agg(F.count_distinct("basket")).scalar()
    item_counts = materialize(baskets.groupBy("item").count(), "orders")
    pairs = find_frequent_pairs(baskets, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    lift = (
        F.col("pair_orders").cast("double")
        * total_orders
        / (F.col("orders_a").cast("double") * F.col("orders_b"))
    )
    return (
        pairs.join(item_counts.toDF("product_a", "orders_a"), "product_a")
        .join(item_counts.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "pair_orders",
            "orders_a",
            "orders_b",
            lift.alias("lift"),
        )
    )
