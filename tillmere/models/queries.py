"""Run the models on a snapshot. Each predictive model holds out the most recent history for evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmere.functions.dates import Day
from tillmere.models import clusters, forecast, propensity, recommendations, ship_days
from tillmere.plans import gold
from tillmere.sources import snapshot


def customer_activity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's order counts and assignment to one of five activity clusters."""
    silver = snapshot.silver(spark, folder)
    orders_df = gold.select_customer_orders(silver).dropna(subset="customer_id")
    return clusters.cluster_by_activity(
        gold.count_orders_by_window(
            orders_df, ["customer_id"], gold.latest_date(silver)
        )
    )


def repeat_order_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's predicted probability of ordering in the last 30 days, with the actual outcome."""
    orders_df = propensity.select_dated_orders(snapshot.silver(spark, folder))
    return propensity.predict_repeat_propensity(
        orders_df, _get_cutoff_date(orders_df, propensity.HORIZON_DAYS)
    )


def daily_order_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual daily orders per segment for the last four weeks."""
    silver = snapshot.silver(spark, folder)
    return forecast.forecast_orders(
        silver,
        _get_cutoff_date(gold.get_distinct_order_dates(silver), forecast.HORIZON_DAYS),
    )


def ship_days_prediction(
    spark: SparkSession, folder: str, held_out_days: int = 30
) -> DataFrame:
    """Return predicted and actual days to ship for shipments ordered in the holdout period."""
    silver = snapshot.silver(spark, folder)
    return ship_days.predict_ship_days(
        gold.shipments(silver),
        _get_cutoff_date(gold.get_distinct_order_dates(silver), held_out_days),
    )


def product_recommendations(
    spark: SparkSession, folder: str, held_out_days: int = 180
) -> DataFrame:
    """Recommend ten new products per customer and flag those the customer ordered in the holdout period."""
    purchases_df = recommendations.select_dated_purchases(
        snapshot.silver(spark, folder)
    )
    return recommendations.recommend(
        purchases_df, _get_cutoff_date(purchases_df, held_out_days)
    )


def _get_cutoff_date(df: DataFrame, held_out_days: int) -> Day:
    return df.agg(F.date_sub(F.max("order_date"), held_out_days)).first()[0]
