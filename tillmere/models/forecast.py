"""Forecast daily orders per segment several weeks ahead."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmere.functions.dates import Day, date_literal, iso_date
from tillmere.functions.numbers import total
from tillmere.operators.joins import null_safe_join
from tillmere.sources.scratch import materialize

HORIZON_DAYS = 28
LEVEL_DAYS = 84
# Regularization strength, as a pseudo-count of days with no effect. A short history gives a nearly flat curve.
PRIOR_DAYS = 1.0
# Sample weights decay exponentially with a two-year half-life.
HALF_LIFE_DAYS = 730


def forecast_orders(
    silver: DataFrame, cutoff: Day, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return ``predicted_orders`` and ``actual_orders`` per forecast day for each segment known at the cutoff.

    All segments share one demand curve, a Poisson regression of daily orders on weekday, month and trend. The curve
    is scaled to each segment's orders over the last twelve weeks, so small segments benefit from pooled seasonality.
    """
    days_after_cutoff = F.datediff(iso_date("order_date"), date_literal(cutoff))
    orders_df = silver.withColumn("offset", days_after_cutoff).dropna(subset="offset")
    daily_df = orders_df.groupBy("segment", "offset").agg(
        F.count_distinct("order_id").alias("orders")
    )
    daily_df = materialize(daily_df, "daily")
    history_df = daily_df.where(F.col("offset") <= 0)

    demand = _fit_demand_curve(history_df, cutoff, horizon_days)
    recent_demand = sum(value for offset, value in demand.items() if offset <= 0)
    demand_ratios = [
        demand[offset] / recent_demand for offset in range(1, horizon_days + 1)
    ]
    recent_orders = total(F.when(F.col("offset") > -LEVEL_DAYS, F.col("orders")))
    levels_df = history_df.groupBy("segment").agg(recent_orders.alias("recent_orders"))
    segment_days_df = levels_df.select(
        "*", F.posexplode(F.lit(demand_ratios)).alias("position", "share")
    )
    horizon_df = segment_days_df.withColumn("offset", F.col("position") + 1)
    return null_safe_join(horizon_df, daily_df, ["segment", "offset"], "left").select(
        "segment",
        F.date_add(date_literal(cutoff), "offset").alias("forecast_date"),
        F.coalesce("orders", F.lit(0)).alias("actual_orders"),
        (F.col("recent_orders") * F.col("share")).alias("predicted_orders"),
    )


def _fit_demand_curve(
    history_df: DataFrame, cutoff: Day, horizon_days: int
) -> dict[int, float]:
    """Return relative demand by day offset from the cutoff, covering the last twelve weeks and the horizon."""
    totals_df = (
        history_df.groupBy("offset")
        .agg(F.sum("orders").alias("label"))
        .where(F.col("label") > 0)
    )
    train_df = materialize(
        totals_df.withColumn("weight", F.pow(2, F.col("offset") / HALF_LIFE_DAYS)),
        "demand",
    )
    total_weight, first_offset = train_df.agg(
        F.sum("weight"), F.coalesce(F.min("offset"), F.lit(0))
    ).first()
    offsets = range(max(first_offset, 1 - LEVEL_DAYS), horizon_days + 1)
    if not total_weight:
        # With no orders, every segment's level is 0, so the shape of the curve is irrelevant.
        return dict.fromkeys(offsets, 1.0)

    features = _build_calendar_features(cutoff)
    reg_param = PRIOR_DAYS / total_weight
    regression = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=reg_param, tol=1e-3
    )
    model = regression.fit(train_df.withColumn("features", features))
    days_df = history_df.sparkSession.range(offsets.start, offsets.stop).select(
        F.col("id").cast("int").alias("offset")
    )
    return dict(
        model.transform(days_df.withColumn("features", features))
        .select("offset", "prediction")
        .collect()
    )


def _build_calendar_features(cutoff: Day) -> Column:
    day = F.date_add(date_literal(cutoff), "offset")
    weekday_flags = [F.weekday(day) == weekday for weekday in range(7)]
    features = [
        F.col("offset") / 365,
        *weekday_flags,
        *[F.month(day) == month for month in range(1, 13)],
    ]
    return array_to_vector(F.array(*[feature.cast("double") for feature in features]))
