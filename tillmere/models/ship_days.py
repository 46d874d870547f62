"""Predict shipping lead time in days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.columns import SHIPMENT_COLUMNS
from tillmere.functions.dates import Day, date_literal
from tillmere.functions.names import ascii_lower
from tillmere.reports.shipping import lead_time_days
from tillmere.sources.scratch import materialize

# Lead times that are negative or exceed this limit are treated as data errors.
MAX_DAYS = 60
# Grouping columns for each stage, applied in order. Each stage corrects the prediction by its median residuals.
FACTOR_STAGES = (
    (),
    ("mode",),
    ("mode", "weekday"),
    ("place",),
    ("mode", "place"),
    ("mode", "weekday"),
)
# Shrinkage prior: each group is treated as having this many additional shipments with zero effect.
PRIOR_SHIPMENTS = 4


def predict_ship_days(sales: DataFrame, cutoff: Day) -> DataFrame:
    """Return ``predicted_days`` and ``actual_days`` for sales rows ordered after the cutoff."""
    shipments = sales.withColumn("actual_days", lead_time_days()).where(
        F.col("actual_days").between(0, MAX_DAYS)
    )
    is_training = F.col("order_date") <= date_literal(cutoff)
    predictions = apply_effects(
        shipments.where(~is_training), fit_effects(shipments.where(is_training))
    )
    result = predictions.withColumn("ship_date", F.col("ship_date").cast("date"))
    return result.select(*SHIPMENT_COLUMNS, "actual_days", "predicted_days")


def fit_effects(shipments: DataFrame) -> list[DataFrame]:
    """Fit an additive model of ``actual_days`` by median polish, returning each stage's per-group ``effect`` table.

    Medians minimise the absolute error and are robust to the long tail of delays. They are computed from a histogram
    of whole days, so after the first aggregation the cost is independent of the number of shipments.
    """
    histogram = (
        _with_factors(shipments)
        .groupBy("mode", "place", "weekday", F.col("actual_days").alias("error"))
        .count()
    )
    histogram = materialize(histogram, "cells")
    effects = []
    for group_cols in FACTOR_STAGES:
        shrinkage_factor = F.sum("count") / (
            F.sum("count") + (PRIOR_SHIPMENTS if group_cols else 0)
        )
        effect = F.percentile("error", 0.5, F.col("count")) * shrinkage_factor
        effects.append(
            materialize(
                histogram.groupBy(*group_cols).agg(effect.alias("effect")), "effects"
            )
        )
        histogram = _add_effect(histogram, effects[-1], "error", sign=-1)
    return effects


def apply_effects(shipments: DataFrame, effects: list[DataFrame]) -> DataFrame:
    """Add ``predicted_days`` based on order date, ship mode and city. Unseen groups get an effect of zero."""
    df = _with_factors(shipments).withColumn("predicted_days", F.lit(0.0))
    for effect in effects:
        df = _add_effect(df, effect, "predicted_days", sign=1)
    return df.select(
        *shipments.columns,
        F.greatest("predicted_days", F.lit(0.0)).alias("predicted_days")
    )


def _with_factors(shipments: DataFrame) -> DataFrame:
    """Add the ``mode``, ``place`` and ``weekday`` factors, trimming and lowercasing ship mode and city."""
    normalized_factors = {
        factor: F.coalesce(ascii_lower(F.trim(source_col)), F.lit(""))
        for factor, source_col in (("mode", "ship_mode"), ("place", "city"))
    }
    return shipments.withColumns(
        normalized_factors | {"weekday": F.weekday("order_date")}
    )


def _add_effect(
    df: DataFrame, effects: DataFrame, target_col: str, sign: int
) -> DataFrame:
    join_keys = effects.columns[:-1]
    joined = (
        df.join(effects, join_keys, "left")
        if join_keys
        else df.withColumn("effect", effects.scalar())
    )
    return joined.withColumn(
        target_col, F.col(target_col) + sign * F.coalesce("effect", F.lit(0.0))
    ).drop("effect")
