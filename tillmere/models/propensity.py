"""Predict each customer's propensity to place a repeat order."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmere.functions.dates import Day, date_literal, iso_date
from tillmere.sources.scratch import materialize

HORIZON_DAYS = 30
RECENT_DAYS = 180
COUNT_WINDOWS = (30, 90, RECENT_DAYS, 365)
# Train on two earlier cutoffs: the latest one with a known outcome, and the same season a year ago.
TRAINING_OFFSETS = (HORIZON_DAYS, 364)
FEATURE_COLUMNS = (
    *[f"orders_{days}" for days in COUNT_WINDOWS],
    "all_orders",
    "recency",
    "tenure",
)
# Sample weight of each of the prior's pseudo-observations, where a real customer has weight 1.
PRIOR_WEIGHT = 0.1


def select_dated_orders(silver: DataFrame) -> DataFrame:
    """Select ``customer_id``, ``order_id`` and ``order_date`` from silver, dropping rows where any is null."""
    return silver.select(
        "customer_id", "order_id", iso_date("order_date").alias("order_date")
    ).dropna()


def predict_repeat_propensity(orders_df: DataFrame, cutoff: Day) -> DataFrame:
    """Predict the ``probability`` that each customer known at the cutoff orders in the following 30 days.

    Fits a logistic regression on order counts, recency and tenure in a few passes of iteratively reweighted least
    squares. Pseudo-observations of both classes keep the fit well defined even with little or no history.
    """
    examples_df = materialize(
        _build_activity_snapshots(orders_df, cutoff, (0, *TRAINING_OFFSETS)), "examples"
    )
    examples_df = examples_df.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, FEATURE_COLUMNS)))
    )
    train_df = examples_df.where(F.col("offset") > 0).select(
        "features", F.col("ordered_again").cast("double"), F.lit(1.0)
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        regParam=1e-3,
        tol=1e-3,
        predictionCol="probability",
    )
    model = regression.fit(
        _build_pseudo_observations(orders_df.sparkSession).union(train_df)
    )
    scored_df = model.transform(examples_df.where(F.col("offset") == 0))
    return scored_df.select(
        "customer_id",
        F.col(f"orders_{RECENT_DAYS}").alias("recent_orders"),
        "ordered_again",
        "probability",
    )


def _build_pseudo_observations(spark: SparkSession) -> DataFrame:
    """Build one example of each class at the origin and at each feature's unit vector."""
    points_df = spark.range(-1, len(FEATURE_COLUMNS), numPartitions=1)
    features = array_to_vector(
        F.array(
            *[
                (F.col("id") == axis).cast("double")
                for axis in range(len(FEATURE_COLUMNS))
            ]
        )
    )
    label = F.explode(F.lit([0.0, 1.0]))
    return points_df.select(
        features.alias("features"),
        label.alias("label"),
        F.lit(PRIOR_WEIGHT).alias("weight"),
    )


def _build_activity_snapshots(
    orders_df: DataFrame, cutoff: Day, offsets: tuple[int, ...]
) -> DataFrame:
    """Build each customer's point-in-time features and label for each offset, given in days before the cutoff."""

    def count_orders_within(days: int) -> Column:
        return F.count_if(F.col("recency") <= days).alias(f"orders_{days}")

    exploded_df = orders_df.distinct().withColumn(
        "offset", F.explode(F.lit(list(offsets)))
    )
    age_days = F.datediff(date_literal(cutoff), "order_date") - F.col("offset")
    per_order_df = exploded_df.groupBy("offset", "customer_id", "order_id").agg(
        F.min(F.when(age_days >= 0, age_days)).alias("recency"),
        F.max(age_days).alias("tenure"),
        F.bool_or(age_days.between(-HORIZON_DAYS, -1)).alias("ordered_again"),
    )
    per_customer_df = per_order_df.groupBy("offset", "customer_id").agg(
        *map(count_orders_within, COUNT_WINDOWS),
        F.count("recency").alias("all_orders"),
        F.min("recency").alias("recency"),
        F.max("tenure").alias("tenure"),
        F.bool_or("ordered_again").alias("ordered_again"),
    )
    return per_customer_df.where(F.col("all_orders") > 0)
