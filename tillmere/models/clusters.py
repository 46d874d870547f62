"""Cluster customers by order activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.columns import ORDER_COUNTS
from tillmere.sources.scratch import materialize


def cluster_by_activity(
    counts_df: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add a ``cluster_id`` by running k-means on the four log-transformed gold order counts.

    Many customers have identical counts, so k-means is fitted on the distinct points, weighted by customer count.
    This has the same optimum, and the training set barely grows with the data.
    """
    customers_df = materialize(counts_df, "customers")
    features = array_to_vector(F.array(*[F.log1p(name) for name in ORDER_COUNTS]))
    points_df = materialize(
        customers_df.groupBy(*ORDER_COUNTS).count().sort(*ORDER_COUNTS), "points"
    )
    if points_df.isEmpty():
        return customers_df.withColumn("cluster_id", F.lit(0))
    kmeans = KMeans(
        k=num_clusters, seed=seed, weightCol="count", predictionCol="cluster_id"
    )
    model = kmeans.fit(points_df.withColumn("features", features))
    return model.transform(customers_df.withColumn("features", features)).drop(
        "features"
    )
