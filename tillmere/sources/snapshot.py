"""Readers for a snapshot: a directory holding the order lines at the source, bronze and silver stages.

``source_files.parquet`` and ``source_lines.parquet`` hold the archived CSV deliveries; ``bronze_lines.parquet`` and
``silver_lines.parquet`` hold the two layers. Each package's ``queries`` module runs its jobs against a snapshot. The
snapshot is read-only, and job output goes to scratch space. Queries that need no deliveries also accept a lake root.
"""

from pyspark.sql import DataFrame, SparkSession

from tillmere.sources.deliveries import ArchivedDeliveries
from tillmere.sources.folders import Location, join_path
from tillmere.sources.lines import BRONZE_FOLDER, SILVER_FOLDER


def bronze_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the snapshot's bronze table."""
    return _resolve_table_path(
        Location(spark, folder), "bronze_lines.parquet", BRONZE_FOLDER
    )


def silver_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the snapshot's silver table."""
    return _resolve_table_path(
        Location(spark, folder), "silver_lines.parquet", SILVER_FOLDER
    )


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Read the bronze table as stored."""
    return spark.read.parquet(bronze_path(spark, folder))


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """Read the silver table as stored."""
    return spark.read.parquet(silver_path(spark, folder))


def deliveries(spark: SparkSession, folder: str) -> ArchivedDeliveries:
    """Read the archived CSV deliveries."""
    return ArchivedDeliveries(
        spark.read.parquet(join_path(folder, "source_files.parquet")),
        spark.read.parquet(join_path(folder, "source_lines.parquet")),
    )


def erasure_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``customer_id`` of each personal data erasure request."""
    return spark.read.parquet(join_path(folder, "erasure_requests.parquet"))


def _resolve_table_path(folder: Location, snapshot_name: str, lake_name: str) -> str:
    return (
        folder / lake_name if (folder / lake_name).exists() else folder / snapshot_name
    ).path
