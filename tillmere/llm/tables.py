"""Read the corpus tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``, stored as ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmere.sources.folders import join_path


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(join_path(folder, f"{table_name}.parquet"))


def document_site_columns() -> tuple[Column, Column]:
    """Return the host and path columns. Documents have no URL, so ``source`` is the host and ``lang`` the path."""
    return F.col("source"), F.col("lang")
