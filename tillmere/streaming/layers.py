"""Streaming jobs that maintain bronze, silver and gold sales. They write the same tables as the batch jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillmere.columns import SHIPMENT_COLUMNS
from tillmere.functions.dates import timestamp_literal, to_utc_ntz, utc_now
from tillmere.operators.joins import compare_sets
from tillmere.plans.bronze import bronze_rows
from tillmere.plans.gold import select_shipments, get_sales_table
from tillmere.plans.silver import merge_into_silver, with_silver_lineage
from tillmere.sources.deliveries import Deliveries
from tillmere.sources.folders import FILES_PER_BATCH
from tillmere.sources.landing import read_landing, stream_landing
from tillmere.sources.lines import bronze_table
from tillmere.sources.tables import collect_distinct_dates
from tillmere.streaming.batches import for_each_batch


def ingest_bronze(deliveries: Deliveries, bronze_path: str) -> DataStreamWriter:
    """Append each delivered line to bronze exactly once. The lines must be a streaming DataFrame."""

    def append_batch(batch_df: DataFrame, change: str) -> None:
        bronze_table(batch_df.sparkSession, bronze_path).recover().append(
            batch_df, change
        )

    return for_each_batch(
        bronze_rows(deliveries, to_utc_ntz(F.current_timestamp())), append_batch
    )


def ingest_landing_files(
    spark: SparkSession,
    source_path: str,
    bronze_path: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataStreamWriter:
    """Ingest each new file in a landing area into bronze exactly once.

    Headers are read per micro-batch, so a source may add a column while the job is running.
    """

    def append_batch(files: DataFrame, change: str) -> None:
        deliveries = read_landing(files.sparkSession, source_path, files)
        table = bronze_table(files.sparkSession, bronze_path).recover()
        table.append(bronze_rows(deliveries, timestamp_literal(utc_now())), change)

    return for_each_batch(
        stream_landing(spark, source_path, files_per_batch), append_batch
    )


def maintain_silver(bronze: DataFrame, silver_path: str) -> DataStreamWriter:
    """Merge a stream of bronze rows into silver.

    Versions are compared in full, so the result is independent of arrival order and micro-batch boundaries, and
    replaying a micro-batch is a no-op.
    """

    def merge_batch(batch_df: DataFrame, change: str) -> None:
        merge_into_silver(batch_df, silver_path, utc_now())

    return for_each_batch(with_silver_lineage(bronze), merge_batch)


def maintain_sales(silver: DataFrame, gold_path: str) -> DataStreamWriter:
    """Append shipments from a silver stream to the sales table, skipping those already present.

    Rows are deduplicated against the table itself, so the stream is stateless.
    """

    def append_new_shipments(shipments: DataFrame, change: str) -> None:
        table = get_sales_table(shipments.sparkSession, gold_path).recover()
        comparison = compare_sets(
            table.read(collect_distinct_dates(shipments, "order_date")), shipments
        )
        table.append(
            comparison.where(~F.col("in_old")).select(*SHIPMENT_COLUMNS), change
        )

    return for_each_batch(select_shipments(silver), append_new_shipments)
