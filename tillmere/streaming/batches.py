"""Helpers for running streams: idempotent micro-batch writes and replaying a stored table as a stream."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillmere.session import settings
from tillmere.sources.folders import join_path
from tillmere.sources.scratch import temporary_path


def for_each_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` with each micro-batch and its change ID.

    After a restart, Spark may replay the last micro-batch. It gets the same ID, so tables apply it only once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Spark may disable adaptive execution for streams, but these batch queries rely on it to split skewed keys.
        with settings(spark, {"spark.sql.adaptive.enabled": "true"}):
            batch_fn(batch_df, f"{query_id}-{batch_id}")

    return stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows for reuse in a micro-batch and unpersist on exit. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all data that has arrived since the checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()


def run_continuously(
    writer: DataStreamWriter, checkpoint_path: str, interval: str
) -> None:
    """Process new data every ``interval``, such as '5 minutes', until the job fails or is stopped."""
    writer.option("checkpointLocation", checkpoint_path).trigger(
        processingTime=interval
    ).start().awaitTermination()


def replay(
    rows: DataFrame,
    offset: Column,
    job: Callable[[DataFrame], DataStreamWriter],
    num_chunks: int = 2,
) -> None:
    """Replay stored rows through a streaming job in order of ``offset``, a non-null integer column.

    The rows are appended to an input directory in chunks. The job restarts from its checkpoint for each chunk.
    """
    spark = rows.sparkSession
    first, last = rows.agg(
        F.coalesce(F.min(offset), F.lit(0)), F.coalesce(F.max(offset), F.lit(0))
    ).first()
    boundaries = sorted(
        {first + (last + 1 - first) * i // num_chunks for i in range(num_chunks + 1)}
    )
    with temporary_path(spark, "replay") as path:
        input_path = join_path(path, "inbox")
        checkpoint_path = join_path(path, "checkpoint")
        for start, end in pairwise(boundaries):
            rows.where(offset.between(start, end - 1)).write.mode("append").parquet(
                input_path
            )
            run_available_now(
                job(spark.readStream.schema(rows.schema).parquet(input_path)),
                checkpoint_path,
            )
