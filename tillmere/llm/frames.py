"""Shared DataFrame utilities for the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmere.operators.joins import null_safe_join
from tillmere.sources.scratch import materialize

# Ids may be null or duplicated, so results are joined back on a composite key of id and text hash.
ROW_KEY = ("doc_id", "text_hash")
BROADCAST_ROWS = 1_000_000
CHUNK_BYTES = 2 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> list[Column]:
    """Return the column expressions for ``ROW_KEY``."""
    return [F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")]


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows that executors can read without starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def materialize_for_join(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow DataFrame for a join, with a broadcast hint if it has at most ``BROADCAST_ROWS`` rows."""
    materialized_df = materialize(rows, label)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df
    )


def exclude_rows(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_df`` on ``ROW_KEY``, preserving all columns."""
    keyed_df = docs.select(*row_key(), F.struct("*").alias("row"))
    excluded_keys_df = materialize_for_join(
        excluded_df.select(*ROW_KEY).distinct(), "unwanted"
    )
    return null_safe_join(keyed_df, excluded_keys_df, ROW_KEY, "left_anti").select(
        "row.*"
    )


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``CHUNK_BYTES`` of ``text`` to bound task memory."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        boundaries = (
            np.flatnonzero(
                np.diff(
                    end_offsets
                    * round(end_offsets[-1] / CHUNK_BYTES)
                    // (end_offsets[-1] + 1)
                )
            )
            + 1
        )
        for start, end in zip([0, *boundaries], [*boundaries, len(batch)]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with small batches, since the executor and its Python worker each hold several copies.

    Spark reads the batch size limit at execution time, so it is set on the session unless already configured.
    """
    if rows.sparkSession.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        rows.sparkSession.conf.set(ARROW_BATCH_BYTES_CONF, CHUNK_BYTES)
    return rows.mapInArrow(func, schema)


def map_texts(
    rows: DataFrame, func: Callable[[pa.Array], Mapping[str, object]], added_ddl: str
) -> DataFrame:
    """Replace ``text`` with the columns declared in ``added_ddl``, computed by ``func`` for each chunk of texts."""
    passthrough_schema = rows.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(added_ddl)])
    added_fields = list(to_arrow_schema(schema))[len(passthrough_schema) :]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            columns, result = func(chunk["text"]), chunk
            for field in added_fields:
                result = result.append_column(
                    field, pa.array(columns[field.name], field.type)
                )
            yield result.drop_columns("text")

    return map_batches(
        rows.withColumn("text", text_or_empty()), process_batches, schema
    )
