"""Split rows into contiguous shards of roughly equal byte size using a global prefix sum.

Rows are range-partitioned by sort key. Per-partition totals give each partition's starting offset, and a running
sum within the partition then gives each row its global offset, so the data never has to fit in a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmere.llm.frames import text_or_empty
from tillmere.sources.scratch import materialize

SHARD_ASSIGNMENT_COLUMNS = ("size", "byte_offset", "shard", "slot")


def text_size_bytes() -> Column:
    """Return the UTF-8 byte length of ``text``, plus one for the trailing separator."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order_by: Sequence[Column | str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``byte_offset`` in ``order_by`` order, and zero-based ``shard`` and ``slot`` (index in the shard).

    Each row is assigned to the shard containing its middle byte. Shard sizes therefore differ from the mean by at most
    the largest row's size, and a row larger than that mean can leave a shard empty. ``size`` defaults to
    ``text_size_bytes``; nulls and values below 1 count as 1. Nulls sort first, ties are broken by content, and
    duplicate rows get separate slots. Existing columns with these names are replaced. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    ranged_df = materialize(
        _range_partition(docs, order_by, text_size_bytes() if size is None else size),
        "ranges",
    )

    window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    df = ranged_df.join(
        F.broadcast(_compute_partition_offsets(ranged_df)), "range"
    ).withColumns(
        {
            "byte_offset": F.col("bytes_before")
            + F.sum("size").over(window)
            - F.col("size"),
            "rank": F.col("rows_before") + F.row_number().over(window),
        }
    )
    midpoint_x2 = (2 * F.col("byte_offset") + F.col("size")).cast("decimal(20, 0)")
    df = df.withColumn(
        "shard",
        F.call_function("div", midpoint_x2 * num_shards, 2 * F.col("total")).cast(
            "int"
        ),
    )

    first_ranks_df = df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    sharded_df = df.join(F.broadcast(first_ranks_df), "shard").withColumn(
        "slot", F.col("rank") - F.col("first_rank")
    )
    return sharded_df.select("row.*", *SHARD_ASSIGNMENT_COLUMNS)


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    order_by: Sequence[Column | str] = ("doc_id",),
) -> None:
    """Write Parquet to a new ``path``, partitioned as ``shard=N``. Within a shard, file names sort in slot order."""
    sharded_df = assign_shards(docs, num_shards, order_by)
    sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, partitionBy="shard")


def _range_partition(
    docs: DataFrame, order_by: Sequence[Column | str], size: Column
) -> DataFrame:
    payload_cols = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in docs.drop(*SHARD_ASSIGNMENT_COLUMNS).columns
    ]
    sized_df = docs.select(
        F.struct(*order_by).alias("order"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        F.struct(*payload_cols).alias("row"),
    )
    # A unique ID breaks ties so that duplicate rows can be spread across partitions. Materialize it before
    # repartitioning, because a retried task must send each row to the same partition.
    sort_key = F.struct(
        "order",
        "size",
        F.xxhash64(F.col("row").cast("string")),
        F.monotonically_increasing_id(),
    )
    keyed_df = materialize(
        sized_df.select(sort_key.alias("key"), "size", "row"), "keyed"
    )
    return keyed_df.repartitionByRange("key").withColumn(
        "range", F.spark_partition_id()
    )


def _compute_partition_offsets(ranged_df: DataFrame) -> DataFrame:
    """Return one row per shuffle partition with its starting byte and row offsets and the global byte total."""
    totals_df = ranged_df.groupBy("range").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    cumulative_window = Window.orderBy("range")
    offsets_df = totals_df.select(
        "range",
        (F.sum("bytes").over(cumulative_window) - F.col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(cumulative_window) - F.col("rows")).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    return materialize(offsets_df, "range-starts")
