"""Exact ranking and lag operations that avoid sorting a whole table or a hot key in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmere.sources.scratch import materialize


def with_preceding_weight(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column, output_col: str
) -> DataFrame:
    """Add the cumulative ``weight`` of all preceding rows, sorted by ``order_by``, which must have no ties.

    Rows are range-partitioned. Each partition computes its running sum in parallel, offset by the total of the
    preceding partitions. Only the totals are collected to the driver, one number per shuffle partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    totals = dict(partitioned.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = list(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
        )
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = F.get(F.lit(offsets), F.col("_range")) + F.coalesce(
        F.sum(weight).over(window), F.lit(0)
    )
    return partitioned.withColumn(output_col, prefix_sum).drop("_range")


def with_previous(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    block_bits: int = 15,
) -> DataFrame:
    """Add ``previous``, a struct of ``value_cols`` from the key's preceding row (null if none), and ``is_last``.

    ``order_col`` must be non-null and unique within a key. A plain ``lag`` would send all rows of a key to one task.
    Instead, the sorted rows are split into blocks of at most ``2 ** block_bits``, and only a key's first and last row
    in each block are windowed across blocks. The blocks are materialized so that they are stable across task retries.
    """
    sorted_df = df.repartitionByRange(*key_cols, order_col).sortWithinPartitions(
        *key_cols, order_col
    )
    with_block_id = sorted_df.withColumn(
        "_block", F.shiftright(F.monotonically_increasing_id(), block_bits)
    )
    block_window = Window.partitionBy(*key_cols, "_block").orderBy(order_col)
    lagged = materialize(with_block_id, "blocks").withColumns(
        {
            "previous": F.lag(F.struct(*value_cols)).over(block_window),
            "_ends_block": F.lead(order_col).over(block_window).isNull(),
        }
    )
    is_interior = F.col("previous").isNotNull() & ~F.col("_ends_block")
    boundary_window = Window.partitionBy(
        *key_cols, F.when(is_interior, F.col("_block"))
    ).orderBy(order_col)
    previous = F.coalesce(
        "previous", F.lag(F.struct(*value_cols)).over(boundary_window)
    )
    is_last = F.col("_ends_block") & F.lead(order_col).over(boundary_window).isNull()
    return lagged.withColumns({"previous": previous, "is_last": is_last}).drop(
        "_block", "_ends_block"
    )
