"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmere.functions.names import column


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, breaking ties by the remaining columns in order.

    Null keys are treated as equal, and null values rank lowest. All columns are compared, so the result is
    independent of input order. ``agg_exprs`` are additional aggregates over all rows of a key. With or without them,
    each task reduces a hot key to one row before the shuffle.
    """
    sort_cols = [
        *order_by,
        *[name for name in df.columns if name not in (*key_cols, *order_by)],
    ]
    return (
        _get_latest_with_totals(df, key_cols, sort_cols, agg_exprs)
        if agg_exprs
        else _get_latest_by_window(df, key_cols, sort_cols)
    )


def _get_latest_by_window(
    df: DataFrame, key_cols: Sequence[str], sort_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate with a window (fast path). Spark applies the rank limit pre-shuffle if the window only ranks."""
    window = Window.partitionBy(*map(column, key_cols)).orderBy(
        *[column(name).desc() for name in sort_cols]
    )
    return (
        df.withColumn("_place", F.row_number().over(window))
        .where(F.col("_place") == 1)
        .drop("_place")
    )


def _get_latest_with_totals(
    df: DataFrame,
    key_cols: Sequence[str],
    sort_cols: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    latest_row = F.max(F.struct(*map(column, sort_cols))).alias("_greatest")
    output_cols = [
        column(name) if name in key_cols else F.col("_greatest")[name].alias(name)
        for name in df.columns
    ]
    grouped = df.groupBy(*map(column, key_cols)).agg(latest_row, *agg_exprs)
    return grouped.select(*output_cols, *grouped.columns[len(key_cols) + 1 :])
