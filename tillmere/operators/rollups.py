"""Exact distinct counts at every level of a hierarchy, without replicating each row per level and count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmere.functions.numbers import total


def rollup_with_distinct(
    df: DataFrame,
    levels: Sequence[str],
    distinct: Mapping[str, str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Roll up over ``levels`` with named ``sums`` and exact distinct counts of non-null ids in ``distinct`` columns.

    ``depth`` is the number of levels a row is grouped by; it distinguishes subtotals from nulls in the data. The id
    columns must have the same type.

    Rows are first aggregated by id and leaf group, so a hot id has at most one row per leaf of the hierarchy. Within
    each group, an id is counted only in the first leaf where it occurs, which turns distinct counts into sums.
    """
    exploded_ids = F.posexplode(F.array(*distinct.values())).alias("kind", "id")
    id_rows = df.select(
        *levels, *[expr.alias(name) for name, expr in sums.items()], exploded_ids
    )
    # The explode repeats each row once per id column, so sum only the first copy to avoid double counting.
    leaves = id_rows.groupBy("kind", "id", *levels).agg(
        *[F.sum(F.when(F.col("kind") == 0, F.col(name))).alias(name) for name in sums]
    )

    previous_leaf = F.lag(F.struct(*levels)).over(
        Window.partitionBy("kind", "id").orderBy(*levels)
    )
    first_occurrences = (
        leaves.withColumn("before", previous_leaf)
        .groupBy(
            *levels,
            "kind",
            _first_differing_depth(levels, F.col("before")).alias("first_from_depth")
        )
        .agg(F.count("id").alias("ids"), *[F.sum(name).alias(name) for name in sums])
    )

    depth = F.col("depth")
    expanded = first_occurrences.withColumn(
        "depth", F.explode(F.lit(list(range(len(levels) + 1))))
    )
    # Emit a grand total row even if the input is empty.
    grand_total = df.sparkSession.range(1).select(F.lit(0).alias("depth"))
    groups = expanded.unionByName(grand_total, allowMissingColumns=True).groupBy(
        depth,
        *[
            F.when(depth > index, F.col(level)).alias(level)
            for index, level in enumerate(levels)
        ]
    )
    distinct_counts = [
        total(
            F.when(
                (F.col("kind") == id_index) & (F.col("first_from_depth") <= depth),
                F.col("ids"),
            )
        ).alias(name)
        for id_index, name in enumerate(distinct)
    ]
    return groups.agg(*distinct_counts, *[total(name).alias(name) for name in sums])


def _first_differing_depth(levels: Sequence[str], other_leaf: Column) -> Column:
    """Return the smallest depth at which a row's group differs from ``other_leaf``, or 0 if that leaf is null."""
    depth = F.when(other_leaf.isNull(), 0)
    for index, level in enumerate(levels):
        depth = depth.when(~F.col(level).eqNullSafe(other_leaf[level]), index + 1)
    return depth
