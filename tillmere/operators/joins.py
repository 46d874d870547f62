"""Null-safe joins and set comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmere.sources.scratch import materialize


def null_safe_join(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. The shared join keys appear once in the result."""
    right_aliases = {name: f"_right_{name}" for name in key_cols}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def with_group_totals(
    df: DataFrame, key_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add per-key aggregates to every row. The input is read twice, so it should be materialized.

    A window would send a hot key to a single task. So would a direct join with the aggregate, because Spark only
    splits a skewed join if both sides come straight from a shuffle. Once materialized, the aggregates either meet
    that condition or are known to be small.
    """
    return null_safe_join(
        df, materialize(df.groupBy(*key_cols).agg(*agg_exprs), "totals"), key_cols
    )


def filter_groups(df: DataFrame, key_cols: Sequence[str], having: Column) -> DataFrame:
    """Return all rows of the groups that satisfy the aggregate condition ``having``.

    When few keys match, this lightweight prefilter avoids expensive downstream work on the rest. The keys are
    materialized so that Spark knows their size and can choose between a broadcast join and a shuffle join.
    """
    matching_keys = (
        df.groupBy(*key_cols)
        .agg(having.alias("_qualifies"))
        .where("_qualifies")
        .select(*key_cols)
    )
    return null_safe_join(df, materialize(matching_keys, "keys"), key_cols, "left_semi")


def compare_sets(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows of both inputs with ``in_old`` and ``in_new`` flags, using a single shuffle."""
    combined = old.withColumn("_is_new", F.lit(False)).unionByName(
        new.withColumn("_is_new", F.lit(True))
    )
    is_new = F.col("_is_new")
    return combined.groupBy(*new.columns).agg(
        F.bool_or(~is_new).alias("in_old"), F.bool_or(is_new).alias("in_new")
    )
