"""Single-pass table profiling. Tasks exchange small sketches instead of shuffling the values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.functions.csv_lines import is_blank
from tillmere.functions.names import column
from tillmere.functions.sketches import distinct_sketch, frequent_values

PERCENTILES = (1, 25, 50, 75, 99)
# The rank error of an approximate percentile is at most the value count divided by this accuracy.
PERCENTILE_ACCURACY = 10_000


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact row, null and blank string counts, and an approximate distinct count, for each column."""
    dtypes = dict(df.dtypes)
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(column(name).isNull()).alias("null_count"),
            F.count_if(
                is_blank(column(name)) if dtypes[name] == "string" else F.lit(False)
            ).alias("blank_count"),
            F.hll_sketch_estimate(distinct_sketch(name)).alias("approx_distinct"),
        )
        for name in columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return values (including null) whose frequency in a string column exceeds ``min_support``, with estimated counts.

    The cutoff is 75% of ``min_support``, so that underestimated counts don't cause false negatives.
    """
    threshold = 0.75 * min_support
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            frequent_values(name, math.ceil(1 / threshold)).alias("top"),
        )
        for name in columns
    ]
    summary = df.agg(
        F.count("*").alias("all_rows"), F.array(*sketches).alias("sketches")
    )
    per_column = summary.select("all_rows", F.inline("sketches"))
    value_counts = per_column.select(
        "all_rows", "column_name", F.inline("top").alias("key_value", "approx_rows")
    )
    return value_counts.where(
        F.col("approx_rows") >= threshold * F.col("all_rows")
    ).drop("all_rows")


def estimate_sales_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of finite sales amounts per category. Each estimate is an observed value."""
    finite_sales = lines.where(F.abs("sales") < math.inf)
    estimates = F.percentile_approx(
        "sales", [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    per_category = finite_sales.groupBy("category").agg(
        F.count("*").alias("value_count"), estimates.alias("estimates")
    )
    percentile_pairs = F.inline(
        F.arrays_zip(F.lit(list(percentiles)), "estimates")
    ).alias("percentile", "approx_sales")
    return per_category.select("*", percentile_pairs).select(
        "category", "percentile", "value_count", "approx_sales"
    )
