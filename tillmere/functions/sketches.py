"""Sketch-based approximate aggregates with bounded memory usage."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmere.functions.names import column

# 2 ** 14 registers use at most 16 KB and give a standard error of 0.8%.
HLL_PRECISION = 14
# This many counters keep the frequency estimation error below 0.03% of the total row count.
MAX_TRACKED_VALUES = 10_000


def distinct_sketch(values: Column | str) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch.

    Values are hashed first because ``hll_sketch_agg`` does not support doubles and ignores empty strings.
    """
    values = column(values)
    return F.hll_sketch_agg(
        F.when(values.isNotNull(), F.xxhash64(values)), HLL_PRECISION
    )


def frequent_values(values: Column | str, k: int) -> Column:
    """Return the approximate top ``k`` values by frequency, including null, as an array of (value, estimated count)."""
    return F.call_function(
        "approx_top_k", column(values), F.lit(k), F.lit(max(k, MAX_TRACKED_VALUES))
    )
