"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. Paths shrink geometrically and the
number of edges never grows. Neighbours are aggregated with ``min``, materialized and joined back rather than
collected, so there is no limit on node degree.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.sources.scratch import materialize, materialized


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column undirected edge list to its ``root``, the minimum node in its component.

    The roots themselves are excluded. Each iteration's scratch tables are deleted once the next is materialized.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    next_edges = oriented_edges.where(F.col("high") != F.col("low")).distinct()
    with ExitStack() as previous_stack:
        while True:
            with ExitStack() as current_stack:
                current_edges = current_stack.enter_context(
                    materialized(next_edges, "edges")
                )
                previous_stack.close()
                if _is_star_forest(current_edges):
                    return materialize(current_edges.toDF("node", "root"), "roots")
                next_edges = _small_star(
                    _large_star(current_edges, current_stack), current_stack
                )
                previous_stack.push(current_stack.pop_all())


def _large_star(edges: DataFrame, stack: ExitStack) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = edges.join(
        _find_min_neighbours(edges, stack), F.col("low") == F.col("node"), "left"
    )
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, stack: ExitStack) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = edges.join(
        _find_min_neighbours(edges, stack), F.col("high") == F.col("node")
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _find_min_neighbours(edges: DataFrame, stack: ExitStack) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    return stack.enter_context(materialized(min_neighbours, "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("neighbours"), F.max("is_high").alias("has_lesser")
    )
    return degrees.where(
        (F.col("has_lesser") == 1) & (F.col("neighbours") > 1)
    ).isEmpty()
