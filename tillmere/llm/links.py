"""Exact similarity edges between shingle sets, and their connected components.

Shingle set DataFrames have ``node``, ``text_hash`` and ``shingles`` columns; pairs have ``hub`` and ``spoke``.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.operators.components import component_roots
from tillmere.sources.scratch import materialize

TASK_LINKS = 1_000_000


def verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the pairs whose full shingle sets have a Jaccard similarity of at least ``threshold``."""
    for side in ("spoke", "hub"):
        pairs = pairs.join(
            sets.select(
                F.col("node").alias(side), F.col("shingles").alias(f"{side}_shingles")
            ),
            side,
        )
    intersection_size = F.size(
        F.array_intersect("hub_shingles", "spoke_shingles")
    ).cast("long")
    total_size = F.size("hub_shingles").cast("long") + F.size("spoke_shingles")
    is_similar = (
        intersection_size * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )
    return pairs.where(is_similar).select("hub", "spoke")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Each task first reduces a bounded partition of the edges to star graphs, saving most of the global passes' work.
    """
    materialized = materialize(edges.select("hub", "spoke"), "links")
    partitioned = materialized.repartition(
        math.ceil((materialized.count() or 1) / TASK_LINKS)
    )
    return component_roots(
        partitioned.mapInArrow(_link_to_local_roots, "hub long, spoke long")
    )


def _link_to_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node to the smallest node reachable within this partition."""
    endpoints = [
        np.stack([batch["hub"].to_numpy(), batch["spoke"].to_numpy()])
        for batch in batches
    ]
    nodes, edges = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *endpoints]), return_inverse=True
    )
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
    yield pa.record_batch([nodes[roots], nodes], names=["hub", "spoke"])
