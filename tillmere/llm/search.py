"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Documents are hash-partitioned into shards and queries into blocks, both of bounded expected size. Each task searches
one shard for one block. The current top-k threshold splits a query's terms: those whose combined upper bounds cannot
exceed it are *non-essential*. Only the postings of essential terms are traversed; the rest are probed for a candidate
while it can still enter the top k. The per-shard results are then merged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmere.llm.words import find_run_starts
from tillmere.sources.scratch import materialize

POSTINGS_PER_SHARD = 2_000_000
POSTINGS_PER_BLOCK = 16_000
# Search each shard in growing windows of documents. A small first window sets the initial threshold cheaply.
INITIAL_WINDOW_SIZE = 1024
WINDOW_GROWTH_FACTOR = 8
NO_THRESHOLD = np.iinfo(np.int64).min


def quantize_vectors(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 1024,
) -> DataFrame:
    """Quantize dense vectors into ``id`` and ``terms``, a map from each dimension to ``floor(scale * component)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    components = F.col(vector_column).cast("array<double>")
    is_finite = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    entries = F.transform(
        components,
        lambda x, dimension: F.struct(dimension.cast("long"), F.floor(x * scale)),
    )
    return embeddings.where(is_finite).select(
        F.col(id_column).alias("id"), F.map_from_entries(entries).alias("terms")
    )


def search_top_k(
    queries: DataFrame,
    documents: DataFrame,
    k: int = 10,
    skip_own_id: bool = False,
    shard_postings: int = POSTINGS_PER_SHARD,
    block_postings: int = POSTINGS_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top-scoring documents per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs need an integer ``id`` and a ``terms`` map from integer term to integer weight. Weights may be
    negative, and scores must fit in 64 bits. Ties are broken by ascending id. Missing terms and null weights
    contribute nothing, so documents that share no term with a query score 0. Rows with a null id or map are dropped.
    Rows are deduplicated by id, keeping the one whose map entries sort highest. Other columns are ignored. The result
    is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, num_blocks = _partition_vectors(queries, "block", block_postings)
    documents, num_shards = _partition_vectors(documents, "shard", shard_postings)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, skip_own_id)

    candidates_df = (
        queries.withColumn("shard", _explode_partition_ids(num_shards))
        .groupBy("block", "shard")
        .cogroup(
            documents.withColumn("block", _explode_partition_ids(num_blocks)).groupBy(
                "block", "shard"
            )
        )
        .applyInArrow(search, "query_id long, id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates_df.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class InvertedIndex:
    """Per-term posting lists for one shard. Documents are numbered in ascending id order."""

    ids: np.ndarray
    terms: np.ndarray
    documents: list[np.ndarray]
    weights: list[np.ndarray]
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table) -> "InvertedIndex":
        """Build an index from a table with an ``id`` column and ``terms`` and ``weights`` list columns."""
        vectors = vectors.sort_by("id")
        terms = pc.list_flatten(vectors["terms"]).to_numpy()
        term_order = np.argsort(terms, kind="stable")
        doc_indices = pc.list_parent_indices(vectors["terms"]).to_numpy()[term_order]
        terms = terms[term_order]
        weights = pc.list_flatten(vectors["weights"]).to_numpy()[term_order]
        starts = find_run_starts(terms)
        return cls(
            vectors["id"].to_numpy(),
            terms[starts],
            np.split(doc_indices, starts[1:]),
            np.split(weights, starts[1:]),
            np.minimum.reduceat(weights, starts),
            np.maximum.reduceat(weights, starts),
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents in descending score order."""
        term_indices = np.searchsorted(self.terms, terms)
        is_indexed = np.searchsorted(self.terms, terms, side="right") > term_indices
        term_indices = term_indices[is_indexed]
        weights = weights[is_indexed]
        bounds = np.maximum(
            np.maximum(
                weights * self.least[term_indices],
                weights * self.greatest[term_indices],
            ),
            0,
        )
        bound_order = np.argsort(bounds)
        query = list(
            zip(term_indices[bound_order].tolist(), weights[bound_order].tolist())
        )
        cumulative_bounds = np.concatenate([[0], np.cumsum(bounds[bound_order])])

        top_docs = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        for start, end in self._windows():
            # Later documents have larger ids and lose ties, so they must strictly exceed the threshold.
            threshold = scores[-1] if len(top_docs) == k else NO_THRESHOLD
            candidates, candidate_scores = self._above(
                threshold, query, cumulative_bounds, start, end
            )
            top_docs = np.concatenate([top_docs, candidates])
            scores = np.concatenate([scores, candidate_scores])
            top_indices = np.argsort(-scores, kind="stable")[:k]
            top_docs = top_docs[top_indices]
            scores = scores[top_indices]
        return self.ids[top_docs], scores

    def _windows(self) -> Iterator[tuple[int, int]]:
        start, end = 0, INITIAL_WINDOW_SIZE
        while start < len(self.ids):
            yield start, min(end, len(self.ids))
            start, end = end, end * WINDOW_GROWTH_FACTOR

    def _above(
        self,
        threshold: int,
        query: list[tuple[int, int]],
        cumulative_bounds: np.ndarray,
        start: int,
        end: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the documents in a window that score above ``threshold``.

        ``cumulative_bounds[n]`` is an upper bound on the score contribution of the first ``n`` query terms.
        """
        num_non_essential = int(
            np.searchsorted(cumulative_bounds[1:], threshold, side="right")
        )
        scores = np.zeros(end, np.int64)
        for term, weight in query[num_non_essential:]:
            lo, hi = self.documents[term].searchsorted((start, end))
            np.add.at(
                scores, self.documents[term][lo:hi], weight * self.weights[term][lo:hi]
            )

        candidates = start + np.flatnonzero(
            scores[start:] + cumulative_bounds[num_non_essential] > threshold
        )
        scores = scores[candidates]
        for num_remaining in reversed(range(num_non_essential)):
            if not len(candidates):
                break
            term, weight = query[num_remaining]
            positions = np.minimum(
                self.documents[term].searchsorted(candidates),
                len(self.documents[term]) - 1,
            )
            scores += (
                weight
                * self.weights[term][positions]
                * (self.documents[term][positions] == candidates)
            )
            is_competitive = scores + cumulative_bounds[num_remaining] > threshold
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
        return candidates, scores


def _partition_vectors(
    vectors: DataFrame, partition_column: str, target_postings: int
) -> tuple[DataFrame, int]:
    """Deduplicate vectors by id and assign them to hash partitions of about ``target_postings`` postings.

    Return the vectors and the number of partitions.
    """
    entries = F.filter(
        F.map_entries(F.col("terms").cast("map<long, long>")),
        lambda entry: entry["value"] != 0,
    )
    valid_df = vectors.where(F.col("id").isNotNull() & F.col("terms").isNotNull())
    deduped_df = valid_df.groupBy(F.col("id").cast("long").alias("id")).agg(
        F.max(entries).alias("entries")
    )
    materialized_df = materialize(
        deduped_df.select(
            "id",
            F.col("entries.key").alias("terms"),
            F.col("entries.value").alias("weights"),
        ),
        "vectors",
    )
    num_partitions = math.ceil(
        (materialized_df.agg(F.sum(F.size("terms") + 1)).first()[0] or 1)
        / target_postings
    )
    return (
        materialized_df.withColumn(
            partition_column,
            F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int"),
        ),
        num_partitions,
    )


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if block.num_rows and shard.num_rows:
        index = InvertedIndex.of(shard)
        for query_id, terms, weights in zip(
            block["id"].to_pylist(), block["terms"], block["weights"]
        ):
            ids, scores = index.search(
                terms.values.to_numpy(), weights.values.to_numpy(), k + skip_own_id
            )
            hits = np.stack([np.full(len(ids), query_id), ids, scores])
            results.append(hits[:, ids != query_id] if skip_own_id else hits)
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "id", "score"]
    )
