"""Test that MaxScore returns the same top-k results as brute-force search."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tillmere.llm.frames import create_local_df
from tillmere.llm.search import InvertedIndex, quantize_vectors, search_top_k

VECTOR_SCHEMA = "id long, terms map<long, long>"


def random_vectors(num_vectors, terms, length, weights, seed=0):
    rng = random.Random(seed)
    return {
        3
        * i: {
            term: rng.randint(*weights)
            for term in rng.sample(range(terms), rng.randint(0, length))
        }
        for i in range(num_vectors)
    }


def brute_force_top_k(query, vectors, k):
    scores = {
        doc_id: sum(weight * terms.get(term, 0) for term, weight in query.items())
        for doc_id, terms in vectors.items()
    }
    return sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:k]


def make_index(vectors):
    terms = [list(vector) for vector in vectors.values()]
    weights = [list(vector.values()) for vector in vectors.values()]
    return InvertedIndex.of(
        pa.table({"id": list(vectors), "terms": terms, "weights": weights})
    )


@pytest.mark.parametrize("weights", [(1, 50), (-20, 20), (-5, -1), (1, 1)])
def test_pruned_search_matches_brute_force(weights):
    vectors = random_vectors(9000, terms=40, length=8, weights=weights)
    index = make_index(vectors)
    for query in random_vectors(
        15, terms=45, length=12, weights=(-3, 9), seed=1
    ).values():
        ids, scores = index.search(
            np.array(list(query), np.int64),
            np.array(list(query.values()), np.int64),
            10,
        )
        assert list(zip(ids, scores)) == brute_force_top_k(query, vectors, 10)


def test_non_essential_term_is_not_scanned_once_threshold_is_set():
    class ReadTrackingArray(np.ndarray):
        def __getitem__(self, indices):
            read_sizes.append(np.asarray(self)[indices].size)
            return np.asarray(self)[indices]

    read_sizes = []
    vectors = {
        doc_id: {0: 1, **({1: 100 + doc_id} if doc_id % 50 == 0 else {})}
        for doc_id in range(20_000)
    }
    index = make_index(vectors)
    index.weights[0] = index.weights[0].view(ReadTrackingArray)
    ids, _ = index.search(np.array([0, 1]), np.array([1, 1]), 3)
    assert list(ids) == [19_950, 19_900, 19_850] and sum(read_sizes) < 2000


def test_merges_results_across_shards_and_blocks(spark):
    vectors = random_vectors(300, terms=12, length=6, weights=(-4, 4))
    vectors_df = create_local_df(spark, list(vectors.items()), VECTOR_SCHEMA)
    result_df = search_top_k(
        vectors_df.where("id < 60"),
        vectors_df,
        5,
        skip_own_id=True,
        shard_postings=300,
        block_postings=30,
    )
    expected = []
    for query_id in range(0, 60, 3):
        candidates = {
            doc_id: terms for doc_id, terms in vectors.items() if doc_id != query_id
        }
        expected += [
            (query_id, rank, *entry)
            for rank, entry in enumerate(
                brute_force_top_k(vectors[query_id], candidates, 5), 1
            )
        ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.0001], "x"),
        (0, [1.0, -0.0001], "x"),
        (1, [0.5], "x"),
        (2, [], "x"),
        (3, [0.0, 1.0, 7.0], "x"),
        (None, [9.0], "x"),
        *[
            (9, invalid_vector, "x")
            for invalid_vector in (
                None,
                [1.0, None],
                [math.nan],
                [math.inf],
                [-math.inf],
            )
        ],
    ]
    vectors_df = quantize_vectors(
        create_local_df(
            spark, rows, "vec_id long, embedding array<float>, terms string"
        )
    )
    result_df = search_top_k(vectors_df.where("id = 0"), vectors_df, skip_own_id=True)
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 1024 * 512),
        (0, 2, 2, 0),
        (0, 3, 3, -1024),
    ]
    assert (
        search_top_k(vectors_df, vectors_df.limit(0)).isEmpty()
        and search_top_k(vectors_df.limit(0), vectors_df).isEmpty()
    )
    assert [
        row["score"]
        for row in search_top_k(
            vectors_df.where("id = 0"), vectors_df.where("id = 2")
        ).collect()
    ] == [0]
