"""Test MinHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_IDS,
    documents,
    sorted_ids,
    empty_documents,
    edge_case_documents,
    random_text,
)
from tillmere.llm import links
from tillmere.llm.bridges import find_bridge_candidates
from tillmere.llm.frames import create_local_df
from tillmere.llm.minhash import drop_near_duplicates, find_near_duplicates
from tillmere.llm.signatures import build_shingle_sets, compute_minhash_signatures

SHINGLE_SET_SCHEMA = "node long, text_hash long, shingles array<long>"
STAR_SCHEMA = "hub long, spoke long, root long"


def make_shingles(text, width):
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def are_similar(left, right):
    return bool(left) and 100 * len(left & right) >= 80 * len(left | right)


def brute_force_near_duplicates(texts, width):
    shingle_sets, roots = [make_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for left, right in combinations(range(len(texts)), 2):
        if are_similar(shingle_sets[left], shingle_sets[right]):
            low, high = sorted([roots[left], roots[right]])
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def collect_bridge_candidates(spark, shingle_sets, hubs, roots):
    star_edges = create_local_df(
        spark,
        [(hub, node, roots[node]) for node, hub in enumerate(hubs) if hub != node],
        STAR_SCHEMA,
    )
    node_shingles = create_local_df(
        spark,
        [(node, node, sorted(shingles)) for node, shingles in enumerate(shingle_sets)],
        SHINGLE_SET_SCHEMA,
    )
    return {
        tuple(sorted(row))
        for row in find_bridge_candidates(
            star_edges, node_shingles, Fraction(4, 5)
        ).collect()
    }


@pytest.mark.parametrize("words", [6, 60, 3000])
def test_signature_match_rate_approximates_jaccard_similarity(words):
    match_rates = []
    for pair in range(150):
        tokens = [f"w{pair}-{i}" for i in range(words)]
        texts = pa.array(
            [" ".join(tokens[: words * 5 // 6]), " ".join(tokens[words // 6 :])]
        )
        left, right = compute_minhash_signatures(build_shingle_sets(texts, 1), 252)
        assert left.all() and right.all()
        match_rates.append(np.mean(left == right))
    assert (
        np.mean(match_rates) == pytest.approx(2 / 3, abs=0.01)
        and np.std(match_rates) < 0.05
    )


@pytest.mark.parametrize("width", [2, 5])
def test_groups_near_threshold_match_brute_force(spark, width):
    rng = random.Random(width)
    passage = random_text(1, 80)
    edit_chain = [random_text(2, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    texts = [
        *edit_chain,
        *[
            apply_random_edits(random_text(3, 100), rng.randint(1, 8), rng)
            for _ in range(80)
        ],
        *[f"{passage} {random_text(100 + i, rng.randint(8, 40))}" for i in range(80)],
        *[random_text(4), random_text(4).upper(), random_text(4).replace(" ", "\t\n")]
        * 30,
        *["one", "ONE", "one two", "É", "é", "", " "],
    ]
    rng.shuffle(texts)
    result = find_near_duplicates(documents(spark, texts), shingle_words=width)
    assert sorted(map(tuple, result.collect())) == brute_force_near_duplicates(
        texts, width
    )


def test_similarity_threshold_is_inclusive(spark):
    result = find_near_duplicates(
        documents(spark, ["a b c d", "a b c d e", "f g h", "f g h i"]), shingle_words=1
    )
    assert [row["component_id"] for row in sorted(result.collect())] == [0, 0, 2, 3]


def test_bridge_candidates_include_similar_pairs_but_not_passage_only_overlaps(spark):
    rng = random.Random(0)
    shingle_sets = [set(rng.sample(range(24), rng.randint(16, 21))) for _ in range(60)]
    shingle_sets += [
        {*range(100, 160), *range(1000 * node, 1000 * node + 9)}
        for node in range(60, 260)
    ]
    hub_sets = [set(range(8)), {*range(100, 160), *range(200, 209)}]
    candidates = collect_bridge_candidates(
        spark,
        shingle_sets + hub_sets,
        [260] * 60 + [261] * 200,
        [0 if node < 30 else node for node in range(260)],
    )
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(260), 2)
        if b >= 30 and are_similar(shingle_sets[a], shingle_sets[b])
    }
    assert (
        similar_pairs
        and similar_pairs <= candidates
        and all(30 <= high < 60 for _, high in candidates)
    )


def test_large_groups_just_below_threshold_produce_no_candidates(spark):
    shingle_sets = [{*range(100), 1000 + node} for node in range(500)]
    shingle_sets += [
        {*range(11, 111), 2000 + node} - {11 + node % 89} for node in range(500)
    ]
    assert not any(are_similar(shingle_sets[0], other) for other in shingle_sets[500:])
    assert not collect_bridge_candidates(
        spark, shingle_sets, [0] * 1000, [0] * 500 + [500] * 500
    )


def test_spokes_with_same_edits_form_star_graph(spark):
    shingle_sets = [
        set(range(100)),
        *[{*range(20, 120), 1000 + node} for node in range(1, 1000)],
    ]
    assert collect_bridge_candidates(spark, shingle_sets, [0] * 1000, range(1000)) == {
        (1, node) for node in range(2, 1000)
    }


def test_edited_copies_without_original_match_brute_force(spark):
    rng = random.Random(0)
    words = random_text(3, 100).split()
    texts = []
    for doc_id in range(700):
        positions = rng.sample(range(100), rng.randint(1, 4))
        edits = {
            pos: rng.choice(["", f"new{doc_id}", f"{words[pos]} new{doc_id}"])
            for pos in positions
        }
        texts.append(" ".join(edits.get(pos, word) for pos, word in enumerate(words)))
    assert sorted(
        map(tuple, find_near_duplicates(documents(spark, texts)).collect())
    ) == brute_force_near_duplicates(texts, 5)


def test_edges_across_tasks_form_one_connected_component(spark, monkeypatch):
    monkeypatch.setattr(links, "TASK_LINKS", 10)
    nodes = random.Random(0).sample(range(30), 30)
    roots = links.find_component_roots(
        create_local_df(spark, list(zip(nodes, nodes[1:])), "hub long, spoke long")
    )
    assert sorted(map(tuple, roots.collect())) == [(node, 0) for node in range(1, 30)]


def test_handles_edge_case_rows(spark):
    rows = find_near_duplicates(edge_case_documents(spark)).collect()
    assert sorted_ids(rows) == EDGE_CASE_IDS and all(
        row["kept"] and row["component_id"] == row["doc_id"] for row in rows
    )
    assert {row[:2] for row in rows} >= {(1, 0), (2, 0), (3, 0), (4, 1)}
    assert find_near_duplicates(empty_documents(spark)).isEmpty()


def test_deduplication_keeps_one_row_per_group(spark):
    docs = edge_case_documents(spark)
    deduplicated = drop_near_duplicates(
        docs.union(docs.where("doc_id = 5").withColumn("doc_id", docs["doc_id"] + 100))
    )
    assert deduplicated.columns == docs.columns and sorted_ids(
        deduplicated.collect()
    ) == [-7, 1, 2, 3, 4, 5, 6, 8, 9, None, None]
