"""Test the sharded language model's probabilities against a reference Kneser-Ney implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    sorted_ids,
    empty_documents,
    edge_case_documents,
)
from tillmere.llm.hash_arrays import HashArray, ShardedTable, hash_to_shard
from tillmere.llm.language_model import (
    DEFAULT_DISCOUNTS,
    load_language_model,
    score_documents,
)
from tillmere.llm.ngram_counts import train_language_model
from tillmere.llm.tallies import Tally


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            estimates = [0]
            if n[1] and n[2] and n[3] and n[4]:
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
            self.discounts[length] = [
                0,
                *(estimates if min(estimates) > 0 else DEFAULT_DISCOUNTS),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [
            *["start"] * (self.order - 1),
            *(text or "").encode().lower().split(),
            "end",
        ]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        next_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not next_counts:
            return self.chance(ngram[1:])
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(c, 3)] for c in next_counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * self.chance(ngram[1:])
        ) / sum(next_counts.values())

    def score(self, text):
        return sum(math.log10(self.chance(ngram)) for ngram in self.grams(text))


def chained_text(seed):
    """Generate Markov-chain text with skewed word frequencies, where many words depend on the previous word."""
    rng, word_ids = random.Random(seed), [1]
    for _ in range(rng.randrange(60)):
        word_ids.append(
            word_ids[-1] + 1
            if rng.random() < 0.5
            else int(rng.paretovariate(0.4)) % 2000
        )
    return " ".join(f"W{word_id}" for word_id in word_ids[1:])


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, order):
    train_texts = [*map(chained_text, range(300)), *[chained_text(0)] * 100]
    eval_texts = [
        *train_texts[:5],
        *map(chained_text, range(300, 320)),
        "",
        "never seen",
    ]
    model = train_language_model(
        documents(spark, train_texts), order=order, shard_text_bytes=12_000
    )
    reference = ReferenceKneserNey(train_texts, order)
    rows = collect_by_id(score_documents(documents(spark, eval_texts), model))
    assert model.files[0].shards > 3 and list(model.discounts(order)[1:]) != list(
        DEFAULT_DISCOUNTS
    )
    assert [
        rows[doc_id]["score"] for doc_id in range(len(eval_texts))
    ] == pytest.approx(list(map(reference.score, eval_texts)))

    context = reference.grams(train_texts[1])[3][:-1]
    assert sum(
        reference.chance((*context, token))
        for token in [*reference.followers[()], "unknown"]
    ) == pytest.approx(1)
    if order > 1:
        assert sum(rows[doc_id]["score"] for doc_id in range(5, 25)) > sum(
            rows[doc_id]["unigram_score"] for doc_id in range(5, 25)
        )


def test_matches_manual_counts_on_filesystem_inaccessible_to_workers(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.as_uri()
    )
    train_language_model(
        documents(spark, ["A b a", None]),
        "viewfs://models/all/small",
        order=2,
        shard_text_bytes=1,
    )
    model = load_language_model(spark, "viewfs://models/all/small")
    (row,) = score_documents(documents(spark, ["a É"]), model).collect()
    assert (model.order, model.train_tokens, row["n_tokens"], row["n_known"]) == (
        2,
        5,
        3,
        2,
    )
    assert row["unigram_score"] == pytest.approx(
        math.log10(2.5 / 7 * 0.5 / 7 * 2.5 / 7)
    )
    assert row["perplexity"] == pytest.approx(
        10 ** (-ReferenceKneserNey(["A b a", None], 2).score("a É") / 3)
    )


def test_memory_mapped_lookup_finds_only_stored_keys(tmp_path):
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 60_000, np.uint64)
    values = rng.integers(1, [[3], [2**40]], (2, 30_000))
    for shard in range(3):
        in_shard = hash_to_shard(hashes[:30_000], 3) == shard
        (tmp_path / str(shard)).write_bytes(
            HashArray.of(hashes[:30_000][in_shard], values[:, in_shard]).to_bytes()
        )
    actual = ShardedTable(lambda shard: str(tmp_path / str(shard)), 3, 2).look_up(
        hashes
    )
    assert (actual[:, :30_000] == values).all() and not actual[:, 30_000:].any()
    assert not HashArray.mapped(str(tmp_path / "0")).low_halves.flags.owndata


def test_block_serialization_round_trip_is_lossless():
    tally = Tally(
        np.array([[-1, 2**62, 0, 300]]), np.array([[0, 0, 0, 0], [1, 2**40, 3, 255]])
    )
    unpacked = Tally.total(
        [Tally.unpack(block) for block in tally.blocks(3)["block"].to_pylist()]
    )
    assert sorted(zip(*unpacked.keys, *unpacked.counts)) == sorted(
        zip(*tally.keys, *tally.counts)
    )


def test_handles_edge_case_rows(spark):
    model = train_language_model(edge_case_documents(spark))
    rows = score_documents(edge_case_documents(spark), model).collect()
    assert sorted_ids(rows) == EDGE_CASE_IDS and all(
        row["n_known"] == row["n_tokens"] and row["score"] < 0 for row in rows
    )
    assert model.train_tokens == sum(
        len((row[1] or "").encode().split()) + 1 for row in EDGE_CASE_ROWS
    )
    assert score_documents(empty_documents(spark), model).isEmpty()

    (row,) = score_documents(
        documents(spark, ["a b"]), train_language_model(empty_documents(spark))
    ).collect()
    assert tuple(row) == (0, 3, 0, 0, 0, 1)
