"""Test that shards are contiguous, balanced and numbered without gaps."""

import random
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_IDS,
    documents,
    sorted_ids,
    empty_documents,
    edge_case_documents,
)
from tillmere.llm.frames import create_local_df
from tillmere.llm.sharding import SHARD_ASSIGNMENT_COLUMNS, assign_shards, write_shards


def reference_shard_assignments(sizes, num_shards):
    offset, next_slot = 0, Counter()
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        yield size, offset, shard, next_slot[shard]
        offset += size
        next_slot[shard] += 1


def test_assignments_match_global_cumulative_sum(spark):
    rng = random.Random(0)
    texts = ["é" * int(rng.paretovariate(1.5) * 10) for _ in range(1000)]
    sizes = [2 * len(text) + 1 for text in texts]
    rows = sorted(assign_shards(documents(spark, texts).repartition(5), 7).collect())
    assert [row[2:] for row in rows] == list(reference_shard_assignments(sizes, 7))
    for shard in range(7):
        assert abs(
            sum(row["size"] for row in rows if row["shard"] == shard) - sum(sizes) / 7
        ) <= max(sizes)


def test_duplicate_rows_are_distributed_evenly(spark):
    rows = assign_shards(
        create_local_df(
            spark, [(1, "same", 9)] * 400, "doc_id long, text string, shard int"
        ),
        4,
    ).collect()
    assert sorted(row[2:] for row in rows) == list(
        reference_shard_assignments([5] * 400, 4)
    )


def test_write_shards_stores_rows_in_order(spark, tmp_path):
    write_shards(
        documents(spark, [f"{i:03}" for i in range(120)]), str(tmp_path / "shards"), 3
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        written_ids = [
            row["doc_id"]
            for file in files
            for row in spark.read.parquet(str(file)).collect()
        ]
        assert written_ids == list(range(40 * shard, 40 * shard + 40))


def test_handles_edge_case_rows(spark):
    docs_df = edge_case_documents(spark)
    sharded_df = assign_shards(docs_df, 16)
    rows = sorted(sharded_df.collect(), key=lambda row: row["byte_offset"])
    assert (
        sharded_df.columns == [*docs_df.columns, *SHARD_ASSIGNMENT_COLUMNS]
        and sorted_ids(rows) == EDGE_CASE_IDS
        and rows[0]["doc_id"] is None
    )
    assert [row[-4:] for row in rows] == list(
        reference_shard_assignments(
            [len((row["text"] or "").encode()) + 1 for row in rows], 16
        )
    )
    assert assign_shards(empty_documents(spark), 16).isEmpty()
