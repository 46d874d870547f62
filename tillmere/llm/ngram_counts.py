"""Language model training: one shuffle for the vocabulary, then one per n-gram order from highest to lowest.

Each table is sharded by the hash of its full key and counts are pre-aggregated map-side, so frequent words, contexts
or passages do not cause skew. The task that finalizes an n-gram shard also computes its contribution to the next
lower order. No n-grams are pruned.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.llm.frames import iter_chunks, map_batches, release_memory, text_or_empty
from tillmere.llm.hash_arrays import HashArray, ShardedTable, hash_rows, serialize_batch
from tillmere.llm.language_model import (
    NUM_CONTEXT_COLUMNS,
    FIRST_TOKEN_ID,
    START_ID,
    VOCABULARY_LEVEL,
    LanguageModel,
    Tokens,
    level_folder,
    load_language_model,
    load_level,
)
from tillmere.llm.tallies import BLOCK_SCHEMA, Tally, build_shuffle_blocks
from tillmere.session import settings
from tillmere.sources.folders import Location
from tillmere.sources.scratch import new_scratch_path

ORDER = 3
SHARD_TEXT_BYTES = 6 << 20
# Each order is written before the next is counted, so its shuffle files can be removed without waiting for GC.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def train_language_model(
    docs: DataFrame,
    path: str | None = None,
    order: int = ORDER,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> LanguageModel:
    """Count all n-grams in the texts and write the model to a new folder, in scratch space by default.

    One shard is created per ``shard_text_bytes`` of text to bound task memory. Every row is counted, including
    duplicates; a null or empty text contains only the end token. Empty input produces an empty vocabulary. The
    ``part=lower`` folders only hold intermediate counts passed between orders and can be deleted afterwards.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    folder = Location(spark, path or new_scratch_path(spark, "language-model"))
    texts = docs.select(text_or_empty().alias("text"))
    shards = math.ceil(
        (texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1)
        / shard_text_bytes
    )

    blocks = map_batches(
        texts,
        lambda batches: build_shuffle_blocks(_count_tokens(batches), shards),
        BLOCK_SCHEMA,
    )
    _write_level(
        blocks,
        level_folder(folder, VOCABULARY_LEVEL),
        shards,
        1,
        1,
        partial(_vocabulary_parts, shards),
    )
    vocabulary = load_level(folder, VOCABULARY_LEVEL)[0].table(columns=2)

    blocks = map_batches(
        texts,
        lambda batches: build_shuffle_blocks(
            _count_ngrams(batches, vocabulary, order), shards
        ),
        BLOCK_SCHEMA,
    )
    for ngram_size in range(order, 0, -1):
        level = level_folder(folder, ngram_size)
        num_count_columns = 1 + NUM_CONTEXT_COLUMNS * (ngram_size < order)
        _write_level(
            blocks,
            level,
            shards,
            ngram_size,
            num_count_columns,
            partial(_ngram_parts, shards),
        )
        if ngram_size > 1:
            lower_order_files = spark.read.format("binaryFile").load(
                (level / "part=lower").path
            )
            blocks = map_batches(
                lower_order_files.select("content"), _deserialize_blocks, BLOCK_SCHEMA
            )
    return load_language_model(spark, folder.path)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[Tally]:
    for chunk in iter_chunks(batches):
        tokens = Tokens.of(chunk["text"], marks=0)
        yield Tally(tokens.hashes.view(np.int64)[None], np.bincount(tokens.codes)[None])


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], vocabulary: ShardedTable, order: int
) -> Iterator[Tally]:
    for chunk in iter_chunks(batches):
        tokens = Tokens.of(chunk["text"], marks=order - 1)
        ids = np.append(
            vocabulary.look_up(hash_rows(tokens.hashes[None]))[0], START_ID
        )[tokens.codes]
        end_positions = np.flatnonzero(tokens.codes >= 0)
        yield Tally(
            ids[end_positions + np.arange(1 - order, 1)[:, None]],
            np.ones((1, len(end_positions)), np.int8),
        )


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            yield from pa.ipc.open_stream(content.as_buffer())


def _write_level(
    blocks: DataFrame,
    folder: Location,
    shards: int,
    num_key_columns: int,
    num_count_columns: int,
    build_parts: Callable[[int, Tally], dict[str, bytes]],
) -> None:
    """Aggregate each shard's blocks, then write a summary and the files produced by ``build_parts``."""
    # SparkFiles identifies files by name only, so the table name must be unique.
    table_name = f"table-{uuid.uuid4().hex}"
    empty_tally = Tally(
        np.empty((num_key_columns, 0), np.int64),
        np.empty((num_count_columns, 0), np.int64),
    )

    def finalize_shard(rows: pa.Table) -> pa.Table:
        release_memory()
        shard = rows["shard"][0].as_py()
        total = Tally.total(
            [empty_tally, *map(Tally.unpack, rows["block"].drop_null().to_pylist())]
        )
        counts = total.counts[0]
        summary = [
            np.sum(counts > 0),
            counts.sum(),
            *(np.sum(counts == count) for count in range(1, 5)),
        ]
        parts = {
            "summary": ",".join(map(str, summary)).encode(),
            **build_parts(shard, total),
        }
        parts[table_name] = parts.pop("table")
        shard_ids = pa.array([shard] * len(parts), pa.int32())
        return pa.table(
            {"part": list(parts), "shard": shard_ids, "content": list(parts.values())}
        )

    all_shards = folder.spark.range(shards).select(
        F.col("id").cast("int").alias("shard")
    )
    partitioned = blocks.unionByName(
        all_shards, allowMissingColumns=True
    ).repartitionById(shards, "shard")
    files = partitioned.groupBy("shard").applyInArrow(
        finalize_shard, "part string, shard int, content binary"
    )
    # The text writer preserves raw bytes, uses Spark's commit protocol and works on any file system.
    with settings(folder.spark, SHUFFLE_CLEANUP_CONF):
        writer = files.withColumn(
            "content", F.col("content").cast("string")
        ).write.partitionBy("part", "shard")
        writer.text(folder.path, compression="none")


def _vocabulary_parts(shards: int, shard: int, tokens: Tally) -> dict[str, bytes]:
    """Build a vocabulary shard, assigning small ids to frequent tokens for better compression."""
    (counts,), ids = tokens.counts, np.empty(tokens.counts.shape[1], np.int64)
    ids[np.argsort(-counts, kind="stable")] = (
        FIRST_TOKEN_ID + shard + shards * np.arange(len(ids))
    )
    return {
        "table": HashArray.of(
            hash_rows(tokens.keys), np.stack([ids, counts])
        ).to_bytes()
    }


def _ngram_parts(shards: int, _: int, ngrams: Tally) -> dict[str, bytes]:
    parts = {"table": HashArray.of(hash_rows(ngrams.keys), ngrams.counts).to_bytes()}
    if len(ngrams.keys) > 1:
        counts = ngrams.counts[0]
        suffixes = Tally.total([Tally(ngrams.keys[1:], [counts > 0])])
        contexts = Tally.total(
            [Tally(ngrams.keys[:-1], [counts, counts == 1, counts == 2, counts > 2])]
        )
        lower_order_blocks = [
            Tally(
                suffixes.keys,
                np.pad(suffixes.counts, ((0, NUM_CONTEXT_COLUMNS), (0, 0))),
            ).blocks(shards),
            Tally(contexts.keys, np.pad(contexts.counts, ((1, 0), (0, 0)))).blocks(
                shards
            ),
        ]
        parts["lower"] = serialize_batch(pa.concat_batches(lower_order_blocks))
    return parts
