"""Counts by key, packed into compressed blocks for the shuffle.

Most n-grams occur once, so counting them shuffles about one row per token. As Spark rows, the counts would be several
times larger than the text itself. Sorted and split into byte planes in a block, each row takes three or four bytes.
"""

import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from tillmere.llm.hash_arrays import hash_rows, hash_to_shard
from tillmere.llm.words import find_run_starts

BLOCK_SCHEMA = "shard int, block binary"
# The header holds the number of key columns, count columns and rows. It is followed by each column's byte width.
BLOCK_HEADER = "<BBI"
HEADER_BYTES = struct.calcsize(BLOCK_HEADER)
# Number of rows a task buffers before aggregating and flushing them.
MAX_BUFFERED_ROWS = 1_000_000


@dataclass(frozen=True)
class Tally:
    """A table of 64-bit key columns and count columns that can be summed by key."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def total(cls, tallies: Sequence["Tally"]) -> "Tally":
        """Merge one or more tallies, summing the counts into one row per key."""
        keys = np.hstack([tally.keys for tally in tallies])
        hashes = hash_rows(keys)
        sort_order = np.argsort(hashes)
        starts = find_run_starts(hashes[sort_order])
        counts = np.empty((len(tallies[0].counts), len(starts)), np.int64)
        ends = np.append(starts, len(hashes))[1:] - 1
        for col_index, column in enumerate(counts):
            running_total = np.concatenate(
                [tally.counts[col_index] for tally in tallies]
            )[sort_order].cumsum()
            column[:] = np.diff(running_total[ends], prepend=0)
        return cls(keys.take(sort_order[starts], axis=1), counts)

    @classmethod
    def unpack(cls, block: bytes) -> "Tally":
        """Deserialize one block produced by ``blocks``."""
        num_key_cols, num_count_cols, num_rows = struct.unpack_from(BLOCK_HEADER, block)
        payload_offset = HEADER_BYTES + num_key_cols + num_count_cols
        planes = iter(
            np.frombuffer(
                zstandard.decompress(block[payload_offset:]), np.uint8
            ).reshape(-1, num_rows)
        )
        value_bytes = np.zeros((num_key_cols + num_count_cols, num_rows, 8), np.uint8)
        for column, width in zip(value_bytes, block[HEADER_BYTES:payload_offset]):
            for byte_index in range(width):
                column[:, byte_index] = next(planes)
        return cls(*np.split(value_bytes.view("<i8")[..., 0], [num_key_cols]))

    def blocks(self, num_shards: int) -> pa.RecordBatch:
        """Hash-partition the rows and serialize each non-empty shard as one compressed block."""
        shard_ids = hash_to_shard(hash_rows(self.keys), num_shards)
        sort_order = np.argsort(
            shard_ids.astype(np.int64) << 32 | self.keys[0] & 0xFFFFFFFF
        )
        planes, widths = [], []
        for column in (*self.keys, *self.counts):
            value_bytes = column[sort_order].astype("<i8").view(np.uint8).reshape(-1, 8)
            widths.append(
                max(
                    1,
                    (int(value_bytes.view("<u8").max(initial=0)).bit_length() + 7) // 8,
                )
            )
            planes.append(value_bytes[:, : widths[-1]].T.copy())

        starts = find_run_starts(shard_ids[sort_order])
        compressor = zstandard.ZstdCompressor(level=1)
        blocks = []
        for shard in np.hsplit(np.vstack(planes), starts)[1:]:
            # Flush after each plane to give it its own entropy table: low and high bytes have different distributions.
            stream = compressor.compressobj(size=shard.size)
            compressed = [
                stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
                for plane in shard
            ]
            header = struct.pack(
                BLOCK_HEADER, len(self.keys), len(self.counts), shard.shape[1]
            )
            blocks.append(
                b"".join([header, bytes(widths), *compressed, stream.flush()])
            )
        return pa.record_batch(
            {
                "shard": pa.array(shard_ids[sort_order[starts]], pa.int32()),
                "block": pa.array(blocks, pa.binary()),
            }
        )


def build_shuffle_blocks(
    tallies: Iterable[Tally], num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's tallies in a bounded buffer and yield them as shuffle blocks."""
    buffered = []
    for tally in tallies:
        buffered.append(tally)
        if sum(item.keys.shape[1] for item in buffered) >= MAX_BUFFERED_ROWS:
            merged, buffered = Tally.total(buffered), []
            yield merged.blocks(num_shards)
    if buffered:
        yield Tally.total(buffered).blocks(num_shards)
