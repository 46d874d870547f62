"""A lookup table from 64-bit hashes to integer rows, stored as sorted, memory-mapped arrays.

The high 32 bits of a hash select a shard and a bucket of about eight entries. Only the low 32 bits are stored, sorted
within each bucket. The false positive rate is about two per billion lookups up to roughly thirty billion entries,
and matches that of full 64-bit hashes beyond that. Value rows are dictionary-encoded, so an entry takes about six
bytes.
"""

from collections.abc import Callable
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

from tillmere.llm.words import mix64, lengths_to_offsets, find_run_starts

BUCKET_ENTRIES = 8


def hash_rows(columns: np.ndarray) -> np.ndarray:
    """Compute one hash per row of the given integer columns."""
    hashes = np.zeros(columns.shape[1], np.uint64)
    for column in columns:
        hashes = mix64(hashes ^ column.view(np.uint64))
    return hashes


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard index of each hash."""
    return ((hashes >> 32) * num_shards >> 32).astype(np.min_scalar_type(num_shards))


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that fits them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch to the Arrow IPC stream format, whose readers ignore trailing bytes."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


@dataclass(frozen=True)
class HashArray:
    """A single shard: bucket offsets, each entry's low 32 bits and dictionary code, and each code's value row."""

    directory: np.ndarray
    low_halves: np.ndarray
    codes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, columns: np.ndarray) -> "HashArray":
        """Build a shard from distinct hashes and their value columns."""
        num_buckets = len(hashes) // BUCKET_ENTRIES + 1
        bucket = _hash_to_bucket(hashes, num_buckets)
        sort_order = np.argsort(bucket << 32 | hashes.astype(np.uint32))
        encoded = pa.array(hash_rows(columns)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        row_by_code = np.zeros(len(encoded.dictionary), np.int64)
        row_by_code[codes] = np.arange(len(codes))
        directory = downcast_unsigned(
            lengths_to_offsets(np.bincount(bucket, minlength=num_buckets))
        )
        values = downcast_unsigned(columns[:, row_by_code].T.ravel())
        return cls(
            directory,
            hashes[sort_order].astype(np.uint32),
            downcast_unsigned(codes[sort_order]),
            values,
        )

    @classmethod
    def mapped(cls, path: str) -> "HashArray":
        """Open a shard by memory-mapping its file."""
        with pa.memory_map(path) as file:
            return cls(
                *(
                    column.values.to_numpy()
                    for column in pa.ipc.open_stream(file).read_next_batch().columns
                )
            )

    def to_bytes(self) -> bytes:
        """Serialize the shard to the file format read by ``mapped``."""
        arrays = {field.name: getattr(self, field.name) for field in fields(self)}
        return serialize_batch(
            pa.record_batch(
                {
                    name: pa.ListArray.from_arrays([0, len(array)], array)
                    for name, array in arrays.items()
                }
            )
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search each hash's bucket and return the input indices and dictionary codes of the matches."""
        bucket = _hash_to_bucket(hashes, len(self.directory) - 1)
        positions = self.directory[bucket].astype(np.int64)
        last = self.directory[bucket + 1].astype(np.int64) - 1
        indices = np.flatnonzero(positions <= last)
        positions = positions[indices]
        last = last[indices]
        targets = hashes[indices].astype(np.uint32)
        for bit in reversed(range(int((last - positions).max(initial=0)).bit_length())):
            probes = np.minimum(positions + (1 << bit), last)
            positions += (probes - positions) * (self.low_halves[probes] <= targets)
        found = self.low_halves[positions] == targets
        return indices[found], self.codes[positions[found]]


class ShardedTable:
    """A lookup table stored as one file per shard. Each file is memory-mapped on first access."""

    def __init__(
        self, get_shard_path: Callable[[int], str], num_shards: int, columns: int
    ):
        self._file_of = get_shard_path
        self._shards = num_shards
        self._columns = columns
        self._arrays: dict[int, HashArray] = {}

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value columns for the given hashes, with 0 for missing hashes."""
        rows = np.zeros((len(hashes), self._columns), np.int64)
        shard_ids = hash_to_shard(hashes, self._shards)
        sort_order = np.argsort(shard_ids, kind="stable")
        for indices in np.split(sort_order, find_run_starts(shard_ids[sort_order]))[1:]:
            array = self._array(int(shard_ids[indices[0]]))
            found, codes = array.find(hashes[indices])
            rows[indices[found]] = array.values.reshape(-1, self._columns).take(
                codes, axis=0
            )
        return rows.T

    def _array(self, shard: int) -> HashArray:
        if shard not in self._arrays:
            self._arrays[shard] = HashArray.mapped(self._file_of(shard))
        return self._arrays[shard]


def _hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((hashes >> 32).astype(np.uint32) % num_buckets).astype(np.int64)
