"""Shingle sets and their MinHash signatures.

Signatures use one-permutation hashing (Li, Owen and Zhang, 2012): the range of a single hash function is split into
bins, and each bin keeps its minimum shingle hash. Empty bins are filled by optimal densification (Shrivastava, 2017):
each follows its own probe sequence, shared by all texts, and copies the first non-empty bin. The probability that
two sets match in a given bin then equals their Jaccard similarity.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tillmere.llm.words import mix64, lengths_to_offsets, find_run_starts, split_words


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> pa.Array:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_size`` words."""
    hashes, text_indices = split_words(texts).shingles(shingle_size)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(is_first)[offsets], hashes[is_first].view(np.int64)
    )


def fingerprint_sets(shingle_sets: pa.Array) -> list[bytes]:
    """Return a 128-bit hash of each shingle set."""
    shingles = shingle_sets.values.to_numpy()
    return [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(shingle_sets.offsets.to_pylist())
    ]


def compute_minhash_signatures(sets: pa.Array, num_bins: int) -> np.ndarray:
    """Return a row of ``num_bins`` hashes for each set from ``build_shingle_sets``. Empty sets get all zeros."""
    shingles = sets.values.to_numpy().view(np.uint64)
    flat_bins = sets.value_parent_indices().to_numpy() * num_bins + (
        ((shingles >> 32) * num_bins) >> 32
    ).view(np.int64)
    min_indices = find_run_starts(flat_bins)
    signatures = np.zeros((len(sets), num_bins), np.uint64)
    filled = np.zeros((len(sets), num_bins), bool)
    signatures.flat[flat_bins[min_indices]], filled.flat[flat_bins[min_indices]] = (
        shingles[min_indices],
        True,
    )

    rows, empty_bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for probes in _build_probe_sequences(num_bins):
        probed_bins = probes[empty_bins]
        found = filled[rows, probed_bins]
        signatures[rows[found], empty_bins[found]] = signatures[
            rows[found], probed_bins[found]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
    return signatures


def compute_lsh_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH bucket per band of each signature by hashing the band index and its bin values."""
    buckets = np.arange(num_bands, dtype=np.uint64)
    for values in np.hsplit(signatures, signatures.shape[1] // num_bands):
        buckets = mix64(buckets ^ values)
    return buckets.view(np.int64)


def _build_probe_sequences(num_bins: int) -> np.ndarray:
    """Return the bin to probe for each attempt (row) and bin (column). Repeat probes are redundant, so none occur."""
    return np.argsort(
        mix64(np.arange(num_bins * num_bins, dtype=np.uint64)).reshape(
            num_bins, num_bins
        ),
        axis=0,
    )
