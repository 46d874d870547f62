"""Tokenize batches of texts and hash their n-grams directly on Arrow buffers, avoiding a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

SPACE_BYTE = 0x20
WHITESPACE_BYTES = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class WordBatch:
    """Flattened, dictionary-encoded words of a batch of texts. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def distinct_hashes(self) -> np.ndarray:
        """The 64-bit hash of each distinct word."""
        return hash_texts(self.distinct)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return self.distinct_hashes[self.codes]

    def shingles(self, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's hash and text index. A non-empty text under ``shingle_size`` words is one shingle."""
        positions = np.arange(len(self.codes))
        remaining = self.offsets[1:][self.owners] - positions
        hashes = self.hashes.copy()
        for step in range(1, shingle_size):
            extended_hashes = mix64(hashes[:-step]) ^ self.hashes[step:]
            hashes[:-step] = np.where(
                remaining[:-step] > step, extended_hashes, hashes[:-step]
            )
        is_shingle_start = (remaining >= shingle_size) | (
            positions == self.offsets[self.owners]
        )
        return mix64(hashes[is_shingle_start]), self.owners[is_shingle_start]


def split_words(texts: pa.Array, separators: bytes = WHITESPACE_BYTES) -> WordBatch:
    """Split texts into words on ASCII ``separators``, lowercasing ASCII letters only."""
    data, offsets = texts_to_bytes(texts)
    translation_table = bytes(
        SPACE_BYTE if code in separators else code for code in range(256)
    ).lower()
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    return extract_words_by_mask(normalized, offsets, normalized != SPACE_BYTE)


def extract_words_by_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> WordBatch:
    """Extract each contiguous run of bytes selected by ``word_mask`` as a word. Words never cross text boundaries."""
    is_mid_word = np.zeros(len(data) + 1, bool)
    is_mid_word[1:-1] = word_mask[:-1] & word_mask[1:]
    is_mid_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~is_mid_word[:-1])
    ends = np.flatnonzero(word_mask & ~is_mid_word[1:]) + 1
    encoded = bytes_to_texts(
        data[word_mask], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets. The inverse of ``texts_to_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    values = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
