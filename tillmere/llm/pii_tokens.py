"""Build the token graph used for PII tagging.

Every token is a node, regardless of case or script. Chain edges connect adjacent nodes. Skip edges connect tokens in
a document that share a *normalised form*, meaning they differ only in case and internal punctuation.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmere.llm.skip_chain import SkipChainGraph
from tillmere.llm.words import (
    SPACE_BYTE,
    WordBatch,
    hash_texts,
    extract_words_by_mask,
    mix64,
    find_run_starts,
    texts_to_bytes,
)

# These characters are part of a token when they appear between two letters or digits.
CONNECTORS = "-._@/+"
IS_CONNECTOR = np.isin(np.arange(256), list(CONNECTORS.encode()))
ALPHANUMERIC_BYTE_MASK = np.array(
    [code > 127 or chr(code).isalnum() for code in range(256)]
)
SHAPE_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "-",
    ".",
    "@",
    "_/+",
)
BYTE_SHAPE_BITS = sum(
    np.isin(np.arange(256), list(chars.encode())) << bit
    for bit, chars in enumerate(SHAPE_CLASSES)
)
HAS_DIGIT_FLAG = 1
IS_CAPITAL = 1
LENGTH_BUCKET_BOUNDS = (2, 3, 4, 5, 6, 8, 12, 16, 20, 32)
LONG_WORD_LENGTH = 12
COUNT_BUCKET_BOUNDS = (2, 3, 4, 6)
# Branching factor of the tree linking mentions of a form, so a few message-passing iterations reach all of them.
SKIP_BREADTH = 16


@dataclass(frozen=True)
class TokenGraph:
    """The skip-chain graph for a batch of texts, with each node's text index and byte range within that text."""

    graph: SkipChainGraph
    owners: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TokenGraph":
        """Build the graph for a batch of texts. Edges and features never cross text boundaries."""
        data, offsets = texts_to_bytes(texts)
        words = extract_words_by_mask(data, offsets, _build_token_mask(data, offsets))
        shapes = _encode_token_shapes(words.distinct)
        forms = hash_texts(
            pc.replace_substring_regex(
                pc.utf8_lower(words.distinct), f"[{CONNECTORS}]", ""
            )
        )
        shapes = shapes[words.codes]
        forms = forms[words.codes]
        text_ids = words.owners
        starts = words.byte_starts
        ends = words.byte_ends

        adjacent = np.flatnonzero(np.diff(text_ids) == 0)
        is_single_space = (starts[adjacent + 1] - ends[adjacent] == 1) & (
            data[ends[adjacent]] == SPACE_BYTE
        )
        chain_edges = [
            np.stack([left, left + 1])
            for left in (adjacent[is_single_space], adjacent[~is_single_space])
        ]
        skip_edges, usage = _link_mentions(forms, shapes, text_ids)
        graph = SkipChainGraph(
            _extract_features(words, forms, shapes, usage, data, offsets),
            [*chain_edges, skip_edges],
        )
        return cls(
            graph, text_ids, starts - offsets[text_ids], ends - offsets[text_ids]
        )


def _build_token_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    mask = ALPHANUMERIC_BYTE_MASK[data]
    # In UTF-8, C2 is the lead byte of Latin-1 symbols, and E2 of typographic punctuation and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    connector_indices = (
        np.flatnonzero(IS_CONNECTOR[data[1:-1]] & mask[:-2] & mask[2:]) + 1
    )
    mask[
        connector_indices[
            ~np.isin(connector_indices, offsets)
            & ~np.isin(connector_indices + 1, offsets)
        ]
    ] = True
    return mask


def _encode_token_shapes(tokens: pa.Array) -> np.ndarray:
    """Pack each token's character classes, initial capitalisation and length bucket into an integer."""
    data, offsets = texts_to_bytes(tokens)
    char_classes = np.bitwise_or.reduceat(BYTE_SHAPE_BITS[data], offsets[:-1])
    is_capital = pc.utf8_is_upper(pc.utf8_slice_codeunits(tokens, 0, 1)).to_numpy(
        zero_copy_only=False
    )
    has_digit = char_classes & HAS_DIGIT_FLAG > 0
    # Numbers get finer buckets because length indicates their type. Names can be any length below that of a passphrase.
    word_buckets = np.where(
        pc.utf8_length(tokens).to_numpy() > LONG_WORD_LENGTH, 2, np.diff(offsets) > 2
    )
    length_buckets = np.where(
        has_digit, np.digitize(np.diff(offsets), LENGTH_BUCKET_BOUNDS), word_buckets
    )
    return (char_classes << 8 | length_buckets << 1 | is_capital).astype(np.uint64)


def _extract_features(
    words: WordBatch,
    forms: np.ndarray,
    shapes: np.ndarray,
    usage: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    nodes = np.arange(len(forms))
    text_ids = words.owners
    num_before = nodes - words.offsets[text_ids]
    num_after = words.offsets[text_ids + 1] - 1 - nodes
    next_byte = data.take(words.byte_ends, mode="clip") * (
        words.byte_ends < offsets[text_ids + 1]
    )

    def get_neighbour(step: int, values: np.ndarray) -> np.ndarray:
        return np.roll(values, -step) * (
            num_after >= step if step > 0 else num_before >= -step
        )

    shape = shapes
    prev_form = get_neighbour(-1, forms)
    separator = get_neighbour(-1, next_byte)
    has_digit = shape >> 8 & HAS_DIGIT_FLAG
    form = forms
    prev2_form = get_neighbour(-2, forms)
    next_form = get_neighbour(1, forms)
    conjunctions = [
        (form == prev_form, form == next_form),
        (shape,),
        (form,),
        (has_digit, prev_form),
        (has_digit, prev_form, separator),
        (has_digit, prev2_form),
        (has_digit, prev2_form, prev_form),
        (has_digit, next_form),
        (has_digit, get_neighbour(2, forms)),
        (shape, separator),
        (shape, next_byte),
        (shape, get_neighbour(-1, shapes), separator),
        (shape, get_neighbour(1, shapes)),
        (shape, prev_form),
        (has_digit, get_neighbour(-3, forms), prev2_form),
        (shape, usage),
        (shape, get_neighbour(-1, shapes), prev2_form),
    ]
    features = np.empty((len(conjunctions), len(nodes)), np.uint64)
    seeds = mix64(np.arange(len(conjunctions), dtype=np.uint64))
    for feature, seed, (first, *rest) in zip(features, seeds, conjunctions):
        if not rest:
            np.bitwise_xor(seed, first, out=feature)
            continue
        # The first component is a low-cardinality flag or shape, so hash each possible value only once.
        hash_lookup = mix64(
            seed ^ np.arange(int(first.max(initial=0)) + 1, dtype=np.uint64)
        )
        np.bitwise_xor(hash_lookup.take(first.astype(np.intp)), rest[0], out=feature)
        for component in rest[1:]:
            np.bitwise_xor(mix64(feature), component, out=feature)
    return features


def _link_mentions(
    forms: np.ndarray, shapes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the skip edges and a per-token usage code for its form's frequency and casing within the text."""
    keys = mix64(forms ^ text_ids.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    counts = np.diff(starts, append=len(keys))
    capital_counts = np.add.reduceat(shapes[order] & IS_CAPITAL, starts)
    usage = np.empty(len(keys), np.uint64)
    case_flags = (capital_counts > 0) << 1 | (capital_counts < counts)
    usage[order] = np.repeat(
        np.digitize(counts, COUNT_BUCKET_BOUNDS) << 2 | case_flags, counts
    )

    roots = np.repeat(starts, counts)
    children = np.flatnonzero(np.arange(len(keys)) > roots)
    parents = roots[children] + (children - roots[children] - 1) // SKIP_BREADTH
    return np.stack([order[parents], order[children]]), usage
