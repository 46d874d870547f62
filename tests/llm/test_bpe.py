"""Test byte-pair encoding against a reference implementation and the tokenizers package."""

import json
import os
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    sorted_ids,
    needs_tokenizers,
    empty_documents,
    edge_case_documents,
)
from tillmere.llm.bpe import BytePairTokenizer, decode, encode, round_trip
from tillmere.llm.frames import create_local_df
from tillmere.llm.merge_trees import MergeTable, merge_pieces
from tillmere.llm.pretokenizer import UNICODE_STABLE_PATTERN
from tillmere.llm.words import lengths_to_offsets

pytestmark = needs_tokenizers

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 　aAéİΣ́'1.",
    "  ",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|startoftext|>",
    "the",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(exclude_categories=["Cs"]), max_size=30
).map("".join)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    return BytePairTokenizer.load(tokenizer_path(request.param)), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


def assert_tokenizers_match(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 1), max_size=40)),
    st.permutations(list(product(range(4), repeat=2))),
)
def test_merges_leftmost_lowest_rank_pair_first(pieces, pairs):
    merges = {pair: (rank, (3 * rank + 2) % 5) for rank, pair in enumerate(pairs[:10])}

    def reference_merge(piece):
        while candidates := [
            (merges[pair], pos)
            for pos, pair in enumerate(pairwise(piece))
            if pair in merges
        ]:
            (_, merged), pos = min(candidates)
            piece = [*piece[:pos], merged, *piece[pos + 2 :]]
        return piece

    flat = np.array(sum(pieces, []), int)
    lengths = np.array([len(piece) for piece in pieces], int)
    symbols, offsets = merge_pieces(
        flat, lengths_to_offsets(lengths), MergeTable.of(merges)
    )
    assert [list(symbols[start:end]) for start, end in pairwise(offsets)] == [
        reference_merge(piece) for piece in pieces
    ]


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, max_size=6))
def test_matches_tokenizers_package_on_arbitrary_text(both, texts):
    assert_tokenizers_match(both, texts)


def test_matches_tokenizers_package_on_unicode_stable_characters(both):
    stable_chars = [
        chr(code)
        for code in range(0x3000)
        if UNICODE_STABLE_PATTERN.fullmatch(chr(code))
    ]
    assert_tokenizers_match(
        both, [f"a{char}B {char}{char} 1{char}'s.{char}" for char in stable_chars]
    )


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer = BytePairTokenizer.load(tokenizer_path("byte_bpe_50k.json"))
    texts = [row[1] or "" for row in EDGE_CASE_ROWS]
    decoded = collect_by_id(
        decode(encode(documents(spark, texts), tokenizer), tokenizer)
    )
    assert [decoded[doc_id]["text"] for doc_id in range(len(texts))] == texts


def test_handles_edge_case_rows(spark):
    tokenizer = BytePairTokenizer.load()
    reference = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    rows = round_trip(edge_case_documents(spark), tokenizer).collect()
    expected = [
        reference.encode(row[1] or "", add_special_tokens=False).ids
        for row in EDGE_CASE_ROWS
    ]
    assert sorted_ids(rows) == EDGE_CASE_IDS and sorted(
        row["token_ids"] for row in rows
    ) == sorted(expected)
    assert round_trip(empty_documents(spark), tokenizer).isEmpty()

    malformed = create_local_df(
        spark,
        [(0, None), (1, [None, -1, 320, 10**9]), (2, [])],
        "doc_id long, token_ids array<int>",
    )
    assert sorted(map(tuple, decode(malformed, tokenizer).collect())) == [
        (0, ""),
        (1, "a</w>"),
        (2, ""),
    ]


def test_rejects_unsupported_normalizer(tmp_path):
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        config = json.load(file) | {"normalizer": {"type": "StripAccents"}}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="unsupported normalizer"):
        BytePairTokenizer.load(str(tmp_path / "other.json"))
