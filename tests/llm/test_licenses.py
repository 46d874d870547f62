"""Test that license text is detected at the correct offsets, including after minor edits."""

import re
from operator import attrgetter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_IDS,
    collect_by_id,
    documents,
    sorted_ids,
    empty_documents,
    edge_case_documents,
    random_text,
)
from tillmere.llm.license_texts import KEY_PHRASES, NOTICES, LicenseTemplate
from tillmere.llm.licenses import WORD_PATTERN, scan_licenses


def collect_spans(spark, texts, templates):
    rows = collect_by_id(scan_licenses(documents(spark, texts), templates))
    span_to_tuple = attrgetter("label", "start_word", "end_word", "similarity")
    return [list(map(span_to_tuple, rows[doc_id]["spans"])) for doc_id in sorted(rows)]


def test_key_phrases_match_every_occurrence_and_require_exact_words(spark):
    near_misses = "all the rights reserved; éall rights reserved; general public"
    texts = ["CC-BY cc\nby, cc by", "all_Rights.RESERVED", near_misses]
    assert collect_spans(spark, texts, KEY_PHRASES) == [
        [("cc-by", 0, 2, 1), ("cc-by", 2, 4, 1), ("cc-by", 4, 6, 1)],
        [("reserved", 0, 3, 1)],
        [],
    ]


def test_merges_nearby_alignment_diagonals_into_one_verified_span(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [
        ["before", *words[:10], "new", "new", *words[10:25], *words[26:]],
        [*words, *words],
        words[:20],
        [
            word
            for start in range(0, 40, 10)
            for word in (*words[start + 5 : start + 10], *words[start : start + 5])
        ],
    ]
    assert collect_spans(
        spark, map(" ".join, texts), [LicenseTemplate("own", " ".join(words), 0.7)]
    ) == [
        [("own", 1, 42, pytest.approx(1 - 3 / 41))],
        [("own", 0, 40, 1), ("own", 40, 80, 1)],
        [],
        [],
    ]


def test_detects_every_notice_with_one_word_changed(spark):
    def embed_edited_notice(notice):
        words = re.findall(WORD_PATTERN, notice.text)
        return (
            f"{random_text(1)}\n# "
            + "\n# ".join([*words[:8], "changed", *words[9:]])
            + f"\n{random_text(2)}"
        )

    rows = collect_by_id(
        scan_licenses(documents(spark, map(embed_edited_notice, NOTICES)), NOTICES)
    )
    for doc_id, notice in enumerate(NOTICES):
        assert (
            rows[doc_id]["labels"] == [notice.label] and 0.9 < rows[doc_id]["score"] < 1
        )


def test_handles_edge_case_rows(spark):
    rows = scan_licenses(edge_case_documents(spark)).collect()
    assert sorted_ids(rows) == EDGE_CASE_IDS and all(
        row[2:] == ([], [], 0) for row in rows
    )
    assert {row[:2] for row in rows} >= {(1, 0), (3, 0), (-7, 5), (8, 200_000)}
    null_id_docs = documents(spark, ["cc by"]).selectExpr(
        "cast(null AS long) AS doc_id", "text"
    )
    assert [
        len(row["spans"])
        for row in scan_licenses(null_id_docs.union(null_id_docs)).collect()
    ] == [1, 1]
    assert scan_licenses(empty_documents(spark)).isEmpty()
