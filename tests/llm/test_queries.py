"""Validate the corpus queries on the sample tables against SQL, brute-force references and held-out labels."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import collect_by_id, needs_tokenizers
from tests.llm.test_pii import REFERENCE_PATTERNS, reference_spans
from tests.llm.test_sharding import reference_shard_assignments
from tillmere.llm import queries, sql
from tillmere.llm.bpe import DEFAULT_TOKENIZER
from tillmere.llm.quality import fit_quality, score_quality
from tillmere.llm.tables import document_site_columns, read_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    rows = (
        pq.read_table(os.path.join(folder, "documents.parquet"))
        .sort_by("doc_id")
        .to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement", "learned"),
    [
        pytest.param(
            queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS, [], id="search"
        ),
        pytest.param(
            queries.near_duplicate_groups,
            sql.NEAR_DUPLICATE_GROUPS,
            [],
            id="near duplicates",
        ),
        pytest.param(
            queries.documents_without_boilerplate,
            sql.DOCUMENTS_WITHOUT_BOILERPLATE,
            [],
            id="boilerplate",
        ),
        pytest.param(
            queries.license_labels,
            sql.LICENSE_PHRASES,
            ["labels", "score"],
            id="licenses",
        ),
    ],
)
def test_query_matches_reference_sql(spark, folder, query, statement, learned):
    assert_matches_sql(query(spark, folder).drop(*learned), folder, statement)


@needs_tokenizers
def test_token_digests_match_tokenizers_library(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    expected = []
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(decoded),
            )
        )
    assert_same_rows(queries.compute_token_digests(spark, folder).collect(), expected)


def test_personal_data_detects_patterns_and_secrets_with_few_false_positives(
    spark, folder, texts
):
    num_false_positive_docs = 0
    for doc_id, row in collect_by_id(queries.personal_data(spark, folder)).items():
        spans = reference_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_PATTERNS
        ]
        assert row[1:6] == (*counts, sha256(",".join(serialized_spans)))
        secret_spans = [
            f"secret:{m.start(1)}:{m.end(1)}"
            for m in re.finditer('(?i)token = "([0-9a-f]+)"', texts[doc_id])
        ]
        assert {*serialized_spans, *secret_spans} <= set(row["spans"].split(","))
        num_false_positive_docs += bool(
            set(row["spans"].split(",")) - {"", *serialized_spans, *secret_spans}
        )
    assert num_false_positive_docs <= len(texts) / 200


def test_language_model_uses_only_training_fold_counts(spark, folder, texts):
    tokens = {
        doc_id: [*text.encode().lower().split(), "end"]
        for doc_id, text in texts.items()
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    counts = Counter(
        token for doc_id in texts if not held_out[doc_id] for token in tokens[doc_id]
    )
    total, expected = counts.total(), []
    for doc_id, doc_tokens in tokens.items():
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in doc_tokens
        )
        expected.append(
            (
                doc_id,
                held_out[doc_id],
                len(doc_tokens),
                sum(token in counts for token in doc_tokens),
                total,
                base_score,
            )
        )
    rows = queries.score_with_language_model(spark, folder).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_shards_are_assigned_in_doc_id_order(spark, folder, texts):
    assignments = reference_shard_assignments(
        [len(text.encode()) + 1 for text in texts.values()], 16
    )
    expected = [
        (doc_id, size, zlib.crc32(text.encode()), "bytes", shard, slot, None, offset)
        for (doc_id, text), (size, offset, shard, slot) in zip(
            texts.items(), assignments
        )
    ]
    assert_same_rows(queries.assign_balanced_shards(spark, folder).collect(), expected)


def test_only_documents_with_benchmark_ngram_overlap_are_contaminated(
    spark, folder, texts
):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    items = pq.read_table(os.path.join(folder, "benchmark.parquet")).to_pylist()
    item_id_by_ngram = {
        ngram: item["item_id"]
        for item in items
        for ngram in extract_ngrams(item["text"])
    }
    expected = {
        doc_id: sorted(
            {
                item_id_by_ngram[ngram]
                for ngram in extract_ngrams(text) & item_id_by_ngram.keys()
            }
        )
        for doc_id, text in texts.items()
    }
    actual = {
        doc_id: row["item_ids"]
        for doc_id, row in collect_by_id(
            queries.detect_benchmark_contamination(spark, folder)
        ).items()
    }
    assert actual == expected and any(expected.values())


def test_quality_and_toxicity_predictions_match_held_out_labels(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, os.path.join(data_dir, "sf0.1"), name)
        for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs_df,
        fit_quality(docs_df, labels_df.where("doc_id % 3 > 0")),
        document_site_columns(),
    )
    rows = scored_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id").collect()
    assert sum(
        row["keep"] == (row["quality"] and not row["toxic"]) for row in rows
    ) > 0.97 * len(rows)
