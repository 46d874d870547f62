"""Test each pipeline stage's effect on the output and its edge-case handling. Low-quality documents are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    sorted_ids,
    needs_tokenizers,
    empty_documents,
    edge_case_documents,
    random_text,
)
from tillmere.llm.bpe import BytePairTokenizer, encode
from tillmere.llm.frames import create_local_df
from tillmere.sources.scratch import materialize

pytestmark = needs_tokenizers

CLEAN_DOCS = {i: random_text(1000 + i, 150) for i in range(40)}
LOW_QUALITY_DOCS = {100 + i: random_text(i).replace(" ", "### ") for i in range(20)}
QUESTION = random_text(2000, 20)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {
        **{
            doc_id: f"Accept all cookies\n{text}" for doc_id, text in CLEAN_DOCS.items()
        },
        **LOW_QUALITY_DOCS,
        200: CLEAN_DOCS[0],
        201: f"{CLEAN_DOCS[1]} and more",
        202: f"{random_text(3000)} {QUESTION}",
        203: None,
    }
    tables = {
        "documents": (
            [
                (doc_id, text, "en", f"site{doc_id % 8}", len(text or ""))
                for doc_id, text in texts.items()
            ],
            DOCUMENT_SCHEMA,
        ),
        "labels": (
            [
                (doc_id, int(doc_id in CLEAN_DOCS))
                for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS]
                if doc_id % 2
            ],
            "doc_id long, quality int",
        ),
        "benchmark": ([(0, QUESTION)], "item_id long, text string"),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        create_local_df(spark, *table).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_pipeline_encodes_only_clean_documents(spark, folder):
    clean_df = create_local_df(
        spark, list(CLEAN_DOCS.items()), "doc_id long, text string"
    )
    encoded_df = corpus_pipeline.run(spark, folder).select("doc_id", "token_ids")
    assert collect_by_id(encoded_df) == collect_by_id(
        encode(clean_df, BytePairTokenizer.load())
    )


def test_strip_boilerplate_recomputes_length_and_drops_emptied_documents(spark, folder):
    rows = [
        (site, "menu\né" if site == 0 else "menu\n", "en", f"site{site}", 99)
        for site in range(5)
    ]
    stripped_df = corpus_pipeline.strip_boilerplate(
        spark, create_local_df(spark, rows, DOCUMENT_SCHEMA), folder
    )
    assert list(map(tuple, stripped_df.collect())) == [(0, "é", "en", "site0", 1)]


@pytest.mark.parametrize(
    ("stage", "remaining"),
    [
        ("quality", [-7, 4, 5, 5, 6, 6, 8, 9, None]),
        ("line_dedup", [-7, 1, 2, 3, 4, 5, 5, 6, 6, 8, 9, None, None]),
        ("near_dedup", [-7, 1, 2, 3, 4, 5, 6, 8, 9, None, None]),
        ("decontamination", [-7, 1, 2, 3, 4, 5, 5, 6, 6, 8, 9, None, None]),
        ("tokenization", [-7, 1, 2, 3, 4, 5, 5, 6, 6, 8, 9, None, None]),
    ],
)
def test_stage_handles_edge_case_rows(spark, folder, stage, remaining):
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    docs_df = edge_case_documents(spark).withColumn("removed_lines", F.lit("extra"))
    result_df = materialize(run_stage(spark, docs_df, folder), stage)
    assert sorted_ids(result_df.select("doc_id").collect()) == remaining
    assert result_df.dtypes == docs_df.dtypes or stage == "tokenization"
    assert run_stage(spark, empty_documents(spark), folder).isEmpty()
