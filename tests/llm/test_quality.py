"""Test classifier training and site priors for borderline documents. Low-quality and toxic examples are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_IDS,
    collect_by_id,
    documents,
    sorted_ids,
    empty_documents,
    edge_case_documents,
    random_text,
)
from tillmere.llm.classifier import (
    CUE_VALUE,
    L2_PENALTY,
    NUM_DENSE_FEATURES,
    Classifier,
    Features,
)
from tillmere.llm.frames import create_local_df
from tillmere.llm.quality import (
    filter_quality,
    fit_quality,
    score_quality,
    parse_url_site,
)
from tillmere.llm.shrinkage import with_group_priors
from tillmere.llm.tables import document_site_columns

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def labelled_text(number):
    words, quality, toxic = (
        random_text(number).split(),
        int(number % 4 > 0),
        int(number % 7 == 0),
    )
    if not quality:
        words = [
            [word + "###" for word in words],
            [word.upper() for word in words],
            words[:2] * 30,
        ][number % 3]
    return " ".join([*words, *["nitwit"] * toxic]), quality, toxic


def test_predictions_match_held_out_labels(spark):
    texts, quality, toxic = zip(*map(labelled_text, range(600)))
    docs_df = documents(spark, texts)
    labels_df = create_local_df(
        spark, list(zip(range(400), quality, toxic)), LABEL_SCHEMA
    )
    rows = collect_by_id(
        score_quality(
            docs_df,
            fit_quality(docs_df, labels_df, max_examples=300),
            (F.lit("host"), F.lit("path")),
        )
    )
    assert (
        np.mean(
            [
                rows[doc_id]["keep"] == (quality[doc_id] and not toxic[doc_id])
                for doc_id in range(400, 600)
            ]
        )
        > 0.97
    )


def test_learns_rare_toxic_word_among_many_frequent_ones(spark):
    frequent_suffixes = [
        " ".join(f"nitwit{group}x{i}" for i in range(20)) for group in range(10)
    ]
    toxic_suffixes = [*frequent_suffixes * 12, *["dussel"] * 8]
    benign_suffixes = [
        " ".join(f"kind{group}x{i}" for i in range(20)) for group in range(200)
    ] + [""] * 200
    texts = [
        f"{random_text(i)} {suffix}"
        for i, suffix in enumerate([*toxic_suffixes, *benign_suffixes])
    ]
    labels_df = create_local_df(
        spark,
        [
            (doc_id, 1, int(doc_id < len(toxic_suffixes)))
            for doc_id in range(len(texts))
        ],
        LABEL_SCHEMA,
    )
    classifier = fit_quality(documents(spark, texts), labels_df.drop("quality"))[
        "toxic"
    ]
    log_odds = classifier.log_odds(
        Features.of(
            pa.array([f"{random_text(1000)} dussel", f"{random_text(1000)} gruben"])
        )
    )
    assert log_odds[0] > 0 > log_odds[1] and len(classifier.cue_words) > 200

    # At the optimum, each cue word's summed residuals equal the gradient of the L2 penalty on its weight.
    features = Features.of(pa.array(texts))
    residuals = (np.arange(len(texts)) < len(toxic_suffixes)) - 1 / (
        1 + np.exp(-classifier.log_odds(features))
    )
    residual_sums = [
        residuals[features.owners[features.word_hashes[features.words] == cue]].sum()
        for cue in classifier.cue_words
    ]
    assert residual_sums == pytest.approx(
        L2_PENALTY * classifier.cue_weights / CUE_VALUE**2, abs=1e-4
    )


def test_site_prior_decides_only_borderline_documents(spark):
    length_classifier = Classifier(
        -12.0,
        np.eye(NUM_DENSE_FEATURES)[-2] * 4,
        np.empty(0, np.int64),
        np.empty(0),
        0.0,
    )
    bad = random_text(1, 3)
    borderline = random_text(1, 19)
    good = random_text(1, 400)
    pages = [
        ("good0.example/a/1", borderline),
        ("junk0.example/a/1", borderline),
        ("https://WWW.Junk0.example/a/1", good),
        ("good0.example/spam/1?next=/b/", borderline),
        ("new.example", borderline),
        *[("good0.example/spam/2", bad)] * 20,
        *[(f"good{i}.example/{path}/2", good) for i in range(4) for path in "ab"] * 20,
        *[(f"junk{i}.example/{path}/2", bad) for i in range(4) for path in "ab"] * 20,
    ]
    docs_df = create_local_df(
        spark,
        [(doc_id, *page) for doc_id, page in enumerate(pages)],
        "doc_id long, url string, text string",
    )
    rows = collect_by_id(
        score_quality(docs_df, {"quality": length_classifier}, parse_url_site("url"))
    )
    assert [rows[doc_id]["keep"] for doc_id in range(4)] == [True, False, True, False]
    assert rows[2]["host"] == "junk0.example" and rows[4][
        "quality_path"
    ] == pytest.approx(0.47, abs=0.02)


def test_shrinkage_estimates_have_lower_mse_than_raw_or_pooled_rates(spark):
    rng, true_rates, rows = random.Random(0), {}, []
    for host in map(str, range(150)):
        host_rate = rng.betavariate(6, 4)
        for path in "abc":
            true_rates[host, path] = rng.betavariate(
                20 * host_rate, 20 - 20 * host_rate
            )
            rows += [
                (host, path, float(rng.random() < true_rates[host, path]))
                for _ in range(rng.choice([2, 5, 30]))
            ]
    scored_df = with_group_priors(
        create_local_df(spark, rows, "host string, path string, good double"), ["good"]
    )
    groups = (
        scored_df.groupBy("host", "path")
        .agg(F.avg("good_path"), F.avg("good"), F.lit(0.6))
        .collect()
    )
    shrinkage_mse, raw_mse, pooled_mse = (
        np.mean([(row[i] - true_rates[row[:2]]) ** 2 for row in groups])
        for i in (2, 3, 4)
    )
    assert shrinkage_mse < 0.5 * min(raw_mse, pooled_mse)


def test_handles_edge_case_rows(spark):
    docs_df = edge_case_documents(spark)
    labels = [
        (1, 1, None),
        (5, 1, 0),
        (5, 1, 0),
        (6, 1, 0),
        (6, None, 0),
        (8, 1, 0),
        (None, 0, 1),
        (77, 0, 1),
    ]
    classifiers = fit_quality(docs_df, create_local_df(spark, labels, LABEL_SCHEMA))
    rows = score_quality(docs_df, classifiers, document_site_columns()).collect()
    assert sorted_ids(rows) == EDGE_CASE_IDS and sorted_ids(
        row for row in rows if not row["keep"]
    ) == [1, 2, 3, None]

    untrained_classifiers = fit_quality(
        empty_documents(spark), create_local_df(spark, [], LABEL_SCHEMA)
    )
    filtered_df = filter_quality(
        docs_df, untrained_classifiers, document_site_columns()
    )
    assert filtered_df.columns == docs_df.columns and sorted_ids(
        filtered_df.collect()
    ) == [-7, 4, 5, 5, 6, 6, 8, 9, None]
    assert score_quality(
        empty_documents(spark), classifiers, document_site_columns()
    ).isEmpty()
