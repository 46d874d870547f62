"""Test pattern-based and context-based PII detection. All names, numbers and secrets here are synthetic."""

import pickle
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_IDS,
    collect_by_id,
    documents,
    sorted_ids,
    empty_documents,
    edge_case_documents,
    random_text,
)
from tillmere.llm import skip_chain
from tillmere.llm.pii import detect_pii, find_spans, fit_tagger, redact
from tillmere.llm.pii_examples import generate_weak_examples
from tillmere.llm.pii_tokens import TokenGraph
from tillmere.llm.skip_chain import (
    DEFAULT_LABEL_ODDS,
    NUM_SWEEPS,
    FeatureIndex,
    SkipChainGraph,
    RandomField,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.-_+ (aé\U0001f600’0",
    "b.c",
    "1.2.",
    "256",
    "0255",
    "+49",
    "4111 1111 ",
    "11111111",
]


def sentences(seed):
    return " ".join(
        f"{random_text(100 * seed + i, 3 + i).capitalize()}." for i in range(9)
    )


def reference_spans(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        luhn_sum = sum(
            int(part)
            for i, digit in enumerate(digits)
            for part in str(digit * (1 + i % 2))
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (k, *m.span())
        for k, p in REFERENCE_PATTERNS.items()
        for m in re.finditer(p, text)
        if is_valid(k, m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        generate_weak_examples(documents(spark, map(sentences, range(300))))
    )


def extract_pii(text, tagger):
    return [
        (kind, text[start:end])
        for kind, start, end in find_spans(pa.array([text]), tagger)[1][0]
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_pattern_spans_match_reference_regexes(tagger, fragments):
    text = "".join(fragments)
    pattern_spans, all_spans = find_spans(pa.array(["x", text, "y"]), tagger)
    assert pattern_spans[1] == reference_spans(text) and set(pattern_spans[1]) <= set(
        all_spans[1]
    )


@pytest.mark.parametrize(
    ("skip_edges", "tolerance"), [([[], []], 1e-5), ([[0], [3]], 0.02)]
)
def test_marginals_are_exact_on_chain_and_approximate_on_loopy_graph(
    skip_edges, tolerance
):
    rng = np.random.default_rng(0)
    edges = [np.array([[0, 1, 2], [1, 2, 3]]), np.array(skip_edges, int)]
    weights = rng.normal(size=(3, 5))
    couplings = rng.normal(size=(2, 3, 3))
    exact = np.zeros((3, 4))
    for labels in map(np.array, product(range(3), repeat=4)):
        pairwise_score = sum(
            coupling[labels[endpoints[0]], labels[endpoints[1]]].sum()
            for coupling, endpoints in zip(couplings, edges)
        )
        unary_score = weights[labels, range(4)].sum() + DEFAULT_LABEL_ODDS * sum(
            labels == 0
        )
        exact[labels, range(4)] += np.exp(unary_score + pairwise_score)
    marginals = RandomField(pa.array(range(4)), weights, couplings).marginals(
        SkipChainGraph(np.arange(4)[None], edges)
    )
    assert marginals == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def test_context_detects_pii_missed_by_patterns(tagger):
    text = (
        'Ü \U0001f600 ask Dr. Imre Quolf or call 555-013-4477, with token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" and '
        "SSN 000-12-3456 for 12 Wexo Street today. Order 123456789 came on 2024-05-06."
    )
    assert extract_pii(text, tagger) == [
        ("name", "Imre Quolf"),
        ("local_phone", "555-013-4477"),
        ("secret", "9f8e7d6c5b4a39281706f5e4d3c2b1a0"),
        ("account", "000-12-3456"),
        ("address", "12 Wexo Street"),
    ]


# The names and the password are synthetic test data.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("my name is john smith", [("name", "john smith")]),
        ("password: correcthorsebattery", [("secret", "correcthorsebattery")]),
        (
            "ask Mr. Quolf today, so quolf said and zarnt left",
            [("name", "Quolf"), ("name", "quolf")],
        ),
        ("My name is سمير نجار.", [("name", "سمير نجار")]),
        ("Name: 王小明\n", [("name", "王小明")]),
    ],
)
def test_detects_entities_without_uppercase_or_digits(tagger, text, expected):
    assert extract_pii(text, tagger) == expected


def test_skip_edges_propagate_labels_only_within_document(tagger):
    text_without_cue = f"so Quolf said {random_text(1, 5000)} and Zarnt said {random_text(2, 5000)} then Quolf left"
    text = f"{text_without_cue} {random_text(3, 5000)} ask Mr. Quolf today"
    assert extract_pii(text, tagger) == [("name", "Quolf")] * 3
    assert find_spans(pa.array([text, text_without_cue]), tagger)[1][1] == []
    linear_chain = replace(
        tagger,
        couplings=tagger.couplings * np.array([1, 1, 0], np.float32)[:, None, None],
    )
    assert len(extract_pii(text, linear_chain)) <= 1


def test_skips_converged_messages_without_changing_marginals(tagger, monkeypatch):
    graph = TokenGraph.of(
        pa.array(
            [f"{sentences(seed)} ask Mr. Quolf, so Quolf said" for seed in range(30)]
        )
    ).graph
    original_normalize = skip_chain._normalized
    sizes = []

    def recording_normalize(values, **kwargs):
        sizes.append(values.shape[1])
        return original_normalize(values, **kwargs)

    monkeypatch.setattr(skip_chain, "_normalized", recording_normalize)
    marginals = tagger.marginals(graph)
    assert sum(sizes) < 0.6 * NUM_SWEEPS * sum(
        endpoints.size for endpoints in graph.edges
    )
    monkeypatch.setattr(skip_chain, "SETTLED", -1)
    assert marginals == pytest.approx(tagger.marginals(graph), abs=1e-3)


def test_unpickled_tagger_finds_same_spans_regardless_of_graph_size(
    tagger, monkeypatch
):
    texts = pa.array(
        ["", *[f"{sentences(seed)} ask Mr. Quolf today" for seed in range(9)], ""]
    )
    _, expected = find_spans(texts, tagger)
    monkeypatch.setattr("tillmere.llm.pii.GRAPH_BYTES", 700)
    assert find_spans(texts, pickle.loads(pickle.dumps(tagger)))[1] == expected and all(
        expected[1:-1]
    )


def test_feature_index_handles_hash_collisions():
    hashes = np.random.default_rng(0).integers(2**64, size=9000, dtype=np.uint64)
    [columns] = FeatureIndex(pa.array(hashes[:4000])).columns(
        SkipChainGraph(hashes[None], [])
    )
    assert columns.tolist() == [*range(4000), *[4000] * 5000]


def test_precision_and_recall_on_held_out_examples(spark, tagger):
    examples = generate_weak_examples(
        documents(spark, map(sentences, range(1000, 1300))), examples=300, seed=1
    )
    _, all_spans = find_spans(pa.array([example.text for example in examples]), tagger)
    expected = {
        (row, span.kind, span.end)
        for row, example in enumerate(examples)
        for span in example.spans
    }
    predicted = {
        (row, span.kind, span.end)
        for row, spans in enumerate(all_spans)
        for span in spans
    }
    assert len(expected & predicted) > 0.9 * len(expected) and len(
        expected & predicted
    ) > 0.9 * len(predicted)


def test_redaction_covers_overlapping_spans(spark, tagger):
    texts = ["é write to a.b@example.com or +4111 1111 1117 now", None]
    redacted = collect_by_id(redact(documents(spark, texts), tagger))
    assert [redacted[0]["redacted"], redacted[1]["redacted"]] == [
        "é write to [EMAIL] or [PHONE] now",
        "",
    ]


def test_long_character_runs_take_linear_time(tagger):
    assert find_spans(
        pa.array(["a" * 500_000 + " @ " + "9" * 500_000 + ".1.1.1"]), tagger
    )[0] == [[]]


def test_handles_edge_case_rows(spark, tagger):
    rows = detect_pii(edge_case_documents(spark), tagger).collect()
    assert sorted_ids(rows) == EDGE_CASE_IDS and not any(row["spans"] for row in rows)
    assert len(generate_weak_examples(edge_case_documents(spark), examples=20)) == 20
    assert detect_pii(
        empty_documents(spark),
        fit_tagger(generate_weak_examples(empty_documents(spark), 50)),
    ).isEmpty()
