"""Detect and redact personally identifiable information (PII).

Regexes match email addresses, IP addresses, card numbers and international phone numbers. A skip-chain conditional
random field (CRF) tags context-dependent entities: names, local phone numbers, account numbers, secrets and street
addresses. Its skip edges propagate labels from mentions with a context cue to mentions without one.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillmere.llm.frames import map_texts
from tillmere.llm.pii_examples import PII_GENERATORS, Example, Span
from tillmere.llm.pii_tokens import TokenGraph
from tillmere.llm.skip_chain import RandomField
from tillmere.llm.words import find_run_starts, texts_to_bytes

LABELS = (None, *PII_GENERATORS)
# A match counts only if its capture group matched. Other runs are consumed whole to keep the search linear.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+([0-9][ ().0-9-]+[0-9])"),
}
KINDS = (*PATTERNS, *PII_GENERATORS)
# Each full pattern runs only on texts that match its prefilter.
PREFILTER_PATTERNS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]+\.[0-9]",
    "card": "([0-9][ -]?){12}",
    "phone": r"\+[0-9]",
}
# Separators allowed between two tokens of the same entity.
ENTITY_TOKEN_SEPARATORS = (b" ", b") ", b" (", b")", b"'")
# Whole texts are batched into graphs of about this many bytes so that the arrays fit in the CPU cache.
GRAPH_BYTES = 256 << 10
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


def fit_tagger(examples: Sequence[Example]) -> RandomField:
    """Train the PII tagger on a bounded list of examples whose span kinds are in ``LABELS``.

    Examples can be annotated by hand or come from ``generate_weak_examples``.
    """
    tokens = TokenGraph.of(
        pa.array([example.text for example in examples], pa.large_string())
    )
    labels = np.zeros(len(tokens.owners), np.intp)
    token_keys = tokens.owners << 32 | tokens.byte_starts
    for row, (text, spans) in enumerate(examples):
        for kind, *bounds in spans:
            start, end = token_keys.searchsorted(
                [row << 32 | len(text[:bound].encode()) for bound in bounds]
            )
            labels[start:end] = LABELS.index(kind)
    return RandomField.fit(tokens.graph, labels, len(LABELS), tokens.owners)


def detect_pii(docs: DataFrame, tagger: RandomField) -> DataFrame:
    """Detect PII and return ``doc_id``, ``pattern_spans`` and ``spans`` for each row.

    ``pattern_spans`` holds the regex matches, and ``spans`` adds the tagger spans that do not overlap them. Each span
    has a ``kind`` and ``start`` and ``end`` offsets in code points. Spans are sorted by start, then in ``KINDS`` order.
    Regex matches of different kinds may overlap. Null and empty texts have no spans. Every row gets a result,
    including duplicates and rows with a null id. Other columns are ignored. Empty input gives empty output.
    """

    def detect_batch(texts: pa.Array) -> dict[str, list[list[Span]]]:
        return dict(zip(("pattern_spans", "spans"), find_spans(texts, tagger)))

    return map_texts(
        docs.select("doc_id", "text"),
        detect_batch,
        f"pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}",
    )


def redact(docs: DataFrame, tagger: RandomField) -> DataFrame:
    """Return ``doc_id`` and the ``redacted`` text, with each PII span replaced by its kind, such as ``[NAME]``."""

    def redact_batch(texts: pa.Array) -> dict[str, list[str]]:
        return {
            "redacted": list(
                map(_redact_text, texts.to_pylist(), find_spans(texts, tagger)[1])
            )
        }

    return map_texts(docs.select("doc_id", "text"), redact_batch, "redacted string")


def find_spans(
    texts: pa.Array, tagger: RandomField
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return the regex spans per text, and the combined regex and tagger spans per text."""
    pattern_spans = [[] for _ in range(len(texts))]
    for kind, prefilter in PREFILTER_PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            matches = (
                match
                for match in PATTERNS[kind].finditer(texts[row].as_py())
                if match[1]
            )
            pattern_spans[row] += [
                Span(kind, *match.span())
                for match in matches
                if _is_valid(kind, match[0])
            ]
    pattern_spans = [_sort_spans(spans) for spans in pattern_spans]

    all_spans = list(pattern_spans)
    for row, tokens in _tag_tokens(texts, tagger).items():
        text = texts[row].as_py()
        covered = np.zeros(len(text), bool)
        for span in pattern_spans[row]:
            covered[span.start : span.end] = True
        tagger_spans = (
            span
            for span in _merge_entity_tokens(text.encode(), tokens)
            if not covered[span.start : span.end].any()
        )
        all_spans[row] = _sort_spans([*pattern_spans[row], *tagger_spans])
    return pattern_spans, all_spans


def _is_valid(kind: str, match: str) -> bool:
    digits = [int(char) for char in match if char.isdigit()]
    if kind == "ip":
        return all(
            len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
            for octet in match.split(".")
        )
    if kind == "card":
        luhn_sum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def _sort_spans(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _tag_tokens(texts: pa.Array, tagger: RandomField) -> dict[int, list[Span]]:
    """Return the byte spans of tokens with a PII probability above 0.5, keyed by text index."""
    spans_by_row = defaultdict(list)
    text_starts = texts_to_bytes(texts)[1][:-1]
    for batch_start, batch_end in pairwise(
        [*find_run_starts(text_starts // GRAPH_BYTES).tolist(), len(texts)]
    ):
        tokens = TokenGraph.of(texts[batch_start:batch_end])
        marginals = tagger.marginals(tokens.graph)
        for node in np.flatnonzero(marginals[0] < 0.5):
            kind = LABELS[1 + marginals[1:, node].argmax()]
            row = batch_start + int(tokens.owners[node])
            spans_by_row[row].append(
                Span(kind, tokens.byte_starts[node], tokens.byte_ends[node])
            )
    return spans_by_row


def _merge_entity_tokens(data: bytes, tokens: Sequence[Span]) -> Iterator[Span]:
    """Merge adjacent tokens of the same kind and convert their byte offsets to code point offsets."""
    merged = list(tokens[:1])
    for token in tokens[1:]:
        if (
            token.kind == merged[-1].kind
            and data[merged[-1].end : token.start] in ENTITY_TOKEN_SEPARATORS
        ):
            merged[-1] = merged[-1]._replace(end=token.end)
        else:
            merged.append(token)
    byte_offset = end = 0
    for span in merged:
        start = end + len(data[byte_offset : span.start].decode())
        byte_offset = span.end
        end = start + len(data[span.start : span.end].decode())
        yield Span(span.kind, start, end)


def _redact_text(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
