"""Pre-tokenization for BPE: extract special tokens, normalise text and split it into pieces."""

import re
import unicodedata
from collections.abc import Callable, Iterable, Mapping
from functools import partial

import regex
import tokenizers

# Default split pattern of a byte-level pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A byte-level vocabulary maps these bytes to the same code points, and the rest to consecutive ones from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CODEPOINT_TO_BYTE = {
    0x100 + i: byte
    for i, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}
# This byte never occurs in valid UTF-8, so it can safely mark special tokens.
SPECIAL_TOKEN_MARKER = b"\xff"
# Latin letters and common punctuation, which behave the same in all Unicode versions and regex engines.
UNICODE_STABLE_PATTERN = re.compile("[\t\n\r -~¡-ɏ‐-‧]*")


def letter_bytes(letters: str) -> bytes:
    """Decode a byte-level vocabulary string to its raw bytes."""
    return letters.translate(CODEPOINT_TO_BYTE).encode("latin-1")


class PreTokenizer:
    """Splits text according to a tokenizer file's configuration.

    Character categories and composition rules vary by Unicode version. Text that does not match
    ``UNICODE_STABLE_PATTERN`` therefore falls back to the ``tokenizers`` package and its Unicode tables, which is
    five times slower.
    """

    def __init__(self, description: Mapping, tokenizer: tokenizers.Tokenizer):
        special_tokens = sorted(
            (token["content"] for token in description["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._steps = [
            _build_normalizer(step)
            for step in _steps(description["normalizer"], "normalizers")
        ]
        self._pattern = regex.compile(
            _get_split_pattern(_steps(description["pre_tokenizer"], "pretokenizers"))
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def pieces(self, text: str) -> list[str | bytes]:
        """Split text into pieces, returned as strings or UTF-8 bytes.

        Each special token is a single piece prefixed with ``SPECIAL_TOKEN_MARKER``.
        """
        leading_text, *rest = self._specials.split(text)
        pieces = self._ordinary_pieces(leading_text)
        for i in range(0, len(rest), 2):
            pieces += [
                SPECIAL_TOKEN_MARKER + rest[i].encode(),
                *self._ordinary_pieces(rest[i + 1]),
            ]
        return pieces

    def _ordinary_pieces(self, text: str) -> list[str | bytes]:
        if UNICODE_STABLE_PATTERN.fullmatch(text):
            for step in self._steps:
                text = step(text)
            return self._pattern.findall(text)
        normalized = self._normalizer.normalize_str(text) if self._steps else text
        return [
            letter_bytes(piece)
            for piece, _ in self._splitter.pre_tokenize_str(normalized)
        ]


def _steps(component: Mapping | None, steps_key: str) -> list[Mapping]:
    return [] if component is None else component.get(steps_key, [component])


def _build_normalizer(step: Mapping) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(re.compile(r"\s+").sub, " ")
    raise ValueError(f"unsupported normalizer: {step}")


def _get_split_pattern(steps: Iterable[Mapping]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")
