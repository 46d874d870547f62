"""Byte-pair encoding (BPE) and decoding with a pretrained byte-level vocabulary.

Token ids match the ``tokenizers`` package with special token insertion, truncation and padding disabled. Each task
splits its texts at spaces, pre-tokenizes and encodes each distinct span once, then reassembles the documents.
"""

import json
import os
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillmere.llm.frames import map_batches, map_texts
from tillmere.llm.merge_trees import MergeTable, merge_pieces
from tillmere.llm.pretokenizer import SPECIAL_TOKEN_MARKER, PreTokenizer, letter_bytes
from tillmere.llm.words import SPACE_BYTE, texts_to_bytes, bytes_to_texts

DEFAULT_TOKENIZER = "word_bpe_49k.json"
IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


@dataclass(frozen=True)
class BytePairTokenizer:
    """A BPE vocabulary and its merge rules. ``byte_ids`` holds each byte's non-final and end-of-piece token ids."""

    pre_tokenizer: PreTokenizer
    byte_ids: np.ndarray
    merges: MergeTable
    special_ids: Mapping[bytes, int]
    spellings: pa.Array
    separator: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "BytePairTokenizer":
        """Load a tokenizer from a JSON file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

        Executors don't need access to the file. Files that use unsupported options are rejected.
        """
        config_json = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        config = json.loads(config_json)
        _check_supported(config)
        model = config["model"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = model["vocab"]
        suffix = (model["end_of_word_suffix"] or "").encode()

        bytes_to_id = {
            letter_bytes(token): token_id for token, token_id in vocab.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        to_bytes, separator = (
            (letter_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        return cls(
            PreTokenizer(config, tokenizers.Tokenizer.from_str(config_json)),
            np.array(
                [
                    [bytes_to_id[bytes([byte]) + end] for byte in range(256)]
                    for end in (b"", suffix)
                ]
            ),
            MergeTable.of(merges),
            {
                SPECIAL_TOKEN_MARKER + token.encode(): token_id
                for token, token_id in special_tokens.items()
            },
            pa.array(
                map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
            ),
            separator,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, offsets = texts_to_bytes(texts)
        # Pieces never cross from a non-whitespace character into a following space, so spans encode independently.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == SPACE_BYTE) & ~IS_WHITESPACE_END_BYTE[
            data[:-1]
        ]
        is_boundary[offsets] = True
        span_offsets = np.flatnonzero(is_boundary)
        spans = bytes_to_texts(data, span_offsets).dictionary_encode()

        pieces, piece_offsets = [], [0]
        for span in spans.dictionary.to_numpy(zero_copy_only=False):
            pieces += self.pre_tokenizer.pieces(span)
            piece_offsets.append(len(pieces))
        pieces = pa.array(pieces, pa.large_binary()).dictionary_encode()
        span_ids = _concat_lists(
            self._encode_pieces(pieces.dictionary).take(pieces.indices), piece_offsets
        )
        return _concat_lists(
            span_ids.take(spans.indices), np.searchsorted(span_offsets, offsets)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to text, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD."""
        id_lists = ids.cast(pa.large_list(pa.int64())).fill_null([])
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self.spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.spellings)))
        )
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        skipped_counts = np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        )
        valid_tokens = pa.LargeListArray.from_arrays(
            offsets - skipped_counts, tokens.drop_null()
        )
        joined = pc.binary_join(
            valid_tokens, pa.scalar(self.separator, pa.large_binary())
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()],
            pa.large_string(),
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        data, offsets = texts_to_bytes(pieces)
        is_boundary = np.zeros(len(data) + 1, np.intp)
        is_boundary[offsets] = 1
        ids, id_offsets = merge_pieces(
            self.byte_ids[is_boundary[1:], data], offsets, self.merges
        )
        merged = pa.LargeListArray.from_arrays(id_offsets, ids.astype(np.int32))
        special_indices = pc.index_in(
            pieces, pa.array(list(self.special_ids), pa.large_binary())
        )
        special_ids = pa.array(
            [[token_id] for token_id in self.special_ids.values()], merged.type
        )
        take_indices = pc.coalesce(
            pc.add(special_indices, len(merged)), pa.array(np.arange(len(merged)))
        )
        return pa.concat_arrays([merged, special_ids]).take(take_indices)


def encode(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Tokenize each document and return its ``doc_id`` and ``token_ids``.

    Null or empty text yields no tokens, and texts are never truncated. Returns one row per input row, including
    duplicates and null ids. Other columns are ignored. Empty input produces empty output.
    """
    texts_df = docs.select("doc_id", "text")
    return map_texts(
        texts_df,
        lambda chunk: {"token_ids": tokenizer.encode(chunk)},
        "token_ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Decode ``token_ids`` and return ``doc_id`` and ``text``. Null ``token_ids`` decode to an empty string.

    If the tokenizer file defines no decoder, the raw tokens are joined with spaces.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = tokenizer.decode(batch["token_ids"]).cast(pa.string())
            yield batch.select(["doc_id"]).append_column("text", texts)

    ids_df = encoded_df.select("doc_id", F.col("token_ids").cast("array<long>"))
    return map_batches(
        ids_df,
        decode_batches,
        StructType([ids_df.schema["doc_id"]]).add("text", StringType()),
    )


def round_trip(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Encode and decode in a single pass, returning ``doc_id``, ``token_ids`` and the ``decoded`` text."""

    def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = tokenizer.encode(texts)
        return {"token_ids": ids, "decoded": tokenizer.decode(ids)}

    return map_texts(
        docs.select("doc_id", "text"),
        encode_and_decode,
        "token_ids array<int>, decoded string",
    )


def _concat_lists(lists: pa.Array, offsets: Iterable[int]) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.LargeListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _check_supported(config: Mapping) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if model["type"] != "BPE" or any(
        model.get(option) for option in UNSUPPORTED_MODEL_OPTIONS
    ):
        raise ValueError("only plain byte-pair models are supported")
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"unsupported decoder: {decoder}")
    for token in config["added_tokens"]:
        if " " in token["content"] or any(
            token[option] for option in UNSUPPORTED_TOKEN_OPTIONS
        ):
            raise ValueError(f"unsupported added token: {token}")
