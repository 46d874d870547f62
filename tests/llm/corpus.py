"""Small test corpora. All texts, names, numbers and credentials in this package are synthetic."""

import os
import random
from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmere.llm.frames import create_local_df

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    row text_hash site line lines line_hash removed words tokens template place width values node root hub spoke bucket
    shingles range key rank total count score spans token_ids host path keep quality label item_id odd.name
""".split()


def random_text(seed: int, words: int = 60) -> str:
    """Generate random lowercase words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklnrst" for vowel in "aeiu"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential IDs starting at 0."""
    return create_local_df(spark, list(enumerate(texts)), "doc_id long, text string")


EDGE_CASE_ROWS = [
    (1, None, "en", "a", None),
    (2, "", None, "b", 0),
    (3, " \t\n\n", "en", None, 4),
    (4, "word", "en", "c", 4),
    (5, random_text(5), "en", "a", 1),
    (5, random_text(5), "en", "a", 1),
    (6, random_text(6), "de", "b", 1),
    (6, random_text(7), "de", "b", 1),
    (None, random_text(8), None, None, None),
    (None, None, None, None, None),
    (-7, "Ünï \U0001f600 İΣ\x00 日本語 x\r\n", "ja", "d", 1),
    (8, random_text(9, words=200_000), "en", "e", 1),
    (9, "x" * 20_000, "en", "e", 1),
]
EDGE_CASE_IDS = sorted((row[0] for row in EDGE_CASE_ROWS), key=str)


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    return create_local_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def empty_documents(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the document schema."""
    return create_local_df(spark, [], DOCUMENT_SCHEMA)


def sorted_ids(rows: Iterable) -> list[int | None]:
    """Return the rows' IDs, sorted the same way as ``EDGE_CASE_IDS``."""
    return sorted((row["doc_id"] for row in rows), key=str)


def collect_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in df.collect()}
