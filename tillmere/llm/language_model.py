"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998), and scoring.

A model is a folder written by ``ngram_counts``: a vocabulary and one table per order, each stored as sharded, sorted
hash arrays. Workers memory-map these files, so all tasks on a machine share a single off-heap copy.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A to Z and appending one end token.
"""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillmere.llm.frames import map_texts
from tillmere.llm.hash_arrays import ShardedTable
from tillmere.llm.words import hash_texts, mix64, split_words
from tillmere.sources.folders import Location

# The vocabulary maps a token's hash to its id and count. Out-of-vocabulary tokens have id 0.
VOCABULARY_LEVEL = 0
START_ID = 1
FIRST_TOKEN_ID = 2
# Each order's table maps an n-gram to its count. Below the highest order, this is the continuation count (the number
# of distinct preceding tokens), and four more columns hold its statistics as a context: the total count of its
# successors, and the number of successors with a count of 1, 2, and 3 or more.
NUM_CONTEXT_COLUMNS = 4
SUMMARY_COLUMNS = ("entries", "total", "once", "twice", "thrice", "four_times")
# Conventional fallback discounts, used when the counts are too sparse to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class Tokens:
    """A chunk's concatenated texts, each prefixed with start markers. ``codes`` index ``hashes``; -1 is a marker."""

    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, marks: int) -> "Tokens":
        """Tokenize a chunk of texts. The end token is hashed as a newline, which can never be a word."""
        words = split_words(texts)
        codes = np.full(len(words.codes) + len(texts) * (marks + 1), -1)
        codes[np.arange(len(words.codes)) + words.owners * (marks + 1) + marks] = (
            words.codes
        )
        codes[np.cumsum(words.counts + marks + 1) - 1] = len(words.distinct)
        return cls(
            np.append(words.distinct_hashes, hash_texts(pa.array(["\n"]))),
            codes,
            words.counts + 1,
        )


@dataclass(frozen=True)
class ModelFiles:
    """Locates a table's shard files from a task: at the mounted path if there is one, otherwise via ``SparkFiles``."""

    mounted_path: str | None
    name: str
    shards: int

    def table(self, columns: int) -> ShardedTable:
        """Return the lookup table backed by these files."""
        return ShardedTable(self._shard_file, self.shards, columns)

    def _shard_file(self, shard: int) -> str:
        (file,) = Path(
            self.mounted_path or SparkFiles.get(self.name), f"shard={shard}"
        ).glob("part-*")
        return os.fspath(file)


@dataclass(frozen=True)
class LanguageModel:
    """The files and ``SUMMARY_COLUMNS`` totals of each level: the vocabulary first, then each n-gram order."""

    files: Sequence[ModelFiles]
    summaries: Sequence[Row]

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.files) - 1

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training data."""
        return self.summaries[VOCABULARY_LEVEL]["total"]

    @property
    def outcomes(self) -> int:
        """The vocabulary size, plus one for all out-of-vocabulary tokens."""
        return self.summaries[VOCABULARY_LEVEL]["entries"] + 1

    def discounts(self, order: int) -> np.ndarray:
        """Return the discounts for n-gram counts of 0, 1, 2, and 3 or more."""
        frequencies = np.array(self.summaries[order][2:], float)
        counts = np.arange(1, 4)
        if frequencies.all():
            scale = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
            estimates = (
                counts - (counts + 1) * scale * frequencies[1:] / frequencies[:-1]
            )
            if (estimates > 0).all():
                return np.array([0, *estimates])
        return np.array([0, *DEFAULT_DISCOUNTS])


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a trained model from a folder."""
    folder = Location(spark, path)
    if not (num_levels := len(folder.children())):
        raise FileNotFoundError(f"there is no language model at {path}")
    return LanguageModel(
        *zip(*[load_level(folder, order) for order in range(num_levels)])
    )


def level_folder(model_folder: Location, order: int) -> Location:
    """Return the folder for an n-gram order or ``VOCABULARY_LEVEL``."""
    return model_folder / f"order-{order}"


def load_level(model_folder: Location, order: int) -> tuple[ModelFiles, Row]:
    """Load the files and summary for an n-gram order or ``VOCABULARY_LEVEL``."""
    folder = level_folder(model_folder, order)
    schema = ", ".join(f"{name} long" for name in SUMMARY_COLUMNS)
    summaries = folder.spark.read.csv((folder / "part=summary").path, schema)
    num_shards, *totals = summaries.agg(
        F.count("*"), *map(F.sum, SUMMARY_COLUMNS)
    ).first()
    (table_name,) = folder.find("part=table-*")
    return _distribute_files(folder / table_name, num_shards), Row(*SUMMARY_COLUMNS)(
        *totals
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``score`` (log10 probability) and ``perplexity`` for each row.

    ``unigram_score`` is a baseline from unigram counts with add-0.5 smoothing. A null or empty text contains only the
    end token. Every row is scored, including duplicates and rows with a null id. A model trained on no documents
    gives a score of 0. Other columns are ignored. Empty input produces empty output.
    """
    widths = [2, *[1 + NUM_CONTEXT_COLUMNS] * (model.order - 1), 1]
    tables = [files.table(columns) for files, columns in zip(model.files, widths)]
    score_schema = "n_tokens long, n_known long, unigram_score double, score double"
    scored = map_texts(
        docs.select("doc_id", "text"), partial(_score, model, tables), score_schema
    )
    return scored.withColumn(
        "perplexity", F.pow(F.lit(10), -F.col("score") / F.col("n_tokens"))
    )


def _distribute_files(folder: Location, num_shards: int) -> ModelFiles:
    """Make a fully written folder available to all tasks."""
    scheme, _, path = folder.qualified().partition(":")
    if scheme == "file":
        return ModelFiles(path, folder.name, num_shards)
    folder.spark.sparkContext.addFile(folder.qualified(), recursive=True)
    return ModelFiles(None, folder.name, num_shards)


def _score(
    model: LanguageModel, tables: Sequence[ShardedTable], texts: pa.Array
) -> dict[str, np.ndarray]:
    tokens = Tokens.of(texts, model.order - 1)
    distinct_ids, train_counts = tables[VOCABULARY_LEVEL].look_up(mix64(tokens.hashes))
    distinct_ids = np.append(distinct_ids, START_ID).astype(np.uint64)
    positions = np.flatnonzero(tokens.codes >= 0)
    doc_starts = np.cumsum(tokens.counts) - tokens.counts

    entries, total, n1, n2, *_ = model.summaries[1]
    context = np.array([[total], [n1], [n2], [entries - n1 - n2]])
    probs = np.full(len(positions), 1 / model.outcomes)
    hashes = mix64(distinct_ids)[tokens.codes]
    ngram_stats = tables[1].look_up(mix64(distinct_ids)).T.take(tokens.codes, axis=0).T
    for order in range(1, model.order + 1):
        if order > 1:
            context = ngram_stats.T.take(positions - 1, axis=0).T[1:]
            hashes = mix64(np.roll(hashes, 1) ^ distinct_ids[tokens.codes])
            ngram_stats = tables[order].look_up(hashes)
        probs = _interpolate_probabilities(
            ngram_stats[0][positions], context, model.discounts(order), probs
        )

    train_counts = train_counts[tokens.codes[positions]]
    unigram_probs = (train_counts + 0.5) / (model.train_tokens + 0.5 * model.outcomes)
    return {
        "n_tokens": tokens.counts,
        "n_known": np.add.reduceat(train_counts > 0, doc_starts, dtype=np.int64),
        "unigram_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
        "score": np.add.reduceat(np.log10(probs), doc_starts),
    }


def _interpolate_probabilities(
    counts: np.ndarray,
    context: np.ndarray,
    discounts: np.ndarray,
    lower_probs: np.ndarray,
) -> np.ndarray:
    """Discount the counts and redistribute the discounted mass according to the lower-order probabilities."""
    total, n1, n2, n3_plus = context
    backoff_mass = discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
    discounted_counts = counts - discounts[np.minimum(counts, 3)]
    return np.where(
        total > 0,
        (discounted_counts + backoff_mass * lower_probs) / np.maximum(total, 1),
        lower_probs,
    )
