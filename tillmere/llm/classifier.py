"""Logistic regression on text statistics and cue words, which are all words significantly associated with a label."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmere.llm.frames import map_texts, materialize_for_join
from tillmere.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    WordBatch,
    lengths_to_offsets,
    find_run_starts,
    split_words,
    texts_to_bytes,
)
from tillmere.sources.scratch import materialize

MAX_EXAMPLES = 10_000
# G-test critical value at p = 0.0001 for independence between a word and the label.
MIN_CUE_G_STATISTIC = 15.1
L2_PENALTY = 1.0
# Feature value of a present cue word, in standard deviations of the dense features. Controls its regularization.
CUE_VALUE = 3.0
MAX_NEWTON_STEPS = 50
# Conjugate gradient tolerance for each Newton step: the residual norm relative to the gradient norm.
CG_TOLERANCE = 0.1

PROSE_PUNCTUATION = ".,;:?'\"()-"
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    PROSE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in PROSE_PUNCTUATION),
    " ",
    "\n",
)
NUM_DENSE_FEATURES = len(CHARACTER_CLASSES) + 8


@dataclass(frozen=True)
class Classifier:
    """A logistic regression model for one binary label."""

    intercept: float
    statistic_weights: np.ndarray
    cue_words: np.ndarray
    cue_weights: np.ndarray
    prior_log_odds: float

    def log_odds(self, features: "Features") -> np.ndarray:
        """Return the log odds of the positive class for each text."""
        cue_indices = np.searchsorted(self.cue_words, features.word_hashes)
        is_cue = np.isin(features.word_hashes, self.cue_words)
        weights = np.append(self.cue_weights, 0.0)[cue_indices] * is_cue
        word_scores = np.bincount(
            features.owners, weights[features.words], len(features.statistics)
        )
        return (
            self.intercept + features.statistics @ self.statistic_weights + word_scores
        )


@dataclass(frozen=True)
class Features:
    """Per-text features: a row of ``statistics`` and the distinct ``words`` as indices into ``word_hashes``."""

    statistics: np.ndarray
    word_hashes: np.ndarray
    words: np.ndarray
    owners: np.ndarray
    word_counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Features":
        """Extract features from a chunk of texts."""
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        doc_word_keys, term_freqs = np.unique(
            words.owners << 32 | words.codes, return_counts=True
        )
        doc_indices = doc_word_keys >> 32
        # The square root spreads out small ratios, the range that separates prose from low-quality text.
        ratios = np.sqrt(
            [*_character_ratios(texts), *_word_ratios(words, doc_indices, term_freqs)]
        )
        statistics = np.column_stack(
            [*ratios, np.log1p(words.counts), 1 / np.sqrt(1 + words.counts)]
        )
        return cls(
            statistics,
            words.distinct_hashes.view(np.int64),
            doc_word_keys & 0xFFFFFFFF,
            doc_indices,
            words.counts,
        )


@dataclass(frozen=True)
class DesignMatrix:
    """``dense`` columns followed by one sparse column per cue word, with ``CUE_VALUE`` at (``rows``, ``cues``)."""

    dense: np.ndarray
    rows: np.ndarray
    cues: np.ndarray
    cue_count: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``, given one weight per column."""
        dense_weights, cue_weights = np.split(weights, [self.dense.shape[1]])
        return self.dense @ dense_weights + CUE_VALUE * np.bincount(
            self.rows, cue_weights[self.cues], len(self.dense)
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ values``, given one value per row."""
        return np.append(
            values @ self.dense,
            CUE_VALUE * np.bincount(self.cues, values[self.rows], self.cue_count),
        )


def fit_classifiers(
    docs: DataFrame,
    labels_df: DataFrame,
    label_cols: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
) -> dict[str, Classifier]:
    """Fit a classifier for each of ``label_cols``, which are 0/1 columns in ``labels_df`` keyed by ``doc_id``.

    Trains on at most ``max_examples`` labelled documents, sampled by id hash. Texts are deduplicated and conflicting
    labels are averaged. Null labels are ignored; a classifier with no labels predicts log odds of 0.
    """
    label_means = [F.avg(F.col(name).cast("double")).alias(name) for name in label_cols]
    doc_labels_df = (
        labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(*label_means)
    )
    sample_df = materialize_for_join(
        doc_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples),
        "labels",
    )
    labelled_df = docs.select("doc_id", "text").join(sample_df, "doc_id")
    texts_df = labelled_df.groupBy("doc_id").agg(
        F.max("text").alias("text"), *label_means
    )
    features_df = map_texts(
        texts_df.groupBy("text").agg(*label_means),
        _extract_features,
        "statistics array<double>, words array<long>",
    )
    train_df = materialize(
        features_df.withColumn("example", F.monotonically_increasing_id()), "examples"
    )
    columns = ["example", "statistics", "words"]
    return {
        name: _fit(train_df.select(F.col(name).alias("label"), *columns).dropna())
        for name in label_cols
    }


def _character_ratios(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = texts_to_bytes(texts)
    class_lookup = np.full(256, len(CHARACTER_CLASSES), np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES):
        class_lookup[list(characters.encode())] = class_id
    byte_classes = class_lookup[data]
    lengths = np.maximum(np.diff(offsets), 1)
    class_positions = (
        np.flatnonzero(byte_classes == class_id)
        for class_id in range(len(CHARACTER_CLASSES))
    )
    return [
        np.diff(np.searchsorted(positions, offsets)) / lengths
        for positions in class_positions
    ]


def _word_ratios(
    words: WordBatch, doc_indices: np.ndarray, term_freqs: np.ndarray
) -> list[np.ndarray]:
    """Return ratios of distinct, short, long and consecutively repeated words, duplicate trigrams and the top word."""
    num_docs = len(words.counts)
    lengths = words.byte_ends - words.byte_starts
    repeats_previous = (words.codes[1:] == words.codes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    trigrams, trigram_doc_indices = words.shingles(3)
    trigram_keys = np.sort(trigram_doc_indices << 40 | (trigrams >> 24).view(np.int64))
    doc_indices_by_feature = [
        doc_indices,
        words.owners[lengths <= 3],
        words.owners[lengths > 20],
        words.owners[1:][repeats_previous],
        np.delete(trigram_keys, find_run_starts(trigram_keys)) >> 40,
    ]
    max_term_freqs = np.zeros(num_docs, np.int64)
    np.maximum.at(max_term_freqs, doc_indices, term_freqs)
    counts = [
        *(
            np.bincount(indices, minlength=num_docs)
            for indices in doc_indices_by_feature
        ),
        max_term_freqs,
    ]
    return [count / np.maximum(words.counts, 1) for count in counts]


def _extract_features(texts: pa.Array) -> dict[str, object]:
    features = Features.of(texts)
    offsets = lengths_to_offsets(np.bincount(features.owners, minlength=len(texts)))
    words = pa.LargeListArray.from_arrays(offsets, features.word_hashes[features.words])
    return {"statistics": list(features.statistics), "words": words}


def _fit(train_df: DataFrame) -> Classifier:
    count, positives = train_df.agg(
        F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))
    ).first()
    prior = float(np.log((positives + 0.5) / (count - positives + 0.5)))
    words_df = train_df.select("example", "label", F.explode("words").alias("word"))
    cues_df = words_df.join(
        materialize_for_join(_select_cue_words(words_df, count, positives), "cues"),
        "word",
    )
    cue_lists_df = cues_df.groupBy("example").agg(
        F.sort_array(F.collect_list("word")).alias("cues")
    )
    columns = ["label", "statistics", "cues"]
    # Sort the rows so the fitted weights are deterministic regardless of input partitioning.
    sorted_df = (
        train_df.join(cue_lists_df, "example", "left")
        .select(columns)
        .repartition(1)
        .sortWithinPartitions(columns)
    )
    labels, statistics, cue_lists = (
        column.combine_chunks() for column in sorted_df.toArrow().columns
    )
    cue_words, cue_indices = np.unique(
        cue_lists.flatten().to_numpy(), return_inverse=True
    )

    statistics = statistics.flatten().to_numpy().reshape(count, NUM_DENSE_FEATURES)
    mean = statistics.sum(axis=0) / max(count, 1)
    scale = np.sqrt(((statistics - mean) ** 2).sum(axis=0) / max(count, 1)) + 0.01
    dense = np.hstack([np.ones((count, 1)), (statistics - mean) / scale])
    design = DesignMatrix(
        dense, pc.list_parent_indices(cue_lists).to_numpy(), cue_indices, len(cue_words)
    )

    weights = _fit_ridge_logistic(design, labels.to_numpy(), prior)
    statistic_weights = weights[1 : 1 + NUM_DENSE_FEATURES] / scale
    intercept = prior + weights[0] - mean @ statistic_weights
    return Classifier(
        intercept,
        statistic_weights,
        cue_words,
        CUE_VALUE * weights[1 + NUM_DENSE_FEATURES :],
        prior,
    )


def _select_cue_words(words_df: DataFrame, count: int, positives: float) -> DataFrame:
    """Select every ``word`` whose presence is significantly associated with the label, using a G-test."""

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / trials)).otherwise(0.0)
            for n in (successes, trials - successes)
        )

    successes, trials = F.sum("label"), F.count("*")
    alt_log_likelihood = log_likelihood(successes, trials) + log_likelihood(
        positives - successes, count - trials
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(F.lit(positives), F.lit(max(count, 1)))
    )
    scores_df = words_df.groupBy("word").agg(g_statistic.alias("evidence"))
    return scores_df.where(F.col("evidence") >= MIN_CUE_G_STATISTIC).select("word")


def _fit_ridge_logistic(
    design: DesignMatrix, labels: np.ndarray, offset: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression weights using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        log_odds = offset + design.times(weights)
        return (
            np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
            + L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(design.dense.shape[1] + design.cue_count)
    for _ in range(MAX_NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -offset - design.times(weights)))
        gradient = (
            design.transposed_times(labels - probabilities) - L2_PENALTY * weights
        )
        step = _newton_step(design, probabilities * (1 - probabilities), gradient)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _newton_step(
    design: DesignMatrix, variances: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step with conjugate gradients, which avoids building the word-by-word Hessian."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    residual_sq = gradient @ gradient
    tolerance_sq = CG_TOLERANCE**2 * residual_sq
    while residual_sq > tolerance_sq:
        hessian_product = (
            design.transposed_times(variances * design.times(direction))
            + L2_PENALTY * direction
        )
        step_size = residual_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        prev_residual_sq = residual_sq
        residual_sq = residual @ residual
        direction = residual + residual_sq / prev_residual_sq * direction
    return step
