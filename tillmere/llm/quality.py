"""Filter documents by quality, combining a text classifier with host and path priors.

A classifier gives each text a likelihood ratio. Its predictions are aggregated into a posterior rate for each host
and path, which replaces the classifier's corpus-wide prior. A borderline page is therefore dropped on a low-quality
site and kept on a high-quality one, while strong evidence in the text overrides the prior on any site.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmere.llm.classifier import MAX_EXAMPLES, Classifier, Features, fit_classifiers
from tillmere.llm.frames import ROW_KEY, map_texts, row_key, materialize_for_join
from tillmere.llm.shrinkage import with_group_priors
from tillmere.operators.joins import null_safe_join
from tillmere.sources.scratch import materialize

# Labels to train on, each mapped to the value a document needs to pass the filter.
DESIRED_LABEL_VALUES = {"quality": 1, "toxic": 0}
MIN_PROBABILITY = 0.5
HOST_AND_PATH_PATTERN = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:(?i)www\.)?([^/?#]*)(?:/([^/?#]*)/)?"
)
# Clamp priors away from 0 and 1 so that evidence in the text can always override them.
MIN_PRIOR = 1e-4


def parse_url_site(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's host and top-level directory for use as the ``site`` argument. The scheme is optional."""
    return F.lower(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)), F.regexp_extract(
        url, HOST_AND_PATH_PATTERN, 2
    )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> dict[str, Classifier]:
    """Train a classifier for each of ``quality`` and ``toxic`` found in ``labels``, on up to ``max_examples`` rows."""
    return fit_classifiers(
        docs,
        labels,
        [name for name in DESIRED_LABEL_VALUES if name in labels.columns],
        max_examples,
    )


def score_quality(
    docs: DataFrame,
    classifiers: Mapping[str, Classifier],
    site: tuple[Column, Column],
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return each row's key, ``host`` and ``path`` (from ``site``), label probabilities and ``keep`` flag.

    For each label, ``<label>_text`` is the text-only probability, ``<label>_host`` and ``<label>_path`` are the rates
    in the row's host and path groups, and ``<label>_posterior`` combines them. A row is kept if it has at least one
    word and every label's desired value has a probability greater than or equal to ``min_probability``. Null and
    empty texts are never kept. Null hosts and paths form their own groups. Every row gets a result, including
    duplicates and rows with a null id. Other columns are ignored. Empty input gives empty output.
    """

    def classify_batch(texts: pa.Array) -> dict[str, object]:
        features = Features.of(texts)
        log_odds = {
            f"{label}_odds": classifier.log_odds(features)
            for label, classifier in classifiers.items()
        }
        return {"n_words": features.word_counts, **log_odds}

    score_schema = ", ".join(
        ["n_words long", *[f"{label}_odds double" for label in classifiers]]
    )
    log_odds_df = map_texts(
        docs.select(*row_key(), *_build_site_columns(site), "text"),
        classify_batch,
        score_schema,
    )
    probabilities = {label: _sigmoid(F.col(f"{label}_odds")) for label in classifiers}
    scored_df = with_group_priors(
        materialize(log_odds_df.withColumns(probabilities), "evidence"),
        list(classifiers),
    )

    should_keep = F.col("n_words") > 0
    score_columns = []
    for label, classifier in classifiers.items():
        prior = F.least(
            F.greatest(f"{label}_path", F.lit(MIN_PRIOR)), F.lit(1 - MIN_PRIOR)
        )
        posterior = _sigmoid(
            F.col(f"{label}_odds")
            - classifier.prior_log_odds
            + F.log(prior / (1 - prior))
        )
        should_keep &= (
            F.round(posterior if DESIRED_LABEL_VALUES[label] else 1 - posterior, 9)
            >= min_probability
        )
        score_columns += [
            F.col(label).alias(f"{label}_text"),
            f"{label}_host",
            f"{label}_path",
        ]
        score_columns.append(posterior.alias(f"{label}_posterior"))
    return scored_df.select(
        *ROW_KEY, should_keep.alias("keep"), "host", "path", *score_columns
    )


def filter_quality(
    docs: DataFrame,
    classifiers: Mapping[str, Classifier],
    site: tuple[Column, Column],
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the rows that ``score_quality`` flags as ``keep``, preserving all input columns."""
    rejected_df = score_quality(docs, classifiers, site, min_probability).where(
        ~F.col("keep")
    )
    keyed_df = docs.select(
        *row_key(), *_build_site_columns(site), F.struct("*").alias("row")
    )
    site_hash = F.xxhash64(F.to_json(F.struct("host", "path"))).alias("site_hash")
    rejected_keys = materialize_for_join(
        rejected_df.select(*ROW_KEY, site_hash).distinct(), "rejected"
    )
    return null_safe_join(
        keyed_df.select("*", site_hash),
        rejected_keys,
        rejected_keys.columns,
        "left_anti",
    ).select("row.*")


def _build_site_columns(site: tuple[Column, Column]) -> list[Column]:
    return [
        column.cast("string").alias(name)
        for column, name in zip(site, ("host", "path"))
    ]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
