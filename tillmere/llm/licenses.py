"""License detection by diagonal voting.

Word n-grams of the documents are joined to those of the templates by hash. Hits from the same passage share a
*diagonal*: the document position minus the template position. Insertions and deletions shift a passage to a nearby
diagonal, so nearby diagonals are merged, and each merged span is then verified by word-level edit distance.

Words are sequences of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

import re
import string
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmere.llm.frames import (
    BROADCAST_ROWS,
    ROW_KEY,
    create_local_df,
    row_key,
    text_or_empty,
)
from tillmere.llm.license_texts import TEMPLATES, LicenseTemplate
from tillmere.operators.joins import null_safe_join
from tillmere.sources.scratch import materialize

WORD_PATTERN = "[0-9A-Za-z\x80-\U0010ffff]+"
NGRAM_SIZE = 3
# For word-level edit distance, each distinct template word is encoded as one character, and any other word as a dot.
FIRST_SYMBOL = 0x100
UNKNOWN_WORD_SYMBOL = "."

NGRAM_SCHEMA = "template int, template_place int, template_gram array<string>, symbols array<string>"
TEMPLATE_SCHEMA = (
    "template int, label string, spelling string, min_similarity double, edits int"
)


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
) -> DataFrame:
    """Return one row per passage that matches a template.

    Each row has the document key, the ``template`` index, its ``label``, ``start_word`` and ``end_word`` (zero-based,
    end exclusive) and ``similarity`` (1 minus the normalized edit distance). A word counts as unchanged if it is part
    of an n-gram of ``ngram_size`` words shared with the template. Spans from duplicate rows are returned once.
    """
    ngrams, metadata, ngram_sizes = _build_template_tables(
        docs.sparkSession, templates, ngram_size
    )
    hits = _rolling_ngrams(docs, ngram_sizes).join(ngrams, "gram_hash")
    # A plain equality would become part of the join key, copying the words of every n-gram for the probe.
    is_match = F.forall(
        F.zip_with("gram", "template_gram", lambda a, b: b.isNull() | a.eqNullSafe(b)),
        lambda x: x,
    )
    return _verify_candidates(
        _merge_nearby_diagonals(
            _aggregate_diagonal_hits(hits.where(is_match)).join(metadata, "template")
        ),
        metadata,
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``spans`` in text order, sorted ``labels`` and ``score``.

    ``score`` is the highest similarity. Null, empty and unmatched texts have no spans and score 0. Every row gets a
    result, including duplicates and rows with a null id. Other columns are ignored. Empty input produces empty output.
    """
    span = F.struct("start_word", "end_word", "template", "label", "similarity")
    matches = (
        find_license_spans(docs, templates, ngram_size)
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(span).alias("spans"))
    )
    word_counts = docs.select(
        *row_key(),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("n_words"),
    )
    scanned = null_safe_join(
        word_counts, materialize(matches, "licenses"), ROW_KEY, "left"
    )
    scanned = scanned.select(
        "doc_id", "n_words", F.sort_array(F.coalesce("spans", F.array())).alias("spans")
    )
    return scanned.withColumns(
        {
            "labels": F.sort_array(F.array_distinct("spans.label")),
            "score": F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)),
        }
    )


def _build_template_tables(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> tuple[DataFrame, DataFrame, set[int]]:
    """Return the templates' n-grams, metadata and n-gram sizes. A short template forms a single n-gram."""
    ngrams, metadata = [], []
    for index, template in enumerate(templates):
        words = re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        if not words:
            raise ValueError(f"the template for {template.label} has no words")
        word_to_symbol = {
            word: chr(FIRST_SYMBOL + i) for i, word in enumerate(dict.fromkeys(words))
        }
        symbols, size = [word_to_symbol[word] for word in words], min(
            ngram_size, len(words)
        )
        ngrams += [
            (index, i, words[i : i + size], symbols[i : i + size])
            for i in range(len(words) - size + 1)
        ]
        max_edits = int(len(words) * (1 - template.min_similarity))
        metadata.append(
            (
                index,
                template.label,
                "".join(symbols),
                float(template.min_similarity),
                max_edits,
            )
        )

    ngram_df = create_local_df(spark, ngrams, NGRAM_SCHEMA).withColumn(
        "gram_hash", F.xxhash64("template_gram")
    )
    metadata_df = create_local_df(spark, metadata, TEMPLATE_SCHEMA)
    if len(ngrams) <= BROADCAST_ROWS:
        ngram_df = F.broadcast(ngram_df)
        metadata_df = F.broadcast(metadata_df)
    return ngram_df, metadata_df, {len(ngram[2]) for ngram in ngrams} or {ngram_size}


def _rolling_ngrams(docs: DataFrame, ngram_sizes: Collection[int]) -> DataFrame:
    """Return the n-gram (``gram``) at each word position (``place``), with one ``gram_hash`` row per n-gram size."""
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized = docs.select(
        *row_key(),
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    names = [f"word_{offset}" for offset in range(max(ngram_sizes))]
    shifted = [
        F.slice("words", offset + 1, F.size("words")).alias(name)
        for offset, name in enumerate(names)
    ]
    ngrams = tokenized.select(
        *ROW_KEY, F.posexplode(F.arrays_zip(*shifted)).alias("place", "run")
    )
    words = [F.col("run")[name] for name in names]
    hashes = F.explode(
        F.array(*[F.xxhash64(*words[:size]) for size in sorted(ngram_sizes)])
    )
    return ngrams.select(
        *ROW_KEY, "place", F.array(*words).alias("gram"), hashes.alias("gram_hash")
    )


def _aggregate_diagonal_hits(hits: DataFrame) -> DataFrame:
    """Collect the matched words on each diagonal. A diagonal has at most one hit per template position."""
    hit_words = F.transform(
        "symbols",
        lambda symbol, offset: _word_position_struct(F.col("place") + offset, symbol),
    )
    diagonal = (F.col("place") - F.col("template_place")).alias("diagonal")
    matched_words = F.array_distinct(F.flatten(F.collect_set(hit_words)))
    return hits.groupBy(*ROW_KEY, "template", diagonal).agg(
        matched_words.alias("voters")
    )


def _word_position_struct(position: Column, symbol: Column) -> Column:
    return F.struct(position.alias("place"), symbol.alias("symbol"))


def _merge_nearby_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge consecutive diagonals whose gap is within the template's maximum edit distance."""
    window = Window.partitionBy(*ROW_KEY, "template").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("edits")
    banded = diagonals.withColumn("is_apart", is_new_band).withColumn(
        "band", F.count_if("is_apart").over(window)
    )
    matched_words = F.sort_array(F.array_distinct(F.flatten(F.collect_list("voters"))))
    return banded.groupBy(*ROW_KEY, "template", "band").agg(
        matched_words.alias("voters")
    )


def _verify_candidates(bands: DataFrame, metadata: DataFrame) -> DataFrame:
    matched_words = F.col("voters")
    template_length = F.length("spelling")

    def encode_with_gap(word: Column, index: Column) -> Column:
        gap = F.coalesce(
            word["place"] - F.get(matched_words, index - 1)["place"] - 1, F.lit(0)
        )
        return F.concat(F.repeat(F.lit(UNKNOWN_WORD_SYMBOL), gap), word["symbol"])

    candidates = bands.join(metadata, "template").where(
        F.size(matched_words) >= template_length - F.col("edits")
    )
    encoded = candidates.withColumn(
        "span", F.array_join(F.transform(matched_words, encode_with_gap), "")
    )
    similarity = 1 - F.levenshtein("span", "spelling") / F.greatest(
        F.length("span"), template_length
    )
    return (
        encoded.withColumn("similarity", similarity)
        .where(F.col("similarity") >= F.col("min_similarity"))
        .select(
            *ROW_KEY,
            "template",
            "label",
            F.array_min("voters.place").cast("long").alias("start_word"),
            (F.array_max("voters.place") + 1).cast("long").alias("end_word"),
            "similarity",
        )
    )
