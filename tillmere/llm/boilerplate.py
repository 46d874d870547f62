"""Remove boilerplate lines shared by many sites, such as cookie notices and navigation.

Lines are scored by distinct site count rather than raw frequency, since a single site can repeat a line many times.
Each line gets a HyperLogLog sketch of its sites. Sketches have a bounded size and are merged before the shuffle,
however common the line is. Exact counts are computed only for lines whose estimate is close to the threshold.

Text is split on line feeds, and lines are compared by a 64-bit hash after trimming ASCII whitespace.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmere.llm.frames import ROW_KEY, row_key, materialize_for_join, text_or_empty
from tillmere.operators.joins import null_safe_join
from tillmere.sources.scratch import materialize

MIN_SITES = 5
HLL_PRECISION = 10
# Estimates within this many standard errors of the threshold fall back to an exact count.
ERROR_MARGIN_SIGMAS = 5
LINE_PADDING = " \t\v\f\r"


def explode_lines(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return one row per non-blank line: document key, ``site``, zero-based ``line_number`` and ``line_hash``."""
    keyed_df = docs.select(
        *row_key(),
        F.col(site_col).cast("string").alias("site"),
        text_or_empty().alias("text")
    )
    lines_df = keyed_df.select(
        *ROW_KEY,
        "site",
        F.posexplode(F.split("text", "\n")).alias("line_number", "line")
    )
    trimmed = F.btrim("line", F.lit(LINE_PADDING))
    return lines_df.where(trimmed != "").select(
        *ROW_KEY, "site", "line_number", F.xxhash64(trimmed).alias("line_hash")
    )


def build_site_sketches(lines_df: DataFrame, bits: int = HLL_PRECISION) -> DataFrame:
    """Build an HLL ``sketch`` of non-null sites per ``line_hash``, using ``2 ** bits`` registers."""
    with_site_df = lines_df.where(F.col("site").isNotNull())
    return with_site_df.groupBy("line_hash").agg(
        F.hll_sketch_agg(F.xxhash64("site"), bits).alias("sketch")
    )


def merge_sketches(*dfs: DataFrame) -> DataFrame:
    """Merge ``build_site_sketches`` results from multiple crawls without rescanning their texts."""
    return (
        reduce(DataFrame.unionByName, dfs)
        .groupBy("line_hash")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def find_boilerplate_lines(
    lines_df: DataFrame,
    sketches_df: DataFrame,
    min_sites: int = MIN_SITES,
    bits: int = HLL_PRECISION,
) -> DataFrame:
    """Return each ``line_hash`` seen on at least ``min_sites`` sites, with a ``sites`` count and ``exact`` flag."""
    margin = math.ceil(ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(2**bits) * min_sites)
    estimates_df = sketches_df.select(
        "line_hash", F.hll_sketch_estimate("sketch").alias("sites")
    )
    candidates_df = materialize(
        estimates_df.where(F.col("sites") >= min_sites - margin), "spread"
    )
    is_above_margin = F.col("sites") > min_sites + margin

    borderline_df = materialize_for_join(
        candidates_df.where(~is_above_margin).select("line_hash"), "doubtful"
    )
    exact_counts_df = (
        lines_df.join(borderline_df, "line_hash", "left_semi")
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("sites"), F.lit(True).alias("exact"))
        .where(F.col("sites") >= min_sites)
    )
    return (
        candidates_df.where(is_above_margin)
        .withColumn("exact", F.lit(False))
        .unionByName(exact_counts_df)
    )


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    bits: int = HLL_PRECISION,
) -> DataFrame:
    """Remove lines seen on at least ``min_sites`` sites from ``text`` and add a ``removed_lines`` count.

    All rows and columns are preserved, including duplicate rows and null ids. An existing ``removed_lines`` column
    is replaced. Blank lines are kept and null text stays null. Rows with a null site are cleaned but don't
    contribute to site counts. Empty input produces empty output.
    """
    lines_df = materialize(explode_lines(docs, site_col), "lines")
    boilerplate_df = find_boilerplate_lines(
        lines_df, build_site_sketches(lines_df, bits), min_sites, bits
    )
    removals_df = (
        lines_df.join(
            materialize_for_join(boilerplate_df.select("line_hash"), "widespread"),
            "line_hash",
            "left_semi",
        )
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("line_number").alias("removed"))
    )
    keyed_df = docs.drop("removed_lines").select(*row_key(), F.struct("*").alias("row"))
    joined_df = null_safe_join(
        keyed_df, materialize(removals_df, "removals"), ROW_KEY, "left"
    )
    joined_df = joined_df.withColumn(
        "lines", F.when(F.col("removed").isNotNull(), F.split("row.text", "\n"))
    )
    cleaned_text = F.coalesce(
        _remove_lines(F.col("lines"), F.col("removed")), "row.text"
    )
    removed_lines = F.coalesce(F.array_size("removed"), F.lit(0)).alias("removed_lines")
    cleaned_df = joined_df.select(
        F.col("row").withField("text", cleaned_text).alias("row"), removed_lines
    )
    return cleaned_df.select("row.*", "removed_lines")


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), removed_indices
    )
    return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")
