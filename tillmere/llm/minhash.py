"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

Identical shingle sets are deduplicated first. The remaining signatures are split into bands, and sets that match on a
band share a bucket. Each bucket forms a star graph: members are compared only with a single hub, so the number of
comparisons is linear rather than quadratic. Two members can match each other without matching the hub, so buckets
that still span multiple components get an exact search. Every edge is verified against the full shingle sets.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmere.llm.bridges import find_bridge_candidates
from tillmere.llm.frames import map_texts, row_key, materialize_for_join
from tillmere.llm.links import verify_pairs, find_component_roots
from tillmere.llm.signatures import (
    compute_lsh_buckets,
    fingerprint_sets,
    build_shingle_sets,
    compute_minhash_signatures,
)
from tillmere.sources.scratch import materialize, materialize_with_cleanup

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# The probability that two sets share no bucket is 3 in a million at similarity 0.8, and 2 in a billion at 0.85.
NUM_BANDS = 42
BINS_PER_BAND = 6


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    bands: int = NUM_BANDS,
    band_bins: int = BINS_PER_BAND,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (smallest reachable id) and ``kept`` flag.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``shingle_words`` words is
    one shingle; a null or blank text has no shingles and matches nothing. Ids are integers. Every row gets a result:
    rows that share an id are one document, matched through any of its texts. A row with a null id matches nothing,
    has no component and is kept. Other columns are ignored. Empty input produces empty output.
    """
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: _cluster_documents(docs, shingle_words, threshold, bands, band_bins),
        "groups",
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one row, with all its columns, from each cluster found by ``find_near_duplicates``.

    The row with the smallest id is kept. Ties are broken by text and then by row content, both descending.
    """
    id_counts = find_near_duplicates(docs, **options).groupBy("doc_id", "kept").count()
    duplicates = materialize(
        id_counts.where(~F.col("kept") | (F.col("count") > 1)), "surplus"
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    unique_rows = rows.join(
        materialize_for_join(duplicates.select("doc_id"), "surplus-ids"),
        "doc_id",
        "left_anti",
    )
    ties = rows.join(
        materialize_for_join(duplicates.where("kept").select("doc_id"), "repeated-ids"),
        "doc_id",
        "left_semi",
    )
    window = Window.partitionBy("doc_id").orderBy(
        F.desc("row.text"), F.col("row").cast("string").desc()
    )
    deduplicated = ties.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") == 1
    )
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def _cluster_documents(
    docs: DataFrame, shingle_words: int, threshold: Fraction, bands: int, band_bins: int
) -> DataFrame:
    sketches = materialize(
        _compute_sketches(docs, shingle_words, bands, band_bins), "sketches"
    )
    valid_sketches = sketches.where(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    )
    duplicates = materialize(_exact_duplicate_edges(valid_sketches), "copies")

    members = materialize(_bucket_members(valid_sketches, duplicates), "members")
    sets = materialize(_member_shingle_sets(docs, members, shingle_words), "sets")
    star_edges = materialize(_build_bucket_stars(members), "spokes")
    star_roots = find_component_roots(
        verify_pairs(star_edges.select("hub", "spoke").distinct(), sets, threshold)
    )

    unresolved = materialize(_multi_component_stars(star_edges, star_roots), "divided")
    nodes = unresolved.select(
        F.explode(F.array("hub", "spoke")).alias("node")
    ).distinct()
    unresolved_sets = materialize(
        sets.join(materialize_for_join(nodes, "divided-ids"), "node", "left_semi"),
        "open-sets",
    )
    bridges = verify_pairs(
        find_bridge_candidates(unresolved, unresolved_sets, threshold),
        unresolved_sets,
        threshold,
    )
    roots = find_component_roots(
        bridges.union(star_roots).union(duplicates.select("hub", "spoke"))
    )

    component = F.coalesce("root", "doc_id")
    return sketches.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _compute_sketches(
    docs: DataFrame, shingle_words: int, bands: int, band_bins: int
) -> DataFrame:
    def sketch_texts(texts: pa.Array) -> dict[str, object]:
        sets = build_shingle_sets(texts, shingle_words)
        buckets = compute_lsh_buckets(
            compute_minhash_signatures(sets, bands * band_bins), bands
        )
        return {
            "n_shingles": sets.value_lengths(),
            "fingerprint": fingerprint_sets(sets),
            "buckets": pa.LargeListArray.from_arrays(
                np.arange(len(sets) + 1) * bands, buckets.ravel()
            ),
        }

    return map_texts(
        docs, sketch_texts, "n_shingles long, fingerprint binary, buckets array<long>"
    )


def _exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    """Return edges from each shingle set's smallest id to its other ids, with the set's ``fingerprint``."""
    groups = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
    )
    duplicate_groups = materialize_for_join(
        groups.where(F.col("hub") < F.col("last")).drop("last"), "shared-sets"
    )
    duplicates = sketches.join(duplicate_groups, "fingerprint").where(
        F.col("doc_id") > F.col("hub")
    )
    return duplicates.select("hub", F.col("doc_id").alias("spoke"), "fingerprint")


def _bucket_members(sketches: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return each ``node`` (a set's smallest id) with its shared ``buckets`` and their total size as ``company``."""
    canonical = sketches.join(
        duplicates.withColumnRenamed("spoke", "doc_id"),
        ["doc_id", "fingerprint"],
        "left_anti",
    )
    entries = canonical.select(
        F.col("doc_id").alias("node"), F.explode("buckets").alias("bucket")
    )
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    collisions = entries.join(materialize_for_join(bucket_sizes, "buckets"), "bucket")
    return collisions.groupBy("node").agg(
        F.collect_set("bucket").alias("buckets"), F.sum("size").alias("company")
    )


def _member_shingle_sets(
    docs: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute the full shingle sets of bucket members, which is cheaper than storing them for every document."""
    member_docs = docs.join(
        materialize_for_join(
            members.select(F.col("node").alias("doc_id")), "member-ids"
        ),
        "doc_id",
        "left_semi",
    )
    texts = (
        member_docs.distinct()
        .select(*row_key(), "text")
        .withColumnRenamed("doc_id", "node")
    )
    return map_texts(
        texts,
        lambda chunk: {"shingles": build_shingle_sets(chunk, shingle_words)},
        "shingles array<long>",
    )


def _build_bucket_stars(members: DataFrame) -> DataFrame:
    """Build a star graph per ``bucket``. The member with the most collisions is the hub, as the likeliest match."""
    entries = members.select("node", "company", F.explode("buckets").alias("bucket"))
    hubs = entries.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("hub")
    )
    stars = entries.join(materialize_for_join(hubs, "hubs"), "bucket").where(
        F.col("node") != F.col("hub")
    )
    return stars.select("bucket", "hub", F.col("node").alias("spoke"))


def _multi_component_stars(star_edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``hub``, ``spoke`` and the spoke's ``root`` for buckets whose spokes span multiple components."""
    labeled = star_edges.join(roots.withColumnRenamed("node", "spoke"), "spoke", "left")
    labeled = labeled.withColumn("root", F.coalesce("root", "spoke"))
    unresolved = (
        labeled.groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("is_divided"))
        .where("is_divided")
    )
    members = labeled.join(
        materialize_for_join(unresolved, "divided-buckets"), "bucket", "left_semi"
    )
    return members.select("hub", "spoke", "root").distinct()
