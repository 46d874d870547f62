"""Exact search for similarity edges between the spokes of a star graph, without enumerating all pairs.

Spokes resemble their hub, so each is represented by its *differences*: the symmetric difference between its shingle
set and the hub's. Two spokes differ by exactly the differences they don't share, so if either is too far from the
hub, they can only be similar by sharing some. Candidates are found by prefix filtering (Xiao et al., 2008): with
differences sorted by ascending frequency, the two prefixes must overlap. Shingles common to all copies of a text
are not differences and generate no candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmere.sources.scratch import materialize

# Spokes with the same key are equivalent: they are equally similar to any set in another component.
SPOKE_DEDUP_KEY = ["centre", "size", "distance", "ranked"]


def find_bridge_candidates(
    stars_df: DataFrame, shingles_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate node pairs, including an edge for every two components with similar spokes on the same hub.

    ``stars_df`` has columns ``hub``, ``spoke`` and the spoke's ``root``, which equals the hub's if the two are similar.
    Equivalent spokes that are similar to each other are paired with their minimum node, which then represents them.
    """
    ranked_df = materialize(
        _rank_differences(
            stars_df,
            shingles_df,
        ),
        "ranked",
    )
    matches_equivalents = F.size("ranked") >= _excess_distance(
        threshold, F.col("size"), F.col("distance")
    )
    grouped = ranked_df.groupBy(
        *SPOKE_DEDUP_KEY, F.when(~matches_equivalents, F.col("root")).alias("only_root")
    )
    deduped_df = materialize(
        grouped.agg(
            F.min("node").alias("node"), F.min_by("root", "node").alias("root")
        ),
        "firsts",
    )

    representatives_df = deduped_df.where(matches_equivalents).withColumnsRenamed(
        {"node": "hub", "root": "hub_root"}
    )
    duplicates_df = ranked_df.join(representatives_df, SPOKE_DEDUP_KEY).where(
        F.col("root") != F.col("hub_root")
    )
    return (
        duplicates_df.select("hub", F.col("node").alias("spoke"))
        .union(_prefix_filter_pairs(deduped_df, threshold))
        .distinct()
    )


def _excess_distance(threshold: Fraction, size: Column, distance: Column) -> Column:
    """Return how far ``distance`` exceeds the limit for sets of this total size, rounded up using integer math."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return distance - F.call_function(
        "div", size * (denominator - numerator), F.lit(denominator + numerator)
    )


def _rank_differences(stars_df: DataFrame, shingles_df: DataFrame) -> DataFrame:
    """Return each spoke's ``size``, ``distance`` from its ``centre``, and differences shared with another component.

    ``centre`` is the hub's text hash. ``ranked`` lists the shared differences by ascending frequency. Spokes with
    no shared differences are dropped.
    """
    hubs_df = shingles_df.select(
        F.col("node").alias("hub"),
        F.col("text_hash").alias("centre"),
        F.col("shingles").alias("usual"),
    )
    joined_df = (
        stars_df.withColumnRenamed("spoke", "node")
        .join(shingles_df, "node")
        .join(hubs_df, "hub")
    )
    diffs = F.concat(
        F.array_except("shingles", "usual"), F.array_except("usual", "shingles")
    ).alias("changes")
    spoke_cols = ["centre", "node", "text_hash", "root"]
    diffs_df = materialize(
        joined_df.select(
            *spoke_cols, F.size("shingles").cast("long").alias("size"), diffs
        ),
        "changes",
    )

    exploded_df = diffs_df.select(
        *spoke_cols,
        "size",
        F.size("changes").alias("distance"),
        F.explode("changes").alias("change"),
    )
    spans_components = (F.min("root") < F.max("root")).alias("crosses")
    frequencies_df = exploded_df.groupBy("centre", "change").agg(
        F.count("*").alias("spokes"), spans_components
    )
    return (
        exploded_df.join(
            materialize(frequencies_df.where("crosses"), "crossing"),
            ["centre", "change"],
        )
        .groupBy(*spoke_cols, "size", "distance")
        .agg(
            F.sort_array(F.collect_set(F.struct("spokes", "change")))["change"].alias(
                "ranked"
            )
        )
    )


def _prefix_filter_pairs(spokes_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair spokes from different components that share a prefix entry and have enough differences remaining.

    For each difference, the largest component is never compared with itself.
    """
    entries_df = _prefix_entries(spokes_df, threshold)
    join_keys = ["centre", "change"]
    counts_df = entries_df.groupBy(*join_keys, "root").agg(
        F.count("*").alias("members")
    )
    largest_root = F.max(F.struct("members", "root"))["root"].alias("largest")
    shared_df = (
        counts_df.groupBy(*join_keys)
        .agg(largest_root, F.count("*").alias("groups"))
        .where(F.col("groups") > 1)
    )
    entries_df = entries_df.join(materialize(shared_df, "contested"), join_keys)
    in_largest = F.col("root") == F.col("largest")

    def build_side(df: DataFrame, alias: str, side: Column) -> DataFrame:
        spoke_struct = F.struct("nearness", "node", "root", "size", "distance", "rest")
        return df.select(*join_keys, side.alias("side"), spoke_struct.alias(alias))

    # The spoke nearer the hub must have enough differences remaining to match at least an equivalent spoke.
    near_df = entries_df.where(
        F.col("rest") >= _excess_distance(threshold, F.col("size"), F.col("distance"))
    )
    sides = F.explode(
        F.when(in_largest, F.lit([False])).otherwise(F.lit([False, True]))
    )
    totals = [
        F.col("near")[field] + F.col("far")[field] for field in ("size", "distance")
    ]
    pairs_df = build_side(near_df, "near", in_largest).join(
        build_side(entries_df, "far", sides), [*join_keys, "side"]
    )
    return pairs_df.where(
        (F.col("near.root") != F.col("far.root"))
        & (F.col("near") < F.col("far"))
        & (2 * F.least("near.rest", "far.rest") >= _excess_distance(threshold, *totals))
    ).select(
        F.least("near.node", "far.node").alias("hub"),
        F.greatest("near.node", "far.node").alias("spoke"),
    )


def _prefix_entries(spokes_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each spoke's prefix of differences. ``rest`` counts the differences from that position onward."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    # Upper bound on the number of shingles by which a similar set can differ from the spoke.
    max_distance = F.call_function(
        "div", F.col("size") * (denominator - numerator), F.lit(numerator)
    )
    prefix_length = F.greatest(
        F.size("ranked") - F.col("distance") + max_distance + 1, F.lit(0)
    ).cast("int")
    entries_df = spokes_df.select(
        *["centre", "node", "root", "size", "distance"],
        (
            F.col("distance").cast("long") * (denominator + numerator)
            - F.col("size") * (denominator - numerator)
        ).alias("nearness"),
        F.size("ranked").alias("crossing"),
        F.posexplode(F.slice("ranked", 1, prefix_length)).alias("place", "change"),
    )
    return entries_df.withColumn("rest", F.col("crossing") - F.col("place"))
