"""Exact co-occurrence counts for item pairs that share a minimum number of baskets.

Pair generation is quadratic in basket size, so it only runs on blocks of bounded size:

* Items below the minimum support can't be part of a frequent pair, and are pruned first.
* Each item is deferred in its ``min_baskets - 1`` largest oversized baskets. This is the prefix filter of
  Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", ICDE 2006: a frequent pair is still
  generated from its smallest shared basket. Deferred occurrences are then looked up for the candidate pairs only.
  A basket containing the whole catalogue therefore generates no pairs.
* The rest of each oversized basket is split into blocks, which are paired in separate tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmere.operators.joins import filter_groups
from tillmere.sources.scratch import materialize

BLOCK_SIZE = 256
PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the frequent pairs (``item_a`` < ``item_b``) and the number of ``baskets`` they share.

    ``basket_items`` must have distinct (``basket``, ``item``) rows. It is read several times, so materialize it first.
    """
    frequent_items = filter_groups(basket_items, ["item"], F.count("*") >= min_baskets)
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    oversized = materialize(basket_sizes.where(F.col("size") > block_size), "oversized")
    if oversized.isEmpty():
        pair_counts = _count_pairs(
            _generate_pairs_within_blocks(_group_into_blocks(frequent_items, "basket"))
        )
    else:
        small_baskets = frequent_items.join(oversized, "basket", "left_anti")
        large_baskets = materialize(frequent_items.join(oversized, "basket"), "large")
        deferred = materialize(
            _select_largest_baskets(large_baskets, min_baskets - 1), "set-aside"
        )
        remainder = large_baskets.join(deferred, ["basket", "item"], "left_anti")
        partial_counts = _count_pairs(
            _generate_pairs_within_blocks(
                _group_into_blocks(small_baskets, "basket")
            ).unionByName(_generate_pairs_by_block(remainder, block_size))
        )
        pair_counts = _add_deferred_counts(
            partial_counts, deferred, large_baskets, min_baskets
        )
    return pair_counts.where(F.col("baskets") >= min_baskets)


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(PAIR_COLUMNS).agg(F.count("*").alias("baskets"))


def _group_into_blocks(basket_items: DataFrame, *block_cols: str) -> DataFrame:
    return basket_items.groupBy(*block_cols).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _generate_pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("items", F.posexplode("items").alias("position", "item_a"))
    return exploded.select(
        "item_a",
        F.explode(F.slice("items", F.col("position") + 2, F.size("items"))).alias(
            "item_b"
        ),
    )


def _generate_pairs_by_block(basket_items: DataFrame, block_size: int) -> DataFrame:
    block_count = F.ceil(F.col("size") / block_size)
    bucketed = basket_items.withColumns(
        {
            "block": F.pmod(F.xxhash64("item"), block_count),
            "last_block": block_count - 1,
        }
    )
    blocks = materialize(
        _group_into_blocks(bucketed, "basket", "block", "last_block"), "blocks"
    )
    replicated_blocks = blocks.where(F.col("block") < F.col("last_block")).select(
        "basket",
        F.explode(F.sequence(F.col("block") + 1, "last_block")).alias("block"),
        F.col("items").alias("guests"),
    )
    cross_block_pairs = (
        replicated_blocks.join(blocks, ["basket", "block"])
        .select("items", F.explode("guests").alias("guest"))
        .select("guest", F.explode("items").alias("item"))
        .select(
            F.least("guest", "item").alias("item_a"),
            F.greatest("guest", "item").alias("item_b"),
        )
    )
    return _generate_pairs_within_blocks(blocks).unionByName(cross_block_pairs)


def _select_largest_baskets(basket_items: DataFrame, top_n: int) -> DataFrame:
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    return (
        basket_items.withColumn("place", F.row_number().over(size_window))
        .where(F.col("place") <= top_n)
        .select("basket", "item")
    )


def _add_deferred_counts(
    partial_counts: DataFrame,
    deferred: DataFrame,
    large_baskets: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Add to each candidate pair's count the shared baskets in which either item was deferred."""
    deferred_by_item = materialize(
        deferred.groupBy("item").agg(F.collect_list("basket")), "per-item"
    )
    deferred_baskets = F.array_distinct(
        F.flatten(F.array_compact(F.array("aside_a", "aside_b")))
    )
    candidates = materialize(
        partial_counts.join(
            deferred_by_item.toDF("item_a", "aside_a"), "item_a", "left"
        )
        .join(deferred_by_item.toDF("item_b", "aside_b"), "item_b", "left")
        .select(*PAIR_COLUMNS, "baskets", deferred_baskets.alias("unchecked"))
        .where(F.col("baskets") + F.size("unchecked") >= min_baskets),
        "candidates",
    )
    confirmed = candidates.select(*PAIR_COLUMNS, F.explode("unchecked").alias("basket"))
    for item_col in PAIR_COLUMNS:
        confirmed = confirmed.join(
            large_baskets.select("basket", F.col("item").alias(item_col)),
            ["basket", item_col],
            "left_semi",
        )
    combined_counts = candidates.drop("unchecked").unionByName(_count_pairs(confirmed))
    return combined_counts.groupBy(PAIR_COLUMNS).agg(F.sum("baskets").alias("baskets"))
