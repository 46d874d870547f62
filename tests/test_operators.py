"""Test the operators against brute-force results on random rows with nulls, ties and one hot key."""

import itertools
import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.samples import collect_sorted
from tillmere.operators import checks
from tillmere.operators.components import component_roots
from tillmere.operators.inference import with_inferred_types
from tillmere.operators.joins import (
    compare_sets,
    null_safe_join,
    filter_groups,
    with_group_totals,
)
from tillmere.operators.latest import get_latest_per_key
from tillmere.operators.pairs import find_frequent_pairs
from tillmere.operators.ranking import with_previous, with_preceding_weight
from tillmere.operators.rollups import rollup_with_distinct
from tillmere.operators.spans import DateSpan, count_covering_spans
from tillmere.session import settings


@pytest.fixture
def chance():
    return random.Random(11)


def nulls_lowest(row):
    return [(value is not None, value) for value in row]


def fixed_shuffle_partitions(spark, num_partitions):
    conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return settings(spark, conf)


def test_latest_per_key_breaks_ties_on_remaining_columns(spark, chance):
    column_values = [None, "hot", "hot", "a", "b"], [None, "x", "y"], [None, 1, 9, 10]
    rows = [tuple(map(chance.choice, column_values)) for _ in range(60)]
    groups = defaultdict(list)
    for key, note, version in rows:
        groups[key].append((version, note))
    expected = {
        (key, *max(group, key=nulls_lowest)[::-1], len(group))
        for key, group in groups.items()
    }

    df = spark.createDataFrame(rows, "key string, note string, version int")
    latest_df = get_latest_per_key(
        df, ["key"], ["version"], F.count("*").alias("copies")
    )
    assert set(collect_sorted(latest_df)) == expected
    assert collect_sorted(
        get_latest_per_key(latest_df.drop("copies"), ["key"], ["version"])
    ) == collect_sorted(latest_df.drop("copies"))
    assert collect_sorted(
        get_latest_per_key(df, ["key"], ["version"])
    ) == collect_sorted(latest_df.drop("copies"))


def test_latest_per_key_reduces_hot_keys_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    window_plan = plan_of(get_latest_per_key(df, ["key"], ["id"]), "simple")
    aggregate_plan = plan_of(
        get_latest_per_key(df, ["key"], ["id"], F.count("*").alias("copies")), "simple"
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*1, Partial", window_plan)
    assert re.search(r"Exchange.*\n.*partial_max", aggregate_plan)


@pytest.mark.parametrize("block_bits", [0, 3, 20])
@pytest.mark.parametrize("ranges", [1, 7, 60])
def test_with_previous_crosses_partition_and_block_boundaries(
    spark, chance, ranges, block_bits
):
    positions_by_key = {
        "hot": sorted(chance.sample(range(-60, 60), 50)),
        None: [-(2**63), 5, 2**63 - 1],
        "single": [7],
    }
    expected = {
        (key, position, previous, position == positions[-1])
        for key, positions in positions_by_key.items()
        for previous, position in zip([None, *positions], positions)
    }
    df = spark.createDataFrame(
        [row[:2] for row in expected], "key string, position long"
    )
    with fixed_shuffle_partitions(spark, ranges):
        lagged_df = with_previous(df, ["key"], "position", ["position"], block_bits)
    assert (
        set(
            collect_sorted(lagged_df, "key", "position", "previous.position", "is_last")
        )
        == expected
    )


def test_with_previous_distributes_hot_key_across_tasks(spark):
    df = spark.range(8000).select(
        F.lit("hot").alias("key"), F.col("id").alias("position")
    )
    with fixed_shuffle_partitions(spark, 32):
        lagged_df = with_previous(df, ["key"], "position", ["position"])
        partition_counts_df = lagged_df.groupBy(F.spark_partition_id()).agg(
            F.count("previous").alias("rows")
        )
        assert partition_counts_df.agg(F.sum("rows"), F.max("rows") < 2000).first() == (
            7999,
            True,
        )


def test_connected_components_handle_long_chains_and_large_stars(
    spark, chance, tmp_path
):
    chain = chance.sample(range(100, 400), 120)
    edges = [
        *itertools.pairwise(chain),
        *[(50, leaf) for leaf in range(20, 90)],
        (1, 2),
        (2, 1),
        (3, 3),
    ]
    components = [chain, list(range(20, 90)), [1, 2]]
    expected = {
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    }
    with (
        settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}),
        settings(spark, {"spark.checkpoint.dir": str(tmp_path)}),
    ):
        assert (
            set(
                collect_sorted(
                    component_roots(spark.createDataFrame(edges, "one int, other int"))
                )
            )
            == expected
        )
    assert len(list(tmp_path.glob("*/*"))) == 1


@pytest.mark.parametrize("block_size", [4, 1000])
def test_frequent_pairs_are_exact_for_any_basket_size(spark, chance, block_size):
    baskets = [
        sorted(chance.sample(range(40), size))
        for size in [40, 30, 25, 25, 12, *[3] * 40, 1]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        spark.createDataFrame(basket_items, "basket int, item int"), 3, block_size
    )
    assert collect_sorted(pairs_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 3
    )


def test_preceding_weight_accumulates_across_partitions(spark, chance):
    weights = [chance.randrange(9) for _ in range(200)]
    df = spark.createDataFrame(
        chance.sample(list(enumerate(weights)), 200), "place int, weight int"
    )
    with fixed_shuffle_partitions(spark, 4):
        cumulative_df = with_preceding_weight(df, ["place"], F.col("weight"), "before")
    assert collect_sorted(cumulative_df, "place", "before") == [
        (index, sum(weights[:index])) for index in range(200)
    ]


def test_spans_are_counted_on_covered_days(spark, chance):
    days = [date(2024, 2, 20) + timedelta(offset) for offset in range(20)]
    spans = [
        (
            chance.choice([None, "a"]),
            *chance.choices([None, *days], k=2),
            chance.randrange(4),
        )
        for _ in range(80)
    ]
    df = spark.createDataFrame(spans, "key string, start date, end date, weight int")
    counts_df = count_covering_spans(
        df,
        ["key"],
        {"open": DateSpan(F.col("start"), F.col("end"))},
        F.lit(days[::3]),
        F.col("weight"),
    )
    expected = Counter()
    for (key, start, end, weight), day in itertools.product(spans, days[::3]):
        if start and start <= day < (end or date.max):
            expected[key, day] += weight
    assert {
        (key, day): count for key, day, count in counts_df.collect() if count
    } == +expected


def test_rollup_counts_distinct_ids_per_group(spark, chance):
    column_values = (
        [None, "north", "south"],
        [None, "a", "b"],
        [None, 0, 0, 0, *range(12)],
        [None, 0, 1, 2],
        [None, 1, 5],
    )
    rows = [tuple(map(chance.choice, column_values)) for _ in range(150)]
    groups = defaultdict(list)
    for row, depth in itertools.product(rows, range(3)):
        groups[depth, *row[:depth], *[None] * (2 - depth)].append(row[2:])
    expected = set()
    for group_key, group_rows in groups.items():
        orders, buyers, amounts = zip(*group_rows)
        expected.add(
            (
                *group_key,
                len(set(orders) - {None}),
                len(set(buyers) - {None}),
                sum(filter(None, amounts)),
            )
        )

    df = spark.createDataFrame(
        rows, "region string, town string, order int, buyer int, amount int"
    )
    distinct_columns = {"orders": "order", "buyers": "buyer"}
    assert (
        set(
            collect_sorted(
                rollup_with_distinct(
                    df, ["region", "town"], distinct_columns, {"sum": F.col("amount")}
                )
            )
        )
        == expected
    )


def test_join_operators_are_null_safe(spark):
    left_df = spark.createDataFrame(
        [(None, 1), (None, 2), ("a", 3), ("b", 4)], "key string, number int"
    )
    right_df = spark.createDataFrame(
        [(None, "x"), ("a", "y")], "key string, note string"
    )
    assert collect_sorted(null_safe_join(left_df, right_df, ["key"])) == [
        (None, 1, "x"),
        (None, 2, "x"),
        ("a", 3, "y"),
    ]
    assert collect_sorted(filter_groups(left_df, ["key"], F.count("*") > 1)) == [
        (None, 1),
        (None, 2),
    ]
    comparison_df = compare_sets(
        right_df.select("key"), left_df.where("number != 3").select("key")
    )
    assert collect_sorted(comparison_df) == [
        (None, True, True),
        ("a", True, False),
        ("b", False, True),
    ]


def test_with_group_totals_distributes_hot_key_across_tasks(spark):
    key = F.when(F.col("id") % 3 != 0, F.col("id")).alias("key")
    df = spark.range(0, 30_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("value")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with fixed_shuffle_partitions(spark, 32), settings(spark, skew_join_conf):
        with_totals_df = with_group_totals(df, ["key"], F.count("*").alias("rows"))
        rows = with_totals_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter((row.key is None, row.rows) for row in rows) == {
        (True, 10_000): 10_000,
        (False, 1): 20_000,
    }
    assert max(Counter(row.task for row in rows).values()) < 3000


def test_type_inference_is_lossless(spark):
    cases = {
        "small": (["+7", "-1", None], "int", [7, -1, None]),
        "large": (["1", "2147483648", "0"], "bigint", [1, 2**31, 0]),
        "ref. no": (["1", ".5", "1e3"], "double", [1.0, 0.5, 1000.0]),
        "code": (["12345", "00501", None], "string", ["12345", "00501", None]),
        "mixed": (["1", "2", " 3"], "string", ["1", "2", " 3"]),
        "empty": ([None] * 3, "string", [None] * 3),
    }
    raw_values, expected_types, expected_values = zip(*cases.values())
    df = with_inferred_types(
        spark.createDataFrame(
            zip(*raw_values), ", ".join(f"`{name}` string" for name in cases)
        )
    )
    assert df.dtypes == list(zip(cases, expected_types))
    assert set(map(tuple, df.collect())) == set(zip(*expected_values))


def test_failed_check_does_not_block_others_and_can_be_enforced(spark, caplog):
    df = spark.createDataFrame(
        [(1, None), (1, None), (2, "x")], "id int, `Ref. No` string"
    )
    row_checks = checks.not_null(df.columns) | checks.snake_case(df, "t")
    report_df = checks.combine_reports(
        checks.run_checks(
            df,
            row_checks
            | checks.build_required_column_checks(df, ["file_path"], "metadata"),
        ),
        checks.check_unique(df, ["id"], "unique_key", "t"),
    )
    assert collect_sorted(report_df) == [
        ("metadata", "file_path", 1, False),
        ("not_null", "Ref. No", 2, False),
        ("not_null", "id", 0, True),
        ("snake_case", "t", 1, False),
        ("unique_key", "t", 1, False),
    ]
    with pytest.raises(
        checks.CheckFailedError, match=r"^unique_key on t: 1 violations$"
    ):
        checks.enforce_checks(report_df, only=["unique_key"])
    assert "not_null on Ref. No: 2 violations" in caplog.text
