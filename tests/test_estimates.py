"""Tests that approximate aggregations stay within their error bounds."""

from collections import Counter, defaultdict
from datetime import date

from pyspark.sql import functions as F

from tests.compare import run_sql
from tests.samples import line, make_lines_df, collect_sorted
from tillmere.columns import SOURCE_COLUMNS
from tillmere.quality import profiles
from tillmere.quality import queries as quality
from tillmere.reports import activity
from tillmere.reports import queries as reports
from tillmere.sources.sql import CURRENT_LINES, DATED_SILVER

EXACT_ACTIVITY_SQL = f"""
    SELECT segment, country, window_days, count(DISTINCT order_id) FILTER (age <= window_days),
           count(DISTINCT customer_id) FILTER (age <= window_days)
    FROM (
        SELECT *, max(order_date) OVER () - order_date AS age, unnest([30, 180, 365]) AS window_days
        FROM {DATED_SILVER} WHERE order_date IS NOT NULL
    )
    GROUP BY segment, country, window_days
"""


def is_near(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2 if exact else 0)


def bronze_values(snapshot, column_name):
    return [
        value
        for (value,) in run_sql(snapshot, f"SELECT {column_name} FROM bronze_lines")
    ]


def test_activity_estimates_are_within_five_percent(spark, snapshot):
    exact = {row[:3]: row[3:] for row in run_sql(snapshot, EXACT_ACTIVITY_SQL)}
    estimated = {
        row[:3]: row[3:]
        for row in collect_sorted(reports.approx_activity_windows(spark, snapshot))
    }
    assert estimated.keys() == exact.keys()
    assert all(all(map(is_near, estimated[key], exact[key])) for key in exact)


def test_daily_sketches_support_arbitrary_date_windows(spark):
    orders = [(day, i) for day in range(1, 8) for i in range(day)]
    lines = [
        line(order_id=f"O{day}-{i}", order_date=f"2024-03-0{day}") for day, i in orders
    ]
    estimates_df = activity.estimate_activity(
        activity.build_daily_sketches(make_lines_df(spark, lines)),
        date(2024, 3, 5),
        [0, 2],
    )
    assert collect_sorted(
        estimates_df, "window_days", "approx_orders", "approx_customers"
    ) == [(0, 5, 1), (2, 12, 1)]


def test_column_profile_has_exact_counts_and_approximate_cardinality(spark, snapshot):
    profile = {
        row[0]: row[1:]
        for row in collect_sorted(quality.approx_column_profile(spark, snapshot))
    }
    assert profile.keys() == set(SOURCE_COLUMNS)
    for name, (row_count, null_count, blank_count, approx_distinct) in profile.items():
        values = bronze_values(snapshot, name)
        blank_values = [
            value for value in values if isinstance(value, str) and not value.strip(" ")
        ]
        assert (row_count, null_count, blank_count) == (
            len(values),
            values.count(None),
            len(blank_values),
        )
        assert is_near(approx_distinct, len(set(values) - {None}))


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, snapshot):
    heavy_hitters = collect_sorted(quality.approx_heavy_keys(spark, snapshot))
    for name in ("customer_id", "product_id", "city", "order_date"):
        counts = Counter(bronze_values(snapshot, name))
        estimates = {
            value: approx_count
            for column, value, approx_count in heavy_hitters
            if column == name
        }
        assert {
            value for value, count in counts.items() if count > 0.01 * counts.total()
        } <= estimates.keys()
        for value, approx_count in estimates.items():
            assert (
                counts[value] >= 0.005 * counts.total()
                and abs(approx_count - counts[value]) <= 0.001 * counts.total()
            )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    id_col = F.col("id")
    value_col = (
        F.when(id_col % 3 == 0, "hot")
        .when(id_col % 60 == 1, None)
        .otherwise(id_col.cast("string"))
    )
    df = spark.range(0, 600_000, numPartitions=6).select(value_col.alias("value"))
    heavy_hitters = dict(
        collect_sorted(
            profiles.find_heavy_hitters(df, ["value"]), "key_value", "approx_rows"
        )
    )
    assert (
        heavy_hitters.keys() == {"hot", None}
        and abs(heavy_hitters["hot"] - 200_000) <= 600
        and abs(heavy_hitters[None] - 10_000) <= 600
    )
    assert is_near(
        profiles.profile_columns(df, ["value"]).first().approx_distinct, 390_001
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, snapshot):
    amounts = defaultdict(list)
    for category, sales in run_sql(
        snapshot, f"SELECT category, sales FROM {CURRENT_LINES} WHERE isfinite(sales)"
    ):
        amounts[category].append(sales)
    estimates = collect_sorted(quality.approx_sales_quantiles(spark, snapshot))
    assert [row[1] for row in estimates] == [1, 25, 50, 75, 99] * len(amounts)
    for category, percentile, count, estimate in estimates:
        assert count == len(amounts[category])
        ranks = [
            rank
            for rank, sales in enumerate(sorted(amounts[category]), start=1)
            if sales == estimate
        ]
        assert any(
            abs(rank - percentile * count / 100) <= 0.001 * count + 1 for rank in ranks
        )
