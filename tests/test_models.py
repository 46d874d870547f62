"""Tests that the models beat simple baselines on holdout orders without data leakage."""

import itertools
import math
import os
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.samples import line, make_lines_df, collect_sorted
from tillmere.columns import ORDER_COUNTS
from tillmere.models import forecast, propensity, queries, recommendations, ship_days
from tillmere.operators.pairs import BLOCK_SIZE
from tillmere.plans import gold
from tillmere.sources import snapshot as snapshots
from tillmere.sources.sql import DATED_SILVER

CUTOFF = date(2024, 1, 15)


@pytest.fixture(scope="module")
def large(data_dir):
    """Return the path of a snapshot large enough to distinguish model performance from chance."""
    return os.path.join(data_dir, "sf0.1")


@pytest.fixture(scope="module")
def orders(large):
    """Return the large snapshot's dated order lines, with ``age`` in days before the latest order date."""
    columns = ["order_id", "customer_id", "product_id", "segment", "age"]
    sql = f"SELECT {', '.join(columns[:-1])}, max(order_date) OVER () - order_date FROM {DATED_SILVER}"
    return pd.DataFrame(run_sql(large, sql), columns=columns).dropna(subset="age")


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_clusters_have_lower_inertia_than_order_count_quintiles(spark, large, orders):
    customers = to_pandas(queries.customer_activity_clusters(spark, large))
    customers = customers.sort_values(
        ["total_quantity_of_orders", "customer_id"], ignore_index=True
    )
    features = np.log1p(customers[list(ORDER_COUNTS)])

    def compute_inertia(cluster_ids):
        return (
            ((features - features.groupby(cluster_ids).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert compute_inertia(customers.cluster_id) <= 0.8 * compute_inertia(
        customers.index * 5 // len(customers)
    )
    assert set(customers.cluster_id) == set(range(5))
    assert customers.groupby(list(ORDER_COUNTS)).cluster_id.nunique().max() == 1
    recent_order_counts = (
        orders[orders.age <= 30].groupby("customer_id").order_id.nunique()
    )
    assert list(customers.order_quantity_last_30_days) == list(
        recent_order_counts.reindex(customers.customer_id, fill_value=0)
    )


def test_propensity_meets_recent_orders_auc_and_beats_constant_baseline(
    spark, large, orders
):
    scored = to_pandas(queries.repeat_order_propensity(spark, large)).set_index(
        "customer_id"
    )
    valid_orders = orders.dropna(subset=["customer_id", "order_id"])
    recent_order_counts = (
        valid_orders[valid_orders.age.between(30, 210)]
        .groupby("customer_id")
        .order_id.nunique()
    )
    assert set(scored.index) == set(valid_orders[valid_orders.age >= 30].customer_id)
    assert list(scored.recent_orders) == list(
        recent_order_counts.reindex(scored.index, fill_value=0)
    )
    labels = scored.ordered_again
    assert list(labels) == list(
        scored.index.isin(valid_orders[valid_orders.age < 30].customer_id)
    )
    assert area_under_curve(scored.probability, labels) >= area_under_curve(
        scored.recent_orders, labels
    )
    assert ((scored.probability - labels) ** 2).mean() < labels.var(ddof=0)


def test_forecast_beats_trailing_four_week_mean(spark, large, orders):
    forecasts = to_pandas(queries.daily_order_forecast(spark, large)).fillna(
        {"segment": "none"}
    )
    daily_counts = (
        orders.fillna({"segment": "none"})
        .groupby(["segment", "age"])
        .order_id.nunique()
        .reset_index()
    )
    assert (
        forecasts.actual_orders.sum()
        == daily_counts[daily_counts.age < 28].order_id.sum()
    )
    segment_means = (
        daily_counts[daily_counts.age.between(28, 55)].groupby("segment").order_id.sum()
        / 28
    )
    baseline_error = (
        (forecasts.actual_orders - forecasts.segment.map(segment_means).fillna(0))
        .abs()
        .sum()
    )
    assert (
        forecasts.actual_orders - forecasts.predicted_orders
    ).abs().sum() < 0.9 * baseline_error


def test_ship_days_prediction_beats_median_baseline(spark, large):
    shipments = to_pandas(queries.ship_days_prediction(spark, large))
    baseline_mae = (shipments.actual_days - shipments.actual_days.median()).abs().mean()
    assert len(shipments) > 200
    assert (
        shipments.actual_days - shipments.predicted_days
    ).abs().mean() < 0.7 * baseline_mae


def test_recommendations_match_or_beat_popularity_baseline(spark, large, orders):
    purchases = orders.dropna(subset=["customer_id", "product_id"])
    train = purchases[purchases.age >= 180]
    holdout = purchases[purchases.age < 180]
    holdout_pairs = set(zip(holdout.customer_id, holdout.product_id))
    popularity_ranking = (
        train.groupby("product_id")
        .customer_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index.tolist()
    )
    baseline_hits = sum(
        (customer, product) in holdout_pairs
        for customer, purchased in train.groupby("customer_id")
        .product_id.agg(set)
        .items()
        for product in itertools.islice(
            itertools.filterfalse(purchased.__contains__, popularity_ranking), 10
        )
    )
    recommended = to_pandas(queries.product_recommendations(spark, large))
    assert len(recommended) == 10 * train.customer_id.nunique()
    assert recommended.ordered_later.sum() >= baseline_hits


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "RUN_LENGTH", 4)
    rng = random.Random(5)
    products = [f"P{i:02}" for i in range(25)]
    baskets = [
        (f"C{rng.randrange(30)}", set(rng.choices(products, range(25, 0, -1), k=3)))
        for _ in range(150)
    ]
    baskets.append(("owns nearly all", set(products[2:])))
    lines = [
        line(
            order_id=f"O{i}",
            customer_id=customer,
            product_id=product,
            order_date="2024-01-01",
        )
        for i, (customer, basket) in enumerate(baskets)
        for product in basket
    ]
    product_counts = Counter()
    pair_counts = Counter()
    purchases_by_customer = defaultdict(set)
    for customer, basket in baskets:
        product_counts.update(basket)
        pair_counts.update(itertools.permutations(basket, 2))
        purchases_by_customer[customer] |= basket
    rules = {
        pair: count / product_counts[pair[0]]
        for pair, count in pair_counts.items()
        if count >= max(2, product_counts[pair[0]] / 8)
    }

    def get_sort_key(purchased, product):
        boost = sum(
            rules.get((antecedent, product), 0) for antecedent in purchased
        ) / len(purchased)
        return -round(product_counts[product] / len(baskets) + boost / 2, 12), product

    expected = [
        (customer, rank, product, False)
        for customer, purchased in purchases_by_customer.items()
        for rank, product in enumerate(
            sorted(
                set(products) - purchased,
                key=lambda candidate: get_sort_key(purchased, candidate),
            )[:5],
            start=1,
        )
    ]
    purchases_df = recommendations.select_dated_purchases(make_lines_df(spark, lines))
    recommended_df = recommendations.recommend(
        purchases_df, CUTOFF, count=5, min_confidence=1 / 8, min_rule_orders=2
    )
    assert rules and collect_sorted(recommended_df) == sorted(expected)


@pytest.mark.parametrize("rare_products", [1, BLOCK_SIZE])
def test_finds_association_rule_in_baskets_with_rare_products(spark, rare_products):
    baskets = [
        ("regular", ["pen", "ink", *(f"R{order}-{i}" for i in range(rare_products))])
        for order in range(3)
    ]
    baskets += [*[("regular", ["best seller"])] * 4, ("new", ["pen"])]
    lines = [
        line(
            order_id=f"O{i}",
            customer_id=customer,
            product_id=product,
            order_date="2024-01-01",
        )
        for i, (customer, basket) in enumerate(baskets)
        for product in basket
    ]
    recommended_df = recommendations.recommend(
        recommendations.select_dated_purchases(make_lines_df(spark, lines)),
        CUTOFF,
        count=1,
    )
    assert collect_sorted(recommended_df, "customer_id", "product_id") == [
        ("new", "ink")
    ]


@pytest.mark.parametrize(
    "predict",
    [
        lambda silver_df: propensity.predict_repeat_propensity(
            propensity.select_dated_orders(silver_df), CUTOFF
        ).drop("ordered_again"),
        lambda silver_df: forecast.forecast_orders(silver_df, CUTOFF).drop(
            "actual_orders"
        ),
        lambda silver_df: recommendations.recommend(
            recommendations.select_dated_purchases(silver_df), CUTOFF
        ).drop("ordered_later"),
    ],
    ids=["propensity", "forecast", "recommendations"],
)
def test_predictions_ignore_orders_after_cutoff(spark, data_dir, predict):
    silver_df = snapshots.silver(spark, os.path.join(data_dir, "sf0.001"))
    train_df = silver_df.where(F.col("order_date") <= CUTOFF.isoformat())
    assert_same_rows(predict(silver_df).collect(), predict(train_df).collect())


def test_ship_days_are_predicted_from_earlier_shipments_only(spark):
    def make_shipment(order_number, order_date, mode, days):
        dates = {
            "order_date": str(order_date),
            "ship_date": str(order_date + timedelta(days)),
        }
        return line(order_id=f"O{order_number}", ship_mode=mode, **dates)

    def get_expected_air_days(shipment_count):
        """Return the expected prediction for an unseen weekday, where only the first and third of the four stages using ship mode apply."""
        weight = shipment_count / (shipment_count + ship_days.PRIOR_SHIPMENTS)
        return pytest.approx(9 - 8 * weight * (1 + (1 - weight) ** 2))

    train = [
        make_shipment(i, CUTOFF, *mode_and_days)
        for i, mode_and_days in enumerate([("Air", 1), ("Sea", 9), ("Sea", 9)] * 10)
    ]
    holdout = [
        make_shipment(0, CUTOFF + timedelta(1), mode, 50)
        for mode in (" AIR", "Sea", "Mule", None)
    ]
    predictions_df = ship_days.predict_ship_days(
        gold.shipments(make_lines_df(spark, train + holdout)), CUTOFF
    )
    predictions_by_mode = collect_sorted(predictions_df, "ship_mode", "predicted_days")
    assert predictions_by_mode == [
        (None, 9),
        (" AIR", get_expected_air_days(10)),
        ("Mule", 9),
        ("Sea", 9),
    ]

    small_sample_predictions_df = ship_days.predict_ship_days(
        gold.shipments(make_lines_df(spark, train[:3] + holdout[:2])), CUTOFF
    )
    assert collect_sorted(small_sample_predictions_df, "predicted_days") == [
        (get_expected_air_days(1),),
        (9,),
    ]


def test_forecast_learns_weekly_seasonality_from_single_week(spark):
    peak_lines = [line(order_id=f"B{i}", order_date=str(CUTOFF)) for i in range(20)]
    daily_lines = [
        line(order_id=f"O{age}", order_date=str(CUTOFF - timedelta(age)))
        for age in range(7)
    ]
    forecast_df = forecast.forecast_orders(
        make_lines_df(spark, peak_lines + daily_lines), CUTOFF
    )
    predicted = dict(collect_sorted(forecast_df, "forecast_date", "predicted_orders"))
    off_peak = predicted[CUTOFF + timedelta(6)]
    mean = 27 / 7
    peak = predicted[CUTOFF + timedelta(7)]
    assert 1 < off_peak < mean and 3 * mean < peak < 21


def test_propensity_handles_single_class_training_data(spark):
    lapsed_customer_lines = [
        line(customer_id=f"C{age}", order_date=str(CUTOFF - timedelta(age)))
        for age in range(40, 70)
    ]
    scored = propensity.predict_repeat_propensity(
        propensity.select_dated_orders(make_lines_df(spark, lapsed_customer_lines)),
        CUTOFF,
    ).collect()
    assert len(scored) == 30 and all(0 < row.probability < 0.05 for row in scored)


@pytest.mark.parametrize(
    ("query", "prediction", "greatest"),
    [
        (queries.customer_activity_clusters, "cluster_id", 4),
        (queries.repeat_order_propensity, "probability", 1),
        (queries.daily_order_forecast, "predicted_orders", 1e9),
        (queries.ship_days_prediction, "predicted_days", 1e9),
        (queries.product_recommendations, "product_rank", 10),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_predictions_are_finite_and_in_range(
    spark, snapshot, query, prediction, greatest
):
    values = [value for (value,) in query(spark, snapshot).select(prediction).collect()]
    assert all(math.isfinite(value) and 0 <= value <= greatest for value in values)
