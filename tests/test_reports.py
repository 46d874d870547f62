"""Test each report against hand-computed results on synthetic rows with window boundaries, null groups and ties."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tests.samples import line, write_snapshot
from tillmere.reports import queries

AS_OF = date(2024, 3, 31)
MARCH = date(2024, 3, 1)
FEBRUARY = date(2024, 2, 1)
LOAD_TIMES = [datetime(2024, 4, day) for day in (1, 8, 15)]


def days_ago(days):
    return AS_OF - timedelta(days)


def make_dated_line(age_days, lead_days=None, **overrides):
    """Build a silver line ordered ``age_days`` days before the as-of date and shipped ``lead_days`` days later."""
    return line(
        order_date=str(days_ago(age_days)),
        ship_date=None if lead_days is None else str(days_ago(age_days - lead_days)),
        **overrides
    )


WINDOW_BOUNDARY_LINES = [
    make_dated_line(age_days, sales=2.0**bit)
    for bit, age_days in enumerate([0, 30, 31, 180, 181, 365, 366])
]

CASES = {
    queries.order_totals: (
        [
            *[
                make_dated_line(5, 1, sales=9.0),
                make_dated_line(5, 2, row_id=2, sales=4.0),
                line(order_id=None),
            ],
            *[
                make_dated_line(3, product_id="P2", customer_id="C2", sales=-1.0),
                line(customer_id=None, sales=None),
            ],
        ],
        [("O1", days_ago(5), days_ago(3), 3, 2, 2, 3.0)],
    ),
    queries.daily_sales_windows: (
        [
            *WINDOW_BOUNDARY_LINES,
            make_dated_line(0, order_id=None, country="N", sales=None),
            line(),
        ],
        [
            (None, days_ago(0), 1, 1.0, 3.0, 15.0, 63.0),
            (None, days_ago(30), 1, 2.0, 6.0, 30.0, 126.0),
            (None, days_ago(31), 1, 4.0, 4.0, 28.0, 124.0),
            (None, days_ago(180), 1, 8.0, 24.0, 24.0, 120.0),
            (None, days_ago(181), 1, 16.0, 16.0, 16.0, 112.0),
            (None, days_ago(365), 1, 32.0, 96.0, 96.0, 96.0),
            (None, days_ago(366), 1, 64.0, 64.0, 64.0, 64.0),
            ("N", days_ago(0), 0, 0.0, 0.0, 0.0, 0.0),
        ],
    ),
    queries.sales_rollup: (
        [
            line(segment="Home", city="A"),
            line(segment="Home", product_id="P2", customer_id="C2", sales=2.0),
        ],
        [
            ("city", "Home", None, "A", 1, 1, 1, 1.0),
            ("city", "Home", None, None, 1, 1, 1, 2.0),
            ("country", "Home", None, None, 2, 1, 2, 3.0),
            ("segment", "Home", None, None, 2, 1, 2, 3.0),
            ("all", None, None, None, 2, 1, 2, 3.0),
        ],
    ),
    queries.monthly_sales_growth: (
        [
            make_dated_line(30, sales=6.0),
            make_dated_line(31, sales=4.0),
            make_dated_line(60, sales=0.0),
            make_dated_line(366, sales=12.0),
        ],
        [
            (None, MARCH, 6.0, 1.5, 0.5),
            (None, FEBRUARY, 4.0, None, None),
            (None, date(2024, 1, 1), 0.0, None, None),
            (None, date(2023, 3, 1), 12.0, None, None),
        ],
    ),
    queries.sales_restatement_report: (
        [
            line(
                order_date="04/03/2024",
                execution_datetime=load_time,
                row_id=row_id,
                sales=sales,
            )
            for load_time, row_id, sales in zip(
                LOAD_TIMES, (5, 5, 6), (10.0, 99.0, 7.0)
            )
        ],
        [
            (MARCH, LOAD_TIMES[0], 1, 0, 10.0, 0.0, 10.0),
            (MARCH, LOAD_TIMES[2], 0, 1, 0.0, -3.0, 7.0),
        ],
    ),
    queries.customer_sales_windows: (
        [
            *WINDOW_BOUNDARY_LINES,
            line(sales=128.0),
            make_dated_line(366, order_id="O2", customer_id=None, sales=-1.0),
        ],
        [("C1", 3.0, 15.0, 63.0, 255.0), (None, 0.0, 0.0, 0.0, -1.0)],
    ),
    queries.customer_history: (
        [
            make_dated_line(9),
            make_dated_line(8),
            make_dated_line(5, segment="Firm"),
            make_dated_line(5),
            make_dated_line(2, row_id=2),
            make_dated_line(2, segment="Home"),
        ],
        [
            ("C1", 1, "Ann Lee", None, None, days_ago(9), days_ago(5), False),
            ("C1", 2, "Ann Lee", "Firm", None, days_ago(5), days_ago(2), False),
            ("C1", 3, "Ann Lee", None, None, days_ago(2), None, True),
        ],
    ),
    queries.customer_identity_groups: (
        [
            *[line(customer_id="b"), line(customer_id="a", postal_code="1")],
            *[
                line(customer_id="Z", order_id=None, postal_code="1"),
                line(customer_id="alone", order_id=None),
            ],
        ],
        [("a", "Z", 3), ("b", "Z", 3), ("Z", "Z", 3), ("alone", "alone", 1)],
    ),
    queries.customer_rfm_scores: (
        [make_dated_line(0, sales=0.00005), make_dated_line(3, order_id="O2")]
        + [
            make_dated_line(4, customer_id="B"),
            make_dated_line(4, order_id="O3", customer_id="C"),
        ],
        [
            ("C1", 0, 2, Decimal("1.0001"), 4, 4, 4),
            ("B", 4, 1, Decimal("1.0000"), 1, 1, 1),
            ("C", 4, 1, Decimal("1.0000"), 1, 1, 1),
        ],
    ),
    queries.cohort_retention: (
        [
            make_dated_line(31),
            make_dated_line(30),
            make_dated_line(0),
            make_dated_line(59, customer_id="B"),
            make_dated_line(0, customer_id="B", order_id=None),
        ],
        [(FEBRUARY, 0, 2, 2, 1.0), (FEBRUARY, 1, 1, 2, 0.5)],
    ),
    queries.rolling_active_customers: (
        [
            make_dated_line(0, customer_id=None),
            make_dated_line(30),
            make_dated_line(31),
            make_dated_line(31, customer_id="B"),
            make_dated_line(366, customer_id="C"),
        ],
        [
            (days_ago(0), 0, 1, 2, 2),
            (days_ago(30), 1, 2, 2, 3),
            (days_ago(31), 2, 2, 2, 3),
            (days_ago(366), 1, 1, 1, 1),
        ],
    ),
    queries.customer_month_end_snapshots: (
        [
            make_dated_line(30),
            make_dated_line(31),
            make_dated_line(31, order_id="O2"),
            make_dated_line(366, customer_id="lapsed"),
        ],
        [
            (AS_OF, "C1", 1, 2, 2, 2),
            (days_ago(31), "C1", 2, 2, 2, 2),
            (AS_OF, "lapsed", 0, 0, 0, 1),
            (days_ago(31), "lapsed", 0, 0, 1, 1),
            (days_ago(366), "lapsed", 1, 1, 1, 1),
        ],
    ),
    queries.approx_activity_windows: (
        [
            make_dated_line(0, order_id=None, customer_id=None),
            make_dated_line(31),
            make_dated_line(365, order_id="O2"),
            make_dated_line(366, order_id="O3"),
        ],
        [(None, None, 30, 0, 0), (None, None, 180, 1, 1), (None, None, 365, 2, 1)],
    ),
    queries.shipping_lead_times: (
        [
            *[make_dated_line(0, lead_days) for lead_days in (None, -1, 0, 2, 2, 5, 9)],
            make_dated_line(31, ship_mode="Air"),
        ],
        [(None, MARCH, 6, 1, 1, 2, 9), ("Air", FEBRUARY, 1, 1, 0, None, None)],
    ),
    queries.open_shipment_backlog: (
        [
            make_dated_line(31, 99),
            make_dated_line(30, 99),
            make_dated_line(30, 30),
            make_dated_line(0, 0),
            make_dated_line(0, ship_mode="Air"),
        ],
        [(days_ago(31), None, 1, 0), (days_ago(30), None, 3, 0), (AS_OF, None, 2, 1)],
    ),
    queries.product_catalog: (
        [
            make_dated_line(9, product_name="Old", category="Tools"),
            make_dated_line(5, product_name="New", sales=-3.0),
        ]
        + [line(product_id=None)],
        [("P1", "New", "Tools", days_ago(9), days_ago(5), 2, 1, -2.0)],
    ),
    queries.top_products_by_month: (
        [
            *[
                make_dated_line(0, product_id=product_id)
                for product_id in "abcdefghijkk"
            ],
            make_dated_line(30, product_id="k", order_id="O2"),
        ],
        [
            (MARCH, None, 1, "k", 2, 1),
            *[
                (MARCH, None, rank, product_id, 1, 1)
                for rank, product_id in enumerate("abcdefghi", 2)
            ],
        ],
    ),
    queries.product_pair_affinity: (
        [
            line(order_id=basket, product_id=product_id)
            for basket in ("ab", "abb", "abc", "ac", "d", "e")
            for product_id in basket
        ],
        [("a", "b", 3, 4, 3, 1.5)],
    ),
}


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_report_returns_expected_rows(spark, tmp_path, query):
    lines, expected = CASES[query]
    assert_same_rows(
        query(spark, write_snapshot(tmp_path, bronze=lines, silver=lines)).collect(),
        expected,
    )
