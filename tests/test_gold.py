"""Tests for building the gold sales and customer tables from silver."""

from datetime import date
from pathlib import Path

import pytest

from tests.samples import data_files, line, make_lines_df, collect_sorted
from tillmere.columns import ORDER_COUNTS, SALES_SCHEMA
from tillmere.plans import gold
from tillmere.quality.validation import validate_customers, validate_sales
from tillmere.sources.exports import read_export
from tillmere.sources.lines import read_silver, silver_table

LINES = [
    line(order_id="O1", order_date="2018-01-05", ship_mode="Air"),
    line(order_id="O1", order_date="2018-01-05", ship_mode="Air", product_id="P2"),
    line(order_id="O2", order_date="2017-12-06"),
    line(order_id="O3", order_date="2017-12-05", customer_name="Ann Lee Roy"),
    line(order_id="O4", order_date=None),
    line(
        order_id=None, order_date="2017-12-05", customer_id="C2", customer_name="Cher"
    ),
]


@pytest.fixture
def paths(spark, tmp_path):
    """Write a silver table, build gold from it and return both paths."""
    silver_path = str(tmp_path / "silver")
    gold_path = f"{tmp_path}/gold/"
    silver_table(spark, silver_path).append(make_lines_df(spark, LINES))
    gold.load_gold(spark, silver_path, gold_path)
    return silver_path, gold_path


def counts(customers_df):
    return collect_sorted(
        customers_df, "customer_id", "customer_last_name", *ORDER_COUNTS
    )


def test_load_is_idempotent_and_registers_tables(spark, paths):
    sales_rows = collect_sorted(spark.table("gold.sales"))
    assert gold.load_gold(spark, *paths) == date(2018, 1, 5)
    assert (
        collect_sorted(spark.table("gold.sales")) == sales_rows and len(sales_rows) == 5
    )
    assert counts(spark.table("gold.customer")) == [
        ("C1", "Lee", 2, 3, 3, 4),
        ("C2", "", 0, 0, 0, 0),
    ]
    assert Path(paths[1], "sales", "order_date=2018-01-05").is_dir()


def test_earlier_as_of_date_is_compared_chronologically(spark):
    lines_df = make_lines_df(
        spark, [*LINES, line(order_id="O5", order_date="2018-09-30")]
    )
    assert counts(gold.compute_customer_activity(lines_df, "2018-1-5"))[0] == (
        "C1",
        "Lee",
        2,
        3,
        3,
        5,
    )


def test_latest_stored_date_ignores_empty_partitions(spark, paths):
    silver_table(spark, paths[0]).replace(make_lines_df(spark, []), [date(2018, 1, 5)])
    assert gold.get_latest_stored_date(spark, paths[0]) == date(2017, 12, 6)


def test_missing_silver_table_logs_failure_and_leaves_gold_unchanged(
    spark, paths, caplog
):
    files = data_files(paths[1])
    with pytest.raises(FileNotFoundError):
        gold.load_gold(spark, f"{paths[0]}-mistyped", paths[1])
    assert "gold load: failed" in caplog.text
    assert data_files(paths[1]) == files


def test_refresh_rewrites_only_changed_partitions(spark, paths):
    days = [date(2018, 1, 5), date(2017, 12, 6)]
    sales_table = gold.get_sales_table(spark, paths[1])
    unaffected_files = {
        file for file in data_files(sales_table.path) if "2018-01-05" not in file
    }
    corrected_df = make_lines_df(spark, [LINES[0] | {"ship_mode": "Sea"}, LINES[2]])
    changes_df = gold.refresh_sales(corrected_df, paths[1], days)
    assert collect_sorted(changes_df, "ship_mode", "change_type") == [
        ("Air", "removed"),
        ("Sea", "added"),
    ]
    assert collect_sorted(sales_table.read(days)) == collect_sorted(
        gold.shipments(corrected_df)
    )
    files = data_files(sales_table.path)
    assert unaffected_files < files
    assert (
        gold.refresh_sales(corrected_df, paths[1], days).isEmpty()
        and data_files(sales_table.path) == files
    )


def test_upsert_matches_full_rebuild_and_is_idempotent(spark, paths):
    silver_path, gold_path = paths
    new_lines = [line(order_id="O5", order_date="2018-01-06", customer_id=None)]
    silver_table(spark, silver_path).replace(
        make_lines_df(spark, [*LINES[:-1], *new_lines])
    )
    changes_df = gold.upsert_customers(spark, silver_path, gold_path)
    assert collect_sorted(changes_df, "customer_id", "change_type") == [
        (None, "inserted"),
        ("C1", "updated"),
        ("C2", "deleted"),
    ]
    gold.apply_customer_changes(changes_df, gold_path)
    rebuilt_df = gold.compute_customer_activity(
        read_silver(spark, silver_path), "2018-01-06"
    )
    assert collect_sorted(
        gold.get_customer_table(spark, gold_path).read()
    ) == collect_sorted(rebuilt_df)


def test_date_range_read_prunes_partitions(spark, paths):
    in_range_df = gold.read_sales_between(spark, paths[1], "2017-12-06", "2018-01-04")
    assert collect_sorted(in_range_df, "order_id", "order_date") == [
        ("O2", date(2017, 12, 6))
    ]
    assert all("order_date=2017-12-06" in file for file in in_range_df.inputFiles())


def test_sales_export_has_header_and_round_trips(spark, tmp_path):
    lines_df = make_lines_df(spark, LINES)
    gold.export_tables(
        gold.shipments(lines_df),
        gold.compute_customer_activity(lines_df, None),
        str(tmp_path),
    )
    assert collect_sorted(
        read_export(spark, str(tmp_path / "sales"), SALES_SCHEMA)
    ) == collect_sorted(gold.shipments(lines_df))
    assert (
        next(tmp_path.glob("sales/*.csv"))
        .read_text()
        .startswith("order_id,order_date,ship_date,ship_mode,city\n")
    )


def test_validation_detects_missing_and_duplicate_rows(spark):
    lines_df = make_lines_df(spark, LINES)
    sales_df = gold.shipments(lines_df).where("order_id = 'O1'")
    assert collect_sorted(
        validate_sales(sales_df.union(sales_df), lines_df).where("NOT passed"),
        "check_name",
        "violations",
    ) == [
        ("duplicate", 1),
        ("row_count", 3),
    ]
    customers_df = gold.compute_customer_activity(lines_df, None).where(
        "customer_id = 'C1'"
    )
    assert collect_sorted(
        validate_customers(customers_df, lines_df).where("NOT passed"), "check_name"
    ) == [("row_count",)]
