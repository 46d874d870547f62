"""Test the bronze-to-silver load and the silver maintenance jobs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tests.samples import data_files, line, make_lines_df, collect_sorted
from tillmere.columns import LINE_KEY
from tillmere.operators.checks import CheckFailedError
from tillmere.plans import queries, silver, sql
from tillmere.sources import snapshot as snapshots
from tillmere.sources.lines import (
    bronze_table,
    get_superseded_table,
    read_bronze,
    read_silver,
    silver_table,
)
from tillmere.sources.tables import Table

EARLIER = datetime(2024, 3, 11)
LATER = datetime(2024, 3, 18)
FIRST_LOAD = [
    line(row_id=9, order_date="04/03/2024", execution_datetime=EARLIER),
    line(row_id=5, order_date="05/03/2024", execution_datetime=EARLIER),
    line(row_id=1, order_date="01/01/2020", execution_datetime=EARLIER),
]
SECOND_LOAD = [
    line(
        row_id=10, order_date="04/03/2024", execution_datetime=LATER, customer_name=None
    ),
    line(row_id=4, order_date="05/03/2024", execution_datetime=LATER),
    line(row_id=11, order_date="06/03/2024", execution_datetime=LATER),
]
EXPECTED_AFTER_FIRST_LOAD = [("2020-01-01", 1), ("2024-03-04", 9), ("2024-03-05", 5)]
EXPECTED_AFTER_BOTH_LOADS = [
    ("2020-01-01", 1),
    ("2024-03-04", 10),
    ("2024-03-05", 5),
    ("2024-03-06", 11),
]


@pytest.fixture
def paths(spark, tmp_path):
    """Return the paths of a bronze table with both loads and a silver table built from the first load."""
    bronze_path = str(tmp_path / "bronze")
    silver_path = str(tmp_path / "silver")
    bronze_table(spark, bronze_path).append(make_lines_df(spark, FIRST_LOAD))
    silver.build_silver(read_bronze(spark, bronze_path), silver_path)
    bronze_table(spark, bronze_path).append(make_lines_df(spark, SECOND_LOAD))
    return bronze_path, silver_path


def versions(spark, silver_path):
    return collect_sorted(read_silver(spark, silver_path), "order_date", "row_id")


def oldest_partition_files(silver_path):
    return {file for file in data_files(silver_path) if "year=2020" in file}


def test_second_load_deduplicates_keys_and_registers_table(spark, paths):
    silver.load_silver(spark, *paths)
    assert (
        collect_sorted(spark.table("silver.sales"), "order_date", "row_id")
        == EXPECTED_AFTER_BOTH_LOADS
    )
    [latest_row] = (
        spark.table("silver.sales")
        .where("year = 2024 AND month = 3 AND day = 4")
        .collect()
    )
    assert latest_row.file_path.endswith("/bronze/year=2024/month=3/day=4/")
    assert (
        latest_row.delivery_path,
        latest_row.loaded_at,
        latest_row.customer_name,
    ) == ("web/1/", LATER, None)


def test_load_normalizes_column_names_and_types_of_external_bronze(spark, tmp_path):
    def append_bronze_row(schema, row):
        df = spark.createDataFrame([row], schema).withColumn(
            "execution_datetime", F.current_timestamp()
        )
        df.write.mode("append").parquet(str(tmp_path / "bronze"))

    append_bronze_row(
        "`Row ID` string, `Order ID` int, `Product ID` string, `Order Date` string",
        ("9", 7, "P", "04/03/2024"),
    )
    append_bronze_row(
        "`Row ID` string, `Order ID` int, Product_ID string, `Ref. No` string",
        ("10", 7, "P", "x"),
    )
    append_bronze_row(
        "`Row ID` string, `Order ID` int, Product_ID string, `Order Date` string",
        ("10", 7, "P", "04/03/2024"),
    )
    silver.load_silver(spark, str(tmp_path / "bronze"), str(tmp_path / "silver"))
    actual = collect_sorted(
        spark.table("silver.sales"),
        "order_date",
        "order_id",
        "product_id",
        "row_id",
        "`ref._no`",
    )
    assert actual == [(None, "7", "P", 10, "x"), ("2024-03-04", "7", "P", 10, None)]


def test_load_logs_and_raises_on_invalid_source_schema(spark, tmp_path, caplog):
    spark.range(1).write.parquet(str(tmp_path / "numbers"))
    with pytest.raises(ValueError, match="aren't order lines"):
        silver.load_silver(spark, str(tmp_path / "numbers"), str(tmp_path / "silver"))
    assert "silver load: failed" in caplog.text


def test_upsert_recovers_from_interruption_and_is_idempotent(spark, paths, stop_at):
    bronze_path, silver_path = paths
    incoming_df = read_bronze(spark, bronze_path).where("row_id IN (4, 10, 11)")
    untouched_files = oldest_partition_files(silver_path)
    with stop_at(Table, "_overwrite"):
        silver.upsert_silver(incoming_df, silver_path)
    silver.upsert_silver(incoming_df, silver_path)
    files_before = data_files(silver_path)
    silver.upsert_silver(incoming_df, silver_path)
    silver.load_silver(spark, *paths)
    assert data_files(silver_path) == files_before
    assert collect_sorted(
        read_silver(spark, silver_path), "row_id", "merge_action"
    ) == [
        (1, None),
        (5, None),
        (10, "updated"),
        (11, "inserted"),
    ]
    assert oldest_partition_files(silver_path) == untouched_files


def test_load_preserves_existing_keys_without_duplicates(spark, odd_snapshot, tmp_path):
    table = silver_table(spark, str(tmp_path / "silver"))
    table.append(snapshots.silver(spark, odd_snapshot))
    existing_keys = collect_sorted(silver.deduplicate_lines(table.read()), *LINE_KEY)
    incoming_keys = collect_sorted(
        silver.normalize_dates(snapshots.bronze(spark, odd_snapshot)), *LINE_KEY
    )
    silver.load_silver(spark, snapshots.bronze_path(spark, odd_snapshot), table.path)
    merged_keys = collect_sorted(table.read(), *LINE_KEY)
    assert set(merged_keys) == {*existing_keys, *incoming_keys} and len(
        merged_keys
    ) == len(set(merged_keys))


def test_merge_shuffles_lines_once(spark, paths, shuffles_of):
    assert shuffles_of(lambda: silver.load_silver(spark, *paths)) == 1
    assert versions(spark, paths[1]) == EXPECTED_AFTER_BOTH_LOADS


@pytest.mark.parametrize("crowded_rows", [0, 3, 100])
def test_merge_result_is_independent_of_skew_threshold(
    spark, tmp_path, monkeypatch, crowded_rows
):
    monkeypatch.setattr("tillmere.plans.days.CROWDED_ROWS", crowded_rows)
    table = silver_table(spark, str(tmp_path / "silver"))
    existing_lines = [
        line(row_id=1),
        line(row_id=2),
        *[line(row_id=3, order_date="2024-03-04")] * 2,
        line(order_id="O2"),
    ]
    table.append(make_lines_df(spark, existing_lines))
    incoming_lines = [
        line(row_id=4),
        line(row_id=5),
        line(order_id="O2", sales=2.0),
        line(order_date="04/03/2024"),
    ]
    silver.upsert_silver(
        make_lines_df(
            spark, [*incoming_lines, line(row_id=None, order_date="05/03/2024")]
        ),
        table.path,
    )
    assert collect_sorted(
        table.read(), "order_date", "row_id", "sales", "merge_action"
    ) == [
        (None, 1, 1, None),
        (None, 5, 1, "updated"),
        ("2024-03-04", 3, 1, None),
        ("2024-03-05", None, 1, "inserted"),
    ]
    assert collect_sorted(get_superseded_table(table).read(), "order_id", "row_id") == [
        ("O1", 1),
        ("O1", 2),
    ]


def test_snapshot_upsert_shuffles_once_to_write_and_once_to_merge(
    spark, odd_snapshot, shuffles_of
):
    assert shuffles_of(lambda: queries.silver_upsert(spark, odd_snapshot)) == 2


def test_upsert_with_skewed_partitions_matches_reference_sql(
    spark, odd_snapshot, monkeypatch
):
    monkeypatch.setattr("tillmere.plans.days.CROWDED_ROWS", 5)
    assert_matches_sql(
        queries.silver_upsert(spark, odd_snapshot), odd_snapshot, sql.MERGED_SILVER
    )


def test_build_silver_shuffles_lines_once(spark, paths, tmp_path, shuffles_of):
    path = str(tmp_path / "built")
    assert (
        shuffles_of(lambda: silver.build_silver(read_bronze(spark, paths[0]), path))
        == 1
    )
    assert versions(spark, path) == EXPECTED_AFTER_BOTH_LOADS and len(
        data_files(path)
    ) == len(EXPECTED_AFTER_BOTH_LOADS)


def test_insert_only_partition_keeps_existing_files(spark, paths):
    files_before = data_files(paths[1])
    incoming_lines = [
        line(order_id="O2", order_date="04/03/2024"),
        line(row_id=2, order_date="04/03/2024"),
    ]
    silver.upsert_silver(make_lines_df(spark, incoming_lines), paths[1])
    assert files_before < data_files(paths[1]) and versions(spark, paths[1]) == sorted(
        [*EXPECTED_AFTER_FIRST_LOAD, ("2024-03-04", 1)]
    )


def test_tie_break_prefers_greater_row_unless_existing_row_is_external(spark, paths):
    silver_table(spark, paths[1]).append(
        make_lines_df(spark, [line(order_date="2021-01-01")])
    )
    higher_sales_lines = [
        line(order_date=day, sales=2.0) for day in ("01/01/2020", "01/01/2021")
    ]
    bronze_table(spark, paths[0]).append(make_lines_df(spark, higher_sales_lines))
    silver.load_silver(spark, *paths)
    assert collect_sorted(read_silver(spark, paths[1]), "order_date", "sales")[:2] == [
        ("2020-01-01", 2),
        ("2021-01-01", 1),
    ]


def test_rollback_restores_rows_absent_from_bronze(spark, tmp_path):
    source_table = bronze_table(spark, str(tmp_path / "bronze"))
    target_table = silver_table(spark, str(tmp_path / "silver"))
    target_table.append(
        make_lines_df(spark, [line(order_date="2024-03-04"), line()]).withColumn(
            "note", F.lit("kept")
        )
    )
    rows_before = collect_sorted(target_table.read())
    source_table.append(
        make_lines_df(spark, [line(row_id=2, order_date="04/03/2024"), line(row_id=2)])
    )
    silver.upsert_silver(read_bronze(spark, source_table.path), target_table.path)
    changes_df = silver.withdraw_load(spark, source_table.path, target_table.path)
    assert (
        collect_sorted(changes_df, "change_type", "restored_row_id")
        == [("restored", 1)] * 2
    )
    assert (
        collect_sorted(target_table.read()) == rows_before
        and collect_sorted(target_table.read_merged(), "note") == [("kept",)] * 2
    )


def test_backfill_drops_history_only_with_drop_missing(spark, paths):
    silver_table(spark, paths[1]).append(
        make_lines_df(spark, [line(order_id="old", order_date="2024-03-05")])
    )
    with pytest.raises(CheckFailedError, match="would drop 1 lines"):
        silver.backfill_silver(spark, *paths, "2024-03-05", "2024-03-05")
    silver.backfill_silver(spark, *paths, "2024-03-05", "2024-03-05", drop_missing=True)
    assert versions(spark, paths[1]) == EXPECTED_AFTER_FIRST_LOAD


def test_backfill_overwrites_only_partitions_in_date_range(spark, paths):
    out_of_range_files = {file for file in data_files(paths[1]) if "day=5" not in file}
    silver.backfill_silver(spark, *paths, "2024-03-05", "2024-03-06")
    assert versions(spark, paths[1]) == [*EXPECTED_AFTER_FIRST_LOAD, ("2024-03-06", 11)]
    assert out_of_range_files < data_files(paths[1])


def test_rollback_restores_superseded_rows(spark, paths):
    silver.load_silver(spark, *paths)
    untouched_files = {
        file
        for file in data_files(paths[1])
        if "day=4" not in file and "day=6" not in file
    }
    changes_df = silver.withdraw_load(spark, *paths)
    assert collect_sorted(
        changes_df, "withdrawn_row_id", "change_type", "restored_row_id"
    ) == [
        (10, "restored", 9),
        (11, "deleted", None),
    ]
    assert versions(spark, paths[1]) == EXPECTED_AFTER_FIRST_LOAD
    assert untouched_files < data_files(paths[1])
    assert silver.withdraw_load(spark, *paths).isEmpty()


def test_interrupted_in_place_repair_preserves_all_keys(spark, paths, stop_at):
    bronze_path, silver_path = paths
    appended_df = silver.silver_rows(
        read_bronze(spark, bronze_path).where("row_id > 1"), LATER
    )
    silver_table(spark, silver_path).append(appended_df)
    untouched_files = oldest_partition_files(silver_path)
    with stop_at(Table, "_overwrite"):
        silver.repair_silver(spark, silver_path)
    assert collect_sorted(
        silver.repair_silver(spark, silver_path).select("removed_rows").distinct()
    ) == [(0,)]
    assert versions(spark, silver_path) == EXPECTED_AFTER_BOTH_LOADS
    assert oldest_partition_files(silver_path) == untouched_files
