"""End-to-end pipeline tests on synthetic deliveries, including interruptions and restarts."""

import pytest

from tests.samples import (
    SHORT_HEADER,
    make_archived_deliveries,
    data_files,
    line,
    make_lines_df,
    collect_sorted,
)
from tillmere.operators.checks import CheckFailedError
from tillmere.plans import gold, pipeline
from tillmere.plans.pipeline import Lake, LoadRecord, run_pipeline
from tillmere.sources.journal import Journal
from tillmere.sources.lines import bronze_table, read_bronze, read_silver, silver_table

INITIAL_FILES = {
    "web/1/a.csv": [
        SHORT_HEADER,
        "1,O1,P1,04/03/2024,05/03/2024,1",
        "2,O2,P1,01/01/2020,,1",
    ]
}
ALL_FILES = INITIAL_FILES | {
    "web/1/late.csv": [
        SHORT_HEADER,
        "3,O1,P1,04/03/2024,09/03/2024,2",
        "4,O3,P1,soon,,1",
    ]
}
FINAL_SALES = [("O1", "2024-03-09"), ("O2", None), ("O3", None)]


def assert_complete(spark, lake):
    assert collect_sorted(read_bronze(spark, lake.bronze_path), "row_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted(read_silver(spark, lake.silver_path), "row_id") == [
        (2,),
        (3,),
        (4,),
    ]
    assert (
        collect_sorted(spark.table("gold.sales"), "order_id", "ship_date")
        == FINAL_SALES
    )
    assert collect_sorted(
        spark.table("gold.customer"),
        "order_quantity_last_30_days",
        "total_quantity_of_orders",
    ) == [(1, 3)]


def test_pipeline_recovers_from_interruption_in_each_layer(spark, tmp_path, stop_at):
    path = str(tmp_path)
    deliveries = make_archived_deliveries(spark, ALL_FILES)
    run_pipeline(make_archived_deliveries(spark, INITIAL_FILES), path)
    oldest_partition_files = {
        file for file in data_files(path) if "2020" in file and "loads" not in file
    }
    for target, attr_name in [
        (Journal, "record"),
        (LoadRecord, "mark_passed"),
        (pipeline, "validate_silver"),
        (gold, "register"),
    ]:
        with stop_at(target, attr_name):
            run_pipeline(deliveries, path)
    lake = run_pipeline(deliveries, path)
    assert_complete(spark, lake)
    assert len(lake.loads()) == 2 and oldest_partition_files < data_files(path)

    files_before = data_files(path)
    run_pipeline(deliveries, path)
    assert data_files(path) == files_before


def test_failed_layer_blocks_downstream_layers_and_reports_checks(
    spark, tmp_path, caplog
):
    deliveries = make_archived_deliveries(spark, ALL_FILES)
    lake = Lake(spark, str(tmp_path))
    with pytest.raises(CheckFailedError, match="partition on day: 1 violations"):
        run_pipeline(deliveries, lake.path, strict=True)
    assert "pipeline: failed" in caplog.text
    assert not (tmp_path / "silver").exists() and not (tmp_path / "gold").exists()
    [load] = lake.loads()
    assert set(collect_sorted(lake.check_results(load), "layer")) == {("bronze",)}

    assert_complete(spark, run_pipeline(deliveries, lake.path))
    results = collect_sorted(lake.check_results(load), "layer", "check_name", "passed")
    assert {
        ("bronze", "row_count", True),
        ("silver", "unique_key", True),
        ("gold", "partition", False),
    } < set(results)


def test_pipeline_fails_when_delivery_is_missing_from_bronze(
    spark, tmp_path, monkeypatch
):
    original_bronze_rows = pipeline.bronze_rows
    monkeypatch.setattr(
        pipeline, "bronze_rows", lambda *args: original_bronze_rows(*args).limit(0)
    )
    with pytest.raises(CheckFailedError, match="row_count on bronze: 2 violations"):
        run_pipeline(make_archived_deliveries(spark, INITIAL_FILES), str(tmp_path))


@pytest.fixture
def old_lake(spark, tmp_path):
    """Return a lake with orders that exist only in silver and a delivery that exists only in bronze."""
    lake = Lake(spark, str(tmp_path))
    historical_lines = [
        line(order_id=order_id, order_date="2024-03-04")
        for order_id in ("H1", "H2", "H2")
    ]
    silver_table(spark, lake.silver_path).append(make_lines_df(spark, historical_lines))
    bronze_table(spark, lake.bronze_path).append(
        make_lines_df(spark, [line(order_id="B1", order_date="01/02/2024")])
    )
    return lake


def test_late_arriving_lines_preserve_existing_orders_in_partition(spark, old_lake):
    files = dict(INITIAL_FILES)
    for week in (2, 3):
        files[f"web/{week}/a.csv"] = [SHORT_HEADER, f"9,L{week},P1,04/03/2024,,1"]
        run_pipeline(make_archived_deliveries(spark, files), old_lake.path)
    for table_name in ("silver.sales", "gold.sales"):
        assert collect_sorted(spark.table(table_name), "order_id") == [
            ("B1",),
            ("H1",),
            ("H2",),
            ("L2",),
            ("L3",),
        ]


def test_pipeline_fails_until_missing_silver_key_is_restored(
    spark, old_lake, monkeypatch
):
    table = silver_table(spark, old_lake.silver_path)
    with monkeypatch.context() as patch, pytest.raises(
        CheckFailedError, match="kept_keys on silver: 1 violations"
    ):
        patch.setattr(
            pipeline,
            "merge_into_silver",
            lambda *_: table.rewrite(table.read().where("order_id = 'H1'")),
        )
        run_pipeline(make_archived_deliveries(spark, INITIAL_FILES), old_lake.path)
    with pytest.raises(CheckFailedError, match="kept_keys"):
        run_pipeline(make_archived_deliveries(spark, INITIAL_FILES), old_lake.path)
    table.append(make_lines_df(spark, [line(order_id="H2", order_date="2024-03-04")]))
    run_pipeline(
        make_archived_deliveries(spark, INITIAL_FILES),
        old_lake.path,
        stop_after="silver",
    )
