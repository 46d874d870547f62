"""Tests for legacy table migration, delivery retention and customer erasure. All people and data errors are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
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
from tillmere.plans import gold, silver
from tillmere.plans.adoption import adopt_table
from tillmere.plans.bronze import append_new_deliveries
from tillmere.plans.erasure import erase_customers
from tillmere.plans.retention import expire_deliveries
from tillmere.quality.validation import audit_partitions
from tillmere.sources.foreign import scan_by_schema, union_standardized_scans
from tillmere.sources.lines import bronze_table, read_bronze, silver_table
from tillmere.sources.tables import Table

LEGACY_FILES = {
    "year=2024/month=3/day=4": {
        "Row ID": [1.0, 2.5, 2.0**63, -(2.0**63)],
        "Order ID": [12.0, 1e21, 1.5e-7, -0.0],
        "Order Date": ["04/03/2024", "03/04/2024", "4/3/2024", None],
        "Postal Code": [501.0, 123456.0, -5.0, 5.5],
        "Product_ID": ["first", None, None, None],
        "Product ID": ["second"] * 4,
        "Units": [2.0] * 4,
    },
    "year=2024/month=13/day=1": {
        "row_id": ["+7", " 8"],
        "sales": ["1e3", "NaN"],
        "postal_code": ["501", None],
        "units": [3, 3],
    },
}


def test_migrates_and_audits_files_with_conflicting_schemas(spark, tmp_path):
    legacy_path = tmp_path / "old"
    for partition_dir, columns in LEGACY_FILES.items():
        (legacy_path / partition_dir).mkdir(parents=True)
        pq.write_table(pa.table(columns), legacy_path / partition_dir / "a.parquet")
    files_before = data_files(legacy_path)
    table = bronze_table(spark, str(tmp_path / "new"))
    adopt_table(str(legacy_path), table, "bronze")
    column_names = (
        "order_id",
        "row_id",
        "postal_code",
        "product_id",
        "sales",
        "units",
        "month",
    )
    assert collect_sorted(table.read_merged(), *column_names) == [
        (None, None, None, None, None, "3", None),
        (None, 7, "501", None, 1000.0, "3", None),
        ("0", -(2**63), "5.5", None, None, "2", None),
        ("0.00000015", None, "-5", None, None, "2", None),
        ("1" + "0" * 21, None, "123456", None, None, "2", 4),
        ("12", 1, "00501", "first", None, "2", 3),
    ]
    audit_df = audit_partitions(
        union_standardized_scans(spark, scan_by_schema(spark, str(legacy_path)))
    )
    assert (
        collect_sorted(audit_df)
        == [(2024, 3, 4, 4, 2, 1, False), (2024, 13, 1, 2, 2, 0, False)]
        and data_files(legacy_path) == files_before
    )
    with pytest.raises(CheckFailedError, match="partition on day"):
        audit_partitions(table.read().drop("day"))


def test_expires_only_old_deliveries_merged_into_silver_and_skips_reingestion(
    spark, tmp_path, stop_at
):
    def make_bronze_line(folder, loaded_at, **overrides):
        return line(
            file_path=folder,
            execution_datetime=datetime.fromisoformat(loaded_at),
            **overrides
        )

    bronze = bronze_table(spark, str(tmp_path / "bronze"))
    table = silver_table(spark, str(tmp_path / "silver"))
    merged_lines = [
        make_bronze_line("old/", "2024-03-09 23:59", order_date="01/01/2020"),
        make_bronze_line("old/", "2024-03-01", order_date="04/03/2024"),
        make_bronze_line("edge/", "2024-03-10", order_date="05/03/2024"),
        make_bronze_line("new/", "2024-03-20 23:59", order_date="06/03/2024"),
    ]
    bronze.append(
        make_lines_df(
            spark,
            [
                *merged_lines,
                make_bronze_line(
                    "held/", "2024-03-01", row_id=2, order_date="04/03/2024"
                ),
            ],
        )
    )
    silver.build_silver(make_lines_df(spark, merged_lines), table.path)
    unaffected_files = {
        file for file in data_files(bronze.path) if "day=5" in file or "day=6" in file
    }
    with stop_at(Table, "_overwrite"):
        expire_deliveries(spark, bronze.path, table.path, keep_days=10)
    retry_df = expire_deliveries(spark, bronze.path, table.path, keep_days=10)
    assert collect_sorted(retry_df, "file_path", "status") == [
        ("edge/", "recent"),
        ("held/", "held"),
        ("new/", "recent"),
    ]

    append_new_deliveries(
        make_archived_deliveries(
            spark, {"old/a.csv": [SHORT_HEADER, "1,O1,P1,01/01/2020,,1"]}
        ),
        bronze.path,
    )
    assert bronze.read().count() == 3 and unaffected_files < data_files(bronze.path)
    silver.load_silver(spark, bronze.path, table.path)
    assert collect_sorted(table.read(), "day", "row_id") == [
        (1, 1),
        (4, 2),
        (5, 1),
        (6, 1),
    ]


def test_erasure_removes_pii_from_all_files_despite_interruptions(
    spark, tmp_path, stop_at
):
    paths = bronze_path, silver_path, gold_path = [
        str(tmp_path / layer) for layer in ("bronze", "silver", "gold")
    ]
    initial_lines = [
        line(order_date="04/03/2024", customer_name="Erika Gone", postal_code="77777"),
        line(order_id="O2", customer_name="Erika Wentaway"),
        line(
            order_id="O3",
            order_date="01/01/2020",
            customer_id="C2",
            postal_code="00501",
        ),
    ]
    bronze_table(spark, bronze_path).append(make_lines_df(spark, initial_lines))
    silver.build_silver(read_bronze(spark, bronze_path), silver_path)
    gold.load_customers(spark, silver_path, gold_path)
    # The interrupted upsert leaves behind both a superseded row and a staged copy.
    with stop_at(Table, "_overwrite"):
        silver.upsert_silver(
            make_lines_df(spark, [initial_lines[0] | {"row_id": 2}]), silver_path
        )
    unaffected_files = {file for file in data_files(tmp_path) if "year=2020" in file}

    requests_df = spark.createDataFrame(
        [(" c1",), ("C1",), (None,), ("",)], "customer_id string"
    )
    with stop_at(Table, "_overwrite", call=3):
        erase_customers(requests_df, *paths)
    assert collect_sorted(erase_customers(requests_df, *paths)) == [("gold", None, 2)]
    file_contents = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in Path(tmp_path).rglob("*.parquet")
        ]
    )
    assert (
        "Erika" not in file_contents
        and "'77777'" not in file_contents
        and "'00501'" in file_contents
    )
    column_names = "customer_id", "customer_last_name", "total_quantity_of_orders"
    assert collect_sorted(
        gold.get_customer_table(spark, gold_path).read(), *column_names
    ) == [("C1", None, 2), ("C2", "Lee", 1)]
    assert collect_sorted(
        silver_table(spark, silver_path).read([date(2024, 3, 4)]), "row_id"
    ) == [(2,)]

    files_before = data_files(tmp_path)
    assert erase_customers(
        requests_df, *paths
    ).isEmpty() and unaffected_files < files_before == data_files(tmp_path)


def test_erasure_rewrites_partitions_without_shuffle(spark, tmp_path, shuffles_of):
    paths = bronze_path, silver_path, gold_path = [
        str(tmp_path / layer) for layer in ("bronze", "silver", "gold")
    ]
    lines = [
        line(order_date="04/03/2024"),
        line(),
        line(order_id="O2", customer_id="C2"),
    ]
    bronze_table(spark, bronze_path).append(make_lines_df(spark, lines))
    silver.build_silver(read_bronze(spark, bronze_path), silver_path)
    gold.load_customers(spark, silver_path, gold_path)
    requests_df = spark.createDataFrame([("C1",)], "customer_id string")
    assert shuffles_of(lambda: erase_customers(requests_df, *paths)) == 0
    for table in (bronze_table(spark, bronze_path), silver_table(spark, silver_path)):
        assert collect_sorted(table.read(), "customer_name") == [
            (None,),
            (None,),
            ("Ann Lee",),
        ]
