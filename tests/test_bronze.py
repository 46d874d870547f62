"""Tests for CSV ingestion into bronze, using synthetic valid and malformed files."""

import gzip
import os
from pathlib import Path

import pytest

from tests.samples import (
    SHORT_HEADER,
    make_archived_deliveries,
    data_files,
    write_landing_files,
    line,
    make_lines_df,
    collect_sorted,
)
from tillmere.plans import bronze
from tillmere.session import settings
from tillmere.sources import landing as landing_area
from tillmere.sources.journal import Journal
from tillmere.sources.landing import read_landing, restore_landing
from tillmere.sources.lines import bronze_table, get_quarantine_table, read_bronze
from tillmere.sources.tables import Table

FIRST_WEEK = {
    "web/1/a.csv": [
        SHORT_HEADER,
        "1,O1,P1,04/03/2024,,2.5",
        "",
        "2,O1,P2,4/3/2024,,N/A",
    ]
}
SECOND_WEEK = {
    "web/2/a.csv": [SHORT_HEADER, "3,O2,P1,04/03/2024,,1", "4,O3,P1,11/03/2024,,1"]
}


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "bronze")


def read_row_ids(spark, path):
    return [row_id for (row_id,) in collect_sorted(read_bronze(spark, path), "row_id")]


def test_parses_each_file_with_its_own_header(spark, tmp_path, path):
    nonstandard_header = '"SALES","Product_ID",Postal Code,Note,NOTE,Year'
    files = {
        "call centre/1/a b.csv": [
            nonstandard_header,
            '1e3,"Desk ""X"", big",00501,a,b,9',
        ],
        "web/1/empty.csv": [SHORT_HEADER],
        "web/1/_ignored.csv": ["Row ID", "99"],
    }
    bronze.load_bronze(
        spark, write_landing_files(tmp_path / "landing", FIRST_WEEK | files), path
    )
    columns = (
        "row_id",
        "product_id",
        "postal_code",
        "sales",
        "note",
        "source_year",
        "file_path",
        "year",
        "month",
        "day",
    )
    assert collect_sorted(spark.table("bronze.sales"), *columns) == [
        (
            None,
            'Desk "X", big',
            "00501",
            1000.0,
            "a",
            "9",
            "call centre/1/",
            None,
            None,
            None,
        ),
        (1, "P1", None, 2.5, None, None, "web/1/", 2024, 3, 4),
        (2, "P2", None, None, None, None, "web/1/", None, None, None),
    ]
    assert Path(path, "year=2024", "month=3", "day=4").is_dir()


def test_drops_only_header_from_split_gzip_and_windows_files(spark, tmp_path):
    csv_lines = [SHORT_HEADER, *map(str, range(300)), SHORT_HEADER]
    landing = write_landing_files(
        tmp_path, {"split/a.csv": csv_lines, "empty/a.csv": []}
    )
    (tmp_path / "split" / "b.csv.gz").write_bytes(
        gzip.compress(b"Sales,Row ID\n1,300\n")
    )
    (tmp_path / "split" / "c.csv").write_bytes("\ufeffRow ID\r\n301\r\n302".encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        deliveries = read_landing(spark, landing)
    assert deliveries.raw_lines.rdd.getNumPartitions() > 5
    values = deliveries.lines().select(deliveries.value("row_id")).collect()
    assert sorted(value for (value,) in values) == sorted(
        [*map(str, range(303)), "Row ID"]
    )
    assert collect_sorted(deliveries.line_counts()) == [("split/", 304)]


def test_restored_landing_area_matches_archive(spark, tmp_path):
    archived = make_archived_deliveries(
        spark,
        {"a b/%20/x.csv": ["H", *[f" {i}" for i in range(9)], ""], "y.csv": ["G"]},
    )
    restore_landing(archived, str(tmp_path / "landing"), lines_per_piece=4)
    restored = read_landing(spark, str(tmp_path / "landing"))
    assert restored.files.count() == 4
    assert set(
        collect_sorted(restored.headers, "file_path", "arrived_at", "header_line")
    ) == set(collect_sorted(archived.headers, "file_path", "arrived_at", "header_line"))
    assert collect_sorted(restored.raw_lines, "line_text") == collect_sorted(
        archived.raw_lines, "line_text"
    )
    with pytest.raises(FileExistsError):
        restore_landing(archived, str(tmp_path / "landing"))


def test_restore_preserves_embedded_carriage_returns(spark):
    restored = read_landing(
        spark,
        landing_area.restore_landing_to_scratch(
            make_archived_deliveries(spark, {"a.csv": ["H,G", "a\rb,c\r"]})
        ),
    )
    assert collect_sorted(restored.records(), "h", "g") == [("a\rb", "c\r")]


def test_incremental_load_does_not_open_files_in_loaded_folders(spark, tmp_path, path):
    landing = write_landing_files(tmp_path / "landing", FIRST_WEEK)
    bronze.load_bronze(spark, landing, path)
    # The invalid gzip file would fail the load if opened. It must be skipped even though its mtime falls between those of the new files.
    write_landing_files(
        tmp_path / "landing",
        SECOND_WEEK
        | {"web/[1]*/{a}%20.csv": ["Row ID", "5"], "web/1/b.csv.gz": ["not gzip"]},
    )
    for day, name in enumerate(
        ["web/2/a.csv", "web/1/b.csv.gz", "web/1/a.csv", "web/[1]*/{a}%20.csv"], start=1
    ):
        os.utime(Path(landing, name), (0, day * 86400))
    bronze.load_bronze(spark, landing, path)
    assert read_row_ids(spark, path) == [1, 2, 3, 4, 5]


def test_incremental_load_does_not_scan_existing_rows(spark, tmp_path, path):
    old_files = {"web/0/a.csv": [SHORT_HEADER, "0,O0,P1,01/01/2020,,1"]}
    bronze.load_bronze(
        spark, write_landing_files(tmp_path / "landing", old_files | FIRST_WEEK), path
    )
    for name in data_files(path):
        # Leave only the latest partition's Parquet footers readable, since they provide the stored schema.
        content = Path(path, name).read_bytes()
        footer_size = (
            int.from_bytes(content[-8:-4], "little") + 8 if "day=4" in name else 4
        )
        Path(path, name).write_bytes(
            bytes(len(content) - footer_size) + content[-footer_size:]
        )
    bronze.load_bronze(
        spark, write_landing_files(tmp_path / "landing", SECOND_WEEK), path
    )
    assert collect_sorted(spark.table("bronze.sales").where("day = 11"), "row_id") == [
        (4,)
    ]
    assert len(data_files(path)) == 5


def test_skips_folders_appended_by_another_job(spark, path):
    bronze.append_new_deliveries(make_archived_deliveries(spark, FIRST_WEEK), path)
    bronze_table(spark, path).append(
        make_lines_df(spark, [line(row_id=7, file_path="web/2/")])
    )
    bronze.append_new_deliveries(
        make_archived_deliveries(spark, FIRST_WEEK | SECOND_WEEK), path
    )
    assert read_row_ids(spark, path) == [1, 2, 7]


def test_incremental_load_is_idempotent_after_interruption(
    spark, tmp_path, path, stop_at
):
    bronze.load_bronze(
        spark, write_landing_files(tmp_path / "landing", FIRST_WEEK), path
    )
    landing = write_landing_files(tmp_path / "landing", SECOND_WEEK)
    with stop_at(Journal, "record"):
        bronze.load_bronze(spark, landing, path)
    bronze.load_bronze(spark, landing, path)
    files = data_files(path)
    bronze.load_bronze(spark, landing, path)
    assert data_files(path) == files
    assert collect_sorted(spark.table("bronze.sales"), "row_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_late_arriving_file_is_logged_and_can_be_reloaded(
    spark, tmp_path, path, caplog
):
    bronze.load_bronze(
        spark, write_landing_files(tmp_path / "landing", FIRST_WEEK), path
    )
    landing = write_landing_files(
        tmp_path / "landing", {"web/1/late.csv": ["Row ID", "3"]}
    )
    bronze.load_bronze(spark, landing, path)
    assert read_row_ids(spark, path) == [1, 2] and "skipping 1 files" in caplog.text
    bronze.reload_deliveries(read_landing(spark, landing), path)
    caplog.clear()
    bronze.load_bronze(spark, landing, path)
    assert read_row_ids(spark, path) == [1, 2, 3] and "skipping" not in caplog.text


def test_missing_landing_area_raises_and_logs_failure(spark, tmp_path, path, caplog):
    with pytest.raises(FileNotFoundError):
        bronze.load_bronze(spark, str(tmp_path / "mistyped"), path)
    assert "bronze load: failed" in caplog.text


def test_reload_rewrites_only_affected_partitions_and_recovers_from_interruption(
    spark, path, stop_at
):
    duplicate_rows = [line(row_id=3, order_date="04/03/2024", file_path="web/2/")] * 3
    unrelated_rows = [
        line(row_id=8, order_date="04/03/2024", file_path="old/"),
        line(row_id=9, order_date="01/01/2020"),
    ]
    bronze_table(spark, path).append(
        make_lines_df(spark, duplicate_rows + unrelated_rows)
    )
    unaffected_files = {file for file in data_files(path) if "year=2020" in file}
    deliveries = make_archived_deliveries(spark, SECOND_WEEK)
    with stop_at(Table, "_overwrite"):
        bronze.reload_deliveries(deliveries, path)
    assert not any(
        folder.reloaded
        for folder in bronze.reload_deliveries(deliveries, path).collect()
    )
    assert read_row_ids(spark, path) == [3, 4, 8, 9]
    assert unaffected_files < data_files(path)


def test_strict_load_routes_each_line_to_bronze_or_quarantine_exactly_once(
    spark, tmp_path, path, stop_at
):
    invalid_lines = [
        '5,"O4',
        "6,O4",
        "7,,P1,04/03/2024,,1",
        "x,O4,P1,04/03/2024,,1",
        "9,O4,P1,04/03/2024,soon,1",
    ]
    deliveries = make_archived_deliveries(
        spark, {"web/2/a.csv": SECOND_WEEK["web/2/a.csv"] + invalid_lines}
    )
    quarantine = get_quarantine_table(spark, str(tmp_path / "quarantine"))
    with stop_at(Table, "append", call=2):
        bronze.load_strictly(deliveries, path, quarantine.path)
    bronze.load_strictly(deliveries, path, quarantine.path)
    assert read_row_ids(spark, path) == [3, 4]
    reasons = ["bad_quoting", "field_count", "missing_value", "bad_number", "bad_date"]
    assert collect_sorted(quarantine.read(), "line_text", "reason") == sorted(
        zip(invalid_lines, reasons)
    )


def test_compaction_merges_small_files_and_splits_large_partitions(spark, path):
    table = bronze_table(spark, path)
    table.append(make_lines_df(spark, [line(order_date="01/01/2020")]))
    unaffected_files = data_files(path)
    for batch_id in range(4):
        table.append(
            make_lines_df(
                spark, [line(row_id=batch_id), *[line(order_date="04/03/2024")] * 5]
            )
        )
    rows_before = collect_sorted(table.read())
    bronze.compact_bronze(spark, path, rows_per_file=10)
    assert collect_sorted(table.read()) == rows_before
    file_counts = dict(
        collect_sorted(bronze.summarize_partitions(table.read()), "year", "file_count")
    )
    assert file_counts[None] == file_counts[2020] == 1 and file_counts[2024] <= 2
    assert unaffected_files < data_files(path)
