"""Tests for repairing quarantined lines and replaying them into bronze, using synthetic data."""

from datetime import date

import pytest

from tests.samples import (
    SHORT_HEADER,
    make_archived_deliveries,
    data_files,
    collect_sorted,
)
from tillmere.plans.bronze import load_strictly, reload_deliveries
from tillmere.plans.mending import replay_quarantine
from tillmere.sources.journal import Journal
from tillmere.sources.lines import (
    bronze_table,
    get_repaired_bronze_table,
    get_quarantine_table,
)
from tillmere.sources.tables import Table

VALID_LINES = {"1,O1,P1,04/03/2024,,1": (1, "04/03/2024", None, 1.0)}
REPAIRABLE_LINES = {
    "2;O1;P2;04/03/2024;;12,50": (2, "04/03/2024", None, 12.5),
    ' 3 ,O2,P1,5.3.2024,2024-03-09 10:30,"1,204.00"': (
        3,
        "05/03/2024",
        "09/03/2024",
        1204.0,
    ),
    "4,O;2;;;;;;,P1, 5/3/2024,, -2 ": (4, "05/03/2024", None, -2.0),
}
UNREPAIRABLE_LINES = [
    '5,O3,P1,04/03/2024,,"1,204"',
    "6,O3,P1,04/03/2024,,$18.40",
    "7,O3,P1,31.2.2024,,1",
    "8,O3,P1,4.3.24,,1",
    "9,,P1,4.3.2024,,1",
    "10;O3;Bed; Bath;04/03/2024;;1",
    '11,O3,P1,4.3.2024,,"1',
]


@pytest.fixture
def loaded(spark, tmp_path):
    """Run a strict load with each repairable line duplicated; return the deliveries, bronze path and quarantine path."""
    deliveries = make_archived_deliveries(
        spark,
        {
            "web/1/a.csv": [
                SHORT_HEADER,
                *VALID_LINES,
                *REPAIRABLE_LINES,
                *UNREPAIRABLE_LINES,
                *REPAIRABLE_LINES,
            ]
        },
    )
    paths = str(tmp_path / "bronze"), str(tmp_path / "quarantine")
    load_strictly(deliveries, *paths)
    return deliveries, *paths


def assert_repaired(spark, bronze_path, quarantine_path):
    bronze_df = get_repaired_bronze_table(spark, bronze_path).read()
    expected = sorted(
        [*VALID_LINES.values(), *REPAIRABLE_LINES.values(), *REPAIRABLE_LINES.values()]
    )
    assert (
        collect_sorted(bronze_df, "row_id", "order_date", "ship_date", "sales")
        == expected
    )
    assert collect_sorted(bronze_df, "row_id", "file_path", "mended_from")[:2] == [
        (1, "web/1/", None),
        (2, "web/1/", "web/1/a.csv:3"),
    ]
    assert collect_sorted(
        get_quarantine_table(spark, quarantine_path).read(), "line_text"
    ) == sorted(zip(UNREPAIRABLE_LINES))


def test_replay_repairs_only_unambiguous_lines_and_is_idempotent(
    spark, tmp_path, loaded
):
    assert replay_quarantine(*loaded) == {date(2024, 3, 4), date(2024, 3, 5)}
    assert_repaired(spark, *loaded[1:])
    files = data_files(tmp_path)
    assert replay_quarantine(*loaded) == set()
    assert data_files(tmp_path) == files


def test_replay_interrupted_at_either_table_recovers_without_loss_or_duplicates(
    spark, loaded, stop_at
):
    with stop_at(Journal, "record"):
        replay_quarantine(*loaded)
    # Fail on the second rewrite, because the first rolls back the interrupted append.
    with stop_at(Table, "rewrite", call=2):
        replay_quarantine(*loaded)
    replay_quarantine(*loaded)
    assert_repaired(spark, *loaded[1:])


def test_reload_leaves_quarantined_lines_unchanged(spark, loaded):
    deliveries, bronze_path, _ = loaded
    assert collect_sorted(reload_deliveries(deliveries, bronze_path)) == [
        ("web/1/", False, 1)
    ]
    replay_quarantine(*loaded)
    assert collect_sorted(reload_deliveries(*loaded)) == [("web/1/", False, 7)]
    assert_repaired(spark, *loaded[1:])


def test_strict_reload_interrupted_between_tables_stores_each_line_exactly_once(
    spark, loaded, stop_at
):
    replay_quarantine(*loaded)
    bronze = bronze_table(spark, loaded[1])
    # Keep one repaired row, so the row counts reconcile as soon as all invalid lines are back in quarantine.
    bronze.rewrite(bronze.read_merged().where("mended_from = 'web/1/a.csv:3'"))
    with stop_at(Table, "rewrite", call=2):
        reload_deliveries(*loaded)
    reload_deliveries(*loaded)
    replay_quarantine(*loaded)
    assert_repaired(spark, *loaded[1:])
