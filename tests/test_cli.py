"""End-to-end tests for the data lake CLI, using synthetic input files."""

import pytest
from pyspark.sql import functions as F

from tests.samples import SHORT_HEADER, write_landing_files, collect_sorted
from tillmere import cli
from tillmere.operators.checks import CheckFailedError
from tillmere.plans import gold
from tillmere.sources.journal import Journal
from tillmere.sources.lines import read_silver

FIRST_WEEK = {
    "web/1/a.csv": [
        SHORT_HEADER,
        "1,O1,P1,04/03/2024,05/03/2024,1",
        "2,O2,P1,01/01/2024,,N/A",
    ]
}
SECOND_WEEK = {
    "web/2/a.csv": [SHORT_HEADER, "3,O1,P1,04/03/2024,09/03/2024,2", "cut off"]
}


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that replaces ``~`` with the test's temporary directory."""
    return lambda command_line: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command_line.split()], spark
    )


def test_builds_validates_queries_and_exports_lake(spark, tmp_path, command):
    write_landing_files(tmp_path / "landing", FIRST_WEEK)
    command("run ~/landing ~/lake")
    command("check ~/landing ~/lake")
    with pytest.raises(CheckFailedError, match="not_null on sales"):
        command("check ~/landing ~/lake --strict")
    command("query order_totals ~/lake --output ~/totals")
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "totals")), "order_id", "sales_total"
    ) == [("O1", 1), ("O2", 0)]
    statement = "SELECT order_id FROM gold.sales WHERE order_date >= DATE '2024-03-01'"
    cli.main(
        [
            "sql",
            str(tmp_path / "lake"),
            statement,
            "--output",
            str(tmp_path / "recent"),
        ],
        spark,
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "recent"))) == [("O1",)]
    command("gate ~/lake/bronze/sales ~/accepted ~/held")
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("accepted", "held")
    ] == [0, 2]
    command("export ~/lake/gold ~/export")
    assert len(list(tmp_path.glob("export/*/_SUCCESS"))) == 2

    march_partition = tmp_path / "lake/bronze/sales/year=2024/month=3"
    (march_partition / "day=4").rename(march_partition / "day=3")
    with pytest.raises(
        CheckFailedError, match="stored_partition on bronze: 1 violations"
    ):
        command("check ~/landing ~/lake")
    command("audit ~/lake/bronze/sales --output ~/misfiled")
    assert collect_sorted(spark.read.parquet(str(tmp_path / "misfiled"))) == [
        (2024, 3, 3, 1, 0, 1, False)
    ]


def test_loads_and_maintains_layers_individually(spark, tmp_path, command):
    def read_silver_row_ids():
        return [
            row_id
            for (row_id,) in collect_sorted(spark.table("silver.sales"), "row_id")
        ]

    write_landing_files(tmp_path / "landing", FIRST_WEEK)
    command("bronze ~/landing ~/bronze")
    command("silver ~/bronze ~/silver")
    write_landing_files(tmp_path / "landing", SECOND_WEEK)
    command("bronze ~/landing ~/bronze --quarantine ~/quarantine")
    command("compact ~/bronze")
    command("upsert ~/bronze ~/silver 2024-01-01T00:00")
    assert read_silver_row_ids() == [2, 3]
    command("withdraw ~/bronze ~/silver")
    assert read_silver_row_ids() == [1, 2]
    command("backfill ~/bronze ~/silver 2024-3-1 2024-3-31")
    command("repair ~/silver")
    assert read_silver_row_ids() == [2, 3]
    command("gold ~/silver ~/gold --as-of 2024-1-5")
    assert collect_sorted(
        spark.table("gold.customer"),
        "order_quantity_last_30_days",
        "total_quantity_of_orders",
    ) == [(1, 2)]


def test_refresh_propagates_repaired_line_to_gold_and_writes_change_feed(
    spark, tmp_path, command
):
    write_landing_files(
        tmp_path / "landing",
        {
            "web/1/a.csv": [
                SHORT_HEADER,
                "1,O1,P1,04/03/2024,,1",
                "2;O2;P1;5.3.2024;;2,50",
            ]
        },
    )
    command("bronze ~/landing ~/bronze --quarantine ~/quarantine")
    command("silver ~/bronze ~/silver")
    command("gold ~/silver ~/gold")
    command("mend ~/landing ~/bronze ~/quarantine")
    command("backfill ~/bronze ~/silver 2024-3-5 2024-3-5")
    command("refresh ~/silver ~/gold 2024-3-5 2024-3-5 ~/changes")
    assert collect_sorted(spark.table("gold.sales"), "order_id") == [("O1",), ("O2",)]
    sales_changes_df, customer_changes_df = [
        spark.read.parquet(str(tmp_path / "changes" / name))
        for name in ("sales", "customer")
    ]
    assert collect_sorted(sales_changes_df, "order_id", "change_type") == [
        ("O2", "added")
    ]
    assert collect_sorted(
        customer_changes_df, "total_quantity_of_orders", "change_type"
    ) == [(2, "updated")]
    with pytest.raises(FileExistsError):
        command("refresh ~/silver ~/gold 2024-3-5 2024-3-5 ~/changes")


def test_migrated_legacy_tables_accept_incremental_loads(
    spark, tmp_path, command, stop_at
):
    columns = [
        "Row ID",
        "Order ID",
        "Product_ID",
        "Order Date",
        "Quantity",
        "file_path",
        "year",
        "month",
        "day",
    ]
    for layer, order_date in (("bronze", "04/03/2024"), ("silver", "2024-03-04")):
        legacy_df = spark.createDataFrame(
            [(1, "O1", "P1", order_date, 2, "old/", 2024, 3, 4)] * 2, columns
        )
        timestamped_df = legacy_df.withColumn(
            "execution_datetime", F.current_timestamp()
        )
        timestamped_df.write.partitionBy("year", "month", "day").parquet(
            str(tmp_path / layer)
        )
        adopt_command = f"adopt {layer} ~/{layer} ~/lake/{layer}/sales"
        with stop_at(Journal, "record"):
            command(adopt_command)
        command(adopt_command)
        command(adopt_command)
        assert spark.table(f"{layer}.sales").count() == 2
    with pytest.raises(FileExistsError):
        command("adopt bronze ~/silver ~/lake/bronze/sales")
    command("repair ~/lake/silver/sales")
    command("gold ~/lake/silver/sales ~/lake/gold")
    write_landing_files(
        tmp_path / "landing",
        {"a.csv": [f"{SHORT_HEADER},Quantity", "2,O2,P1,04/03/2024,,1,many"]},
    )
    command("run ~/landing ~/lake")
    assert collect_sorted(spark.table("silver.sales"), "row_id", "quantity") == [
        (1, "2"),
        (2, "many"),
    ]
    assert collect_sorted(spark.table("gold.sales"), "order_id") == [("O1",), ("O2",)]


def test_convert_infers_schema_from_arbitrary_csv_files(spark, tmp_path, command):
    write_landing_files(
        tmp_path / "landing",
        {"a.csv": ["Zip Code,Units", "00501,2"], "b.csv": ["UNITS,Rate", "3,0.5"]},
    )
    command("convert ~/landing ~/converted")
    converted_df = spark.read.parquet(str(tmp_path / "converted"))
    assert converted_df.dtypes == [
        ("rate", "double"),
        ("units", "int"),
        ("zip_code", "string"),
    ]
    assert collect_sorted(converted_df) == [(None, 2, "00501"), (0.5, 3, None)]


def test_streaming_pipeline_runs_from_landing_to_gold(spark, tmp_path, command):
    for files in (FIRST_WEEK, SECOND_WEEK):
        write_landing_files(tmp_path / "landing", files)
        command("stream bronze ~/landing ~/bronze ~/checkpoints/bronze")
        command(
            "stream silver ~/bronze ~/silver ~/checkpoints/silver --files-per-batch 1"
        )
        command("stream customers ~/silver ~/gold ~/checkpoints/customers")
    silver_df = read_silver(spark, str(tmp_path / "silver"))
    assert collect_sorted(silver_df, "row_id") == [(None,), (2,), (3,)]
    customers_df = gold.get_customer_table(spark, str(tmp_path / "gold")).read()
    assert collect_sorted(customers_df) == collect_sorted(
        gold.compute_customer_activity(silver_df, "2024-03-04")
    )


def test_quality_stream_fails_after_compaction_to_avoid_double_counting(
    spark, tmp_path, command
):
    for files in (FIRST_WEEK, SECOND_WEEK):
        write_landing_files(tmp_path / "landing", files)
        command("bronze ~/landing ~/bronze")
    command("stream quality ~/bronze ~/quality ~/checkpoint")
    command("compact ~/bronze")
    with pytest.raises(Exception, match="would count twice"):
        command("stream quality ~/bronze ~/quality ~/checkpoint")
    command("stream quality ~/bronze ~/recounted ~/new-checkpoint")
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "recounted")).agg(F.sum("row_count"))
    ) == [(4,)]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "query no_such_query ~",
        "backfill a b 2024-02-30 2024-03-01",
        "silver only-one",
    ],
)
def test_exits_on_invalid_arguments(command, text):
    with pytest.raises(SystemExit):
        command(text)
